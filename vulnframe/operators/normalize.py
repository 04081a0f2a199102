"""Flatten feed records into the five table shapes.

Each field mapping is a function of a Column, so the same code serves the
flattened row sets (after ``posexplode``) and the per-record validation that
runs inside higher-order functions on the nested arrays (no shuffle needed).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parsing import exact_decimal, feed_time
from ..schemas import RECORD
from ..sources.feed import landings, parse_pages

OCCURRENCE_KEY = ["path", "landed_at", "record_pos"]
# Arrival order of record occurrences; child rows then sort by item position.
ARRIVAL = ["landed_at", "crawl_id", "start_index", "record_pos"]


def record_occurrences(feed_files: DataFrame, schema: T.StructType = RECORD) -> DataFrame:
    """One row per record of every valid landing, with its raw JSON and parsed ``cve``.

    The explode of one element keeps later filters from parsing the record again.
    """
    pages = parse_pages(landings(feed_files)).where("valid")
    return (pages
            .select("path", "crawl_id", "landed_at", "start_index",
                    F.posexplode("records").alias("record_pos", "raw"))
            .select("*", F.explode(F.array(F.from_json("raw", schema).getField("cve"))).alias("cve")))


# ----------------------------------------------------------------- field maps

def header_fields(cve: Column) -> dict[str, Column]:
    return {
        "id": cve["id"],
        "published_raw": cve["published"],
        "last_modified_raw": cve["lastModified"],
        "published_at": feed_time(cve["published"]),
        "last_modified_at": feed_time(cve["lastModified"]),
        "source_identifier": cve["sourceIdentifier"],
        "vuln_status": cve["vulnStatus"],
    }


def description_fields(d: Column) -> dict[str, Column]:
    return {"lang": d["lang"], "value": d["value"]}


def metric_fields(m: Column) -> dict[str, Column]:
    """Map one CVSS metric entry; the branch follows the entry's version text."""
    d = m["cvssData"]
    v2 = d["version"] == F.lit("2.0")
    v2 = F.coalesce(v2, F.lit(False))
    return {
        "version_raw": d["version"],
        "base_score_raw": d["baseScore"],
        "exploitability_score_raw": m["exploitabilityScore"],
        "impact_score_raw": m["impactScore"],
        "version": exact_decimal(d["version"]),
        "base_score": exact_decimal(d["baseScore"]),
        "base_severity": F.when(v2, m["baseSeverity"]).otherwise(d["baseSeverity"]),
        "vector_string": d["vectorString"],
        "access_vector": F.when(v2, d["accessVector"]).otherwise(d["attackVector"]),
        "access_complexity": F.when(v2, d["accessComplexity"]).otherwise(d["attackComplexity"]),
        "authentication": F.when(v2, d["authentication"]).otherwise(d["privilegesRequired"]),
        "confidentiality_impact": d["confidentialityImpact"],
        "integrity_impact": d["integrityImpact"],
        "availability_impact": d["availabilityImpact"],
        "exploitability_score": exact_decimal(m["exploitabilityScore"]),
        "impact_score": exact_decimal(m["impactScore"]),
        "ac_insuf_info": F.when(v2, m["acInsufInfo"]),
        "obtain_all_privilege": m["obtainAllPrivilege"],
        "obtain_user_privilege": m["obtainUserPrivilege"],
        "obtain_other_privilege": m["obtainOtherPrivilege"],
        "user_interaction_required": m["userInteractionRequired"],
    }


def cpe_fields(x: Column) -> dict[str, Column]:
    return {"match_criteria_id": x["matchCriteriaId"], "cpe23_uri": x["criteria"],
            "flag_vulnerable": x["vulnerable"]}


def reference_fields(r: Column) -> dict[str, Column]:
    return {"url": r["url"], "source": r["source"]}


# ------------------------------------------------------------- child arrays

def description_items(cve: Column) -> Column:
    return cve["descriptions"]


def metric_items(cve: Column) -> Column:
    """V2, then V3.0, then V3.1 entries as one array; missing or null families add nothing."""
    m = cve["metrics"]
    return F.flatten(F.array_compact(F.array(
        m["cvssMetricV2"], m["cvssMetricV30"], m["cvssMetricV31"])))


def cpe_items(cve: Column) -> Column:
    """configurations[].nodes[].cpeMatch[] flattened, outer level first."""
    return F.flatten(F.array_compact(F.transform(
        cve["configurations"],
        lambda c: F.flatten(F.array_compact(F.transform(c["nodes"], lambda n: n["cpeMatch"]))))))


def reference_items(cve: Column) -> Column:
    return cve["references"]


CHILD_ITEMS = {
    "cve_description": (description_items, description_fields),
    "cve_impact": (metric_items, metric_fields),
    "cve_cpe": (cpe_items, cpe_fields),
    "cve_references": (reference_items, reference_fields),
}

CHILD_COLUMNS = {
    "cve_description": ["lang", "value"],
    "cve_impact": ["version", "base_score", "base_severity", "vector_string", "access_vector",
                   "access_complexity", "authentication", "confidentiality_impact",
                   "integrity_impact", "availability_impact", "exploitability_score",
                   "impact_score", "ac_insuf_info", "obtain_all_privilege",
                   "obtain_user_privilege", "obtain_other_privilege",
                   "user_interaction_required"],
    "cve_cpe": ["match_criteria_id", "cpe23_uri", "flag_vulnerable"],
    "cve_references": ["url", "source"],
}

HEADER_COLUMNS = ["id", "published_at", "last_modified_at", "source_identifier", "vuln_status"]


# ----------------------------------------------------------- flattened rows

def feed_records(occurrences: DataFrame) -> DataFrame:
    """One typed header row per record occurrence."""
    h = header_fields(F.col("cve"))
    return occurrences.select("path", "landed_at", "crawl_id", "start_index", "record_pos",
                              *[h[c].alias(c) for c in HEADER_COLUMNS])


def feed_children(occurrences: DataFrame, tbl: str, keep_arrival: bool = False) -> DataFrame:
    """One row per element of a child array, keyed by occurrence and item position."""
    items, fields = CHILD_ITEMS[tbl]
    arrival = ["crawl_id", "start_index"] if keep_arrival else []
    exploded = occurrences.select(
        "path", "landed_at", *arrival, "record_pos", F.col("cve.id").alias("cve_id"),
        F.posexplode(items(F.col("cve"))).alias("item_pos", "_item"))
    f = fields(F.col("_item"))
    return exploded.select("path", "landed_at", *arrival, "record_pos", "item_pos", "cve_id",
                           *[f[c].alias(c) for c in CHILD_COLUMNS[tbl]])
