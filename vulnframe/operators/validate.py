"""Constraint checks on feed records and on stored tables.

Feed records are validated whole, before any deduplication: each occurrence
gets an array of its violations, computed with higher-order functions over its
own nested arrays. Quarantine and acceptance are then per-row filters, so
validation never shuffles, whatever the size or skew of the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parsing import unusable
from ..schemas import DOMAINS, MAX_LENGTH, REQUIRED
from .normalize import CHILD_ITEMS, header_fields

VIOLATION = T.StructType([
    T.StructField("tbl", T.StringType()),
    T.StructField("item_pos", T.IntegerType()),
    T.StructField("col", T.StringType()),
    T.StructField("rule", T.StringType()),
])


# Columns whose text must convert to a typed value (time or decimal).
PARSED = {
    "cves": {"published_at": "published_raw", "last_modified_at": "last_modified_raw"},
    "cve_impact": {"version": "version_raw", "base_score": "base_score_raw",
                   "exploitability_score": "exploitability_score_raw",
                   "impact_score": "impact_score_raw"},
}


def checks(tbl: str, f: dict[str, Column]) -> list[tuple[str, str, Column]]:
    """(column, rule, condition) for one row of ``tbl`` given its field columns."""
    out = []
    parsed = PARSED.get(tbl, {})
    for c in REQUIRED[tbl]:
        raw = f[parsed[c]] if c in parsed else f[c]
        out.append((c, "not_null", raw.isNull()))
    for c, raw_name in parsed.items():
        out.append((c, "parse", unusable(f[raw_name], f[c])))
    for c, labels in DOMAINS.get(tbl, {}).items():
        out.append((c, "enum", f[c].isNotNull() & ~f[c].isin(labels)))
    for c, n in MAX_LENGTH[tbl].items():
        out.append((c, "length", F.length(f[c]) > n))
    return out


def _violation_array(tbl: str, f: dict[str, Column], item_pos: Column | None) -> Column:
    pos = item_pos.cast("int") if item_pos is not None else F.lit(None).cast("int")
    return F.array(*[
        F.when(cond, F.struct(F.lit(tbl).alias("tbl"), pos.alias("item_pos"),
                              F.lit(col).alias("col"), F.lit(rule).alias("rule")))
        for col, rule, cond in checks(tbl, f)])


def _item_checker(tbl, fields, cve):
    def per_item(x, i):
        return _violation_array(tbl, {**fields(x), "cve_id": cve["id"]}, i)
    return per_item


def record_violations(cve: Column) -> Column:
    """All violations of one record occurrence, across its header and child rows."""
    parts = [_violation_array("cves", header_fields(cve), None)]
    for tbl, (items, fields) in CHILD_ITEMS.items():
        parts.append(F.coalesce(F.flatten(F.transform(items(cve), _item_checker(tbl, fields, cve))),
                                 F.array().cast(T.ArrayType(VIOLATION))))
    return F.filter(F.concat(*parts), lambda v: v.isNotNull())


def with_violations(occurrences: DataFrame) -> DataFrame:
    return occurrences.withColumn("violations", record_violations(F.col("cve")))


def feed_violations(checked: DataFrame) -> DataFrame:
    """One row per violation: path, landed_at, record_pos, tbl, item_pos, col, rule."""
    return checked.select("path", "landed_at", "record_pos",
                          F.explode("violations").alias("v")).select(
        "path", "landed_at", "record_pos", "v.tbl", "v.item_pos", "v.col", "v.rule")


def quarantined(checked: DataFrame) -> DataFrame:
    """Record occurrences with at least one violation."""
    return checked.where(F.size("violations") > 0)


def quarantine_records(checked: DataFrame) -> DataFrame:
    return quarantined(checked).select(
        "path", "landed_at", "record_pos", F.col("cve.id").alias("cve_id"),
        F.size("violations").cast("bigint").alias("n_violations"))


def accepted(checked: DataFrame) -> DataFrame:
    """Record occurrences that pass every check; only these feed the loads."""
    return checked.where(F.size("violations") == 0)


# --------------------------------------------------------------- stored tables

def stored_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of the stored tables: not_null, enum, length, unique and orphan.

    One row per distinct violation: tbl, cve_id, child_key, col, rule. A repeated
    natural key gives one ``unique`` row, not one per copy.
    """
    child_key = {"cve_impact": F.col("version").cast("string"), "cve_description": F.col("lang"),
                 "cve_cpe": F.col("match_criteria_id"), "cve_references": F.col("url")}
    keys = {"cves": ["id"], "cve_impact": ["cve_id", "version"],
            "cve_description": ["cve_id", "lang"], "cve_cpe": ["cve_id", "match_criteria_id"],
            "cve_references": ["cve_id", "url"]}
    parts = []
    for tbl, df in tables.items():
        idc = F.col("id") if tbl == "cves" else F.col("cve_id")
        ck = child_key.get(tbl, F.lit(None).cast("string"))
        f = {c: F.col(c) for c in df.columns}
        row_checks = checks_stored(tbl, f)
        arr = F.filter(F.array(*[
            F.when(cond, F.struct(F.lit(c).alias("col"), F.lit(r).alias("rule")))
            for c, r, cond in row_checks]), lambda v: v.isNotNull())
        parts.append(df.select(F.lit(tbl).alias("tbl"), idc.alias("cve_id"), ck.alias("child_key"),
                               F.explode(arr).alias("v"))
                     .select("tbl", "cve_id", "child_key", "v.col", "v.rule"))
        dup = (df.groupBy(*keys[tbl]).count().where("count > 1")
               .select(F.lit(tbl).alias("tbl"), idc.alias("cve_id"), ck.alias("child_key"),
                       F.lit(None).cast("string").alias("col"), F.lit("unique").alias("rule")))
        parts.append(dup)
        if tbl != "cves":
            parents = tables["cves"].select(F.col("id").alias("cve_id"))
            orphan = (df.join(parents, "cve_id", "left_anti")
                      .select(F.lit(tbl).alias("tbl"), F.col("cve_id"), ck.alias("child_key"),
                              F.lit("cve_id").alias("col"), F.lit("orphan").alias("rule")))
            parts.append(orphan)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def checks_stored(tbl: str, f: dict[str, Column]) -> list[tuple[str, str, Column]]:
    """Row checks for stored (already typed) rows: not_null, enum, length."""
    out = [(c, "not_null", f[c].isNull()) for c in REQUIRED[tbl]]
    for c, labels in DOMAINS.get(tbl, {}).items():
        out.append((c, "enum", f[c].isNotNull() & ~f[c].isin(labels)))
    for c, n in MAX_LENGTH[tbl].items():
        out.append((c, "length", F.length(f[c]) > n))
    return out
