"""Profiles of the stored tables: distributions, consistency checks, indexes, documents.

Every function takes stored tables as DataFrames and returns a lazy DataFrame.
Most are a single aggregation, combined map-side before the shuffle; the few
that must bring a whole group together (documents, criterion index) first
reduce to distinct rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.cpe import cpe_attributes, has_product, report_product, report_vendor
from ..functions.text import strip_unicode, url_host
from ..operators.validate import stored_violations
from ..schemas import CHILD_TABLES, SEVERITY, VULN_STATUS
from ..session import job, run_dir
from ..sources.tables import JSON_TIMES, read_stored, read_table
from .ranking import domain_position, newest_version, rated_severity


def status_distribution(cves: DataFrame) -> DataFrame:
    """CVEs per analysis status, in the status domain's declared order."""
    pos = domain_position(F.col("vuln_status"), VULN_STATUS)
    return (cves.groupBy("vuln_status").agg(F.count(F.lit(1)).alias("n_cves"))
            .orderBy((pos == 0).asc(), pos.asc(), F.col("vuln_status").asc()))


STATUS_DISTRIBUTION_SQL = """
SELECT vuln_status, count(*) AS n_cves FROM cves GROUP BY 1
"""


def cves_per_source(cves: DataFrame, impact: DataFrame) -> DataFrame:
    """Per assigning authority: CVEs, rejected, scored, and publication period."""
    scored = impact.select("cve_id").distinct().select(F.col("cve_id").alias("id"),
                                                       F.lit(True).alias("_scored"))
    return (cves.join(scored, "id", "left")
            .groupBy("source_identifier")
            .agg(F.count(F.lit(1)).alias("n_cves"),
                 F.count(F.when(F.col("vuln_status") == "Rejected", 1)).alias("n_rejected"),
                 F.count(F.when(F.col("_scored"), 1)).alias("n_scored"),
                 F.min("published_at").alias("first_published"),
                 F.max("published_at").alias("last_published")))


CVES_PER_SOURCE_SQL = """
SELECT c.source_identifier, count(*) AS n_cves,
       count(*) FILTER (WHERE c.vuln_status = 'Rejected') AS n_rejected,
       count(*) FILTER (WHERE s.cve_id IS NOT NULL) AS n_scored,
       min(c.published_at) AS first_published, max(c.published_at) AS last_published
FROM cves c LEFT JOIN (SELECT DISTINCT cve_id FROM cve_impact) s ON s.cve_id = c.id
GROUP BY 1
"""


def monthly_published(cves: DataFrame) -> DataFrame:
    """CVEs published per UTC calendar month, with a running total.

    The running total is a window over the monthly counts, which number at most
    a few hundred rows whatever the data size.
    """
    monthly = (cves.groupBy(F.date_format("published_at", "yyyy-MM").alias("month"))
               .agg(F.count(F.lit(1)).alias("n_cves")))
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (monthly.withColumn("cumulative", F.sum("n_cves").over(running).cast("bigint"))
            .orderBy("month"))


MONTHLY_PUBLISHED_SQL = """
SELECT month, n_cves, sum(n_cves) OVER (ORDER BY month) AS cumulative
FROM (SELECT strftime(published_at AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS n_cves
      FROM cves GROUP BY 1)
"""


def score_histogram(impact: DataFrame) -> DataFrame:
    """Rows per (version, base_score) and their share of the version's rows."""
    counts = impact.groupBy("version", "base_score").agg(F.count(F.lit(1)).alias("n_rows"))
    per_version = counts.groupBy("version").agg(F.sum("n_rows").alias("_total"))
    return (counts.join(per_version, "version")
            .select("version", "base_score", "n_rows",
                    (F.col("n_rows") / F.col("_total")).alias("share")))


SCORE_HISTOGRAM_SQL = """
SELECT version, base_score, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY version) AS share
FROM cve_impact GROUP BY 1, 2
"""


def cvss_version_mix(cves: DataFrame, impact: DataFrame) -> DataFrame:
    """CVEs per combination of CVSS versions scored ('2.0+3.1', or 'none')."""
    per_cve = (impact.select("cve_id", "version").distinct()
               .groupBy("cve_id")
               .agg(F.array_join(F.transform(F.array_sort(F.collect_list("version")),
                                             lambda v: v.cast("string")), "+").alias("versions")))
    return (cves.select(F.col("id").alias("cve_id")).join(per_cve, "cve_id", "left")
            .groupBy(F.coalesce("versions", F.lit("none")).alias("versions"))
            .agg(F.count(F.lit(1)).alias("n_cves")))


CVSS_VERSION_MIX_SQL = """
WITH v AS (SELECT cve_id, string_agg(CAST(version AS VARCHAR), '+' ORDER BY version) AS versions
           FROM (SELECT DISTINCT cve_id, version FROM cve_impact) GROUP BY cve_id)
SELECT coalesce(v.versions, 'none') AS versions, count(*) AS n_cves
FROM cves c LEFT JOIN v ON v.cve_id = c.id GROUP BY 1
"""


def reference_host_counts(refs: DataFrame) -> DataFrame:
    """CVEs and reference rows per referenced host (lower-cased; null without '://')."""
    return (refs.groupBy(url_host(F.col("url")).alias("host"))
            .agg(F.countDistinct("cve_id").alias("n_cves"), F.count(F.lit(1)).alias("n_rows")))


REFERENCE_HOST_COUNTS_SQL = """
SELECT CASE WHEN strpos(url, '://') > 0
            THEN lower(regexp_extract(url, '^.*?://([^/?#:]*)', 1)) END AS host,
       count(DISTINCT cve_id) AS n_cves, count(*) AS n_rows
FROM cve_references GROUP BY 1
"""


def cpe_fields(cpe: DataFrame) -> DataFrame:
    """Every CPE 2.3 name split into its eleven fields, honouring escapes."""
    a = cpe_attributes(F.col("cpe23_uri"))
    return cpe.select("cve_id", "match_criteria_id", *[c.alias(n) for n, c in a.items()])


def severity_by_year(cves: DataFrame, impact: DataFrame) -> DataFrame:
    """Severity distribution per UTC publication year, with each year's shares."""
    rated = rated_severity(impact)
    counts = (cves.select(F.col("id").alias("cve_id"), F.year("published_at").alias("year"))
              .join(rated, "cve_id")
              .groupBy("year", "severity").agg(F.count(F.lit(1)).alias("n_cves")))
    per_year = counts.groupBy("year").agg(F.sum("n_cves").alias("_total"))
    return (counts.join(per_year, "year")
            .select("year", "severity", "n_cves", (F.col("n_cves") / F.col("_total")).alias("share")))


SEVERITY_BY_YEAR_SQL = """
WITH r AS (
  SELECT cve_id, base_severity,
         row_number() OVER (PARTITION BY cve_id ORDER BY version DESC) AS rn
  FROM cve_impact WHERE base_severity IS NOT NULL),
c AS (SELECT CAST(year(cv.published_at AT TIME ZONE 'UTC') AS INTEGER) AS year,
             r.base_severity AS severity
      FROM cves cv JOIN r ON r.cve_id = cv.id AND r.rn = 1)
SELECT year, severity, count(*) AS n_cves,
       count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
FROM c GROUP BY 1, 2
"""


def severity_trend_by_source(cves: DataFrame, impact: DataFrame) -> DataFrame:
    """Monthly severity mix of each assigning authority, and its share of each severity.

    ``source_share`` is the severity's part of what the authority published in the UTC month;
    ``severity_share`` is the authority's part of all CVEs of that month and severity. CVEs
    without a severity are not counted. The shares are taken over the counts, not over CVEs.
    """
    counts = (cves.select(F.col("id").alias("cve_id"), "source_identifier",
                          F.date_format("published_at", "yyyy-MM").alias("month"))
              .join(rated_severity(impact), "cve_id")
              .groupBy("month", "source_identifier", "severity").agg(F.count(F.lit(1)).alias("n_cves")))

    def share(*of: str) -> Column:
        return F.col("n_cves") / F.sum("n_cves").over(Window.partitionBy(*of))

    return counts.select("month", "source_identifier", "severity", "n_cves",
                         share("month", "source_identifier").alias("source_share"),
                         share("month", "severity").alias("severity_share"))


SEVERITY_TREND_BY_SOURCE_SQL = """
WITH rated AS (
  SELECT cve_id, arg_max(base_severity, version) AS severity
  FROM cve_impact WHERE base_severity IS NOT NULL GROUP BY 1),
counts AS (
  SELECT strftime(c.published_at AT TIME ZONE 'UTC', '%Y-%m') AS month, c.source_identifier,
         r.severity, count(*) AS n_cves
  FROM cves c JOIN rated r ON r.cve_id = c.id GROUP BY ALL)
SELECT month, source_identifier, severity, n_cves,
       n_cves / sum(n_cves) OVER (PARTITION BY month, source_identifier) AS source_share,
       n_cves / sum(n_cves) OVER (PARTITION BY month, severity) AS severity_share
FROM counts
"""


def attack_vector_by_severity(impact: DataFrame) -> DataFrame:
    """Cross-tab of newest-version attack vector and severity (no fallback)."""
    newest = newest_version(impact, ["version", "access_vector", "base_severity"])
    return (newest.where(F.col("access_vector").isNotNull() & F.col("base_severity").isNotNull())
            .groupBy("access_vector", "base_severity").agg(F.count(F.lit(1)).alias("n_cves")))


ATTACK_VECTOR_BY_SEVERITY_SQL = """
SELECT access_vector, base_severity, count(*) AS n_cves
FROM (SELECT *, row_number() OVER (PARTITION BY cve_id ORDER BY version DESC) AS rn
      FROM cve_impact)
WHERE rn = 1 AND access_vector IS NOT NULL AND base_severity IS NOT NULL
GROUP BY 1, 2
"""


def _vendor_product(cpe: DataFrame) -> DataFrame:
    return (cpe.where(has_product(F.col("cpe23_uri")))
            .withColumn("vendor", report_vendor(F.col("cpe23_uri")))
            .withColumn("product", report_product(F.col("cpe23_uri"))))


def product_cve_counts(cpe: DataFrame) -> DataFrame:
    """Distinct vulnerable CVEs, distinct CVEs and rows per vendor and product.

    Rows first reduce to one per (vendor, product, CVE), so a CVE with a tenth
    of all rows contributes one row per product it names.
    """
    per_cve = (_vendor_product(cpe)
               .groupBy("vendor", "product", "cve_id")
               .agg(F.max(F.col("flag_vulnerable").cast("int")).alias("vuln"),
                    F.count(F.lit(1)).alias("rows")))
    return (per_cve.groupBy("vendor", "product")
            .agg(F.sum("vuln").cast("bigint").alias("n_cves_vulnerable"),
                 F.count(F.lit(1)).alias("n_cves"),
                 F.sum("rows").cast("bigint").alias("n_rows")))


_VP_SQL = """(SELECT *, split_part(cpe23_uri, ':', 4) AS vendor,
                split_part(cpe23_uri, ':', 5) AS product
         FROM cve_cpe WHERE len(string_split(cpe23_uri, ':')) >= 5)"""

PRODUCT_CVE_COUNTS_SQL = f"""
SELECT vendor, product, count(DISTINCT cve_id) FILTER (WHERE flag_vulnerable) AS n_cves_vulnerable,
       count(DISTINCT cve_id) AS n_cves, count(*) AS n_rows
FROM {_VP_SQL} GROUP BY 1, 2
"""


def vendor_product_conflicts(cpe: DataFrame) -> DataFrame:
    """Product names used by two or more vendors, with the vendors and row count."""
    per_pair = _vendor_product(cpe).groupBy("product", "vendor").agg(
        F.count(F.lit(1)).alias("rows"))
    return (per_pair.groupBy("product")
            .agg(F.count(F.lit(1)).alias("n_vendors"),
                 F.array_sort(F.collect_list("vendor")).alias("vendors"),
                 F.sum("rows").cast("bigint").alias("n_rows"))
            .where(F.col("n_vendors") >= 2))


VENDOR_PRODUCT_CONFLICTS_SQL = f"""
SELECT product, count(DISTINCT vendor) AS n_vendors, list_sort(list(DISTINCT vendor)) AS vendors,
       count(*) AS n_rows
FROM {_VP_SQL} GROUP BY 1 HAVING count(DISTINCT vendor) >= 2
"""


def missing_english_description(cves: DataFrame, desc: DataFrame) -> DataFrame:
    """CVEs with no 'en' description, with the languages they do have."""
    langs = (desc.select("cve_id", "lang").distinct()
             .groupBy("cve_id")
             .agg(F.array_sort(F.collect_list("lang")).alias("languages"),
                  F.max((F.col("lang") == "en").cast("int")).alias("_en")))
    return (cves.select("id", "vuln_status")
            .join(langs, cves["id"] == langs["cve_id"], "left")
            .where(F.coalesce(F.col("_en"), F.lit(0)) == 0)
            .select("id", "vuln_status",
                    F.coalesce("languages", F.array().cast("array<string>")).alias("languages")))


MISSING_ENGLISH_DESCRIPTION_SQL = """
SELECT c.id, c.vuln_status,
       coalesce((SELECT list_sort(list(DISTINCT d.lang)) FROM cve_description d
                 WHERE d.cve_id = c.id), []) AS languages
FROM cves c
WHERE NOT EXISTS (SELECT 1 FROM cve_description d WHERE d.cve_id = c.id AND d.lang = 'en')
"""


def duplicate_descriptions(desc: DataFrame) -> DataFrame:
    """English texts (trimmed of Unicode white space) shared by two or more CVEs.

    Two phases keep long texts out of the wide shuffle: a 64-bit hash of each
    text first finds the candidate groups, then only candidate rows group by the
    exact text.
    """
    en = desc.where(F.col("lang") == "en").select("cve_id", strip_unicode(F.col("value"))
                                                  .alias("text"))
    hashed = en.withColumn("_h", F.xxhash64("text"))
    candidates = (hashed.select("_h", "cve_id").distinct()
                  .groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2")
                  .select("_h"))
    return (hashed.join(candidates, "_h", "left_semi")
            .groupBy("text")
            .agg(F.countDistinct("cve_id").alias("n_cves"), F.min("cve_id").alias("first_cve"))
            .where(F.col("n_cves") >= 2))


def criteria_to_cves(cpe: DataFrame) -> DataFrame:
    """Per match criterion: its URIs, its CVEs, and how many name it vulnerable."""
    pairs = (cpe.groupBy("match_criteria_id", "cve_id")
             .agg(F.max(F.col("flag_vulnerable").cast("int")).alias("vuln")))
    uris = (cpe.select("match_criteria_id", "cpe23_uri").distinct()
            .groupBy("match_criteria_id").agg(F.array_sort(F.collect_list("cpe23_uri"))
                                              .alias("uris")))
    cves = (pairs.groupBy("match_criteria_id")
            .agg(F.array_sort(F.collect_list("cve_id")).alias("cve_ids"),
                 F.count(F.lit(1)).alias("n_cves"),
                 F.sum("vuln").cast("bigint").alias("n_vulnerable")))
    return uris.join(cves, "match_criteria_id").select(
        "match_criteria_id", "uris", "cve_ids", "n_cves", "n_vulnerable")


CRITERIA_TO_CVES_SQL = """
SELECT match_criteria_id, list_sort(list(DISTINCT cpe23_uri)) AS uris,
       list_sort(list(DISTINCT cve_id)) AS cve_ids, count(DISTINCT cve_id) AS n_cves,
       count(DISTINCT cve_id) FILTER (WHERE flag_vulnerable) AS n_vulnerable
FROM cve_cpe GROUP BY 1
"""

# Letters of a CVSS vector mapped to the stored labels, per metric name.
VECTOR_LETTERS = {
    "AV": {"N": "NETWORK", "A": "ADJACENT_NETWORK", "L": "LOCAL", "P": "PHYSICAL"},
    "AC": {"L": "LOW", "M": "MEDIUM", "H": "HIGH"},
    "Au": {"N": "NONE", "S": "SINGLE", "M": "MULTIPLE"},
    "PR": {"N": "NONE", "L": "LOW", "H": "HIGH"},
    "CIA": {"N": "NONE", "L": "LOW", "H": "HIGH", "P": "PARTIAL", "C": "COMPLETE"},
}

VECTOR_FIELDS = [("access_vector", "AV", "AV"), ("access_complexity", "AC", "AC"),
                 ("authentication", None, None), ("confidentiality_impact", "C", "CIA"),
                 ("integrity_impact", "I", "CIA"), ("availability_impact", "A", "CIA")]


def _vector_value(pairs: Column, name: str, letters: dict[str, str]) -> Column:
    hit = F.filter(pairs, lambda p: p.startswith(name + ":"))
    letter = F.substring_index(F.element_at(hit, 1), ":", -1)
    mapped = None
    for k, v in letters.items():
        mapped = (F.when(letter == k, v) if mapped is None else mapped.when(letter == k, v))
    return F.when(F.size(hit) > 0, mapped)


def cvss_vector_consistency(impact: DataFrame) -> DataFrame:
    """Metric rows whose vector string disagrees with the separate metric columns."""
    parts = F.split(F.col("vector_string"), "/")
    pairs = F.when(F.element_at(parts, 1).startswith("CVSS:"),
                   F.slice(parts, 2, 1 << 20)).otherwise(parts)
    v2 = F.col("version") == F.lit(2.0).cast("decimal(3,1)")
    checks = []
    for col, name, letters in VECTOR_FIELDS:
        if col == "authentication":
            vv = F.when(v2, _vector_value(F.col("_pairs"), "Au", VECTOR_LETTERS["Au"])).otherwise(
                _vector_value(F.col("_pairs"), "PR", VECTOR_LETTERS["PR"]))
        else:
            vv = _vector_value(F.col("_pairs"), name, VECTOR_LETTERS[letters])
        checks.append(F.struct(F.lit(col).alias("field"), vv.alias("vector_value"),
                               F.col(col).alias("column_value")))
    return (impact.select("cve_id", "version", *[c for c, _, _ in VECTOR_FIELDS],
                          pairs.alias("_pairs"))
            .select("cve_id", "version", F.explode(F.array(*checks)).alias("c"))
            .where(~F.col("c.vector_value").eqNullSafe(F.col("c.column_value")))
            .select("cve_id", "version", "c.field", "c.vector_value", "c.column_value"))


def severity_band(version: Column, score: Column) -> Column:
    """The rating band of a base score: v2 has three bands, v3 five."""
    v2 = version == F.lit(2.0).cast("decimal(3,1)")
    s = score.cast("double")
    in_range = (s >= 0.0) & (s <= 10.0)
    v2_band = F.when(s < 4.0, "LOW").when(s < 7.0, "MEDIUM").otherwise("HIGH")
    v3_band = (F.when(s == 0.0, "NONE").when(s < 4.0, "LOW").when(s < 7.0, "MEDIUM")
               .when(s < 9.0, "HIGH").otherwise("CRITICAL"))
    return F.when(in_range, F.when(v2, v2_band).otherwise(v3_band))


def severity_score_consistency(impact: DataFrame) -> DataFrame:
    """Rows whose severity label is not the band of their base score."""
    expected = severity_band(F.col("version"), F.col("base_score"))
    return (impact.where(F.col("base_severity").isNotNull())
            .select("cve_id", "version", "base_score", "base_severity",
                    expected.alias("expected_severity"))
            .where(~F.col("base_severity").eqNullSafe(F.col("expected_severity"))))


SEVERITY_SCORE_CONSISTENCY_SQL = """
SELECT cve_id, version, base_score, base_severity, expected_severity FROM (
  SELECT *, CASE WHEN base_score < 0 OR base_score > 10 THEN NULL
                 WHEN version = 2.0 THEN CASE WHEN base_score < 4 THEN 'LOW'
                      WHEN base_score < 7 THEN 'MEDIUM' ELSE 'HIGH' END
                 ELSE CASE WHEN base_score = 0 THEN 'NONE' WHEN base_score < 4 THEN 'LOW'
                      WHEN base_score < 7 THEN 'MEDIUM' WHEN base_score < 9 THEN 'HIGH'
                      ELSE 'CRITICAL' END END AS expected_severity
  FROM cve_impact WHERE base_severity IS NOT NULL)
WHERE expected_severity IS DISTINCT FROM base_severity
"""


def assemble_cve_documents(tables: dict[str, DataFrame]) -> DataFrame:
    """One nested document per CVE with its sorted child rows (empty arrays when none)."""
    specs = {
        "descriptions": ("cve_description", ["lang", "value"]),
        "metrics": ("cve_impact", ["version", "base_score", "base_severity", "vector_string"]),
        "cpe": ("cve_cpe", ["match_criteria_id", "cpe23_uri", "flag_vulnerable"]),
        "refs": ("cve_references", ["url", "source"]),
    }
    docs = tables["cves"].select("id", "published_at", "last_modified_at", "source_identifier",
                                 "vuln_status")
    for name, (tbl, cols) in specs.items():
        child = (tables[tbl].groupBy(F.col("cve_id").alias("id"))
                 .agg(F.array_sort(F.collect_list(F.struct(*cols))).alias(name)))
        docs = docs.join(child, "id", "left")
    for name, (tbl, cols) in specs.items():
        dtype = docs.schema[name].dataType.simpleString()
        docs = docs.withColumn(name, F.coalesce(F.col(name), F.array().cast(dtype)))
    return docs


def orphan_children(tables: dict[str, DataFrame]) -> DataFrame:
    """Per child table and CVE id, the rows whose CVE has no header row."""
    ids = tables["cves"].select(F.col("id").alias("cve_id"))
    out = None
    for t in CHILD_TABLES:
        part = (tables[t].select("cve_id").join(ids, "cve_id", "left_anti")
                .groupBy("cve_id").agg(F.count(F.lit(1)).alias("n_rows"))
                .select(F.lit(t).alias("tbl"), "cve_id", "n_rows"))
        out = part if out is None else out.unionByName(part)
    return out


ORPHAN_CHILDREN_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS tbl, cve_id, count(*) AS n_rows FROM {t} "
    f"WHERE cve_id NOT IN (SELECT id FROM cves) GROUP BY cve_id" for t in CHILD_TABLES)


# ------------------------------------------------------------------- jobs

@job
def run_status_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Stored CVEs per analysis status, in declared order."""
    return status_distribution(read_table(spark, root, "cves"))


@job
def run_cves_per_source(spark: SparkSession, root: str) -> DataFrame:
    """Profile of each assigning authority."""
    return cves_per_source(read_table(spark, root, "cves"), read_table(spark, root, "cve_impact"))


@job
def run_monthly_published(spark: SparkSession, root: str) -> DataFrame:
    """Monthly publication counts with a running total."""
    return monthly_published(read_table(spark, root, "cves"))


@job
def run_score_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Base score distribution per CVSS version."""
    return score_histogram(read_table(spark, root, "cve_impact"))


@job
def run_cvss_version_mix(spark: SparkSession, root: str) -> DataFrame:
    """CVEs per combination of scored CVSS versions."""
    return cvss_version_mix(read_table(spark, root, "cves"), read_table(spark, root, "cve_impact"))


@job
def run_reference_host_counts(spark: SparkSession, root: str) -> DataFrame:
    """CVEs and links per referenced host."""
    return reference_host_counts(read_table(spark, root, "cve_references"))


@job
def run_cpe_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every stored CPE name split into its eleven fields."""
    return cpe_fields(read_table(spark, root, "cve_cpe"))


@job
def run_severity_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Severity distribution per publication year."""
    return severity_by_year(read_table(spark, root, "cves"), read_table(spark, root, "cve_impact"))


@job
def run_severity_trend_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Monthly severity mix per assigning authority."""
    return severity_trend_by_source(read_table(spark, root, "cves"), read_table(spark, root, "cve_impact"))


@job
def run_attack_vector_by_severity(spark: SparkSession, root: str) -> DataFrame:
    """Newest-version attack vector against severity."""
    return attack_vector_by_severity(read_table(spark, root, "cve_impact"))


@job
def run_product_cve_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (vulnerable) CVEs per vendor and product."""
    return product_cve_counts(read_table(spark, root, "cve_cpe"))


@job
def run_vendor_product_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Product names shared by several vendors."""
    return vendor_product_conflicts(read_table(spark, root, "cve_cpe"))


@job
def run_missing_english_description(spark: SparkSession, root: str) -> DataFrame:
    """CVEs the top-ten reports leave out for lack of an English description."""
    return missing_english_description(read_table(spark, root, "cves"),
                                       read_table(spark, root, "cve_description"))


@job
def run_duplicate_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """English description texts shared by several CVEs."""
    return duplicate_descriptions(read_table(spark, root, "cve_description"))


@job
def run_criteria_to_cves(spark: SparkSession, root: str) -> DataFrame:
    """Index from match criterion to the CVEs using it."""
    return criteria_to_cves(read_table(spark, root, "cve_cpe"))


@job
def run_cvss_vector_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Metric rows whose vector string and metric columns disagree."""
    return cvss_vector_consistency(read_table(spark, root, "cve_impact"))


@job
def run_severity_score_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Metric rows whose severity is not their score's band."""
    return severity_score_consistency(read_table(spark, root, "cve_impact"))


@job
def run_assemble_cve_documents(spark: SparkSession, root: str,
                               out_dir: str | None = None) -> DataFrame:
    """Nested document per CVE; also written as JSON lines to ``out_dir``."""
    docs = assemble_cve_documents(read_stored(spark, root))
    target = out_dir or run_dir(spark, "cve_documents")
    docs.write.options(**JSON_TIMES).json(target)
    return spark.read.schema(docs.schema).options(**JSON_TIMES).json(target)


@job
def run_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Constraint violations of the five stored tables."""
    return stored_violations(read_stored(spark, root))


@job
def run_orphan_children(spark: SparkSession, root: str) -> DataFrame:
    """Child rows without a header row, per table and CVE."""
    return orphan_children(read_stored(spark, root))
