"""The report service's queries as DataFrame functions.

One lookup and five reports, plus the blocks they rank on. Each report is a
lazy DataFrame; ``run_*`` functions read the stored tables under a folder and
call them with the service's defaults. Reference SQL for each query sits beside
it, so the tests can compare the two.

Scale notes
- The newest version per CVE is a map-side-combined aggregate (see ``ranking``).
- The top-ten reports rank on ids and scores only; the long English text joins
  only the ten winners (a broadcast bounded by ``k``), never the full ranking.
- Report predicates stay on bare columns so they reach the Parquet scans.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cpe import report_product
from ..schemas import SEVERITY
from ..session import job
from ..sources.tables import read_table
from .ranking import domain_position, newest_score, newest_version

CUTOFF = "2024-05-01T00:00:00Z"
DEFAULT_MIN = "1970-01-01"
DEFAULT_MAX = "9999-12-31"
DEFAULT_LOOKUP = "CVE-2023-0000017"

LATEST_METRIC_COLUMNS = [
    "version", "base_score", "base_severity", "vector_string", "access_vector",
    "access_complexity", "authentication", "confidentiality_impact", "integrity_impact",
    "availability_impact", "exploitability_score", "impact_score",
]

_BOUND = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})"
                    r"(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,9}))?)?)?")


def parse_bound(text: str) -> dt.datetime:
    """A report window bound: ISO date (midnight UTC) or date-time that exists.

    Raises ValueError for anything else, so a bad bound is an error rather than
    an empty report.
    """
    m = _BOUND.fullmatch(text or "")
    if not m:
        raise ValueError(f"not an ISO date or date-time: {text!r}")
    y, mo, d, h, mi, s, frac = m.groups()
    micro = int((frac or "0")[:6].ljust(6, "0"))
    return dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), micro,
                       tzinfo=dt.timezone.utc)


def ts_lit(value: str | dt.datetime) -> Column:
    """A timestamp literal that does not depend on the session time zone."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        value = value.astimezone(dt.timezone.utc).isoformat()
    return F.lit(value).cast("timestamp")


def before_cutoff(cves: DataFrame, cutoff: str | dt.datetime = CUTOFF) -> DataFrame:
    return cves.where(F.col("published_at") < ts_lit(cutoff)).select(F.col("id").alias("cve_id"))


# ------------------------------------------------------------------ Q1 lookup

def cve_lookup(cves: DataFrame, cve_id: str = DEFAULT_LOOKUP) -> DataFrame:
    """The stored header of one CVE by exact id; a miss is an empty result."""
    return (cves.where(F.col("id") == F.lit(cve_id))
            .select(F.col("id").alias("cve_id"), "published_at", "last_modified_at",
                    "source_identifier", "vuln_status"))


CVE_LOOKUP_SQL = """
SELECT id AS cve_id, published_at, last_modified_at, source_identifier, vuln_status
FROM cves WHERE id = 'CVE-2023-0000017'
"""


# -------------------------------------------------------- Q2 severity counts

def severity_counts(cves: DataFrame, impact: DataFrame,
                    cutoff: str | dt.datetime = CUTOFF) -> DataFrame:
    """CVEs before the cutoff per severity of their newest scored version, in no order."""
    rated = newest_version(impact, ["version", "base_severity"],
                           F.col("base_severity").isNotNull())
    return (rated.join(before_cutoff(cves, cutoff), "cve_id", "left_semi")
            .groupBy(F.col("base_severity").alias("severity"))
            .agg(F.count(F.lit(1)).alias("count")))


def severity_distribution(cves: DataFrame, impact: DataFrame,
                          cutoff: str | dt.datetime = CUTOFF) -> DataFrame:
    """CVEs published before the cutoff per severity of their newest scored version.

    Rows without a severity are dropped before ranking, so an older version's
    severity counts when the newest has none. Rows follow the domain order.
    """
    pos = domain_position(F.col("severity"), SEVERITY)
    return severity_counts(cves, impact, cutoff).orderBy((pos == 0).asc(), pos.asc(), F.col("severity").asc())


SEVERITY_DISTRIBUTION_SQL = """
WITH ranked AS (
  SELECT i.cve_id, i.base_severity,
         row_number() OVER (PARTITION BY i.cve_id ORDER BY i.version DESC) AS rn
  FROM cves c JOIN cve_impact i ON c.id = i.cve_id
  WHERE c.published_at < TIMESTAMPTZ '2024-05-01 00:00:00+00' AND i.base_severity IS NOT NULL)
SELECT base_severity AS severity, count(*) AS count FROM ranked WHERE rn = 1 GROUP BY 1
"""


# ------------------------------------------------------- Q3 worst products

def product_counts(cves: DataFrame, cpe: DataFrame,
                   cutoff: str | dt.datetime = CUTOFF) -> DataFrame:
    """CPE rows of CVEs before the cutoff per product name (``product``, ``n``), in no order.

    A CVE without CPE rows adds one to the null product, as an outer join
    would. Written as a semi join plus an anti join rather than an outer join:
    the CPE side (where one CVE can hold a tenth of all rows) stays on the side
    adaptive execution may split when a key is skewed.
    """
    ids = before_cutoff(cves, cutoff)
    named = (cpe.select("cve_id", "cpe23_uri").join(ids, "cve_id", "left_semi")
             .groupBy(report_product(F.col("cpe23_uri")).alias("product"))
             .agg(F.count(F.lit(1)).alias("n")))
    unnamed = (ids.join(cpe.select("cve_id"), "cve_id", "left_anti")
               .agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") > 0)
               .select(F.lit(None).cast("string").alias("product"), "n"))
    return named.unionByName(unnamed)


def worst_products(cves: DataFrame, cpe: DataFrame, cutoff: str | dt.datetime = CUTOFF,
                   k: int = 10) -> DataFrame:
    """The k product names with the most CPE rows among CVEs before the cutoff."""
    return (product_counts(cves, cpe, cutoff)
            .orderBy(F.col("n").desc(), F.col("product").asc_nulls_last())
            .limit(k)
            .select("product", F.col("n").alias("number_of_known_vulnerabilities")))


WORST_PRODUCTS_SQL = """
SELECT CASE WHEN cp.cve_id IS NULL THEN NULL ELSE split_part(cp.cpe23_uri, ':', 5) END AS product,
       count(*) AS number_of_known_vulnerabilities
FROM cves c LEFT JOIN cve_cpe cp ON c.id = cp.cve_id
WHERE c.published_at < TIMESTAMPTZ '2024-05-01 00:00:00+00'
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 10
"""


# ------------------------------------------------ Q4 / Q5 top-ten by score

def english_descriptions(desc: DataFrame) -> DataFrame:
    """One English description per CVE (the smallest text if a key repeats)."""
    return (desc.where(F.col("lang") == "en")
            .groupBy("cve_id").agg(F.min("value").alias("description")))


def top_scored(cves: DataFrame, impact: DataFrame, desc: DataFrame, score: str,
               min_published_at: str | dt.datetime = DEFAULT_MIN,
               max_published_at: str | dt.datetime = DEFAULT_MAX,
               cutoff: str | dt.datetime = CUTOFF, k: int = 10) -> DataFrame:
    """k CVEs with the highest ``score`` in their newest version, with English text.

    Candidates: published in [min, max] and before the cutoff, with an 'en'
    description. The newest version is taken regardless of nulls and the CVE is
    dropped when that row's score is null. Ties go to the smaller id.
    """
    lo = parse_bound(min_published_at) if isinstance(min_published_at, str) else min_published_at
    hi = parse_bound(max_published_at) if isinstance(max_published_at, str) else max_published_at
    pub = F.col("published_at")
    cand = (cves.where((pub >= ts_lit(lo)) & (pub <= ts_lit(hi)) & (pub < ts_lit(cutoff)))
            .select(F.col("id").alias("cve_id"))
            .join(desc.where(F.col("lang") == "en").select("cve_id"), "cve_id", "left_semi"))
    ranked = (newest_score(impact, score)
              .where(F.col(score).isNotNull())
              .join(cand, "cve_id", "left_semi"))
    top = ranked.orderBy(F.col(score).desc(), F.col("cve_id").asc()).limit(k)
    # The winners are at most k rows: broadcasting them is bounded by k, and the
    # ranking is computed once, here.
    texts = (desc.where(F.col("lang") == "en").select("cve_id", "value")
             .join(F.broadcast(top), "cve_id")
             .groupBy("cve_id", score).agg(F.min("value").alias("description")))
    return (texts.orderBy(F.col(score).desc(), F.col("cve_id").asc())
            .select(F.col("cve_id").alias("cve"), "description", score))


def highest_impact(cves, impact, desc, min_published_at=DEFAULT_MIN,
                   max_published_at=DEFAULT_MAX, k=10):
    return top_scored(cves, impact, desc, "impact_score", min_published_at, max_published_at, k=k)


def highest_exploitability(cves, impact, desc, min_published_at=DEFAULT_MIN,
                           max_published_at=DEFAULT_MAX, k=10):
    return top_scored(cves, impact, desc, "exploitability_score", min_published_at,
                      max_published_at, k=k)


def _top_scored_sql(score: str) -> str:
    return f"""
WITH latest AS (
  SELECT cve_id, {score},
         row_number() OVER (PARTITION BY cve_id ORDER BY version DESC) AS rn
  FROM cve_impact),
en AS (SELECT cve_id, min(value) AS description FROM cve_description WHERE lang = 'en'
       GROUP BY cve_id)
SELECT c.id AS cve, en.description, l.{score}
FROM cves c JOIN en ON en.cve_id = c.id JOIN latest l ON l.cve_id = c.id AND l.rn = 1
WHERE c.published_at BETWEEN TIMESTAMPTZ '1970-01-01 00:00:00+00'
                         AND TIMESTAMPTZ '9999-12-31 00:00:00+00'
  AND c.published_at < TIMESTAMPTZ '2024-05-01 00:00:00+00'
  AND l.{score} IS NOT NULL
ORDER BY l.{score} DESC, c.id ASC LIMIT 10
"""


HIGHEST_IMPACT_SQL = _top_scored_sql("impact_score")
HIGHEST_EXPLOITABILITY_SQL = _top_scored_sql("exploitability_score")


# ------------------------------------------------------- Q6 attack vectors

def attack_vector_counts(cves: DataFrame, impact: DataFrame,
                         cutoff: str | dt.datetime = CUTOFF) -> DataFrame:
    """CVEs before the cutoff per attack vector of their newest version that has one, in no order."""
    rated = newest_version(impact, ["version", "access_vector"],
                           F.col("access_vector").isNotNull())
    return (rated.join(before_cutoff(cves, cutoff), "cve_id", "left_semi")
            .groupBy(F.col("access_vector").alias("attack_vector"))
            .agg(F.count(F.lit(1)).alias("usage")))


def top_attack_vectors(cves: DataFrame, impact: DataFrame, cutoff: str | dt.datetime = CUTOFF,
                       k: int = 10) -> DataFrame:
    """The k most frequent attack vectors of CVEs before the cutoff."""
    return (attack_vector_counts(cves, impact, cutoff)
            .orderBy(F.col("usage").desc(), F.col("attack_vector").asc())
            .limit(k))


TOP_ATTACK_VECTORS_SQL = """
WITH ranked AS (
  SELECT i.cve_id, i.access_vector,
         row_number() OVER (PARTITION BY i.cve_id ORDER BY i.version DESC) AS rn
  FROM cves c JOIN cve_impact i ON c.id = i.cve_id
  WHERE c.published_at < TIMESTAMPTZ '2024-05-01 00:00:00+00' AND i.access_vector IS NOT NULL)
SELECT access_vector AS attack_vector, count(*) AS usage FROM ranked WHERE rn = 1
GROUP BY 1 ORDER BY 2 DESC, 1 ASC LIMIT 10
"""


# ---------------------------------------------------------- related blocks

def latest_metrics(impact: DataFrame) -> DataFrame:
    """Per CVE, its impact row of the highest version, as stored (no fallback)."""
    return newest_version(impact, LATEST_METRIC_COLUMNS)


LATEST_METRICS_SQL = """
SELECT cve_id, version, base_score, base_severity, vector_string, access_vector,
       access_complexity, authentication, confidentiality_impact, integrity_impact,
       availability_impact, exploitability_score, impact_score
FROM (SELECT *, row_number() OVER (PARTITION BY cve_id ORDER BY version DESC) AS rn
      FROM cve_impact) WHERE rn = 1
"""


def recent_critical_cves(cves: DataFrame, impact: DataFrame,
                         as_of: str | dt.datetime = "2024-05-31T00:00:00Z",
                         days: int = 30) -> DataFrame:
    """CVEs published in the ``days`` before ``as_of`` whose newest version is CRITICAL."""
    end = ts_lit(as_of)
    start = end - F.make_dt_interval(F.lit(days))
    newest = (newest_version(impact, ["version", "base_severity", "base_score", "vector_string"])
              .where(F.col("base_severity") == "CRITICAL"))
    recent = cves.where((F.col("published_at") >= start) & (F.col("published_at") < end))
    return (recent.select(F.col("id").alias("cve_id"), "published_at")
            .join(newest, "cve_id")
            .select("cve_id", "published_at", "version", "base_score", "vector_string"))


RECENT_CRITICAL_CVES_SQL = """
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY cve_id ORDER BY version DESC) AS rn FROM cve_impact)
SELECT c.id AS cve_id, c.published_at, l.version, l.base_score, l.vector_string
FROM cves c JOIN latest l ON l.cve_id = c.id AND l.rn = 1
WHERE l.base_severity = 'CRITICAL'
  AND c.published_at >= TIMESTAMPTZ '2024-05-01 00:00:00+00'
  AND c.published_at < TIMESTAMPTZ '2024-05-31 00:00:00+00'
"""


def report_json(report: DataFrame, keys: dict[str, str], order: list[Column]) -> DataFrame:
    """Rank the rows of a top-k report and render each as a JSON object.

    ``keys`` maps output key to column; decimals render as strings with their
    scale (6.4 becomes "6.4") and nulls are written as null. The rank is a
    window over the report's at most k rows.
    """
    from pyspark.sql.window import Window
    types = dict(report.dtypes)
    fields = [(F.col(c).cast("string") if types[c].startswith("decimal") else F.col(c)).alias(k)
              for k, c in keys.items()]
    rank = F.row_number().over(Window.orderBy(*order))
    return report.select(rank.alias("rank"),
                         F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("json"))


def lookup_requests(requests: DataFrame, cves: DataFrame) -> DataFrame:
    """Answer every logged '/cve/' request: the stored header, or a miss."""
    asked = (requests.where(F.col("route").startswith("/cve/"))
             .dropDuplicates(["request_id"])
             .select("request_id", F.col("cve_id").alias("requested_cve")))
    found = cves.select(F.col("id").alias("requested_cve"), "published_at", "last_modified_at",
                        "source_identifier", "vuln_status", F.lit(True).alias("_hit"))
    return (asked.join(found, "requested_cve", "left")
            .select("request_id", "requested_cve", F.coalesce("_hit", F.lit(False)).alias("found"),
                    "published_at", "last_modified_at", "source_identifier", "vuln_status"))


LOOKUP_REQUESTS_SQL = """
WITH asked AS (SELECT DISTINCT request_id, cve_id FROM api_requests WHERE route LIKE '/cve/%')
SELECT a.request_id, a.cve_id AS requested_cve, c.id IS NOT NULL AS found, c.published_at,
       c.last_modified_at, c.source_identifier, c.vuln_status
FROM asked a LEFT JOIN cves c ON c.id = a.cve_id
"""


# ----------------------------------------------------------------- jobs

@job
def run_cve_lookup(spark: SparkSession, root: str, cve_id: str = DEFAULT_LOOKUP) -> DataFrame:
    """Header of one CVE by exact id; an unknown id returns no rows."""
    return cve_lookup(read_table(spark, root, "cves"), cve_id)


@job
def run_severity_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Severity distribution of CVEs published before the cutoff."""
    return severity_distribution(read_table(spark, root, "cves"),
                                 read_table(spark, root, "cve_impact"))


@job
def run_worst_products(spark: SparkSession, root: str) -> DataFrame:
    """Ten products with the most CPE rows among CVEs before the cutoff."""
    return worst_products(read_table(spark, root, "cves"), read_table(spark, root, "cve_cpe"))


@job
def run_highest_impact(spark: SparkSession, root: str, min_published_at: str = DEFAULT_MIN,
                       max_published_at: str = DEFAULT_MAX) -> DataFrame:
    """Ten CVEs with the highest newest-version impact score in a window."""
    return highest_impact(read_table(spark, root, "cves"), read_table(spark, root, "cve_impact"),
                          read_table(spark, root, "cve_description"),
                          min_published_at, max_published_at)


@job
def run_highest_exploitability(spark: SparkSession, root: str,
                               min_published_at: str = DEFAULT_MIN,
                               max_published_at: str = DEFAULT_MAX) -> DataFrame:
    """Ten CVEs with the highest newest-version exploitability score in a window."""
    return highest_exploitability(read_table(spark, root, "cves"),
                                  read_table(spark, root, "cve_impact"),
                                  read_table(spark, root, "cve_description"),
                                  min_published_at, max_published_at)


@job
def run_top_attack_vectors(spark: SparkSession, root: str) -> DataFrame:
    """CVE counts per newest attack vector before the cutoff."""
    return top_attack_vectors(read_table(spark, root, "cves"),
                              read_table(spark, root, "cve_impact"))


@job
def run_latest_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Newest-version impact row per CVE."""
    return latest_metrics(read_table(spark, root, "cve_impact"))


@job
def run_recent_critical_cves(spark: SparkSession, root: str,
                             as_of: str = "2024-05-31T00:00:00Z") -> DataFrame:
    """CVEs of the last thirty days before ``as_of`` rated CRITICAL in their newest version."""
    return recent_critical_cves(read_table(spark, root, "cves"),
                                read_table(spark, root, "cve_impact"), as_of)


@job
def run_export_report_json(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The highest-impact report as JSON objects with the service's key names.

    The objects are also written as JSON lines to ``out_dir`` (by default a
    run folder under the shared folder).
    """
    from ..session import run_dir
    report = run_highest_impact(spark, root)
    rendered = report_json(report, {"cve": "cve", "Description": "description",
                                    "Impact_score": "impact_score"},
                           [F.col("impact_score").desc(), F.col("cve").asc()])
    target = out_dir or run_dir(spark, "report_json")
    rendered.select("json").write.mode("overwrite").text(target)
    return rendered


@job
def run_lookup_requests(spark: SparkSession, root: str) -> DataFrame:
    """Answer every logged CVE lookup in one batch."""
    return lookup_requests(read_table(spark, root, "api_requests"), read_table(spark, root, "cves"))


# ------------------------------------------------- answering logged requests

TOP_TEN_ROUTES = {"/highest_impact": "impact_score",
                  "/highest_exploitability": "exploitability_score"}

_BOUND_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?$"


def bound_time(text: Column) -> Column:
    """A window bound parsed in Spark as ``parse_bound`` does; null when invalid."""
    from ..functions.parsing import feed_time
    return F.when(text.rlike(_BOUND_PATTERN), feed_time(F.regexp_replace(text, " ", "T")))


def _candidates(cves: DataFrame, impact: DataFrame, desc: DataFrame) -> DataFrame:
    """Per top-ten route, every CVE that can appear in its answer, with its score."""
    en = desc.where(F.col("lang") == "en").select("cve_id").distinct()
    base = (cves.select(F.col("id").alias("cve_id"), "published_at")
            .where(F.col("published_at") < ts_lit(CUTOFF))
            .join(en, "cve_id", "left_semi"))
    newest = newest_version(impact, ["version", "impact_score", "exploitability_score"])
    out = None
    for route, score in TOP_TEN_ROUTES.items():
        part = (newest.where(F.col(score).isNotNull())
                .select("cve_id", F.lit(route).alias("route"), F.col(score).alias("score")))
        out = part if out is None else out.unionByName(part)
    return (base.join(out, "cve_id")
            .withColumn("day", F.to_date("published_at"))
            .withColumn("month", F.trunc("day", "month")))


def _top_per(cands: DataFrame, by: str, k: int) -> DataFrame:
    from pyspark.sql.window import Window
    w = Window.partitionBy("route", by).orderBy(F.col("score").desc(), F.col("cve_id").asc())
    return cands.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")


def answer_top_ten_requests(requests: DataFrame, cves: DataFrame, impact: DataFrame,
                            desc: DataFrame, k: int = 10) -> DataFrame:
    """Answer every logged top-ten request with its own publication window.

    Requests share answers by (route, window), so each distinct window is
    answered once. A window's top k is exact but never scans its whole range:
    candidates come from the top k of each full calendar month inside it, the
    top k of each remaining full day, and every candidate of its two boundary
    days, which alone need the exact time test. Requests with an invalid bound
    get no rows, as the service answers them with an error.
    """
    asked = (requests.where(F.col("route").isin(list(TOP_TEN_ROUTES)))
             .dropDuplicates(["request_id"])
             .select("request_id", "route",
                     F.coalesce("min_published_at", F.lit(DEFAULT_MIN)).alias("_lo_text"),
                     F.coalesce("max_published_at", F.lit(DEFAULT_MAX)).alias("_hi_text")))
    asked = (asked.withColumn("lo", bound_time(F.col("_lo_text")))
             .withColumn("hi", bound_time(F.col("_hi_text")))
             .where(F.col("lo").isNotNull() & F.col("hi").isNotNull())
             .select("request_id", "route", "lo", "hi"))
    last = ts_lit(CUTOFF) - F.expr("INTERVAL 1 MICROSECOND")
    windows = (asked.select("route", "lo", "hi").distinct()
               .withColumn("hi_eff", F.least("hi", last))
               .where(F.col("lo") <= F.col("hi_eff"))
               .withColumn("lo_day", F.to_date("lo"))
               .withColumn("hi_day", F.to_date("hi_eff")))
    cands = _candidates(cves, impact, desc)
    span = cands.agg(F.min("day").alias("d0"), F.max("day").alias("d1")).first()
    if span["d0"] is None:
        return _empty_answers(requests.sparkSession)
    # Inner days, clamped to the days that hold candidates at all. Each bound is
    # its own column so the generated code computes it once.
    wkey = ["route", "lo", "hi"]
    w = (windows
         .withColumn("a", F.greatest(F.date_add("lo_day", 1), F.lit(span["d0"])))
         .withColumn("b", F.least(F.date_sub("hi_day", 1), F.lit(span["d1"])))
         .withColumn("fm_start", F.when(F.dayofmonth("a") == 1, F.col("a"))
                     .otherwise(F.add_months(F.trunc("a", "month"), 1)))
         .withColumn("fm_end", F.when(F.col("b") == F.last_day("b"), F.trunc("b", "month"))
                     .otherwise(F.add_months(F.trunc("b", "month"), -1)))
         .withColumn("has_months", (F.col("a") <= F.col("b"))
                     & (F.col("fm_start") <= F.col("fm_end")))
         .withColumn("head_end", F.date_sub("fm_start", 1))
         .withColumn("tail_start", F.date_add(F.last_day("fm_end"), 1)))
    no_days = F.array().cast("array<date>")
    w = w.select(
        *wkey, "hi_eff", "lo_day", "hi_day",
        F.when(F.col("has_months"),
               F.sequence("fm_start", "fm_end", F.expr("INTERVAL 1 MONTH"))).alias("_months"),
        F.when(F.col("has_months"),
               F.concat(F.when(F.col("a") <= F.col("head_end"), F.sequence("a", "head_end"))
                        .otherwise(no_days),
                        F.when(F.col("tail_start") <= F.col("b"), F.sequence("tail_start", "b"))
                        .otherwise(no_days)))
        .otherwise(F.when(F.col("a") <= F.col("b"), F.sequence("a", "b"))).alias("_days"))
    by_month = (w.select(*wkey, F.explode("_months").alias("month"))
                .join(_top_per(cands, "month", k), ["route", "month"]))
    by_day = (w.select(*wkey, F.explode("_days").alias("day"))
              .join(_top_per(cands, "day", k), ["route", "day"]))
    edges = (w.select(*wkey, "hi_eff", F.explode(F.array_distinct(F.array("lo_day", "hi_day")))
                      .alias("day"))
             .join(cands, ["route", "day"])
             .where((F.col("published_at") >= F.col("lo"))
                    & (F.col("published_at") <= F.col("hi_eff"))))
    cols = [*wkey, "cve_id", "score"]
    pooled = by_month.select(*cols).unionByName(by_day.select(*cols)).unionByName(
        edges.select(*cols))
    from pyspark.sql.window import Window
    rank = F.row_number().over(Window.partitionBy(*wkey).orderBy(F.col("score").desc(),
                                                                 F.col("cve_id").asc()))
    answers = pooled.withColumn("rank", rank).where(F.col("rank") <= k)
    texts = (desc.where(F.col("lang") == "en").select("cve_id", "value")
             .join(answers.select("cve_id").distinct(), "cve_id", "left_semi")
             .groupBy("cve_id").agg(F.min("value").alias("description")))
    return (asked.join(answers, wkey).join(texts, "cve_id")
            .select("request_id", F.col("rank").cast("int").alias("rank"),
                    F.col("cve_id").alias("cve"), "description", "score"))


def _empty_answers(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "request_id bigint, rank int, cve string, description string, score decimal(3,1)")


@job
def run_answer_top_ten_requests(spark: SparkSession, root: str) -> DataFrame:
    """Answers to every logged highest-impact and highest-exploitability request."""
    return answer_top_ten_requests(read_table(spark, root, "api_requests"),
                                   read_table(spark, root, "cves"),
                                   read_table(spark, root, "cve_impact"),
                                   read_table(spark, root, "cve_description"))
