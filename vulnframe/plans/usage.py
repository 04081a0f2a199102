"""Usage of the report service, from its request log.

The log ships some requests twice (identical rows) and some out of time order;
every count here is over distinct ``request_id`` and days are UTC days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import job
from ..sources.tables import read_table


def route_family(route: Column) -> Column:
    """'/cve/' for lookups, else the route as logged."""
    return F.when(route.startswith("/cve/"), F.lit("/cve/")).otherwise(route)


def request_daily_counts(requests: DataFrame) -> DataFrame:
    """Requests and clients per UTC day and route family."""
    return (requests.groupBy(F.to_date("requested_at").alias("day"),
                             route_family(F.col("route")).alias("route_family"))
            .agg(F.countDistinct("request_id").alias("n_requests"),
                 F.countDistinct("client_addr").alias("n_clients")))


REQUEST_DAILY_COUNTS_SQL = """
SELECT CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day,
       CASE WHEN starts_with(route, '/cve/') THEN '/cve/' ELSE route END AS route_family,
       count(DISTINCT request_id) AS n_requests, count(DISTINCT client_addr) AS n_clients
FROM api_requests GROUP BY 1, 2
"""


def lookups(requests: DataFrame) -> DataFrame:
    """Distinct lookup requests with a logged id."""
    return (requests.where(F.col("route").startswith("/cve/") & F.col("cve_id").isNotNull())
            .dropDuplicates(["request_id"]))


def top_requested_cves(requests: DataFrame, k: int = 10) -> DataFrame:
    """The k ids most often requested through the lookup route, as typed."""
    return (lookups(requests).groupBy(F.col("cve_id").alias("requested_cve"))
            .agg(F.count(F.lit(1)).alias("n_requests"))
            .orderBy(F.col("n_requests").desc(), F.col("requested_cve").asc())
            .limit(k))


TOP_REQUESTED_CVES_SQL = """
SELECT cve_id AS requested_cve, count(*) AS n_requests
FROM (SELECT DISTINCT request_id, cve_id FROM api_requests
      WHERE starts_with(route, '/cve/') AND cve_id IS NOT NULL)
GROUP BY 1 ORDER BY 2 DESC, 1 ASC LIMIT 10
"""


def approx_daily_distinct_lookups(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day, an estimate (HyperLogLog++) of distinct ids requested by lookup."""
    return (requests.where(F.col("route").startswith("/cve/") & F.col("cve_id").isNotNull())
            .groupBy(F.to_date("requested_at").alias("day"))
            .agg(F.approx_count_distinct("cve_id", rsd).cast("double").alias("n_ids")))


@job
def run_request_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily requests and clients per route family."""
    return request_daily_counts(read_table(spark, root, "api_requests"))


@job
def run_top_requested_cves(spark: SparkSession, root: str) -> DataFrame:
    """The ten most requested CVE ids."""
    return top_requested_cves(read_table(spark, root, "api_requests"))


@job
def run_approx_daily_distinct_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct looked-up ids per day."""
    return approx_daily_distinct_lookups(read_table(spark, root, "api_requests"))
