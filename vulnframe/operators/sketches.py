"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

All run as single-pass, map-side combined aggregates: HyperLogLog++ for
distinct counts and the Greenwald-Khanna summary behind ``percentile_approx``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cpe import report_product
from ..session import job
from ..sources.tables import read_table


def approx_distinct_products(cpe: DataFrame, rsd: float = 0.007) -> DataFrame:
    """Estimated number of distinct product names.

    HyperLogLog++ with 2^15 registers: standard error about 0.6%, so the 2%
    bound holds at 3.5 standard errors; more registers cost time in every task.
    """
    return cpe.agg(F.approx_count_distinct(report_product(F.col("cpe23_uri")), rsd)
                   .cast("double").alias("n_products"))


def approx_score_quantiles(impact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of base scores per version (rank error 1/accuracy)."""
    q = F.percentile_approx(F.col("base_score").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (impact.where(F.col("base_score").isNotNull())
            .groupBy("version").agg(q.alias("q"))
            .select("version", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def heavy_products(cpe: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Product names holding at least ``min_share`` of all CPE rows, with shares.

    Counts per product combine map-side, so only one partial count per product
    and task is shuffled; the total is a one-row aggregate joined by broadcast.
    The shares are exact, which is within any tolerance an estimate would need.
    """
    counts = cpe.groupBy(report_product(F.col("cpe23_uri")).alias("product")).agg(
        F.count(F.lit(1)).alias("n"))
    total = cpe.agg(F.count(F.lit(1)).alias("_total"), F.lit(1).alias("_k"))
    return (counts.withColumn("_k", F.lit(1))
            .join(F.broadcast(total), "_k")
            .select("product", (F.col("n") / F.col("_total")).alias("share"))
            .where(F.col("share") >= min_share))


@job
def run_approx_distinct_products(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct product names in cve_cpe."""
    return approx_distinct_products(read_table(spark, root, "cve_cpe"))


@job
def run_approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate base score quantiles per version."""
    return approx_score_quantiles(read_table(spark, root, "cve_impact"))


@job
def run_approx_heavy_products(spark: SparkSession, root: str) -> DataFrame:
    """Products holding at least one percent of all CPE rows."""
    return heavy_products(read_table(spark, root, "cve_cpe"))
