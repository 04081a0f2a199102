"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import run_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table under ``root``. Python workers get small batches, as texts can be very long.

    Workers on this machine find the package where the driver has it, also if it isn't installed.
    """
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "16m")
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the shared folder and read again.

    This cuts their lineage; unlike with a checkpoint, Spark then knows their size and
    reads only the columns that are asked for.
    """
    path = run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def remainder(key: Column, modulus: int) -> Column:
    """crc32 of a key's decimal text modulo ``modulus``: a fixed split into folds (null key: 0)."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % modulus, F.lit(0))


def running_total(rows: DataFrame, block: str, amount: str, into: str) -> DataFrame:
    """Add ``into``: the sum of ``amount`` over all rows with a smaller ``block`` (unique, not null).

    Sums are taken within spans of 4096 blocks and over the spans' totals, so one
    task never holds more than a small share of the rows.
    """
    span = F.floor(F.col(block) / 4096)
    before = Window.orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = (rows.groupBy(span.alias("_span")).agg(F.sum(amount).alias("_sum"))
             .select("_span", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_base")))
    within = Window.partitionBy("_span").orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_span", span).join(spans, "_span")
            .withColumn(into, F.col("_base") + F.coalesce(F.sum(amount).over(within), F.lit(0)))
            .drop("_span", "_base"))
