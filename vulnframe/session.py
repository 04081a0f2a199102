"""Session conventions shared by every job.

All feed and stored times are UTC instants, so every job pins the session time
zone to UTC before it builds a plan. Jobs that write intermediate or output
tables place them under the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (calendar days and months are UTC days)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def job(fn):
    """Decorate a ``(spark, root, ...)`` job so it always runs in UTC."""

    @functools.wraps(fn)
    def wrapper(spark: SparkSession, *args, **kwargs):
        use_utc(spark)
        return fn(spark, *args, **kwargs)

    return wrapper


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint folder).
    When neither is set, as in local tests, a folder beside the session's warehouse
    folder is chosen and registered as the checkpoint folder.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:
            value = None
    if not value:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        value = warehouse.rstrip("/") + "_checkpoints"
        spark.conf.set("spark.checkpoint.dir", value)
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Cut a long lineage (iterative jobs) with a reliable checkpoint."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
