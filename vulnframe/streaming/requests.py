"""Streaming over the request log: delivery without repeats, and hourly route counts.

The log ships some rows twice, and its files can come in any order. So no watermark
decides what is kept: each micro-batch removes the requests that earlier batches
delivered, which it looks up among the times that the batch covers, and commits the new
ones under its own number. A batch that is repeated after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..plans.usage import route_family
from ..schemas import API_REQUESTS
from ..session import job, run_dir
from ..sources.tables import TableStore
from .source import table_stream

COUNTS = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("route_family", T.StringType()),
    T.StructField("n_requests", T.LongType()),
])


class Delivery:
    """Adds each micro-batch's new requests, and their hourly counts, to a store."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = TableStore(spark, root, {"requests": API_REQUESTS, "counts": COUNTS})

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        label = f"batch-{epoch_id}"
        if self.store.is_committed(label):
            return
        since, until = batch.agg(F.min("requested_at"), F.max("requested_at")).first()
        if since is None:
            return
        known = (self.store.all_versions("requests")
                 .where(F.col("requested_at").between(F.lit(since), F.lit(until))).select("request_id"))
        new = batch.dropDuplicates(["request_id"]).join(known, "request_id", "left_anti").persist()
        try:
            counts = (new.groupBy(F.date_trunc("hour", "requested_at").alias("window_start"),
                                  route_family(F.col("route")).alias("route_family"))
                      .agg(F.count(F.lit(1)).alias("n_requests")))
            self.store.write_version(label, {"requests": new.select(*API_REQUESTS.names),
                                             "counts": counts})
        finally:
            new.unpersist()


def _deliver(spark: SparkSession, source: str, root: str, checkpoint: str,
             files_per_batch: int | None) -> TableStore:
    delivery = Delivery(spark, root)
    q = (table_stream(spark, source, API_REQUESTS, files_per_batch)
         .writeStream.foreachBatch(delivery).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return delivery.store


def deliver_requests(spark: SparkSession, source: str, root: str, checkpoint: str,
                     files_per_batch: int | None = 1) -> DataFrame:
    """Every distinct request of the log once, whatever order its files come in."""
    return _deliver(spark, source, root, checkpoint, files_per_batch).all_versions("requests")


def hourly_request_counts(spark: SparkSession, source: str, root: str, checkpoint: str,
                          files_per_batch: int | None = 1) -> DataFrame:
    """Distinct requests per UTC hour and route family, from the log as a stream."""
    counts = _deliver(spark, source, root, checkpoint, files_per_batch).all_versions("counts")
    return counts.groupBy("window_start", "route_family").agg(F.sum("n_requests").alias("n_requests"))


@job
def run_stream_dedup_requests(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Every logged request exactly once, delivered through a streaming sink."""
    work = work or run_dir(spark, "stream_requests")
    return deliver_requests(spark, f"{root}/api_requests.parquet", f"{work}/sink",
                            f"{work}/checkpoint", files_per_batch=None)


@job
def run_stream_request_counts(spark: SparkSession, root: str,
                              work: str | None = None) -> DataFrame:
    """Hourly request counts per route family from the streamed log."""
    work = work or run_dir(spark, "stream_counts")
    return hourly_request_counts(spark, f"{root}/api_requests.parquet", f"{work}/counts",
                                 f"{work}/checkpoint", files_per_batch=None)
