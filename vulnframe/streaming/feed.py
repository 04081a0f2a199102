"""Streaming over landed page files: incremental loads, crawl progress, gaps, alerts.

Each job reads ``feed_files`` as a file stream with a checkpoint, so a restart
resumes after the last committed micro-batch and never re-reads a file. Work
per micro-batch runs in ``foreachBatch``; every output is written to a folder
named by the batch id and committed only after it is complete, so a
micro-batch Spark repeats after a failure has no further effect.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.normalize import (ARRIVAL, CHILD_COLUMNS, HEADER_COLUMNS, feed_children,
                                   feed_records, metric_fields, metric_items, record_occurrences)
from ..operators.upsert import last_wins
from ..operators.validate import accepted, with_violations
from ..plans.ingest import landing_facts, summarize_landings
from ..plans.loads import VALUE_COLUMNS
from ..schemas import FEED_FILES, KEYS, TABLES
from ..session import job, run_dir
from ..sources.feed import bad_landings, missing_offsets
from ..sources.tables import JSON_TIMES, TableStore, read_stored
from .source import table_stream

ARRIVAL_TYPE = T.StructType([
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("crawl_id", T.LongType()),
    T.StructField("start_index", T.LongType()),
    T.StructField("record_pos", T.IntegerType()),
    T.StructField("item_pos", T.IntegerType()),
])

STREAM_SCHEMAS = {t: T.StructType(s.fields + [T.StructField("_arrival", ARRIVAL_TYPE)])
                  for t, s in TABLES.items()}


def _epoch_version(epoch_id: int) -> str:
    return f"{epoch_id:012d}"


def _batch_time(batch: DataFrame) -> dt.datetime | None:
    return batch.agg(F.max("landed_at").alias("t")).first()["t"]


def _arrival(with_item: bool) -> F.Column:
    item = F.col("item_pos") if with_item else F.lit(None).cast("int")
    return F.struct(*[F.col(c) for c in ARRIVAL], item.alias("item_pos"))


def stream_batch_rows(accepted_occ: DataFrame) -> dict[str, DataFrame]:
    """Per table, the last arrival per key in one micro-batch, with its arrival."""
    rows = {"cves": feed_records(accepted_occ).withColumn("_arrival", _arrival(False))}
    for tbl in CHILD_COLUMNS:
        rows[tbl] = (feed_children(accepted_occ, tbl, keep_arrival=True)
                     .withColumn("_arrival", _arrival(True)))
    out = {}
    for t, df in rows.items():
        out[t] = last_wins(df, KEYS[t], ["_arrival"], VALUE_COLUMNS[t] + ["_arrival"])
    return out


class StreamedTables:
    """The five tables as a snapshot and the rows that micro-batches have added since.

    A micro-batch only writes its own rows, each with its arrival, as one version of the
    store. Reading resolves them: per key the last arrival wins, in whatever order the
    batches came, and keys that no batch has sent keep their row of the snapshot.
    """

    def __init__(self, spark: SparkSession, store_root: str, snapshot: dict[str, DataFrame]):
        self.store = TableStore(spark, store_root, STREAM_SCHEMAS)
        self.snapshot = snapshot

    def add(self, batch: DataFrame, epoch_id: int) -> None:
        """Append one micro-batch of landed files; repeating it has no further effect."""
        version = _epoch_version(epoch_id)
        if self.store.is_committed(version):
            return
        batch_ts = _batch_time(batch)
        if batch_ts is None:
            return
        stamp = F.lit(batch_ts).cast("timestamp")
        checked = with_violations(record_occurrences(batch)).persist()
        try:
            rows = {t: df.withColumns({"_created_at": stamp, "_modified_at": stamp}).select(*STREAM_SCHEMAS[t].names)
                    for t, df in stream_batch_rows(accepted(checked)).items()}
            q = f"{self.store.root}/quarantine/v={version}"
            bad_landings(batch).write.mode("overwrite").options(**JSON_TIMES).json(f"{q}/bad_pages")
            (checked.where(F.size("violations") > 0)
             .select("path", "landed_at", "record_pos", F.col("cve.id").alias("cve_id"),
                     "violations", "raw")
             .write.mode("overwrite").options(**JSON_TIMES).json(f"{q}/records"))
            self.store.write_version(version, rows)
        finally:
            checked.unpersist()

    def current(self) -> dict[str, DataFrame]:
        """The tables with all batches applied (business and audit columns)."""
        return {t: resolve(self.snapshot[t], self.store.all_versions(t), KEYS[t], VALUE_COLUMNS[t])
                for t in TABLES}


def resolve(snapshot: DataFrame, added: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """A snapshot with the last arrival of each added key.

    A new key was created with the first batch that sent it. ``_modified_at`` is the time of the
    last batch that did, or of its creation where that is later.
    """
    last = F.max(F.struct("_arrival", *values)).alias("last")
    newest = (added.groupBy(*keys)
              .agg(last, F.min("_created_at").alias("_first"), F.max("_modified_at").alias("_last"))
              .select(*keys, *[F.col(f"last.{c}").alias(c) for c in values], "_first", "_last"))
    sent = added.select(*keys).distinct()
    old = snapshot.join(sent, keys, "left_semi").select(*keys, F.col("_created_at").alias("_old"))
    created = F.coalesce("_old", "_first")
    applied = newest.join(old, keys, "left").withColumns(
        {"_created_at": created, "_modified_at": F.greatest(created, F.col("_last"))})
    return snapshot.join(sent, keys, "left_anti").select(*snapshot.columns).unionByName(
        applied.select(*snapshot.columns))


def stream_load(spark: SparkSession, source: str, snapshot: dict[str, DataFrame],
                store_root: str, checkpoint: str, files_per_batch: int | None = 1) -> dict[str, DataFrame]:
    """Run the incremental load over every file available under ``source``.

    Returns the five current tables (business and audit columns). Re-running
    with the same checkpoint applies only files that arrived since.
    """
    tables = StreamedTables(spark, store_root, snapshot)
    q = (table_stream(spark, source, FEED_FILES, files_per_batch)
         .writeStream.foreachBatch(tables.add)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return tables.current()


# ------------------------------------------------------------ crawl progress

FACTS = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("crawl_id", T.LongType()),
    T.StructField("landed_at", T.TimestampType()), T.StructField("valid", T.BooleanType()),
    T.StructField("start_index", T.LongType()), T.StructField("results_per_page", T.IntegerType()),
    T.StructField("total_results", T.LongType()), T.StructField("n_records", T.LongType()),
    T.StructField("ids", T.ArrayType(T.StringType())),
])


class LandingTracker:
    """Accumulates per-landing facts and keeps the crawl summary and gap list current.

    Each micro-batch writes its facts under ``facts/batch=<id>``, then recomputes
    the summary and gaps of the crawls it touched only, from all facts of those
    crawls, and commits both as a new version.
    """

    SUMMARY = "crawl_summary"
    GAPS = "page_gaps"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = TableStore(spark, f"{self.root}/views", {
            self.SUMMARY: T.StructType([
                T.StructField("crawl_id", T.LongType()), *[
                    T.StructField(c, T.LongType()) for c in
                    ["n_landings", "n_valid", "n_bad", "n_records", "n_distinct_cves",
                     "n_missing_pages"]],
                T.StructField("first_landed", T.TimestampType()),
                T.StructField("last_landed", T.TimestampType())]),
            self.GAPS: T.StructType([T.StructField("crawl_id", T.LongType()),
                                     T.StructField("start_index", T.LongType())]),
        })

    def facts(self) -> DataFrame:
        return self.spark.read.schema(FACTS).parquet(f"{self.root}/facts")

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        version = _epoch_version(epoch_id)
        if self.store.is_committed(version):
            return
        landing_facts(batch).write.mode("overwrite").parquet(
            f"{self.root}/facts/batch={version}")
        touched = batch.select("crawl_id").distinct()
        facts = self.facts().join(touched, "crawl_id", "left_semi")
        summary = summarize_landings(facts)
        gaps = missing_offsets(facts.where("valid"))
        prev = self.store.current()
        if prev is not None:
            summary = prev[self.SUMMARY].join(touched, "crawl_id", "left_anti").unionByName(summary)
            gaps = prev[self.GAPS].join(touched, "crawl_id", "left_anti").unionByName(gaps)
        self.store.write_version(version, {self.SUMMARY: summary, self.GAPS: gaps})


def track_landings(spark: SparkSession, source: str, root: str, checkpoint: str,
                   files_per_batch: int | None = 1) -> dict[str, DataFrame]:
    tracker = LandingTracker(spark, root)
    q = (table_stream(spark, source, FEED_FILES, files_per_batch)
         .writeStream.foreachBatch(tracker)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return tracker.store.current()


# ------------------------------------------------------------ critical alerts

ALERT = T.StructType([
    T.StructField("cve_id", T.StringType()), T.StructField("path", T.StringType()),
    T.StructField("landed_at", T.TimestampType()), T.StructField("record_pos", T.IntegerType()),
    T.StructField("base_score", T.DecimalType(3, 1)),
    T.StructField("_arrival", ARRIVAL_TYPE),
])


def critical_occurrences(accepted_occ: DataFrame) -> DataFrame:
    """Accepted occurrences rated CRITICAL in their newest version (of equal
    versions, the later entry), computed inside each record without a shuffle."""
    def ranked(m, i):
        f = metric_fields(m)
        return F.struct(f["version"].alias("version"), i.alias("i"),
                        f["base_severity"].alias("severity"), f["base_score"].alias("score"))
    top = F.array_max(F.transform(metric_items(F.col("cve")), ranked))
    return (accepted_occ.withColumn("_top", top)
            .where(F.col("_top.severity") == "CRITICAL")
            .select(F.col("cve.id").alias("cve_id"), "path", "landed_at", "record_pos",
                    F.col("_top.score").alias("base_score"),
                    F.struct(*[F.col(c) for c in ARRIVAL],
                             F.lit(None).cast("int").alias("item_pos")).alias("_arrival")))


def first_alerts(rows: DataFrame) -> DataFrame:
    """Per CVE, its critical occurrence earliest in arrival order."""
    return (rows.groupBy("cve_id")
            .agg(F.min(F.struct("_arrival", "path", "landed_at", "record_pos", "base_score"))
                 .alias("a"))
            .select("cve_id", "a.path", "a.landed_at", "a.record_pos", "a.base_score",
                    "a._arrival"))


class AlertKeeper:
    """Keeps one alert per CVE (its first critical occurrence) and logs new alerts once."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = TableStore(spark, f"{self.root}/alerts", {"alerts": ALERT})

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        version = _epoch_version(epoch_id)
        if self.store.is_committed(version):
            return
        rows = critical_occurrences(accepted(with_violations(record_occurrences(batch))))
        prev = self.store.current()
        merged = first_alerts(rows if prev is None else prev["alerts"].unionByName(rows))
        fresh = merged if prev is None else merged.join(prev["alerts"].select("cve_id"),
                                                        "cve_id", "left_anti")
        fresh.drop("_arrival").write.mode("overwrite").options(**JSON_TIMES).json(
            f"{self.root}/log/batch={version}")
        self.store.write_version(version, {"alerts": merged})


def keep_alerts(spark: SparkSession, source: str, root: str, checkpoint: str,
                files_per_batch: int | None = 1) -> DataFrame:
    keeper = AlertKeeper(spark, root)
    q = (table_stream(spark, source, FEED_FILES, files_per_batch)
         .writeStream.foreachBatch(keeper)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    cur = keeper.store.current()
    if cur is None:
        return spark.createDataFrame([], ALERT).drop("_arrival")
    return cur["alerts"].drop("_arrival")


# ------------------------------------------------------------------- jobs

@job
def run_stream_load(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream the landed feed into the snapshot tables; return the final cves table."""
    work = work or run_dir(spark, "stream_load")
    tables = stream_load(spark, f"{root}/feed_files.parquet", read_stored(spark, root),
                         f"{work}/store", f"{work}/checkpoint", files_per_batch=None)
    return tables["cves"]


@job
def run_stream_crawl_progress(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Per-crawl landing summary kept current as page files stream in."""
    work = work or run_dir(spark, "stream_crawls")
    views = track_landings(spark, f"{root}/feed_files.parquet", work, f"{work}/checkpoint", files_per_batch=None)
    return views[LandingTracker.SUMMARY]


@job
def run_stream_page_gaps(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Missing page offsets per crawl, kept current as page files stream in."""
    work = work or run_dir(spark, "stream_gaps")
    views = track_landings(spark, f"{root}/feed_files.parquet", work, f"{work}/checkpoint", files_per_batch=None)
    return views[LandingTracker.GAPS]


@job
def run_stream_critical_alerts(spark: SparkSession, root: str,
                               work: str | None = None) -> DataFrame:
    """One alert per CVE, for its first occurrence rated CRITICAL in its newest version."""
    work = work or run_dir(spark, "stream_alerts")
    return keep_alerts(spark, f"{root}/feed_files.parquet", work, f"{work}/checkpoint", files_per_batch=None)
