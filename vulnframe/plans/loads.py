"""Feed loads: landed pages to the five stored tables, keyed last-arrival upserts.

Flow: landings → parse → record occurrences → whole-record validation →
quarantine (bad pages, rejected records) → per-table flattening of accepted
records → last arrival per natural key → upsert into the snapshot with audit
timestamps → one committed version of all five tables.

Parsing is the expensive step and every table derives from it, so the checked
occurrences are persisted once per load.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cpe import has_product, report_product, report_vendor
from ..operators.normalize import (ARRIVAL, CHILD_COLUMNS, HEADER_COLUMNS, feed_children,
                                   feed_records, record_occurrences)
from ..operators.upsert import key_changes, last_wins, upsert
from ..operators.validate import accepted, feed_violations, quarantine_records, with_violations
from ..schemas import KEYS, TABLES
from ..session import job, run_dir
from ..sources.feed import bad_landings, bad_pages
from ..sources.tables import JSON_TIMES, TableStore, read_stored, read_table, version_id
from .ranking import rated_severity

VALUE_COLUMNS = {
    "cves": [c for c in HEADER_COLUMNS if c != "id"],
    **{t: [c for c in cols if c not in KEYS[t]] for t, cols in CHILD_COLUMNS.items()},
}


class FeedRejected(RuntimeError):
    """Raised by a strict load when any page or record is invalid."""

    def __init__(self, report: DataFrame, n: int):
        super().__init__(f"strict load refused: {n} violations")
        self.report = report


@dataclass
class FeedLoad:
    """A planned (lazy) load of landed pages into a snapshot."""

    checked: DataFrame
    snapshot: dict[str, DataFrame]
    batch_ts: dt.datetime
    batches: dict[str, DataFrame] = field(default_factory=dict)
    tables: dict[str, DataFrame] = field(default_factory=dict)

    def accepted(self) -> DataFrame:
        return accepted(self.checked)

    def quarantine(self) -> DataFrame:
        return quarantine_records(self.checked)

    def violations(self) -> DataFrame:
        return feed_violations(self.checked)

    def stage(self, folder: str, names: Iterable[str] = tuple(TABLES)) -> None:
        """Write the deduplicated batches of these tables and go on from what was written.

        Each upsert names its batch three times, which would compute it three times. Spark
        also knows the size of a written batch and can send a small one to all tasks.
        """
        spark = self.checked.sparkSession
        for t in names:
            rows = self.batches[t]
            rows.write.option("compression", "zstd").parquet(f"{folder}/{t}.parquet")
            self.batches[t] = spark.read.schema(rows.schema).parquet(f"{folder}/{t}.parquet")
        self.apply()

    def apply(self) -> None:
        """Plan the new tables from the snapshot and the batches."""
        self.tables = {t: upsert(self.snapshot[t], self.batches[t], KEYS[t], VALUE_COLUMNS[t],
                                 self.batch_ts) for t in TABLES}


def checked_occurrences(feed_files: DataFrame) -> DataFrame:
    """Record occurrences of valid landings with their violation arrays."""
    return with_violations(record_occurrences(feed_files))


def batch_rows(accepted_occ: DataFrame) -> dict[str, DataFrame]:
    """Accepted rows per table, deduplicated to the last arrival per natural key."""
    out = {"cves": last_wins(feed_records(accepted_occ), KEYS["cves"], ARRIVAL,
                             VALUE_COLUMNS["cves"])}
    for tbl in CHILD_COLUMNS:
        rows = feed_children(accepted_occ, tbl, keep_arrival=True)
        out[tbl] = last_wins(rows, KEYS[tbl], ARRIVAL + ["item_pos"], VALUE_COLUMNS[tbl])
    return out


def default_batch_ts(feed_files: DataFrame) -> dt.datetime:
    """The run's batch time: the latest landing it applies (repeatable on rerun)."""
    return feed_files.agg(F.max("landed_at").alias("t")).first()["t"]


def plan_feed_load(feed_files: DataFrame, snapshot: dict[str, DataFrame],
                   batch_ts: dt.datetime | None = None, persist: bool = True) -> FeedLoad:
    checked = checked_occurrences(feed_files)
    if persist:
        checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
    ts = batch_ts or default_batch_ts(feed_files)
    load = FeedLoad(checked=checked, snapshot=snapshot, batch_ts=ts)
    load.batches = batch_rows(accepted(checked))
    load.apply()
    return load


def write_feed_load(spark: SparkSession, load: FeedLoad, feed_files: DataFrame, store_root: str,
                    version: str | None = None) -> dict[str, DataFrame]:
    """Quarantine bad pages and rejected records, then commit the five tables."""
    version = version or version_id(load.batch_ts)
    store = TableStore(spark, store_root)
    aside = f"{store.root}/quarantine/v={version}-{uuid.uuid4().hex[:12]}"
    bad_landings(feed_files).write.options(**JSON_TIMES).json(f"{aside}/bad_pages")
    (load.checked.where(F.size("violations") > 0)
     .select("path", "landed_at", "record_pos", F.col("cve.id").alias("cve_id"), "violations", "raw")
     .write.options(**JSON_TIMES).json(f"{aside}/records"))
    load.stage(f"{store.root}/batches/v={version}-{uuid.uuid4().hex[:12]}")
    return store.write_version(version, load.tables, load.batch_ts)


def load_feed(spark: SparkSession, feed_files: DataFrame, snapshot: dict[str, DataFrame],
              store_root: str, batch_ts: dt.datetime | None = None,
              label: str | None = None) -> dict[str, DataFrame]:
    """Apply landed pages to a snapshot and commit the result; returns the new tables.

    ``label`` names the version; by default it is the batch time.
    """
    load = plan_feed_load(feed_files, snapshot, batch_ts)
    try:
        return write_feed_load(spark, load, feed_files, store_root, label)
    finally:
        load.checked.unpersist()


def strict_report(feed_files: DataFrame, checked: DataFrame) -> DataFrame:
    """Every record violation plus one ``bad_page`` row per bad landing."""
    bad = bad_pages(feed_files).select(
        "path", "landed_at", F.lit(None).cast("int").alias("record_pos"),
        F.lit(None).cast("string").alias("tbl"), F.lit(None).cast("int").alias("item_pos"),
        F.lit(None).cast("string").alias("col"), F.lit("bad_page").alias("rule"))
    return feed_violations(checked).unionByName(bad)


def load_feed_strict(spark: SparkSession, feed_files: DataFrame, snapshot: dict[str, DataFrame],
                     store_root: str, batch_ts: dt.datetime | None = None) -> dict[str, DataFrame]:
    """Load as the original application did: any bad page or row refuses the whole load.

    All five row sets are checked before anything is written; on refusal the
    report is written beside the store and ``FeedRejected`` is raised, leaving
    every stored table untouched.
    """
    load = plan_feed_load(feed_files, snapshot, batch_ts)
    try:
        report = strict_report(feed_files, load.checked)
        n = report.count()
        if n:
            version = version_id(load.batch_ts)
            report.write.mode("overwrite").json(f"{store_root}/rejected/v={version}")
            raise FeedRejected(report, n)
        return write_feed_load(spark, load, feed_files, store_root)
    finally:
        load.checked.unpersist()


# ------------------------------------------------------------------ summaries

def load_summary(load: FeedLoad, feed_files: DataFrame) -> DataFrame:
    """Per table: keys before, inserted, updated, after; quarantined and bad pages."""
    n_quarantined = load.quarantine().count()
    n_bad = bad_pages(feed_files).count()
    spark = feed_files.sparkSession
    parts = []
    for t in TABLES:
        ch = key_changes(load.snapshot[t], load.batches[t], KEYS[t])
        parts.append(load.snapshot[t].select(F.lit(t).alias("tbl"), F.lit(1).alias("b"),
                                             F.lit(0).alias("i"), F.lit(0).alias("u")))
        parts.append(ch.select(F.lit(t).alias("tbl"), F.lit(0).alias("b"),
                               F.when(~F.col("existed"), 1).otherwise(0).alias("i"),
                               F.when(F.col("existed"), 1).otherwise(0).alias("u")))
    counts = _union(parts).groupBy("tbl").agg(
        F.sum("b").cast("bigint").alias("n_before"), F.sum("i").cast("bigint").alias("n_inserted"),
        F.sum("u").cast("bigint").alias("n_updated"))
    return _all_tables(spark, counts, ["n_before", "n_inserted",
                                                               "n_updated"]).select(
        "tbl", "n_before", "n_inserted", "n_updated",
        (F.col("n_before") + F.col("n_inserted")).alias("n_after"),
        F.lit(n_quarantined).cast("bigint").alias("n_quarantined"),
        F.lit(n_bad).cast("bigint").alias("n_bad_pages"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _all_tables(spark: SparkSession, counts: DataFrame, cols: list[str]) -> DataFrame:
    """One row per stored table, zero where a table contributed no rows."""
    names = spark.createDataFrame([(t,) for t in TABLES], "tbl string")
    return names.join(counts, "tbl", "left").select(
        "tbl", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def snapshot_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Header change feed of one load: inserted ids and ids with changed business values."""
    b = before.select("id", *[F.col(c).alias(f"old_{c}") for c in VALUE_COLUMNS["cves"]],
                      F.lit(True).alias("_old"))
    a = after.select("id", *[F.col(c).alias(f"new_{c}") for c in VALUE_COLUMNS["cves"]])
    j = a.join(b, "id", "left")
    changed = None
    for c in VALUE_COLUMNS["cves"]:
        d = ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
        changed = d if changed is None else (changed | d)
    return (j.where(F.col("_old").isNull() | changed)
            .select("id", F.when(F.col("_old").isNull(), "inserted").otherwise("updated")
                    .alias("change"),
                    "old_last_modified_at", "new_last_modified_at",
                    "old_vuln_status", "new_vuln_status"))


def severity_rescored(before: DataFrame, after: DataFrame) -> DataFrame:
    """CVEs whose rated severity, or the version it comes from, changed with a load."""
    old = rated_severity(before).select("cve_id", F.col("severity").alias("old_severity"),
                                        F.col("version").alias("old_version"))
    new = rated_severity(after).select("cve_id", F.col("severity").alias("new_severity"),
                                       F.col("version").alias("new_version"))
    j = old.join(new, "cve_id", "full_outer")
    diff = (~F.col("old_severity").eqNullSafe(F.col("new_severity"))
            | ~F.col("old_version").eqNullSafe(F.col("new_version")))
    return j.where(diff).select("cve_id", "old_severity", "old_version", "new_severity",
                                "new_version")


def vendor_products(cpe: DataFrame) -> DataFrame:
    return (cpe.where(has_product(F.col("cpe23_uri")))
            .select("cve_id", report_vendor(F.col("cpe23_uri")).alias("vendor"),
                    report_product(F.col("cpe23_uri")).alias("product")))


def new_products_seen(before: DataFrame, after: DataFrame) -> DataFrame:
    """Vendor and product pairs present after a load but in no snapshot row."""
    old = vendor_products(before).select("vendor", "product").distinct()
    return (vendor_products(after).join(old, ["vendor", "product"], "left_anti")
            .groupBy("vendor", "product")
            .agg(F.countDistinct("cve_id").alias("n_cves"), F.min("cve_id").alias("first_cve")))


def append_rows(snapshot: DataFrame, rows: DataFrame, batch_ts: dt.datetime) -> DataFrame:
    """Plain insert without keys (no deduplication); audit columns set to batch_ts."""
    ts = F.lit(batch_ts).cast("timestamp")
    return snapshot.unionByName(rows.select(*snapshot.columns[:-2], ts.alias("_created_at"),
                                            ts.alias("_modified_at")))


def flag_repeated_keys(df: DataFrame, keys: list[str], flag: str = "dup_id") -> DataFrame:
    """Flag every row whose key occurs more than once (the unique-key violations)."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return df.join(counts, keys, "left").withColumn(flag, F.col("_n") > 1).drop("_n")


def cascade_delete(tables: dict[str, DataFrame], ids: DataFrame) -> dict[str, DataFrame]:
    """Remove the given CVE ids from cves and every child table (ON DELETE CASCADE)."""
    ids = ids.select(F.col(ids.columns[0]).alias("_del")).distinct()
    out = {}
    for t, df in tables.items():
        key = "id" if t == "cves" else "cve_id"
        out[t] = df.join(ids, df[key] == ids["_del"], "left_anti")
    return out


# ------------------------------------------------------------------- jobs

def _store(spark: SparkSession, name: str) -> str:
    return run_dir(spark, name)


@job
def run_load(spark: SparkSession, root: str, table: str = "cves", store_root: str | None = None,
             batch_ts: dt.datetime | None = None) -> DataFrame:
    """Upsert the landed feed under ``root``; return one new table.

    The load goes on top of the newest version in ``store_root``, or on the snapshot under
    ``root`` where the store has none yet.
    """
    feed = read_table(spark, root, "feed_files")
    store_root = store_root or _store(spark, "loads")
    snapshot = TableStore(spark, store_root).current() or read_stored(spark, root)
    written = load_feed(spark, feed, snapshot, store_root, batch_ts)
    return written[table]


def run_load_cves(spark, root):
    """Upsert the feed into cves by id (all five tables are written as one version)."""
    return run_load(spark, root, "cves")


def run_load_cve_impact(spark, root):
    """Upsert the feed's CVSS metric rows into cve_impact by (cve_id, version)."""
    return run_load(spark, root, "cve_impact")


def run_load_cve_description(spark, root):
    """Upsert the feed's descriptions into cve_description by (cve_id, lang)."""
    return run_load(spark, root, "cve_description")


def run_load_cve_cpe(spark, root):
    """Upsert the feed's CPE matches into cve_cpe by (cve_id, match_criteria_id)."""
    return run_load(spark, root, "cve_cpe")


def run_load_cve_references(spark, root):
    """Upsert the feed's references into cve_references by (cve_id, url)."""
    return run_load(spark, root, "cve_references")


@job
def run_initial_load(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Create the five tables empty, load the whole landed feed, report stored row counts."""
    from ..sources.tables import create_tables
    store_root = store_root or _store(spark, "initial_load")
    empty = create_tables(spark, f"{store_root}/empty")
    written = load_feed(spark, read_table(spark, root, "feed_files"), empty, store_root)
    counts = _union([written[t].select(F.lit(t).alias("tbl")) for t in TABLES]).groupBy(
        "tbl").agg(F.count(F.lit(1)).alias("n_rows"))
    return _all_tables(spark, counts, ["n_rows"])


@job
def run_load_strict(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Strict load; returns the refusal report (empty when the load was written)."""
    feed = read_table(spark, root, "feed_files")
    try:
        load_feed_strict(spark, feed, read_stored(spark, root),
                         store_root or _store(spark, "strict_load"))
    except FeedRejected as refused:
        return refused.report
    return spark.createDataFrame([], strict_report(feed, checked_occurrences(feed)).schema)


def _planned(spark: SparkSession, root: str, persist: bool = True,
             staged: Iterable[str] = ()) -> tuple[FeedLoad, DataFrame]:
    """A load of the landed feed; the batches of the ``staged`` tables are written first."""
    feed = read_table(spark, root, "feed_files")
    load = plan_feed_load(feed, read_stored(spark, root), persist=persist)
    if staged:
        load.stage(_store(spark, "planned"), staged)
    return load, feed


@job
def run_load_summary(spark: SparkSession, root: str) -> DataFrame:
    """What one load does to each table: keys before, inserted, updated, after."""
    load, feed = _planned(spark, root, staged=TABLES)
    return load_summary(load, feed)


@job
def run_snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Change feed of the cves headers for one load."""
    load, _ = _planned(spark, root, persist=False, staged=["cves"])
    return snapshot_changes(load.snapshot["cves"], load.tables["cves"])


@job
def run_severity_rescored(spark: SparkSession, root: str) -> DataFrame:
    """CVEs whose rated severity changes with the load of the landed feed."""
    load, _ = _planned(spark, root, persist=False, staged=["cve_impact"])
    return severity_rescored(load.snapshot["cve_impact"], load.tables["cve_impact"])


@job
def run_new_products_seen(spark: SparkSession, root: str) -> DataFrame:
    """Vendor/product pairs the load adds to cve_cpe for the first time."""
    load, _ = _planned(spark, root, persist=False, staged=["cve_cpe"])
    return new_products_seen(load.snapshot["cve_cpe"], load.tables["cve_cpe"])


@job
def run_append_cves(spark: SparkSession, root: str) -> DataFrame:
    """Plain insert of accepted feed headers into cves; flags ids now held twice."""
    feed = read_table(spark, root, "feed_files")
    ts = default_batch_ts(feed)
    rows = feed_records(accepted(checked_occurrences(feed))).select(*HEADER_COLUMNS)
    appended = append_rows(read_table(spark, root, "cves"), rows, ts)
    return flag_repeated_keys(appended, ["id"])


@job
def run_cascade_delete_rejected(spark: SparkSession, root: str, ids: DataFrame | None = None,
                                store_root: str | None = None) -> DataFrame:
    """Delete CVEs (default: status 'Rejected') with all their child rows.

    Writes the five reduced tables as one new version and reports, per table,
    the rows deleted and remaining.
    """
    tables = read_stored(spark, root)
    if ids is None:
        ids = tables["cves"].where(F.col("vuln_status") == "Rejected").select("id")
    reduced = cascade_delete(tables, ids)
    store = TableStore(spark, store_root or _store(spark, "cascade_delete"))
    written = store.write_version(version_id(dt.datetime.now(dt.timezone.utc)), reduced)
    parts = []
    for t in TABLES:
        parts.append(tables[t].select(F.lit(t).alias("tbl"), F.lit(1).alias("b"),
                                      F.lit(0).alias("a")))
        parts.append(written[t].select(F.lit(t).alias("tbl"), F.lit(0).alias("b"),
                                       F.lit(1).alias("a")))
    counts = _union(parts).groupBy("tbl").agg(F.sum("b").alias("b"), F.sum("a").alias("a"))
    return _all_tables(spark, counts, ["b", "a"]).select(
        "tbl", (F.col("b") - F.col("a")).alias("n_deleted"), F.col("a").alias("n_remaining"))
