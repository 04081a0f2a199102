"""Regular loads on one store: monthly refreshes, the history of keys, withdrawn rows.

Each load goes on top of the version that the last one stored and commits all five tables
as a new version. Reports are answered from stored versions, and the history of a key is
read from them too, so neither needs a load to run again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.normalize import ARRIVAL, CHILD_ITEMS
from ..operators.upsert import last_wins, split_by_keys
from ..operators.validate import accepted
from ..schemas import CHILD_TABLES, KEYS, TABLES
from ..session import job, run_dir
from ..sources.tables import TableStore, read_stored, read_table, version_id
from .loads import VALUE_COLUMNS, checked_occurrences, default_batch_ts, load_feed
from .reports import (attack_vector_counts, highest_exploitability, highest_impact, product_counts,
                      severity_counts, severity_distribution, top_attack_vectors, worst_products)

#: Report, its answer from the stored tables; each gives an item and its count or score.
REPORTS = {
    "severity_distribution": lambda t: severity_distribution(t["cves"], t["cve_impact"]),
    "worst_products": lambda t: worst_products(t["cves"], t["cve_cpe"]),
    "highest_impact": lambda t: highest_impact(
        t["cves"], t["cve_impact"], t["cve_description"]).drop("description"),
    "highest_exploitability": lambda t: highest_exploitability(
        t["cves"], t["cve_impact"], t["cve_description"]).drop("description"),
    "top_attack_vectors": lambda t: top_attack_vectors(t["cves"], t["cve_impact"]),
}


def child_key(table: str) -> Column:
    """What names a row within its CVE, as text (null for the header)."""
    return F.col(KEYS[table][1]).cast("string") if table in CHILD_TABLES else F.lit(None).cast("string")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -------------------------------------------------------------- monthly loads

def load_months(spark: SparkSession, feed_files: DataFrame, snapshot: dict[str, DataFrame],
                store: TableStore) -> None:
    """Load the landed pages month by month; each version is labelled with its month.

    The first load starts from ``snapshot``. Months before the newest one in the store are
    done and stay as they are. The newest is loaded again, as more of its pages may have
    landed since; keys that it stored before keep their row and creation time.
    """
    month = F.date_format("landed_at", "yyyy-MM")
    done = store.loads().where(F.col("label").rlike("^[0-9]{4}-[0-9]{2}$")).agg(F.max("label")).first()[0] or ""
    months = [r[0] for r in feed_files.select(month).distinct().orderBy(month).collect()]
    for m in months:
        if m >= done:
            load_feed(spark, feed_files.where(month == m), store.current() or snapshot, store.root,
                      label=m)


def answer_reports(tables: dict[str, DataFrame]) -> list[tuple]:
    """(report, rank, item, value) of the five reports, in their order; at most ten rows each."""
    return [(name, i + 1, row[0], row[1]) for name, answer in REPORTS.items()
            for i, row in enumerate(answer(tables).collect())]


def refresh_reports(store: TableStore) -> DataFrame:
    """The five reports as each stored load left them."""
    rows = [(label, *row) for label, tables in store.versions()
            for row in answer_reports(tables)]
    schema = "load_month string, report string, rank int, item string, value string"
    return store.spark.createDataFrame([(*r[:4], str(r[4])) for r in rows], schema).withColumn(
        "value", F.col("value").cast("decimal(20,1)"))


# --------------------------------------------------------- counts kept current

GROUP_COUNTS = T.StructType([
    T.StructField("report", T.StringType()), T.StructField("item", T.StringType()),
    T.StructField("n", T.LongType())])
COUNT_CHANGES = T.StructType([
    T.StructField("load_month", T.StringType()), *GROUP_COUNTS.fields[:2],
    T.StructField("old_count", T.LongType()), T.StructField("new_count", T.LongType())])


def group_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(report, item, n) over all groups of the counting reports.

    Each CVE adds to the counts by itself, so the counts of some CVEs can be taken out of, or
    added to, the counts of all.
    """
    counts = {
        "severity_distribution": severity_counts(tables["cves"], tables["cve_impact"]),
        "worst_products": product_counts(tables["cves"], tables["cve_cpe"]),
        "top_attack_vectors": attack_vector_counts(tables["cves"], tables["cve_impact"]),
    }
    return _union([df.toDF("item", "n").select(F.lit(name).alias("report"), "item", "n")
                   for name, df in counts.items()])


def correct_counts(counts: DataFrame, before: dict[str, DataFrame], after: dict[str, DataFrame],
                   batch_ts: dt.datetime) -> DataFrame:
    """(report, item, old_count, new_count) of all groups after a load that stamped ``batch_ts``.

    Only CVEs with a row in the load's batch are counted, as they were before and as they are now.
    """
    used = ["cves", "cve_impact", "cve_cpe"]
    ids = _union([after[t].where(F.col("_modified_at") == F.lit(batch_ts)).select(
        F.col(KEYS[t][0]).alias("_touched")) for t in used]).distinct()

    def touched(tables):
        return {t: split_by_keys(tables[t], ids.select(F.col("_touched").alias(KEYS[t][0])))[0]
                .join(ids, F.col(KEYS[t][0]) == F.col("_touched"), "left_semi") for t in used}

    parts = [counts.select("report", "item", F.col("n").alias("old"), F.lit(0).alias("change")),
             group_counts(touched(before)).select("report", "item", F.lit(0).alias("old"), (-F.col("n")).alias("change")),
             group_counts(touched(after)).select("report", "item", F.lit(0).alias("old"), F.col("n").alias("change"))]
    return _union(parts).groupBy("report", "item").agg(
        F.sum("old").alias("old_count"), F.sum(F.col("old") + F.col("change")).alias("new_count"))


def report_count_changes(store: TableStore, before: dict[str, DataFrame]) -> DataFrame:
    """Keep the counts of all groups beside the store, and list what each load changed.

    ``before`` holds the tables that the first load started from. Loads whose counts are
    stored already aren't counted again.
    """
    kept = TableStore(store.spark, f"{store.root}/report_counts", {"counts": GROUP_COUNTS, "changes": COUNT_CHANGES})
    known = {r["label"]: r["folder"] for r in kept.commits().collect()}
    counts, changes = None, []
    for load, (month, after) in zip(store.loads().orderBy("number").collect(), store.versions()):
        label = f"{month} version {load['number']}"
        if label in known:
            tables = kept.version(known[label])
        else:
            groups = correct_counts(counts if counts is not None else group_counts(before), before, after,
                                    load["batch_ts"])
            tables = kept.write_version(label, {
                "counts": groups.where("new_count <> 0").select("report", "item", F.col("new_count").alias("n")),
                "changes": groups.where("old_count <> new_count").select(
                    F.lit(month).alias("load_month"), "report", "item", "old_count", "new_count")})
        counts, before = tables["counts"], after
        changes.append(tables["changes"])
    return _union(changes) if changes else store.spark.createDataFrame([], COUNT_CHANGES)


# -------------------------------------------------------------------- history

def load_history(store: TableStore, before: dict[str, DataFrame]) -> DataFrame:
    """The loads that inserted or changed each key, from the committed versions.

    ``before`` holds the tables that the first load started from. A load stamps all rows
    of its batch with its time, so each version only gives its own batch, and the tables
    before it only the rows with such keys. All versions of a table are read in one pass,
    and the values of a key are compared with those that it had last. A key sent again
    with equal values gives no row. Versions that remove rows are not followed.
    """
    folders = F.broadcast(store.loads())  # one row per load
    parts = []
    for name in TABLES:
        key, values = KEYS[name], F.struct(*VALUE_COLUMNS[name]).alias("now")
        batches = (store.all_versions(name, folder=True)
                   .select(*key, values, "_modified_at", "folder").join(folders, "folder")
                   .where(F.col("_modified_at") == F.col("batch_ts"))
                   .select(*key, "now", "number", "label"))
        sent = batches.select(*key).distinct()
        first = (split_by_keys(before[name], sent)[0].join(sent, key, "left_semi")
                 .select(*key, values, F.lit(-1).cast("long").alias("number"),
                         F.lit(None).cast("string").alias("label")))
        order = Window.partitionBy(*key).orderBy("number")
        last = F.lag(F.struct("now")).over(order)
        change = (F.when(F.col("label").isNull(), None).when(last.isNull(), "inserted")
                  .when(~last["now"].eqNullSafe(F.col("now")), "updated"))
        parts.append(first.unionByName(batches).withColumn("change", change).where("change IS NOT NULL")
                     .select(F.lit(name).alias("tbl"), F.col(key[0]).alias("cve_id"),
                             child_key(name).alias("child_key"), F.col("label").alias("load_month"),
                             F.row_number().over(order).alias("change_no"), "change"))
    return _union(parts)


# ------------------------------------------------------------- withdrawn rows

def current_records(accepted_occ: DataFrame) -> DataFrame:
    """Per CVE of the feed: when its current record landed, and the child keys that it lists.

    Only keys are shuffled, not whole records. Missing and null arrays list nothing.
    """
    def keys(table: str) -> Column:
        items, fields = CHILD_ITEMS[table]
        return F.coalesce(F.transform(items(F.col("cve")), lambda x: fields(x)[KEYS[table][1]].cast("string")),
                          F.array().cast("array<string>"))

    rows = accepted_occ.select(*ARRIVAL, F.col("cve.id").alias("cve_id"),
                               F.col("landed_at").alias("landed"),
                               *[keys(t).alias(t) for t in CHILD_TABLES])
    return last_wins(rows, ["cve_id"], ARRIVAL, ["landed", *CHILD_TABLES])


def withdrawn_rows(tables: dict[str, DataFrame], current: DataFrame) -> DataFrame:
    """Stored child rows that their CVE's current record doesn't list.

    Listed keys are taken out first, by their whole key, so that the join by CVE alone
    meets few rows of a CVE that holds much of a table.
    """
    parts = []
    for t in CHILD_TABLES:
        listed = current.select("cve_id", F.explode(t).alias("child_key")).distinct()
        parts.append(tables[t].select("cve_id", child_key(t).alias("child_key"))
                     .join(listed, ["cve_id", "child_key"], "left_anti")
                     .join(current.select("cve_id", F.col("landed").alias("landed_at")), "cve_id")
                     .select(F.lit(t).alias("tbl"), "cve_id", "child_key", "landed_at"))
    return _union(parts)


def purge_withdrawn_children(spark: SparkSession, feed_files: DataFrame, store: TableStore) -> DataFrame:
    """Remove withdrawn rows from the store's tables, as one new version; returns them.

    CVEs that the feed doesn't hold keep all rows, and rows that stay are not changed.
    """
    tables = store.current()
    aside = f"{store.root}/withdrawn/{uuid.uuid4().hex}"
    records = current_records(accepted(checked_occurrences(feed_files)))
    records.write.parquet(f"{aside}/records")
    current = spark.read.schema(records.schema).parquet(f"{aside}/records")
    found = withdrawn_rows(tables, current)
    found.write.parquet(f"{aside}/rows")
    gone = spark.read.schema(found.schema).parquet(f"{aside}/rows")
    kept = {"cves": tables["cves"]}
    for t in CHILD_TABLES:
        keys = gone.where(F.col("tbl") == t).select(F.col("cve_id").alias("_cve"), F.col("child_key").alias("_key"))
        maybe, others = split_by_keys(tables[t], keys.toDF(*KEYS[t]))
        kept[t] = others.unionByName(maybe.join(
            keys, (F.col("cve_id") == F.col("_cve")) & (child_key(t) == F.col("_key")), "left_anti"))
    store.write_version(version_id(default_batch_ts(feed_files), "purge"), kept)
    return gone


# ----------------------------------------------------------------------- jobs

@job
def run_refresh_reports(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Load each month's pages on top of the last load, then answer the reports of each version."""
    store = TableStore(spark, store_root or run_dir(spark, "monthly"))
    load_months(spark, read_table(spark, root, "feed_files"), read_stored(spark, root), store)
    return refresh_reports(store)


@job
def run_load_history(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Which monthly loads inserted or changed each key. An existing store is only read."""
    store = TableStore(spark, store_root or run_dir(spark, "monthly"))
    if store_root is None:
        load_months(spark, read_table(spark, root, "feed_files"), read_stored(spark, root), store)
    return load_history(store, read_stored(spark, root))


@job
def run_report_count_changes(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Which group counts of the reports each monthly load changed. An existing store is only read."""
    store = TableStore(spark, store_root or run_dir(spark, "monthly"))
    if store_root is None:
        load_months(spark, read_table(spark, root, "feed_files"), read_stored(spark, root), store)
    return report_count_changes(store, read_stored(spark, root))


@job
def run_purge_withdrawn_children(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Child rows that the feed withdrew, removed from the store (a fresh one is loaded first)."""
    feed = read_table(spark, root, "feed_files")
    store = TableStore(spark, store_root or run_dir(spark, "purge"))
    if store.current() is None:
        load_feed(spark, feed, read_stored(spark, root), store.root)
    return purge_withdrawn_children(spark, feed, store)
