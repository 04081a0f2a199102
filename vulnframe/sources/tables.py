"""Stored tables: typed reads, empty creation and versioned, all-or-nothing writes.

Parquet has no transactions, so a load never touches files that exist. Each attempt
to write a version goes to a fresh folder; only then a commit marker names that folder
and gives it the next number. Readers take the folder of the highest number, so they see
the old or the new set of tables, never a mix, and what they read is never changed. An
attempt that fails leaves an unnamed folder behind. One writer commits at a time.

A version's folder holds ``<table>.parquet`` for each table, as any root folder does, so
every job runs on ``TableStore.current_root()`` too.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ..schemas import ALL_SCHEMAS, TABLES


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table (``<root>/<name>.parquet``, file or folder) with its fixed schema."""
    return spark.read.schema(ALL_SCHEMAS[name]).parquet(f"{root}/{name}.parquet")


def read_stored(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five stored record tables under ``root``."""
    return {name: read_table(spark, root, name) for name in TABLES}


def empty_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """The five tables, typed and empty."""
    return {name: spark.createDataFrame([], schema) for name, schema in TABLES.items()}


def create_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Create (or replace) the five typed, empty tables under ``root``."""
    out = {}
    for name, df in empty_tables(spark).items():
        df.write.mode("overwrite").parquet(f"{root}/{name}.parquet")
        out[name] = read_table(spark, root, name)
    return out


_COMMIT = T.StructType([
    T.StructField("number", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("folder", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("batch_ts", T.TimestampType()),
    T.StructField("tables", T.ArrayType(T.StringType())),
])
#: Keeps the microseconds of timestamps in JSON files.
JSON_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def _sort_for_layout(name: str, df: DataFrame) -> DataFrame:
    # cves sorted by publication time inside each file gives tight row-group
    # statistics for the report window filters; children sorted by CVE id help
    # lookups and the merge joins of the next load.
    if name == "cves":
        return df.sortWithinPartitions("published_at", "id")
    if "cve_id" in df.columns:
        return df.sortWithinPartitions("cve_id")
    return df


class TableStore:
    """A folder of committed table versions: ``v=<attempt>/<table>.parquet`` plus ``_commits``."""

    def __init__(self, spark: SparkSession, root: str,
                 schemas: dict[str, T.StructType] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas or TABLES

    def commits(self) -> DataFrame:
        """One row per committed version, in no order."""
        try:
            return self.spark.read.schema(_COMMIT).options(**JSON_TIMES).json(f"{self.root}/_commits")
        except AnalysisException:
            return self.spark.createDataFrame([], _COMMIT)

    def _last(self):
        return self.commits().orderBy(F.desc("number"), F.desc("committed_at")).first()

    def current_root(self) -> str | None:
        """Folder of the newest committed version; None before the first commit."""
        last = self._last()
        return f"{self.root}/{last['folder']}" if last else None

    def is_committed(self, label: str) -> bool:
        return self.commits().where(F.col("label") == label).limit(1).count() > 0

    def write_version(self, label: str, tables: dict[str, DataFrame],
                      batch_ts: dt.datetime | None = None) -> dict[str, DataFrame]:
        """Write every table of one version, then commit it; return the written tables.

        ``batch_ts`` is the time that a load stamped on the rows of its batch.
        """
        folder = f"v={uuid.uuid4().hex}"
        for name, df in tables.items():
            (_sort_for_layout(name, df).write
             .option("compression", "zstd")
             .option("parquet.bloom.filter.adaptive.enabled", "true")
             .option("parquet.bloom.filter.enabled#id", "true")
             .option("parquet.bloom.filter.enabled#cve_id", "true")
             .parquet(f"{self.root}/{folder}/{name}.parquet"))
        last = self._last()
        marker = self.spark.createDataFrame(
            [(last["number"] + 1 if last else 0, label, folder, dt.datetime.now(dt.timezone.utc),
              batch_ts, sorted(tables))], _COMMIT)
        marker.coalesce(1).write.mode("append").options(**JSON_TIMES).json(f"{self.root}/_commits")
        return self._read(f"{self.root}/{folder}", {n: df.schema for n, df in tables.items()})

    def _read(self, root: str, schemas: dict[str, T.StructType]) -> dict[str, DataFrame]:
        return {n: self.spark.read.schema(s).parquet(f"{root}/{n}.parquet")
                for n, s in schemas.items()}

    def current(self) -> dict[str, DataFrame] | None:
        """The tables of the newest committed version; None before the first commit."""
        root = self.current_root()
        return None if root is None else self._read(root, self.schemas)

    def loads(self) -> DataFrame:
        """Number, label, folder and batch time of each load; of loads with one label, the newest."""
        newest = F.max(F.struct("number", "folder", "batch_ts")).alias("c")
        return (self.commits().where("batch_ts IS NOT NULL").groupBy("label").agg(newest)
                .select("label", "c.*"))

    def version(self, folder: str) -> dict[str, DataFrame]:
        """The tables of one committed version."""
        return self._read(f"{self.root}/{folder}", self.schemas)

    def versions(self) -> list[tuple[str, dict[str, DataFrame]]]:
        """Label and tables of each load, oldest first."""
        return [(r["label"], self.version(r["folder"])) for r in self.loads().orderBy("number").collect()]

    def all_versions(self, name: str, folder: bool = False) -> DataFrame:
        """The rows that all committed versions hold of one table, read in one pass.

        ``folder`` adds the folder of the version that each row is from.
        """
        folders = [r["folder"] for r in self.commits().select("folder").collect()]
        rows = (self.spark.read.schema(self.schemas[name]).parquet(
            *[f"{self.root}/{f}/{name}.parquet" for f in folders]) if folders
            else self.spark.createDataFrame([], self.schemas[name]))
        if not folder:
            return rows
        path = F.col("_metadata.file_path") if folders else F.lit("")
        return rows.withColumn("folder", F.regexp_extract(path, "/(v=[0-9a-f]{32})/", 1))


def version_id(ts: dt.datetime, tag: str = "") -> str:
    """A version id that sorts by time: ``YYYYmmddTHHMMSSffffff[-tag]``."""
    base = ts.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{base}-{tag}" if tag else base
