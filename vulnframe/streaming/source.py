"""File stream sources over stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def stream_path(path: str) -> str:
    """A path the file stream source accepts for a table file or a table folder.

    The source treats a plain path as its base folder, which fails for a single
    file; a one-name glob (``{name}``) matches the same file or folder without
    that restriction.
    """
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[{"):
        return path
    head, _, name = path.rpartition("/")
    return f"{head}/{{{name}}}" if head else f"{{{name}}}"


#: Size of the files that a micro-batch takes where their number isn't given.
BATCH_BYTES = 128 << 20


def table_stream(spark: SparkSession, path: str, schema: T.StructType,
                 files_per_batch: int | None = 1) -> DataFrame:
    """Parquet files under ``path`` as a stream, ``files_per_batch`` files per micro-batch.

    With None, a micro-batch takes files up to ``BATCH_BYTES``, and one file at least. Each
    micro-batch has its own fixed costs, which many small files then share.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(schema).option(*limit).parquet(stream_path(path))
