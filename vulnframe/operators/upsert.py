"""Keyed deduplication and upsert with audit timestamps.

``last_wins`` keeps, per natural key, the values of the row latest in arrival
order. It is an aggregate (max of an ordered struct), so Spark combines it
map-side before the shuffle: a key that holds a large share of the batch is
pre-reduced in every task instead of landing whole in one task.

``upsert`` applies a deduplicated batch to a snapshot. It never joins the two
sides in full: snapshot rows whose key is in the batch are removed with an
anti join, and the batch keys fetch their old ``_created_at`` with a semi join.
Both joins only see the snapshot rows that a bitmap of the batch's hashed keys lets
through, so most of the snapshot is scanned, not shuffled, also if the batch is large.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def last_wins(rows: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """One row per key with the values of its row greatest in ``order``.

    ``order`` must be unique per key (an arrival position), so values never
    take part in the comparison.
    """
    w = F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                       *[F.col(c) for c in values])).alias("_w")
    return rows.groupBy(*keys).agg(w).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in values])


#: Bits of the map of a batch's keys (8 MB in every task, whatever the size of the batch).
_KEY_BITS = 1 << 26


def split_by_keys(rows: DataFrame, batch_keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose key may be among ``batch_keys``, and rows whose key is surely not.

    Each key of the batch sets one bit by its hash. Keys that share a bit with one of
    them go to the first part too, so that part still needs a join.
    """
    def place(key: Column) -> Column:
        return F.pmod(key, F.lit(_KEY_BITS))

    hashed = F.xxhash64(*[F.col(k).cast(rows.schema[k].dataType) for k in batch_keys.columns])
    marks = (batch_keys.select(place(hashed).alias("_place"))
             .groupBy(F.bitmap_bucket_number("_place").alias("_bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_marks")))
    own = place(F.xxhash64(*batch_keys.columns))
    bit = F.bitmap_bit_position(own)
    byte = F.conv(F.hex(F.substring("_marks", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = (F.bitmap_bucket_number(own) == F.col("_bucket")) & (F.getbit(byte, (bit % 8).cast("int")) == 1)
    marks = F.broadcast(marks)
    return rows.join(marks, marked, "left_semi"), rows.join(marks, marked, "left_anti")


def _ts(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp")


def upsert(snapshot: DataFrame, batch: DataFrame, keys: list[str], values: list[str],
           batch_ts: dt.datetime | Column) -> DataFrame:
    """Insert new keys and overwrite every value column of existing keys.

    The batch must hold one row per key. Nulls in the batch overwrite. Keys
    absent from the batch keep their snapshot row untouched. ``_created_at`` is
    kept for existing keys and set to ``batch_ts`` for new ones; ``_modified_at``
    is ``batch_ts`` for every key in the batch.
    """
    ts = _ts(batch_ts)
    batch_keys = batch.select(*keys)
    touched, untouched = split_by_keys(snapshot, batch_keys)
    kept = untouched.unionByName(touched.join(batch_keys, keys, "left_anti"))
    created = (touched.select(*keys, "_created_at")
               .join(batch_keys, keys, "left_semi")
               .groupBy(*keys).agg(F.min("_created_at").alias("_created_at")))
    applied = (batch.join(created, keys, "left")
               .select(*keys, *values,
                       F.coalesce(F.col("_created_at"), ts).alias("_created_at"),
                       ts.alias("_modified_at")))
    # Keep the stored column order.
    order = [c for c in snapshot.columns if c in set(keys) | set(values)] + [
        "_created_at", "_modified_at"]
    return kept.select(*order).unionByName(applied).select(*order)


def key_changes(snapshot: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Batch keys flagged as inserted (not in the snapshot) or updated."""
    known = snapshot.select(*keys).distinct().withColumn("_known", F.lit(True))
    return (batch.select(*keys).join(known, keys, "left")
            .select(*keys, F.col("_known").isNotNull().alias("existed")))
