"""Mix documents of several sources to target weights by weighted fair queueing.

Each source has a target number of words and a queue of its documents in shuffled order,
repeated as often as the target needs. A document's virtual finish time is the number of
words that its source has sent with it, divided by the source's target: in one unit of
virtual time each source sends its target. Sorted by finish time and cut at the total
budget, the queues give a mix in which every source has its share at any point.

Running sums never put a source, or the mix, into one task. Rows are dealt into slots by
the range of what they are sorted by, slots are summed, and each slot is sorted alone.
All work is done by SQL functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import job
from .common import read_table, stored

#: Slots of a running sum, a power of two.
SLOTS = 4096


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), repeats: int = 3) -> DataFrame:
    """One row per source (null is one, too): its number ``queue``, ``source_size`` and ``target``.

    ``sizes`` has ``source`` and ``size``. Sources by code point, null last, take the weights in
    turn and share the sum of all sizes by weight. No target is above ``repeats`` times its
    source's size; what is over goes to the others by weight, until none is above. That
    gives all others the same words for each unit of weight. Sorted by the level at which a
    source is full, this common level is the highest one that is left after all before.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    queue = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    full = (sources.withColumn("queue", queue)
            .withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]),
                                        (F.col("queue") - 1) % len(weights)))
            .withColumn("most", F.col("source_size") * F.lit(float(repeats))))
    order = Window.orderBy(F.col("most") / F.col("weight"), "queue")
    before = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("source_size").over(Window.partitionBy()) - before
    level = left / F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (full.withColumn("level", level)
            .withColumn("level", F.max("level").over(Window.partitionBy()))
            .select("source", "queue", "source_size",
                    F.least("most", F.col("weight") * F.col("level")).alias("target")))


def running_sum(rows: DataFrame, group: list[str], slot: str, order: list[str], amount: str,
                into: str) -> DataFrame:
    """Add ``into``: the sum of ``amount`` over the rows of a group up to this one.

    Rows are ordered by ``slot``, then ``order``; the group's columns and the slot aren't null.
    """
    keys = [*group, slot]
    earlier = Window.partitionBy(*group).orderBy(slot).rowsBetween(Window.unboundedPreceding, -1)
    slots = (rows.groupBy(*keys).agg(F.sum(amount).alias("_sum"))
             .select(*keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn(into, F.sum(amount).over(within)).join(slots, keys)
            .withColumn(into, F.col(into) + F.col("_before")).drop("_before"))


def queued(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
           weights: Sequence[float] = (5, 2, 1), repeats: int = 3) -> DataFrame:
    """Each document's size, its source's ``queue``, ``source_size`` and ``target``, and ``sent``:
    the words of the source up to and including it, in shuffled order."""
    sizes = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                               word_count(F.col(text_col)).alias("size")), "mixing/sizes")
    targets = stored(source_targets(sizes, weights, repeats), "mixing/targets")
    shuffled = F.xxhash64(F.lit("mix"), "id")
    rows = (sizes.join(targets.withColumnRenamed("source", "_source"),
                       F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
            .withColumn("place", shuffled)
            .withColumn("slot", F.pmod(F.shiftright("place", 52), F.lit(SLOTS))))
    return running_sum(rows, ["queue"], "slot", ["place", "id", "size"], "size", "sent").drop("slot", "place")


def turns(queue: DataFrame) -> DataFrame:
    """One row for each time that a document is sent before its source's target, with its virtual
    ``finish`` time and ``mixed``: the words of the mix up to and including it."""
    again = F.greatest(F.ceil(F.col("target") / F.col("source_size")).cast("int") - 1, F.lit(0))
    rows = (queue.where("size > 0").withColumn("turn", F.explode(F.sequence(F.lit(0), again)))
            .withColumn("finish", finish(F.col("turn"))).where(in_time(F.col("turn"))))
    slot = F.floor(F.least("finish", F.lit(2.0)) * (SLOTS // 2))
    return running_sum(rows.withColumn("slot", slot), [], "slot", ["finish", "queue"], "size", "mixed").drop("slot")


def finish(turn: Column) -> Column:
    """Virtual finish time of a document's n-th turn (from 0)."""
    return (turn * F.col("source_size") + F.col("sent")) / F.col("target")


def in_time(turn: Column) -> Column:
    """Whether a document's n-th turn starts before its source's target is reached."""
    return turn * F.col("source_size") + F.col("sent") - F.col("size") < F.col("target")


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: Sequence[float] = (5, 2, 1), repeats: int = 3) -> DataFrame:
    """Every document with ``size``, ``source_size``, ``target``, ``taken`` and ``finish``.

    ``taken`` counts the words that the mix takes of it, repeats included, ``finish`` is the
    virtual time of its first turn: sort by it to read the mix in order. The same rows give
    the same mix. Null and empty texts have size 0 and are taken 0 times; a null source is a
    source. Rows without an id, and rows that repeat one, are documents of their own. An
    empty table gives an empty result.
    """
    queue = stored(queued(docs, id_col, text_col, source_col, weights, repeats), "mixing/queues")
    total = queue.agg(F.sum("size")).first()[0] or 0
    # The last turn within the budget; no two turns have the same finish time and queue.
    last = (turns(queue).where(F.col("mixed") <= total)
            .agg(F.max(F.struct("finish", "queue")).alias("last")).first()["last"])
    end = F.struct(F.lit(last["finish"] if last else -1.0).alias("finish"),
                   F.lit(last["queue"] if last else 0).alias("queue"))
    taken = sum((F.when(in_time(F.lit(n)) & (F.struct(finish(F.lit(n)).alias("finish"), "queue") <= end), 1)
                 .otherwise(0) for n in range(repeats)), F.lit(0))
    return queue.select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
        F.when(F.col("size") > 0, F.col("size") * taken).otherwise(0).cast("long").alias("taken"),
        F.when(F.col("size") > 0, finish(F.lit(0))).alias("finish"))


@job
def run_mixing(spark: SparkSession, root: str) -> DataFrame:
    """The share of each document in a mix of all documents."""
    return mix(read_table(spark, root, "documents")).drop("source")
