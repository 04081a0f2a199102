"""Exact joins of similar sets, for near copies of short texts.

Two sets match when their Jaccard similarity reaches a bound, so only few tokens can be in one
of them alone. Dealt by hash into one part more than that, the tokens of two matching sets
agree in at least one whole part, and only sets that share a part are compared. A part mixes
tokens from all over a text, so texts that merely have a sentence in common rarely meet. Pairs
are compared by a short sketch of both sets first, before anything is written about them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .graph import link_components

#: 64 bits that each tell whether an odd number of the tokens fall on them.
_SKETCH = "aggregate(filter(tokens, t -> {}), 0L, (s, t) -> s ^ shiftleft(1L, int(pmod(shiftright(t, 20), 64))))"


def jaccard(a: Column, b: Column) -> Column:
    """Jaccard similarity of two arrays without repeats, not both empty."""
    both = F.size(F.array_intersect(a, b))
    return both / (F.size(a) + F.size(b) - both)


def _parts(sets: DataFrame, similarity: float) -> DataFrame:
    """(id, size, low, high, part): keys of the parts of each set, and its sketch.

    The number of parts follows the size, in steps so wide that matching sets are at most one step
    apart. Each set is dealt out for its own step and for the next one.
    """
    width = max(-math.log(similarity), 1e-3)
    step = F.floor(F.log(F.size("tokens")) / width + 1e-9)
    largest = F.floor(F.exp((F.col("step") + 1) * width) + 1e-6)
    apart = F.floor(2 * largest * (1 - similarity) / (1 + similarity) + 1e-9)
    dealt = sets.select("id", F.size("tokens").alias("size"), F.expr(_SKETCH.format("t < 0")).alias("low"),
                        F.expr(_SKETCH.format("t >= 0")).alias("high"), F.array_sort("tokens").alias("tokens"),
                        F.explode(F.array(step, step + 1)).alias("step")).withColumn("n", apart + 1)
    return dealt.select("id", "size", "low", "high", F.explode(F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("n") - 1),
        lambda i: F.xxhash64("step", i, F.filter("tokens", lambda t: F.pmod(t, F.col("n")) == i)))).alias("part"))


def _candidates(left: DataFrame, right: DataFrame, similarity: float, extra: str) -> DataFrame:
    """Pairs (a, b) of sets that share a part, can match by size and sketch, and meet ``extra``."""
    a, b = left.alias("a"), right.alias("b")
    x, y = F.col("a.size"), F.col("b.size")
    # A token in one set alone changes one bit, so this many at least are in one set alone.
    apart = F.expr("bit_count(a.low ^ b.low) + bit_count(a.high ^ b.high)")
    return (a.join(b, (F.col("a.part") == F.col("b.part"))
                    & (apart <= (1 - similarity) / (1 + similarity) * (x + y) + 1e-9)
                    & (F.least(x, y) >= similarity * F.greatest(x, y) - 1e-9) & F.expr(extra))
            .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct())


def _matches(left: DataFrame, right: DataFrame, sets: DataFrame, similarity: float, extra: str) -> DataFrame:
    """Verified links (a, b) among the candidates."""
    pairs = _candidates(left, right, similarity, extra)
    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("tokens").alias("ta")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("tokens").alias("tb")), "b")
            .where(jaccard(F.col("ta"), F.col("tb")) >= similarity - 1e-9).select("a", "b"))


def similar_groups(sets: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(node, component) of all sets that match another one, directly or through others.

    ``sets`` has a unique ``id`` and ``tokens``, an array of different longs that are hashes. Sets
    without tokens match none. Each set is first compared with the smallest id that has its part, which
    joins most of a large group of variants. Only parts whose sets are still in different
    groups then have all their pairs across groups compared, so no link between groups is lost.
    """
    parts = cut_lineage(_parts(sets.where(F.size("tokens") > 0), similarity))
    smallest = parts.groupBy("part").agg(F.min(F.struct("id", "size", "low", "high")).alias("s")).select("part", "s.*")
    near = cut_lineage(_matches(smallest, parts, sets, similarity, "a.id < b.id"))
    found = link_components(near)
    grouped = (parts.join(found, F.col("id") == F.col("node"), "left")
               .select("id", "size", "low", "high", "part", F.coalesce("component", "id").alias("group")))
    open_parts = grouped.groupBy("part").agg(F.min("group").alias("lo"), F.max("group").alias("hi")).where("lo < hi")
    rest = cut_lineage(grouped.join(open_parts.select("part"), "part", "left_semi"))
    return link_components(near.unionByName(_matches(rest, rest, sets, similarity, "a.group < b.group")))
