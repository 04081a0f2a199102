"""Document fingerprints by SpotSigs.

A signature is a chain of content words that follows a common word: the common word
itself and the next two words that aren't common. Common words are spread over prose but
rare in navigation, lists and junk, so the set of a text's signatures stands for its
prose. Texts without any have one signature of all their words.

Near copies are found between texts whose sets have similar lengths: sets are dealt into
length partitions such that two sets of Jaccard similarity ``similarity`` lie in the same
or in neighbouring ones. There only sets that share one of their first signatures are
compared. All work is done by SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import bind, jaccard, prefix_length

#: Frequent function words of English, French, German and Spanish.
COMMON_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was were with "
    "au avec ce dans des du en est et la le les ou par pas pour que qui sur un une "
    "auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "como con de del el es las los no para por se su una y"
).split()


def signatures(text: Column) -> Column:
    """Sorted array of the distinct signatures of a text, as 32-bit hashes (null: as empty)."""

    def common(word: Column) -> Column:
        return word.isin(*sorted(set(COMMON_WORDS)))

    def chains(content: Column) -> Column:
        found = F.transform(content, lambda c, i: F.when(
            common(c["before"]), F.hash(c["before"], c["word"], F.get(content, i + 1)["word"])))
        return F.array_distinct(F.filter(found, lambda s: s.isNotNull()))

    def of(words: Column) -> Column:
        placed = F.transform(words, lambda w, i: F.struct(
            w.alias("word"), F.get(words, i - 1).alias("before")))
        found = bind(F.filter(placed, lambda p: ~common(p["word"])), chains)
        return bind(found, lambda s: F.when(F.size(s) > 0, F.sort_array(s))
                    .otherwise(F.array(F.hash(F.array_join(words, " ")))))

    return bind(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), of)


def fingerprint(signature_set: Column) -> Column:
    """A signature set as text: its hashes in hexadecimal, in order."""
    return F.array_join(F.transform(signature_set, lambda s: F.hex(
        s.cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature sets, from 0 to 1."""
    return jaccard(a, b)


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                similarity: float = 0.8) -> DataFrame:
    """(a, b, similarity) between distinct signature sets, each named by its smallest id.

    Texts with equal sets are copies and appear as one; rows without an id are left out.
    """
    sets = (docs.where(F.col(id_col).isNotNull())
            .select(F.col(id_col).alias("id"), signatures(F.col(text_col)).alias("s"))
            .groupBy("s").agg(F.min("id").alias("id")).withColumn("n", F.size("s")))
    part = F.floor(F.log(F.col("n")) / -math.log(similarity))
    first = sets.select("id", "s", "n", part.alias("part"), F.explode(
        F.slice("s", 1, prefix_length(F.col("n"), similarity))).alias("key"))
    a = first.select(F.col("id").alias("a"), F.col("s").alias("sa"), F.col("n").alias("na"), "key",
                     F.explode(F.array("part", F.col("part") + 1)).alias("part"))
    b = first.select(F.col("id").alias("b"), F.col("s").alias("sb"), F.col("n").alias("nb"), "key", "part")
    # The shorter set is looked for in its own partition and the next; of equal ones the smaller id.
    pairs = (a.join(b, ["part", "key"])
             .where("(na < nb OR na = nb AND a < b)").where(F.col("na") >= similarity * F.col("nb"))
             .select("a", "b", likeness(F.col("sa"), F.col("sb")).alias("similarity")))
    return (pairs.where(F.col("similarity") >= similarity)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "similarity").distinct())
