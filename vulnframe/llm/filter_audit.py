"""How text filters interact: what each removes in every order in which they can run.

Words are encoded by a dictionary of the whole corpus, and each batch of documents becomes
a shard of a sparse document-term matrix in compressed rows (CSR). Its row sums are the
documents' words, its numbers of nonzero entries their distinct words. The other filters'
conditions are SQL functions. Each document is then five flags, and documents with the
same flags behave alike in every order, so all orders are counted from at most 32 rows
for each part of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import job
from .common import read_table, stored

#: What makes a document fail: too few words; less than half of its words distinct; over 2%
#: capitals; holds a symbol; repeats the text of a document with a smaller id.
FILTERS = "ABCDE"
SYMBOLS = r"[#$%&*|]"
#: A task forgets the words it has seen when they are more than this.
MOST_WORDS = 500_000


def _words(text: str | None) -> list[bytes]:
    """Words between ASCII white space."""
    return text.encode("utf-8", "replace").split() if text else []


def word_id(word: bytes, bits: int = 63) -> int:
    """A word's id in the dictionary, unless another word shares it."""
    return xxhash.xxh64_intdigest(word) >> (64 - bits)


def shared_ids(texts: DataFrame, bits: int = 63) -> dict[bytes, int]:
    """Own ids (below 0) of the words of the corpus whose hash another word has, too.

    ``texts`` has one column. With all other words' hashes this is a dictionary without
    clashes. Of n distinct words about n * n / 2**63 are in it, so it is empty or very small.
    """
    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[bytes] = set()
        for batch in batches:
            new = {w for text in batch.iloc[:, 0] for w in _words(text)} - seen
            seen = new if len(seen) > MOST_WORDS else seen | new
            yield pd.DataFrame({"id": [word_id(w, bits) for w in new], "word": list(new)})

    clashes = (texts.mapInPandas(words, "id long, word binary").groupBy("id")
               .agg(F.min("word").alias("a"), F.max("word").alias("b")).where("a <> b").select("id"))
    if clashes.isEmpty():
        return {}
    found = texts.mapInPandas(words, "id long, word binary").join(clashes, "id").select("word").distinct()
    return {bytes(r["word"]): -1 - i for i, r in enumerate(found.orderBy("word").collect())}


class TermMatrix:
    """Rows of a document-term matrix: row i has the entries ``starts[i]`` to ``starts[i + 1]``
    of ``terms`` (word ids, ascending) and ``counts``."""

    def __init__(self, rows: list[np.ndarray]):
        doc = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        ids = np.concatenate([*rows, np.empty(0, np.int64)]).astype(np.int64)
        order = np.lexsort((ids, doc))
        doc, ids = doc[order], ids[order]
        first = np.ones(len(ids), bool)
        first[1:] = (ids[1:] != ids[:-1]) | (doc[1:] != doc[:-1])
        at = np.flatnonzero(first)
        self.terms, self.counts = ids[at], np.diff(np.append(at, len(ids)))
        self.starts = np.searchsorted(doc[at], np.arange(len(rows) + 1))

    def nonzeros(self) -> np.ndarray:
        return np.diff(self.starts)

    def row_sums(self) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(self.counts))[self.starts])


def word_counts(own_ids: dict[bytes, int], bits: int = 63):
    """Column function of a text: its numbers of words and of distinct words."""

    @F.pandas_udf("words long, distinct long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[bytes, int] = {}
        for texts in batches:
            if len(known) > MOST_WORDS:
                known = {}
            rows = []
            for words in map(_words, texts):
                for w in set(words).difference(known):
                    known[w] = own_ids.get(w, word_id(w, bits))
                rows.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
            shard = TermMatrix(rows)
            yield pd.DataFrame({"words": shard.row_sums(), "distinct": shard.nonzeros()})

    return of


def failed_filters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   part_col: str = "source", bits: int = 63) -> DataFrame:
    """(id, part, failed) of each document; bit i of ``failed`` is set if it fails filter i.

    Null texts are empty and null parts an empty string. A row without an id never counts as
    a repeat, nor as what another repeats; rows that repeat id and text aren't repeats of each other.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                        text.alias("text"))
    n = word_counts(shared_ids(texts.select("text"), bits), bits)(F.col("text"))
    capitals = F.length("text") - F.length(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    rows = stored(texts.withColumn("n", n).select(
        "id", "part", F.unhex(F.sha2("text", 256)).alias("digest"),
        (F.when(F.col("n.words") < 200, 1).otherwise(0)
         + F.when(100 * F.col("n.distinct") < 50 * F.col("n.words"), 2).otherwise(0)
         + F.when(100 * capitals > 2 * F.length("text"), 4).otherwise(0)
         + F.when(F.col("text").rlike(SYMBOLS), 8).otherwise(0)).alias("failed")), "filter_audit")
    # Joined by id, not by text, so a large group of copies is spread over all tasks.
    first = (rows.where("id IS NOT NULL").groupBy("digest").agg(F.min("id").alias("id"))
             .select("id", "digest", F.lit(True).alias("first")))
    repeats = F.col("id").isNotNull() & F.col("first").isNull()
    return rows.join(first, ["id", "digest"], "left").select(
        "id", "part", (F.col("failed") + F.when(repeats, 16).otherwise(0)).alias("failed"))


def audit_orders(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts of documents for each part, order of the filters and step.

    ``labels`` (doc_id, quality, toxic) says which documents are good or toxic; a repeated id
    counts once. Columns: ``kept`` after the step, ``removed`` by it, ``redundant`` (fail its filter but
    were removed before), ``unique_fails`` (fail no other filter), ``good_lost`` and ``toxic_lost``
    (of the removed), and ``shapley``: what its filter removes, summed over all orders.
    """
    known = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"))
    alike = (failed.join(known, "id", "left").groupBy("part", "failed")
             .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                  F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))

    orders = list(permutations(range(len(FILTERS))))
    steps = [("".join(FILTERS[f] for f in order), k + 1, 1 << order[k], sum(1 << f for f in order[:k]))
             for order in orders for k in range(len(order))]
    cases = sorted({(bit, before) for _, _, bit, before in steps})
    case = F.explode(F.array(*[F.struct(F.lit(bit).alias("bit"), F.lit(before).alias("before"))
                               for bit, before in cases]))
    fails = F.col("failed").bitwiseAND(F.col("bit")) != 0
    there = F.col("failed").bitwiseAND(F.col("before")) == 0

    def total(condition, of="n"):
        return F.sum(F.when(condition, F.col(of)).otherwise(0)).cast("long")

    counted = (alike.select("*", case.alias("case")).select("*", "case.*").groupBy("part", "bit", "before").agg(
        total(there & ~fails).alias("kept"), total(there & fails).alias("removed"),
        total(~there & fails).alias("redundant"), total(F.col("failed") == F.col("bit")).alias("unique_fails"),
        total(there & fails, "good").alias("good_lost"), total(there & fails, "toxic").alias("toxic_lost"),
        # A document that fails m filters falls to each of them in one m-th of the orders.
        F.sum(F.when(fails, F.col("n") * F.lit(len(orders)) / F.bit_count("failed")).otherwise(0))
        .cast("long").alias("shapley")))
    plan = failed.sparkSession.createDataFrame(steps, "filter_order string, step int, bit int, before int")
    return counted.join(F.broadcast(plan), ["bit", "before"]).drop("bit", "before").select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
        "toxic_lost", "shapley")


@job
def run_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """What the filters remove from each source's documents, in all orders."""
    return audit_orders(failed_filters(read_table(spark, root, "documents")), read_table(spark, root, "labels"))
