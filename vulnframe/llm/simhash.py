"""Near-duplicate documents by SimHash fingerprints, compared through pivot distance tables.

A fingerprint has a bit set where more than half of the text's shingle hashes have
it. Two fingerprints link when at most ``max_distance`` bits differ. Candidates are
found without comparing all pairs:

1. The 64 bits are cut into ``max_distance + 2`` blocks. Two linked fingerprints agree
   on at least two whole blocks, so joining on every pair of blocks misses no link.
2. Every fingerprint has a table of its Hamming distances to 16 reference fingerprints.
   By the triangle inequality two fingerprints are at least as far apart as their
   distances to any reference differ; pairs beyond ``max_distance`` are discarded there.
3. The survivors' own distance decides.

Copies share a fingerprint and are compared once, whatever their number.
"""

import itertools
import random
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import link_components
from ..session import cut_lineage, job
from .common import read_table, stored

N_REFERENCES = 16
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of a text's word shingles, repeats included (no word: 0).

    A-Z are lower-cased and words end at ASCII white space. A text of fewer words
    than a shingle holds is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, _BLOCK):  # a very long text never holds all its hashes at once
        end = min(n, start + _BLOCK)
        runs = [words[start + k: end + k] for k in range(min(shingle_words, len(words)))]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, seed) for s in map(b" ".join, zip(*runs))),
                             np.uint64, end - start)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(ones * 2 > n, bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprints(text: Column, shingle_words: int = 3) -> Column:
    """Column of fingerprints as signed 64-bit integers."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _block_keys(max_distance: int) -> list[int]:
    """A mask for every pair of blocks."""
    edges = [64 * k // (max_distance + 2) for k in range(max_distance + 3)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in itertools.pairwise(edges)]
    return [_signed(a | b) for a, b in itertools.combinations(blocks, 2)]


def fingerprint_links(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links (a, b), a < b, between distinct values of ``fp`` that differ in few bits."""
    rng = random.Random(64)
    distances = [F.bit_count(F.col("fp").bitwiseXOR(F.lit(_signed(rng.getrandbits(64)))))
                 .cast("long") for _ in range(N_REFERENCES)]
    # Eight distances fit in one long.
    packed = [sum((F.shiftleft(d, 8 * k) for k, d in enumerate(distances[i:i + 8])), F.lit(0))
              for i in range(0, N_REFERENCES, 8)]
    table = prints.select("fp").where("fp IS NOT NULL").distinct().select("fp", *[
        p.alias(f"t{i}") for i, p in enumerate(packed)])
    keyed = table.select("*", F.explode(F.array(*[
        F.struct(F.lit(i).alias("blocks"), F.col("fp").bitwiseAND(F.lit(mask)).alias("bits"))
        for i, mask in enumerate(_block_keys(max_distance))])).alias("k")).select(
            "fp", "t0", "t1", "k.blocks", "k.bits")
    a, b = keyed.alias("a"), keyed.alias("b")

    def coordinate(side: str, k: int) -> Column:
        return F.shiftright(F.col(f"{side}.t{k // 8}"), 8 * (k % 8)).bitwiseAND(F.lit(127))

    near = F.col("a.fp") < F.col("b.fp")
    for k in range(N_REFERENCES):
        near &= F.abs(coordinate("a", k) - coordinate("b", k)) <= max_distance
    near &= F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= max_distance
    return (a.join(b, (F.col("a.blocks") == F.col("b.blocks"))
                   & (F.col("a.bits") == F.col("b.bits")) & near)
            .select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b")).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """(id, fp, component_id) for every row; a component is named by its smallest id.

    Null and empty texts have fingerprint 0 and link like any other. Rows that repeat
    an id stay separate rows; rows without an id can be in a component but never name
    one unless it has no other rows. An empty table gives an empty result.
    """
    prints = cut_lineage(docs.select(F.col(id_col).alias("id"),
                                     fingerprints(F.col(text_col), shingle_words).alias("fp")))
    linked = link_components(fingerprint_links(prints, max_distance))
    first = prints.groupBy("fp").agg(F.min("id").alias("id"))
    groups = (first.join(linked, first["fp"] == linked["node"], "left")
              .select("fp", "id", F.coalesce("component", "fp").alias("component")))
    names = groups.groupBy("component").agg(F.min("id").alias("component_id"))
    named = groups.select("fp", "component").join(names, "component").select("fp", "component_id")
    return prints.join(named, "fp").select(F.col("id").alias(id_col), "fp", "component_id")


def keep_one_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """One row of each component of ``docs``, all columns: one with the smallest id.

    This also holds for rows that repeat an id. Rows without an id are kept.
    """
    found = stored(near_duplicates(docs, id_col, text_col, shingle_words, max_distance)
                   .where(F.col(id_col).isNotNull())
                   .select(F.col(id_col).alias("id"), "fp", "component_id"), "near_duplicates")
    ids = stored(found.groupBy("id").agg(F.count("fp").alias("n"), F.min("component_id").alias("first"))
                 .where("n > 1 OR id > first"), "near_duplicate_ids")
    single = docs.join(ids.select(F.col("id").alias("_other")), docs[id_col] == F.col("_other"), "left_anti")
    # Rows that repeat an id are told apart by their fingerprints.
    row = docs.select(F.struct("*").alias("row"))
    repeated = (row.join(ids.where("n > 1"), F.col("row")[id_col] == F.col("id"), "left_semi")
                .select("row", F.col("row")[id_col].alias("id"),
                        fingerprints(F.col("row")[text_col], shingle_words).alias("fp"))
                .join(found.where("id = component_id").distinct(), ["id", "fp"])
                .dropDuplicates(["component_id"]).select("row.*"))
    return single.unionAll(repeated)


@job
def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and component of every document."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                        "component_id")
