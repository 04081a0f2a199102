"""Removal of repeated lines by an exact set-similarity join.

The tokens of a line are its runs of five words; two lines match when the Jaccard
similarity of their token sets is at least 0.8. A line goes if an earlier line of any
document matches it. A line of one to four words has all of them as its only token, so it
matches lines of the same words. Lines without a word always stay.

1. Screen. With any fixed order of tokens, two matching sets share some of their first
   tokens. Only lines that share three such tokens with different lines go on. They are few.
2. Join. The tokens of the lines left are ordered by rarity. Lines are paired by their
   first tokens, with bounds on their lengths and on the tokens' places, and verified.
   Tokens that no other line has among its first ones can't be common and don't count there.
   Every line is first tried against the earliest one that has the token, which settles
   most lines of a large group of variants; only the rest meet all earlier lines.

All work is done by SQL functions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import job
from .columns import jaccard, prefix_length
from .common import read_table, stored

SHINGLE_WORDS = 5
#: More than any line's words.
_ALL = 1 << 30
#: So many first tokens must be shared for a line to be compared, or all of a shorter line. At most
#: four, as two matching lines of five tokens can have only four in common.
_SHARED = 3
SIMILARITY = 0.8
#: Up to this many 64-bit hashes are sent to all tasks.
_SENT_HASHES = 1_000_000
#: Up to this many places of lines, of four bytes each, are sent to all tasks.
_SENT_PLACES = 8_000_000
#: A token's rarity is the number of tokens in its class, one of so many by hash. Frequent
#: tokens stand out, and the counts fit into every task however many tokens there are.
_CLASSES = 1 << 16


def _words(line: Column) -> Column:
    """Words between white space."""
    other_space = reduce(or_, [F.contains(line, F.lit(c)) for c in "\t\x0b\f\r"])
    # A single space needs no regular expression, which is several times faster.
    return F.array_remove(F.when(other_space, F.split(line, r"\s+")).otherwise(F.split(line, " ")), "")


def _with_tokens(rows: DataFrame, line: str) -> DataFrame:
    """Add ``tokens``: sorted distinct hashes of a line's runs of five words, or of all words of a shorter line.

    Hashes of one, two and four words are joined to those of five.
    """
    def joined(hashes: str, after: str, by: int) -> Column:
        return F.zip_with(hashes, F.slice(after, by + 1, _ALL), lambda x, y: F.xxhash64(x, y))

    return (rows.withColumn("_one", F.transform(_words(F.col(line)), lambda w: F.xxhash64(w)))
            .withColumn("_two", joined("_one", "_one", 1))
            .withColumn("_four", joined("_two", "_two", 2))
            .withColumn("_runs", joined("_four", "_one", 4))
            .withColumn("tokens", F.sort_array(F.array_distinct(F.slice("_runs", F.lit(1), F.greatest(
                F.size("_one") - (SHINGLE_WORDS - 1), F.least(F.size("_one"), F.lit(1)))))))
            .drop("_one", "_two", "_four", "_runs"))


def _lines(docs: DataFrame) -> DataFrame:
    """(doc, id, at, value, line) for all lines in lower case; ``line`` is a hash of the value."""
    return (docs.select("doc", "id", F.posexplode(F.split(F.lower("text"), "\n")).alias("at", "value"))
            .withColumn("line", F.xxhash64("value")))


def _sent_if_small(hashes: DataFrame) -> DataFrame:
    """Let all tasks have a stored table of hashes, if it is small."""
    return F.broadcast(hashes) if hashes.count() <= _SENT_HASHES else hashes


def _screened(lines: DataFrame) -> DataFrame:
    """Hashes of the lines that share enough first tokens with different lines."""
    first = lines.select("line", F.size("first").alias("n"), F.explode("first").alias("token"))
    shared = stored(first.groupBy("token").agg(F.min("line").alias("lo"), F.max("line").alias("hi"))
                    .where("lo < hi").select("token"), "shared_tokens")
    return stored(first.join(_sent_if_small(shared), "token", "left_semi")
                  .groupBy("line", "n").agg(F.size(F.collect_set("token")).alias("shared"))
                  .where(F.col("shared") >= F.least("n", F.lit(_SHARED))).select("line"), "screened_lines")


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The later lines of the pairs that match. Only the tokens of paired lines are shuffled."""
    pairs = stored(pairs.select("a", "b").distinct(), "line_pairs")
    paired = stored(pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct(), "paired_lines")
    sets = sets.join(_sent_if_small(paired), "line", "left_semi")
    a = sets.select(F.col("line").alias("a"), F.col("tokens").alias("ta"))
    b = sets.select(F.col("line").alias("b"), F.col("tokens").alias("tb"))
    return (pairs.join(a, "a").join(b, "b")
            .where(jaccard(F.col("ta"), F.col("tb")) >= SIMILARITY)
            .select(F.col("b").alias("line")).distinct())


def _by_rarity(sets: DataFrame) -> Column:
    """The tokens of a set in ascending order of the size of their class.

    A token's lowest 16 bits are its class. They give way to the class's rank, which is put
    before the other bits, so that tokens stay distinct and sort as plain numbers.
    """
    rows = sets.select(F.explode("tokens").alias("token")).groupBy(
        F.col("token").bitwiseAND(_CLASSES - 1).alias("c")).count().collect()
    first = [0] * _CLASSES
    for rank, r in enumerate(sorted(rows, key=lambda r: (r["count"], r["c"]))):
        first[r["c"]] = (rank - _CLASSES // 2) << 48
    ranks = F.split(F.lit(",".join(map(str, first))), ",").cast("array<long>")
    return F.sort_array(F.transform("tokens", lambda t: F.get(
        ranks, t.bitwiseAND(_CLASSES - 1).cast("int")) + F.shiftrightunsigned(t, 16)))


def _later_matches(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Hashes of the lines that match a different, earlier line."""
    sets = stored(_with_tokens(
        _lines(docs).join(_sent_if_small(_screened(lines)), "line").groupBy("line")
        .agg(F.min(F.struct("id", "doc", "at")).alias("place"), F.min("value").alias("value")), "value")
        .select("line", "place", "tokens"), "line_tokens")
    first = stored(
        sets.select("line", "place", F.size("tokens").alias("size"), F.posexplode(F.slice(
            _by_rarity(sets), 1, prefix_length(F.size("tokens"), SIMILARITY))).alias("k", "token")), "first_tokens")
    shared = first.groupBy("token").count().where("count > 1").select("token")
    order = Window.partitionBy("line").orderBy("k")
    first = stored(first.join(shared, "token", "left_semi")
                   .withColumn("before", F.row_number().over(order) - 1), "shared_first_tokens")

    def possible(a: str, b: str) -> Column:
        x, y, i, j, m, n = (F.col(f"{s}.{c}") for c in ("size", "k", "before") for s in (a, b))
        # From this token on, all can be common; before it, only tokens that other lines have too.
        common = F.least(x - i, y - j) + F.least(m, n)
        return ((F.least(x, y) >= SIMILARITY * F.greatest(x, y) - 1e-9)
                & (common >= SIMILARITY / (1 + SIMILARITY) * (x + y) - 1e-9))

    def pairs(earlier: DataFrame, later: DataFrame) -> DataFrame:
        a, b = earlier.alias("a"), later.alias("b")
        return a.join(b, (F.col("a.token") == F.col("b.token")) & (F.col("a.place") < F.col("b.place"))
                      & possible("a", "b")).select(F.col("a.line").alias("a"), F.col("b.line").alias("b"))

    earliest = (first.groupBy("token").agg(F.min(F.struct("place", "line", "size", "k", "before")).alias("e"))
                .select("token", "e.*"))
    settled = stored(_verified(pairs(earliest, first), sets), "settled_lines")
    rest = first.join(settled, "line", "left_anti")
    return settled.unionAll(_verified(pairs(first, rest), sets))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the same rows and columns, and without later matches in the texts.

    Lines are ordered by id (null first), document and place. Rows that are equal in id and
    text are one document. Null texts stay null; a text can become empty.
    """
    key = F.xxhash64(id_col, text_col)
    texts = docs.select(key.alias("doc"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # In the order of their hashes, two matching lines have ``_SHARED`` tokens in common among so many.
    lines = stored(_with_tokens(_lines(texts), "value").select(
        "line", F.struct("id", "doc", "at").alias("place"),
        F.slice("tokens", F.lit(1), prefix_length(F.size("tokens"), SIMILARITY) + (_SHARED - 1)).alias("first")), "lines")
    places = lines.where(F.size("first") > 0).select("line", "place")
    repeated = (places.groupBy("line").agg(F.min("place").alias("first"), F.max("place").alias("last"))
                .where("first < last").select("line", "first"))
    near = _later_matches(texts, lines).select("line", F.lit(True).alias("near"))
    decided = repeated.join(near, "line", "full")
    gone = stored(places.join(decided, "line").where("near OR place > first")
                  .groupBy(F.col("place.doc").alias("doc"))
                  .agg(F.collect_set("place.at").alias("gone")), "lines_to_go")
    if gone.agg(F.coalesce(F.sum(F.size("gone") + 4), F.lit(0))).first()[0] <= _SENT_PLACES:
        gone = F.broadcast(gone)  # so that no text is shuffled
    rows = docs.select(key.alias("doc"), F.struct("*").alias("row")).join(gone, "doc", "left")
    text = F.col("row")[text_col]
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("gone", i)), "\n")
    return rows.select(*[F.when(F.col("gone").isNull(), text).otherwise(kept).alias(c) if c == text_col
                         else F.col("row")[c].alias(c) for c in docs.columns])


@job
def run_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that repeat earlier ones."""
    return drop_repeated_lines(read_table(spark, root, "documents"))
