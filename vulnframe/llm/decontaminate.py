"""Benchmark decontamination by latent semantic retrieval.

Documents are searched for passages that repeat a benchmark item, also in other words:

1. Passages (overlapping windows of words) become TF-IDF vectors over the words of the
   benchmark; the document frequencies cover all documents. Their lengths follow those of
   the items. Items longer than the longest passage are cut into several parts.
2. A randomised singular value decomposition of the passage matrix gives a small latent
   space. The sums over the passages of all documents are made in the tasks and added up by Spark.
3. Every passage of every document is compared with every item, or part of one, by cosine in that space.
   Both are measured inside it, so a copy is as near to its item in a large benchmark, which
   does not fit into the space as a whole, as in a small one. Words outside the benchmark
   only add to a passage's length, so the share of its weight that lies on benchmark words
   bounds the cosine; passages below are done with.
4. Passages above the cosine bound are verified: the longest common subsequence of words
   must cover a share of the item, and so must that of its answer (its last words).

Items that a document repeats word for word are also looked up directly, by their first
words and then as a whole. These are found whatever else stands around them.

The benchmark is a stated set of items that every task holds; ``max_items`` bounds it.
"""

import math
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import job
from .common import read_table, stored

WORDS = re.compile(r"[^\W_]+")
#: Lengths of passages in words. Those are used that some item, or part of one, fills well.
WINDOWS = (6, 12, 24, 48)
DIMENSIONS = 256
#: How much more an item counts than a passage when the latent space is fitted.
_ITEM_WEIGHT = 1000
#: Passages that are multiplied at once when the latent space is fitted.
_FIT_PASSAGES = 128
_PIECE_WORDS = 20_000
#: Words outside the benchmark are counted in so many classes by hash, which fit into every task.
_CLASSES = 1 << 16
#: Characters whose words get their keys at once. Powers of the keys' factor are kept for twice as many.
_PIECE_CHARACTERS = 1 << 15
_FACTOR = 0x9E3779B97F4A7C15
#: Copies are looked up by so many first words of an item, or all of a shorter one.
_START_WORDS = 4


def words_of(text: str | None) -> list[str]:
    return WORDS.findall((text or "").lower())


def common_subsequence(a: list, b: list) -> int:
    """Length of the longest common subsequence, with one integer as the row of the table."""
    places: dict = {}
    for i, w in enumerate(a):
        places[w] = places.get(w, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for w in b:
        both = row & places.get(w, 0)
        row = (row + both | row - both) & full
    return len(a) - row.bit_count()


@cache
def _letters() -> np.ndarray:
    """For every code point, whether words hold it."""
    return np.fromiter((chr(c).isalnum() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the keys' factor, and of its inverse, modulo 2**64."""
    up, down = (np.full(size, f, np.uint64).cumprod() for f in (_FACTOR, pow(_FACTOR, -1, 1 << 64)))
    return up, down


_kept_powers = cache(_powers)


def _piece_keys(text: str) -> np.ndarray:
    code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = np.zeros(len(code) + 2, bool)
    letter[1:-1] = _letters()[code]
    border = np.flatnonzero(letter[1:] != letter[:-1])
    start, end = border[::2], border[1::2]
    up, down = (_kept_powers if len(code) < 2 * _PIECE_CHARACTERS else _powers)(
        max(len(code), 2 * _PIECE_CHARACTERS))
    sums = np.zeros(len(code) + 1, np.uint64)
    np.cumsum(code * up[:len(code)], out=sums[1:])
    return (sums[end] - sums[start]) * down[start]


def word_keys(text: str | None) -> np.ndarray:
    """64-bit keys of the words that ``words_of`` finds: a polynomial of each word's characters."""
    text = (text or "").lower()
    found, at = [np.zeros(0, np.uint64)], 0
    while at < len(text):
        end = at + _PIECE_CHARACTERS
        while end < len(text) and text[end - 1].isalnum():  # no word is cut
            end += 1
        found.append(_piece_keys(text[at:end]))
        at = end
    return np.concatenate(found)


class Vocabulary:
    """The benchmark's words. Ids are places among them, or after them the class of any other word."""

    def __init__(self, words: list[str]):
        keys = word_keys(" ".join(words))
        self.known = len(words)
        self.order = np.append(keys.argsort(), 0)
        self.keys = np.append(np.sort(keys), np.uint64(0))

    def ids(self, text: str | None) -> np.ndarray:
        """The ids of a text's words."""
        keys = word_keys(text)
        at = self.keys[:-1].searchsorted(keys)
        group = (keys ^ keys >> np.uint64(32)) * np.uint64(_FACTOR) >> np.uint64(48)
        return np.where((self.keys[at] == keys) & (at < self.known), self.order[at],
                        self.known + group.astype(np.int64))


def parts(length: int) -> list[tuple[int, int]]:
    """(start, end) of the even parts of an item that fit into the longest passage."""
    n = -(-length // WINDOWS[-1])
    return [(length * k // n, length * (k + 1) // n) for k in range(n)]


@dataclass
class Index:
    """Benchmark items in latent space. ``basis`` maps a word to its weighted latent vector.

    ``items`` has each item's id and the ids of its words.
    ``vectors`` has a row for each part of an item, and ``owners`` that item's position.
    ``starts`` has the lengths of the items that begin with the same words, by the number and
    the key of these words; ``whole`` has the items by all their words.
    """

    items: list[tuple[int, np.ndarray]]
    vocabulary: Vocabulary
    idf: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    owners: np.ndarray = field(init=False)
    windows: list[int] = field(init=False)
    starts: dict[int, dict[int, set[int]]] = field(default_factory=dict)
    whole: dict[bytes, list[int]] = field(default_factory=dict)

    def __post_init__(self):
        cut = [(item, b - a) for item, (_, ids) in enumerate(self.items) for a, b in parts(len(ids))]
        self.owners = np.array([item for item, _ in cut], np.int64)
        lengths = {n for _, n in cut}
        self.windows = [w for w in WINDOWS if any(w <= 2 * n <= 4 * w for n in lengths)]
        for item, (_, ids) in enumerate(self.items):
            size = min(_START_WORDS, len(ids))
            self.starts.setdefault(size, {}).setdefault(int(_run_keys(ids, np.array([0]), size)[0]), set()).add(len(ids))
            self.whole.setdefault(ids.tobytes(), []).append(item)

    def latent(self, ids: np.ndarray) -> np.ndarray:
        """The words' latent vectors; the last row of the basis is zero, for all outside the benchmark."""
        return self.basis[np.minimum(ids, self.vocabulary.known)]


def _run_keys(ids: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """64-bit keys of the runs of ``size`` words that begin at these places."""
    keys = np.zeros(len(at), np.uint64)
    for k in range(size):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + ids[at + k].astype(np.uint64)
    return keys


def exact_copies(ids: np.ndarray, index: Index) -> set[int]:
    """Positions in ``index.items`` of the items that the words repeat one for one."""
    found: set[int] = set()
    for size, lengths in index.starts.items():
        inside = ids < index.vocabulary.known
        for k in range(1, size):
            inside = inside[:-1] & (ids[k:] < index.vocabulary.known)
        places = np.flatnonzero(inside)
        for at, key in zip(places.tolist(), _run_keys(ids, places, size).tolist()):
            for length in lengths.get(key, ()):
                found.update(index.whole.get(ids[at:at + length].tobytes(), ()))
    return found


def _normalized(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _document_frequencies(docs: DataFrame, vocabulary: Vocabulary) -> tuple[int, np.ndarray]:
    """The number of documents, and how many hold each word or class of words, over all documents."""
    size = vocabulary.known + _CLASSES

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, found, last = 0, np.zeros(size, np.int64), np.zeros(size, np.int64)
        for batch in batches:
            for text in batch["text"]:
                n += 1
                ids = vocabulary.ids(text)
                places = np.arange(len(ids))
                last[ids] = places
                found[ids[last[ids] == places]] += 1  # each word once
        held = np.flatnonzero(found)
        yield pd.DataFrame({"word": np.append(held, -1), "n": np.append(found[held], n)})

    rows = docs.mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = {r["word"]: r["n"] for r in rows.collect()}
    return counts.get(-1, 0), np.array([counts.get(i, 0) for i in range(size)], float)


def fit_index(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
              item_text_col: str = "text", max_items: int = 20_000) -> Index:
    """Fit the latent space on all of ``docs`` and place the benchmark items in it.

    Items without any word are left out. More than ``max_items`` items are refused.
    """
    rows = benchmark.select(item_col, item_text_col).limit(max_items + 1).collect()
    if len(rows) > max_items:
        raise ValueError(f"the benchmark has more than {max_items} items")
    items = sorted(((r[0], w) for r in rows if (w := words_of(r[1]))), key=lambda x: (x[0] is None, x))
    vocabulary = Vocabulary(sorted({w for _, ws in items for w in ws}))
    items = [(item, vocabulary.ids(" ".join(ws))) for item, ws in items]
    known = vocabulary.known
    texts = docs.select(F.col(text_col).alias("text"))
    n_docs, df = _document_frequencies(texts, vocabulary)
    idf = np.log((n_docs + 2) / (df + 1)).astype(np.float32)
    index = Index(items, vocabulary, idf, np.zeros((0, 0)), np.zeros((0, 0)))
    rng = np.random.default_rng(7)
    start = rng.standard_normal((known, DIMENSIONS + 8)).astype(np.float32) * idf[:known, None]

    def add_product(passages: list[np.ndarray], total: np.ndarray, weight: float = 1) -> None:
        """Add A'(A start) to ``total`` for the matrix A of these passages, each of length one."""
        ids = np.concatenate([np.zeros(0, np.int64), *passages])
        row = np.repeat(np.arange(len(passages)), [len(p) for p in passages])
        inside = ids < known
        words, column = np.unique(ids[inside], return_inverse=True)  # other columns of A are zero
        a = np.bincount(row[inside] * len(words) + column, minlength=len(passages) * len(words)).reshape(
            len(passages), len(words)) * idf[words]
        outside = np.bincount(row[~inside], idf[ids[~inside]] ** 2, len(passages))
        a = (a / np.maximum(np.sqrt((a ** 2).sum(axis=1) + outside), 1e-9)[:, None]).astype(np.float32)
        total[words] += np.float32(weight) * a.T @ (a @ start[words])

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, waiting = np.zeros(start.shape), []
        for batch in batches:
            for text in batch["text"]:
                ids = vocabulary.ids(text)
                waiting += [ids[i:i + WINDOWS[-1]] for i in range(0, len(ids), WINDOWS[-1])]
                if len(waiting) >= _FIT_PASSAGES:
                    for i in range(0, len(waiting), _FIT_PASSAGES):
                        add_product(waiting[i:i + _FIT_PASSAGES], total)
                    waiting = []
        add_product(waiting, total)
        held = np.flatnonzero(total.any(axis=1))
        yield pd.DataFrame({"word": held, "row": pd.Series(list(total[held]), dtype=object)})

    def add_up(group: pd.DataFrame) -> pd.DataFrame:
        word, at = np.unique(group["word"].to_numpy(), return_inverse=True)
        total = np.zeros((len(word), start.shape[1]))
        np.add.at(total, at, np.stack(group["row"].to_list()))
        return pd.DataFrame({"word": word, "row": pd.Series(list(total), dtype=object)})

    schema = "word long, row array<double>"
    sums = (texts.mapInPandas(sketch, schema).groupBy(F.col("word") % 32)
            .applyInPandas(add_up, schema))
    gathered = np.zeros(start.shape)
    for r in sums.collect():
        gathered[r["word"]] = r["row"]
    for i in range(0, len(items), 256):
        add_product([ids for _, ids in items[i:i + 256]], gathered, _ITEM_WEIGHT)
    left = np.linalg.svd(gathered, full_matrices=False)[0][:, :DIMENSIONS]
    index.basis = np.vstack([left * idf[:known, None], np.zeros((1, left.shape[1]))]).astype(np.float32)
    index.vectors = _normalized(np.array(
        [index.latent(ids[a:b]).sum(axis=0) for _, ids in items for a, b in parts(len(ids))],
        np.float32).reshape(len(index.owners), index.basis.shape[1]))
    return index


def near_passages(ids: np.ndarray, index: Index, min_cosine: float) -> Iterator[tuple[int, int, int]]:
    """(first word, size, item) for the passages of all sizes with at least ``min_cosine`` to an item."""
    n, weight = len(ids), index.idf[ids].astype(np.float64) ** 2
    sums = np.zeros((2, n + 1 + WINDOWS[-1]))  # of the benchmark's words, and of all
    sums[:, 1:n + 1] = np.where(ids < index.vocabulary.known, weight, 0).cumsum(), weight.cumsum()
    sums[:, n + 1:] = sums[:, n:n + 1]
    for size in index.windows if n else ():
        step = size // 4
        count = len(range(0, max(1, n - size + step), step))
        inside, total = sums[:, size::step][:, :count] - sums[:, ::step][:, :count]
        near = np.flatnonzero(inside >= min_cosine ** 2 * total)
        start, share = near * step, np.sqrt(inside[near] / total[near])
        for i in range(0, len(start), 256):
            own = start[i:i + 256]
            places = own[:, None] + np.arange(size)
            rows = np.where(places < n, ids[np.minimum(places, n - 1)], index.vocabulary.known)
            cosine = _normalized(index.latent(rows).sum(axis=1)) @ index.vectors.T * share[i:i + 256, None]
            for window, part in zip(*np.nonzero(cosine >= min_cosine)):
                yield int(own[window]), size, int(index.owners[part])


def find_leaks(text: str | None, index: Index, min_cosine: float = 0.65, min_common: float = 0.8,
               answer_words: int = 5) -> list[int]:
    """Positions in ``index.items`` of the items that the text repeats."""
    all_ids = index.vocabulary.ids(text)
    found = exact_copies(all_ids, index)
    for at in range(0, len(all_ids), _PIECE_WORDS):  # bounds the memory that a very long text takes
        ids = all_ids[at:at + _PIECE_WORDS + 2 * WINDOWS[-1]]
        for start, size, item in near_passages(ids, index, min_cosine):
            if item in found:
                continue
            wanted = index.items[item][1].tolist()
            passage = all_ids[max(0, at + start - len(wanted)):at + start + size + len(wanted)].tolist()
            answer = wanted[-answer_words:]
            if (common_subsequence(wanted, passage) >= min_common * len(wanted)
                    and common_subsequence(answer, passage) >= min_common * len(answer)):
                found.add(item)
    return sorted(found)


def leaked_items(text: Column, index: Index) -> Column:
    """Column of the ids of the benchmark items that whole texts repeat (null or empty text: none)."""

    @F.pandas_udf("array<long>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[index.items[i][0] for i in find_leaks(t, index)] if index.items else []
                             for t in texts], dtype=object)

    # Spark would run a deterministic function twice, to filter by its result and to return it.
    return of.asNondeterministic()(text)


def benchmark_parts(benchmark: DataFrame, item_col: str = "item_id", item_text_col: str = "text",
                    max_items: int = 20_000) -> list[DataFrame]:
    """The benchmark itself, or parts of it that are small enough for one index each.

    Parts are dealt by hash and half full on average, so that none holds too many items.
    """
    n = benchmark.count()
    if n <= max_items:
        return [benchmark]
    k = math.ceil(2 * n / max_items)
    items = benchmark.select(item_col, item_text_col).distinct()
    return [items.where(F.pmod(F.xxhash64(item_col, item_text_col), F.lit(k)) == i) for i in range(k)]


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", max_items: int = 20_000) -> DataFrame:
    """The rows of ``docs``, all columns, whose text repeats no benchmark item.

    Above ``max_items`` items, the texts are read once for each part of the benchmark.
    """
    shares = benchmark_parts(benchmark, max_items=max_items)
    kept = docs
    for part in shares:
        kept = kept.where(F.size(leaked_items(F.col(text_col), fit_index(docs, part, text_col))) == 0)
        if len(shares) > 1:
            kept = stored(kept, "decontaminated")  # only one index is held at a time
    return kept


def leaked_documents(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     max_items: int = 20_000) -> DataFrame:
    """(id, item_ids) of the documents that repeat benchmark items.

    Above ``max_items`` items, the texts are read once for each part of the benchmark, and
    rows that are equal in id and text give one row.
    """
    found = []
    shares = benchmark_parts(benchmark, max_items=max_items)
    for part in shares:
        index = fit_index(docs, part, text_col)
        rows = docs.select(F.col(id_col), F.xxhash64(text_col).alias("_text"),
                           leaked_items(F.col(text_col), index).alias("item_ids")).where(F.size("item_ids") > 0)
        found.append(stored(rows, "leaked_documents") if len(shares) > 1 else rows)
    if len(found) == 1:
        return found[0].drop("_text")
    return (reduce(DataFrame.unionAll, found).groupBy(id_col, "_text")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"))
            .drop("_text"))


@job
def run_decontamination(spark: SparkSession, root: str) -> DataFrame:
    """The documents that repeat benchmark items, with the items' ids."""
    return leaked_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
