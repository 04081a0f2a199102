"""Language-model scores by context-tree weighting.

The model predicts a text byte by byte and each byte bit by bit. Every context (the last
zero to five bytes) and every beginning of a byte has a node with counts of the bits that
came next in training. A node's own estimate is Krichevsky-Trofimov's; context-tree
weighting mixes it with those of all longer contexts, by how well each of them would have
coded the training data. Texts end with a byte that no UTF-8 text holds.

The tree covers every run of six bytes in the corpus, so it grows with the corpus, and no
task holds it whole. Spark counts the runs and groups them by the two newest bytes of their
context; below these, a group is a tree of its own. A first pass over the groups brings the
weights of the two top levels together (65,536 nodes at most), a second one gives each run
the log probability of its last byte. Texts are scored by adding these up: the most frequent
runs are looked up in a table that every task holds, all others are joined with theirs.

Beside it stands a word baseline with add-one smoothing, whose counts are found the same way.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import job
from .common import read_table, remainder, stored

DEPTH = 5
END = b"\xff"
_PIECE = 1 << 20
_TOP = 1 << 16


def normal_bytes(text: str | None) -> bytes:
    """UTF-8 with A-Z in lower case (null: empty)."""
    return (text or "").encode("utf-8", "replace").lower()


def grams(data: bytes) -> Iterator[np.ndarray]:
    """For each byte and the end: the five bytes before it, newest highest, then the byte itself."""
    padded = np.frombuffer(END * DEPTH + data + END, np.uint8)
    for at in range(0, len(data) + 1, _PIECE):
        own = padded[at:at + _PIECE + DEPTH].astype(np.int64)
        n = len(own) - DEPTH
        key = own[DEPTH:].copy()
        for back in range(1, DEPTH + 1):
            key |= own[DEPTH - back:DEPTH - back + n] << (8 * (DEPTH + 1 - back))
        yield key


_SMALL = np.array([math.lgamma(k / 2) if k else 0.0 for k in range(4096)])


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Log of the gamma function at positive multiples of a half; Stirling's series from 2048 on."""
    big = np.maximum(x, 2048)
    series = (big - 0.5) * np.log(big) - big + 0.5 * math.log(2 * math.pi) + 1 / (12 * big)
    return np.where(x < 2048, _SMALL[np.minimum(2 * x, 4095).astype(np.int64)], series)


def _kt_log(zero: np.ndarray, one: np.ndarray) -> np.ndarray:
    """Log of Krichevsky-Trofimov's probability of so many zeros and ones."""
    return (_log_gamma(zero + 0.5) + _log_gamma(one + 0.5) - _log_gamma(zero + one + 1)
            - math.log(math.pi))


def _mixed(own: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log of the even mixture of two probabilities given as logs, and the first one's share of it."""
    mixed = np.logaddexp(own, below) - math.log(2)
    return mixed, np.exp(own - math.log(2) - mixed)


class Top:
    """Predictions of the nodes with one byte of context, for the levels below to go on from.

    A node's place is its context byte, then a one and the bits of the next byte so far.
    ``ones`` is the probability of a one where no longer context is known. With longer ones it
    is ``passed``, plus ``left`` times what they predict.
    """

    def __init__(self, zero: np.ndarray, one: np.ndarray, below: np.ndarray):
        """From each node's counts and the log probability that its longer contexts give."""
        zero, one, below = (x.reshape(256, 256) for x in (zero, one, below))
        mixed, share = _mixed(_kt_log(zero, one), below)
        zeros, all_ones = zero.sum(0), one.sum(0)
        _, root_share = _mixed(_kt_log(zeros, all_ones), mixed.sum(0))
        root = (all_ones + 0.5) / (zeros + all_ones + 1)
        plain = (one + 0.5) / (zero + one + 1)
        passed, left = root_share * root, 1 - root_share
        self.ones = np.where(zero + one > 0, passed + left * plain, root).ravel()
        self.passed = (passed + left * share * plain).ravel()
        self.left = (left * (1 - share)).ravel()


def weigh(keys: np.ndarray, counts: np.ndarray, top: Top | None = None) -> np.ndarray | pd.DataFrame:
    """Weigh the contexts of runs: all that share their two newest context bytes, in order.

    With ``top``: log10 of the probability of each run's last byte. Without: (place, zero, one,
    below) of the top nodes that these runs belong to, to be added up over all runs. Runs with
    a count of 0 teach the model nothing; contexts it never saw predict as the longest one it saw.
    """
    levels, run, n = [], keys, counts.astype(float)
    for _ in range(DEPTH - 1):
        shorter, at = np.unique(run >> 16 << 8 | run & 255, return_inverse=True)
        levels.append((run, n, at))
        run, n = shorter, np.bincount(at, n, len(shorter))
    levels.append((run, n, None))
    logs, parts = np.zeros(len(keys)), []
    for bit in range(8):
        nodes = []
        for run, n, at in levels:
            prefix = run >> (8 - bit)
            new = np.append(True, prefix[1:] != prefix[:-1])
            first = np.flatnonzero(new)
            one = np.add.reduceat(n * (run >> (7 - bit) & 1), first)
            nodes.append((np.cumsum(new) - 1, first, np.add.reduceat(n, first) - one, one))
        parents = [nodes[i + 1][0][levels[i][2][nodes[i][1]]] for i in range(DEPTH - 1)]
        shares, below = [], None
        for (_, _, zero, one), parent, (_, above, _, _) in zip(nodes, parents, nodes[1:]):
            mixed = _kt_log(zero, one)
            share = np.ones(len(mixed))
            if below is not None:
                mixed, share = _mixed(mixed, below)
            shares.append(share)
            below = np.bincount(parent, mixed, len(above))
        run = levels[-1][0][nodes[-1][1]]
        place = run >> 8 << 8 | 1 << bit | (run & 255) >> (8 - bit)
        if top is None:
            parts.append(pd.DataFrame({"place": place, "zero": nodes[-1][2], "one": nodes[-1][3],
                                       "below": below}))
            continue
        ones, passed, left = top.ones[place], top.passed[place], top.left[place]
        for (_, _, zero, one), parent, share in zip(nodes[-2::-1], parents[::-1], shares[::-1]):
            plain = (one + 0.5) / (zero + one + 1)
            ones = np.where(zero + one > 0, passed[parent] + left[parent] * plain, ones[parent])
            passed, left = (passed[parent] + left[parent] * share * plain, left[parent] * (1 - share))
        own = ones[nodes[0][0]]
        logs += np.log10(np.where(keys >> (7 - bit) & 1, own, 1 - own))
    return logs if top else pd.concat(parts)


def _by_context(runs: DataFrame, apply: Callable[[np.ndarray, np.ndarray], pd.DataFrame],
                schema: str) -> DataFrame:
    """``apply`` to the keys and counts of runs, never parting those that share two newest bytes."""

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += len(batch)
            if size >= _PIECE >> 1:
                rows = pd.concat(waiting)
                pair = rows["key"].to_numpy() >> 8 * (DEPTH - 1)
                end = int(np.searchsorted(pair, pair[-1]))  # the last pair may go on
                if end:
                    yield apply(rows["key"].to_numpy()[:end], rows["n"].to_numpy()[:end])
                waiting, size = [rows[end:]], 0
        rows = pd.concat(waiting) if waiting else ()
        if len(rows):
            yield apply(rows["key"].to_numpy(), rows["n"].to_numpy())

    return (runs.select("key", "n").repartition(F.shiftright("key", 8 * (DEPTH - 1)))
            .sortWithinPartitions("key").mapInPandas(chunks, schema))


def run_logs(runs: DataFrame) -> DataFrame:
    """(key, n, log) of different runs (key, n): log10 probability of the last byte after the others."""
    sums = (_by_context(runs, weigh, "place long, zero double, one double, below double")
            .groupBy("place").agg(F.sum("zero"), F.sum("one"), F.sum("below")).toPandas().to_numpy(float))
    nodes = np.zeros((3, _TOP))
    nodes[:, sums[:, 0].astype(int)] = sums[:, 1:].T
    top = Top(*nodes)
    return _by_context(runs, lambda keys, n: pd.DataFrame(
        {"key": keys, "n": n, "log": weigh(keys, n, top)}), "key long, n long, log double")


class Frequent:
    """Logs of frequent runs in a hash table; runs that lose their place to another are in a next one."""

    def __init__(self, keys: np.ndarray, logs: np.ndarray):
        self.bits = max(8, int(2 * len(keys)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.logs = np.zeros(1 << self.bits)
        at = self._place(keys)
        self.keys[at] = keys
        kept = self.keys[at] == keys
        self.logs[at[kept]] = logs[kept]
        self.next = None if kept.all() else Frequent(keys[~kept], logs[~kept])

    def _place(self, gram: np.ndarray) -> np.ndarray:
        return (gram * np.int64(0x1E3779B97F4A7C15) >> np.int64(64 - self.bits)) & ((1 << self.bits) - 1)

    def find(self, gram: np.ndarray) -> tuple[float, np.ndarray]:
        """Sum of the known runs' logs, and the runs that are unknown."""
        at = self._place(gram)
        known = self.keys[at] == gram
        total, unknown = float(self.logs[at[known]].sum()), gram[~known]
        if self.next and len(unknown):
            more, unknown = self.next.find(unknown)
            total += more
        return total, unknown

    def __call__(self, data: bytes) -> tuple[float, np.ndarray]:
        """The same for all runs of a text."""
        logs, unknown = zip(*map(self.find, grams(data)))
        return math.fsum(logs), np.concatenate(unknown)


def _token_hash(token: bytes) -> int:
    return xxhash.xxh3_64_intdigest(token) - (1 << 63)


def count_corpus(texts: DataFrame) -> DataFrame:
    """(kind, key, n) over all (text, learn): 0 for words by their 64-bit hash, 1 for runs of bytes.

    ``n`` counts where ``learn`` holds. Runs of the other texts are listed too, with 0.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: Counter = Counter()
        runs, times = np.zeros(0, np.int64), np.zeros(0, np.int64)
        waiting, size = {True: [], False: []}, 0

        def word_rows() -> pd.DataFrame:
            return pd.DataFrame({"kind": 0, "key": [_token_hash(w) for w in words],
                                 "n": list(words.values())})

        def merge() -> None:
            nonlocal runs, times, size
            keys, n = [runs], [times]
            for learn, pieces in waiting.items():
                if pieces:
                    found, often = np.unique(np.concatenate(pieces), return_counts=True)
                    keys.append(found)
                    n.append(often * learn)
                    pieces.clear()
            runs, at = np.unique(np.concatenate(keys), return_inverse=True)
            times = np.bincount(at, np.concatenate(n), len(runs)).astype(np.int64)
            size = 0

        def run_rows() -> Iterator[pd.DataFrame]:
            for at in range(0, len(runs), 500_000):
                yield pd.DataFrame({"kind": 1, "key": runs[at:at + 500_000], "n": times[at:at + 500_000]})

        for batch in batches:
            for text, learn in zip(batch["text"], batch["learn"]):
                data = normal_bytes(text)
                if learn:
                    words.update(data.split())
                for gram in grams(data):
                    waiting[bool(learn)].append(gram)
                    size += len(gram)
                    if size > 4 * _PIECE:
                        merge()
                if len(runs) > 2_000_000:
                    yield from run_rows()
                    runs, times = runs[:0], times[:0]
                if len(words) > 300_000:
                    yield word_rows()
                    words.clear()
        merge()
        yield word_rows()
        yield from run_rows()

    return (texts.select("text", "learn").mapInPandas(count, "kind int, key long, n long").groupBy("kind", "key")
            .agg(F.sum("n").alias("n")))


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """Rows with the highest ``n``, ``most`` at most; rows with about the same ``n`` go in or out together."""
    level = F.floor(F.log2(F.col("n")) * 64)
    least, size = math.inf, 0
    for row in counts.where("n > 0").groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        size += row["count"]
        if size > most:
            break
        least = row.level
    return counts.where((F.col("n") > 0) & (level >= F.lit(least)))


def score(docs: DataFrame, learn: Column | None = None, id_col: str = "doc_id", text_col: str = "text",
          frequent_runs: int = 500_000, frequent_words: int = 100_000) -> DataFrame:
    """Score every row of ``docs`` with a model learned from those where ``learn`` holds (unset: all).

    Returns (id, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte). Null
    texts count as empty; a text has one token more than words, its end. Without training
    texts every byte and word is equally unlikely. How many runs and words count as frequent
    changes where they are looked up, not the result.
    """
    learn = F.lit(True) if learn is None else F.coalesce(learn, F.lit(False))
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), learn.alias("learn"))
    counts = stored(count_corpus(docs), "lm_counts")
    n_texts = docs.where("learn").count()
    words = counts.where("kind = 0")
    n_words, n_distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    total = n_words + n_texts
    distinct = n_distinct + (n_texts > 0)
    runs = stored(run_logs(counts.where("kind = 1")), "lm_runs")
    top = most_frequent(runs, frequent_runs).select("key", "log").toPandas()
    often = most_frequent(words, frequent_words).select("key", "n").toPandas()
    often = dict(zip(often["key"].tolist(), np.log10(often["n"].to_numpy(float) + 1).tolist()))
    model = docs.sparkSession.sparkContext.broadcast(
        (top["key"].to_numpy(np.int64), top["log"].to_numpy(float), often))

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, logs, often = model.value
        frequent, hashes = Frequent(keys, logs), {}
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"]):
                data = normal_bytes(text)
                tokens = data.split()
                if len(hashes) > 300_000:
                    hashes.clear()
                for t in tokens:
                    if t not in hashes:
                        h = _token_hash(t)
                        hashes[t] = h, often.get(h)
                found = [hashes[t] for t in tokens]
                known = [log for _, log in found if log is not None]
                rows.append((key, len(tokens) + 1, len(known), math.fsum(known), len(data) + 1,
                             *frequent(data), [h for h, log in found if log is None]))
            yield pd.DataFrame(rows, columns=["id", "n_tokens", "n_known", "logs", "n_bytes", "score",
                                              "runs", "words"]).astype({"id": batch["id"].dtype})

    kind = docs.schema["id"].dataType.simpleString()
    scored = stored(docs.select("id", "text").mapInPandas(
        apply, f"id {kind}, n_tokens long, n_known long, logs double, n_bytes long, score double, "
               "runs array<long>, words array<long>").withColumn("row", F.monotonically_increasing_id()),
        "lm_scored")
    rare_words = (scored.select("row", F.explode("words").alias("key")).join(words, "key")
                  .select("row", F.lit(1).alias("word"), F.log10(F.col("n") + 1).alias("word_log"),
                          F.lit(0.0).alias("run_log")))
    rare_runs = (scored.select("row", F.explode("runs").alias("key")).join(runs, "key")
                 .select("row", F.lit(0), F.lit(0.0), "log"))
    rare = rare_words.union(rare_runs).groupBy("row").agg(
        F.sum("word").alias("more"), F.sum("word_log").alias("more_logs"), F.sum("run_log").alias("more_score"))
    end = math.log10(n_texts + 1)
    each = math.log10(total + distinct + 1)
    whole = F.col("score") + F.coalesce("more_score", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0)) + int(n_texts > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) + end - F.col("n_tokens") * each)
        .alias("base_score"), whole.alias("score"),
        (-whole * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"))


@job
def run_lm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents; a seventh of them is held out of the training."""
    docs = read_table(spark, root, "documents")
    held_out = remainder(F.col("doc_id"), 7) == 2
    return score(docs, ~held_out).withColumn("held_out", held_out)
