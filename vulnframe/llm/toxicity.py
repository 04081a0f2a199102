"""Toxicity by a classifier chain.

The categories are predicted one after another, each by a linear model. A later model
also sees the probabilities of the categories before it. In training these come from
models that did not see the row (out-of-fold predictions), so that a later model learns
from probabilities as uncertain as those it will get for new texts.

Features are whole words and pieces of words of three to five characters, which find
word stems inside compounds. The pieces are chosen by how unevenly they occur over the
categories, and each counts as present or absent. The chain is fitted on a bounded
sample: about ``max_texts`` different labelled texts. Predictions read whole texts.

A text belongs to a category from the probability on that separates the out-of-fold
predictions best. A category that no labelled text has is never predicted.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage, job
from .common import read_table, stored

WORDS = regex.compile(r"\p{L}+")
_REMEMBERED_WORDS = 200_000


def word_features(word: str) -> set[str]:
    """The word itself (marked by spaces) and its pieces of three to five characters."""
    return {f" {word} "} | {word[i:i + n] for n in (3, 4, 5) for i in range(len(word) - n + 1)}


class Featurizer:
    """Turns texts into rows of the features they hold."""

    def __init__(self, features: list[str]):
        self.index = {f: i for i, f in enumerate(features)}
        self.seen: dict[str, tuple[int, ...]] = {}

    def __call__(self, text: str | None) -> list[int]:
        found: set[int] = set()
        for word in set(WORDS.findall((text or "").lower())):
            hits = self.seen.get(word)
            if hits is None:
                if len(self.seen) >= _REMEMBERED_WORDS:
                    self.seen.clear()
                hits = tuple(i for f in word_features(word) if (i := self.index.get(f)) is not None)
                self.seen[word] = hits
            found.update(hits)
        return sorted(found)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_linear(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 10) -> np.ndarray:
    """Logistic regression by Newton steps; the last weight is the intercept, free of the ridge."""
    x = np.hstack([x, np.ones((len(x), 1))])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = _sigmoid(x @ w)
        hessian = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(hessian, x.T @ (y - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-3:
            break
    return w


def best_threshold(probability: np.ndarray, y: np.ndarray) -> float:
    """The probability from which on taking texts as positive has the highest F1 score."""
    order = np.argsort(-probability, kind="stable")
    p, hits = probability[order], np.cumsum(y[order])
    last = np.append(p[1:] < p[:-1], True)  # equal probabilities are taken together
    score = np.where(last, 2 * hits / (np.arange(1, len(p) + 1) + y.sum()), -1)
    best = int(np.argmax(score))
    # Half way to the next lower probability, as new texts vary.
    return float((p[best] + (p[best + 1] if best + 1 < len(p) else 0)) / 2)


@dataclass
class Chain:
    """A fitted chain: category names in order, features, and one weight vector and threshold each."""

    categories: list[str]
    features: list[str]
    weights: list[np.ndarray]
    thresholds: list[float]

    def predict(self, rows: list[list[int]]) -> np.ndarray:
        """Probabilities, one column for each category."""
        n = len(self.features)
        out = np.zeros((len(rows), len(self.categories)))
        for k, w in enumerate(self.weights):
            base = np.array([w[r].sum() for r in rows]) if rows else np.zeros(0)
            out[:, k] = _sigmoid(base + out[:, :k] @ w[n:n + k] + w[-1])
        return out


def _choose_features(rows: DataFrame, categories: list[str], keep: int) -> list[str]:
    """The features that occur most unevenly over the categories, by their G statistic."""
    fields = ", ".join(f"c{k} long" for k in range(len(categories)))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = [Counter() for _ in range(len(categories) + 1)]
        for batch in batches:
            for text, *labels in batch.itertuples(index=False):
                found = set()
                for word in set(WORDS.findall((text or "").lower())):
                    found |= word_features(word)
                counts[0].update(found)
                for k, label in enumerate(labels):
                    if label == 1:
                        counts[k + 1].update(found)
        yield pd.DataFrame([[f, n, *(c[f] for c in counts[1:])] for f, n in counts[0].items()],
                           columns=["feature", "n", *(f"c{k}" for k in range(len(categories)))])

    total = rows.agg(F.count(F.lit(1)), *[F.sum((F.col(c) == 1).cast("long")) for c in categories]
                     ).first()
    counted = cut_lineage(
        rows.mapInPandas(count, f"feature string, n long, {fields}").groupBy("feature")
        .agg(F.sum("n").alias("n"), *[F.sum(f"c{k}").alias(f"c{k}") for k in range(len(categories))])
        .where("n >= 5"))
    chosen: list[str] = []
    for k in range(len(categories)):
        share = (total[k + 1] or 0) / max(1, total[0])
        if not 0 < share < 1:
            continue
        a, n = F.col(f"c{k}"), F.col("n")
        gain = (a * F.log((a + 0.5) / (n * share + 0.5))
                + (n - a) * F.log((n - a + 0.5) / (n * (1 - share) + 0.5)))
        top = counted.orderBy(gain.desc(), "feature").limit(keep).select("feature").collect()
        chosen += [r["feature"] for r in top]
    return list(dict.fromkeys(chosen))


def fit_chain(labelled: DataFrame, categories: list[str], text_col: str = "text",
              max_texts: int = 12_000, features_per_category: int = 150, folds: int = 4) -> Chain:
    """Fit a chain on labelled texts; each category column holds 1, 0 or null (taken as 0).

    Copies of a text count once, with the labels that at least half of them have. Above
    ``max_texts`` different texts, those with the smallest hashes are used.
    A category that no text has, as where nothing is labelled, gets probability 0.
    """
    place = F.pmod(F.xxhash64(text_col), F.lit(1 << 40))
    n_texts = labelled.select(place.alias("place")).distinct().count()
    fair = place < math.ceil((1 << 40) * min(1.0, max_texts / max(1, n_texts)))
    labels = [f"y{k}" for k in range(len(categories))]
    rows = cut_lineage(labelled.where(fair).groupBy(F.col(text_col).alias("text"), place.alias("place")).agg(*[
        (F.avg(F.coalesce(F.col(c).cast("int"), F.lit(0))) >= 0.5).cast("int").alias(y)
        for y, c in zip(labels, categories)]))
    features = _choose_features(rows.select("text", *labels), labels, features_per_category)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        of = Featurizer(features)
        for batch in batches:
            batch["text"] = [of(t) for t in batch["text"]]
            yield batch.rename(columns={"text": "found"})

    sample = (rows.mapInPandas(encode, "found array<int>, place long, " + ", ".join(f"{y} int" for y in labels))
              .orderBy("place").limit(2 * max_texts).toPandas())
    # Each fold gets its share of every label.
    sample = sample.sort_values([*labels, "place"], ignore_index=True)
    x = np.zeros((len(sample), len(features)), np.float32)
    for i, found in enumerate(sample["found"]):
        x[i, np.asarray(found, int)] = 1
    fold = np.arange(len(sample)) % folds
    weights, thresholds = [], []
    for y in (sample[c].to_numpy(float) for c in labels):
        unseen = np.zeros(len(y))
        if not y.any():
            weights.append(np.append(np.zeros(x.shape[1]), -np.inf))
            thresholds.append(0.5)
            x = np.hstack([x, unseen[:, None].astype(np.float32)])
            continue
        weights.append(fit_linear(x, y))
        for f in range(folds):
            w = fit_linear(x[fold != f], y[fold != f])
            unseen[fold == f] = _sigmoid(x[fold == f] @ w[:-1] + w[-1])
        thresholds.append(best_threshold(unseen, y))
        x = np.hstack([x, unseen[:, None].astype(np.float32)])
    return Chain(categories, features, weights, thresholds)


def predict(text: Column, chain: Chain) -> Column:
    """Column of an array of probabilities, one for each category (null or empty text: no feature)."""

    @F.pandas_udf("array<double>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        featurize = Featurizer(chain.features)
        for texts in batches:
            yield pd.Series(list(chain.predict([featurize(t) for t in texts])), dtype=object)

    return of(text)


#: Poor quality comes first, as toxic texts are a part of it.
CATEGORIES = ["poor", "toxic"]


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = 12_000) -> DataFrame:
    """Up to ``most`` different labelled texts with ``poor`` and ``toxic``, by the order of their hashes.

    Texts are hashed where they lie. Only ids, hashes and labels are shuffled, and only the
    sample's texts are fetched. Of copies, one stands for all, with the labels that at
    least half of them have.
    """
    hashed = docs.select("doc_id", F.xxhash64("text").alias("hash"))
    chosen = (hashed.join(labels, "doc_id").groupBy("hash")
              .agg(F.min("doc_id").alias("doc_id"), *[
                  (F.avg(F.coalesce(F.col(c).cast("int"), F.lit(0))) >= 0.5).cast("int").alias(c) for c in CATEGORIES])
              .orderBy("hash").limit(most))
    # At most ``most`` short rows are sent to all tasks.
    return docs.select("doc_id", "text").join(F.broadcast(stored(chosen, "toxicity/sample")), "doc_id")


def corpus_chain(spark: SparkSession, root: str) -> Chain:
    """The chain fitted on the labelled documents: poor quality, then toxic."""
    labels = read_table(spark, root, "labels").select(
        "doc_id", (1 - F.col("quality")).alias("poor"), "toxic").where("toxic IS NOT NULL")
    return fit_chain(labelled_sample(read_table(spark, root, "documents"), labels), CATEGORIES)


def is_in(probabilities: Column, chain: Chain, category: str) -> Column:
    """Whether predicted probabilities put a text into a category."""
    k = chain.categories.index(category)
    return F.get(probabilities, F.lit(k)) >= chain.thresholds[k]


def drop_toxic(docs: DataFrame, chain: Chain, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, whose text is not predicted toxic.

    A chain fitted without toxic texts keeps all rows.
    """
    return docs.where(~is_in(predict(F.col(text_col), chain), chain, "toxic"))


@job
def run_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Probability of each category for every document, and whether it is toxic."""
    chain = corpus_chain(spark, root)
    found = read_table(spark, root, "documents").select("doc_id", predict(F.col("text"), chain).alias("p"))
    return found.select("doc_id", *[F.col("p")[k].alias(c) for k, c in enumerate(CATEGORIES)],
                        is_in(F.col("p"), chain, "toxic").alias("is_toxic"))
