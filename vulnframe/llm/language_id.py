"""Language identification by compression.

Each language has a dictionary of its frequent words, learned from labelled texts. A
text is compressed once with every dictionary as zstandard raw content; the language
whose dictionary gives the smallest output is the answer. Texts that two languages
compress almost equally well are marked as not reliable.

Dictionaries are fitted on at most ``texts_per_language`` different labelled texts of each
language. These and the texts to predict are read as a whole.
"""

import math
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import regex
import zstandard as zstd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import job
from .common import read_table, remainder

LETTERS = regex.compile(r"\p{L}+")
#: Long texts are compressed in pieces, so that the dictionary counts in all of them.
PIECE_BYTES = 4096
LEVEL = 6
UNKNOWN = "und"


def fit_dictionaries(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                     texts_per_language: int = 400, dictionary_bytes: int = 30_000) -> dict[str, bytes]:
    """A dictionary for every language, the most frequent language first.

    Rows with a null text or language are left out; no labelled row gives no dictionary.
    """
    known = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.xxhash64(text_col).alias("order"), F.col(text_col).alias("text"))
    ranked = known.select("lang", "order").distinct().withColumn("rank", F.row_number().over(
        Window.partitionBy("lang").orderBy("order")))
    chosen_texts = ranked.where(F.col("rank") <= texts_per_language).select("lang", "order")
    sample = known.join(F.broadcast(chosen_texts), ["lang", "order"]).groupBy("lang", "order").agg(
        F.min("text").alias("text"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[tuple[str, str]] = Counter()
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                counts.update((lang, word) for word in set(LETTERS.findall(text.lower())))
        yield pd.DataFrame([(*k, n) for k, n in counts.items()], columns=["lang", "word", "n"])

    counted = (sample.select("lang", "text").mapInPandas(count, "lang string, word string, n long")
               .groupBy("lang", "word").agg(F.sum("n").alias("n")))
    frequent = counted.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("n"), "word")))
    # A word takes two bytes at least, so more words than this never fit.
    rows = frequent.where(F.col("rank") <= dictionary_bytes // 2 + 1).collect()
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    words: dict[str, list[str]] = {lang: [] for lang in sorted(sizes, key=lambda k: (-sizes[k], k))}
    for row in sorted(rows, key=lambda r: r["rank"]):
        words[row["lang"]].append(row["word"])
    out = {}
    for lang, ordered in words.items():
        chosen, size = [], 0
        for word in ordered:
            size += len(word.encode()) + 1
            if size > dictionary_bytes:
                break
            chosen.append(word)
        # Matches near the end of a dictionary cost least, so frequent words stand there.
        out[lang] = f" {' '.join(reversed(chosen))} ".encode()
    return out


def _compressor(data: bytes) -> zstd.ZstdCompressor:
    content = zstd.ZstdCompressionDict(data, dict_type=zstd.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(level=LEVEL)
    return zstd.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False,
                               write_checksum=False, write_dict_id=False)


def identify(text: Column, dictionaries: dict[str, bytes], narrow_margin: float = 0.01) -> Column:
    """Column of (lang_pred, score, reliable) for whole texts.

    A null text, one without any letter, or an empty set of dictionaries gives
    ``und`` with score 0. ``score`` is the answer's share when each language weighs
    half as much for every two bytes more that it needs. ``reliable`` is false where
    the second-best output is less than ``narrow_margin`` (a share of its size)
    larger. Ties go to the language with most labelled texts.
    """

    @F.pandas_udf("lang_pred string, score double, reliable boolean")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tools = {lang: _compressor(data) for lang, data in dictionaries.items()}

        def one(value: str | None) -> tuple[str, float, bool]:
            data = " ".join(LETTERS.findall((value or "").lower())).encode()
            if not data or not tools:
                return UNKNOWN, 0.0, False
            pieces = [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
            sizes = {lang: sum(len(tool.compress(p)) for p in pieces)
                     for lang, tool in tools.items()}
            best = min(sizes, key=sizes.get)
            least = sizes.pop(best)
            share = 1 / (1 + sum(math.exp2((least - s) / 2) for s in sizes.values()))
            second = min(sizes.values(), default=math.inf)
            return best, share, second - least > narrow_margin * second or not sizes

        for texts in batches:
            yield pd.DataFrame([one(t) for t in texts], columns=["lang_pred", "score", "reliable"])

    return of(text)


@job
def run_language_id(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language; a third of the documents is held out of the fit."""
    docs = read_table(spark, root, "documents")
    held_out = remainder(F.col("doc_id"), 3) == 1
    dictionaries = fit_dictionaries(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"),
                        identify(F.col("text"), dictionaries).alias("found"))
            .select("doc_id", "held_out", "found.*"))
