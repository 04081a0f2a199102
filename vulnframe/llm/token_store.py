"""Keyed files of token ids.

A store is a Parquet folder with one row for each shard. A shard holds the documents of
256 successive integer keys: their ids as raw little-endian 32-bit integers, one document
after another in ascending key order, and an index over them. The index is a minimal
perfect hash function: it maps each key of the shard to a slot of its own, without gaps,
and the slot stores the document's place in the payload and a fingerprint that tells
keys of the shard from others. Access by key takes one arithmetic step to the shard and
one hash to the slot, however large the store is.
"""

import json
import os
import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import job, run_dir
from .bpe import byte_letters, vocabulary
from .common import read_table, running_total
from .words import WordMemory

KEYS_PER_SHARD = 256
_KEYS_PER_BUCKET = 4
_TRIES = 512
_SLOT = np.dtype([("fingerprint", "<u4"), ("start", "<u8"), ("size", "<u4")])
SCHEMA = "shard long, n_ids long, keys binary, seeds binary, slots binary, payload binary"
_COLUMNS = [field.split()[0] for field in SCHEMA.split(", ")]
_SHARDS_PER_GROUP = 32
#: Latin and Cyrillic letters with one lower-case form that normalisation leaves as it is, with or
#: without ASCII marks after them. Apostrophes and angle brackets can begin something else.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-įı-žЀ-џ]+)([!-&(-/:;=?@\[-`{-~]*)")


def _mix(keys: np.ndarray, seed) -> np.ndarray:
    """A 64-bit hash of integer keys."""
    x = keys.astype(np.int64).view(np.uint64) + np.uint64(0x9E3779B97F4A7C15) * (
        np.atleast_1d(np.asarray(seed, np.uint64)) + np.uint64(1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _bucket(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    return (_mix(keys, 0) % np.uint64(n_buckets)).astype(int)


def perfect_hash(keys: np.ndarray) -> np.ndarray:
    """A seed for each bucket, with which distinct keys fill the slots 0 to n-1 exactly.

    Buckets take their seeds in descending size, each the first one that sends all its
    keys to free slots.
    """
    n = len(keys)
    seeds = np.zeros(-(-n // _KEYS_PER_BUCKET), "<u4")
    bucket = _bucket(keys, len(seeds))
    taken = np.zeros(n, bool)
    for b in np.argsort(-np.bincount(bucket, minlength=len(seeds)), kind="stable"):
        own = keys[bucket == b]
        first = 1
        while len(own):
            tried = np.arange(first, first + _TRIES)
            slots = (_mix(own, tried[:, None]) % np.uint64(n)).astype(int)
            order = np.sort(slots, axis=1)
            good = ~taken[slots].any(axis=1) & (order[:, 1:] != order[:, :-1]).all(axis=1)
            if good.any():
                at = int(good.argmax())
                seeds[b] = tried[at]
                taken[slots[at]] = True
                break
            first += _TRIES
    return seeds


def slots_of(keys: np.ndarray, seeds: np.ndarray, n: int) -> np.ndarray:
    """The slot of each key; a key outside the index gets some slot too."""
    return (_mix(keys, seeds[_bucket(keys, len(seeds))]) % np.uint64(n)).astype(int)


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (_mix(keys, 1 << 40) >> np.uint64(32)).astype("<u4")


def build_shard(shard: int, keys: np.ndarray, payloads: list[bytes]) -> tuple:
    """One row of a store from distinct ascending keys and their ids."""
    seeds = perfect_hash(keys)
    sizes = np.array([len(p) // 4 for p in payloads], np.int64)
    slots = np.zeros(len(keys), _SLOT)
    at = slots_of(keys, seeds, len(keys))
    slots["fingerprint"][at] = _fingerprint(keys)
    slots["start"][at] = np.cumsum(sizes) - sizes
    slots["size"][at] = sizes
    return (shard, int(sizes.sum()), keys.astype("<i8").tobytes(), seeds.tobytes(),
            slots.tobytes(), b"".join(payloads))


def look_up(keys: np.ndarray, seeds: bytes, slots: bytes, payload: bytes
            ) -> list[tuple[int, int, bytes] | None]:
    """(start, size, ids) of each key in one shard; None for keys that it doesn't hold."""
    table = np.frombuffer(slots, _SLOT)
    found = table[slots_of(keys, np.frombuffer(seeds, "<u4"), len(table))]
    held = found["fingerprint"] == _fingerprint(keys)
    return [(s, n, payload[4 * s:4 * (s + n)]) if ok else None for ok, s, n in
            zip(held.tolist(), found["start"].tolist(), found["size"].tolist())]


def write_store(rows: DataFrame, path: str, key_col: str = "doc_id", ids_col: str = "ids",
                encoder: Callable[[], Callable[[list], list[bytes]]] | None = None) -> None:
    """Write a store from integer keys and binary ids (null ids: none).

    With an ``encoder``, ``ids_col`` holds what is to be encoded. Each task calls ``encoder``
    once, for a function that turns a list of values, nulls included, into their ids.

    Files follow one another in ascending key order, and so do the rows in them. Rows
    without a key can't be found again and are left out. Of rows that repeat a key, the one
    with the smallest ids, compared as bytes, is stored.
    """

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder() if encoder else lambda values: [v or b"" for v in values]
        shard, held = None, {}

        def row() -> pd.DataFrame:
            return pd.DataFrame([build_shard(shard, np.array(list(held), np.int64), list(held.values()))],
                                columns=_COLUMNS)

        for batch in batches:
            for s, key, ids in zip(batch["shard"].tolist(), batch["key"].tolist(), encode(batch["value"].tolist())):
                if s != shard:
                    if held:
                        yield row()
                    shard, held = s, {}
                held[key] = min(held.get(key, ids), ids)
        if held:
            yield row()

    (rows.where(F.col(key_col).isNotNull())
     .select(F.floor(F.col(key_col) / KEYS_PER_SHARD).alias("shard"),
             F.col(key_col).cast("long").alias("key"), F.col(ids_col).alias("value"))
     .repartitionByRange("shard").sortWithinPartitions("shard", "key")
     .mapInPandas(build, SCHEMA)
     # A reader holds a whole row group at once.
     .write.option("parquet.block.row.count.limit", _SHARDS_PER_GROUP).parquet(path))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """(shard, key, local, n_ids, ids) of every stored document; local is its place in the shard."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                keys = np.frombuffer(row.keys, "<i8")
                found = look_up(keys, row.seeds, row.slots, row.payload)
                yield pd.DataFrame([(row.shard, k, *f) for k, f in zip(keys.tolist(), found)],
                                   columns=["shard", "key", "local", "n_ids", "ids"])

    return spark.read.schema(SCHEMA).parquet(path).mapInPandas(
        read, "shard long, key long, local long, n_ids long, ids binary")


def with_starts(documents: DataFrame, path: str) -> DataFrame:
    """Add ``start``, the ids of all documents before, to rows of ``read_store``.

    Select only the columns that are needed first, as the rows are joined.
    """
    shards = documents.sparkSession.read.schema(SCHEMA).parquet(path).select("shard", "n_ids")
    before = running_total(shards, "shard", "n_ids", "before").select("shard", "before")
    return documents.join(before, "shard").withColumn("start", F.col("before") + F.col("local"))


def fetch(spark: SparkSession, path: str, keys: DataFrame, key_col: str = "doc_id") -> DataFrame:
    """(key, ids) for the wanted keys that the store holds.

    The scan skips files and row groups outside the wanted shards, as shards are stored in order.
    """
    wanted = (keys.where(F.col(key_col).isNotNull()).select(F.col(key_col).cast("long").alias("key"))
              .distinct().groupBy(F.floor(F.col("key") / KEYS_PER_SHARD).alias("shard"))
              .agg(F.collect_list("key").alias("wanted")))
    first, last = wanted.agg(F.min("shard"), F.max("shard")).first()
    store = spark.read.schema(SCHEMA).parquet(path).where(F.col("shard").between(first, last))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                wanted = np.asarray(row.wanted, np.int64)
                found = look_up(wanted, row.seeds, row.slots, row.payload)
                yield pd.DataFrame([(k, f[2]) for k, f in zip(wanted.tolist(), found) if f],
                                   columns=["key", "ids"])

    return (store.join(wanted, "shard")
            .select("wanted", "seeds", "slots", "payload").mapInPandas(read, "key long, ids binary"))


def _splits_off_marks(content: str) -> bool:
    """Whether a vocabulary lower-cases words and encodes their letters and marks apart."""
    spec = json.loads(content)
    steps = [[s["type"] for s in (spec[part] or {}).get(key, [])]
             for part, key in (("normalizer", "normalizers"), ("pre_tokenizer", "pretokenizers"))]
    return steps == [["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]] and not spec["post_processor"]


@lru_cache(maxsize=1)
def _library_memory(content: str) -> WordMemory:
    """The ``tokenizers`` library's ids for words.

    Words of plain letters, with or without marks at the end, go to the library's model at
    once; they need no normalisation but lower case. All others take its whole way.
    """
    # Spark's tasks are parallel already; threads within them only cost more.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(content)
    model = tokenizer.model

    def whole_way(words: list[str]) -> list[bytes]:
        found = tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    if not _splits_off_marks(content):
        return WordMemory(whole_way, most=300_000)
    shown = byte_letters()
    table = {c: "".join(shown[b] for b in chr(c).encode()) for c in range(128, ord("џ") + 1)}

    def encode_words(words: list[str]) -> list[bytes]:
        # The whole word stands for one that isn't plain, with nothing after it.
        cut = [p.groups() if (p := _PLAIN_WORD.fullmatch(w.lower())) else ("", w) for w in words]
        ends = list({end for _, end in cut})
        others = dict(zip(ends, whole_way(ends)))
        letters = {"": b""}
        for stem in {stem for stem, _ in cut if stem}:
            found = model.tokenize(stem if stem.isascii() else stem.translate(table))
            letters[stem] = struct.pack(f"<{len(found)}I", *[t.id for t in found])
        return [letters[stem] + others[end] for stem, end in cut]

    return WordMemory(encode_words, most=300_000)


def library_encoder(content: str, end_id: int) -> Callable[[list[str | None]], list[bytes]]:
    """A function from texts to their ids by the ``tokenizers`` library, with ``end_id`` after each."""
    end = end_id.to_bytes(4, "little")
    memory = _library_memory(content)
    return lambda texts: [ids + end for ids in memory.encode(texts)]


@job
def run_token_store(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents into a store, and report each document as read back from it."""
    path = run_dir(spark, "token_store")
    write_store(read_table(spark, root, "documents"), path, ids_col="text",
                encoder=partial(library_encoder, vocabulary(), 1))
    found = read_store(spark, path).select("shard", F.col("key").alias("doc_id"), "local",
                                           F.col("n_ids").alias("n_tokens"),
                                           F.crc32("ids").alias("ids_crc32"))
    return with_starts(found, path).select("doc_id", "start", "n_tokens", "ids_crc32")
