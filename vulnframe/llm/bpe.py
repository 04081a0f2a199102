"""Byte-pair encoding by speculation, and decoding.

Exact byte-pair merging replays every merge of a word. Here a greedy longest match
proposes the tokens of each new word instead. Those tokens are what merging gives if and
only if every adjacent pair of them is stable: no merge joins the two sides of the border
before both tokens are complete. All pairs of a batch are tested together with numpy, and
only the words with an unstable pair are merged exactly, by the library's own model.

The vocabulary file is one of the ``tokenizers`` library: NFC, white space and lower-case
normalisation, a split pattern, byte-level letters, and a suffix at the end of each word.
Other kinds of file are refused. Added tokens are found in the text as it stands.
"""

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import job
from .common import read_table
from .words import WordMemory

VOCABULARY = "word_bpe_49k.json"
_NEVER = np.int64(1 << 40)
#: Stands for the suffix at a word's end, which belongs to the last letter.
_END = "\ue000"


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class SpeculativeBpe:
    """Encoder and decoder for one vocabulary file's content."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model = spec["model"]
        steps = [s["type"] for s in (spec["pre_tokenizer"] or {}).get("pretokenizers", [])]
        if model["type"] != "BPE" or steps != ["Split", "ByteLevel"] or spec["decoder"] or not model["end_of_word_suffix"]:
            raise ValueError("not a word-level BPE vocabulary with a suffix and no decoder")
        self.ids: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = {i: t for t, i in (self.ids | self.added).items()}
        self.tokens = np.array([tokens.get(i) for i in range(max(tokens) + 1)], object)
        library = Tokenizer.from_str(content)
        self.normalizer, self.model = library.normalizer, library.model
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.specials = regex.compile("|".join(f"({regex.escape(t)})" for t in self.added) or r"(?!)")
        self.letters = byte_letters()

        n = len(self.tokens)
        self.formed = np.full(n, -1, np.int64)  # rank of the merge that makes a token; -1: a letter
        self.left, self.right = np.arange(n), np.arange(n)
        self.ranks: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (a, b) in enumerate(m if isinstance(m, list) else m.split(" ")
                                      for m in model["merges"]):
            left, right, made = self.ids[a], self.ids[b], self.ids[a + b]
            self.ranks.setdefault((left, right), (rank, made))
            if self.formed[made] < 0:
                self.formed[made], self.left[made], self.right[made] = rank, left, right
        keys = np.array([a * n + b for a, b in self.ranks], np.int64)
        order = np.argsort(keys)
        self.pair_keys = keys[order]
        self.pair_ranks = np.array([r for r, _ in self.ranks.values()], np.int64)[order]
        # Only tokens that merging can produce are proposed.
        marked = {(t.removesuffix(self.suffix) + _END if t.endswith(self.suffix) else t): i
                  for t, i in self.ids.items()}
        self.proposed = {t: i for t, i in marked.items() if self.merge(t) == [i]}
        self.longest: dict[str, int] = {}  # length of the longest token by its first two letters
        for t in self.proposed:
            self.longest[t[:2]] = max(self.longest.get(t[:2], 0), len(t))

    def _symbols(self, word: str) -> list[int]:
        """A word's letters as ids."""
        letters = list(word.removesuffix(_END))
        if letters and word.endswith(_END):
            letters[-1] += self.suffix
        return [self.ids[x] for x in letters if x in self.ids]

    def merge(self, word: str) -> list[int]:
        """Exact merging of a vocabulary entry, which need not end a word."""
        parts = self._symbols(word)
        while len(parts) > 1:
            found = min(((self.ranks[p][0], k) for k, p in enumerate(zip(parts, parts[1:]))
                         if p in self.ranks), default=None)
            if found is None:
                break
            k = found[1]
            parts[k:k + 2] = [self.ranks[parts[k], parts[k + 1]][1]]
        return parts

    def propose(self, word: str) -> list[int] | None:
        """The longest token at each place; None where no token fits."""
        out, at, end, token_of, longest = [], 0, len(word), self.proposed.get, self.longest.get
        while at < end:
            stop = min(end, at + longest(word[at:at + 2], 1))
            while (token := token_of(word[at:stop])) is None or stop == end - 1:
                stop -= 1
                if stop <= at:
                    return None
            out.append(token)
            at = stop
        return out

    def stable(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of neighbours: does merging leave the border between them alone?

        The pieces at the border are followed back in time, undoing the later merge first.
        Two pieces would have joined if their own merge ranks before the merge that used
        up either of them; of equal merges the left one comes first.
        """
        ok = np.ones(len(a), bool)
        live = np.arange(len(a))
        x, y = a.astype(np.int64), b.astype(np.int64)
        end_x, end_y = np.full(len(a), _NEVER), np.full(len(a), _NEVER)
        while len(live):
            key = x * len(self.formed) + y
            at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            rank = np.where(self.pair_keys[at] == key, self.pair_ranks[at], _NEVER)
            joined = (rank < end_x) & (rank <= end_y) & (rank < _NEVER)
            ok[live[joined]] = False
            fx, fy = self.formed[x], self.formed[y]
            go = ~joined & (np.maximum(fx, fy) >= 0)
            undo_x = fx > fy
            end_x, end_y = np.where(undo_x, fx, end_x)[go], np.where(undo_x, end_y, fy)[go]
            x, y = np.where(undo_x, self.right[x], x)[go], np.where(undo_x, y, self.left[y])[go]
            live = live[go]
        return ok

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of marked byte-level pieces, as little-endian 32-bit integers."""
        found = [self.propose(p) for p in pieces]
        sizes = np.array([len(f) if f else 0 for f in found], np.int64)
        flat = np.fromiter((t for f in found if f for t in f), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(pieces)), sizes)
        inside = owner[1:] == owner[:-1]
        unstable = ~self.stable(flat[:-1][inside], flat[1:][inside])
        again = set(owner[1:][inside][unstable].tolist()) | {
            k for k, f in enumerate(found) if f is None}
        data, ends = flat.astype("<u4").tobytes(), (np.cumsum(sizes) * 4).tolist()
        out = [data[a:b] for a, b in zip([0, *ends], ends)]
        for k in again:
            out[k] = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(pieces[k][:-1])])
        return out

    def _normalized(self, words: list[str]) -> list[str]:
        """Words in the vocabulary's normal form. Spaces keep neighbours apart, so one call does."""
        out = self.normalizer.normalize_str(" ".join(words)).split(" ")
        return out if len(out) == len(words) else [self.normalizer.normalize_str(w) for w in words]

    def _pieces(self, words: list[str]) -> list[list[str]]:
        """The byte-level pieces of each word, marked at their ends."""
        out = []
        for word in self._normalized(words):
            found = self.pattern.findall(word)
            if not (word.isascii() and word.isprintable()):
                found = [x.encode("utf-8", "replace").decode("latin-1").translate(self.letters)
                         for x in found]
            out.append([x + _END for x in found])
        return out

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids, as little-endian 32-bit integers, of each word between white space."""
        if self.specials.search(" ".join(words)):
            parts = [[p for p in self.specials.split(w) if p] for w in words]
            plain = list({p for ps in parts for p in ps if p not in self.added})
            known = dict(zip(plain, self.encode_words(plain))) | {
                t: i.to_bytes(4, "little") for t, i in self.added.items()}
            return [b"".join(known[p] for p in ps) for ps in parts]
        pieces = self._pieces(words)
        new = list({x for xs in pieces for x in xs})
        ids = dict(zip(new, self.encode_pieces(new)))
        return [b"".join([ids[x] for x in xs]) if len(xs) != 1 else ids[xs[0]] for xs in pieces]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of ``ids`` joined by single spaces, as the library gives them without a decoder."""
        return " ".join(self.tokens[ids].tolist())


@functools.lru_cache(maxsize=1)
def _memory(content: str) -> tuple[SpeculativeBpe, WordMemory]:
    bpe = SpeculativeBpe(content)
    return bpe, WordMemory(bpe.encode_words)


def vocabulary(folder: str | None = None, name: str = VOCABULARY) -> str:
    """Content of a vocabulary file; its folder defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encode(text: Column, content: str) -> Column:
    """Column of (token_ids, decoded) for whole texts (null or empty: no ids, empty text)."""

    @F.pandas_udf("token_ids array<int>, decoded string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe, memory = _memory(content)
        for texts in batches:
            ids = [np.frombuffer(b, "<i4") for b in memory.encode(texts.tolist())]
            yield pd.DataFrame({"token_ids": pd.Series(ids, dtype=object),
                                "decoded": pd.Series([bpe.decode(i) for i in ids], dtype=object)})

    return of(text)


def encode_documents(docs: DataFrame, content: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """(id, token_ids, decoded) for every row."""
    return (docs.select(F.col(id_col), encode(F.col(text_col), content).alias("_found"))
            .select(id_col, "_found.*"))


@job
def run_bpe(spark: SparkSession, root: str) -> DataFrame:
    """Count and digests of every document's token ids and decoded text."""
    found = encode_documents(read_table(spark, root, "documents"), vocabulary())
    return found.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256)
                        .alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
