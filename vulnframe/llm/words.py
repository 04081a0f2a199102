"""A memory of encoded words, for tokenizers that treat words between white space alone."""

from __future__ import annotations

import re
from collections.abc import Callable


def split_words(text: str | None) -> list[str]:
    """Words between Unicode white space; the four separators U+001C to U+001F are letters here."""
    if not text:
        return []
    if any(c in text for c in "\x1c\x1d\x1e\x1f"):
        return [w for w in re.split(r"[^\S\x1c-\x1f]+", text) if w]
    return text.split()


class WordMemory:
    """Encodes texts word by word and remembers the words it has seen.

    ``encode_words`` turns a list of words into one bytes object each: their token ids as
    little-endian 32-bit integers. When the memory holds ``most`` words, it goes on with those
    of the next texts. Texts are split few at a time, ``most_letters`` or one text, as their
    words take many times the room of the texts.
    """

    def __init__(self, encode_words: Callable[[list[str]], list[bytes]], most: int = 300_000,
                 most_letters: int = 500_000):
        self.encode_words = encode_words
        self.most = most
        self.most_letters = most_letters
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, as bytes (null or without words: none)."""
        out: list[bytes] = []
        first = letters = 0
        for end, text in enumerate(texts, 1):
            letters += len(text or "")
            if letters >= self.most_letters or end == len(texts):
                out += self._encode(texts[first:end])
                first, letters = end, 0
        return out

    def _encode(self, texts: list[str | None]) -> list[bytes]:
        split = [split_words(t) for t in texts]
        if len(self.known) > self.most:
            self.known = {w: self.known[w] for words in split for w in words if w in self.known}
        known = self.known
        new = list(set().union(*split).difference(known))
        known.update(zip(new, self.encode_words(new)))
        return [b"".join(map(known.__getitem__, words)) for words in split]
