"""Texts to token ids with a byte-level BPE of the ``tokenizers`` library.

Such a tokenizer never joins characters across the start of a run of white
space. A text is therefore cut there, and the ids of each cut are remembered:
natural text repeats its words, so most of them are looked up, not merged anew.
A new cut is split like the tokenizer would, and its parts are remembered too.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from functools import lru_cache

import numpy as np

CACHED_CUTS = 1_000_000
_CUT = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
#: White space besides space and line feed; a text with any of it is encoded whole.
_OTHER_SPACE = re.compile("[\t\x0b\x0c\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: How byte-level vocabularies split text that is ASCII.
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class _Parts(dict):
    """Ids of parts of words, merged by the tokenizer's model when first asked for."""

    def __init__(self, tokenizer):
        self.merge = tokenizer.model.tokenize
        # What the vocabulary writes for each byte of ASCII.
        self.written = {b: tokenizer.pre_tokenizer.pre_tokenize_str(chr(b))[0][0] for b in range(128)}

    def __missing__(self, part: str) -> bytes:
        return self.ids(part, part.translate(self.written))

    def ids(self, part: str, written: str) -> bytes:
        numbers = array("I", [t.id for t in self.merge(written)])
        if sys.byteorder == "big":
            numbers.byteswap()
        found = self[part] = numbers.tobytes()
        return found


class _Cuts(dict):
    """Ids of cuts."""

    def __init__(self, tokenizer):
        self.parts = _Parts(tokenizer)
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, cut: str) -> bytes:
        found = self[cut] = self.ids(cut)
        return found

    def ids(self, cut: str) -> bytes:
        parts = self.parts
        if cut.isascii():
            return b"".join(map(parts.__getitem__, _PARTS.findall(cut)))
        written = [w for w, _ in self.split(cut)]
        return b"".join([parts[w] if w in parts else parts.ids(w, w) for w in written])


class _Words(dict):
    """Ids of words after a single space, or after the line feed that they begin with."""

    def __init__(self, cuts: _Cuts):
        self.cuts = cuts

    def __missing__(self, word: str) -> bytes:
        found = self[word] = self.cuts.ids(word if word.startswith("\n") else " " + word)
        return found


class TextEncoder:
    """Ids of texts as little-endian unsigned 32-bit integers; no special tokens are added.

    A special token's string inside a text becomes that token, or plain text with ``plain``.
    """

    def __init__(self, path: str, plain: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = plain
        added = [] if plain else [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._odd = ["\t", "\x0b", "\x0c", "\r", *added]
        self._forget()

    def _forget(self) -> None:
        self._cuts = _Cuts(self._tokenizer)
        self._words = _Words(self._cuts)

    def _ids(self, text: str) -> bytes:
        encoded = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        return np.array(encoded.ids, dtype="<u4").tobytes()

    def _encode(self, text: str) -> bytes:
        if any(c in text for c in self._odd) or not text.isascii() and _OTHER_SPACE.search(text):
            return self._ids(text)
        if any(c in text for c in ("  ", "\n\n", " \n", "\n ")):
            return b"".join(map(self._cuts.__getitem__, _CUT.findall(text)))
        first, *words = text.replace("\n", " \n").split(" ")
        return (self._cuts[first] if first else b"") + b"".join(map(self._words.__getitem__, words))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """One byte string of ids per text; a null or empty text has none."""
        if len(self._cuts) + len(self._words) > CACHED_CUTS:
            self._forget()
        return [self._encode(t) if t else b"" for t in texts]


@lru_cache(maxsize=4)
def encoder(path: str, plain: bool = False) -> TextEncoder:
    """One encoder per worker process, vocabulary and treatment of special tokens."""
    return TextEncoder(path, plain)


def slices(texts, size: int = 64):
    """Runs of texts small enough to hold their ids together."""
    for i in range(0, len(texts), size):
        yield i, texts[i : i + size]
