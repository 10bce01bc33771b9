"""Token ids of whole texts with a public tokenizer file, inside Spark tasks."""

from __future__ import annotations

import os
from array import array

import numpy as np
import regex
from pyspark.sql import SparkSession

from shelfcast.workers import ship_package

# A word of letters followed by ASCII marks other than the apostrophe, such as "end.": the
# tokenizer always separates the two parts, so each can be looked up on its own.
WORD_AND_MARKS = regex.compile(r"(\p{L}+)([!-&(-/:-@\[-`{-~]+)")
ENDINGS = frozenset(".,;:!?")
# Letters below this one never combine with their neighbours. U+0130 becomes two characters.
LATIN_END = "\u0250"
CACHED_WORDS = 500_000
_LOADED: dict[str, "WordIds"] = {}


class Letters(dict):
    """How the tokenizer writes each letter before it looks for merges."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, letter: str) -> str:
        plain = self.tokenizer.normalizer.normalize_str(letter)
        self[letter] = found = self.tokenizer.pre_tokenizer.pre_tokenize_str(plain)[0][0]
        return found


class WordIds(dict):
    """Ids (little-endian unsigned 32-bit bytes) of a piece of text without spaces.

    The tokenizer drops white space and never joins text across it, so a text's ids are those
    of its space-separated pieces in order. Pieces repeat a lot; each new one is encoded by the
    tokenizers library and remembered, up to ``CACHED_WORDS``. A word of Latin letters is always
    one unit to the tokenizer, so its merges are looked up directly."""

    def __init__(self, rules: str):
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_str(rules)
        self.encode, self.merge = tokenizer.encode, tokenizer.model.tokenize
        self.letters = Letters(tokenizer).__getitem__

    def __missing__(self, piece: str) -> bytes:
        if piece.isalpha() and max(piece) < LATIN_END and "\u0130" not in piece:
            ids = [x.id for x in self.merge("".join(map(self.letters, piece)))]
        elif piece[-1:] in ENDINGS and piece[:-1].isalpha():
            return self[piece[:-1]] + self[piece[-1]]
        elif parts := WORD_AND_MARKS.fullmatch(piece):
            return self[parts[1]] + self[parts[2]]
        else:
            ids = self.encode(piece, add_special_tokens=False).ids
        found = array("I", ids).tobytes()
        if len(piece) <= 40:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[piece] = found
        return found

    def text_ids(self, text: str | None, end: int) -> np.ndarray:
        """All ids of a text (null: none), then the id ``end``."""
        pieces = (text or "").replace("\n", " ").split(" ")
        return np.frombuffer(b"".join(map(self.__getitem__, pieces))
                             + end.to_bytes(4, "little"), "<u4")


def word_tokenizer(spark: SparkSession, path: str | None = None):
    """A function for tasks that returns this worker's :class:`WordIds`.

    ``path`` defaults to word_bpe_49k.json in the folder TOKENIZER_DIR. The file is read here
    and broadcast (a few MB, fixed), so executors need no copy."""
    ship_package(spark)
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        rules = spark.sparkContext.broadcast(f.read())

    def load() -> WordIds:
        if path not in _LOADED:
            _LOADED[path] = WordIds(rules.value)
        return _LOADED[path]

    return load
