"""Token ids of whole texts from a ``tokenizers`` file, each distinct word encoded once per worker."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordIds(dict):
    """The ids of a word behind ``lead`` (a space or nothing), as little-endian bytes.

    None if white space borders the word: a piece may then reach beyond it.
    """

    #: Latin letters with a few marks behind them; these need none of the tokenizer's normalising and splitting.
    PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?|&$#%*]*)")

    def __init__(self, tokenizer, code: str, lead: str):
        from tokenizers.pre_tokenizers import ByteLevel
        super().__init__()
        self.tokenizer, self.code, self.lead, self.plain = tokenizer, code, lead, self.PLAIN.fullmatch
        self.pieces, self.tails = tokenizer.model.tokenize, {}
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        latin = [chr(c) for c in range(32, 256) if chr(c).isalpha() or c == 32]
        probes = ["The", "naïve,", "Ärger!!", "STRASSE", "ça|", "Øre.", "wordlike***"]
        for self.first, lower in ((lead, False), ("", True)):
            self.letters = {ord(c): level.pre_tokenize_str(c.lower() if lower else c)[0][0] for c in latin}
            if all(self[w] == self.whole(lead + w) for w in probes):
                break
            self.clear()
        else:
            self.plain = lambda word: None

    def whole(self, text: str) -> bytes:
        """The ids of a text by the tokenizer's full way."""
        return array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _tail(self, marks: str) -> bytes:
        self.tails[marks] = array(self.code, [t.id for t in self.pieces(marks)]).tobytes() if marks else b""
        return self.tails[marks]

    def __missing__(self, word: str) -> bytes | None:
        if m := self.plain(word):
            core, tail = m.groups()
            ids = [t.id for t in self.pieces((self.first + core).translate(self.letters))]
            found = array(self.code, ids).tobytes() + (self.tails[tail] if tail in self.tails else self._tail(tail))
        elif word and not word[0].isspace() and not word[-1].isspace():
            found = self.whole(self.lead + word)
        else:
            found = None
        self[word] = found
        return found

    def forget(self) -> None:
        """Drop long words, which seldom recur."""
        for word in [w for w in self if len(w) > 7] or list(self):
            del self[word]


class TextEncoder:
    """Equal to ``encode(text, add_special_tokens=False).ids`` of the tokenizer, as little-endian bytes.

    Both supported splitting rules (GPT-2 style, and words without white space) start new
    pieces at a single space or line break between two visible characters. So a text is cut
    there and the ids of its words come from memos; texts with other runs of white space
    are encoded whole. Ids take two bytes if the vocabulary fits, else four.
    """

    def __init__(self, path: str, max_words: int = 1_100_000):
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.max_words = max_words
        self.words, self.heads = (WordIds(tokenizer, "H" if self.dtype.itemsize == 2 else "I", x) for x in (" ", ""))
        around = self.heads.whole("a\na")
        self.line_break = around[len(self.heads["a"]):len(around) - len(self.heads["a"])]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; an empty text has none."""
        return [self._encode(text) for text in texts]

    def _encode(self, text: str) -> bytes:
        for memo in (self.words, self.heads):
            if len(memo) > self.max_words:
                memo.forget()
        lines = []
        for line in text.split("\n"):
            first, *words = line.split(" ")
            ids = [self.heads[first], *map(self.words.__getitem__, words)]
            if None in ids:
                return self.heads.whole(text)
            lines.append(b"".join(ids))
        return self.line_break.join(lines)


@lru_cache(maxsize=2)
def encoder(path: str, max_words: int = 1_100_000) -> TextEncoder:
    """The worker process's encoder for a tokenizer file; a million words take about 200 MB."""
    return TextEncoder(path, max_words)
