"""Token ids of texts from public tokenizer files, encoding each different word once."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Words of Latin letters, common punctuation and single line breaks, which every supported file splits alike.
PLAIN = re.compile(r"(?:[A-Za-zÀ-ÖØ-öø-ÿ]+|[.,;:!?()*#$%&\"-]+|\n(?!\n))+")
PARTS = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+|[^A-Za-zÀ-ÖØ-öø-ÿ\n]+|\n")


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}


class WordEncoder(dict):
    """Encodes texts with a ``tokenizers`` file; as a dict, it holds the ids of words met so far.

    Both supported kinds of file (byte-level with a space kept in front of a word, and words
    with white space dropped) split a text before every single space, so the ids of a text
    are those of its space-separated parts. Texts where that doesn't hold, with spaces next
    to other white space or at an end or with what may be one of the file's special tokens, are
    encoded as a whole. ``remember`` bounds the words
    held in memory; it changes nothing but speed.
    """

    LETTERS = byte_letters()

    def __init__(self, path: str, end_id: int | None = None, remember: int = 800_000):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        #: How the special tokens begin.
        self.marks = {str(token)[:2] for token in self.tokenizer.get_added_tokens_decoder().values()}
        self.model = self.tokenizer.model
        self.space = " " if self.ids_of(" ") else ""
        self.lower = self.ids_of("A") == self.ids_of("a")
        self.end = b"" if end_id is None else np.uint32(end_id).tobytes()
        self.remember, self.older, self.inner = remember, {}, {}
        # Begins with a space, for which texts are searched fastest.
        self.odd = re.compile(r" (?:(?<=\s )(?=\s)|(?<=\A )|\n?\Z)") if self.space else re.compile(r"(?!)")

    def ids_of(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32).tobytes()

    def __missing__(self, word: str) -> bytes:
        """The ids of a word with a space before it; words within it are remembered, too."""
        if (ids := self.older.get(word)) is None:
            if word.isalpha() and PLAIN.fullmatch(word):
                ids = self._letters(self.space + word)
            elif PLAIN.fullmatch(word) and word[0] != "\n":
                first, *rest = PARTS.findall(word)
                ids = self[first] if first.isalpha() else self._letters(self.space + first)
                for part in rest:
                    if (more := self.inner.get(part)) is None:
                        more = self.inner[part] = self._letters(part) if part != "\n" or self.space else b""
                    ids += more
            else:
                ids = self.ids_of(self.space + word)
        self[word] = ids
        return ids

    def _letters(self, part: str) -> bytes:
        """The ids of one undivided part."""
        if self.lower:
            part = part.lower()
        part = part.replace(" ", "\u0120") if part.isascii() and part != "\n" else (
            part.encode().decode("latin-1").translate(self.LETTERS))
        return array("I", [t.id for t in self.model.tokenize(part)]).tobytes()

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids (uint32) of each text in turn, with the end id; null text is empty."""
        for text in texts:
            text = text.as_py() or ""
            if len(self) > self.remember:
                self.older = dict(self)
                self.clear()
                self.inner.clear()
            if self.odd.search(text) or any(mark in text for mark in self.marks):
                ids = self.ids_of(text)
            elif self.space:
                first, *words = text.split(" ")
                ids = self.ids_of(first) + b"".join(map(self.__getitem__, words))
            else:
                ids = b"".join(map(self.__getitem__, text.split(" ")))
            yield np.frombuffer(ids + self.end, np.uint32)


@lru_cache(maxsize=1)
def word_encoder(path: str, end_id: int, remember: int = 800_000) -> WordEncoder:
    """The encoder that successive tasks of a Python worker share, with the words that it has met."""
    return WordEncoder(path, end_id, remember)
