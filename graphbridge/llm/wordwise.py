"""Whole-text tokenising that encodes each distinct word once per worker."""

from __future__ import annotations

import string
import struct
from collections.abc import Callable
from functools import lru_cache

import numpy as np


class Remembered(dict):
    """Values that `make` gives for keys, kept for later; it starts anew when `limit` are kept."""

    def __init__(self, make: Callable[[str], bytes], limit: int):
        self.make, self.limit = make, limit

    def __missing__(self, key: str) -> bytes:
        value = self.make(key)
        if "\n" not in key:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value


class OtherSpace(Exception):
    """White space that doesn't stand alone between two words."""


class WordwiseTokenizer:
    """Token ids (or character spans) of whole texts from a `tokenizers` file.

    For vocabularies whose pre-tokenizer never joins text across a single space or
    line break between two words, nor across the end of a word before punctuation,
    as byte-level and word-end BPE do. The library encodes each such piece, with the
    space before it, and its tokens are remembered. A text with any other white space
    is encoded whole. A run of letters has to be one word of the pre-tokenizer: in
    Latin script it goes to the merges of the vocabulary directly. `limit` bounds what
    is remembered. Control strings of the vocabulary inside a text are ordinary text.
    """

    def __init__(self, path: str, spans: bool = False, limit: int = 800_000):
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.model.encode_special_tokens = True
        self.spans = spans
        self.words = Remembered(self._after_space, limit)
        self.starts = Remembered(self._encode, limit // 4)
        self.merges, normalizer = self.model.model, self.model.normalizer
        self.lower = normalizer is not None and normalizer.normalize_str("A") == "a"
        written = self.model.pre_tokenizer.pre_tokenize_str
        self.before = written(" a")[0][0][:-1]  # how a leading space is written
        self.first = self.model.encode(" a", add_special_tokens=False).offsets[0][0]  # 0 where a token's span holds that space
        self.line_break = self._encode("\n")
        self.latin = {ord(c): written(c)[0][0] for c in map(chr, range(0x80, 0x250)) if c.isalpha()}  # and letters beyond ASCII

    def _encode(self, text: str) -> bytes:
        word = text.lower() if self.lower else text
        space = word[:1] == " "
        word, before = (word[1:], self.before) if space else (word, "")
        if not word.isalpha() or not (word.isascii() or max(word) < "\u0250" and not self.spans):
            found = self.model.encode(text, add_special_tokens=False)
            return np.array(found.offsets, "<i4").tobytes() if self.spans else struct.pack(f"<{len(found)}I", *found.ids)
        tokens = self.merges.tokenize(before + word.translate(self.latin))
        if not self.spans:
            return struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])
        ends = [token.offsets[1] + space - len(before.encode()) for token in tokens]
        return struct.pack(f"<{2 * len(ends)}i", *[at for span in zip([space * self.first, *ends], ends) for at in span])

    def _after_space(self, word: str) -> bytes:
        """Tokens of `word` with a space before it."""
        return self._encode(" " + word) if word.isalpha() else self._between_spaces(" " + word)

    def _between_spaces(self, text: str) -> bytes:
        """Tokens of text whose only white space is a space at its start and line breaks between words."""
        parts, at = [], 0
        for line in text.split("\n"):
            if not line or line[-1].isspace() or line[at == 0 and line[0] == " "].isspace():
                raise OtherSpace
            body = line.rstrip(string.punctuation)
            ends = bool(body) and len(body) < len(line) and body[-1].lower().isalpha()
            if not ends and len(line) == len(text):
                return self._encode(text)
            if at:
                parts.append((at - 1, self.line_break))
            for begin, piece in [(at, body), (at + len(body), line[len(body) :])] if ends else [(at, line)]:
                parts.append((begin, self.words[piece[1:]] if piece[0] == " " else self.starts[piece]))
            at += len(line) + 1
        if self.spans:
            return b"".join((np.frombuffer(tokens, "<i4") + np.int32(begin)).tobytes() for begin, tokens in parts)
        return b"".join(tokens for _, tokens in parts)

    def _packed(self, text: str) -> tuple[list[bytes], list[str]] | None:
        """The tokens of each word and the words, or None where the text has to be encoded whole."""
        first, *words = text.split(" ")
        try:
            return [self._between_spaces(first), *map(self.words.__getitem__, words)], [first, *words]
        except OtherSpace:
            return None

    def ids(self, text: str) -> np.ndarray:
        """All token ids of `text` as little-endian unsigned 32-bit integers."""
        found = self._packed(text)
        return np.frombuffer(b"".join(found[0]) if found else self._encode(text), "<u4")

    def token_spans(self, text: str) -> np.ndarray:
        """(start, end) of every token in characters of `text`, as an array of two columns."""
        found = self._packed(text)
        if not found:
            return np.frombuffer(self._encode(text), "<i4").reshape(-1, 2)
        parts, words = found
        size = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(size + 1) - size - 2  # where the space before each word stands
        starts[0] = 0
        tokens = np.fromiter(map(len, parts), np.int64, len(parts)) // 8
        return np.frombuffer(b"".join(parts), "<i4").reshape(-1, 2) + np.repeat(starts, tokens)[:, None]


@lru_cache(maxsize=2)
def tokenizer(path: str, spans: bool = False) -> WordwiseTokenizer:
    """One tokenizer per file and Python worker."""
    return WordwiseTokenizer(path, spans)
