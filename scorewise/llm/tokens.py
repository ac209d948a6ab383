"""Token ids of whole texts from a tokenizer file.

The byte-level vocabularies split a text into words before they merge bytes,
and a single space between two words always begins the second one. A text can
so be encoded word by word, and a word that comes again needs no encoding. The
ids are those that the tokenizer gives for the whole text.
"""

from __future__ import annotations

import functools
import os
import re
from string import punctuation

import numpy as np
from tokenizers import Tokenizer

BYTE_BPE = "byte_bpe_50k.json"
END_ID = 2
#: Words that a Python worker remembers, and as many word parts: together some 250 MB.
KNOWN_WORDS = 600_000
#: The longest word kept.
KNOWN_LENGTH = 48
#: Two words with a line end between them, and how the vocabulary writes that.
_LINES = re.compile(r"(\S+)\n(\S+)")
_LINE_END = "\u010a"
#: White space in which a space belongs to its neighbours, not to the next word.
_RUN = re.compile(r" (?!\S)(?<=\s )")


def tokenizer_path(path: str | None = None) -> str:
    """The tokenizer file to use: ``path``, or the byte-level vocabulary in TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE)


class _Parts(dict):
    """Ids by word part as the tokenizer cuts them, as little-endian unsigned 32-bit numbers."""

    def __init__(self, tokenizer: Tokenizer, most: int):
        super().__init__()
        self.tokenize, self.most = tokenizer.model.tokenize, most
        self.octets = [number.to_bytes(4, "little") for number in range(max(tokenizer.get_vocab().values()) + 1)]

    def __missing__(self, part: str) -> bytes:
        octets = self.octets
        found = b"".join([octets[token.id] for token in self.tokenize(part)])
        return _keep(self, part, found, self.most)


class _Words(dict):
    """Ids by word, each word led by ``before``; ``lines`` has words at the beginning of a line."""

    def __init__(self, tokenizer: Tokenizer, parts: _Parts, before: str, lines: _Words | None = None):
        super().__init__()
        self.cut, self.parts, self.before = tokenizer.pre_tokenizer.pre_tokenize_str, parts, before
        self.begin, self.most = _as_bytes(before), parts.most
        self.lines = self if lines is None else lines
        self.plain = [part for part, _ in self.cut("a.*\nb")] == ["a", ".*", _LINE_END, "b"]

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(punctuation)
        if self.plain and stem.isalpha():  # letters are one part, and so are the marks after them
            found = self.parts[self.begin + (stem if stem.isascii() else _as_bytes(stem))]
            if len(stem) < len(word):
                found += self.parts[word[len(stem):]]
        elif self.plain and (lines := _LINES.fullmatch(word)):  # a line end is a part, and a new line begins like a text
            found = self[lines[1]] + self.parts[_LINE_END] + self.lines[lines[2]]
        else:
            found = b"".join([self.parts[part] for part, _ in self.cut(self.before + word)])
        return _keep(self, word, found, self.most)


def _byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write a byte: printable Latin-1 characters
    as they are, the others as the characters from 256 on, in order."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in shown]
    return {byte: chr(256 + place) for place, byte in enumerate(hidden)}


_BYTE_LETTERS = _byte_letters()


def _as_bytes(text: str) -> str:
    return text.encode().decode("latin-1").translate(_BYTE_LETTERS)


def _keep(known: dict, key: str, value: bytes, most: int) -> bytes:
    if len(key) <= KNOWN_LENGTH:
        if len(known) >= most:
            known.clear()
        known[key] = value
    return value


class Encoder:
    """Encodes texts and remembers up to ``known_words`` of their words."""

    def __init__(self, path: str, known_words: int = KNOWN_WORDS):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        if self.tokenizer.normalizer is not None:
            raise ValueError(f"{path} changes texts before it splits them; only vocabularies that keep them can be used")
        parts = _Parts(self.tokenizer, known_words)
        self.first = _Words(self.tokenizer, parts, "")
        self.later = _Words(self.tokenizer, parts, " ", self.first)

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` (null: empty) as little-endian unsigned 32-bit numbers."""
        if not text:
            return b""
        if _RUN.search(text) or any(token in text for token in self.special):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return np.array(ids, dtype="<u4").tobytes()
        words = text.split(" ")
        begin = self.first[words[0]] if words[0] else b""
        return begin + b"".join(map(self.later.__getitem__, words[1:]))


_shared_encoder = functools.cache(Encoder)


def encoder(path: str, known_words: int = KNOWN_WORDS) -> Encoder:
    """This worker process's encoder for a tokenizer file; its tasks share what it remembers."""
    return _shared_encoder(path, known_words)
