"""Word and shingle hashes of whole Arrow batches, without a loop over words.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return; A-Z count as a-z. Every word becomes one
64-bit number: a polynomial over its bytes, computed for all words of a batch
at once, then mixed so that all bits depend on all bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Odd factors that make a sequence of words depend on the order.
_PLACE = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93,
                   0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3,
                   0x589965CC75374CC3, 0x1D8E4E27C47D124F], dtype=np.uint64)
#: Texts are hashed in runs of about so many bytes, to bound a task's memory.
RUN_BYTES = 500_000


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over the whole value."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_runs(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs: (first row, bytes, offsets of the rows).

    Nulls count as empty. A run holds whole texts, about RUN_BYTES in all; a
    longer text is a run of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, where, data = texts.buffers()
    ends = np.frombuffer(where, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(ends, ends[first] + RUN_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and where each text's words begin among them.

    ``gaps`` tells for each byte whether it separates words.
    """
    word = ~gaps[data]
    if not word.any():
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = word[edges]
    starts = np.flatnonzero(begins)
    # Among the word bytes alone, each word begins where the last one ends.
    places = np.cumsum(word)[starts] - 1
    values = _LOWER[data[word]] + np.uint64(1)
    lengths = np.diff(np.append(places, len(values)))
    inside = np.arange(len(values)) - np.repeat(places, lengths)
    powers = np.full(int(lengths.max()), _BASE, dtype=np.uint64)
    powers = np.multiply.accumulate(powers)
    hashes = np.add.reduceat(values * powers[inside], places)
    return mix(hashes), np.searchsorted(starts, offsets)


def sequences(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of the ``length`` words from each place on."""
    count = max(len(words) - length + 1, 0)
    total = np.full(count, length, dtype=np.uint64)
    for step in range(length):
        total += words[step:step + count] * _PLACE[step]
    return mix(total)


def shingle_sets(texts: pa.Array | pa.ChunkedArray, length: int = 5) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``length`` words as sorted hashes.

    A text with fewer words has one shingle, all its words; a text without
    words has none.
    """
    for _, data, offsets in text_runs(texts):
        words, starts = word_hashes(data, offsets)
        hashes = sequences(words, length)
        for first, last in zip(starts[:-1], starts[1:], strict=True):
            if last - first >= length:
                yield np.unique(hashes[first:last - length + 1])
            else:
                yield sequences(words[first:last], int(last - first))[:last - first]
