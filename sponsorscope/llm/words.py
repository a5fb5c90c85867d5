"""Word hashes and shingles of many texts at once, computed on their UTF-8 bytes.

A word is a run of bytes of a given class; classes are defined by ASCII bytes,
so every non-ASCII character counts as a word character or as none. A-Z compare
equal to a-z unless letter case is kept. Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
SLICE_BYTES = 4 << 20
BASE = 0x9E3779B97F4A7C15 | 1
STEP = np.uint64(0xD6E8FEB86659FD93)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Everything but space, tab, line feed, vertical tab, form feed and carriage return.
BETWEEN_SPACES = ~np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
# Digits, ASCII letters and all non-ASCII characters.
ALPHANUMERIC = np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (one-to-one)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset of each text in them; null reads as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``size`` bytes of text, or one longer text, each."""
    _, offsets = utf8(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


class WordHasher:
    """Hashes every word of many texts without a Python loop over words or texts."""

    def __init__(self, word_bytes: np.ndarray, keep_case: bool = False) -> None:
        self.word_bytes = word_bytes
        self.letters = np.arange(256, dtype=np.uint8) if keep_case else LOWER
        self.powers = self.inverses = np.ones(0, np.uint64)

    def _grow(self, n: int) -> None:
        if n > len(self.powers):
            for name, base in (("powers", BASE), ("inverses", pow(BASE, -1, 1 << 64))):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))

    def _cut(self, data: np.ndarray, offsets: np.ndarray, at: int) -> int:
        """The first position from ``at`` on that is not inside a word."""
        if at >= len(data):
            return len(data)
        text_end = int(offsets[np.searchsorted(offsets, at)])
        outside = ~self.word_bytes[data[at:text_end]]
        return at + int(np.argmax(outside)) if outside.any() else text_end

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hash of each word, in order, and the number of words of each text."""
        found, places, begin = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
        while begin < len(data):
            end = self._cut(data, offsets, begin + BLOCK_BYTES)
            block = data[begin:end]
            self._grow(len(block))
            inside = self.word_bytes[block]
            first, last = inside.copy(), inside.copy()
            first[1:] &= ~inside[:-1]
            last[:-1] &= ~inside[1:]
            low, high = np.searchsorted(offsets, (begin, end))
            text_starts = offsets[low:high] - begin
            first[text_starts] = inside[text_starts]
            before = text_starts[text_starts > 0] - 1
            last[before] = inside[before]
            starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
            sums = np.zeros(len(block) + 1, np.uint64)
            np.cumsum((self.letters[block].astype(np.uint64) + np.uint64(1)) * self.powers[: len(block)], out=sums[1:])
            found.append(mixed((sums[ends] - sums[starts]) * self.inverses[starts]))
            places.append(starts + begin)
            begin = end
        return np.concatenate(found), np.diff(np.searchsorted(np.concatenate(places), offsets))


def shingles(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, text by text with repeats, and their number per text.

    A text with fewer words, but not none, is one shingle.
    """
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    if not len(words):
        return words, per_text
    padded = np.concatenate([words, np.zeros(size - 1, np.uint64)])
    runs = np.full(len(words), size, np.uint64)
    for k in range(size):
        runs = runs * STEP + padded[k : k + len(words)]
    firsts = np.cumsum(counts) - counts
    for length in range(1, size):
        at = firsts[counts == length]
        short = np.full(len(at), length, np.uint64)
        for k in range(length):
            short = short * STEP + words[at + k]
        runs[at] = short
    text = np.repeat(np.arange(len(counts)), counts)
    kept = np.arange(len(words)) - firsts[text] < per_text[text]
    return mixed(runs[kept]), per_text
