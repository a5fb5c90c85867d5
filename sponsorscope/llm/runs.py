"""Periodic stretches of words, such as a phrase that a text repeats over and over.

A run is a stretch of consecutive words with a smallest period, repeated four times
or more, that no neighbouring word extends. Runs are found as maximal pairs: two
places of a text that share the words that follow them, but neither the word before
them nor the word behind what they share. Where the shared words are at least three
times as long as the distance of the places, the pair spans exactly one run: the
distance is its period, and nothing is left to extend.

The pairs come from the tree of common prefixes of a text's suffixes, walked from its
leaves. Each node keeps its places in order and knows the class of the word to the left of each.
Where nodes meet, every place of the smaller one is compared with its neighbours in
the larger one; farther places can only repeat a run with a multiple of its period.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from sponsorscope.llm.shared import tidy
from sponsorscope.llm.words import BETWEEN_SPACES, STEP, WordHasher, mixed, slices, utf8

MIN_WORDS = 6
MIN_REPEATS = 4
# The fewest words that the two places of a run's pair share: a single word, six times.
LEAST_SHARED = MIN_WORDS - 1


def repeating(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The texts in which some ``LEAST_SHARED`` consecutive words occur twice; no other text has a run."""
    if len(words) <= LEAST_SHARED:
        return np.zeros(0, np.int64)
    n = len(words) - LEAST_SHARED + 1
    grams = text[:n].astype(np.uint64)
    for k in range(LEAST_SHARED):
        grams = grams * STEP + words[k : k + n]
    grams = np.sort((mixed(grams) & ~np.uint64(0xFFFFF)) | (text[:n].astype(np.uint64) & np.uint64(0xFFFFF)))
    return np.unique((grams[1:][grams[1:] == grams[:-1]] & np.uint64(0xFFFFF)).astype(np.int64))


def suffix_order(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of all words, sorted by what follows them within their text, and how many words each shares with the next.

    Ranks by one word give ranks by two, by four and so on, until all differ.
    """
    size = len(words)
    keys = mixed(words + text.astype(np.uint64) * STEP)
    distinct, ranks = np.unique(keys, return_inverse=True)
    levels = [np.append(ranks, len(distinct)).astype(np.int32)]  # a last word that occurs nowhere else
    while levels[-1].max() < size:
        reach, rank = 1 << (len(levels) - 1), levels[-1].astype(np.int64)
        behind = np.append(rank[reach:], np.full(min(reach, size + 1), -1))[: size + 1]
        levels.append(np.unique(rank * (size + 2) + behind + 1, return_inverse=True)[1].astype(np.int32))
    order = np.argsort(levels[-1][:size], kind="stable")
    one, other = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(len(one), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        same = levels[k][np.minimum(one, size)] == levels[k][np.minimum(other, size)]
        shared[same] += 1 << k
        one[same] += 1 << k
        other[same] += 1 << k
    return order, shared


def maximal_pairs(order: list[int], shared: list[int], left: list[int]) -> Iterator[tuple[int, int, int]]:
    """``(start, length, period)`` of the pairs that span runs, and of some that span one with a multiple of its period."""
    nodes: list[tuple[int, list[int]]] = []  # shared words with the next node, places in order
    for place, depth in zip(order, [*shared, 0], strict=True):
        places = [place]
        while nodes and nodes[-1][0] >= depth:
            common, before = nodes.pop()
            if common < LEAST_SHARED:
                continue
            if len(before) < len(places):
                before, places = places, before
            reach = common // (MIN_REPEATS - 1)
            for x in places:
                at = bisect_left(before, x)
                for y in before[max(at - 1, 0) : at + 1]:
                    period = abs(x - y)
                    if period <= reach and common + period >= MIN_WORDS and left[x] != left[y]:
                        yield min(x, y), common + period, period
            for x in places:
                insort(before, x)
            places = before
        nodes.append((depth, places))


def runs_of(words: np.ndarray, counts: np.ndarray) -> dict[int, list[tuple[int, int, int]]]:
    """The runs ``(start, length, period)`` of each text that has any, by start and period; starts count from the text's first word."""
    text = np.repeat(np.arange(len(counts)), counts)
    wanted = np.isin(text, repeating(words, text))
    if not wanted.any():
        return {}
    place = (np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts))[wanted]
    words, text = words[wanted], text[wanted]
    order, shared = suffix_order(words, text)
    # Words before the places; the first word of a text has a class of its own.
    left = np.where(place > 0, np.append(np.uint64(0), words[:-1]).view(np.int64), -1).tolist()
    deep = np.append(shared >= LEAST_SHARED, False)
    inside = deep | np.append(False, deep[:-1])
    order, shared = order[inside], np.append(shared, 0)[inside][:-1]
    shortest: dict[tuple[int, int], int] = {}
    for start, length, period in maximal_pairs(order.tolist(), shared.tolist(), left):
        shortest[start, length] = min(period, shortest.get((start, length), period))
    found: dict[int, list[tuple[int, int, int]]] = {}
    for (start, length), period in shortest.items():
        found.setdefault(int(text[start]), []).append((int(place[start]), length, period))
    return {k: sorted(runs, key=lambda r: (r[0], r[2])) for k, runs in found.items()}


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without the repeats of any run; the first period of a run stays."""
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return list(compress(words, (np.cumsum(edges)[:-1] == 0).tolist()))


def find_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the ``runs`` of each whole text and its ``collapsed`` text.

    Words are runs of anything but ASCII white space, letter case matters, and the first
    word has number 0. ``runs`` lists ``start``, ``length`` and ``period`` in words, by
    start and period; ``collapsed`` holds the words that no run repeats, joined by one
    space. A null text has no words. Existing columns of these names are replaced;
    repeated rows each give a row. Nothing is shuffled. A task works on a few megabytes
    of text at a time, or on one longer text, with some hundred bytes of memory a word.
    """
    kept = docs.select(*[c for c in docs.columns if c not in ("runs", "collapsed")])
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(BETWEEN_SPACES, keep_case=True)
        for batch in batches:
            for part in slices(batch, text_col):
                data, offsets = utf8(part.column(text_col))
                found = runs_of(*hasher(data, offsets))
                raw, ends = data.tobytes(), offsets.tolist()
                texts = []
                for k in range(part.num_rows):
                    words = raw[ends[k] : ends[k + 1]].split()
                    texts.append(b" ".join(collapse(words, found[k]) if k in found else words))
                runs = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in found.get(k, [])] for k in range(part.num_rows)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(runs, pa.list_(run)), pa.array(texts, pa.binary()).cast(pa.string())],
                    [*part.schema.names, "runs", "collapsed"],
                )

    fields = [StructField(name, LongType()) for name in ("start", "length", "period")]
    schema = StructType([*kept.schema.fields, StructField("runs", ArrayType(StructType(fields))), StructField("collapsed", StringType())])
    return kept.mapInArrow(tidy(search), schema)
