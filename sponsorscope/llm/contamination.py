"""Benchmark passages in training documents, found through a positional index.

``build_index`` stores the postings of all words of the training documents: for
stretches of documents, the places of every word. ``find_passages`` looks up
windows of benchmark words in it. For each window it takes the places of its
rarest word, shifted to where the window would start, and keeps those at which
the next rarest words stand as well, until all words have been met or no place is
left. With a tolerance, words may stand that far from their place, which gives
proximity matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from sponsorscope.llm.shared import sent, stored, tidy
from sponsorscope.llm.words import ALPHANUMERIC, WordHasher, slices, utf8

WINDOW = 13
POSTINGS = {"terms": np.uint64, "ends": np.uint32, "places": np.uint32}


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Store the positional index of all words of ``docs`` and return it as a table.

    A row covers a stretch of documents (some megabytes of text): ``doc_ids`` and
    ``doc_ends`` give its documents and where their words end; ``terms`` its word
    hashes in ascending order; ``places`` the places of each, up to its entry in
    ``ends``. Words are runs of digits, ASCII letters and non-ASCII characters, with
    A-Z equal to a-z. A null text has no words.
    """

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(ALPHANUMERIC)
        for batch in batches:
            for part in slices(batch, "text"):
                words, counts = hasher(*utf8(part.column("text")))
                order = np.argsort(words, kind="stable")
                terms, starts = np.unique(words[order], return_index=True)
                lists = {"terms": terms, "ends": np.append(starts[1:], len(words))[: len(terms)], "places": order}
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.ListArray.from_arrays([0, part.num_rows], part.column("id")),
                        pa.array([np.cumsum(counts)], pa.list_(pa.int64())),
                        *(pa.array([lists[n].astype(kind).tobytes()], pa.binary()) for n, kind in POSTINGS.items()),
                    ],
                    ["doc_ids", "doc_ends", *POSTINGS],
                )

    schema = StructType([
        StructField("doc_ids", ArrayType(docs.schema[id_col].dataType)), StructField("doc_ends", ArrayType(LongType())),
        *(StructField(n, BinaryType()) for n in POSTINGS),
    ])
    return stored(docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(tidy(postings), schema), "word_index")


@dataclass
class Windows:
    """Word windows of benchmark items: hashes (zero beyond a shorter window's length), lengths and item numbers."""

    words: np.ndarray
    lengths: np.ndarray
    items: np.ndarray


def windows_of(texts: list[str | None], items: list[int], size: int = WINDOW) -> Windows:
    """All runs of ``size`` words of each text; a text with fewer words, but not none, is one window."""
    words, counts = WordHasher(ALPHANUMERIC)(*utf8(pa.array(texts, pa.string())))
    rows, lengths, owners, first = [np.zeros((0, size), np.uint64)], [], [], 0
    for item, n in zip(items, counts.tolist(), strict=True):
        own = words[first : first + n]
        first += n
        if n >= size:
            rows.append(np.lib.stride_tricks.sliding_window_view(own, size))
        elif n:
            rows.append(np.pad(own, (0, size - n))[None])
        runs = max(n - size + 1, min(n, 1))
        lengths += [min(n, size)] * runs
        owners += [item] * runs
    return Windows(np.concatenate(rows), np.array(lengths, np.int64), np.array(owners, np.int64))


def occurrences(lists: dict[str, np.ndarray], doc_ends: np.ndarray, windows: Windows, slop: int = 0) -> Iterator[tuple[int, np.ndarray]]:
    """Each window that occurs in an indexed stretch, with the places where it starts."""
    terms, ends = lists["terms"], lists["ends"].astype(np.int64)
    if not len(terms) or not len(windows.words):
        return
    at = np.minimum(np.searchsorted(terms, windows.words), len(terms) - 1)
    size = np.diff(ends, prepend=0)[at]
    needed = np.arange(windows.words.shape[1]) < windows.lengths[:, None]
    size = np.where(needed, np.where(terms[at] == windows.words, size, 0), np.iinfo(np.int64).max)
    for w in np.flatnonzero(size.min(axis=1) > 0).tolist():
        length = int(windows.lengths[w])
        starts = None
        for k in np.argsort(size[w], kind="stable")[:length].tolist():
            end = ends[at[w, k]]
            shifted = lists["places"][end - size[w, k] : end].astype(np.int64) - k
            if starts is None:
                starts = shifted
                document = np.searchsorted(doc_ends, starts + k, side="right")
                first, last = np.append(0, doc_ends)[document], doc_ends[document]
                kept = (starts >= first) & (starts + length <= last)
            else:
                low, high = np.maximum(starts - slop, first - k), np.minimum(starts + slop, last - 1 - k)
                near = np.searchsorted(shifted, low)
                kept = (near < len(shifted)) & (shifted[np.minimum(near, len(shifted) - 1)] <= high)
            starts, first, last = starts[kept], first[kept], last[kept]
            if not len(starts):
                break
        if len(starts):
            yield w, starts


def find_passages(index: DataFrame, items: DataFrame, item_col: str = "item_id", text_col: str = "text", id_col: str = "doc_id", slop: int = 2) -> DataFrame:
    """Per indexed document: ``n_words``, ``n_hit``, the ``items`` found and the items found ``near``.

    ``n_hit`` counts the words inside any exact occurrence of a benchmark window;
    ``items`` lists, as sorted strings, the items with such windows; ``near`` those
    with a window whose words all stand within ``slop`` words of their place. The
    benchmark is a held-out test set and is sent to every task; items without words
    match nothing, and a null item id reads as empty.
    """
    rows = items.select(items[item_col].cast("string").alias("item"), items[text_col].alias("text")).distinct().collect()
    names = [r["item"] or "" for r in rows]
    benchmark = sent(index.sparkSession, (names, windows_of([r["text"] for r in rows], list(range(len(rows))))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, windows = benchmark()
        for batch in batches:
            for k in range(batch.num_rows):
                lists = {n: np.frombuffer(batch.column(n)[k].as_buffer(), kind) for n, kind in POSTINGS.items()}
                doc_ends = np.asarray(batch.column("doc_ends")[k].values)
                edges = np.zeros(int(doc_ends[-1]) + 1, np.int64)
                found: dict[str, list[set[str]]] = {"items": [set() for _ in doc_ends], "near": [set() for _ in doc_ends]}
                for kind, reach in (("items", 0), ("near", slop)):
                    for w, starts in occurrences(lists, doc_ends, windows, reach):
                        if kind == "items":
                            np.add.at(edges, starts, 1)
                            np.add.at(edges, starts + windows.lengths[w], -1)
                        for d in np.unique(np.searchsorted(doc_ends, starts, side="right")).tolist():
                            found[kind][d].add(names[windows.items[w]])
                hits = np.append(0, np.cumsum(np.cumsum(edges)[:-1] > 0))
                starts = np.append(0, doc_ends[:-1])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_ids")[k].values, pa.array(doc_ends - starts), pa.array(hits[doc_ends] - hits[starts]),
                        *(pa.array([sorted(s) for s in found[kind]], pa.list_(pa.string())) for kind in ("items", "near")),
                    ],
                    [id_col, "n_words", "n_hit", "items", "near"],
                )

    schema = StructType([
        StructField(id_col, index.schema["doc_ids"].dataType.elementType), StructField("n_words", LongType()), StructField("n_hit", LongType()),
        StructField("items", ArrayType(StringType())), StructField("near", ArrayType(StringType())),
    ])
    return index.mapInArrow(tidy(search), schema)
