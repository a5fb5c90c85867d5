"""Main text of web pages, by a linear-chain conditional random field.

A page is a row of leaf blocks, each either main text or not. The field weighs
what surrounds a block (ancestor tags, class and id words), what its text looks
like, and how labels follow each other; Viterbi decoding finds the most likely
labels of the whole page. The weights are trained on labelled pages.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from sponsorscope.llm.html_blocks import Block, leaf_blocks
from sponsorscope.llm.words import slices

MARK = "¶"


@dataclass
class BlockModel:
    """Weights in favour of "main text": per feature, and per pair of labels that follow each other."""

    features: dict[str, float]
    moves: list[list[float]]


def features(block: Block) -> list[str]:
    """Names of the features that a block has."""
    text = block.text
    words = text.count(" ") + 1
    share = 4 * block.linked // max(len(text), 1)
    return [
        "any", *block.around, f"in {block.parent}", f"words {min(int(math.log2(words)), 5)}", f"links {min(share, 4)}",
        "sentence" if text[-1] in ".!?" else "fragment", "sign" if text[0] in "©®™" else "letter",
    ]


def learn(labelled: Iterable[str], rounds: int = 300, decay: float = 0.02) -> BlockModel:
    """Fit by gradient ascent on the likelihood of pages in which main-text blocks start with ``¶``."""
    pages = []
    names: dict[str, int] = {}
    for page in labelled:
        blocks = leaf_blocks(page)
        labels = np.array([b.text.startswith(MARK) for b in blocks], int)
        for b in blocks:
            b.text = b.text.removeprefix(MARK).strip() or MARK
        rows = [[names.setdefault(f, len(names)) for f in features(b)] for b in blocks]
        pages.append((rows, labels))
    grids = [np.zeros((len(rows), len(names))) for rows, _ in pages]
    for grid, (rows, _) in zip(grids, pages, strict=True):
        for k, row in enumerate(rows):
            grid[k, row] = 1
    weights, moves = np.zeros(len(names)), np.zeros((2, 2))
    slopes = [np.full(len(names), 1e-6), np.full((2, 2), 1e-6)]
    for _ in range(rounds):
        d_weights, d_moves = -decay * weights, -decay * moves
        for grid, (_, labels) in zip(grids, pages, strict=True):
            single, pairs = marginals(grid @ weights, moves)
            d_weights = d_weights + grid.T @ (labels - single)
            seen = np.zeros((2, 2))
            np.add.at(seen, (labels[:-1], labels[1:]), 1)
            d_moves = d_moves + seen - pairs
        for value, slope, total in ((weights, d_weights, slopes[0]), (moves, d_moves, slopes[1])):
            total += slope**2
            value += 0.3 * slope / np.sqrt(total)
    return BlockModel({n: float(weights[k]) for n, k in names.items()}, moves.tolist())


def marginals(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: each block's chance to be main text, and the expected number of each pair of labels."""
    emit = np.stack([np.zeros(len(scores)), scores], axis=1)
    forward, backward = emit.copy(), np.zeros_like(emit)
    for k in range(1, len(scores)):
        forward[k] += np.logaddexp.reduce(forward[k - 1][:, None] + moves, axis=0)
    for k in range(len(scores) - 2, -1, -1):
        backward[k] = np.logaddexp.reduce(moves + emit[k + 1] + backward[k + 1], axis=1)
    total = np.logaddexp.reduce(forward[-1])
    pairs = np.exp(forward[:-1, :, None] + moves + (emit[1:] + backward[1:])[:, None, :] - total).sum(axis=0)
    return np.exp(forward[:, 1] + backward[:, 1] - total), pairs


def best_labels(scores: list[float], moves: list[list[float]]) -> list[int]:
    """Viterbi: the most likely labels of a row of blocks."""
    (stay_out, enter), (leave, stay_in) = moves
    out, inside, back = 0.0, 0.0, []
    for k, score in enumerate(scores):
        if k:
            from_out = (out + stay_out >= inside + leave, out + enter > inside + stay_in)
            back.append(from_out)
            out, inside = max(out + stay_out, inside + leave), max(out + enter, inside + stay_in)
        inside += score
    label = int(inside > out)
    labels = [label]
    for from_out in reversed(back):
        label = 0 if from_out[label] else 1
        labels.append(label)
    return labels[::-1]


def main_text(page: str, model: BlockModel) -> str:
    """The blocks of a page that are main text, joined by one space."""
    blocks = leaf_blocks(page)
    if not blocks:
        return ""
    known = model.features
    scores = [sum(known.get(f, 0.0) for f in features(b)) for b in blocks]
    return " ".join(b.text for b, label in zip(blocks, best_labels(scores, model.moves), strict=True) if label)


def extract_text(pages: DataFrame, model: BlockModel, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text`` and ``n_chars`` (code points) in place of ``html_col``; a null page gives an empty text.

    Columns named ``text`` or ``n_chars`` are replaced.
    """
    kept = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, html_col):
                texts = [main_text(p or "", model) for p in part.column(html_col).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())],
                    [*kept, "text", "n_chars"],
                )

    schema = StructType([*pages.select(*kept).schema.fields, StructField("text", StringType()), StructField("n_chars", LongType())])
    return pages.select(*kept, html_col).mapInArrow(extract, schema)
