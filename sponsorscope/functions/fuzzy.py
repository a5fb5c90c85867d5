"""Token-sort similarity and best-candidate search.

The score of two texts is ``200 * L / (len a' + len b')``, where a' and b' are
the texts with their white-space tokens sorted and re-joined by single spaces,
and L is the length of their longest common character subsequence. It is an
indel similarity, not an edit distance.

The subsequence length is computed with the bit-parallel method of Allison and
Dix (1986): one machine-word style update per character of the second text,
with Python's unbounded integers as the bit vector.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType
from sponsorscope.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)


def token_sort_key(text: Column) -> Column:
    """White-space tokens sorted in code-point order and joined by single spaces."""
    stripped = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    tokens = F.split(stripped, r"(?U)\s+")
    tokens = F.filter(tokens, lambda t: F.length(t) > 0)
    return F.array_join(F.array_sort(tokens), " ")


def sort_tokens(text: str) -> str:
    return " ".join(sorted(text.split()))


def char_masks(text: str) -> dict[str, int]:
    """For each character, the positions at which it stands, as bits."""
    masks: dict[str, int] = {}
    for i, ch in enumerate(text):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    return masks


def lcs_length(a: str, b: str, masks: dict[str, int] | None = None) -> int:
    """Length of the longest common subsequence of two strings; ``masks`` are those of ``a``, if at hand."""
    masks = char_masks(a) if masks is None else masks
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - v.bit_count()


def sorted_ratio(a_sorted: str, b_sorted: str) -> float:
    total = len(a_sorted) + len(b_sorted)
    if total == 0:
        return 0.0
    return 200.0 * lcs_length(a_sorted, b_sorted) / total


def token_sort_ratio(a: str, b: str) -> float:
    """Similarity of two texts, 0 to 100, after sorting their tokens."""
    return sorted_ratio(sort_tokens(a), sort_tokens(b))


class CandidateSet:
    """Candidates of a best-match search, held in every task.

    ``rows`` are ``(key, value, position)``; a lower position wins ties. No
    subsequence is longer than the number of characters that two texts share, so
    candidates are tried in the order of that bound until it falls below the best score.
    """

    def __init__(self, rows: Sequence[tuple[str, str, int]]):
        ordered = sorted(rows, key=lambda r: r[2])
        self.keys = [r[0] for r in ordered]
        self.values = [r[1] for r in ordered]
        self.positions = [int(r[2]) for r in ordered]
        self.sorted_keys = [sort_tokens(k) for k in self.keys]
        self.lengths = np.array([len(k) for k in self.sorted_keys], np.int64)
        self.columns = {ch: i for i, ch in enumerate(sorted(set("".join(self.sorted_keys))))}
        self.counts = np.zeros((len(self.columns), len(ordered)), np.int32)
        for i, key in enumerate(self.sorted_keys):
            for ch in key:
                self.counts[self.columns[ch], i] += 1

    def best(self, text: str) -> tuple[int, float]:
        """Index and score of the best candidate for ``text`` (index -1 if none)."""
        a = sort_tokens(text)
        own = Counter(ch for ch in a if ch in self.columns)
        at = [self.columns[ch] for ch in own]
        shared = np.minimum(self.counts[at], np.array(list(own.values()), np.int32)[:, None]).sum(axis=0)
        bounds = 200.0 * shared / np.maximum(self.lengths + len(a), 1)
        masks = char_masks(a)
        best_i, best_s = -1, -1.0
        for i in np.argsort(-bounds, kind="stable").tolist():
            if bounds[i] < best_s:
                break
            score = 200.0 * lcs_length(a, self.sorted_keys[i], masks) / max(len(a) + len(self.sorted_keys[i]), 1)
            if score > best_s or (score == best_s and i < best_i):
                best_i, best_s = i, score
        return best_i, best_s


BEST_MATCH_SCHEMA = StructType(
    [
        StructField("text", StringType()),
        StructField("match_key", StringType()),
        StructField("match_value", StringType()),
        StructField("match_position", LongType()),
        StructField("score", DoubleType()),
    ]
)


def best_matches(texts: DataFrame, text_col: str, candidates: Sequence[tuple[str, str, int]]) -> DataFrame:
    """Best candidate per distinct text, scored by token-sort similarity.

    ``texts`` is partitioned by Spark; each task scores its texts against the
    candidate set, which travels with the task. Callers bound the candidate
    set's size before calling (see ``resolve.MAX_ALIAS_KEYS``).
    """
    rows = [(str(k), None if v is None else str(v), int(p)) for k, v, p in candidates]

    def score_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cands = CandidateSet(rows)
        for pdf in batches:
            out_key, out_val, out_pos, out_score = [], [], [], []
            for text in pdf["text"]:
                i, s = cands.best(text if text is not None else "")
                if i < 0:
                    out_key.append(None)
                    out_val.append(None)
                    out_pos.append(None)
                    out_score.append(None)
                else:
                    out_key.append(cands.keys[i])
                    out_val.append(cands.values[i])
                    out_pos.append(cands.positions[i])
                    out_score.append(s)
            yield pd.DataFrame(
                {
                    "text": pdf["text"],
                    "match_key": out_key,
                    "match_value": out_val,
                    "match_position": pd.array(out_pos, dtype="Int64"),
                    "score": pd.array(out_score, dtype="Float64"),
                }
            )

    # Scoring is CPU-bound while its input is small in bytes, so adaptive
    # execution would pack it into a few tasks; spread it over every core.
    # Equal texts meet in one task, so each is scored once without another shuffle.
    spark = texts.sparkSession
    parts = max(spark.sparkContext.defaultParallelism * 4, 8)
    spread = texts.select(F.col(text_col).alias("text")).repartition(parts, "text").distinct()
    return spread.mapInPandas(score_batches, BEST_MATCH_SCHEMA)
