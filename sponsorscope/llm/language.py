"""Language of whole texts, by string kernels.

Two texts are as alike as the character sequences they share: the blended
spectrum kernel counts the sequences of one to three characters that are present
in both, scaled by the number present in each. A Nyström map on landmark texts
turns the kernel into features, and kernel ridge regression, one language
against the rest, gives the scores. A batch of texts is scored by two matrix
products.

Sequences are hashed into ``SLOTS`` slots, so every text has a presence vector
of fixed size, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from sponsorscope.llm.sampling import sample_texts
from sponsorscope.llm.shared import sent, tidy
from sponsorscope.llm.words import slices

UNKNOWN = "und"
SLOTS = 1 << 14
GRAMS = 3
BATCH = 128
PIECE = 1 << 20


@dataclass
class LanguageModel:
    """Landmark presence vectors, and the weights from kernel values to language scores."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray


def presence(text: str) -> np.ndarray:
    """Which slots the character sequences of a lower-cased text hit; digits and white space count as one blank."""
    hit = np.zeros(SLOTS, bool)
    for start in range(0, len(text), PIECE):
        codes = np.frombuffer(text[start : start + PIECE + GRAMS - 1].lower().encode("utf-32-le", "replace"), np.uint32)
        codes = np.where(codes < 0x41, np.uint32(0x20), codes)
        for n in range(1, GRAMS + 1):
            if len(codes) >= n:
                gram = np.full(len(codes) - n + 1, n, np.uint32)
                for k in range(n):
                    gram = (gram ^ codes[k : len(codes) - n + 1 + k]) * np.uint32(0x01000193)
                hit[(gram ^ (gram >> np.uint32(15))) & np.uint32(SLOTS - 1)] = True
    return hit


def scaled(hits: list[np.ndarray]) -> np.ndarray:
    """Presence vectors of length one, so that their product is the normalised kernel."""
    rows = np.asarray(hits, np.float32).reshape(-1, SLOTS)
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


def fit(texts: list[str], languages: list[str], landmarks: int = 128, ridge: float = 1e-3) -> LanguageModel:
    """Ridge regression on the Nyström features of labelled texts; the first texts of each language are landmarks."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([UNKNOWN], np.zeros((1, SLOTS), np.float32), np.zeros((1, 1), np.float32))
    vectors = scaled([presence(t) for t in texts])
    order = pd.Series(languages).groupby(languages).cumcount()
    chosen = np.argsort(order.to_numpy(), kind="stable")[:landmarks]
    marks = vectors[chosen]
    values, basis = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    kept = values > values.max() * 1e-6
    whiten = basis[:, kept] / np.sqrt(values[kept])
    features = (vectors @ marks.T).astype(np.float64) @ whiten
    targets = np.where(np.array(languages)[:, None] == np.array(names), 1.0, -1.0)
    # Each language weighs the same, however many texts it has.
    weight = 1 / pd.Series(languages).map(pd.Series(languages).value_counts()).to_numpy()
    gram = features.T @ (features * weight[:, None])
    solved = np.linalg.solve(gram + ridge * np.eye(len(gram)), features.T @ (targets * weight[:, None]))
    return LanguageModel(names, marks, (whiten @ solved).astype(np.float32))


def train(labelled: DataFrame, per_language: int = 300, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit on a sample of ``labelled``: at most ``per_language`` whole texts of each language.

    Rows without a language, a text or a letter are left out, and copies count
    once. Without any usable row the model knows no language and answers ``und``.
    """
    usable = labelled.where(F.col(text_col).rlike(r"\p{L}")).select(F.col(text_col).alias("text"), F.col(lang_col).alias("label"))
    rows = sample_texts(usable.select("label", F.xxhash64("text").alias("hash")), usable, per_language)
    return fit([text for text, _ in rows], [language for _, language in rows])


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` for every whole text.

    The score is the softmax share of the best language. A null text, or one
    without any letter, is ``und`` with score 0. Columns of these names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    known = sent(docs.sparkSession, model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = known()
        names, marks, weights = model.languages, model.landmarks.T.copy(), model.weights
        for batch in batches:
            for part in slices(batch, text_col):
                texts = part.column(text_col).to_pylist()
                lettered = [t is not None and (t[:64].isalpha() or any(map(str.isalpha, t))) for t in texts]
                shares = np.zeros((len(texts), len(names)))
                for start in range(0, len(texts), BATCH):
                    kernel = scaled([presence(t or "") for t in texts[start : start + BATCH]]) @ marks
                    raised = np.exp(4 * np.clip(kernel @ weights, -2, 2))
                    shares[start : start + BATCH] = raised / raised.sum(axis=1, keepdims=True)
                best = shares.argmax(axis=1)
                found = [names[b] if ok else UNKNOWN for b, ok in zip(best, lettered, strict=True)]
                score = [float(s[b]) if n != UNKNOWN else 0.0 for s, b, n in zip(shares, best, found, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.string()), pa.array(score, pa.float64())], [*part.schema.names, "lang_pred", "score"])

    schema = StructType([*docs.select(*kept).schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return docs.select(*kept).mapInArrow(tidy(predict), schema)
