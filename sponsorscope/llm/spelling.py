"""Spelling variants: words of a corpus that differ by one letter, grouped under their common spelling.

One inserted, deleted or replaced character leaves one of a word's two halves whole.
So one word of a pair offers its two halves as chunks, and the other all its grams at
the places where such a chunk can stand: where it was, or shifted by one. The words
meet on equal chunks and are then compared in full. The edit also leaves half of the
other half whole, which is part of the key, so that a half that thousands of words
share does not bring them all together.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sponsorscope.llm.shared import stored, tidy
from sponsorscope.llm.words import slices

MIN_CHARS = 6
MIN_COUNT = 5
# How many times as frequent as a word its common spelling is.
DOMINANCE = 5
# Distinct words that a task keeps before it hands on their counts.
MAX_HELD = 1_000_000
# Latin letters up to U+00FF in Latin-1, A-Z lower-cased; all else is a blank.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))


def letter_runs(text: str) -> list[bytes]:
    """The maximal runs of A-Z, a-z and U+00C0 to U+00FF in ``text`` as UTF-8, with A-Z lower-cased."""
    return text.encode("latin-1", "replace").translate(LETTERS).decode("latin-1").encode("utf-8").split()


def word_counts(docs: DataFrame, text_col: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words of at least ``min_chars`` characters."""

    def emit(held: Counter) -> pa.RecordBatch:
        words = pa.array(list(held), pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(list(held.values()), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            for part in slices(batch, "text"):
                held.update(letter_runs("\n".join([t or "" for t in part.column("text").to_pylist()])))
                if len(held) > MAX_HELD:
                    yield emit(held)
                    held.clear()
        yield emit(held)

    partial = docs.select(docs[text_col].alias("text")).mapInArrow(tidy(count), "word string, n long")
    return partial.where(F.char_length("word") >= min_chars).groupBy("word").agg(F.sum("n").alias("n"))


def keys(word: Column, shift: int) -> Column:
    """What is left of a word, which is ``shift`` longer than its partner, if an edit spoils one quarter of the partner.

    Each key holds one half of the partner and the sound quarter of the other half.
    """
    size = F.char_length(word) - shift
    half = F.floor(size / 2)
    cuts = [F.lit(0), F.floor(half / 2), half, half + F.floor((size - half) / 2), size]
    intact = lambda a, b: F.concat(word.substr(F.lit(1), a.cast("int")), word.substr((b + shift + 1).cast("int"), size.cast("int")))
    spoilt = [F.struct(size.alias("size"), F.lit(k).alias("quarter"), intact(cuts[k], cuts[k + 1]).alias("rest")) for k in range(4)]
    return F.explode(F.array(*spoilt))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (``word``, ``n``) that differ by exactly one character, in both directions: ``word``, ``n``, ``near``, ``near_n``."""
    chunks = words.select("word", "n", keys(F.col("word"), 0).alias("key"))
    longer = words.select("word", "n", keys(F.col("word"), 1).alias("key"))
    grams = chunks.withColumn("shift", F.lit(0)).unionByName(longer.withColumn("shift", F.lit(1)))
    grams = grams.select("key", "shift", F.col("word").alias("near"), F.col("n").alias("near_n"))
    met = chunks.join(grams, "key").where((F.col("shift") == 1) | (F.col("word") < F.col("near")))
    pairs = met.where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n").distinct()
    turned = pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.unionByName(turned)


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that ``forms`` (``word``, ``form``) lead to.

    Each pass doubles the steps taken. A form is several times as frequent as its word,
    so a chain is no longer than the logarithm of the largest count.
    """
    steps = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stored(steps.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")
        steps = steps.drop("moved")


def spelling_variants(docs: DataFrame, text_col: str = "text", min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """Per frequent word of all texts: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    Words are runs of Latin letters up to U+00FF with A-Z lower-cased, of ``min_chars``
    characters and ``min_count`` occurrences (``n``) at least. ``n_near`` counts the other
    words that differ by exactly one character. ``form`` is the most frequent of them
    (ties: the first in code-point order) if it is ``DOMINANCE`` times as frequent as
    the word, else null; ``form_n`` is its count. ``root`` is where the forms lead
    to: the word itself without a form. Null texts have no words, repeated rows count
    each time, and only the text column is read. Keep ``min_chars`` at four or more.
    """
    words = stored(word_counts(docs, text_col, min_chars).where(F.col("n") >= min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form"))).alias("best")
    near = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best)
    dominant = -F.col("best.rank") >= DOMINANCE * F.col("n")
    near = stored(
        near.select("word", "n_near", F.when(dominant, F.col("best.form")).alias("form"), F.when(dominant, -F.col("best.rank")).alias("form_n")), "near_words"
    )
    ends = roots(near.where(F.col("form").isNotNull()))
    return words.join(near, "word", "left").join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"
    )
