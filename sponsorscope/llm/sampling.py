"""Bounded samples of labelled texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_texts(labelled: DataFrame, texts: DataFrame, per_label: int) -> list[tuple[str, object]]:
    """At most ``per_label`` whole texts of each label.

    ``labelled`` has a ``label`` and the ``hash`` (``xxhash64``) of a text per row,
    ``texts`` the column ``text``. The texts of a label are dealt into that many slots by
    their hash, and each slot gives the text with the smallest hash. So copies count
    once, the result is the same in every run, and only the sample's texts are moved.
    """
    known = labelled.where(F.col("label").isNotNull() & F.col("hash").isNotNull())
    slots = known.groupBy("label", F.pmod("hash", F.lit(per_label))).agg(F.min("hash").alias("hash")).collect()
    hashed = texts.select("text", F.xxhash64("text").alias("hash")).where(F.col("hash").isin([r["hash"] for r in slots]))
    found = dict(hashed.groupBy("hash").agg(F.min("text").alias("text")).collect())
    return [(found[r["hash"]], r["label"]) for r in sorted(slots, key=lambda r: (r["hash"], str(r["label"]))) if r["hash"] in found]
