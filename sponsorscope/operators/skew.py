"""Joins that stay balanced when one key holds a large share of the rows.

A lookup join of a large fact table against a dimension with unique keys is
salted for its hot keys only. A key with at least ``sponsorscope.hotKeyRows``
rows (default one million, about a shuffle partition's worth) gets
``ceil(rows / hotKeyRows)`` salts. Each fact row of such a key takes one salt
from a hash of the row, and the key's dimension row is repeated once per salt,
so a hot key spreads over as many tasks as its size needs. Other keys keep salt 0.

The hot keys are a table of their own with at most ``rows / hotKeyRows`` entries
and an exact size, by which Spark decides how to join it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_ROWS_CONF = "sponsorscope.hotKeyRows"
DEFAULT_HOT_ROWS = 1_000_000


def hot_keys(big: DataFrame, keys: list[str], hot_rows: int | None = None) -> DataFrame:
    """``keys`` and ``salts`` of every key with at least ``hot_rows`` rows, from one map-side-combined count."""
    spark = big.sparkSession
    threshold = max(int(hot_rows or spark.conf.get(HOT_ROWS_CONF, str(DEFAULT_HOT_ROWS))), 1)
    counts = big.groupBy(*keys).agg(F.count("*").alias("n")).where(F.col("n") >= threshold)
    return spark.createDataFrame(counts.select(*keys, F.ceil(F.col("n") / threshold).alias("salts")).toArrow())


def _same(left: list[str], right: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(a).eqNullSafe(F.col(b)) for a, b in zip(left, right, strict=True)])


def split_hot_join(big: DataFrame, dim: DataFrame, big_keys: list[str], dim_keys: list[str], hot: DataFrame | None = None) -> DataFrame:
    """``big`` left-joined to ``dim`` (unique, null-safe keys), with hot keys salted.

    ``hot`` is the result of ``hot_keys``, counted here by default. The result has
    every ``big`` column followed by the non-key ``dim`` columns.
    """
    hot = hot_keys(big, big_keys) if hot is None else hot
    columns = [*big.columns, *(c for c in dim.columns if c not in dim_keys)]
    if hot.isEmpty():
        return big.join(dim, _same(big_keys, dim_keys), "left").select(*columns)
    hot_names = [f"_hot_{i}" for i in range(len(big_keys))]
    hot = hot.toDF(*hot_names, "_salts")
    salts = F.coalesce("_salts", F.lit(1).cast("long"))
    salted = big.join(hot, _same(big_keys, hot_names), "left").withColumn("_salt", F.pmod(F.xxhash64(*big.columns), salts))
    repeated = dim.join(hot, _same(dim_keys, hot_names), "left").select(
        *dim.columns, F.explode(F.sequence(F.lit(0).cast("long"), salts - 1)).alias("_dim_salt")
    )
    return salted.join(repeated, _same(["_salt", *big_keys], ["_dim_salt", *dim_keys]), "left").select(*columns)
