"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorscope.llm.shared import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id it can reach) of every node in ``links`` (``a``, ``b``).

    Alternating star contraction: each node's larger neighbours, then its smaller
    ones, are tied to the smallest node it knows, until the links form stars around
    the smallest nodes. The number of passes grows with the logarithm of the
    longest chain. Each pass is stored, and so are the smallest neighbours before links
    are joined with them, so that Spark can split the links of a node with very many.
    """
    edges = stored(_pairs(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))), "links")
    before = None
    while (state := _state(edges)) != before:
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = stored(both.groupBy("u").agg(F.least(F.first("u"), F.min("v")).alias("m")), "smallest")
        larger = both.join(smallest, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = stored(_pairs(larger), "larger")
        smallest = stored(larger.groupBy("u").agg(F.min("v").alias("m")), "smallest")
        smaller = larger.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(_pairs(smaller.unionByName(smallest.select("u", F.col("m").alias("v")))), "links")
    centres = edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(centres)


def _pairs(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("u") != F.col("v")).distinct()


def _state(edges: DataFrame) -> tuple:
    """Count and checksum of a set of links, to see whether a pass changed it."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
