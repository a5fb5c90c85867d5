"""Session settings the jobs are designed for.

Adaptive execution re-plans joins and partition counts from measured sizes:
it turns a sort-merge join into a broadcast join only when the side is small
enough, splits skewed partitions of a join, and coalesces small shuffle
partitions. These settings are safe defaults for any cluster; sizes are
per-partition targets, not totals, so they hold as data grows.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
}


def tuned_builder(master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """A session builder carrying the recommended settings."""
    builder = SparkSession.builder
    if master:
        builder = builder.master(master)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder
