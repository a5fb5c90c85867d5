"""Intermediate tables on storage that every executor can read, and state kept by worker processes."""

from __future__ import annotations

import ctypes
import pickle
import sys
import types
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Bits that tell which rows can find a key.
KEY_BITS = 1 << 23


def shared_root(spark: SparkSession) -> str:
    """The cluster's ``spark.checkpoint.dir``; where it is unset, the context's checkpoint folder or the warehouse."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir")
    )
    return folder.rstrip("/") + "/corpus_work"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new Parquet table on shared storage and return it as read back.

    It cuts the lineage: a lost executor costs a re-read, not a recomputation.
    Tables get a folder of their own per call and stay until the cluster clears
    its checkpoint folder.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_keys(df: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """The rows of ``df`` whose ``name`` is in ``keys``, a stored table with one row per value of ``name``.

    The hashes of all keys are marked in a set of bits of fixed size, which every task gets. Only
    rows whose own bit is set are shuffled to meet the keys; long rows that match nothing stay
    where they are. The more keys there are, the more rows pass, but the result is the same.
    """
    place = F.pmod(F.xxhash64(name), F.lit(KEY_BITS))
    word, bit = F.shiftright(place, 6), (place % 64).cast("int")
    marks = keys.groupBy(word.alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_marks"))
    likely = df.withColumn("_word", word).join(F.broadcast(marks), "_word").where(F.getbit("_marks", bit) == 1)
    # A semi join would be moved in front of the marks.
    return likely.select(*df.columns).join(keys.select(name), name).select(*df.columns)


def worker_state(name: str, make: Callable[[], object]) -> object:
    """One object per Python worker process, made on first use and kept for its later tasks."""
    holder = sys.modules.setdefault("corpus_worker_state", types.ModuleType("corpus_worker_state"))
    if not hasattr(holder, name):
        setattr(holder, name, make())
    return getattr(holder, name)


def sent(spark: SparkSession, value: object) -> Callable[[], object]:
    """Broadcast ``value`` and return what gets it on an executor, also where this package is not installed."""
    data = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(data.value)


def release_memory() -> None:
    """Return what this process has freed to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def tidy(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``work`` for ``mapInArrow``, after which the worker process returns its free memory to the system.

    Worker processes live on for the tasks of later stages, and would keep it from them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from work(batches)
        finally:
            release_memory()

    return run
