"""Where persisted tables live and how they are written.

The warehouse folder is taken from the session: ``sponsorscope.warehouse.dir``
if set, else ``spark.sql.warehouse.dir``; never from the checkpoint folder,
which clusters clear. Each source folder gets its own subfolder, so two
refreshes of different inputs never share tables.

Several jobs may replace a table at the same time. So each writes its rows to a copy of
its own, which stays, and jobs read the newest finished copy. The table's own folder, for
readers outside the library, gets the rows in one move when they are complete.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "sponsorscope.warehouse.dir"


def warehouse_root(spark: SparkSession) -> str:
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/sponsorscope"


def warehouse_for(spark: SparkSession, source_dir: str) -> str:
    """The warehouse subfolder of one source folder (stable across runs)."""
    tag = hashlib.sha256(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{warehouse_root(spark)}/{tag}"


def _beside(path: str, kind: str) -> str:
    """A hidden folder next to a table for its copies (``kind``)."""
    parent, name = path.rstrip("/").rsplit("/", 1)
    return f"{parent}/_{kind}/{name}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, whole: bool = False) -> DataFrame:
    """Replace a table and return its rows as read back; no later write touches these.

    With ``partition_by``, unless ``whole``, only the partitions present in ``df`` are replaced, in place.
    """
    spark, keys = df.sparkSession, partition_by or []
    if keys and not whole:
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)
        return spark.read.parquet(path)
    copy = f"{_beside(path, 'copies')}/{time.time_ns():020d}-{uuid.uuid4().hex}"
    df.write.partitionBy(*keys).parquet(copy)
    rows = spark.read.schema(df.schema).parquet(copy)
    publish(rows, path, keys)
    return rows


def publish(rows: DataFrame, path: str, partition_by: list[str] | None = None, form: str = "parquet", **options) -> None:
    """Put ``rows`` in place of the folder at ``path`` once they are complete; the old folder is moved aside.

    If two jobs do so at the same time, one of their tables is there in the end, whole.
    """
    spark = rows.sparkSession
    parent, name = path.rstrip("/").rsplit("/", 1)
    # Readers overlook the name, should the folder land inside one that another job has just put in place.
    pending = f"{parent}/_pending_{name}_{uuid.uuid4().hex}"
    rows.write.partitionBy(*(partition_by or [])).format(form).options(**options).save(pending)
    fs, place = _located(spark, path)
    aside = _located(spark, f"{_beside(path, 'replaced')}/{uuid.uuid4().hex}")[1]
    fs.mkdirs(aside.getParent())
    if fs.exists(place):
        try:
            fs.rename(place, aside)
        except Py4JJavaError:
            if fs.exists(place):
                raise
    fs.rename(_located(spark, pending)[1], place)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a table's newest finished copy, which stays while it is read."""
    fs, pattern = _located(spark, f"{_beside(path, 'copies')}/*/_SUCCESS")
    copies = [found.getPath().getParent().toString() for found in fs.globStatus(pattern) or []]
    return spark.read.parquet(max(copies, default=path))


def _located(spark: SparkSession, path: str) -> tuple:
    """The file system of a path, and the path as it takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def table_exists(spark: SparkSession, path: str) -> bool:
    fs, place = _located(spark, path)
    return fs.exists(place)


def table_complete(spark: SparkSession, path: str) -> bool:
    """Whether the last write of a table ran to its end."""
    return table_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    if table_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def append_new(spark: SparkSession, rows: DataFrame, path: str, key: list[str]) -> int:
    """Append the rows whose key is not in the table yet; a rerun appends nothing.

    The new rows are materialised before the append (checkpointed, or written
    to a pending table when the session names no checkpoint folder), so the
    job that writes never reads the folder it writes to.
    """
    existing = read_or_empty(spark, path, rows.schema)
    fresh = rows.join(existing.select(*key).distinct(), key, "left_anti")
    if spark.sparkContext.getCheckpointDir():
        fresh = fresh.checkpoint()
    else:
        pending = f"{path.rstrip('/')}_pending/{uuid.uuid4().hex}"
        fresh.write.mode("overwrite").parquet(pending)
        fresh = spark.read.parquet(pending)
    n = fresh.count()
    if n:
        fresh.write.mode("append").format("parquet").save(path)
    return n
