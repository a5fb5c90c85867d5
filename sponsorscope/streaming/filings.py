"""Continuous staging of filing workbooks as they land.

Landed workbooks arrive as Parquet files in a landing folder, each in one part
file or many, over one micro-batch or several. Each batch appends the certified,
typed rows of its files to the staged table, in a partition per fiscal year,
workbook and batch, and notes in a release log which workbooks it saw.

A reader gets, for each fiscal year, all rows of the newest workbook in the log.
So a later release withdraws the earlier one, even if it holds no certified row,
and an older one arriving late changes nothing. A replayed batch rewrites its
own partitions with the same rows, and the stream's checkpoint records which
files were consumed, so a restart neither loses nor repeats a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from sponsorscope.operators.staging import stage_rows

RELEASE_LOG = StructType(
    [
        StructField("fiscal_year", IntegerType()),
        StructField("source_file", StringType()),
        StructField("landed_at", TimestampNTZType()),
        StructField("batch_id", LongType()),
    ]
)

STREAMED_COLUMNS = (
    "case_number", "case_status", "employer_name", "soc_code", "fiscal_year", "source_file", "landed_at",
    "wage_rate_annual", "pw_wage_annual", "pw_wage_level_digit", "decision_date_parsed",
)


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def current_releases(spark: SparkSession, log_path: str) -> DataFrame:
    """The staged release of each fiscal year: the newest entry of the release log."""
    if not _path_exists(spark, log_path):
        return spark.createDataFrame([], RELEASE_LOG).select("fiscal_year", "source_file", "landed_at")
    log = spark.read.schema(RELEASE_LOG).parquet(log_path)
    best = log.groupBy("fiscal_year").agg(F.max(F.struct("landed_at", "source_file")).alias("b"))
    return best.select("fiscal_year", "b.source_file", "b.landed_at")


def stage_batch(batch: DataFrame, batch_id: int, staged_path: str, log_path: str) -> None:
    """Stage one micro-batch of landed rows (see the module docstring)."""
    (
        stage_rows(batch)
        .withColumns({"release": F.col("source_file"), "batch": F.lit(batch_id)})
        .write.mode("overwrite")
        .partitionBy("fiscal_year", "release", "batch")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(staged_path)
    )
    workbooks = batch.groupBy(F.col("fiscal_year").cast("int").alias("fiscal_year"), "source_file").agg(
        F.max("landed_at").alias("landed_at"), F.lit(batch_id).cast("long").alias("batch_id")
    )
    workbooks.write.mode("append").parquet(log_path)


def start_filing_stream(
    spark: SparkSession,
    landing_dir: str,
    staged_path: str,
    checkpoint_path: str,
    schema: StructType,
    available_now: bool = True,
) -> StreamingQuery:
    """Start staging workbooks from ``landing_dir``."""
    stream = spark.readStream.schema(schema).parquet(landing_dir)
    log_path = release_log(staged_path)
    writer = (
        stream.writeStream.foreachBatch(lambda df, bid: stage_batch(df, bid, staged_path, log_path))
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def release_log(staged_path: str) -> str:
    return staged_path.rstrip("/") + "_releases"


def read_staged_stream(spark: SparkSession, staged_path: str) -> DataFrame:
    """The rows of each year's newest workbook, in the streamed column layout."""
    current = current_releases(spark, release_log(staged_path)).select("fiscal_year", "source_file")
    return spark.read.parquet(staged_path).join(current, ["fiscal_year", "source_file"], "left_semi").select(*STREAMED_COLUMNS)
