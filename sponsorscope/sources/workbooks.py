"""Filing workbooks as rows of text cells, bound to logical columns by their headers.

Headers change their names and order from year to year. Each file's binding is one row of
cell positions, so all files are read in one plan, whatever their layouts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sponsorscope.sources.manifest import FILING_HEADER_RULES, filing_header_audit

LOGICAL = tuple(logical for logical, _, _ in FILING_HEADER_RULES)


def latest_headers(manifest: DataFrame) -> DataFrame:
    """The manifest entry of each filing workbook's latest ingest run."""
    lca = manifest.filter(F.col("source") == F.lit("lca"))
    latest = lca.groupBy("file_name").agg(F.max("run_id").alias("run_id"))
    return lca.join(latest, ["file_name", "run_id"], "left_semi").dropDuplicates(["file_name"])


def header_positions(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """``source_file``, the ``missing_required`` columns and the cell position of each logical column (null if absent)."""
    entries = latest_headers(manifest)
    audit = filing_header_audit(spark, entries).select("file_name", "mapping", "missing_required")
    place = lambda name: F.array_position("headers", F.col("mapping")[name]).cast("int") - 1
    return entries.select("file_name", "headers").join(audit, "file_name").select(
        F.col("file_name").alias("source_file"), "missing_required", F.struct(*[place(name).alias(name) for name in LOGICAL]).alias("at")
    )


def bind_cells(rows: DataFrame, positions: DataFrame) -> DataFrame:
    """Logical columns of ``rows`` (``cells``, ``fiscal_year``, ``source_file``, ``landed_at``); files without a full binding are left out.

    ``positions`` has one row per workbook.
    """
    usable = positions.filter(F.size("missing_required") == 0)
    bound = rows.join(F.broadcast(usable), "source_file")
    return bound.select(*[F.get("cells", F.col("at")[name]).alias(name) for name in LOGICAL], "fiscal_year", "source_file", "landed_at")


def left_out(rows: DataFrame, positions: DataFrame) -> DataFrame:
    """Workbooks that cannot be bound: ``source_file`` and ``missing_required``, which is null where no headers are known."""
    files = rows.select("source_file").distinct().join(positions, "source_file", "left")
    return files.filter(F.col("missing_required").isNull() | (F.size("missing_required") > 0)).select("source_file", "missing_required")
