"""Staging of filing workbooks from their cells: headers bound, current releases chosen, typed columns written by year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sponsorscope.operators.staging import FILING_COLUMNS, stage_filings
from sponsorscope.plans.warehouse import warehouse_for, write_table
from sponsorscope.sources.workbooks import LOGICAL, bind_cells, header_positions, left_out

TYPED = ("wage_rate_annual", "pw_wage_annual", "pw_wage_level_digit", "decision_date_parsed")


def stage_workbooks(spark: SparkSession, rows: DataFrame, manifest: DataFrame, source_dir: str) -> DataFrame:
    """Stage ``rows`` (``cells``, ``fiscal_year``, ``source_file``, ``landed_at``) and return them as written.

    Workbooks that lack a required column, or whose headers are unknown, are listed in the table
    ``state/left_out_workbooks`` with what they lack. They are left out before each year's current
    workbook is chosen, so an older complete one stays in use.
    """
    root = warehouse_for(spark, source_dir)
    positions = header_positions(spark, manifest)
    write_table(left_out(rows, positions), f"{root}/state/left_out_workbooks")
    staged = stage_filings(bind_cells(rows, positions)).select(*[c for c in FILING_COLUMNS if c in LOGICAL], "fiscal_year", "source_file", *TYPED)
    return write_table(staged, f"{root}/staging/workbook_filings", ["fiscal_year"], whole=True).select(*staged.columns)
