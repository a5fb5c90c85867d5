"""Jobs whose results depend on earlier runs: decisions carried from run to run, and versions of the staged filings."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sponsorscope.config import DEFAULT, Rules
from sponsorscope.operators import resolve
from sponsorscope.operators.staging import stage_filings, stage_rows
from sponsorscope.plans.pipeline import Pipeline
from sponsorscope.plans.views import all_views
from sponsorscope.plans.warehouse import read_or_empty, warehouse_for
from sponsorscope.sources.tables import Sources
from sponsorscope.sources.versions import VersionedTable

ALERT_CHANGE = 0.2
SNAPSHOT = "as_of date, table_name string, rows bigint"
FIRST_RUN_BEFORE = "2025-09-01 00:00:00"


@dataclass
class MatchRuns:
    """Employer resolution that remembers: each run reads the decisions that earlier runs have recorded."""

    spark: SparkSession
    aliases: DataFrame
    ledger: DataFrame
    path: str
    rules: Rules = Rules()

    def known(self) -> DataFrame:
        """The landed ledger, followed by what runs have recorded."""
        return self.ledger.unionByName(read_or_empty(self.spark, self.path, self.ledger.schema))

    def run(self, names: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Resolve ``names`` and record the new decisions. Returns the decisions per name, and the new ones alone.

        Both are read back from storage: they depend on the ledger as it was before the run.
        """
        ledger = self.known()
        place = f"{self.path}_runs/{uuid.uuid4().hex}"
        resolve.resolve_employers(names, self.aliases, ledger, self.rules).write.parquet(f"{place}/decisions")
        decisions = self.spark.read.parquet(f"{place}/decisions")
        resolve.employer_match_ledger(decisions, ledger).write.parquet(f"{place}/recorded")
        recorded = self.spark.read.parquet(f"{place}/recorded")
        last = ledger.agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0]
        entry = {
            "seq": F.lit(last) + 1 + F.monotonically_increasing_id(), "ledger": F.lit("employer_match"), "name": F.col("employer_norm"),
            "decision": F.col("canonical_group"), "tier": F.col("tier"), "score": F.col("score"), "recorded_at": F.current_timestamp(),
        }
        columns = [entry.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in self.ledger.schema]
        recorded.select(*columns).write.mode("append").parquet(self.path)
        return decisions, recorded


def carry_match_decisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two successive runs of employer resolution: how each name was decided in the first, and how in the second, which knows the first.

    The first run has the filings that had landed by ``FIRST_RUN_BEFORE``, the second has all.
    """
    src = Sources(spark, source_dir)
    path = f"{warehouse_for(spark, source_dir)}/match_runs/{uuid.uuid4().hex}"
    runs = MatchRuns(spark, resolve.alias_table(src.corporate_groups), src.review_ledger, path)
    early = Sources(spark, source_dir, landed_before=FIRST_RUN_BEFORE).lca_filings
    first, _ = runs.run(stage_filings(early).select("employer_name"))
    second, recorded = runs.run(stage_filings(src.lca_filings).select("employer_name"))
    per_key = lambda rows, tier, group: rows.filter(F.col("employer_norm") != "").groupBy("employer_norm").agg(
        F.min("tier").alias(tier), F.min("employer_group").alias(group)
    )
    return (
        per_key(second, "tier", "employer_group")
        .join(per_key(first, "first_tier", "first_group"), "employer_norm", "left")
        .join(recorded.select("employer_norm", F.lit(True).alias("recorded")), "employer_norm", "left")
        .select("employer_norm", "first_tier", "first_group", "tier", "employer_group", F.coalesce("recorded", F.lit(False)).alias("recorded"))
    )


def land_one_by_one(filings: DataFrame, table: VersionedTable) -> None:
    """A version of the staged filings for each workbook, in the order in which they landed.

    A workbook replaces the rows of those years for which it is the current one. The list of
    workbooks and their years is short and read on the driver.
    """
    files = filings.groupBy("source_file", "fiscal_year").agg(F.max("landed_at").alias("landed_at")).collect()
    landed = sorted({(max(f["landed_at"] for f in files if f["source_file"] == name), name) for name in {f["source_file"] for f in files}})
    current: dict[int, tuple] = {}
    for _, name in landed:
        own = {f["fiscal_year"]: (f["landed_at"], name) for f in files if f["source_file"] == name}
        newer = {year: release for year, release in own.items() if year not in current or release > current[year]}
        current |= newer
        rows = filings.filter((F.col("source_file") == name) & F.col("fiscal_year").isin(*newer))
        table.write(stage_rows(rows), list(newer))


def version_summary(table: VersionedTable) -> DataFrame:
    """Workbook, filings and wages per version and fiscal year. Rows that several versions share are read once."""
    parts = [(version, folder) for version in table.versions() for folder in table.parts(version).values()]
    sums = None
    for folder in sorted({folder for _, folder in parts}):
        rows = table.spark.read.parquet(f"{table.path}/{folder}").groupBy("fiscal_year").agg(
            F.min("source_file").alias("source_file"), F.count("*").alias("filings"), F.sum("wage_rate_annual").alias("wage_total")
        )
        rows = rows.withColumn("folder", F.lit(folder))
        sums = rows if sums is None else sums.unionByName(rows)
    listed = table.spark.createDataFrame(parts, "version int, folder string")
    return listed.join(sums, "folder").select("version", "fiscal_year", "source_file", "filings", "wage_total")


def filing_table_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of the staged filings as workbooks landed, and one more from which the earliest year is withdrawn."""
    path = f"{warehouse_for(spark, source_dir)}/filing_versions/{uuid.uuid4().hex}"
    table = VersionedTable(spark, path, "fiscal_year")
    filings = Sources(spark, source_dir).lca_filings
    land_one_by_one(filings, table)
    latest = table.read()
    earliest = latest.agg(F.min("fiscal_year")).first()[0]
    table.write(latest.limit(0), [earliest])
    return version_summary(table)


def take_snapshot(pipeline: Pipeline, path: str) -> None:
    """Build the scored mart, count it and its views, and append the counts to the snapshots at ``path``."""
    spark, as_of = pipeline.spark, pipeline.settings.windows.as_of
    mart = f"{path}_marts/{uuid.uuid4().hex}"
    pipeline.scored_mart.write.parquet(mart)
    scored = spark.read.parquet(mart)
    tables = {"mart_fact": scored} | {name: view for name, view in all_views(scored, pipeline.settings.profile).items() if name != "green_card_friendly_employers"}
    counts = [(as_of, name, table.count()) for name, table in tables.items()]
    spark.createDataFrame(counts, SNAPSHOT).coalesce(1).write.mode("append").parquet(path)


def row_count_alerts(snapshots: DataFrame, before: dt.date, now: dt.date) -> DataFrame:
    """Row counts of two refreshes per table; an alert where they moved by more than ``ALERT_CHANGE``, or from none to some."""
    rows = lambda day: F.coalesce(F.max(F.when(F.col("as_of") == F.lit(day), F.col("rows"))), F.lit(0))
    counts = snapshots.groupBy("table_name").agg(rows(before).alias("rows_before"), rows(now).alias("rows_now"))
    change = F.when(F.col("rows_before") > 0, F.col("rows_now") / F.col("rows_before") - 1)
    moved = F.when(F.col("rows_before") > 0, F.abs("change") > ALERT_CHANGE).otherwise(F.col("rows_now") > 0)
    return counts.withColumn("change", change).withColumn("alert", moved)


def snapshot_row_count_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the mart and its views now and at the previous refresh, which had only what had landed by then."""
    path = f"{warehouse_for(spark, source_dir)}/snapshots/{uuid.uuid4().hex}"
    now = DEFAULT.windows.as_of
    before = dt.date.fromisoformat(FIRST_RUN_BEFORE[:10])
    previous = Pipeline(spark, source_dir, replace(DEFAULT, windows=replace(DEFAULT.windows, as_of=before)))
    previous.src = Sources(spark, source_dir, landed_before=FIRST_RUN_BEFORE)
    take_snapshot(previous, path)
    take_snapshot(Pipeline(spark, source_dir), path)
    return row_count_alerts(spark.read.parquet(path), before, now)
