"""The quarterly refresh and its incremental variant, with persisted tables.

Layout under the warehouse folder of a source folder::

    staging/<source>         staged sources (filings and petitions in versions, by fiscal_year)
    enriched/filings         enriched filings (a new table, never the staged one)
    enriched/{employers,places}  the decisions on names and places that they build on
    ledgers/<name>           append-only match, review and place queues
    marts/mart_fact          the fact table, replaced whole
    marts/mart_scored        the scored mart, replaced whole
    views/<name>/{parquet,csv}
    state/stages             completed stages of each run, for resuming
    state/failures           sources that failed to stage, with the error

The scored mart is written once and every view and report reads it back, so
the enrichment and scoring plan runs once per refresh. A source that fails to
stage is listed in ``state/failures``; its table of the last refresh is used, or
an empty one if there is none, and the other stages go on.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from sponsorscope.config import DEFAULT, Settings
from sponsorscope.operators import geo, resolve, staging as ST
from sponsorscope.operators import mart as M
from sponsorscope.operators import scoring as S
from sponsorscope.operators.enrich import Enrichment, build_enrichment, enrich_filings
from sponsorscope.functions.lookups import watchlist_entries
from sponsorscope.operators import quality
from sponsorscope.plans import reports, shortlists, views
from sponsorscope.plans.pipeline import Pipeline
from sponsorscope.plans.warehouse import append_new, publish, read_or_empty, read_table, table_complete, table_exists, warehouse_for, write_table
from sponsorscope.sources import api, layoffs, manifest as MF
from sponsorscope.sources.versions import VersionedTable

log = logging.getLogger(__name__)


def generation_stamp(settings: Settings) -> str:
    """ISO-8601 UTC stamp of a run, fixed by its as-of date so reruns are identical."""
    moment = dt.datetime.combine(settings.windows.as_of, dt.time(0, 0), tzinfo=dt.timezone.utc)
    return moment.isoformat().replace("+00:00", "Z")


def publish_views(
    spark: SparkSession, scored: DataFrame, out_dir: str, generated_at: str, settings: Settings = DEFAULT
) -> DataFrame:
    """Write the nine views as Parquet and CSV, each with ``generated_at``; return row counts.

    An empty view is still written, as an empty typed table, so no stale file
    survives.
    """
    counts = []
    for name, view in views.all_views(scored, settings.profile).items():
        stamped = view.withColumn("generated_at", F.lit(generated_at))
        path = f"{out_dir}/{name}"
        written = write_table(stamped, f"{path}/parquet")
        publish(written, f"{path}/csv", form="csv", header=True)
        counts.append((name, written.count()))
    return spark.createDataFrame(counts, "view string, rows bigint")


def write_reports(scored: DataFrame, out_dir: str, settings: Settings = DEFAULT) -> dict[str, str]:
    """Write every summary report table; returns name to path."""
    paths = {}
    for name, table in reports.report_tables(scored, settings.profile).items():
        path = f"{out_dir}/{name}"
        write_table(table, path)
        paths[name] = path
    return paths


STAGE_STATE = StructType(
    [StructField("run_key", StringType()), StructField("stage", StringType()), StructField("seq", IntegerType())]
)


FAILURES = StructType([StructField("run_key", StringType()), StructField("stage", StringType()), StructField("error", StringType())])

# The last table that a stage writes, where it writes several.
LAST_TABLE = {"filings": "filings_quarantine"}
YEARLY_TABLES = {"filings", "filings_usable", "filings_quarantine", "petitions"}


def of_years(rows: DataFrame, years: list[int] | None) -> DataFrame:
    return rows if years is None else rows.filter(F.col("fiscal_year").isin(*years))


class Refresh:
    """One refresh of a source folder into its warehouse folder."""

    def __init__(self, spark: SparkSession, source_dir: str, settings: Settings = DEFAULT, run_key: str = "full"):
        self.spark = spark
        self.p = Pipeline(spark, source_dir, settings)
        self.settings = settings
        self.root = warehouse_for(spark, source_dir)
        self.run_key = run_key
        self.failed: list[tuple[str, str]] = []

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    # --- resumable stage bookkeeping -------------------------------------
    def completed(self) -> set[str]:
        state = read_or_empty(self.spark, self.path("state", "stages"), STAGE_STATE)
        rows = state.filter(F.col("run_key") == F.lit(self.run_key)).select("stage").collect()
        return {r[0] for r in rows}

    def mark(self, stage: str, seq: int) -> None:
        row = self.spark.createDataFrame([(self.run_key, stage, seq)], STAGE_STATE)
        append_new(self.spark, row, self.path("state", "stages"), ["run_key", "stage"])

    def run_stages(self, stages: list[tuple[str, callable]], resume: bool = True) -> None:
        """Run stages in order; with ``resume``, leading ones that an earlier attempt completed are skipped.

        Once a stage runs, all that build on it run again. While a source fails,
        nothing that builds on the sources counts as complete.
        """
        done = self.completed() if resume else set()
        changed = False
        for seq, (name, action) in enumerate(stages):
            source = name.startswith("stage:")
            if name in done and (source or not changed):
                continue
            changed = True
            try:
                action()
            except Exception as exc:  # a failing source is reported; the others go on
                if not source:
                    raise
                log.warning("stage %s failed: %s", name, exc)
                self.failed.append((name, str(exc)))
                row = self.spark.createDataFrame([(self.run_key, name, str(exc))], FAILURES)
                row.write.mode("append").parquet(self.path("state", "failures"))
                continue
            if resume and (source or not self.failed):
                self.mark(name, seq)

    # --- tables -----------------------------------------------------------
    def yearly(self, name: str) -> VersionedTable:
        """A staged table of which single fiscal years are replaced; a year left without rows disappears."""
        return VersionedTable(self.spark, self.path("staging", name), "fiscal_year")

    def replaced(self, rows: DataFrame, *parts: str) -> DataFrame:
        """``rows`` as read back from the warehouse table that they replace."""
        return write_table(rows, self.path(*parts))

    def recorded(self, rows: DataFrame, ledger: str, key: list[str]) -> DataFrame:
        """All of ``rows``, after those that the ledger lacked were appended to it."""
        found = self.replaced(rows, "ledgers", f"{ledger}_found")
        append_new(self.spark, found, self.path("ledgers", ledger), key)
        return found

    def write_filings(self, years: list[int] | None = None) -> None:
        """Stage the filings of ``years`` (all if None). Workbooks that lack a required column are reported and skipped."""
        audit = MF.filing_header_audit(self.spark, MF.latest_entries(self.p.src.file_manifest))
        broken = [r[0] for r in audit.filter(F.size("missing_required") > 0).select("file_name").distinct().collect()]
        for name in broken:
            log.warning("workbook %s lacks a required column; skipped", name)
        staged = ST.stage_filings(self.p.src.lca_filings, skip_files=broken)
        self.yearly("filings").write(of_years(staged, years), years)

    def split_filings(self, years: list[int] | None = None) -> None:
        """Write the staged filings of ``years`` as two tables, the usable and the quarantined ones."""
        keyed = ST.with_employer_keys(self.staged("filings"))
        usable, quarantined = quality.split_quarantine(of_years(keyed, years))
        self.yearly("filings_usable").write(usable, years)
        self.yearly("filings_quarantine").write(quarantined, years)

    def write_petitions(self, years: list[int] | None = None) -> None:
        """Stage the petitions of ``years`` (all if None). Files that lack a required column are reported and skipped."""
        incomplete = MF.petition_files_missing_columns(MF.latest_entries(self.p.src.file_manifest))
        broken = [r[0] for r in incomplete.select("file_name").distinct().collect()]
        for name in broken:
            log.warning("petition file %s lacks a required column; skipped", name)
        raw = self.p.src.uscis_petitions
        if broken:
            raw = raw.filter(F.col("source_file").isNull() | ~F.col("source_file").isin(*broken))
        self.yearly("petitions").write(of_years(ST.stage_petitions(raw), years), years)

    def write_series(self) -> DataFrame:
        """Write the observations of labour-statistics series, and the responses that were rejected; return the former."""
        responses = self.p.src.api_responses
        self.replaced(api.rejected_series_responses(responses), "staging", "bls_rejected")
        return self.replaced(api.series_observations(responses), "staging", "bls_series")

    def enrichment(self, filings: DataFrame, institutions: DataFrame, nonprofits: DataFrame) -> Enrichment:
        """The dimensions of ``filings``, with the decisions on names and places stored."""
        src = self.p.src
        return build_enrichment(
            filings, src.corporate_groups, src.review_ledger, src.metro_places, src.watchlists, institutions, nonprofits,
            self.settings.rules, keep=lambda rows, name: self.replaced(rows, "enriched", name),
        )

    def record_decisions(self, found: Enrichment) -> None:
        """Append new matches and open questions to the ledger and the review queues."""
        known = self.p.src.review_ledger
        self.recorded(resolve.employer_match_ledger(found.decisions, known), "employer_matches", ["employer_norm"])
        self.recorded(resolve.employer_review_queue(found.decisions, known), "employer_review", ["employer_norm"])
        self.recorded(geo.geo_review_queue(found.metros, known), "geo_review", ["city", "state"])

    # --- stages -----------------------------------------------------------
    def stage_sources(self, filing_years: list[int] | None = None, petition_years: list[int] | None = None,
                      only: set[str] | None = None) -> list[tuple[str, callable]]:
        p = self.p

        table_stages = {
            "filings": lambda: (self.write_filings(filing_years), self.split_filings(filing_years)),
            "petitions": lambda: self.write_petitions(petition_years),
            "market_wages": lambda: write_table(p.staged_market_wages, self.path("staging", "market_wages")),
            "institutions": lambda: write_table(p.staged_institutions, self.path("staging", "institutions")),
            "nonprofits": lambda: write_table(p.nonprofits, self.path("staging", "nonprofits")),
            "companies": lambda: write_table(api.company_tickers(p.src.api_responses), self.path("staging", "companies")),
            "bls_series": self.write_series,
            "layoff_notices": lambda: write_table(
                layoffs.extract_layoff_notices(p.src.layoff_pages), self.path("staging", "layoff_notices")
            ),
        }
        return [(f"stage:{k}", v) for k, v in table_stages.items() if only is None or k in only]

    def has_staged(self, source: str) -> bool:
        """Whether a source has been staged to the end before."""
        last = LAST_TABLE.get(source, source)
        return bool(self.yearly(last).versions()) if last in YEARLY_TABLES else table_complete(self.spark, self.path("staging", last))

    def staged(self, name: str) -> DataFrame:
        """A staged table; a source that never could be staged reads as an empty one of its layout."""
        path = self.path("staging", name)
        if name in YEARLY_TABLES and self.yearly(name).versions():
            return self.yearly(name).read()
        if name not in YEARLY_TABLES and table_exists(self.spark, path):
            return read_table(self.spark, path)
        without_sources = Pipeline(self.spark, self.path("no_sources"), self.settings)
        empty = {
            "petitions": lambda: without_sources.staged_petitions,
            "market_wages": lambda: without_sources.staged_market_wages,
            "institutions": lambda: without_sources.staged_institutions,
            "nonprofits": lambda: without_sources.nonprofits,
        }
        if name not in empty:
            raise FileNotFoundError(f"{name} has never been staged: {path}")
        return self.spark.createDataFrame([], empty[name]().schema)

    def downstream_stages(self) -> list[tuple[str, callable]]:
        spark, p, s = self.spark, self.p, self.settings
        state: dict[str, Enrichment] = {}

        def enrichment() -> Enrichment:
            if "e" not in state:
                state["e"] = self.enrichment(self.staged("filings"), self.staged("institutions"), self.staged("nonprofits"))
            return state["e"]

        def enrich():
            write_table(enrich_filings(self.staged("filings"), enrichment()), self.path("enriched", "filings"))

        def ledgers():
            self.record_decisions(enrichment())

        def fact():
            enriched = read_table(spark, self.path("enriched", "filings"))
            mart = M.build_mart_fact(
                M.aggregate_filings(enriched, s.windows),
                M.aggregate_petitions(self.staged("petitions"), s.windows),
                self.staged("market_wages"),
            )
            write_table(mart, self.path("marts", "mart_fact"))

        def score():
            mart = read_table(spark, self.path("marts", "mart_fact"))
            staffing = watchlist_entries(p.src.watchlists, "staffing_firms")
            write_table(S.score_mart(mart, staffing, s.rules, s.profile), self.path("marts", "mart_scored"))

        def views_and_lists():
            scored = read_table(spark, self.path("marts", "mart_scored"))
            publish_views(spark, scored, self.path("views"), generation_stamp(s), s)
            write_reports(scored, self.path("reports"), s)
            lists = shortlists.archetype_shortlists(scored, p.src.archetypes)
            watch = watchlist_entries(p.src.watchlists, "shortlist_watch")
            write_table(shortlists.personalized_shortlists(lists, watch), self.path("shortlists", "personalized"))

        return [("enrich", enrich), ("ledgers", ledgers), ("mart_fact", fact), ("score", score), ("views", views_and_lists)]

    def top_targets(self) -> DataFrame:
        view = read_table(self.spark, self.path("views", "personal_top_targets", "parquet"))
        return view.drop("generated_at").orderBy("rank")


def quarterly_refresh(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Run the whole refresh and return the flagship targets as published.

    Every stage replaces its own tables (staged years by partition), the
    ledgers only gain rows they lack, so a rerun on unchanged input leaves
    every table as it was.
    """
    run = Refresh(spark, source_dir, settings, run_key="full")
    run.run_stages(run.stage_sources() + run.downstream_stages(), resume=False)
    return run.top_targets()


YEARLY_SOURCES = {"lca": "filings", "petitions": "petitions"}
WHOLE_SOURCES = {"market_wages": "market_wages", "institutions": "institutions"}


def restaging_units(manifest: DataFrame) -> DataFrame:
    """One row per unit to restage: ``source, fiscal_year, reason``.

    A unit named by several changed files takes the reason of the
    alphabetically first file name.
    """
    changed = MF.changed_sources(manifest)
    yearly = F.col("source").isin(*YEARLY_SOURCES)
    units = changed.select(
        "source", F.when(yearly, F.col("fiscal_year")).cast("int").alias("fiscal_year"), "file_name", "change"
    )
    return units.groupBy("source", "fiscal_year").agg(
        F.min_by("change", "file_name").alias("reason")
    )


def incremental_refresh(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Restage only the units changed since the previous ingest run, then rebuild downstream.

    The run is keyed by the latest run id of the manifest; completed stages are
    recorded, so a restarted run resumes after the last completed one. A source
    that has never been staged to the end is staged whole.
    """
    p = Pipeline(spark, source_dir, settings)
    units = restaging_units(p.src.file_manifest)
    unit_rows = units.collect()  # one row per changed file group: a handful per run
    latest_run = p.src.file_manifest.agg(F.max("run_id")).collect()[0][0]
    run = Refresh(spark, source_dir, settings, run_key=f"run-{latest_run}")
    years = {
        staged: sorted({r["fiscal_year"] for r in unit_rows if r["source"] == source and r["fiscal_year"] is not None})
        for source, staged in YEARLY_SOURCES.items()
    }
    whole = {WHOLE_SOURCES[r["source"]] for r in unit_rows if r["source"] in WHOLE_SOURCES}
    stages = []
    for name, action in run.stage_sources():
        source = name.removeprefix("stage:")
        if not run.has_staged(source) or source in whole:
            stages.append((name, action))
        elif years.get(source):
            stages += run.stage_sources(filing_years=years["filings"], petition_years=years["petitions"], only={source})
    run.run_stages(stages + run.downstream_stages())
    return units
