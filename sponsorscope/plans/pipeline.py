"""The refresh as one lazy plan: landed tables to the scored mart.

``Pipeline`` wires the staging, enrichment, mart and scoring operators over
the tables of one source folder. Each property is a lazy DataFrame built on
the ones before it, so a caller asking for one view gets exactly the plan
that view needs and Catalyst prunes the rest.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sponsorscope.config import DEFAULT, Settings
from sponsorscope.functions.lookups import watchlist_entries
from sponsorscope.operators import enrich as E
from sponsorscope.operators import mart as M
from sponsorscope.operators import scoring as S
from sponsorscope.operators import staging as ST
from sponsorscope.sources import api
from sponsorscope.sources.tables import Sources


class Pipeline:
    def __init__(self, spark: SparkSession, source_dir: str, settings: Settings = DEFAULT):
        self.spark = spark
        self.source_dir = source_dir
        self.settings = settings
        self.src = Sources(spark, source_dir)

    # --- staging -------------------------------------------------------
    @cached_property
    def staged_filings(self) -> DataFrame:
        staged = ST.stage_filings(self.src.lca_filings)
        return ST.with_canonical_soc(staged) if self.settings.canonical_soc else staged

    @cached_property
    def staged_petitions(self) -> DataFrame:
        return ST.stage_petitions(self.src.uscis_petitions)

    @cached_property
    def staged_market_wages(self) -> DataFrame:
        return ST.stage_market_wages(self.src.market_wages)

    @cached_property
    def staged_institutions(self) -> DataFrame:
        return ST.stage_institutions(self.src.institutions)

    @cached_property
    def nonprofits(self) -> DataFrame:
        return api.nonprofit_lookups(self.src.api_responses)

    # --- enrichment ----------------------------------------------------
    @cached_property
    def enrichment(self) -> E.Enrichment:
        return E.build_enrichment(
            self.staged_filings,
            self.src.corporate_groups,
            self.src.review_ledger,
            self.src.metro_places,
            self.src.watchlists,
            self.staged_institutions,
            self.nonprofits,
            self.settings.rules,
        )

    @cached_property
    def enriched_filings(self) -> DataFrame:
        return E.enrich_filings(self.staged_filings, self.enrichment)

    # --- mart ----------------------------------------------------------
    @cached_property
    def filing_aggregates(self) -> DataFrame:
        return M.aggregate_filings(self.enriched_filings, self.settings.windows)

    @cached_property
    def petition_aggregates(self) -> DataFrame:
        return M.aggregate_petitions(self.staged_petitions, self.settings.windows)

    @cached_property
    def mart_fact(self) -> DataFrame:
        return M.build_mart_fact(self.filing_aggregates, self.petition_aggregates, self.staged_market_wages)

    @cached_property
    def staffing_names(self) -> list[str]:
        return watchlist_entries(self.src.watchlists, "staffing_firms")

    @cached_property
    def scored_mart(self) -> DataFrame:
        return S.score_mart(self.mart_fact, self.staffing_names, self.settings.rules, self.settings.profile)
