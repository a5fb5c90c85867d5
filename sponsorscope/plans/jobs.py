"""Runnable jobs: each takes a Spark session and a folder of landed tables.

These are the entry points a scheduler or a notebook calls. Each returns a
DataFrame. While it is planned, small jobs read the current releases, curated
lists and hot join keys on the driver. Jobs that stage, enrich, score or list also write
their tables to the warehouse (see ``sponsorscope.plans.refresh``) and return the rows as read back.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sponsorscope.config import DEFAULT
from sponsorscope.functions.lookups import watchlist_entries
from sponsorscope.operators import enrich, geo, green_card, mart as M, quality, resolve, scoring as S, staging as ST
from sponsorscope.operators.cap_exempt import classify_cap_exempt
from sponsorscope.plans import insights, refresh, reports, shortlists, sponsorship, views
from sponsorscope.plans.pipeline import Pipeline
from sponsorscope.plans.refresh import Refresh
from sponsorscope.plans.warehouse import read_table, warehouse_for, write_table
from sponsorscope.sources import api, layoffs, manifest


# --- staging -------------------------------------------------------------
def ingest_filings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the filings by fiscal year: each year's current workbook, certified rows, typed columns."""
    run = Refresh(spark, source_dir)
    run.write_filings()
    return run.staged("filings")


def ingest_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw and certified rows per landed workbook, and which release is current."""
    return ST.filing_row_counts(Pipeline(spark, source_dir).src.lca_filings)


def annualize_wages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly wage of each distinct (wage text, pay unit) pair of the filings."""
    return ST.distinct_wage_annualization(Pipeline(spark, source_dir).src.lca_filings)


def wage_level_digits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Level digit of each distinct prevailing-wage level text."""
    return ST.distinct_wage_levels(Pipeline(spark, source_dir).src.lca_filings)


def normalize_employer_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employer key of each distinct raw employer name."""
    return ST.distinct_employer_keys(Pipeline(spark, source_dir).src.lca_filings)


def ingest_petitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged petition decisions."""
    run = Refresh(spark, source_dir)
    run.write_petitions()
    return run.staged("petitions")


def ingest_market_wages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged market wages of the latest vintage."""
    run = Refresh(spark, source_dir)
    return run.replaced(run.p.staged_market_wages, "staging", "market_wages")


def ingest_institutions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged college directory."""
    return Pipeline(spark, source_dir).staged_institutions


def ingest_company_tickers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listed companies from saved company-ticker responses."""
    return api.company_tickers(Pipeline(spark, source_dir).src.api_responses)


def ingest_nonprofit_lookups(spark: SparkSession, source_dir: str) -> DataFrame:
    """First nonprofit candidate per searched employer key."""
    return Pipeline(spark, source_dir).nonprofits


def ingest_bls_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labour-statistics observations from successful saved responses."""
    return Refresh(spark, source_dir).write_series().drop("fetched_at")


def ingest_layoff_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Layoff notices extracted from saved state pages."""
    return layoffs.extract_layoff_notices(Pipeline(spark, source_dir).src.layoff_pages)


def filing_header_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header binding and missing columns of each landed filing workbook."""
    return manifest.filing_header_audit(spark, Pipeline(spark, source_dir).src.file_manifest)


def changed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files of the latest ingest run that are new or changed."""
    return manifest.changed_sources(Pipeline(spark, source_dir).src.file_manifest)


def fiscal_window_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged rows per fiscal year and whether the year is inside its analysis window."""
    p = Pipeline(spark, source_dir)
    return M.fiscal_window_summary(p.staged_filings, p.staged_petitions, p.settings.windows)


def filing_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Graded null-rate and range checks per fiscal year."""
    return quality.filing_quality_report(Pipeline(spark, source_dir).staged_filings)


def quarantine_bad_filings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split the staged filings into usable and quarantined ones; return the latter, with the first reason."""
    run = Refresh(spark, source_dir)
    run.write_filings()
    run.split_filings()
    return run.staged("filings_quarantine")


# --- enrichment ----------------------------------------------------------
def employer_alias_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised alias keys of the curated corporate groups."""
    return resolve.alias_table(Pipeline(spark, source_dir).src.corporate_groups)


def fuzzy_alias_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best alias per distinct employer key by token-sort similarity."""
    p = Pipeline(spark, source_dir)
    names = ST.distinct_employer_keys(p.staged_filings)
    return resolve.fuzzy_alias_matches(names, resolve.alias_table(p.src.corporate_groups))


def resolve_employers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Corporate-group decision per distinct raw employer name."""
    return Pipeline(spark, source_dir).enrichment.decisions.drop("candidate_group")


def employer_match_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """New accepted matches, appended to the match ledger unless it has them."""
    run = Refresh(spark, source_dir)
    found = resolve.employer_match_ledger(run.p.enrichment.decisions, run.p.src.review_ledger)
    return run.recorded(found, "employer_matches", ["employer_norm"])


def employer_review_queue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names in the fuzzy review band, appended to the review queue unless it has them."""
    run = Refresh(spark, source_dir)
    found = resolve.employer_review_queue(run.p.enrichment.decisions, run.p.src.review_ledger)
    return run.recorded(found, "employer_review", ["employer_norm"])


def attach_metros(spark: SparkSession, source_dir: str) -> DataFrame:
    """Metro code of each distinct worksite pair."""
    p = Pipeline(spark, source_dir)
    return geo.attach_metros(p.staged_filings, p.src.metro_places)


def geo_review_queue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unplaced worksite places, appended to the place review queue unless it has them."""
    run = Refresh(spark, source_dir)
    places = geo.attach_metros(run.p.staged_filings, run.p.src.metro_places)
    return run.recorded(geo.geo_review_queue(places, run.p.src.review_ledger), "geo_review", ["city", "state"])


def classify_cap_exempt_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cap-exemption class of each distinct employer key of the staged filings."""
    p = Pipeline(spark, source_dir)
    keys = ST.distinct_employer_keys(p.staged_filings)
    return classify_cap_exempt(keys, p.src.watchlists, p.staged_institutions, p.nonprofits)


def enrich_filings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged filings with employer key and group, metro and cap-exemption class."""
    run = Refresh(spark, source_dir)
    found = run.enrichment(run.p.staged_filings, run.p.staged_institutions, run.p.nonprofits)
    run.record_decisions(found)
    return run.replaced(enrich.enrich_filings(run.p.staged_filings, found), "enriched", "filings")


# --- mart and scoring ----------------------------------------------------
def aggregate_filings(spark: SparkSession, source_dir: str) -> DataFrame:
    return Pipeline(spark, source_dir).filing_aggregates


def aggregate_petitions(spark: SparkSession, source_dir: str) -> DataFrame:
    return Pipeline(spark, source_dir).petition_aggregates


def build_mart_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact table, replaced whole."""
    run = Refresh(spark, source_dir)
    return run.replaced(run.p.mart_fact, "marts", "mart_fact")


def score_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scored mart, replaced whole; every view and report starts from it."""
    run = Refresh(spark, source_dir)
    return run.replaced(run.p.scored_mart, "marts", "mart_scored")


def staffing_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    return Pipeline(spark, source_dir).scored_mart.select(*M.MART_KEY, "staffing_firm_flag")


def realism_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    p = Pipeline(spark, source_dir)
    scored = p.scored_mart
    rate = F.when(F.col("branch") == F.lit("CAP_SUBJECT"), S.effective_lottery_rate(p.settings.rules))
    return scored.select(*M.MART_KEY, "branch", rate.alias("effective_lottery_rate"), "sponsorship_realism")


def evidence_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    scored = Pipeline(spark, source_dir).scored_mart
    return scored.select(*M.MART_KEY, "evidence_tier", S.tier_rank(F.col("evidence_tier")).alias("evidence_tier_rank"))


def personal_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return Pipeline(spark, source_dir).scored_mart.select(*M.MART_KEY, "personal_score")


# --- views ---------------------------------------------------------------
def apply_gates(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.apply_gates(Pipeline(spark, source_dir).scored_mart)


def personal_top_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagship: the applicant's best gated mart rows."""
    return views.personal_top_targets(Pipeline(spark, source_dir).scored_mart)


def ranked_employers_capexempt(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.ranked_employers_capexempt(Pipeline(spark, source_dir).scored_mart)


def ranked_employers_capsubject(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.ranked_employers_capsubject(Pipeline(spark, source_dir).scored_mart)


def metro_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.metro_heatmap(Pipeline(spark, source_dir).scored_mart)


def metro_approvals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filings and approvals per metro and target occupation, no approval counted twice."""
    return views.metro_approvals(Pipeline(spark, source_dir).scored_mart)


def canonical_top_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flagship with occupation codes read without their detail suffix, so that no target is missed."""
    return views.personal_top_targets(Pipeline(spark, source_dir, replace(DEFAULT, canonical_soc=True)).scored_mart)


def role_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.role_trends(Pipeline(spark, source_dir).scored_mart)


def cap_exempt_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.cap_exempt_targets(Pipeline(spark, source_dir).scored_mart)


def red_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.red_flags(Pipeline(spark, source_dir).scored_mart)


def green_card_filings_per_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Green-card certifications per corporate group and regime window; the staged cases are written by fiscal year."""
    p = Pipeline(spark, source_dir)
    path = f"{warehouse_for(spark, source_dir)}/staging/green_card_filings"
    staged = write_table(green_card.stage_green_cards(p.src.perm_filings), path, ["fiscal_year"], whole=True)
    return green_card.green_cards_per_group(staged, p.staged_filings, p.src.corporate_groups, p.src.review_ledger, p.settings.windows, p.settings.rules)


def green_card_friendly_employers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Corporate groups by green-card certifications in the window, most first."""
    return green_card.friendly_employers(green_card_filings_per_group(spark, source_dir))


def timing_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.timing_calendar(Pipeline(spark, source_dir).scored_mart)


# --- reports and shortlists ----------------------------------------------
def mart_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.mart_profile(Pipeline(spark, source_dir).scored_mart)


def exempt_subcategory_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.exempt_subcategory_shares(Pipeline(spark, source_dir).scored_mart)


def top_exempt_sponsors(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_exempt_sponsors(Pipeline(spark, source_dir).scored_mart)


def top_exempt_occupations(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_exempt_occupations(Pipeline(spark, source_dir).scored_mart)


def wage_level_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.wage_level_mix(Pipeline(spark, source_dir).scored_mart)


def top_by_realism(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_by_realism(Pipeline(spark, source_dir).scored_mart)


def red_flag_employers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.red_flag_employers(Pipeline(spark, source_dir).scored_mart)


def display_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.display_columns(Pipeline(spark, source_dir).scored_mart)


def employer_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return shortlists.employer_rollup(Pipeline(spark, source_dir).scored_mart)


def corporate_group_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return shortlists.corporate_group_ranking(Pipeline(spark, source_dir).scored_mart)


def archetype_shortlists(spark: SparkSession, source_dir: str) -> DataFrame:
    p = Pipeline(spark, source_dir)
    return shortlists.archetype_shortlists(p.scored_mart, p.src.archetypes)


def personalized_shortlists(spark: SparkSession, source_dir: str) -> DataFrame:
    """The applicant's shortlists with watch flags, written as one table from one scored mart."""
    run = Refresh(spark, source_dir)
    lists = shortlists.archetype_shortlists(score_mart(spark, source_dir), run.p.src.archetypes)
    watched = watchlist_entries(run.p.src.watchlists, "shortlist_watch")
    return run.replaced(shortlists.personalized_shortlists(lists, watched), "shortlists", "personalized")


# --- further signals -----------------------------------------------------
def recent_layoffs_per_employer(spark: SparkSession, source_dir: str) -> DataFrame:
    p = Pipeline(spark, source_dir)
    notices = layoffs.extract_layoff_notices(p.src.layoff_pages)
    return insights.recent_layoffs(notices, p.settings.windows.as_of)


def layoff_adjusted_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    p = Pipeline(spark, source_dir)
    notices = layoffs.extract_layoff_notices(p.src.layoff_pages)
    recent = insights.recent_layoffs(notices, p.settings.windows.as_of)
    return insights.layoff_adjusted_scores(p.mart_fact, p.staffing_names, recent, p.settings.rules, p.settings.profile)


def observed_lottery_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    p = Pipeline(spark, source_dir)
    return insights.observed_lottery_rates(spark, p.staged_filings, p.settings.windows)


def regime_change_by_employer(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.regime_change_by_employer(Pipeline(spark, source_dir).mart_fact)


def occupation_demand_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    obs = api.series_observations(Pipeline(spark, source_dir).src.api_responses)
    return insights.occupation_demand_growth(obs)


def allow_deny_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    p = Pipeline(spark, source_dir)
    return insights.allow_deny_targets(p.scored_mart, p.src.watchlists, p.settings.profile)


def approx_median_wages(spark: SparkSession, source_dir: str) -> DataFrame:
    p = Pipeline(spark, source_dir)
    return insights.approx_median_wages(p.enriched_filings, p.settings.windows)


def approx_distinct_employers(spark: SparkSession, source_dir: str) -> DataFrame:
    p = Pipeline(spark, source_dir)
    return insights.approx_distinct_employers(p.enriched_filings, p.settings.windows.post_regime_fy)


def wage_gap_within_level(spark: SparkSession, source_dir: str) -> DataFrame:
    p = Pipeline(spark, source_dir)
    return insights.wage_gap_within_level(p.enriched_filings, p.staged_market_wages, p.settings.windows)


def job_title_soc_crosswalk(spark: SparkSession, source_dir: str) -> DataFrame:
    p = Pipeline(spark, source_dir)
    return insights.job_title_soc_crosswalk(p.staged_filings, p.staged_market_wages)


def petition_match_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filing employers without petition records, with the most similar petition employer."""
    p = Pipeline(spark, source_dir)
    return sponsorship.petition_match_candidates(p.staged_filings, p.petition_aggregates, p.settings.windows)


def approvals_counted_once(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approvals per group, exemption class, metro and occupation, each employer's counted once."""
    return sponsorship.approvals_counted_once(Pipeline(spark, source_dir).scored_mart)


def layoff_overlap_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top targets whose employer has recent layoff notices, with the notices."""
    p = Pipeline(spark, source_dir)
    notices = insights.recent_notices(layoffs.extract_layoff_notices(p.src.layoff_pages), p.settings.windows.as_of)
    return sponsorship.layoff_overlap_targets(views.personal_top_targets(p.scored_mart), notices)


def roles_growing_in_both(spark: SparkSession, source_dir: str) -> DataFrame:
    """Occupations with their growth in filings and in labour demand."""
    p = Pipeline(spark, source_dir)
    return sponsorship.roles_growing_in_both(p.staged_filings, occupation_demand_growth(spark, source_dir), p.settings.windows.latest_filing_fy())


def consistent_sponsors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Corporate groups by how steadily they win new petitions."""
    p = Pipeline(spark, source_dir)
    return sponsorship.consistent_sponsors(p.staged_petitions, p.src.corporate_groups, p.src.review_ledger, p.settings.rules)


def canonical_soc_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scored mart built from filings whose occupation codes have lost their detail suffix."""
    scored = Pipeline(spark, source_dir, replace(DEFAULT, canonical_soc=True)).scored_mart
    return scored.select(
        *M.MART_KEY, "lca_filings_window", "median_wage_filed", "uscis_initial_approvals_window", "oews_median_wage", "wage_gap_gross",
        "staffing_firm_flag", "branch", "sponsorship_realism", "personal_score", "evidence_tier",
    )


# --- persisted refresh ---------------------------------------------------
def _scored_once(spark: SparkSession, source_dir: str) -> tuple[DataFrame, str]:
    """Write the scored mart to the warehouse and read it back, so it is computed once."""
    root = warehouse_for(spark, source_dir)
    return write_table(Pipeline(spark, source_dir).scored_mart, f"{root}/marts/mart_scored"), root


def publish_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the nine views (Parquet and CSV, stamped) from one scored mart; return their row counts."""
    scored, root = _scored_once(spark, source_dir)
    return refresh.publish_views(spark, scored, f"{root}/views", refresh.generation_stamp(DEFAULT), DEFAULT)


def report_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every summary report table from one scored mart; return ``table, rows``."""
    scored, root = _scored_once(spark, source_dir)
    paths = refresh.write_reports(scored, f"{root}/reports", DEFAULT)
    counts = [(name, read_table(spark, path).count()) for name, path in paths.items()]
    return spark.createDataFrame(counts, "table string, rows bigint")


def quarterly_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole refresh, persisted; returns the flagship targets as published."""
    return refresh.quarterly_refresh(spark, source_dir)


def incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restage only changed units, rebuild downstream; returns the restaged units."""
    return refresh.incremental_refresh(spark, source_dir)


def employer_wage_premium(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filing-weighted wage position of each corporate group against the market."""
    return insights.employer_wage_premium(Pipeline(spark, source_dir).mart_fact)


def sponsor_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Herfindahl concentration of filings among groups per metro and occupation."""
    return insights.sponsor_concentration(Pipeline(spark, source_dir).mart_fact)
