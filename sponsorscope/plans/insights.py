"""Signals beyond the core scoring: layoffs, lottery mix, regime change, demand, lists, approximations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sponsorscope.config import Profile, Rules, Windows
from sponsorscope.functions.fuzzy import best_matches
from sponsorscope.functions.parse import regime_label
from sponsorscope.functions.text import normalize_city, normalize_employer
from sponsorscope.operators.mart import MART_KEY, mart_filings
from sponsorscope.operators.scoring import score_mart
from sponsorscope.plans.views import gate_condition, rank_top, top_targets_order
from sponsorscope.operators.scoring import tier_rank

NOTICE_IDENTITY = ("state", "employer_norm", "notice_date", "effective_date", "positions_affected", "location")


def recent_notices(notices: DataFrame, as_of: dt.date = dt.date(2026, 6, 1), months: int = 12) -> DataFrame:
    """Notices of known employers dated after ``as_of`` minus ``months`` and on or before ``as_of``.

    Notices equal in every identifying field count once.
    """
    start = F.add_months(F.lit(as_of), -months)
    return notices.filter(
        (F.col("notice_date") > start) & (F.col("notice_date") <= F.lit(as_of)) & (F.col("employer_norm") != F.lit(""))
    ).dropDuplicates(list(NOTICE_IDENTITY)).select(*NOTICE_IDENTITY)


def recent_layoffs(notices: DataFrame, as_of: dt.date = dt.date(2026, 6, 1), months: int = 12) -> DataFrame:
    """Recent notices and affected positions per employer key."""
    return recent_notices(notices, as_of, months).groupBy("employer_norm").agg(
        F.count(F.lit(1)).alias("recent_layoffs_count"),
        F.coalesce(F.sum(F.coalesce("positions_affected", F.lit(0))), F.lit(0)).cast("bigint").alias("layoff_positions_recent"),
        F.max("notice_date").alias("last_notice_date"),
    )


def layoff_adjusted_scores(
    mart: DataFrame,
    staffing_names: list[str],
    layoffs: DataFrame,
    rules: Rules = Rules(),
    profile: Profile = Profile(),
) -> DataFrame:
    """The scored mart with the layoff penalty applied to realism and personal score."""
    scored = score_mart(mart, staffing_names, rules, profile, layoffs=layoffs)
    return scored.select(*MART_KEY, "layoff_penalty", "sponsorship_realism", "personal_score")


def observed_lottery_rates(
    spark: SparkSession, staged_filings: DataFrame, windows: Windows = Windows(), base_rate: float = 0.35
) -> DataFrame:
    """Per-level selection rates of a wage-weighted lottery, from the observed level mix.

    With ``share`` the fraction of in-window filings at each level, the mean
    weight is the sum of level times share, and level L is selected with
    probability ``min(1, base_rate * L / mean_weight)``.
    """
    lo, hi = windows.filing_years()
    rows = staged_filings.filter(
        F.col("fiscal_year").between(lo, hi) & F.col("pw_wage_level_digit").isin("1", "2", "3", "4")
    )
    counts = rows.groupBy(F.col("pw_wage_level_digit").alias("level")).agg(F.count(F.lit(1)).alias("filings"))
    levels = spark.createDataFrame([(str(d),) for d in (1, 2, 3, 4)], "level string")
    per_level = levels.join(counts, "level", "left").select("level", F.coalesce("filings", F.lit(0)).alias("filings"))
    # Four rows: the totals are windows over a tiny table.
    from pyspark.sql import Window

    everything = Window.partitionBy()
    total = F.sum("filings").over(everything)
    share = F.when(total > 0, F.col("filings") / total)
    with_share = per_level.withColumn("share", share)
    mean_weight = F.sum(F.col("level").cast("double") * F.col("share")).over(everything)
    with_mean = with_share.withColumn("mean_weight", mean_weight)
    rate = F.least(F.lit(1.0), F.lit(base_rate) * F.col("level").cast("double") / F.col("mean_weight"))
    return with_mean.select(
        "level",
        F.col("filings").cast("bigint"),
        F.col("share").cast("double"),
        F.col("mean_weight").cast("double"),
        F.when(F.col("mean_weight") > 0, rate).cast("double").alias("selection_rate"),
    )


def regime_change_by_employer(mart: DataFrame) -> DataFrame:
    """Filing volume of each corporate group before and after the lottery-rule change."""
    pre = F.col("window_label").startswith("pre-")
    per_key = mart.groupBy("employer_group", "employer_norm").agg(
        F.coalesce(F.sum(F.when(pre, F.col("lca_filings_window"))), F.lit(0)).alias("pre"),
        F.coalesce(F.sum(F.when(~pre, F.col("lca_filings_window"))), F.lit(0)).alias("post"),
        # Petition totals repeat on every row of a key: take them once.
        F.max(F.when(pre, F.col("uscis_initial_approvals_window"))).alias("approvals"),
    )
    per_group = per_key.groupBy("employer_group").agg(
        F.sum("pre").cast("bigint").alias("filings_pre"),
        F.sum("post").cast("bigint").alias("filings_post"),
        F.sum("approvals").cast("bigint").alias("approvals_pre"),
    )
    return per_group.select(
        "employer_group",
        "filings_pre",
        "filings_post",
        (F.col("filings_post") - F.col("filings_pre")).alias("change"),
        F.when(F.col("filings_pre") > 0, F.col("filings_post") / F.col("filings_pre")).cast("double").alias("ratio"),
        "approvals_pre",
    )


def occupation_demand_growth(observations: DataFrame) -> DataFrame:
    """Year-over-year growth per labour-statistics series and period.

    An observation given by several responses keeps the value of the latest
    fetch (then the highest response id). The prior value is a self-join on the
    same series and period one year earlier, so no window spans a whole series.
    """
    obs = observations.groupBy("series_id", "year", "period").agg(
        F.max_by("value", F.struct("fetched_at", "response_id")).alias("value")
    )
    prior = obs.select(
        "series_id", (F.col("year") + 1).alias("year"), "period", F.col("value").alias("prior_value")
    )
    joined = obs.join(prior, ["series_id", "year", "period"], "left")
    growth = F.when(
        F.col("value").isNotNull() & F.col("prior_value").isNotNull() & (F.col("prior_value") != 0),
        F.col("value") / F.col("prior_value") - 1,
    )
    return joined.select("series_id", "year", "period", "value", "prior_value", growth.alias("yoy_growth"))


def allow_deny_targets(scored: DataFrame, watchlists: DataFrame, profile: Profile = Profile()) -> DataFrame:
    """Flagship targets after the applicant's employer allow and deny lists."""

    def entries(name: str) -> DataFrame:
        rows = watchlists.filter((F.col("list_name") == F.lit(name)) & F.col("entry").isNotNull())
        return rows.select(normalize_employer("entry").alias("employer_norm")).distinct()

    allow, deny = entries("employer_allow"), entries("employer_deny")
    gated = scored.filter(gate_condition(profile)).withColumn("evidence_tier_rank", tier_rank(F.col("evidence_tier")))
    if not allow.isEmpty():
        gated = gated.join(allow, "employer_norm", "left_semi")
    gated = gated.join(deny, "employer_norm", "left_anti")
    ranked = rank_top(gated, top_targets_order(), profile.top_k)
    return ranked.select(
        F.col("rank").cast("int"), *MART_KEY, "personal_score", "evidence_tier_rank"
    )


def approx_median_wages(enriched: DataFrame, windows: Windows = Windows(), accuracy: int = 10000) -> DataFrame:
    """Median filed wage per mart grain from a mergeable quantile sketch.

    ``percentile_approx`` returns one of the group's values with a rank error of
    at most n / accuracy, and its sketches merge map-side, so a hot group never
    gathers its rows in one task.
    """
    rows = mart_filings(enriched, windows)
    return rows.groupBy(*MART_KEY).agg(
        F.count(F.lit(1)).alias("lca_filings_window"),
        F.percentile_approx("wage_rate_annual", 0.5, accuracy).alias("median_wage_approx"),
    )


def approx_distinct_employers(enriched: DataFrame, post_regime_fy: int = 2025, lg_k: int = 14) -> DataFrame:
    """Approximate distinct employer keys per metro and regime window (HLL sketches), all staged years."""
    rows = enriched.filter(F.col("employer_norm") != F.lit(""))
    return rows.groupBy("cbsa_code", regime_label(F.col("fiscal_year"), post_regime_fy).alias("window_label")).agg(
        F.count("*").alias("filings"),
        F.hll_sketch_estimate(F.hll_sketch_agg("employer_norm", lg_k)).alias("employers_approx"),
    )


# Market percentile standing in for each prevailing-wage level band
# (levels sit near the 17th, 34th, 50th and 67th percentiles).
LEVEL_BAND_COLUMNS = (("1", "oews_p10"), ("2", "oews_p25"), ("3", "oews_median_wage"), ("4", "oews_p75"))


def wage_gap_within_level(enriched: DataFrame, market_wages: DataFrame, windows: Windows = Windows()) -> DataFrame:
    """Filed wages against the market wage of the same level band, per mart grain and level."""
    rows = mart_filings(enriched, windows).filter(F.col("pw_wage_level_digit").isin("1", "2", "3", "4"))
    per = rows.groupBy(*MART_KEY, F.col("pw_wage_level_digit").alias("wage_level")).agg(
        F.count("*").alias("filings"), F.percentile("wage_rate_annual", 0.5).alias("median_wage_filed")
    )
    wages = market_wages.select("cbsa_code", "soc_code", *[c for _, c in LEVEL_BAND_COLUMNS])
    joined = per.join(wages, ["cbsa_code", "soc_code"], "left")
    band = F.lit(None).cast("double")
    for level, column in reversed(LEVEL_BAND_COLUMNS):
        band = F.when(F.col("wage_level") == F.lit(level), F.col(column)).otherwise(band)
    return joined.select(
        *MART_KEY,
        "wage_level",
        "filings",
        "median_wage_filed",
        band.alias("market_wage_band"),
        (F.col("median_wage_filed") - band).alias("wage_gap_within_level"),
    )


def job_title_soc_crosswalk(staged_filings: DataFrame, market_wages: DataFrame, max_titles: int = 20000) -> DataFrame:
    """Occupation code for each distinct job title by fuzzy match against occupation titles.

    Titles and occupation names are normalised like places (upper case,
    punctuation to spaces) and scored by token-sort similarity. Each title also
    reports its filings and the occupation most often filed with it, so misses
    can be reviewed.
    """
    occupations = (
        market_wages.select("soc_code", "soc_title")
        .filter(F.col("soc_code").isNotNull() & F.col("soc_title").isNotNull())
        .groupBy("soc_code")
        .agg(F.min(normalize_city("soc_title")).alias("title_key"))
    )
    rows = occupations.limit(max_titles + 1).collect()
    if len(rows) > max_titles:
        raise ValueError(f"more than {max_titles} occupation titles to match against")
    candidates = [(r["title_key"], r["soc_code"], i) for i, r in enumerate(sorted(rows, key=lambda r: r["soc_code"]))]
    titles = staged_filings.select(normalize_city("job_title").alias("job_title_key"), "soc_code").filter(
        F.col("job_title_key") != F.lit("")
    )
    per_title = titles.groupBy("job_title_key").agg(
        F.count(F.lit(1)).alias("filings"), F.mode("soc_code", True).alias("filed_soc_code")
    )
    matched = best_matches(per_title.select("job_title_key"), "job_title_key", candidates)
    out = per_title.join(
        matched.select(F.col("text").alias("job_title_key"), F.col("match_value").alias("soc_code"),
                       F.col("match_key").alias("soc_title_key"), "score"),
        "job_title_key",
        "left",
    )
    filed = F.regexp_replace(F.col("filed_soc_code"), r"\.[0-9]+$", "")
    return out.select(
        "job_title_key", "filings", "filed_soc_code", "soc_code", "soc_title_key", "score",
        (F.col("soc_code") == filed).alias("agrees_with_filing"),
    )


def employer_wage_premium(mart: DataFrame) -> DataFrame:
    """How each corporate group's filed wages compare with the market, weighted by filings.

    Only mart rows with a market median count. ``premium_share`` is the share
    of those filings in rows whose median filed wage is above the market
    median; ``mean_gap`` is the filing-weighted mean of the row wage gaps.
    """
    rows = mart.filter(F.col("wage_gap_gross").isNotNull())
    n = F.col("lca_filings_window")
    per = rows.groupBy("employer_group").agg(
        F.count(F.lit(1)).alias("rows_with_market"),
        F.sum(n).cast("bigint").alias("filings_with_market"),
        F.sum(F.when(F.col("wage_gap_gross") > 0, n).otherwise(F.lit(0))).alias("_above"),
        F.sum(n * F.col("wage_gap_gross")).alias("_gap"),
    )
    return per.select(
        "employer_group",
        "rows_with_market",
        "filings_with_market",
        (F.col("_above") / F.col("filings_with_market")).cast("double").alias("premium_share"),
        (F.col("_gap") / F.col("filings_with_market")).cast("double").alias("mean_gap"),
    )


def sponsor_concentration(mart: DataFrame) -> DataFrame:
    """Concentration of filings among corporate groups per metro and occupation.

    ``hhi`` is the Herfindahl index (sum of squared group shares, 1 for a single
    sponsor); it is computed as sum(f^2) / (sum f)^2 in one aggregate, so no
    window spans a cell. ``top_group`` is the group with the most filings
    (ties to the smallest name).
    """
    per_group = mart.groupBy("cbsa_code", "soc_code", "employer_group").agg(
        F.sum("lca_filings_window").alias("f")
    )
    per_cell = per_group.groupBy("cbsa_code", "soc_code").agg(
        F.sum("f").cast("bigint").alias("filings"),
        F.count(F.lit(1)).alias("groups"),
        F.min_by("employer_group", F.struct((-F.col("f")).alias("nf"), F.col("employer_group").alias("g"))).alias("top_group"),
        F.max("f").alias("_top"),
        F.sum(F.col("f").cast("double") * F.col("f").cast("double")).alias("_sq"),
    )
    total = F.col("filings").cast("double")
    return per_cell.select(
        "cbsa_code", "soc_code", "filings", "groups", "top_group",
        (F.col("_top") / total).alias("top_share"),
        (F.col("_sq") / (total * total)).alias("hhi"),
    )
