"""The published views of the scored mart.

Ranked views are full sorts (range-partitioned, so they scale); the flagship
top-k is a ``TakeOrderedAndProject`` that keeps at most k rows per task
before the final merge, and only those k rows are numbered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql import functions as F

from sponsorscope.config import Profile
from sponsorscope.operators.mart import MART_KEY
from sponsorscope.operators.scoring import tier_rank

def realism_desc() -> Column:
    """Realism descending; values equal to 9 decimals are ties (float noise must not reorder rows)."""
    return F.col("sponsorship_realism").desc_nulls_last()


def key_asc() -> list[Column]:
    """The mart key ascending with nulls first, the tie-breaker of every ranking."""
    return [F.col(c).asc_nulls_first() for c in MART_KEY]


def _in_targets(col: str, values: list[str]) -> Column:
    return F.col(col).isin(*values) if values else F.lit(True)


def gate_condition(profile: Profile) -> Column:
    """All enabled gates of the applicant, ANDed."""
    cond = F.lit(True)
    if profile.exempt_only():
        cond = cond & (F.col("branch") == F.lit("CAP_EXEMPT"))
    if profile.exclude_staffing:
        cond = cond & ~F.coalesce(F.col("staffing_firm_flag"), F.lit(False))
    cond = cond & (F.coalesce(F.col("median_wage_filed"), F.lit(0.0)) >= F.lit(profile.min_wage))
    cond = cond & _in_targets("soc_code", profile.target_socs)
    if profile.target_metros:
        cond = cond & (F.col("cbsa_code").isNull() | F.col("cbsa_code").isin(*profile.target_metros))
    min_rank = dict((("HIGH", 3), ("MEDIUM", 2), ("LOW", 1))).get(profile.min_evidence_tier, 2)
    return cond & (tier_rank(F.col("evidence_tier")) >= F.lit(min_rank))


def apply_gates(scored: DataFrame, profile: Profile = Profile()) -> DataFrame:
    """Gated mart rows: the mart key, personal score, tier and tier rank."""
    return scored.filter(gate_condition(profile)).select(
        *MART_KEY, "personal_score", "evidence_tier", tier_rank(F.col("evidence_tier")).alias("evidence_tier_rank")
    )


def sequential_rank(df: DataFrame, order: list[Column]) -> DataFrame:
    """Number all rows 1..n by a total ``order`` without moving them into one task.

    The rows are range-partitioned and sorted by Spark; ``zipWithIndex`` then
    counts the rows of each sorted partition and numbers every row with its
    partition's offset. Both passes run over the same shuffle output, so the
    numbering follows the one sort exactly.
    """
    ordered = df.orderBy(*order)
    schema = StructType([*ordered.schema.fields, StructField("rank", LongType(), False)])
    numbered = ordered.rdd.zipWithIndex().map(lambda pair: (*pair[0], pair[1] + 1))
    return df.sparkSession.createDataFrame(numbered, schema)


def rank_top(df: DataFrame, order: list[Column], k: int | None, partition: list[str] | None = None) -> DataFrame:
    """The first k rows by ``order`` numbered 1..n (per partition when given).

    ``k=None`` numbers every row; the order must then be total.
    """
    if partition:
        w = Window.partitionBy(*partition).orderBy(*order)
        ranked = df.withColumn("rank", F.row_number().over(w))
        return ranked.filter(F.col("rank") <= k) if k is not None else ranked
    if k is None:
        return sequential_rank(df, order)
    top = df.orderBy(*order)
    if k is not None:
        top = top.limit(k)
    # Only the k kept rows reach this window.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_targets_order() -> list[Column]:
    return [
        F.round("personal_score", 9).desc_nulls_last(),
        F.col("evidence_tier_rank").desc(),
        *key_asc(),
    ]


TOP_TARGET_COLUMNS = (
    "rank", "employer_name", "employer_norm", "employer_group", "cbsa_code", "soc_code", "window_label",
    "soc_title", "cap_exempt_subcategory", "median_wage_filed", "sponsorship_realism", "personal_score",
    "evidence_tier", "evidence_tier_rank",
)


def top_target_rows(scored: DataFrame, profile: Profile = Profile()) -> DataFrame:
    """The first k gated rows with every scored column, tier rank and rank."""
    gated = scored.filter(gate_condition(profile)).withColumn(
        "evidence_tier_rank", tier_rank(F.col("evidence_tier"))
    )
    return rank_top(gated, top_targets_order(), profile.top_k)


def personal_top_targets(scored: DataFrame, profile: Profile = Profile()) -> DataFrame:
    """Flagship: the best gated mart rows by personal score, then evidence tier."""
    ranked = top_target_rows(scored, profile)
    return ranked.select(*[F.col("rank").cast("int") if c == "rank" else F.col(c) for c in TOP_TARGET_COLUMNS])


RANKED_COLUMNS = (
    "employer_name", "employer_norm", "employer_group", "cbsa_code", "soc_code", "window_label", "soc_title",
    "lca_filings_window", "uscis_initial_approvals_window", "initial_approval_rate", "median_wage_filed",
    "sponsorship_realism", "personal_score", "evidence_tier", "branch",
)


def _ranked(scored: DataFrame, branch: str, profile: Profile) -> DataFrame:
    rows = scored.filter((F.col("branch") == F.lit(branch)) & _in_targets("soc_code", profile.target_socs))
    return rows.select(*RANKED_COLUMNS).orderBy(realism_desc(), *key_asc())


def ranked_employers_capexempt(scored: DataFrame, profile: Profile = Profile()) -> DataFrame:
    """Cap-exempt rows in the target occupations by realism; no tier, wage or metro gate."""
    return _ranked(scored, "CAP_EXEMPT", profile)


def ranked_employers_capsubject(scored: DataFrame, profile: Profile = Profile()) -> DataFrame:
    """Lottery-subject rows in the target occupations by realism."""
    return _ranked(scored, "CAP_SUBJECT", profile)


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def metro_heatmap(scored: DataFrame, profile: Profile = Profile()) -> DataFrame:
    """Filings, approvals and mean realism per metro and target occupation."""
    rows = scored.filter(_in_targets("soc_code", profile.target_socs))
    return rows.groupBy("cbsa_code", "soc_code").agg(
        _sum0("lca_filings_window").alias("lca_total"),
        _sum0("uscis_initial_approvals_window").alias("initial_approvals_total"),
        F.avg("sponsorship_realism").alias("realism_mean"),
    )


def metro_approvals(scored: DataFrame, profile: Profile = Profile()) -> DataFrame:
    """The metro heatmap with each employer's approvals counted once per cell and window.

    The mart repeats an employer's petition totals on each of its spellings, so the
    heatmap's plain sum counts them once per spelling.
    """
    per_employer = scored.filter(_in_targets("soc_code", profile.target_socs)).groupBy(
        "cbsa_code", "soc_code", "employer_norm", "window_label"
    ).agg(F.sum("lca_filings_window").alias("filings"), F.max("uscis_initial_approvals_window").alias("approvals"))
    return per_employer.groupBy("cbsa_code", "soc_code").agg(
        _sum0("filings").alias("lca_total"),
        _sum0("approvals").alias("initial_approvals_total"),
        F.count_distinct("employer_norm").alias("employers"),
    )


def role_trends(scored: DataFrame) -> DataFrame:
    """Filings and approvals per occupation and regime window."""
    return scored.groupBy("soc_code", "soc_title", "window_label").agg(
        _sum0("lca_filings_window").alias("lca_total"),
        _sum0("uscis_initial_approvals_window").alias("initial_approvals_total"),
    )


def cap_exempt_targets(scored: DataFrame) -> DataFrame:
    """Cap-exempt rows with a known exemption subcategory, every occupation, by realism."""
    rows = scored.filter(
        (F.col("branch") == F.lit("CAP_EXEMPT"))
        & F.col("cap_exempt_subcategory").isNotNull()
        & (F.col("cap_exempt_subcategory") != F.lit("NONE"))
    )
    return rows.select(
        *MART_KEY, "cap_exempt_subcategory", "cap_exempt_confidence", "lca_filings_window",
        "uscis_initial_approvals_window", "sponsorship_realism", "evidence_tier",
    ).orderBy(realism_desc(), *key_asc())


def red_flag_condition(min_filings: int = 100, low_rate: float = 0.6, level1: float = 0.5) -> Column:
    return (F.coalesce(F.col("lca_filings_window"), F.lit(0)) >= F.lit(min_filings)) & (
        F.coalesce(F.col("initial_approval_rate") < F.lit(low_rate), F.lit(False))
        | F.coalesce(F.col("staffing_firm_flag"), F.lit(False))
        | (F.coalesce(F.col("pct_level_1"), F.lit(0.0)) >= F.lit(level1))
    )


def red_flags(scored: DataFrame) -> DataFrame:
    """High-volume rows with a low approval rate, a staffing pattern or mostly level-1 wages."""
    return scored.filter(red_flag_condition()).select(
        *MART_KEY, "lca_filings_window", "initial_approval_rate", "staffing_firm_flag", "pct_level_1",
        "uscis_initial_approvals_window",
    ).orderBy(F.col("lca_filings_window").desc_nulls_last(), *key_asc())


def green_card_friendly_employers(scored: DataFrame) -> DataFrame:
    """Employers by green-card filings in the window.

    The mart carries no green-card column unless a caller adds
    ``perm_certifications_window``; without it the view is an empty table of
    employer groups.
    """
    if "perm_certifications_window" in scored.columns:
        return (
            scored.filter(F.col("perm_certifications_window") > 0)
            .select("employer_group", *[c for c in MART_KEY if c != "employer_group"], "perm_certifications_window")
            .orderBy(F.col("perm_certifications_window").desc(), *key_asc())
        )
    return scored.select("employer_group").limit(0)


EXEMPT_GUIDANCE = "Outreach anytime; no lottery"
LOTTERY_GUIDANCE = "Outreach by Dec 2026 for March 2027 (FY2028 lottery); ideal start Oct 2027"


def timing_calendar(scored: DataFrame) -> DataFrame:
    """Application-timing guidance per scored row by branch."""
    guidance = F.when(F.col("branch") == F.lit("CAP_EXEMPT"), F.lit(EXEMPT_GUIDANCE)).otherwise(F.lit(LOTTERY_GUIDANCE))
    return scored.select(
        "employer_name", "employer_group", "employer_norm", "soc_code", "soc_title", "cbsa_code", "branch",
        "cap_exempt_subcategory", "sponsorship_realism", "window_label", guidance.alias("timing_guidance"),
    )


def all_views(scored: DataFrame, profile: Profile = Profile()) -> dict[str, DataFrame]:
    """The nine published views, in publication order."""
    return {
        "ranked_employers_capexempt": ranked_employers_capexempt(scored, profile),
        "ranked_employers_capsubject": ranked_employers_capsubject(scored, profile),
        "metro_heatmap": metro_heatmap(scored, profile),
        "role_trends": role_trends(scored),
        "cap_exempt_targets": cap_exempt_targets(scored),
        "red_flags": red_flags(scored),
        "green_card_friendly_employers": green_card_friendly_employers(scored),
        "personal_top_targets": personal_top_targets(scored, profile),
        "timing_calendar": timing_calendar(scored),
    }
