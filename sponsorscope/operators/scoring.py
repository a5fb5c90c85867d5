"""Scoring of the fact table: staffing flag, branch, realism, evidence tier, personal score.

Every score is a column expression over one mart row, so scoring is a single
narrow projection with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sponsorscope.config import Profile, Rules
from sponsorscope.functions.lookups import contains_any, weight_of
from sponsorscope.functions.parse import zero_if_missing

TIER_RANK = (("HIGH", 3), ("MEDIUM", 2))


def staffing_flag(rules: Rules, staffing_names: list[str]) -> Column:
    """Staffing pattern by industry, level-1 share and volume, or a named firm (substring, case-sensitive)."""
    naics6 = F.substring(F.col("naics_code"), 1, 6)
    naics_hit = F.coalesce(
        F.when(naics6.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(naics6).try_cast("int")).isin(*rules.staffing_naics),
        F.lit(False),
    )
    pattern = (
        naics_hit
        & (zero_if_missing(F.col("pct_level_1")) >= F.lit(rules.staffing_level1_share))
        & (F.coalesce(F.col("lca_filings_window"), F.lit(0)) >= F.lit(rules.staffing_min_filings))
    )
    return pattern | contains_any(F.col("employer_norm"), staffing_names)


def branch(subcategory: Column) -> Column:
    return F.when(
        subcategory.isNull() | (subcategory == F.lit("")) | (subcategory == F.lit("NONE")), F.lit("CAP_SUBJECT")
    ).otherwise(F.lit("CAP_EXEMPT"))


def effective_lottery_rate(rules: Rules) -> Column:
    """Selection rate implied by the row's wage-level mix; the base rate without a mix."""
    shares = [zero_if_missing(F.col(f"pct_level_{d}")) for d in (1, 2, 3, 4)]
    total = shares[0] + shares[1] + shares[2] + shares[3]
    weighted = sum((s * F.lit(r) for s, r in zip(shares, rules.lottery_rate_by_level)), F.lit(0.0))
    return F.when(total > 0, weighted / total).otherwise(F.lit(rules.base_lottery_rate))


def layoff_penalty(count: Column, positions: Column) -> Column:
    """0 without recent notices; 0.1 when no positions are known; grows with positions up to 0.9."""
    c = zero_if_missing(count)
    p = zero_if_missing(positions)
    return (
        F.when(c <= 0, F.lit(0.0))
        .when(p <= 0, F.lit(0.1))
        .otherwise(F.least(F.lit(0.9), F.lit(0.1) + p / F.lit(5000.0)))
    )


def realism(rules: Rules, staffing: Column, penalty: Column) -> Column:
    """Sponsorship realism with the cap-exempt or the lottery formula by branch."""
    rate = F.coalesce(F.nanvl(F.col("initial_approval_rate").cast("double"), F.lit(rules.missing_rate)), F.lit(rules.missing_rate))
    approvals = zero_if_missing(F.col("uscis_initial_approvals_window"))
    s = F.when(staffing, F.lit(rules.staffing_penalty)).otherwise(F.lit(0.0))
    keep = (F.lit(1.0) - s) * (F.lit(1.0) - penalty)

    def damp(n: int) -> Column:
        return F.lit(1.0) if n <= 0 else F.least(F.lit(1.0), approvals / F.lit(float(n)))

    exempt = rate * damp(rules.approvals_full_credit_exempt) * keep
    subject = rate * effective_lottery_rate(rules) * damp(rules.approvals_full_credit_subject) * keep
    value = F.when(F.col("branch") == F.lit("CAP_EXEMPT"), exempt).otherwise(subject)
    return F.greatest(F.lit(0.0), value)


def evidence_tier() -> Column:
    a = F.col("uscis_initial_approvals_window")
    f = F.coalesce(F.col("lca_filings_window"), F.lit(0))
    return (
        F.when(a.isNull() | (a <= 0), F.lit("LOW"))
        .when((a >= 10) | ((a >= 5) & (f >= 20)), F.lit("HIGH"))
        .when((a >= 3) | (f >= 5), F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )


def tier_rank(tier: Column) -> Column:
    out = F.lit(1)
    for name, rank in reversed(TIER_RANK):
        out = F.when(tier == F.lit(name), F.lit(rank)).otherwise(out)
    return out


def personal_score(profile: Profile, rules: Rules, realism_col: Column, penalty: Column) -> Column:
    """Weighted realism, wage adequacy, occupation fit, metro preference and demand, minus layoffs."""
    wage = zero_if_missing(F.col("median_wage_filed"))
    floor = max(profile.min_wage, 1.0)
    adequacy = F.when(wage >= F.lit(profile.min_wage), F.lit(1.0)).otherwise(
        F.greatest(F.lit(0.0), wage / F.lit(floor))
    )
    return (
        F.lit(profile.weight_realism) * realism_col
        + F.lit(profile.weight_wage) * adequacy
        + F.lit(profile.weight_fit) * weight_of(F.col("soc_code"), profile.soc_weights)
        + F.lit(profile.weight_metro) * weight_of(F.col("cbsa_code"), profile.metro_weights)
        + F.lit(profile.weight_demand) * F.lit(rules.demand_constant)
        - F.lit(profile.weight_layoff) * penalty
    )


def score_mart(
    mart: DataFrame,
    staffing_names: list[str],
    rules: Rules = Rules(),
    profile: Profile = Profile(),
    layoffs: DataFrame | None = None,
) -> DataFrame:
    """Scored mart: the fact table plus staffing flag, branch, realism, personal score and tier.

    ``layoffs`` (``employer_norm, recent_layoffs_count, layoff_positions_recent``)
    wires the layoff penalty in; without it the penalty is 0.
    """
    df = mart
    if layoffs is not None:
        df = df.join(
            layoffs.select("employer_norm", "recent_layoffs_count", "layoff_positions_recent"), "employer_norm", "left"
        )
        penalty = layoff_penalty(F.col("recent_layoffs_count"), F.col("layoff_positions_recent"))
    else:
        penalty = F.lit(0.0)
    df = df.withColumn("staffing_firm_flag", staffing_flag(rules, staffing_names))
    df = df.withColumn("branch", branch(F.col("cap_exempt_subcategory")))
    df = df.withColumn("layoff_penalty", penalty)
    df = df.withColumn("sponsorship_realism", realism(rules, F.col("staffing_firm_flag"), F.col("layoff_penalty")))
    df = df.withColumn(
        "personal_score", personal_score(profile, rules, F.col("sponsorship_realism"), F.col("layoff_penalty"))
    )
    df = df.withColumn("evidence_tier", evidence_tier())
    extra = ["layoff_penalty"] if layoffs is not None else []
    return df.select(*mart.columns, "staffing_firm_flag", "branch", "sponsorship_realism", "personal_score", "evidence_tier", *extra)
