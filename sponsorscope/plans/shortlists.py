"""Employer rollups and the applicant's archetype shortlists.

All archetypes are served by one pass over the scored mart: mart rows are
joined to the (tiny) archetype-to-occupation table, so each row is repeated
once per archetype that lists its occupation, and one grouped aggregate per
lane produces every archetype's rollup. A windowed top-k per (archetype,
lane) then cuts the lists; Spark applies the limit inside each task before
the final shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sponsorscope.config import Profile
from sponsorscope.functions.lookups import contains_any
from sponsorscope.plans.views import rank_top

ROLLUP_COLUMNS = (
    "approvals", "lcas", "approval_rate", "avg_wage", "realism", "evidence_tier", "cap_exempt", "branch",
    "staffing", "socs", "cbsas",
)


def _rollup_filter(min_wage: float, cap_exempt_only: bool, exclude_staffing: bool) -> Column:
    cond = F.coalesce(F.col("median_wage_filed"), F.lit(0.0)) >= F.lit(min_wage)
    if cap_exempt_only:
        cond = cond & (F.col("branch") == F.lit("CAP_EXEMPT"))
    if exclude_staffing:
        cond = cond & ~F.coalesce(F.col("staffing_firm_flag"), F.lit(False))
    return cond


def _rollup_aggregates(only: Column | None = None, suffix: str = "") -> list[Column]:
    """Rollup measures; with ``only`` they count just the rows where it holds."""

    def v(c: str) -> Column:
        return F.col(c) if only is None else F.when(only, F.col(c))

    return [
        F.coalesce(F.sum(v("uscis_initial_approvals_window")), F.lit(0)).cast("bigint").alias("approvals" + suffix),
        F.coalesce(F.sum(v("lca_filings_window")), F.lit(0)).cast("bigint").alias("lcas" + suffix),
        F.avg(v("initial_approval_rate")).alias("approval_rate" + suffix),
        F.avg(v("median_wage_filed")).alias("avg_wage" + suffix),
        F.max(v("sponsorship_realism")).alias("realism" + suffix),
        F.mode(v("evidence_tier"), True).alias("evidence_tier" + suffix),
        F.mode(v("cap_exempt_subcategory"), True).alias("cap_exempt" + suffix),
        F.mode(v("branch"), True).alias("branch" + suffix),
        F.coalesce(F.bool_or(v("staffing_firm_flag")), F.lit(False)).alias("staffing" + suffix),
        F.array_sort(F.collect_set(v("soc_code"))).alias("socs" + suffix),
        F.array_sort(F.collect_set(v("cbsa_code"))).alias("cbsas" + suffix),
    ]


def _rollup_order(key: str) -> list[Column]:
    # Realism equal to 9 decimals is a tie, broken by approvals and then the key.
    return [F.col("realism").desc_nulls_last(), F.col("approvals").desc(), F.col(key).asc_nulls_first()]


def employer_rollup(
    scored: DataFrame,
    socs: list[str] | None = None,
    min_wage: float = 50000.0,
    cap_exempt_only: bool = False,
    exclude_staffing: bool = True,
    key: str = "employer_name",
) -> DataFrame:
    """Mart rows for an occupation set rolled up per employer spelling (or another key)."""
    socs = Profile().target_socs if socs is None else socs
    rows = scored.filter(_rollup_filter(min_wage, cap_exempt_only, exclude_staffing))
    if socs:
        rows = rows.filter(F.col("soc_code").isin(*socs))
    per = rows.groupBy(key).agg(*_rollup_aggregates()).filter(F.col("approvals") > 0)
    ranked = rank_top(per, _rollup_order(key), None)
    return ranked.select(F.col("rank").cast("int"), key, *ROLLUP_COLUMNS)


def corporate_group_ranking(scored: DataFrame) -> DataFrame:
    """The employer rollup keyed by corporate group instead of spelling."""
    return employer_rollup(scored, key="employer_group")


def archetype_shortlists(
    scored: DataFrame,
    archetypes: DataFrame,
    min_wage: float = 50000.0,
    exempt_k: int = 20,
    subject_k: int = 15,
) -> DataFrame:
    """Per archetype, a cap-exempt top list and a lottery-subject top list of employer rollups.

    Both lanes come from one grouped pass: the cap-exempt lane's measures are
    conditional aggregates over the exempt rows, the other lane's over all
    rows; the two rollups are then stacked and cut per (archetype, lane).
    """
    arch = archetypes.select(
        F.col("name").alias("archetype"),
        F.col("tier").alias("archetype_tier"),
        F.explode(F.array_distinct("socs")).alias("soc_code"),
    )
    base = scored.filter(_rollup_filter(min_wage, False, True)).join(F.broadcast(arch), "soc_code")
    exempt = F.col("branch") == F.lit("CAP_EXEMPT")
    both = base.groupBy("archetype", "archetype_tier", "employer_name").agg(
        *_rollup_aggregates(exempt, "_x"), *_rollup_aggregates()
    )

    def lane(name: str, suffix: str) -> Column:
        return F.struct(F.lit(name).alias("lane"), *[F.col(c + suffix).alias(c) for c in ROLLUP_COLUMNS])

    stacked = both.select(
        "archetype", "archetype_tier", "employer_name",
        F.explode(F.array(lane("cap_exempt", "_x"), lane("cap_subject", ""))).alias("l"),
    ).select("archetype", "archetype_tier", "employer_name", "l.*")
    lanes = stacked.filter(
        (F.col("approvals") > 0)
        & ((F.col("lane") == F.lit("cap_exempt")) | (F.col("branch") == F.lit("CAP_SUBJECT")))
    )
    ranked = rank_top(lanes, _rollup_order("employer_name"), max(exempt_k, subject_k), partition=["archetype", "lane"])
    limit = F.when(F.col("lane") == F.lit("cap_exempt"), F.lit(exempt_k)).otherwise(F.lit(subject_k))
    return ranked.filter(F.col("rank") <= limit).select(
        "archetype", "archetype_tier", "lane", F.col("rank").cast("int"), "employer_name", *ROLLUP_COLUMNS
    )


def personalized_shortlists(shortlists: DataFrame, watch_entries: list[str]) -> DataFrame:
    """Archetype lists with watch flags and short occupation and metro summaries."""
    cap = F.col("cap_exempt")
    return shortlists.select(
        "archetype", "lane", "rank", "employer_name", "realism", "approvals", "cap_exempt",
        contains_any(F.upper(F.col("employer_name")), watch_entries).alias("tracked"),
        F.array_join(F.slice(F.col("socs"), 1, 4), ", ").alias("soc_list"),
        F.when(F.size("cbsas") > 0, F.array_join(F.slice(F.col("cbsas"), 1, 3), ", "))
        .otherwise(F.lit("off-map"))
        .alias("metro_list"),
        F.when(cap.isNull() | (cap == F.lit("NONE")), F.lit("cap-subject")).otherwise(cap).alias("cap_label"),
    )
