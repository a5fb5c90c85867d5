"""Summary report tables of the scored mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sponsorscope.config import Profile
from sponsorscope.operators.mart import MART_KEY
from sponsorscope.plans.views import key_asc, rank_top, realism_desc, red_flags, top_target_rows

EM_DASH = "—"


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def mart_profile(scored: DataFrame) -> DataFrame:
    """Rows, distinct employers, staffing rows and row counts by subcategory, branch and tier.

    One pass over the mart: each row contributes one entry per measure, and a
    single grouped aggregate counts them (distinct keys for the employer
    measure). A three-row seed keeps the totals present when they are zero.
    """
    def entry(measure, value, key, one):
        return F.struct(
            F.lit(measure).alias("measure"), value.cast("string").alias("value"),
            key.cast("string").alias("key"), one.cast("bigint").alias("one"),
        )

    none = F.lit(None)
    entries = scored.select(
        F.explode(
            F.array(
                entry("total", F.lit(""), none, F.lit(1)),
                entry("employers", F.lit(""), F.col("employer_norm"), F.lit(0)),
                entry("staffing", F.lit(""), none, F.when(F.col("staffing_firm_flag"), 1).otherwise(0)),
                entry("subcategory", F.col("cap_exempt_subcategory"), none, F.lit(1)),
                entry("branch", F.col("branch"), none, F.lit(1)),
                entry("tier", F.col("evidence_tier"), none, F.lit(1)),
            )
        ).alias("e")
    ).select("e.*")
    seed = scored.sparkSession.createDataFrame(
        [(m, "", None, 0) for m in ("total", "employers", "staffing")], "measure string, value string, key string, one bigint"
    )
    counted = entries.unionByName(seed).groupBy("measure", "value").agg(
        F.sum("one").alias("n"), F.count_distinct("key").alias("d")
    )
    rows = F.when(F.col("measure") == F.lit("employers"), F.col("d")).otherwise(F.col("n"))
    return counted.select("measure", "value", rows.cast("bigint").alias("rows"))


def exempt_subcategory_shares(scored: DataFrame) -> DataFrame:
    """Cap-exempt approvals per subcategory and each one's share of their total."""
    rows = scored.filter(F.col("branch") == F.lit("CAP_EXEMPT"))
    per = rows.groupBy(F.coalesce("cap_exempt_subcategory", F.lit("NONE")).alias("cap_exempt_subcategory")).agg(
        _sum0("uscis_initial_approvals_window").alias("approvals")
    )
    # One row per subcategory (a handful), so the total is a window over a tiny table.
    total = F.sum("approvals").over(Window.partitionBy())
    return per.select(
        "cap_exempt_subcategory",
        "approvals",
        (F.col("approvals") / F.when(total == 0, F.lit(1)).otherwise(total)).cast("double").alias("share"),
    ).orderBy(F.col("approvals").desc(), "cap_exempt_subcategory")


def top_exempt_sponsors(scored: DataFrame, k: int = 25) -> DataFrame:
    """Cap-exempt spellings with the most approvals, with filings and mean filed wage."""
    rows = scored.filter(F.col("branch") == F.lit("CAP_EXEMPT"))
    per = rows.groupBy("employer_name").agg(
        _sum0("uscis_initial_approvals_window").alias("approvals"),
        _sum0("lca_filings_window").alias("lca"),
        F.avg("median_wage_filed").alias("avg_wage"),
    ).filter(F.col("approvals") > 0)
    ranked = rank_top(per, [F.col("approvals").desc(), F.col("employer_name").asc_nulls_first()], k)
    return ranked.select(F.col("rank").cast("int"), "employer_name", "approvals", "lca", "avg_wage")


def top_exempt_occupations(scored: DataFrame, k: int = 20) -> DataFrame:
    """Occupations with the most cap-exempt approvals and their count of sponsoring spellings."""
    rows = scored.filter(F.col("branch") == F.lit("CAP_EXEMPT"))
    per = rows.groupBy("soc_code", "soc_title").agg(
        _sum0("uscis_initial_approvals_window").alias("approvals"),
        F.count_distinct("employer_name").alias("employers"),
    )
    order = [F.col("approvals").desc(), F.col("soc_code").asc_nulls_first(), F.col("soc_title").asc_nulls_first()]
    ranked = rank_top(per, order, k)
    return ranked.select(F.col("rank").cast("int"), "soc_code", "soc_title", "approvals", "employers")


def wage_level_mix(scored: DataFrame) -> DataFrame:
    """Count and unweighted mean level shares of lottery-subject rows; empty without such rows."""
    rows = scored.filter(F.col("branch") == F.lit("CAP_SUBJECT"))
    mix = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.avg(F.coalesce(f"pct_level_{d}", F.lit(0.0))).alias(f"avg_level_{d}") for d in (1, 2, 3, 4)],
    )
    return mix.filter(F.col("rows") > 0)


def top_by_realism(scored: DataFrame, profile: Profile = Profile()) -> DataFrame:
    """Three realism leader lists: subject in targets (20), exempt overall (20), exempt in targets (30)."""
    targets = profile.target_socs
    in_targets = F.col("soc_code").isin(*targets) if targets else F.lit(True)
    lists = (
        ("subject_target", (F.col("branch") == F.lit("CAP_SUBJECT")) & in_targets, 20),
        ("exempt_all", F.col("branch") == F.lit("CAP_EXEMPT"), 20),
        ("exempt_target", (F.col("branch") == F.lit("CAP_EXEMPT")) & in_targets, 30),
    )
    cols = [*MART_KEY, "sponsorship_realism", "uscis_initial_approvals_window", "lca_filings_window"]
    # Tag each row with every list it belongs to, then one windowed top-k per list.
    tags = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond, _ in lists]), lambda x: x.isNotNull()
    )
    tagged = scored.select(*cols, F.explode(tags).alias("list"))
    order = [realism_desc(), *key_asc()]
    ranked = rank_top(tagged, order, max(k for _, _, k in lists), partition=["list"])
    limit = F.lit(None).cast("int")
    for name, _, k in reversed(lists):
        limit = F.when(F.col("list") == F.lit(name), F.lit(k)).otherwise(limit)
    return ranked.filter(F.col("rank") <= limit).select("list", F.col("rank").cast("int"), *cols)


REASON_STAFFING = "Staffing/IT-consultancy pattern"
REASON_LOW_RATE = "Low initial approval rate"
REASON_LEVEL1 = "Mostly Level I filings (entry-wage)"


def red_flag_employers(scored: DataFrame, k: int = 20) -> DataFrame:
    """Flagged spellings with the most filings, their mean rate and level-1 share, and reasons."""
    per = red_flags(scored).groupBy("employer_name").agg(
        _sum0("lca_filings_window").alias("lca"),
        _sum0("uscis_initial_approvals_window").alias("approvals"),
        F.avg("initial_approval_rate").alias("ar"),
        F.avg("pct_level_1").alias("p1"),
        F.coalesce(F.bool_or("staffing_firm_flag"), F.lit(False)).alias("staff"),
    )
    reasons = F.concat_ws(
        " · ",
        F.when(F.col("staff"), F.lit(REASON_STAFFING)),
        F.when(F.col("ar").isNotNull() & (F.col("ar") != 0) & (F.col("ar") < 0.6), F.lit(REASON_LOW_RATE)),
        F.when(F.col("p1") >= 0.5, F.lit(REASON_LEVEL1)),
    )
    ranked = rank_top(per, [F.col("lca").desc(), F.col("employer_name").asc_nulls_first()], k)
    return ranked.select(
        F.col("rank").cast("int"), "employer_name", "lca", "approvals", "ar", "p1", "staff", reasons.alias("reasons")
    )


def _grouped_int(x: Column) -> Column:
    """Whole number with comma thousands separators."""
    return F.format_number(x, 0)


def display_columns(scored: DataFrame, profile: Profile = Profile()) -> DataFrame:
    """Export text for the flagship rows: money, percent, count and realism band.

    Rounding is half to even on the exact binary value (``format_number``),
    as in Python's string formatting.
    """
    rows = top_target_rows(scored, profile)
    wage = F.col("median_wage_filed")
    rate = F.col("initial_approval_rate")
    filings = F.col("lca_filings_window")
    real = F.col("sponsorship_realism")
    dash = F.lit(EM_DASH)
    band = F.when(real >= 0.5, F.lit("good")).when(real >= 0.25, F.lit("med")).when(real.isNotNull(), F.lit("low"))
    return rows.select(
        F.col("rank").cast("int"),
        F.when(wage.isNull(), dash).otherwise(F.concat(F.lit("$"), _grouped_int(wage))).alias("wage_text"),
        F.when(rate.isNull(), dash).otherwise(
            F.concat(F.bround(rate * 100, 0).cast("bigint").cast("string"), F.lit("%"))
        ).alias("rate_text"),
        F.when(filings.isNull(), dash).otherwise(_grouped_int(filings.cast("bigint"))).alias("filings_text"),
        F.when(real.isNull(), dash).otherwise(F.format_number(real, 2)).alias("realism_text"),
        band.alias("realism_band"),
    )


def report_tables(scored: DataFrame, profile: Profile = Profile()) -> dict[str, DataFrame]:
    """Every table of the summary report, by name."""
    return {
        "mart_profile": mart_profile(scored),
        "exempt_subcategory_shares": exempt_subcategory_shares(scored),
        "top_exempt_sponsors": top_exempt_sponsors(scored),
        "top_exempt_occupations": top_exempt_occupations(scored),
        "wage_level_mix": wage_level_mix(scored),
        "top_by_realism": top_by_realism(scored, profile),
        "red_flag_employers": red_flag_employers(scored),
    }
