"""Fact table at employer-spelling, metro, occupation and regime-window grain.

Both sides are aggregated before they are joined, so the join sees one row per
grain on the left and one per employer key and window on the right. Every
aggregate here is decomposable or, for the exact median, keeps counts per
distinct wage value (Spark's percentile buffer), so map-side partial
aggregation absorbs hot employers before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorscope.config import Windows
from sponsorscope.functions.parse import regime_label

MART_KEY = ("employer_name", "employer_norm", "employer_group", "cbsa_code", "soc_code", "window_label")

MART_COLUMNS = (
    "employer_name", "employer_norm", "employer_group", "cbsa_code", "soc_code", "soc_title",
    "naics_code", "cap_exempt_subcategory", "cap_exempt_confidence", "window_label",
    "lca_filings_window", "median_wage_filed", "pct_level_1", "pct_level_2", "pct_level_3",
    "pct_level_4", "uscis_initial_approvals_window", "uscis_initial_denials_window",
    "uscis_continuing_approvals_window", "initial_approval_rate", "oews_median_wage", "oews_p10",
    "oews_p25", "oews_p75", "wage_gap_gross",
)


def in_filing_window(df: DataFrame, windows: Windows) -> DataFrame:
    lo, hi = windows.filing_years()
    return df.filter(F.col("fiscal_year").between(lo, hi))


def in_petition_window(df: DataFrame, windows: Windows) -> DataFrame:
    lo, hi = windows.petition_years()
    return df.filter(F.col("fiscal_year").between(lo, hi))


def fiscal_window_summary(staged_filings: DataFrame, staged_petitions: DataFrame, windows: Windows) -> DataFrame:
    """Rows per fiscal year of each staged source and whether the year is in its window."""
    f_lo, f_hi = windows.filing_years()
    p_lo, p_hi = windows.petition_years()

    def per_year(df: DataFrame, source: str, lo: int, hi: int) -> DataFrame:
        return df.groupBy("fiscal_year").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(source).alias("source"),
            F.col("fiscal_year").cast("int").alias("fiscal_year"),
            "rows",
            F.coalesce(F.col("fiscal_year").between(lo, hi), F.lit(False)).alias("in_window"),
        )

    return per_year(staged_filings, "filings", f_lo, f_hi).unionByName(
        per_year(staged_petitions, "petitions", p_lo, p_hi)
    )


def mart_filings(enriched: DataFrame, windows: Windows) -> DataFrame:
    """Enriched filings that feed the fact table, labelled with their regime window."""
    rows = in_filing_window(enriched, windows).filter(
        F.col("wage_rate_annual").isNotNull() & (F.col("employer_norm") != F.lit(""))
    )
    return rows.withColumn("window_label", regime_label(F.col("fiscal_year"), windows.post_regime_fy))


def aggregate_filings(enriched: DataFrame, windows: Windows = Windows()) -> DataFrame:
    """Filing count, exact median wage, level shares and descriptive maxima per mart grain."""
    n = F.count("*")
    level = F.col("pw_wage_level_digit")
    return mart_filings(enriched, windows).groupBy(*MART_KEY).agg(
        F.coalesce(F.max("soc_title"), F.lit("Unknown")).alias("soc_title"),
        F.coalesce(F.max("naics_code"), F.lit("")).alias("naics_code"),
        F.coalesce(F.max("cap_exempt_subcategory"), F.lit("NONE")).alias("cap_exempt_subcategory"),
        F.coalesce(F.max("cap_exempt_confidence"), F.lit("HIGH")).alias("cap_exempt_confidence"),
        n.alias("lca_filings_window"),
        # Exact median: the percentile buffer keeps one count per distinct wage.
        F.percentile("wage_rate_annual", 0.5).alias("median_wage_filed"),
        *[(F.count_if(level == str(d)) / n).alias(f"pct_level_{d}") for d in (1, 2, 3, 4)],
    )


def aggregate_petitions(staged_petitions: DataFrame, windows: Windows = Windows()) -> DataFrame:
    """Petition decisions per employer key and regime window, with the window approval rate.

    The rate's divisor only counts rows with both counts present, so a row with
    a missing denial count adds to the numerator alone.
    """
    rows = in_petition_window(staged_petitions, windows).filter(F.col("employer_norm") != F.lit(""))
    rows = rows.withColumn("window_label", regime_label(F.col("fiscal_year"), windows.post_regime_fy))
    a, d = F.col("initial_approval"), F.col("initial_denial")
    divisor = F.sum(F.when(a.isNotNull() & d.isNotNull(), a + d))
    return rows.groupBy("employer_norm", "window_label").agg(
        F.sum(a).alias("uscis_initial_approvals_window"),
        F.sum(d).alias("uscis_initial_denials_window"),
        F.sum("continuing_approval").alias("uscis_continuing_approvals_window"),
        F.when(divisor > 0, F.sum(a).cast("double") / divisor.cast("double")).alias("initial_approval_rate"),
    )


def build_mart_fact(filing_agg: DataFrame, petition_agg: DataFrame, market_wages: DataFrame) -> DataFrame:
    """Join filing aggregates with petition outcomes and market wages.

    An employer's petition totals repeat on each of its spelling, metro and
    occupation rows. A null metro matches no market wage.
    """
    wages = market_wages.select("cbsa_code", "soc_code", "oews_median_wage", "oews_p10", "oews_p25", "oews_p75")
    fact = filing_agg.join(petition_agg, ["employer_norm", "window_label"], "left").join(
        wages, ["cbsa_code", "soc_code"], "left"
    )
    fact = fact.withColumn("wage_gap_gross", F.col("median_wage_filed") - F.col("oews_median_wage"))
    return fact.select(*MART_COLUMNS)
