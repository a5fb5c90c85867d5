"""Green-card certifications per corporate group, beside the group's wage filings.

Both sources name the same employers in their own spellings. All names are resolved
together, and each source is counted per name and window before it meets them, so
neither join sees single filings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sponsorscope.config import Rules, Windows
from sponsorscope.functions.parse import regime_label
from sponsorscope.operators.mart import in_filing_window
from sponsorscope.operators.resolve import alias_table, resolve_employers
from sponsorscope.operators.staging import is_certified, latest_releases


def stage_green_cards(cases: DataFrame) -> DataFrame:
    """Certified cases of each fiscal year's current workbook; repeated rows are kept."""
    return latest_releases(cases).filter(is_certified(F.col("case_status")))


def filings_per_name(filings: DataFrame, windows: Windows, count: str) -> DataFrame:
    """Filings in the window per employer spelling and regime: ``employer_name``, ``window_label`` and ``count``."""
    rows = in_filing_window(filings, windows)
    label = regime_label(F.col("fiscal_year"), windows.post_regime_fy).alias("window_label")
    return rows.groupBy("employer_name", label).agg(F.count("*").alias(count))


def green_cards_per_group(
    green_cards: DataFrame, filings: DataFrame, groups: DataFrame, ledger: DataFrame, windows: Windows = Windows(), rules: Rules = Rules()
) -> DataFrame:
    """Certifications per corporate group and regime window, and their ratio to wage filings with a wage.

    A name without a group is a group of its own; empty names are left out. Groups
    without a certification in a window are not listed there.
    """
    certified = filings_per_name(green_cards, windows, "perm_certifications_window")
    filed = filings_per_name(filings.filter(F.col("wage_rate_annual").isNotNull()), windows, "lca_filings_window")
    both = certified.unionByName(filed, allowMissingColumns=True)
    resolved = resolve_employers(both.select("employer_name"), alias_table(groups), ledger, rules).filter(F.col("employer_norm") != "")
    group = F.coalesce("employer_group", "employer_norm").alias("employer_group")
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    counts = both.join(resolved.select("employer_name", group), "employer_name").groupBy("employer_group", "window_label").agg(
        total("perm_certifications_window"), total("lca_filings_window")
    )
    return counts.filter(F.col("perm_certifications_window") > 0).withColumn(
        "perm_to_lca_ratio", ratio(F.col("perm_certifications_window"), F.col("lca_filings_window"))
    )


def ratio(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole)


def friendly_employers(per_group: DataFrame) -> DataFrame:
    """Corporate groups by green-card certifications over both regimes, most first."""
    sums = per_group.groupBy("employer_group").agg(
        F.sum("perm_certifications_window").alias("perm_certifications_window"), F.sum("lca_filings_window").alias("lca_filings_window")
    )
    share = ratio(F.col("perm_certifications_window"), F.col("lca_filings_window"))
    return sums.withColumn("perm_to_lca_ratio", share).orderBy(F.desc("perm_certifications_window"), "employer_group")
