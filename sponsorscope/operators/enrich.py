"""Enrichment of staged filings with employer key, group, metro and cap-exemption class.

Resolution runs on distinct values only: distinct employer names, distinct
employer keys and distinct worksite pairs. The per-name results are folded into
one name dimension, so each filing needs one join on the name and one on the
place. Both dimensions are far smaller than the filings; adaptive execution
broadcasts them when their measured size allows and otherwise shuffles with
skew splitting, so a single hot employer name does not land in one task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorscope.config import Rules
from sponsorscope.operators.cap_exempt import classify_cap_exempt
from sponsorscope.operators.geo import attach_metros
from sponsorscope.operators.resolve import alias_table, resolve_employers
from sponsorscope.operators.skew import hot_keys, split_hot_join

ENRICHED_COLUMNS = (
    "case_number", "employer_name", "employer_norm", "employer_group", "cbsa_code",
    "cap_exempt_subcategory", "cap_exempt_confidence", "soc_code", "soc_title", "naics_code",
    "fiscal_year", "wage_rate_annual", "pw_wage_level_digit", "worksite_city", "worksite_state",
)


@dataclass
class Enrichment:
    """The dimensions computed while enriching, reusable by the ledger jobs."""

    decisions: DataFrame
    metros: DataFrame
    classes: DataFrame
    aliases: DataFrame


def build_enrichment(
    staged: DataFrame,
    corporate_groups: DataFrame,
    review_ledger: DataFrame,
    metro_places: DataFrame,
    watchlists: DataFrame,
    institutions: DataFrame,
    nonprofits: DataFrame,
    rules: Rules = Rules(),
    keep: Callable[[DataFrame, str], DataFrame] = lambda rows, name: rows,
) -> Enrichment:
    """The dimensions of ``staged``. ``keep`` may store the name decisions and places, which several tables build on."""
    aliases = alias_table(corporate_groups)
    decisions = keep(resolve_employers(staged.select("employer_name"), aliases, review_ledger, rules), "employers")
    classes = classify_cap_exempt(decisions.select("employer_norm"), watchlists, institutions, nonprofits)
    metros = keep(attach_metros(staged.select("worksite_city", "worksite_state"), metro_places), "places")
    return Enrichment(decisions=decisions, metros=metros, classes=classes, aliases=aliases)


def name_dimension(enrichment: Enrichment) -> DataFrame:
    """One row per raw employer name: key, group (falling back to the key) and cap-exemption class."""
    return enrichment.decisions.join(enrichment.classes, "employer_norm", "left").select(
        "employer_name",
        "employer_norm",
        F.coalesce("employer_group", "employer_norm").alias("employer_group"),
        "cap_exempt_subcategory",
        "cap_exempt_confidence",
    )


def enrich_filings(staged: DataFrame, enrichment: Enrichment) -> DataFrame:
    """Every staged filing with employer key and group, metro and cap-exemption class.

    Same row count as the input. ``employer_group`` falls back to the key.
    Both lookups split off hot keys (a dominant employer or worksite) so no
    single task receives them whole.
    """
    names = name_dimension(enrichment).withColumnRenamed("employer_name", "_name")
    places = enrichment.metros.select(
        F.col("worksite_city").alias("_city"), F.col("worksite_state").alias("_state"), "cbsa_code"
    )
    rows = staged.select(*[c for c in ENRICHED_COLUMNS if c in staged.columns])
    hot_places = hot_keys(rows, ["worksite_city", "worksite_state"])
    # Null names and places are values of their own, so the joins are null-safe.
    joined = split_hot_join(rows, names, ["employer_name"], ["_name"])
    joined = split_hot_join(joined, places, ["worksite_city", "worksite_state"], ["_city", "_state"], hot_places)
    return joined.select(*ENRICHED_COLUMNS)
