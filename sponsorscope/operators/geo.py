"""Worksite places to metros through the place crosswalk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorscope.functions.text import normalize_city, normalize_state


def attach_metros(places: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Metro code per distinct ``(worksite_city, worksite_state)``; unmatched is null."""
    pairs = places.select("worksite_city", "worksite_state").distinct().select(
        "worksite_city",
        "worksite_state",
        normalize_city("worksite_city").alias("city_norm"),
        normalize_state("worksite_state").alias("state_norm"),
    )
    xwalk = crosswalk.select(
        F.col("city").alias("city_norm"), F.col("state").alias("state_norm"), "cbsa_code"
    ).dropDuplicates(["city_norm", "state_norm"])
    return pairs.join(xwalk, ["city_norm", "state_norm"], "left").select(
        "worksite_city", "worksite_state", "city_norm", "state_norm", "cbsa_code"
    )


def geo_review_queue(metros: DataFrame, ledger: DataFrame) -> DataFrame:
    """Unplaced worksite places not queued before, with their count of raw spellings."""
    unplaced = metros.filter(F.col("cbsa_code").isNull() & (F.col("city_norm") != F.lit("")))
    groups = unplaced.groupBy(F.col("city_norm").alias("city"), F.col("state_norm").alias("state")).agg(
        F.count(F.lit(1)).alias("spellings")
    )
    queued = ledger.filter(F.col("ledger") == F.lit("geo_review")).select(
        F.col("name").alias("city"), F.coalesce(F.col("state"), F.lit("")).alias("state")
    )
    return groups.join(queued, ["city", "state"], "left_anti").select(
        "city", "state", "spellings", F.lit("").alias("cbsa_decision")
    )
