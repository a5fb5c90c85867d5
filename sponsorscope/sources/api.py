"""Saved API responses flattened into tables with ``from_json`` and ``explode``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, IntegerType, LongType, MapType, StringType, StructField, StructType,
)

from sponsorscope.functions.text import normalize_employer, strip_ws

NONPROFIT_BODY = StructType(
    [
        StructField("total_results", LongType()),
        StructField(
            "organizations",
            ArrayType(
                StructType(
                    [
                        StructField("ein", StringType()),
                        StructField("name", StringType()),
                        StructField("ntee_code", StringType()),
                        StructField("subsection_code", StringType()),
                        StructField("state", StringType()),
                        StructField("city", StringType()),
                    ]
                )
            ),
        ),
    ]
)

COMPANY_BODY = MapType(
    StringType(),
    StructType(
        [
            StructField("cik_str", StringType()),
            StructField("ticker", StringType()),
            StructField("title", StringType()),
        ]
    ),
)

SERIES_BODY = StructType(
    [
        StructField("status", StringType()),
        StructField(
            "Results",
            StructType(
                [
                    StructField(
                        "series",
                        ArrayType(
                            StructType(
                                [
                                    StructField("seriesID", StringType()),
                                    StructField(
                                        "data",
                                        ArrayType(
                                            StructType(
                                                [
                                                    StructField("year", StringType()),
                                                    StructField("period", StringType()),
                                                    StructField("value", StringType()),
                                                ]
                                            )
                                        ),
                                    ),
                                ]
                            )
                        ),
                    )
                ]
            ),
        ),
    ]
)

NONPROFIT_SCHEMA = StructType(
    [
        StructField("employer_norm", StringType()),
        StructField("propublica_ein", LongType()),
        StructField("propublica_name", StringType()),
        StructField("ntee_code", StringType()),
        StructField("subsection_code", IntegerType()),
        StructField("state", StringType()),
        StructField("city", StringType()),
        StructField("propublica_confidence", StringType()),
    ]
)


def _whole_number(text):
    t = strip_ws(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+(\.0*)?\z"), F.regexp_extract(t, r"^([+-]?[0-9]+)", 1).try_cast("bigint"))


def nonprofit_lookups(responses: DataFrame) -> DataFrame:
    """One enrichment row per searched employer key, from the first candidate.

    Among several responses for one key the latest ``fetched_at`` (then the
    highest ``response_id``) is used. Confidence: HIGH when the candidate's
    normalised name equals the key, MEDIUM when it starts with the key's first
    ten characters, else LOW. No candidate gives nulls.
    """
    rows = responses.filter(
        (F.col("source") == F.lit("nonprofit_search"))
        & (F.col("http_status") == F.lit(200))
        & (F.length(strip_ws(F.col("request_key"))) > 0)
    ).select(
        normalize_employer("request_key").alias("employer_norm"), "fetched_at", "response_id", "body"
    )
    latest = rows.groupBy("employer_norm").agg(
        F.max_by("body", F.struct("fetched_at", "response_id")).alias("body")
    )
    top = latest.select(
        "employer_norm",
        F.try_element_at(F.from_json("body", NONPROFIT_BODY).getField("organizations"), F.lit(1)).alias("o"),
    )
    cand_norm = normalize_employer(F.col("o.name"))
    key = F.col("employer_norm")
    confidence = (
        F.when(F.col("o").isNull(), F.lit(None))
        .when(cand_norm == key, F.lit("HIGH"))
        .when(cand_norm.startswith(F.substring(key, 1, 10)), F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )
    return top.select(
        "employer_norm",
        _whole_number(F.col("o.ein")).alias("propublica_ein"),
        F.col("o.name").alias("propublica_name"),
        F.col("o.ntee_code").alias("ntee_code"),
        _whole_number(F.col("o.subsection_code")).cast("int").alias("subsection_code"),
        F.col("o.state").alias("state"),
        F.col("o.city").alias("city"),
        confidence.alias("propublica_confidence"),
    )


def company_tickers(responses: DataFrame) -> DataFrame:
    """One row per listed company of the saved company-ticker responses."""
    rows = responses.filter(
        (F.col("source") == F.lit("company_tickers")) & (F.col("http_status") == F.lit(200))
    )
    entries = rows.select(
        "response_id", F.explode(F.from_json("body", COMPANY_BODY)).alias("entry_key", "v")
    )
    return entries.select(
        "response_id",
        "entry_key",
        _whole_number(F.col("v.cik_str")).alias("cik"),
        F.col("v.ticker").alias("ticker"),
        F.col("v.title").alias("title"),
        normalize_employer(F.col("v.title")).alias("employer_norm"),
    )


def _series_status(responses: DataFrame) -> DataFrame:
    return responses.filter(F.col("source") == F.lit("bls_series")).select(
        "response_id", "fetched_at", F.from_json("body", SERIES_BODY).alias("j")
    )


def series_observations(responses: DataFrame) -> DataFrame:
    """Long table of labour-statistics observations from successful responses only."""
    ok = _series_status(responses).filter(F.col("j.status") == F.lit("REQUEST_SUCCEEDED"))
    series = ok.select("response_id", "fetched_at", F.explode("j.Results.series").alias("s"))
    obs = series.select("response_id", "fetched_at", F.col("s.seriesID").alias("series_id"), F.explode("s.data").alias("d"))
    value = strip_ws(F.col("d.value"))
    return obs.select(
        "response_id",
        "series_id",
        _whole_number(F.col("d.year")).cast("int").alias("year"),
        F.col("d.period").alias("period"),
        F.when(value.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"), value.try_cast("double")).alias("value"),
        "fetched_at",
    )


def rejected_series_responses(responses: DataFrame) -> DataFrame:
    """Series responses whose status is not a success: ``response_id, status``."""
    parsed = _series_status(responses)
    return parsed.filter(
        F.col("j.status").isNull() | (F.col("j.status") != F.lit("REQUEST_SUCCEEDED"))
    ).select("response_id", F.col("j.status").alias("status"))
