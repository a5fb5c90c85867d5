"""Reading the landed tables of a source folder.

A source folder holds one Parquet dataset per table, named ``<table>.parquet``.
Optional sources that are missing act as empty tables with a declared schema;
a missing filings table is an error.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

REQUIRED_TABLES = ("lca_filings",)
DATED_TABLES = ("lca_filings", "uscis_petitions")

_TEXT = "string"
# Landed layouts of the sources that may be missing; a missing one reads as empty.
OPTIONAL_SCHEMAS: dict[str, str] = {
    "uscis_petitions": ", ".join(
        f"{c} {_TEXT}" for c in (
            "employer", "fiscal_year", "initial_approval", "initial_denial", "continuing_approval",
            "continuing_denial", "naics", "tax_id", "state", "city", "zip", "source_file",
        )
    ) + ", landed_at timestamp_ntz",
    "market_wages": ", ".join(
        f"{c} {_TEXT}" for c in (
            "area", "area_title", "occ_code", "occ_title", "tot_emp", "a_mean", "a_median", "a_pct10", "a_pct25",
            "a_pct75", "a_pct90",
        )
    ) + ", vintage int",
    "institutions": "unitid bigint, instnm string, ialias string, city string, stabbr string, control int, sector int",
    "perm_filings": ", ".join(
        f"{c} {_TEXT}" for c in (
            "case_number", "case_status", "received_date", "decision_date", "employer_name", "employer_state", "naics_code", "job_title",
            "soc_code", "soc_title", "wage_offer_from", "wage_offer_unit_of_pay", "worksite_city", "worksite_state", "source_file",
        )
    ) + ", fiscal_year int, landed_at timestamp_ntz",
    "api_responses": "response_id bigint, source string, request_key string, fetched_at timestamp_ntz, http_status int, body string",
    "layoff_pages": "page_id bigint, state string, url string, fetched_at timestamp_ntz, html string",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table; raises if it does not exist."""
    return spark.read.parquet(table_path(root, name))


def read_optional(spark: SparkSession, root: str, name: str, schema: StructType | str) -> DataFrame:
    """Read a table that may be absent; an absent table is an empty one of ``schema``."""
    try:
        return spark.read.parquet(table_path(root, name))
    except AnalysisException:
        if name in REQUIRED_TABLES:
            raise
        return spark.createDataFrame([], schema)


@dataclass
class Sources:
    """Lazy handle on the landed tables of one folder.

    With ``landed_before``, filings and petitions that landed from that time on are not seen.
    """

    spark: SparkSession
    root: str
    landed_before: str | None = None
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        cache = self.__dict__["_cache"]
        if name not in cache:
            if name in OPTIONAL_SCHEMAS:
                cache[name] = read_optional(self.spark, self.root, name, OPTIONAL_SCHEMAS[name])
            else:
                cache[name] = read_table(self.spark, self.root, name)
            if self.landed_before and name in DATED_TABLES:
                cache[name] = cache[name].filter(F.col("landed_at") < F.lit(self.landed_before).cast("timestamp_ntz"))
        return cache[name]
