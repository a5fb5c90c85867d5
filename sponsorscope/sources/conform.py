"""Reading drifting landed layouts into logical columns.

Yearly files rename their headers. A rule binds a logical column to candidate
headers with a match mode; the first matching rule candidate wins, the bound
columns are renamed and the rest dropped. A missing required column is an
error that names it and the headers seen.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class HeaderRule:
    """``mode``: 'regex' (anchored, on the trimmed upper-case header), 'search'
    (case-insensitive substring), 'exact' or 'prefix'."""

    logical: str
    candidates: tuple[str, ...]
    mode: str = "exact"
    required: bool = False


def _matches(rule: HeaderRule, candidate: str, header: str) -> bool:
    h = header.strip()
    if rule.mode == "regex":
        return re.fullmatch(candidate, h.upper()) is not None
    if rule.mode == "search":
        return candidate.lower() in h.lower()
    if rule.mode == "prefix":
        return h.startswith(candidate)
    return h == candidate


def bind_headers(headers: list[str], rules: list[HeaderRule]) -> dict[str, str]:
    """Logical name to physical header; raises if a required column has no header."""
    mapping: dict[str, str] = {}
    for rule in rules:
        for candidate in rule.candidates:
            hit = next((h for h in headers if _matches(rule, candidate, h)), None)
            if hit is not None:
                mapping[rule.logical] = hit
                break
    missing = [r.logical for r in rules if r.required and r.logical not in mapping]
    if missing:
        raise ValueError(f"missing required columns {missing}; headers seen: {headers}")
    return mapping


def conform_columns(df: DataFrame, rules: list[HeaderRule]) -> DataFrame:
    """The logical columns of one landed layout (absent optional ones as null text)."""
    mapping = bind_headers(df.columns, rules)
    return df.select(
        *[
            F.col(f"`{mapping[r.logical]}`").alias(r.logical) if r.logical in mapping
            else F.lit(None).cast("string").alias(r.logical)
            for r in rules
        ]
    )


def union_sources(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL by column name; columns missing from a frame are null, duplicates stay."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def scan_csv(spark: SparkSession, paths: list[str] | str, encoding: str = "UTF-8") -> DataFrame:
    """Headed CSV files read as text columns in the given encoding (UTF-8 or Latin-1).

    Every value stays text; typed columns come from the lenient parsers, so an
    unparsable value becomes null there instead of failing the read.
    """
    return spark.read.option("header", True).option("encoding", encoding).option("mode", "PERMISSIVE").csv(paths)


def read_yearly(spark: SparkSession, path_glob: str) -> DataFrame:
    """All yearly Parquet files of a source, columns aligned by name (absent ones null)."""
    return spark.read.option("mergeSchema", True).parquet(path_glob)
