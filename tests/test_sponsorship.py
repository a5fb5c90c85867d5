"""Similarity join, green-card counts, header-bound workbooks and the joined questions, on small made-up rows."""

import datetime as dt
import random

import pytest
from sponsorscope.operators.green_card import green_cards_per_group
from sponsorscope.sources.manifest import FILING_HEADER_RULES
from sponsorscope.sources.workbooks import LOGICAL, bind_cells, header_positions, left_out

GROUPS = "group_id int, canonical string, aliases array<string>"
LEDGER = "seq bigint, ledger string, name string, decision string"


def test_green_cards_per_group(spark):
    groups = spark.createDataFrame([(1, "ACME GROUP", ["Acme", "Apex"])], GROUPS)
    cards = spark.createDataFrame([("Acme Inc", 2024), ("APEX LLC", 2025), ("Apex", 2025), ("Solo", 2023), ("Solo", 2020), (None, 2024)], "employer_name string, fiscal_year int")
    filings = spark.createDataFrame([("Acme", 2025, 1.0), ("Acme", 2025, None), ("Other", 2024, 1.0)], "employer_name string, fiscal_year int, wage_rate_annual double")
    got = sorted(tuple(r) for r in green_cards_per_group(cards, filings, groups, spark.createDataFrame([], LEDGER)).collect())
    assert got == [("ACME GROUP", "FY2025+", 2, 1, 2.0), ("ACME GROUP", "pre-FY2025", 1, 0, None), ("SOLO", "pre-FY2025", 1, 0, None)]


def test_headers_bind_in_any_order(spark):
    required = [candidates[-1] for _, candidates, need in FILING_HEADER_RULES if need == "required"]
    shuffled = ["NOTES", *[f" {h.lower()} " for h in reversed(required)]]
    entries = [(1, "a.xlsx", "lca", 2024, ["OLD"]), (2, "a.xlsx", "lca", 2024, shuffled), (2, "b.xlsx", "lca", 2025, required[1:]), (2, "c.xlsx", "other", 2025, required)]
    manifest = spark.createDataFrame(entries, "run_id int, file_name string, source string, fiscal_year int, headers array<string>")
    rows = [(["-", *reversed([f"v{i}" for i in range(len(required))])], 2024, "a.xlsx"), (["x"], 2025, "b.xlsx"), (None, 2025, "c.xlsx")]
    cells = spark.createDataFrame([(*r, dt.datetime(2025, 1, 1)) for r in rows], "cells array<string>, fiscal_year int, source_file string, landed_at timestamp_ntz")
    positions = header_positions(spark, manifest)
    (row,) = bind_cells(cells, positions).collect()
    names = [logical for logical, _, need in FILING_HEADER_RULES if need == "required"]
    assert [row[n] for n in names] == [f"v{i}" for i in range(len(required))]
    assert all(row[n] is None for n in LOGICAL if n not in names)
    assert {r["source_file"]: r["missing_required"] for r in left_out(cells, positions).collect()} == {"b.xlsx": ["case_number"], "c.xlsx": None}
