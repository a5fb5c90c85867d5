"""Versioned tables, carried decisions and row-count snapshots. Names and counts are made up."""

import datetime as dt

import pytest

from sponsorscope.operators.resolve import alias_table
from sponsorscope.plans.history import SNAPSHOT, MatchRuns, row_count_alerts

LEDGER = "seq bigint, ledger string, name string, state string, decision string, tier string, score int, recorded_at timestamp_ntz"


def _years(table, version=None):
    return sorted((r["year"], r["n"]) for r in table.read(version).collect())


def test_second_run_reuses_recorded_decisions(spark, tmp_path):
    groups = spark.createDataFrame([(1, "MICROSOFT", ["Microsoft Corp"])], "group_id int, canonical string, aliases array<string>")
    ledger = spark.createDataFrame([(7, "employer_match", "OLDCO", None, "OLD GROUP", "manual", None, None)], LEDGER)
    runs = MatchRuns(spark, alias_table(groups), ledger, str(tmp_path / "ledger"))
    names = spark.createDataFrame([("Microsoft Inc",), ("Microsofts",), ("Oldco",), ("Quite Different",), (None,)], "employer_name string")
    tiers = lambda rows: {r["employer_norm"]: (r["tier"], r["employer_group"]) for r in rows.collect() if r["employer_norm"]}
    first, recorded = runs.run(names)
    assert {r["employer_norm"] for r in recorded.collect()} == {n for n, (tier, _) in tiers(first).items() if tier in ("exact_alias", "token_sort_auto")}
    second, again = runs.run(names)
    assert again.isEmpty()
    assert tiers(second)["MICROSOFT"] == ("prior_decision", "MICROSOFT") and tiers(second)["OLDCO"] == ("prior_decision", "OLD GROUP")
    assert [r["seq"] for r in runs.known().collect()][0] == 7 and runs.known().select("seq").distinct().count() == runs.known().count()


def test_row_count_alerts(spark):
    before, now = dt.date(2025, 9, 1), dt.date(2026, 6, 1)
    rows = [(before, "same", 100), (now, "same", 120), (before, "grown", 100), (now, "grown", 121), (before, "gone", 9), (now, "new", 1), (now, "none", 0)]
    got = {r["table_name"]: (r["change"], r["alert"]) for r in row_count_alerts(spark.createDataFrame(rows, SNAPSHOT), before, now).collect()}
    assert got["same"] == (pytest.approx(0.2), False) and got["grown"] == (pytest.approx(0.21), True)
    assert got["gone"] == (-1, True) and got["new"] == (None, True) and got["none"] == (None, False)
