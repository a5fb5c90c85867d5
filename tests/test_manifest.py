"""Header binding and change detection on made-up manifests."""

import datetime as dt

from sponsorscope.sources.manifest import changed_sources, filing_header_audit

SCHEMA = ("run_id int, file_name string, source string, fiscal_year int, bytes bigint, sha256 string, "
          "modified_at timestamp, fetched_at timestamp, headers array<string>")
T = dt.datetime(2026, 1, 1)


def test_header_audit(spark):
    rows = [
        (1, "a.xlsx", "lca", 2024, 1, "x", T, T,
         [" case_no ", "STATUS", "DECISION_DT", "EMPLOYER", "EMPLOYER_STATE", "WAGE_RATE_FROM", "WORK_CITY",
          "WORK_STATE", "SOC_CODE", "WAGE_UNIT_OF_PAY", "CASE_NUMBER", "PW_LEVEL", "WAGE_LEVEL"]),
        (1, "b.xlsx", "lca", 2021, 1, "y", T, T, ["CASE_NUMBER", "soc_code", "job_title"]),
        (1, "c.csv", "petitions", 2021, 1, "z", T, T, ["Employer"]),
    ]
    audit = {r["file_name"]: r for r in filing_header_audit(spark, spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(audit) == {"a.xlsx", "b.xlsx"}
    a = audit["a.xlsx"]
    assert a["mapping"]["case_number"] == "CASE_NUMBER"  # the first candidate wins over position
    assert a["mapping"]["pw_wage_level"] == "PW_LEVEL"
    assert a["missing_required"] == []
    assert a["missing_preferred"] == ["job_title", "naics_code", "pw_wage", "soc_title"]
    b = audit["b.xlsx"]
    assert b["mapping"] == {"case_number": "CASE_NUMBER", "soc_code": "soc_code", "job_title": "job_title"}
    assert b["missing_required"] == sorted(
        ["case_status", "decision_date", "employer_name", "employer_state", "wage_rate_from", "worksite_city",
         "worksite_state", "wage_unit_of_pay"])


def test_changed_sources(spark):
    rows = [
        (1, "a", "lca", 2024, 1, "h1", T, T, []), (1, "b", "lca", 2025, 1, "h2", T, T, []),
        (2, "a", "lca", 2024, 1, "h1", T, T, []), (2, "b", "lca", 2025, 1, "h3", T, T, []),
        (2, "c", "lca", 2026, 1, "h4", T, T, []), (2, "c", "lca", 2026, 1, "h4", T, T, []),
        (3, "A", "lca", 2024, 1, "h1", T, T, []), (3, "b", "lca", 2025, 1, "h3", T, T, []),
    ]
    m = spark.createDataFrame(rows, SCHEMA)
    got = {r["file_name"]: r["change"] for r in changed_sources(m).collect()}
    assert got == {"A": "new"}
    forced = {r["file_name"]: r["change"] for r in changed_sources(m, force=True).collect()}
    assert forced == {"A": "new", "b": "unchanged"}
    only_one_run = m.filter("run_id = 1")
    assert {r["change"] for r in changed_sources(only_one_run).collect()} == {"new"}
