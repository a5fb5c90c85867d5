"""Conforming drifting layouts, CSV encodings and by-name unions."""

import pytest

from sponsorscope.sources.conform import (
    HeaderRule, bind_headers, conform_columns, read_yearly, scan_csv, union_sources,
)

RULES = [
    HeaderRule("employer", ("Employer",), "search", True),
    HeaderRule("initial_approval", (r"INITIAL\s+APPROVALS?",), "regex", True),
    HeaderRule("initial_denial", ("Initial Denial",), "exact", True),
    HeaderRule("fiscal_year", ("Fiscal",), "prefix"),
]


def test_bind_and_conform(spark):
    headers = ["Fiscal Year", "Employer (Petitioner) Name", " Initial Approval ", "Initial Denial", "Tax ID"]
    assert bind_headers(headers, RULES) == {
        "employer": "Employer (Petitioner) Name", "initial_approval": " Initial Approval ",
        "initial_denial": "Initial Denial", "fiscal_year": "Fiscal Year",
    }
    df = spark.createDataFrame([("2023", "ACME", "3", "1", "9")], headers)
    assert conform_columns(df, RULES).collect()[0].asDict() == {
        "employer": "ACME", "initial_approval": "3", "initial_denial": "1", "fiscal_year": "2023",
    }
    old = spark.createDataFrame([("ACME", "3", "1")], ["Employer", "Initial Approval", "Initial Denial"])
    assert conform_columns(old, RULES).collect()[0]["fiscal_year"] is None
    with pytest.raises(ValueError, match="initial_denial"):
        bind_headers(["Employer", "Initial Approval"], RULES)


def test_csv_encodings_and_union(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes("name,city\nUniversité X,Montréal\n".encode("latin-1"))
    (tmp_path / "b.csv").write_bytes("name,city\nÉcole Y,Québec\n".encode("utf-8"))
    a = scan_csv(spark, str(tmp_path / "a.csv"), "ISO-8859-1")
    b = scan_csv(spark, str(tmp_path / "b.csv"), "UTF-8")
    assert [r["name"] for r in a.collect()] == ["Université X"]
    u = union_sources([a, b.withColumnRenamed("city", "town")])
    assert sorted(u.columns) == ["city", "name", "town"] and u.count() == 2


def test_read_yearly_aligns_by_name(spark, tmp_path):
    spark.createDataFrame([(1, "x")], "a int, b string").write.parquet(str(tmp_path / "fy=2023"))
    spark.createDataFrame([(2, 3.5)], "a int, c double").write.parquet(str(tmp_path / "fy=2024"))
    rows = read_yearly(spark, str(tmp_path)).orderBy("a").collect()
    assert [(r["a"], r["b"], r["c"], r["fy"]) for r in rows] == [(1, "x", None, 2023), (2, None, 3.5, 2024)]
