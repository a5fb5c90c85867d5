"""Workbooks that land in parts, in revised releases and again. All rows are made up."""

import datetime as dt

from sponsorscope.streaming.filings import read_staged_stream, stage_batch, release_log

COLUMNS = "case_number string, case_status string, fiscal_year int, source_file string, landed_at timestamp_ntz"


def test_parts_revisions_and_replays(spark, tmp_path):
    path = str(tmp_path / "staged")
    columns = ["case_status", "wage_rate_from", "wage_unit_of_pay", "pw_wage", "pw_unit_of_pay", "pw_wage_level", "decision_date", "employer_name", "soc_code"]

    def land(batch: int, cases: list[str], status: str, file: str, day: int, year: int = 2024) -> None:
        rows = spark.createDataFrame([(c, status, year, file, dt.datetime(2025, 1, day)) for c in cases], COLUMNS)
        for name in columns[1:]:
            rows = rows.selectExpr("*", f"cast(null as string) {name}")
        stage_batch(rows, batch, path, release_log(path))

    cases = lambda: sorted(r["case_number"] for r in read_staged_stream(spark, path).collect())
    land(0, ["a", "b"], "Certified", "old.xlsx", 1)
    land(1, ["c"], "Certified", "old.xlsx", 1)
    land(2, ["z"], "Certified", "other.xlsx", 1, 2023)
    assert cases() == ["a", "b", "c", "z"]
    land(1, ["c"], "Certified", "old.xlsx", 1)
    assert cases() == ["a", "b", "c", "z"]
    land(3, ["d"], "Denied", "new.xlsx", 2)
    assert cases() == ["z"]
    land(4, ["e"], "Certified", "old.xlsx", 1)
    assert cases() == ["z"]
