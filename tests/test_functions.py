"""Column functions on hand-made vectors, including odd inputs."""

import datetime as dt

import pytest
from hypothesis import given, settings, strategies as st

from sponsorscope.functions import parse as P
from sponsorscope.functions.fuzzy import best_matches, lcs_length, token_sort_ratio
from sponsorscope.functions.text import normalize_city, normalize_employer, normalize_state


def _eval(spark, exprs, rows, schema):
    df = spark.createDataFrame(rows, schema)
    return [tuple(r) for r in df.select(*exprs).collect()]


def test_normalize_employer_examples(spark):
    names = ["Google LLC", "Meta Platforms, Inc.", "Smith & Jones LLC", "ACME DBA Roadrunner", None, "",
             "  Tessaly Bank N.A. ", "Infosys Limited", "The Boston Consulting Group, Inc.", "Université de X"]
    got = [r[0] for r in _eval(spark, [normalize_employer("n")], [(n,) for n in names], "n string")]
    assert got == ["GOOGLE", "META PLATFORMS", "SMITH AND JONES", "ACME ROADRUNNER", "", "", "TESSALY BANK N A",
                   "INFOSYS LIMITED", "THE BOSTON CONSULTING", "UNIVERSIT DE X"]


def test_normalize_employer_is_idempotent(spark):
    names = ["Smith & Co. Holdings USA", "A & B", "x.y.z corp", "Foo\tBar  Inc"]
    once = [r[0] for r in _eval(spark, [normalize_employer("n")], [(n,) for n in names], "n string")]
    twice = [r[0] for r in _eval(spark, [normalize_employer("n")], [(n,) for n in once], "n string")]
    assert once == twice


def test_places(spark):
    rows = [("McLean", "va"), ("Washington", "District of Columbia"), ("Seattle", "Wash"), ("X", "D.C."), (None, None)]
    got = _eval(spark, [normalize_city("c"), normalize_state("s")], rows, "c string, s string")
    assert got == [("MCLEAN", "VA"), ("WASHINGTON", "DC"), ("SEATTLE", "WA"), ("X", "D C"), ("", "")]


def test_annualize(spark):
    rows = [("50", "Hour"), ("2000", "Week"), ("100000", "Year"), ("100", "Decade"), ("85,000", "Year"),
            ("42.50", " hour "), ("5000", None), ("5000", ""), (None, "Year"), ("$50", "Hour"), (" 10", "Year"),
            ("3000", "Bi-Weekly"), ("7000", "MONTH"), ("-5", "Y")]
    got = [r[0] for r in _eval(spark, [P.annualize_wage("w", "u")], rows, "w string, u string")]
    assert got == [104000.0, 104000.0, 100000.0, None, None, 88400.0, 5000.0, None, None, None, None, 78000.0,
                   84000.0, -5.0]


def test_pay_unit_is_cleaned_once(spark):
    assert str(P.pay_unit_factor("unit")).count("regexp_replace") == 1
    units = {name: factor for names, factor in P.PAY_UNIT_FACTORS for name in names} | {"": None, "Fortnight": None, None: None}
    df = spark.createDataFrame([(u, f" {u.lower()}\t" if u else u) for u in units], "unit string, text string")
    assert {r[0]: r[1] for r in df.select("unit", P.pay_unit_factor("text")).collect()} == units


def test_equal_texts_are_matched_once(spark):
    texts = spark.createDataFrame([("acme labs",), ("other",), ("acme labs",), (None,), (None,)], "text string").repartition(5)
    rows = best_matches(texts, "text", [("labs acme", "Acme", 0), ("zzz", "Z", 1)]).collect()
    assert sorted((r["text"] or "", r["match_value"], r["score"]) for r in rows)[1] == ("acme labs", "Acme", 100.0)
    assert len(rows) == 3


def test_wage_level_digit(spark):
    rows = [("II",), ("Level II",), ("IV",), ("3",), ("LEVEL II",), ("level iii",), ("N/A",), (None,), ("I",)]
    got = [r[0] for r in _eval(spark, [P.wage_level_digit("l")], rows, "l string")]
    assert got == ["2", "2", "4", "3", "V", None, None, None, "1"]


def test_counts_and_suppressed(spark):
    rows = [("1,250",), (" 42 ",), ("",), (None,), ("12d",), ("*",), ("#",), ("**",), ("1,234.5",)]
    got = _eval(spark, [P.parse_count("x"), P.parse_suppressed("x")], rows, "x string")
    assert got == [(1250, 1250.0), (42, 42.0), (None, None), (None, None), (None, None), (None, None),
                   (None, None), (None, None), (None, 1234.5)]


def test_decision_timestamp(spark):
    rows = [("2024-03-05",), ("2025-02-23 23:35:39.000000",), ("1/5/2024",), ("01/05/24",), ("N/A",), (None,),
            ("2023-02-30",), ("2024-03-05 10:11:12",)]
    got = [r[0] for r in _eval(spark, [P.parse_decision_timestamp("d")], rows, "d string")]
    assert got == [dt.datetime(2024, 3, 5), dt.datetime(2025, 2, 23, 23, 35, 39), dt.datetime(2024, 1, 5), None,
                   None, None, None, dt.datetime(2024, 3, 5, 10, 11, 12)]


def test_notice_dates(spark):
    rows = [("2025-04-01",), (" 08/22/24 ",), ("1/27/2026",), ("March 4, 2025",), ("Mar 4, 2025",), ("TBD",),
            ("12/31/69",), ("1/1/68",), ("Sept 4, 2025",)]
    got = [r[0] for r in _eval(spark, [P.parse_date_any("d")], rows, "d string")]
    assert got == [dt.date(2025, 4, 1), dt.date(2024, 8, 22), dt.date(2026, 1, 27), dt.date(2025, 3, 4),
                   dt.date(2025, 3, 4), None, dt.date(1969, 12, 31), dt.date(2068, 1, 1), None]


def test_first_integer_and_year(spark):
    rows = [("approx. 1,250",), ("6 (revised)",), ("",), ("FY2023",), ("2023 ",)]
    got = _eval(spark, [P.first_integer("x"), P.first_year("x")], rows, "x string")
    assert got == [(1250, None), (6, None), (None, None), (2023, 2023), (2023, 2023)]


# Scores logged by earlier matching runs: name, alias, truncated score.
RECORDED_SCORES = [
    ("BRAIN", "BAIN", 88), ("THE BOSTON CONSULTING", "BOSTON CONSULTING", 89),
    ("GOLDMAN SACHS AND", "GOLDMAN SACHS BANK", 91), ("BUXTON CONSULTING", "BOSTON CONSULTING", 88),
    ("ALPHAPET", "ALPHABET", 87), ("JPMORGAN CHASE AND", "JPMORGAN CHASE", 87),
    ("JOHNS HOPKINS UNIVERSITY APPLIED PHYSICS LABORATORY", "JOHNS HOPKINS APPLIED PHYSICS LABORATORY", 87),
    ("MACROSOFT", "MICROSOFT", 88), ("AMAZON COM CA", "AMAZON COM", 86), ("BSQUARE", "SQUARE", 92),
    ("DELTA CONSULTING", "DELOITTE CONSULTING", 85), ("PMSQUARE", "SQUARE", 85), ("A SQUARE", "SQUARE", 85),
    ("BRATHON CONSULTING", "BOSTON CONSULTING", 85),
]


@pytest.mark.parametrize("name,alias,score", RECORDED_SCORES)
def test_recorded_scores(name, alias, score):
    assert int(token_sort_ratio(name, alias)) == score


def _lcs_table(a, b):
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ca == cb else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ABC D", max_size=40), st.text(alphabet="ABC D", max_size=40))
def test_bit_parallel_lcs_matches_table(a, b):
    assert lcs_length(a, b) == _lcs_table(a, b)
