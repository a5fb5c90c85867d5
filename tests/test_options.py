"""Occupation codes without suffix, and approvals counted once."""

from sponsorscope.operators.staging import with_canonical_soc
from sponsorscope.plans import jobs
from sponsorscope.plans.insights import wage_gap_within_level
from sponsorscope.plans.views import metro_approvals


def test_canonical_soc(spark):
    codes = ["15-1252.00", "15-1252", "15-1252.00\n", "151252.00", "", None]
    got = with_canonical_soc(spark.createDataFrame([(c,) for c in codes], "soc_code string"))
    assert [r[0] for r in got.collect()] == ["15-1252", "15-1252", "15-1252.00\n", "151252.00", "", None]


def test_canonical_codes_reach_the_targets(spark, sf0001):
    rows = jobs.canonical_top_targets(spark, sf0001).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert not any("." in r["soc_code"] for r in rows)
    assert len(rows) >= jobs.personal_top_targets(spark, sf0001).count()


def test_approvals_count_once_per_employer(spark):
    scored = spark.createDataFrame(
        [
            # Two spellings of one employer carry the same petition totals.
            ("47900", "15-2031", "ACME", "pre", 3, 10),
            ("47900", "15-2031", "ACME", "pre", 2, 10),
            ("47900", "15-2031", "ACME", "post", 1, 4),
            ("47900", "15-2031", "OTHER", "pre", 1, None),
            (None, "15-2031", "OTHER", "pre", 1, None),
            ("47900", "99-9999", "ACME", "pre", 5, 10),
        ],
        "cbsa_code string, soc_code string, employer_norm string, window_label string, lca_filings_window long, uscis_initial_approvals_window long",
    )
    assert {tuple(r) for r in metro_approvals(scored).collect()} == {("47900", "15-2031", 7, 14, 2), (None, "15-2031", 1, 0, 1)}


def test_wage_gap_within_level(spark):
    filing = lambda wage, level, norm="ACME", year=2024: ("Acme", norm, "ACME GROUP", "47900", "15-2031", year, wage, level)
    enriched = spark.createDataFrame(
        [
            filing(100.0, "1"), filing(130.0, "1"), filing(150.0, "1"), filing(200.0, "4"),
            # Left out: no level, no wage, no employer key, outside the window.
            filing(1.0, None), filing(None, "1"), filing(1.0, "1", ""), filing(1.0, "1", year=2010),
        ],
        "employer_name string, employer_norm string, employer_group string, cbsa_code string, soc_code string, fiscal_year int, "
        "wage_rate_annual double, pw_wage_level_digit string",
    )
    market = spark.createDataFrame(
        [("47900", "15-2031", 90.0, 110.0, 140.0, None)],
        "cbsa_code string, soc_code string, oews_p10 double, oews_p25 double, oews_median_wage double, oews_p75 double",
    )
    got = wage_gap_within_level(enriched, market).select(
        "wage_level", "filings", "median_wage_filed", "market_wage_band", "wage_gap_within_level"
    )
    assert {tuple(r) for r in got.collect()} == {("1", 3, 130.0, 90.0, 40.0), ("4", 1, 200.0, None, None)}
