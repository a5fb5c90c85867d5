"""Scoring formulas on hand-built mart rows."""

import pytest
from pyspark.sql import functions as F

from sponsorscope.operators.scoring import score_mart
from sponsorscope.plans import views

SCHEMA = (
    "employer_name string, employer_norm string, employer_group string, cbsa_code string, soc_code string, "
    "soc_title string, naics_code string, cap_exempt_subcategory string, cap_exempt_confidence string, "
    "window_label string, lca_filings_window bigint, median_wage_filed double, pct_level_1 double, "
    "pct_level_2 double, pct_level_3 double, pct_level_4 double, uscis_initial_approvals_window bigint, "
    "uscis_initial_denials_window bigint, uscis_continuing_approvals_window bigint, initial_approval_rate double, "
    "oews_median_wage double, oews_p10 double, oews_p25 double, oews_p75 double, wage_gap_gross double"
)


def row(name, cbsa, soc, naics, sub, window, n, wage, levels, a, d, rate, oews):
    return (name, name, name, cbsa, soc, "t", naics, sub, "HIGH", window, n, wage, *levels, a, d, 0, rate, oews,
            None, None, None, None if oews is None else wage - oews)


def mart(spark):
    rows = [
        row("BROOKINGS INSTITUTION", "47900", "19-3011", "813920", "AFFILIATED_NONPROFIT", "pre-FY2025", 1, 85000.0,
            (0.0, 1.0, 0.0, 0.0), 6, 1, 6 / 7, 125000.0),
        row("MICROSOFT", "42660", "15-2031", "541512", "NONE", "FY2025+", 1, 165000.0, (0.0, 0.0, 1.0, 0.0), 1500,
            80, 1500 / 1580, 135000.0),
        row("INFOSYS", "35620", "13-1111", "541512", "NONE", "FY2025+", 1, 75000.0, (1.0, 0.0, 0.0, 0.0), 3500, 800,
            3500 / 4300, 95000.0),
        row("JOHNS HOPKINS UNIVERSITY", "12580", "19-3011", "611310", "HIGHER_ED", "pre-FY2025", 1, 92000.0,
            (0.0, 1.0, 0.0, 0.0), 90, 5, 90 / 95, 105000.0),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_scored_rows_match_worked_values(spark):
    # INFOSYS is a named staffing firm in this made-up list.
    scored = score_mart(mart(spark), ["INFOSYS"]).orderBy("employer_name").collect()
    got = {r["employer_name"]: r for r in scored}
    expect = {
        "BROOKINGS INSTITUTION": ("CAP_EXEMPT", False, 0.857143, 0.865714, "MEDIUM"),
        "MICROSOFT": ("CAP_SUBJECT", False, 0.484177, 0.682880, "HIGH"),
        "INFOSYS": ("CAP_SUBJECT", True, 0.041512, 0.468680, "HIGH"),
        "JOHNS HOPKINS UNIVERSITY": ("CAP_EXEMPT", False, 0.947368, 0.806316, "HIGH"),
    }
    for name, (branch, staff, real, personal, tier) in expect.items():
        r = got[name]
        assert (r["branch"], r["staffing_firm_flag"], r["evidence_tier"]) == (branch, staff, tier)
        assert r["sponsorship_realism"] == pytest.approx(real, abs=1e-6)
        assert r["personal_score"] == pytest.approx(personal, abs=1e-6)


def test_view_sizes(spark):
    scored = score_mart(mart(spark), ["INFOSYS"])
    sizes = {name: df.count() for name, df in views.all_views(scored).items()}
    assert sizes == {
        "ranked_employers_capexempt": 2, "ranked_employers_capsubject": 2, "metro_heatmap": 4, "role_trends": 3,
        "cap_exempt_targets": 2, "red_flags": 0, "green_card_friendly_employers": 0, "personal_top_targets": 1,
        "timing_calendar": 4,
    }


@pytest.mark.parametrize(
    "approvals,filings,tier",
    [(30, 50, "HIGH"), (5, 10, "MEDIUM"), (None, 1, "LOW"), (0, 1, "LOW"), (5, 20, "HIGH"), (2, 5, "MEDIUM"), (1, 1, "LOW")],
)
def test_evidence_tiers(spark, approvals, filings, tier):
    base = mart(spark).limit(1).withColumn("uscis_initial_approvals_window", F.lit(approvals).cast("bigint"))
    base = base.withColumn("lca_filings_window", F.lit(filings).cast("bigint"))
    assert score_mart(base, []).collect()[0]["evidence_tier"] == tier


def test_realism_vectors(spark):
    base = mart(spark).filter(F.col("employer_name") == "MICROSOFT").withColumn("initial_approval_rate", F.lit(0.95))
    cases = [("HIGHER_ED", 1, (0, 0, 0, 0), 0.316667), ("HIGHER_ED", 3, (0, 0, 0, 0), 0.95),
             ("NONE", 100, (1, 0, 0, 0), 0.1615), ("NONE", 100, (0, 0, 0, 1), 0.646)]
    for sub, a, levels, want in cases:
        df = base.withColumn("cap_exempt_subcategory", F.lit(sub)).withColumn(
            "uscis_initial_approvals_window", F.lit(a).cast("bigint"))
        for i, v in enumerate(levels, start=1):
            df = df.withColumn(f"pct_level_{i}", F.lit(float(v)))
        assert score_mart(df, []).collect()[0]["sponsorship_realism"] == pytest.approx(want, abs=1e-6)
