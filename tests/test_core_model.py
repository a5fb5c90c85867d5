"""The scored mart and the flagship against the plain-Python model."""

import pytest

from sponsorscope.plans import jobs
from tests import model

COLUMNS = (
    "employer_name", "employer_norm", "employer_group", "cbsa_code", "soc_code", "window_label",
    "lca_filings_window", "median_wage_filed", "pct_level_1", "uscis_initial_approvals_window",
    "initial_approval_rate", "oews_median_wage", "staffing_firm_flag", "branch", "sponsorship_realism",
    "personal_score", "evidence_tier", "cap_exempt_subcategory",
)


def _norm(v):
    return round(v, 6) if isinstance(v, float) else v


def _key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_scored_mart_matches_model(spark, request, folder):
    src = request.getfixturevalue(folder)
    got = sorted((tuple(_norm(r[c]) for c in COLUMNS) for r in jobs.score_mart(spark, src).collect()), key=_key)
    want = sorted((tuple(_norm(r[c]) for c in COLUMNS) for r in model.scored_mart(src)), key=_key)
    assert len(got) == len(want)
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, diffs[:3]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_flagship_matches_model(spark, request, folder):
    src = request.getfixturevalue(folder)
    rows = model.scored_mart(src)
    tier_rank = {"HIGH": 3, "MEDIUM": 2}
    gated = [
        r for r in rows
        if r["branch"] == "CAP_EXEMPT" and not r["staffing_firm_flag"] and (r["median_wage_filed"] or 0) >= 75000
        and r["soc_code"] in model.SOC_W and (r["cbsa_code"] is None or r["cbsa_code"] in model.METRO_W)
        and tier_rank.get(r["evidence_tier"], 1) >= 2
    ]
    key_cols = ("employer_name", "employer_norm", "employer_group", "cbsa_code", "soc_code", "window_label")

    def order(r):
        keys = tuple((r[c] is not None, r[c] or "") for c in key_cols)
        return (-round(r["personal_score"], 9), -tier_rank.get(r["evidence_tier"], 1), keys)

    want = [tuple(r[c] for c in key_cols) for r in sorted(gated, key=order)[:500]]
    got_rows = jobs.personal_top_targets(spark, src).orderBy("rank").collect()
    assert [r["rank"] for r in got_rows] == list(range(1, len(got_rows) + 1))
    assert [tuple(r[c] for c in key_cols) for r in got_rows] == want
