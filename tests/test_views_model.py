"""Views, reports and shortlists against plain-Python versions over the modelled scored mart."""

from collections import Counter, defaultdict

import pandas as pd
import pytest

from sponsorscope.plans import jobs
from tests import model

TARGETS = set(model.SOC_W)


def _r(v):
    return round(v, 6) if isinstance(v, float) else v


def _rows(df, cols):
    return sorted((tuple(_r(r[c]) for c in cols) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def _sorted(rows):
    return sorted((tuple(_r(v) for v in t) for t in rows), key=lambda t: tuple((v is None, str(v)) for v in t))


@pytest.fixture(scope="module")
def scored(sf001):
    return model.scored_mart(sf001)


def test_metro_heatmap(spark, sf001, scored):
    acc = defaultdict(lambda: [0, 0, []])
    for r in scored:
        if r["soc_code"] in TARGETS:
            a = acc[(r["cbsa_code"], r["soc_code"])]
            a[0] += r["lca_filings_window"]
            a[1] += r["uscis_initial_approvals_window"] or 0
            a[2].append(r["sponsorship_realism"])
    want = [(k[0], k[1], v[0], v[1], sum(v[2]) / len(v[2])) for k, v in acc.items()]
    cols = ["cbsa_code", "soc_code", "lca_total", "initial_approvals_total", "realism_mean"]
    assert _rows(jobs.metro_heatmap(spark, sf001), cols) == _sorted(want)


def test_role_trends(spark, sf001, scored):
    acc = defaultdict(lambda: [0, 0])
    for r in scored:
        a = acc[(r["soc_code"], r["soc_title"], r["window_label"])]
        a[0] += r["lca_filings_window"]
        a[1] += r["uscis_initial_approvals_window"] or 0
    want = [(*k, *v) for k, v in acc.items()]
    cols = ["soc_code", "soc_title", "window_label", "lca_total", "initial_approvals_total"]
    assert _rows(jobs.role_trends(spark, sf001), cols) == _sorted(want)


def test_top_exempt_sponsors(spark, sf001, scored):
    acc = defaultdict(lambda: [0, 0, []])
    for r in scored:
        if r["branch"] == "CAP_EXEMPT":
            a = acc[r["employer_name"]]
            a[0] += r["uscis_initial_approvals_window"] or 0
            a[1] += r["lca_filings_window"]
            if r["median_wage_filed"] is not None:
                a[2].append(r["median_wage_filed"])
    kept = sorted(((k, v) for k, v in acc.items() if v[0] > 0), key=lambda kv: (-kv[1][0], kv[0]))[:25]
    want = [(i + 1, k, v[0], v[1], sum(v[2]) / len(v[2]) if v[2] else None) for i, (k, v) in enumerate(kept)]
    cols = ["rank", "employer_name", "approvals", "lca", "avg_wage"]
    assert _rows(jobs.top_exempt_sponsors(spark, sf001), cols) == _sorted(want)


def test_top_exempt_occupations(spark, sf001, scored):
    acc = defaultdict(lambda: [0, set()])
    for r in scored:
        if r["branch"] == "CAP_EXEMPT":
            a = acc[(r["soc_code"], r["soc_title"])]
            a[0] += r["uscis_initial_approvals_window"] or 0
            a[1].add(r["employer_name"])
    kept = sorted(acc.items(), key=lambda kv: (-kv[1][0], kv[0][0], kv[0][1]))[:20]
    want = [(i + 1, k[0], k[1], v[0], len(v[1])) for i, (k, v) in enumerate(kept)]
    cols = ["rank", "soc_code", "soc_title", "approvals", "employers"]
    assert _rows(jobs.top_exempt_occupations(spark, sf001), cols) == _sorted(want)


def test_wage_level_mix_and_shares(spark, sf001, scored):
    subject = [r for r in scored if r["branch"] == "CAP_SUBJECT"]
    got = jobs.wage_level_mix(spark, sf001).collect()[0]
    assert got["rows"] == len(subject)
    assert got["avg_level_1"] == pytest.approx(sum(r["pct_level_1"] for r in subject) / len(subject))
    per = Counter()
    for r in scored:
        if r["branch"] == "CAP_EXEMPT":
            per[r["cap_exempt_subcategory"] or "NONE"] += r["uscis_initial_approvals_window"] or 0
    total = sum(per.values()) or 1
    want = [(k, v, v / total) for k, v in per.items()]
    cols = ["cap_exempt_subcategory", "approvals", "share"]
    assert _rows(jobs.exempt_subcategory_shares(spark, sf001), cols) == _sorted(want)


def test_mart_profile(spark, sf001, scored):
    want = [("total", "", len(scored)), ("employers", "", len({r["employer_norm"] for r in scored})),
            ("staffing", "", sum(1 for r in scored if r["staffing_firm_flag"]))]
    for measure, col in (("subcategory", "cap_exempt_subcategory"), ("branch", "branch"), ("tier", "evidence_tier")):
        want += [(measure, k, v) for k, v in Counter(r[col] for r in scored).items()]
    assert _rows(jobs.mart_profile(spark, sf001), ["measure", "value", "rows"]) == _sorted(want)


def test_red_flag_employers(spark, sf001, scored):
    flagged = [r for r in scored if r["lca_filings_window"] >= 100 and (
        (r["initial_approval_rate"] is not None and r["initial_approval_rate"] < 0.6) or r["staffing_firm_flag"]
        or (r["pct_level_1"] or 0) >= 0.5)]
    acc = defaultdict(list)
    for r in flagged:
        acc[r["employer_name"]].append(r)
    rows = []
    for name, rs in acc.items():
        rates = [r["initial_approval_rate"] for r in rs if r["initial_approval_rate"] is not None]
        ar = sum(rates) / len(rates) if rates else None
        p1 = sum(r["pct_level_1"] for r in rs) / len(rs)
        staff = any(r["staffing_firm_flag"] for r in rs)
        reasons = [t for t, c in (("Staffing/IT-consultancy pattern", staff),
                                  ("Low initial approval rate", ar is not None and ar != 0 and ar < 0.6),
                                  ("Mostly Level I filings (entry-wage)", p1 >= 0.5)) if c]
        rows.append((name, sum(r["lca_filings_window"] for r in rs),
                     sum(r["uscis_initial_approvals_window"] or 0 for r in rs), ar, p1, staff, " · ".join(reasons)))
    rows = sorted(rows, key=lambda t: (-t[1], t[0]))[:20]
    want = [(i + 1, *t) for i, t in enumerate(rows)]
    cols = ["rank", "employer_name", "lca", "approvals", "ar", "p1", "staff", "reasons"]
    assert _rows(jobs.red_flag_employers(spark, sf001), cols) == _sorted(want)


def _rollup(rows, key):
    acc = defaultdict(list)
    for r in rows:
        acc[r[key]].append(r)
    out = {}
    for k, rs in acc.items():
        approvals = sum(r["uscis_initial_approvals_window"] or 0 for r in rs)
        if approvals <= 0:
            continue

        def mode(col):
            c = Counter(r[col] for r in rs if r[col] is not None)
            return min(c, key=lambda v: (-c[v], v)) if c else None

        out[k] = (approvals, sum(r["lca_filings_window"] for r in rs), max(r["sponsorship_realism"] for r in rs),
                  mode("evidence_tier"), mode("cap_exempt_subcategory"), mode("branch"),
                  tuple(sorted({r["soc_code"] for r in rs if r["soc_code"] is not None})),
                  tuple(sorted({r["cbsa_code"] for r in rs if r["cbsa_code"] is not None})))
    return out


def test_employer_rollup_and_groups(spark, sf001, scored):
    base = [r for r in scored if r["soc_code"] in TARGETS and not r["staffing_firm_flag"]
            and (r["median_wage_filed"] or 0) >= 50000]
    cols = ["approvals", "lcas", "realism", "evidence_tier", "cap_exempt", "branch", "socs", "cbsas"]
    for job, key in ((jobs.employer_rollup, "employer_name"), (jobs.corporate_group_ranking, "employer_group")):
        want = {k: tuple(_r(x) for x in v) for k, v in _rollup(base, key).items()}
        got_rows = job(spark, sf001).orderBy("rank").collect()
        got = {r[key]: tuple(_r(r[c]) if not isinstance(r[c], list) else tuple(r[c]) for c in cols) for r in got_rows}
        assert got == want
        assert [r["rank"] for r in got_rows] == list(range(1, len(got_rows) + 1))
        order = [(-r["realism"], -r["approvals"], r[key]) for r in got_rows]
        assert order == sorted(order)


def test_archetype_shortlists(spark, sf001, scored):
    archetypes = pd.read_parquet(f"{sf001}/archetypes.parquet").to_dict("records")
    want = set()
    for a in archetypes:
        socs = set(a["socs"])
        base = [r for r in scored if r["soc_code"] in socs and not r["staffing_firm_flag"]
                and (r["median_wage_filed"] or 0) >= 50000]
        for lane, rows, k in (("cap_exempt", [r for r in base if r["branch"] == "CAP_EXEMPT"], 20), ("cap_subject", base, 15)):
            roll = _rollup(rows, "employer_name")
            if lane == "cap_subject":
                roll = {n: v for n, v in roll.items() if v[5] == "CAP_SUBJECT"}
            ranked = sorted(roll.items(), key=lambda kv: (-kv[1][2], -kv[1][0], kv[0]))[:k]
            want |= {(a["name"], lane, i + 1, n) for i, (n, _) in enumerate(ranked)}
    got = {(r["archetype"], r["lane"], r["rank"], r["employer_name"]) for r in jobs.archetype_shortlists(spark, sf001).collect()}
    assert got == want


def test_regime_change(spark, sf001, scored):
    acc = defaultdict(lambda: [0, 0, {}])
    for r in scored:
        a = acc[r["employer_group"]]
        if r["window_label"] == "pre-FY2025":
            a[0] += r["lca_filings_window"]
            if r["uscis_initial_approvals_window"] is not None:
                a[2][r["employer_norm"]] = r["uscis_initial_approvals_window"]
        else:
            a[1] += r["lca_filings_window"]
    want = [(g, v[0], v[1], v[1] - v[0], v[1] / v[0] if v[0] > 0 else None, sum(v[2].values()) if v[2] else None)
            for g, v in acc.items()]
    cols = ["employer_group", "filings_pre", "filings_post", "change", "ratio", "approvals_pre"]
    assert _rows(jobs.regime_change_by_employer(spark, sf001), cols) == _sorted(want)


def test_wage_premium_and_concentration(spark, sf001, scored):
    acc = defaultdict(lambda: [0, 0, 0, 0.0])
    for r in scored:
        if r["median_wage_filed"] is not None and r["oews_median_wage"] is not None:
            gap = r["median_wage_filed"] - r["oews_median_wage"]
            a = acc[r["employer_group"]]
            a[0] += 1
            a[1] += r["lca_filings_window"]
            a[2] += r["lca_filings_window"] if gap > 0 else 0
            a[3] += r["lca_filings_window"] * gap
    want = [(g, v[0], v[1], v[2] / v[1], v[3] / v[1]) for g, v in acc.items()]
    cols = ["employer_group", "rows_with_market", "filings_with_market", "premium_share", "mean_gap"]
    assert _rows(jobs.employer_wage_premium(spark, sf001), cols) == _sorted(want)

    cells = defaultdict(Counter)
    for r in scored:
        cells[(r["cbsa_code"], r["soc_code"])][r["employer_group"]] += r["lca_filings_window"]
    want = []
    for (cbsa, soc), groups in cells.items():
        total = sum(groups.values())
        top = min(groups, key=lambda g: (-groups[g], g))
        want.append((cbsa, soc, total, len(groups), top, groups[top] / total,
                     sum((f / total) ** 2 for f in groups.values())))
    cols = ["cbsa_code", "soc_code", "filings", "groups", "top_group", "top_share", "hhi"]
    assert _rows(jobs.sponsor_concentration(spark, sf001), cols) == _sorted(want)


KEY = ("employer_name", "employer_norm", "employer_group", "cbsa_code", "soc_code", "window_label")


def _key_order(r):
    return tuple((r[c] is not None, r[c] or "") for c in KEY)


def test_top_by_realism(spark, sf001, scored):
    lists = (
        ("subject_target", lambda r: r["branch"] == "CAP_SUBJECT" and r["soc_code"] in TARGETS, 20),
        ("exempt_all", lambda r: r["branch"] == "CAP_EXEMPT", 20),
        ("exempt_target", lambda r: r["branch"] == "CAP_EXEMPT" and r["soc_code"] in TARGETS, 30),
    )
    want = set()
    for name, keep, k in lists:
        rows = sorted((r for r in scored if keep(r)), key=lambda r: (-r["sponsorship_realism"], _key_order(r)))[:k]
        want |= {(name, i + 1, *(r[c] for c in KEY)) for i, r in enumerate(rows)}
    got = {(r["list"], r["rank"], *(r[c] for c in KEY)) for r in jobs.top_by_realism(spark, sf001).collect()}
    assert got == want


def test_ranked_views_order(spark, sf001, scored):
    for job, branch in ((jobs.ranked_employers_capexempt, "CAP_EXEMPT"), (jobs.ranked_employers_capsubject, "CAP_SUBJECT")):
        rows = sorted((r for r in scored if r["branch"] == branch and r["soc_code"] in TARGETS),
                      key=lambda r: (-r["sponsorship_realism"], _key_order(r)))
        got = [tuple(r[c] for c in KEY) for r in job(spark, sf001).collect()]
        assert got == [tuple(r[c] for c in KEY) for r in rows]


def test_allow_deny_and_display(spark, sf001, scored):
    watch = pd.read_parquet(f"{sf001}/watchlists.parquet")
    allow = {model.norm_emp(e) for e in watch[watch.list_name == "employer_allow"].entry}
    deny = {model.norm_emp(e) for e in watch[watch.list_name == "employer_deny"].entry}
    rank = {"HIGH": 3, "MEDIUM": 2}
    gated = [r for r in scored if r["branch"] == "CAP_EXEMPT" and not r["staffing_firm_flag"]
             and (r["median_wage_filed"] or 0) >= 75000 and r["soc_code"] in TARGETS
             and (r["cbsa_code"] is None or r["cbsa_code"] in model.METRO_W) and rank.get(r["evidence_tier"], 1) >= 2]
    kept = [r for r in gated if (not allow or r["employer_norm"] in allow) and r["employer_norm"] not in deny]

    def order(r):
        return (-round(r["personal_score"], 9), -rank.get(r["evidence_tier"], 1), _key_order(r))

    want = [(i + 1, *(r[c] for c in KEY)) for i, r in enumerate(sorted(kept, key=order)[:500])]
    got = [(r["rank"], *(r[c] for c in KEY)) for r in jobs.allow_deny_targets(spark, sf001).orderBy("rank").collect()]
    assert got == want

    top = sorted(gated, key=order)[:500]
    text = {r["rank"]: r for r in jobs.display_columns(spark, sf001).collect()}
    for i, r in enumerate(top, start=1):
        w, rate, real = r["median_wage_filed"], r["initial_approval_rate"], r["sponsorship_realism"]
        assert text[i]["wage_text"] == ("—" if w is None else f"${w:,.0f}")
        assert text[i]["rate_text"] == ("—" if rate is None else f"{round(rate * 100)}%")
        assert text[i]["filings_text"] == f"{int(r['lca_filings_window']):,}"
        assert text[i]["realism_text"] == f"{real:.2f}"
        assert text[i]["realism_band"] == ("good" if real >= 0.5 else "med" if real >= 0.25 else "low")


def test_approximations_within_bounds(spark, sf001):
    import math

    exact = {tuple(r[c] for c in KEY): r for r in jobs.aggregate_filings(spark, sf001).collect()}
    enriched = jobs.enrich_filings(spark, sf001).toPandas()
    enriched = enriched[(enriched.fiscal_year.between(2022, 2025)) & enriched.wage_rate_annual.notna() & (enriched.employer_norm != "")]
    enriched = enriched.assign(window_label=["FY2025+" if y >= 2025 else "pre-FY2025" for y in enriched.fiscal_year])
    enriched = enriched.fillna({c: "<null>" for c in KEY})
    groups = {k: sorted(g.wage_rate_annual) for k, g in enriched.groupby(list(KEY))}
    for r in jobs.approx_median_wages(spark, sf001).collect():
        key = tuple(r[c] for c in KEY)
        values = groups[tuple("<null>" if v is None else v for v in key)]
        n = len(values)
        v = r["median_wage_approx"]
        assert v in values and r["lca_filings_window"] == exact[key]["lca_filings_window"] == n
        assert sum(x < v for x in values) <= math.ceil(0.51 * n) and sum(x <= v for x in values) >= math.floor(0.49 * n)

    all_years = jobs.enrich_filings(spark, sf001).filter("employer_norm <> ''").selectExpr(
        "cbsa_code", "CASE WHEN fiscal_year >= 2025 THEN 'FY2025+' ELSE 'pre-FY2025' END AS window_label", "employer_norm")
    from pyspark.sql import functions as F

    truth = {(r[0], r[1]): (r[2], r[3]) for r in all_years.groupBy("cbsa_code", "window_label").agg(
        F.count(F.lit(1)), F.count_distinct("employer_norm")).collect()}
    for r in jobs.approx_distinct_employers(spark, sf001).collect():
        filings, distinct = truth[(r["cbsa_code"], r["window_label"])]
        assert r["filings"] == filings
        if distinct < 20:
            assert r["employers_approx"] == distinct
        else:
            assert abs(r["employers_approx"] - distinct) <= 0.05 * distinct


def test_layoff_adjusted_and_personalized(spark, sf001, scored):
    recent = {r["employer_norm"]: r for r in jobs.recent_layoffs_per_employer(spark, sf001).collect()}
    got = {tuple(r[c] for c in KEY): r for r in jobs.layoff_adjusted_scores(spark, sf001).collect()}
    for r in scored:
        g = got[tuple(r[c] for c in KEY)]
        lay = recent.get(r["employer_norm"])
        if lay is None:
            pen = 0.0
        elif lay["layoff_positions_recent"] <= 0:
            pen = 0.1
        else:
            pen = min(0.9, 0.1 + lay["layoff_positions_recent"] / 5000)
        real = max(0.0, r["sponsorship_realism"] * (1 - pen))
        personal = r["personal_score"] - 0.45 * r["sponsorship_realism"] + 0.45 * real - 0.25 * pen
        assert g["layoff_penalty"] == pytest.approx(pen)
        assert g["sponsorship_realism"] == pytest.approx(real, abs=1e-9)
        assert g["personal_score"] == pytest.approx(personal, abs=1e-9)

    watch = pd.read_parquet(f"{sf001}/watchlists.parquet")
    entries = list(watch[watch.list_name == "shortlist_watch"].entry)
    lists = {(r["archetype"], r["lane"], r["rank"]): r for r in jobs.archetype_shortlists(spark, sf001).collect()}
    for r in jobs.personalized_shortlists(spark, sf001).collect():
        src = lists[(r["archetype"], r["lane"], r["rank"])]
        assert r["tracked"] == any(e in src["employer_name"].upper() for e in entries)
        assert r["soc_list"] == ", ".join(src["socs"][:4])
        assert r["metro_list"] == (", ".join(src["cbsas"][:3]) if src["cbsas"] else "off-map")
        assert r["cap_label"] == (src["cap_exempt"] if src["cap_exempt"] not in (None, "NONE") else "cap-subject")
