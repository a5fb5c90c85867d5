"""A plain-Python model of the core refresh, row by row, for comparison with the Spark jobs.

It follows the written rules directly (dicts, loops and a dynamic-programming
LCS), sharing no code with the library.
"""

from __future__ import annotations

import json
import re
import statistics
from collections import Counter, defaultdict

import pandas as pd

WORDS = ["INCORPORATED", "INC", "LLC", "L.L.C", "CORPORATION", "CORP", "COMPANY", "CO", "LTD", "LLP", "L.L.P",
         "LP", "PLLC", "PC", "P.C", "GROUP", "HOLDINGS", "USA", "U.S.A", "U.S", "US", "NORTH AMERICA", "NA", "DBA",
         "DOING BUSINESS AS"]
LEGAL = re.compile("|".join(r"\b" + re.escape(w) + r"\.?\b" for w in WORDS))


def norm_emp(s):
    if not s:
        return ""
    s = s.upper().replace("&", " AND ")
    s = LEGAL.sub(" ", s)
    s = re.sub(r"[^A-Z0-9\s]", " ", s)
    return re.sub(r"\s+", " ", s).strip()


def norm_place(s):
    if s is None:
        return ""
    s = re.sub(r"[^A-Z0-9\s]", " ", s.upper())
    return re.sub(r"\s+", " ", s).strip()


def norm_state(s):
    s = norm_place(s)
    return {"DISTRICT OF COLUMBIA": "DC", "WASH": "WA"}.get(s, s)


def lcs(a, b):
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ca == cb else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def ratio(a, b):
    a, b = " ".join(sorted(a.split())), " ".join(sorted(b.split()))
    return 0.0 if not a and not b else 200.0 * lcs(a, b) / (len(a) + len(b))


def annual(w, u):
    if w is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", w):
        return None
    v = float(w)
    if u is None:
        return v
    f = {"YEAR": 1, "YR": 1, "ANNUAL": 1, "ANN": 1, "Y": 1, "HOUR": 2080, "HR": 2080, "HOURLY": 2080, "H": 2080,
         "WEEK": 52, "WK": 52, "WEEKLY": 52, "W": 52, "BI-WEEKLY": 26, "BI": 26, "BIWEEKLY": 26, "BW": 26,
         "MONTH": 12, "MO": 12, "MONTHLY": 12, "M": 12}.get(u.strip().upper())
    return None if f is None else v * f


def level(x):
    if x is None:
        return None
    m = re.search(r"[1-4IV]+", x)
    if not m:
        return None
    return m.group(0).replace("IV", "4").replace("III", "3").replace("II", "2").replace("I", "1")


def count(x):
    if x is None:
        return None
    t = x.replace(",", "").strip()
    return int(t) if re.fullmatch(r"[+-]?[0-9]+", t) else None


def isnull(v):
    return v is None or (isinstance(v, float) and v != v)


def rows(df):
    return [{k: (None if isnull(v) else v) for k, v in r.items()} for r in df.to_dict("records")]


SOC_W = {"15-2031": 1.0, "15-2041": 1.0, "19-3011": 0.9, "13-1111": 0.85, "13-2051": 0.85, "13-1041": 0.7,
         "13-1161": 0.65, "11-9151": 0.6, "19-3022": 0.55, "19-3094": 0.5}
METRO_W = {"47900": 1.0, "35620": 0.8, "14460": 0.75, "42660": 0.65, "41860": 0.6, "41940": 0.6}


def scored_mart(folder: str) -> list[dict]:
    def t(name):
        return rows(pd.read_parquet(f"{folder}/{name}.parquet"))

    lca = t("lca_filings")
    best = {}
    for r in lca:
        k = (r["landed_at"], r["source_file"])
        best[r["fiscal_year"]] = max(best.get(r["fiscal_year"], k), k)
    staged = [r for r in lca if best[r["fiscal_year"]][1] == r["source_file"]
              and r["case_status"].upper() == "CERTIFIED"]

    # aliases
    aliases, pos = {}, 0
    for g in sorted(t("corporate_groups"), key=lambda g: g["group_id"]):
        if not g["canonical"]:
            continue
        for text in [g["canonical"], *list(g["aliases"])]:
            k = norm_emp(text)
            first = aliases[k][1] if k in aliases else pos
            aliases[k] = (g["canonical"], first)
            pos += 1
    ledger = t("review_ledger")
    prior = {}
    for r in sorted(ledger, key=lambda r: r["seq"]):
        if r["ledger"] == "employer_match" and r["name"] and r["decision"]:
            prior[r["name"]] = r["decision"]
    alias_list = sorted(aliases.items(), key=lambda kv: kv[1][1])

    def group_of(norm):
        if norm == "":
            return None
        if norm in prior:
            return prior[norm]
        if norm in aliases:
            return aliases[norm][0]
        best_s, best_g = -1.0, None
        for k, (g, _) in alias_list:
            s = ratio(norm, k)
            if s > best_s:
                best_s, best_g = s, g
        return best_g if best_s >= 95 else None

    xwalk = {(r["city"], r["state"]): r["cbsa_code"] for r in t("metro_places")}
    watch = t("watchlists")
    manual = {norm_emp(r["entry"]) for r in watch if r["list_name"] == "manual_cap_exempt"}
    staffing = sorted({r["entry"] for r in watch if r["list_name"] == "staffing_firms"})
    colleges = {norm_emp(r["instnm"]) for r in t("institutions")}
    nonprofit = {}
    for r in sorted(t("api_responses"), key=lambda r: (r["fetched_at"], r["response_id"])):
        if r["source"] == "nonprofit_search" and r["http_status"] == 200 and r["request_key"].strip():
            orgs = json.loads(r["body"]).get("organizations") or []
            nonprofit[norm_emp(r["request_key"])] = orgs[0] if orgs else None

    def cap_class(norm):
        if norm == "":
            return "NONE", "HIGH"
        if norm in manual:
            return "AFFILIATED_NONPROFIT", "HIGH"
        if norm in colleges:
            return "HIGHER_ED", "HIGH"
        o = nonprofit.get(norm)
        sub = None if not o or o.get("subsection_code") is None else int(o["subsection_code"])
        ntee = ((o or {}).get("ntee_code") or "").upper()
        if sub == 3 and (ntee.startswith("U") or ntee.startswith("B")):
            return "NONPROFIT_RESEARCH", "MEDIUM"
        if sub == 3:
            return "AFFILIATED_NONPROFIT", "LOW"
        return "NONE", "HIGH"

    groups_cache, cap_cache = {}, {}
    filings = defaultdict(list)
    for r in staged:
        if not 2022 <= r["fiscal_year"] <= 2025:
            continue
        w = annual(r["wage_rate_from"], r["wage_unit_of_pay"])
        norm = norm_emp(r["employer_name"])
        if w is None or norm == "":
            continue
        if norm not in groups_cache:
            groups_cache[norm] = group_of(norm)
            cap_cache[norm] = cap_class(norm)
        grp = groups_cache[norm] or norm
        cbsa = xwalk.get((norm_place(r["worksite_city"]), norm_state(r["worksite_state"])))
        window = "FY2025+" if r["fiscal_year"] >= 2025 else "pre-FY2025"
        key = (r["employer_name"], norm, grp, cbsa, r["soc_code"], window)
        filings[key].append((r, w, level(r["pw_wage_level"]), cap_cache[norm]))

    pet = defaultdict(lambda: [None, None, None, 0])
    for r in t("uscis_petitions"):
        m = re.search(r"[0-9]{4}", r["fiscal_year"] or "")
        fy = int(m.group(0)) if m else None
        norm = norm_emp(r["employer"])
        if fy is None or not 2020 <= fy <= 2023 or norm == "":
            continue
        a, d, c = count(r["initial_approval"]), count(r["initial_denial"]), count(r["continuing_approval"])
        acc = pet[(norm, "pre-FY2025")]
        for i, v in ((0, a), (1, d), (2, c)):
            if v is not None:
                acc[i] = (acc[i] or 0) + v
        if a is not None and d is not None:
            acc[3] += a + d

    wages = [r for r in t("market_wages")]
    vintage = max(r["vintage"] for r in wages)

    def num(x):
        if x is None:
            return None
        s = re.sub(r"[,*]", "", x).strip()
        return float(s) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s) else None

    mw = {(r["area"], r["occ_code"]): num(r["a_median"]) for r in wages if r["vintage"] == vintage}

    out = []
    for key, items in filings.items():
        n = len(items)
        shares = [sum(1 for _, _, lv, _ in items if lv == str(d)) / n for d in (1, 2, 3, 4)]
        naics = max((r["naics_code"] for r, _, _, _ in items if r["naics_code"] is not None), default="")
        sub = max(c[0] for _, _, _, c in items)
        titles = [r["soc_title"] for r, _, _, _ in items if r["soc_title"] is not None]
        med = statistics.median(w for _, w, _, _ in items)
        p = pet.get((key[1], key[5]))
        approvals = p[0] if p else None
        rate = (p[0] or 0) / p[3] if p and p[3] > 0 and p[0] is not None else None
        if p and p[3] > 0 and p[0] is None:
            rate = None
        flag = False
        if naics[:6].strip().lstrip("+-").isdigit() and int(naics[:6]) in (541512, 541513, 541519) \
                and shares[0] >= 0.5 and n >= 100:
            flag = True
        if any(s in key[1] for s in staffing):
            flag = True
        branch = "CAP_SUBJECT" if sub in (None, "", "NONE") else "CAP_EXEMPT"
        r_ = 0.5 if rate is None else rate
        a_ = approvals or 0
        s_ = 0.7 if flag else 0.0
        if branch == "CAP_EXEMPT":
            real = max(0.0, r_ * min(1.0, a_ / 3) * (1 - s_))
        else:
            tot = sum(shares)
            e = (0.17 * shares[0] + 0.34 * shares[1] + 0.51 * shares[2] + 0.68 * shares[3]) / tot if tot > 0 else 0.353
            real = max(0.0, r_ * e * min(1.0, a_ / 10) * (1 - s_))
        adequacy = 1.0 if med >= 75000 else max(0.0, med / 75000)
        personal = 0.45 * real + 0.15 * adequacy + 0.2 * SOC_W.get(key[4], 0) + 0.1 * METRO_W.get(key[3], 0) + 0.05
        if approvals is None or approvals <= 0:
            tier = "LOW"
        elif approvals >= 10 or (approvals >= 5 and n >= 20):
            tier = "HIGH"
        elif approvals >= 3 or n >= 5:
            tier = "MEDIUM"
        else:
            tier = "LOW"
        out.append(dict(zip(("employer_name", "employer_norm", "employer_group", "cbsa_code", "soc_code",
                             "window_label"), key),
                        lca_filings_window=n, median_wage_filed=med, pct_level_1=shares[0],
                        uscis_initial_approvals_window=approvals, initial_approval_rate=rate,
                        oews_median_wage=mw.get((key[3], key[4])), staffing_firm_flag=flag, branch=branch,
                        sponsorship_realism=real, personal_score=personal, evidence_tier=tier,
                        cap_exempt_subcategory=sub, soc_title=max(titles) if titles else "Unknown",
                        naics_code=naics))
    return out
