"""DuckDB statements of what several jobs must return, used to test them.

Each statement runs over the landed tables registered as views under their
table names. They restate the rules independently of the Spark code: same
results, different engine and formulation.
"""

from __future__ import annotations


def _norm_employer(x: str) -> str:
    legal = (
        r"\b(INCORPORATED|INC\.?|LLC\.?|L\.L\.C\.?|CORP(ORATION)?\.?|CO(MPANY)?\.?|LTD\.?|LLP\.?|L\.L\.P\.?"
        r"|LP\.?|PLLC|PC|P\.C\.?|GROUP|HOLDINGS|USA|U\.?S\.?A?\.?|NORTH AMERICA|NA|DBA|DOING BUSINESS AS)\b"
    )
    s = f"regexp_replace(upper({x}), '&', ' AND ', 'g')"
    s = f"regexp_replace({s}, '{legal}', ' ', 'g')"
    s = f"regexp_replace({s}, '[^A-Z0-9\\s]', ' ', 'g')"
    s = f"regexp_replace({s}, '\\s+', ' ', 'g')"
    return f"coalesce(trim({s}), '')"


def _norm_place(x: str) -> str:
    s = f"regexp_replace(upper({x}), '[^A-Z0-9\\s]', ' ', 'g')"
    s = f"regexp_replace({s}, '\\s+', ' ', 'g')"
    return f"coalesce(trim({s}), '')"


def _norm_state(x: str) -> str:
    s = _norm_place(x)
    return f"(CASE {s} WHEN 'DISTRICT OF COLUMBIA' THEN 'DC' WHEN 'WASH' THEN 'WA' ELSE {s} END)"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _annual(w: str, u: str) -> str:
    num = f"(CASE WHEN regexp_full_match({w}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({w} AS DOUBLE) END)"
    unit = f"upper({_strip(u)})"
    return (
        f"(CASE WHEN {u} IS NULL THEN {num} "
        f"WHEN {unit} IN ('YEAR','YR','ANNUAL','ANN','Y') THEN {num} "
        f"WHEN {unit} IN ('HOUR','HR','HOURLY','H') THEN {num} * 2080 "
        f"WHEN {unit} IN ('WEEK','WK','WEEKLY','W') THEN {num} * 52 "
        f"WHEN {unit} IN ('BI-WEEKLY','BI','BIWEEKLY','BW') THEN {num} * 26 "
        f"WHEN {unit} IN ('MONTH','MO','MONTHLY','M') THEN {num} * 12 END)"
    )


def _level(x: str) -> str:
    run = f"nullif(regexp_extract({x}, '[1-4IV]+', 0), '')"
    return f"replace(replace(replace(replace({run}, 'IV', '4'), 'III', '3'), 'II', '2'), 'I', '1')"


def _decision(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({x}, '%Y-%m-%d') "
        f"WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?') "
        f"THEN try_strptime({x}, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f']) "
        f"WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({x}, '%m/%d/%Y') END)"
    )


def _count(x: str) -> str:
    t = _strip(f"replace({x}, ',', '')")
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END)"


def _suppressed(x: str) -> str:
    t = _strip(f"regexp_replace({x}, '[,*]', '', 'g')")
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST({t} AS DOUBLE) END)"


_CURRENT_FILES = """
current_files AS (
    SELECT fiscal_year, arg_max(source_file, strftime(landed_at, '%Y-%m-%d %H:%M:%S.%f') || '|' || source_file) AS source_file
    FROM (SELECT fiscal_year, source_file, max(landed_at) AS landed_at FROM lca_filings GROUP BY ALL)
    GROUP BY fiscal_year
)"""

STAGED_FILINGS_SQL = f"""
WITH {_CURRENT_FILES}
SELECT f.*,
       {_annual('f.wage_rate_from', 'f.wage_unit_of_pay')} AS wage_rate_annual,
       {_annual('f.pw_wage', 'f.pw_unit_of_pay')} AS pw_wage_annual,
       {_level('f.pw_wage_level')} AS pw_wage_level_digit,
       {_decision('f.decision_date')} AS decision_date_parsed
FROM lca_filings f JOIN current_files c USING (fiscal_year, source_file)
WHERE upper(f.case_status) = 'CERTIFIED'
"""

FILING_ROW_COUNTS_SQL = f"""
WITH {_CURRENT_FILES}
SELECT f.source_file, max(f.fiscal_year)::INTEGER AS fiscal_year, max(f.landed_at) AS landed_at,
       count(*) AS raw_rows, count(*) FILTER (WHERE upper(f.case_status) = 'CERTIFIED') AS certified_rows,
       bool_or(c.source_file IS NOT NULL) AS current
FROM lca_filings f LEFT JOIN current_files c USING (fiscal_year, source_file)
GROUP BY f.source_file
"""

WAGE_ANNUALIZATION_SQL = f"""
SELECT wage_rate_from, wage_unit_of_pay, {_annual('wage_rate_from', 'wage_unit_of_pay')} AS wage_rate_annual
FROM (SELECT DISTINCT wage_rate_from, wage_unit_of_pay FROM lca_filings)
"""

WAGE_LEVEL_DIGITS_SQL = f"""
SELECT pw_wage_level, {_level('pw_wage_level')} AS pw_wage_level_digit
FROM (SELECT DISTINCT pw_wage_level FROM lca_filings)
"""

EMPLOYER_KEYS_SQL = f"""
SELECT employer_name, {_norm_employer('employer_name')} AS employer_norm
FROM (SELECT DISTINCT employer_name FROM lca_filings)
"""

STAGED_PETITIONS_SQL = f"""
SELECT TRY_CAST(nullif(regexp_extract(fiscal_year, '([0-9]{{4}})', 1), '') AS INTEGER) AS fiscal_year,
       employer, {_norm_employer('employer')} AS employer_norm,
       {_count('initial_approval')} AS initial_approval, {_count('initial_denial')} AS initial_denial,
       {_count('continuing_approval')} AS continuing_approval, {_count('continuing_denial')} AS continuing_denial,
       CASE WHEN {_count('initial_approval')} + {_count('initial_denial')} > 0
            THEN {_count('initial_approval')}::DOUBLE / ({_count('initial_approval')} + {_count('initial_denial')}) END
           AS initial_approval_rate,
       naics AS naics_code, city, state, zip, tax_id
FROM uscis_petitions
"""

STAGED_MARKET_WAGES_SQL = f"""
SELECT DISTINCT area AS cbsa_code, area_title AS cbsa_name, occ_code AS soc_code, occ_title AS soc_title, tot_emp,
       {_suppressed('a_mean')} AS oews_mean_wage, {_suppressed('a_median')} AS oews_median_wage,
       {_suppressed('a_pct10')} AS oews_p10, {_suppressed('a_pct25')} AS oews_p25,
       {_suppressed('a_pct75')} AS oews_p75, {_suppressed('a_pct90')} AS oews_p90
FROM market_wages WHERE vintage = (SELECT max(vintage) FROM market_wages)
"""

STAGED_INSTITUTIONS_SQL = f"""
SELECT instnm AS institution_name, {_norm_employer('instnm')} AS employer_norm, unitid, ialias, city, stabbr,
       control::INTEGER AS control, sector::INTEGER AS sector
FROM institutions
"""

FISCAL_WINDOW_SQL = f"""
WITH staged AS ({STAGED_FILINGS_SQL}), pet AS ({STAGED_PETITIONS_SQL})
SELECT 'filings' AS source, fiscal_year::INTEGER AS fiscal_year, count(*) AS rows,
       coalesce(fiscal_year BETWEEN 2022 AND 2025, false) AS in_window FROM staged GROUP BY fiscal_year
UNION ALL
SELECT 'petitions', fiscal_year, count(*), coalesce(fiscal_year BETWEEN 2020 AND 2023, false) FROM pet GROUP BY fiscal_year
"""

ALIAS_TABLE_SQL = f"""
WITH kept AS (
    SELECT group_id, canonical, list_prepend(canonical, aliases) AS texts
    FROM corporate_groups WHERE canonical IS NOT NULL AND canonical <> ''
), offsets AS (
    SELECT group_id, canonical, texts,
           coalesce(sum(len(texts)) OVER (ORDER BY group_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
    FROM kept
), keys AS (
    SELECT {_norm_employer('t.text')} AS alias_key, canonical, (off + t.idx - 1)::INTEGER AS pos
    FROM offsets, LATERAL (SELECT unnest(texts) AS text, generate_subscripts(texts, 1) AS idx) t
)
SELECT alias_key, arg_max(canonical, pos) AS canonical_group, min(pos)::INTEGER AS position FROM keys GROUP BY alias_key
"""

METRO_PLACES_SQL = f"""
WITH staged AS ({STAGED_FILINGS_SQL}),
pairs AS (SELECT DISTINCT worksite_city, worksite_state FROM staged),
xwalk AS (SELECT DISTINCT city, state, cbsa_code FROM metro_places)
SELECT p.worksite_city, p.worksite_state, {_norm_place('p.worksite_city')} AS city_norm,
       {_norm_state('p.worksite_state')} AS state_norm, x.cbsa_code
FROM pairs p LEFT JOIN xwalk x ON x.city = {_norm_place('p.worksite_city')} AND x.state = {_norm_state('p.worksite_state')}
"""

GEO_REVIEW_SQL = f"""
WITH m AS ({METRO_PLACES_SQL})
SELECT city_norm AS city, state_norm AS state, count(*) AS spellings, '' AS cbsa_decision
FROM m WHERE cbsa_code IS NULL AND city_norm <> ''
  AND NOT EXISTS (SELECT 1 FROM review_ledger r WHERE r.ledger = 'geo_review'
                  AND r.name = m.city_norm AND coalesce(r.state, '') = m.state_norm)
GROUP BY city_norm, state_norm
"""

_QUALITY_CHECKS = (
    ("null:employer_name", "employer_name IS NULL OR employer_name = ''"),
    ("null:soc_code", "soc_code IS NULL OR soc_code = ''"),
    ("null:wage_rate_annual", "wage_rate_annual IS NULL"),
    ("null:worksite_city", "worksite_city IS NULL OR worksite_city = ''"),
    ("null:worksite_state", "worksite_state IS NULL OR worksite_state = ''"),
    ("null:decision_date_parsed", "decision_date_parsed IS NULL"),
    ("null:pw_wage_level_digit", "pw_wage_level_digit IS NULL OR pw_wage_level_digit = ''"),
    ("wage_range", "wage_rate_annual < 15000 OR wage_rate_annual > 1000000"),
    ("decision_date_min", "decision_date_parsed < TIMESTAMP '2010-01-01'"),
)

FILING_QUALITY_SQL = f"""
WITH staged AS ({STAGED_FILINGS_SQL}), checks AS (
""" + "\nUNION ALL\n".join(
    f"    SELECT fiscal_year, '{name}' AS \"check\", count(*) AS rows, count(*) FILTER (WHERE {cond}) AS failing "
    f"FROM staged GROUP BY fiscal_year"
    for name, cond in _QUALITY_CHECKS
) + """
)
SELECT fiscal_year::INTEGER AS fiscal_year, "check", rows, failing, failing / rows AS rate,
       CASE WHEN failing / rows > 0.80 THEN 'corrupt' WHEN failing / rows > 0.01 THEN 'critical' ELSE 'ok' END AS level
FROM checks
"""

QUARANTINE_SQL = f"""
WITH staged AS ({STAGED_FILINGS_SQL}), tagged AS (
    SELECT *, CASE
        WHEN {_norm_employer('employer_name')} = '' THEN 'no_employer'
        WHEN wage_rate_annual IS NULL THEN 'no_wage'
        WHEN wage_rate_annual < 15000 OR wage_rate_annual > 1000000 THEN 'wage_range'
        WHEN NOT coalesce(regexp_full_match(soc_code, '[0-9]{{2}}-[0-9]{{4}}(\\.[0-9]{{2}})?'), false) THEN 'bad_soc'
        WHEN decision_date_parsed IS NULL THEN 'no_decision_date'
        WHEN decision_date_parsed < TIMESTAMP '2010-01-01' THEN 'old_decision' END AS reason
    FROM staged
)
SELECT case_number, source_file, fiscal_year, employer_name, soc_code, wage_rate_annual, reason
FROM tagged WHERE reason IS NOT NULL
"""

COMPANY_TICKERS_SQL = f"""
WITH r AS (SELECT response_id, body FROM api_responses WHERE source = 'company_tickers' AND http_status = 200),
e AS (SELECT r.response_id, je.key AS entry_key, je.value AS v FROM r, json_each(r.body) je)
SELECT response_id, entry_key,
       TRY_CAST(v->>'cik_str' AS BIGINT) AS cik, v->>'ticker' AS ticker, v->>'title' AS title,
       {_norm_employer("(v->>'title')")} AS employer_norm
FROM e
"""

NONPROFIT_LOOKUPS_SQL = f"""
WITH r AS (
    SELECT {_norm_employer('request_key')} AS employer_norm, response_id, fetched_at, body::JSON AS j
    FROM api_responses
    WHERE source = 'nonprofit_search' AND http_status = 200 AND {_strip('request_key')} <> ''
), latest AS (
    SELECT employer_norm, arg_max(j, strftime(fetched_at, '%Y-%m-%d %H:%M:%S.%f') || lpad(response_id::VARCHAR, 20, '0')) AS j
    FROM r GROUP BY employer_norm
), top AS (SELECT employer_norm, j->'organizations'->0 AS o FROM latest)
SELECT employer_norm,
       TRY_CAST(o->>'ein' AS BIGINT) AS propublica_ein, o->>'name' AS propublica_name, o->>'ntee_code' AS ntee_code,
       TRY_CAST(o->>'subsection_code' AS INTEGER) AS subsection_code, o->>'state' AS state, o->>'city' AS city,
       CASE WHEN o IS NULL THEN NULL
            WHEN {_norm_employer("o->>'name'")} = employer_norm THEN 'HIGH'
            WHEN starts_with({_norm_employer("o->>'name'")}, left(employer_norm, 10)) THEN 'MEDIUM'
            ELSE 'LOW' END AS propublica_confidence
FROM top
"""

SERIES_OBSERVATIONS_SQL = """
WITH r AS (SELECT response_id, fetched_at, body::JSON AS j FROM api_responses WHERE source = 'bls_series'),
ok AS (SELECT response_id, fetched_at, unnest(from_json(j->'Results'->'series', '[{"seriesID":"VARCHAR","data":[{"year":"VARCHAR","period":"VARCHAR","value":"VARCHAR"}]}]')) AS s
       FROM r WHERE j->>'status' = 'REQUEST_SUCCEEDED'),
obs AS (SELECT response_id, fetched_at, s.seriesID AS series_id, unnest(s.data) AS d FROM ok)
SELECT response_id, series_id, TRY_CAST(d.year AS INTEGER) AS year, d.period AS period,
       CASE WHEN regexp_full_match(trim(d.value), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(trim(d.value) AS DOUBLE) END AS value
FROM obs
"""

DEMAND_GROWTH_SQL = f"""
WITH r AS (SELECT response_id, fetched_at, body::JSON AS j FROM api_responses WHERE source = 'bls_series'),
ok AS (SELECT response_id, fetched_at, unnest(from_json(j->'Results'->'series', '[{{"seriesID":"VARCHAR","data":[{{"year":"VARCHAR","period":"VARCHAR","value":"VARCHAR"}}]}}]')) AS s
       FROM r WHERE j->>'status' = 'REQUEST_SUCCEEDED'),
obs AS (SELECT response_id, fetched_at, s.seriesID AS series_id, unnest(s.data) AS d FROM ok),
typed AS (SELECT response_id, fetched_at, series_id, TRY_CAST(d.year AS INTEGER) AS year, d.period AS period,
          CASE WHEN regexp_full_match(trim(d.value), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(trim(d.value) AS DOUBLE) END AS value
          FROM obs),
dedup AS (SELECT series_id, year, period,
                 arg_max(value, strftime(fetched_at, '%Y-%m-%d %H:%M:%S.%f') || lpad(response_id::VARCHAR, 20, '0')) AS value
          FROM typed GROUP BY ALL)
SELECT a.series_id, a.year, a.period, a.value, b.value AS prior_value,
       CASE WHEN a.value IS NOT NULL AND b.value IS NOT NULL AND b.value <> 0 THEN a.value / b.value - 1 END AS yoy_growth
FROM dedup a LEFT JOIN dedup b ON a.series_id = b.series_id AND a.period = b.period AND b.year = a.year - 1
"""

CHANGED_SOURCES_SQL = """
WITH runs AS (SELECT max(run_id) AS latest, (SELECT max(run_id) FROM file_manifest WHERE run_id < (SELECT max(run_id) FROM file_manifest)) AS prior FROM file_manifest),
cur AS (SELECT DISTINCT file_name, source, fiscal_year, sha256 FROM file_manifest, runs WHERE run_id = latest),
prev AS (SELECT DISTINCT file_name, sha256 FROM file_manifest, runs WHERE run_id = prior)
SELECT file_name, source, fiscal_year::INTEGER AS fiscal_year, sha256,
       CASE WHEN NOT EXISTS (SELECT 1 FROM prev WHERE prev.file_name = cur.file_name) THEN 'new' ELSE 'changed' END AS change
FROM cur
WHERE NOT EXISTS (SELECT 1 FROM prev WHERE prev.file_name = cur.file_name AND prev.sha256 = cur.sha256)
"""

PETITION_AGGREGATES_SQL = f"""
WITH pet AS ({STAGED_PETITIONS_SQL})
SELECT employer_norm, CASE WHEN fiscal_year >= 2025 THEN 'FY2025+' ELSE 'pre-FY2025' END AS window_label,
       sum(initial_approval)::BIGINT AS uscis_initial_approvals_window,
       sum(initial_denial)::BIGINT AS uscis_initial_denials_window,
       sum(continuing_approval)::BIGINT AS uscis_continuing_approvals_window,
       CASE WHEN sum(CASE WHEN initial_approval IS NOT NULL AND initial_denial IS NOT NULL THEN initial_approval + initial_denial END) > 0
            THEN sum(initial_approval)::DOUBLE / sum(CASE WHEN initial_approval IS NOT NULL AND initial_denial IS NOT NULL THEN initial_approval + initial_denial END)
       END AS initial_approval_rate
FROM pet WHERE fiscal_year BETWEEN 2020 AND 2023 AND employer_norm <> ''
GROUP BY ALL
"""

OBSERVED_LOTTERY_RATES_SQL = f"""
WITH staged AS ({STAGED_FILINGS_SQL}),
levels AS (SELECT unnest(['1', '2', '3', '4']) AS level),
counts AS (SELECT pw_wage_level_digit AS level, count(*) AS filings FROM staged
           WHERE fiscal_year BETWEEN 2022 AND 2025 AND pw_wage_level_digit IN ('1', '2', '3', '4') GROUP BY 1),
per AS (SELECT l.level, coalesce(c.filings, 0) AS filings FROM levels l LEFT JOIN counts c USING (level)),
shares AS (SELECT level, filings, CASE WHEN sum(filings) OVER () > 0 THEN filings / sum(filings) OVER () END AS share FROM per),
mean AS (SELECT *, sum(level::DOUBLE * share) OVER () AS mean_weight FROM shares)
SELECT level, filings::BIGINT AS filings, share, mean_weight,
       CASE WHEN mean_weight > 0 THEN least(1.0, 0.35 * level::DOUBLE / mean_weight) END AS selection_rate
FROM mean
"""

# Query name to the statement of its expected result.
EXPECTED_SQL: dict[str, str] = {
    "ingest_filings": STAGED_FILINGS_SQL,
    "ingest_row_counts": FILING_ROW_COUNTS_SQL,
    "annualize_wages": WAGE_ANNUALIZATION_SQL,
    "wage_level_digits": WAGE_LEVEL_DIGITS_SQL,
    "normalize_employer_names": EMPLOYER_KEYS_SQL,
    "ingest_petitions": STAGED_PETITIONS_SQL,
    "ingest_market_wages": STAGED_MARKET_WAGES_SQL,
    "ingest_institutions": STAGED_INSTITUTIONS_SQL,
    "fiscal_window_filter": FISCAL_WINDOW_SQL,
    "employer_alias_table": ALIAS_TABLE_SQL,
    "attach_metros": METRO_PLACES_SQL,
    "geo_review_queue": GEO_REVIEW_SQL,
    "filing_quality_report": FILING_QUALITY_SQL,
    "quarantine_bad_filings": QUARANTINE_SQL,
    "ingest_company_tickers": COMPANY_TICKERS_SQL,
    "ingest_nonprofit_lookups": NONPROFIT_LOOKUPS_SQL,
    "ingest_bls_series": SERIES_OBSERVATIONS_SQL,
    "occupation_demand_growth": DEMAND_GROWTH_SQL,
    "changed_sources": CHANGED_SOURCES_SQL,
    "aggregate_petitions": PETITION_AGGREGATES_SQL,
    "observed_lottery_rates": OBSERVED_LOTTERY_RATES_SQL,
}
