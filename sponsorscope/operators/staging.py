"""Staging jobs: typed, conformed tables from the landed sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorscope.functions import parse as P
from sponsorscope.functions.text import normalize_employer

# Logical filing columns in staged order.
FILING_COLUMNS = (
    "case_number", "case_status", "received_date", "decision_date", "visa_class", "employer_name",
    "employer_city", "employer_state", "naics_code", "job_title", "soc_code", "soc_title",
    "wage_rate_from", "wage_rate_to", "wage_unit_of_pay", "pw_wage", "pw_unit_of_pay", "pw_wage_level",
    "worksite_city", "worksite_state", "full_time_position", "begin_date", "end_date",
    "total_worker_positions", "employer_postal_code", "agent_firm_name", "fiscal_year", "source_file",
    "landed_at",
)


def current_workbooks(filings: DataFrame) -> DataFrame:
    """The current release of each fiscal year: ``fiscal_year, source_file``.

    The latest ``landed_at`` wins; equal times go to the greater file name.
    The file list is tiny (one row per landed workbook), so the partial
    aggregate keeps this cheap whatever the filing volume.
    """
    files = filings.groupBy("fiscal_year", "source_file").agg(F.max("landed_at").alias("landed_at"))
    best = files.groupBy("fiscal_year").agg(
        F.max(F.struct("landed_at", "source_file")).alias("best")
    )
    return best.select("fiscal_year", F.col("best.source_file").alias("source_file"))


def current_workbook_list(filings: DataFrame) -> list[tuple[int, str]]:
    """The current (fiscal_year, source_file) pairs, read on the driver.

    There is one row per fiscal year, so the list is small; as literals it
    becomes a filter that Spark pushes into the Parquet scan (and prunes
    fiscal-year partitions with) instead of a join repeated at every use.
    """
    rows = current_workbooks(filings).collect()
    return sorted((r["fiscal_year"], r["source_file"]) for r in rows)


def latest_releases(filings: DataFrame, skip_files: list[str] | None = None) -> DataFrame:
    """Rows of each fiscal year's current workbook only; a later release replaces an earlier one."""
    if skip_files:
        filings = filings.filter(~F.col("source_file").isin(*skip_files))
    pairs = current_workbook_list(filings)
    if not pairs:
        return filings.limit(0)
    keep = F.lit(False)
    for year, name in pairs:
        keep = keep | ((F.col("fiscal_year") == F.lit(year)) & (F.col("source_file") == F.lit(name)))
    return filings.filter(keep)


def is_certified(status) -> F.Column:
    """Upper-cased status equal to CERTIFIED, untrimmed (' Certified' does not count)."""
    return F.upper(status) == F.lit("CERTIFIED")


def stage_filings(filings: DataFrame, skip_files: list[str] | None = None) -> DataFrame:
    """Staged filings: current release, certified rows, typed wage, level and date columns.

    Repeated rows are kept. Employer and place text is untouched here.
    """
    return stage_rows(latest_releases(filings, skip_files))


def stage_rows(filings: DataFrame) -> DataFrame:
    """Certified rows of the given workbooks with typed wage, level and date columns."""
    kept = filings.filter(is_certified(F.col("case_status")))
    present = set(kept.columns)
    cols = [F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in FILING_COLUMNS]
    return kept.select(*cols).withColumns(
        {
            "fiscal_year": F.col("fiscal_year").cast("int"),
            "wage_rate_annual": P.annualize_wage("wage_rate_from", "wage_unit_of_pay"),
            "pw_wage_annual": P.annualize_wage("pw_wage", "pw_unit_of_pay"),
            "pw_wage_level_digit": P.wage_level_digit("pw_wage_level"),
            "decision_date_parsed": P.parse_decision_timestamp("decision_date"),
        }
    )


def filing_row_counts(filings: DataFrame) -> DataFrame:
    """Raw and certified rows per landed workbook, marking the current release of each year."""
    per_file = filings.groupBy("source_file").agg(
        F.max("fiscal_year").cast("int").alias("fiscal_year"),
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(is_certified(F.col("case_status"))).alias("certified_rows"),
    )
    current = current_workbooks(filings).withColumn("current", F.lit(True))
    return (
        per_file.join(F.broadcast(current), ["fiscal_year", "source_file"], "left")
        .select(
            "source_file", "fiscal_year", "landed_at", "raw_rows", "certified_rows",
            F.coalesce("current", F.lit(False)).alias("current"),
        )
    )


def stage_petitions(petitions: DataFrame) -> DataFrame:
    """Staged petition decisions: parsed year and counts, approval rate, employer key."""
    counts = {
        c: P.parse_count(c) for c in ("initial_approval", "initial_denial", "continuing_approval", "continuing_denial")
    }
    naics = "naics" if "naics" in petitions.columns else "naics_code"
    out = petitions.select(
        P.first_year("fiscal_year").alias("fiscal_year"),
        F.col("employer"),
        normalize_employer("employer").alias("employer_norm"),
        *[v.alias(k) for k, v in counts.items()],
        F.col(naics).alias("naics_code"),
        "city", "state", "zip", "tax_id",
    )
    out = out.withColumn(
        "initial_approval_rate", P.approval_rate(F.col("initial_approval"), F.col("initial_denial"))
    )
    return out.select(
        "fiscal_year", "employer", "employer_norm", "initial_approval", "initial_denial",
        "continuing_approval", "continuing_denial", "initial_approval_rate", "naics_code",
        "city", "state", "zip", "tax_id",
    )


_WAGE_COLUMNS = (
    ("a_mean", "oews_mean_wage"),
    ("a_median", "oews_median_wage"),
    ("a_pct10", "oews_p10"),
    ("a_pct25", "oews_p25"),
    ("a_pct75", "oews_p75"),
    ("a_pct90", "oews_p90"),
)


def stage_market_wages(wages: DataFrame, vintage: int | None = None) -> DataFrame:
    """Market wage percentiles per metro and occupation from one vintage (latest by default).

    Exact repeated rows count once; suppressed and top-coded cells become null.
    """
    if vintage is None:
        latest = wages.agg(F.max("vintage").alias("vintage"))
        rows = wages.join(F.broadcast(latest), "vintage", "left_semi")
    else:
        rows = wages.filter(F.col("vintage") == F.lit(vintage))
    staged = rows.select(
        F.col("area").alias("cbsa_code"),
        F.col("area_title").alias("cbsa_name"),
        F.col("occ_code").alias("soc_code"),
        F.col("occ_title").alias("soc_title"),
        F.col("tot_emp"),
        *[P.parse_suppressed(src).alias(dst) for src, dst in _WAGE_COLUMNS],
    )
    # Rows equal in (area, occ_code, vintage) are copies, so one per key remains.
    return staged.dropDuplicates(["cbsa_code", "soc_code"])


def stage_institutions(institutions: DataFrame) -> DataFrame:
    """College directory with the employer key used for cap-exemption matching."""
    return institutions.select(
        F.col("instnm").alias("institution_name"),
        normalize_employer("instnm").alias("employer_norm"),
        "unitid", "ialias", "city", "stabbr",
        F.col("control").cast("int").alias("control"),
        F.col("sector").cast("int").alias("sector"),
    )


def distinct_wage_annualization(filings: DataFrame) -> DataFrame:
    """Each distinct (wage, pay unit) pair with its yearly wage."""
    pairs = filings.select("wage_rate_from", "wage_unit_of_pay").distinct()
    return pairs.withColumn("wage_rate_annual", P.annualize_wage("wage_rate_from", "wage_unit_of_pay"))


def distinct_wage_levels(filings: DataFrame) -> DataFrame:
    """Each distinct prevailing-wage level text with its level digit."""
    levels = filings.select("pw_wage_level").distinct()
    return levels.withColumn("pw_wage_level_digit", P.wage_level_digit("pw_wage_level"))


def with_employer_keys(filings: DataFrame) -> DataFrame:
    """``filings`` with ``employer_norm``, the normalised name of the employer.

    Spark copies a plain column into every filter and column that uses it, and would normalise
    each name several times. It does not copy what comes out of ``explode``.
    """
    return filings.select("*", F.explode(F.array(normalize_employer("employer_name"))).alias("employer_norm"))


def distinct_employer_keys(filings: DataFrame) -> DataFrame:
    """Each distinct raw employer name with its normalised key.

    The key depends on a count, so that filters on it stay behind the grouping and
    each name is normalised once, not once per filing.
    """
    names = filings.groupBy("employer_name").agg(F.count("*").alias("n"))
    return names.select("employer_name", normalize_employer(F.when(F.col("n") > 0, F.col("employer_name"))).alias("employer_norm"))


def with_canonical_soc(staged: DataFrame) -> DataFrame:
    """Staged filings whose occupation codes have lost their detail suffix (15-1252.00 becomes 15-1252)."""
    return staged.withColumn("soc_code", F.regexp_replace("soc_code", r"^([0-9]{2}-[0-9]{4})\.[0-9]{2}\z", "$1"))
