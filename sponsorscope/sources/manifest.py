"""Landed-file manifest: header binding audit and change detection between ingest runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Filing workbook headers: logical column, candidate physical headers in
# priority order (compared with the trimmed, upper-cased header), and need.
FILING_HEADER_RULES: tuple[tuple[str, tuple[str, ...], str], ...] = (
    ("case_number", ("CASE_NUMBER", "CASE_NO"), "required"),
    ("case_status", ("CASE_STATUS", "STATUS"), "required"),
    ("decision_date", ("DECISION_DATE", "DECISION_DT"), "required"),
    ("employer_name", ("EMPLOYER_NAME", "EMPLOYER"), "required"),
    ("employer_state", ("EMPLOYER_STATE", "EMPLOYER_STATE_PROVINCE"), "required"),
    ("wage_rate_from", ("WAGE_RATE_OF_PAY_FROM", "WAGE_RATE_FROM"), "required"),
    ("worksite_city", ("WORKSITE_CITY", "WORK_CITY"), "required"),
    ("worksite_state", ("WORKSITE_STATE", "WORK_STATE"), "required"),
    ("soc_code", ("SOC_CODE",), "required"),
    ("wage_unit_of_pay", ("WAGE_UNIT_OF_PAY",), "required"),
    ("pw_wage_level", ("PW_WAGE_LEVEL", "PW_LEVEL", "WAGE_LEVEL"), "preferred"),
    ("pw_wage", ("PW_WAGE", "PREVAILING_WAGE"), "preferred"),
    ("naics_code", ("NAICS_CODE", "NAIC_CODE"), "preferred"),
    ("soc_title", ("SOC_NAME", "SOC_TITLE"), "preferred"),
    ("job_title", ("JOB_TITLE",), "preferred"),
    ("wage_rate_to", ("WAGE_RATE_OF_PAY_TO", "WAGE_RATE_TO"), "optional"),
    ("pw_unit_of_pay", ("PW_UNIT_OF_PAY", "PW_WAGE_UNIT"), "optional"),
    ("full_time_position", ("FULL_TIME_POSITION", "FULL_TIME"), "optional"),
    ("employer_city", ("EMPLOYER_CITY",), "optional"),
)


def header_rules(spark: SparkSession, rules=FILING_HEADER_RULES) -> DataFrame:
    """The binding rules as a small dimension: ``logical, candidate, priority, need``."""
    rows = [(logical, cand, prio, need) for logical, cands, need in rules for prio, cand in enumerate(cands)]
    return spark.createDataFrame(rows, "logical string, candidate string, priority int, need string")


def latest_entries(manifest: DataFrame) -> DataFrame:
    """Each file as its latest ingest run saw it, so that a mended file counts as whole."""
    last = manifest.groupBy("source", "file_name").agg(F.max("run_id").alias("run_id"))
    return manifest.join(last, ["source", "file_name", "run_id"], "left_semi")


def filing_header_audit(spark: SparkSession, manifest: DataFrame, rules=FILING_HEADER_RULES) -> DataFrame:
    """Per landed filing workbook: logical-to-physical map and missing required / preferred columns.

    Headers are exploded with their positions and equi-joined to the rule
    dimension on the normalised header text; the first candidate by priority
    (then by header position) binds each logical column.
    """
    files = manifest.filter(F.col("source") == F.lit("lca")).select("run_id", "file_name", "fiscal_year", "headers")
    headers = files.select(
        "run_id", "file_name", F.posexplode("headers").alias("pos", "header")
    ).withColumn("candidate", F.upper(F.regexp_replace("header", r"(?U)^\s+|\s+$", "")))
    rule_df = header_rules(spark, rules)
    hits = headers.join(F.broadcast(rule_df), "candidate")
    bound = hits.groupBy("run_id", "file_name", "logical").agg(
        F.min_by("header", F.struct("priority", "pos")).alias("physical")
    )
    mapping = bound.groupBy("run_id", "file_name").agg(
        F.map_from_entries(F.collect_list(F.struct("logical", "physical"))).alias("mapping"),
        F.collect_set("logical").alias("bound"),
    )
    required = sorted({l for l, _, n in rules if n == "required"})
    preferred = sorted({l for l, _, n in rules if n == "preferred"})
    joined = files.join(mapping, ["run_id", "file_name"], "left")
    bound_set = F.coalesce(F.col("bound"), F.array().cast("array<string>"))

    def missing(names: list[str]):
        return F.array_sort(F.array_except(F.array(*[F.lit(n) for n in names]), bound_set))

    return joined.select(
        F.col("run_id").cast("int"),
        "file_name",
        F.col("fiscal_year").cast("int"),
        F.coalesce(F.col("mapping"), F.create_map().cast("map<string,string>")).alias("mapping"),
        missing(required).alias("missing_required"),
        missing(preferred).alias("missing_preferred"),
    )


def changed_sources(manifest: DataFrame, force: bool = False) -> DataFrame:
    """Files of the latest run that are new or changed since the run before it."""
    # One row: the latest run id and the one before it (runs are few).
    run_ids = manifest.agg(F.sort_array(F.collect_set("run_id"), False).alias("r"))
    bounds = run_ids.select(
        F.try_element_at("r", F.lit(1)).alias("latest"), F.try_element_at("r", F.lit(2)).alias("prior")
    )
    current = manifest.join(F.broadcast(bounds), F.col("run_id") == F.col("latest")).select(
        "file_name", "source", "fiscal_year", "sha256", "prior"
    )
    before = manifest.join(F.broadcast(bounds), F.col("run_id") == F.col("prior")).select(
        F.col("file_name").alias("p_name"), F.col("sha256").alias("p_sha")
    )
    seen_names = before.select(F.col("p_name").alias("file_name")).distinct().withColumn("known", F.lit(True))
    seen_pairs = before.select(F.col("p_name").alias("file_name"), F.col("p_sha").alias("sha256")).distinct().withColumn(
        "same", F.lit(True)
    )
    tagged = current.join(seen_names, "file_name", "left").join(seen_pairs, ["file_name", "sha256"], "left")
    change = (
        F.when(F.col("known").isNull(), F.lit("new"))
        .when(F.col("same").isNull(), F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    out = tagged.select("file_name", "source", F.col("fiscal_year").cast("int"), "sha256", change.alias("change"))
    out = out.dropDuplicates(["file_name"])
    return out if force else out.filter(F.col("change") != F.lit("unchanged"))


# Petition file headers: logical column and the lower-case text its header contains.
PETITION_HEADER_RULES: tuple[tuple[str, str, str], ...] = (
    ("employer", "employer", "required"),
    ("initial_approval", "initial approval", "required"),
    ("initial_denial", "initial denial", "required"),
)


def _contains(text: str):
    return lambda header: header.contains(text)


def petition_files_missing_columns(manifest: DataFrame) -> DataFrame:
    """Landed petition files whose headers lack a required column."""
    files = manifest.filter(F.col("source") == F.lit("petitions"))
    lowered = F.transform("headers", lambda h: F.lower(h))
    missing = F.filter(
        F.array(*[
            F.when(~F.exists(lowered, _contains(text)), F.lit(logical))
            for logical, text, need in PETITION_HEADER_RULES if need == "required"
        ]),
        lambda x: x.isNotNull(),
    )
    return files.select("run_id", "file_name", missing.alias("missing_required")).filter(
        F.size("missing_required") > 0
    )
