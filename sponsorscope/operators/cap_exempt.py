"""Cap-exemption class of each employer key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorscope.functions.text import normalize_employer


def classify_cap_exempt(
    employer_keys: DataFrame,
    watchlists: DataFrame,
    institutions: DataFrame,
    nonprofits: DataFrame,
) -> DataFrame:
    """Subcategory and confidence per distinct ``employer_norm``.

    First rule that applies: empty key (NONE, HIGH); on the manual exempt list
    (AFFILIATED_NONPROFIT, HIGH); a college (HIGHER_ED, HIGH); a 501(c)(3)
    nonprofit with an NTEE code starting U or B (NONPROFIT_RESEARCH, MEDIUM);
    another 501(c)(3) (AFFILIATED_NONPROFIT, LOW); else (NONE, HIGH).
    ``institutions`` is the staged directory (with ``employer_norm``),
    ``nonprofits`` the staged nonprofit lookups.
    """
    keys = employer_keys.select("employer_norm").distinct()
    manual = (
        watchlists.filter(F.col("list_name") == F.lit("manual_cap_exempt"))
        .select(normalize_employer("entry").alias("employer_norm"))
        .distinct()
        .withColumn("is_manual", F.lit(True))
    )
    colleges = institutions.select("employer_norm").distinct().withColumn("is_college", F.lit(True))
    np_rows = nonprofits.select(
        "employer_norm", F.col("subsection_code").alias("np_subsection"), F.col("ntee_code").alias("np_ntee")
    )
    joined = (
        keys.join(manual, "employer_norm", "left")
        .join(colleges, "employer_norm", "left")
        .join(np_rows, "employer_norm", "left")
    )
    ntee = F.upper(F.col("np_ntee"))
    research = F.coalesce(ntee.startswith("U") | ntee.startswith("B"), F.lit(False))
    c501 = F.coalesce(F.col("np_subsection") == F.lit(3), F.lit(False))
    empty = F.col("employer_norm") == F.lit("")
    sub = (
        F.when(empty, F.lit("NONE"))
        .when(F.col("is_manual"), F.lit("AFFILIATED_NONPROFIT"))
        .when(F.col("is_college"), F.lit("HIGHER_ED"))
        .when(c501 & research, F.lit("NONPROFIT_RESEARCH"))
        .when(c501, F.lit("AFFILIATED_NONPROFIT"))
        .otherwise(F.lit("NONE"))
    )
    conf = (
        F.when(empty, F.lit("HIGH"))
        .when(F.col("is_manual"), F.lit("HIGH"))
        .when(F.col("is_college"), F.lit("HIGH"))
        .when(c501 & research, F.lit("MEDIUM"))
        .when(c501, F.lit("LOW"))
        .otherwise(F.lit("HIGH"))
    )
    return joined.select(
        "employer_norm", sub.alias("cap_exempt_subcategory"), conf.alias("cap_exempt_confidence")
    )
