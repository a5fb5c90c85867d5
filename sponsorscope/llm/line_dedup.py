"""Removal of lines that repeat across documents.

Boilerplate such as notices, menus and signatures repeats line by line over
many documents. Each normalised line that occurs in several documents is kept
only in the document with the smallest id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sponsorscope.llm.shared import stored

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends and with A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, UPPER.lower())


def drop_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 10,
    min_docs: int = 2,
) -> DataFrame:
    """``docs`` with repeated lines taken out of the text, plus ``n_lines`` and ``n_dropped``.

    Lines whose key has at least ``min_chars`` code points and occurs in at least
    ``min_docs`` documents stay only in the smallest id that holds them, there at
    every position. A null or empty text is one empty line and becomes empty.
    Rows that share an id count as one document. A row whose id is null keeps all
    its lines and counts for nothing. Other columns pass through; existing columns
    named ``n_lines`` or ``n_dropped`` are replaced.

    The lines travel as pairs of 64-bit hashes; texts are shuffled once, to meet
    the positions of the lines they lose. The repeated lines are stored before lines
    are joined with them: Spark can then split the share of a line that a third of
    all documents have, which it can't while the same shuffle serves the count.
    """
    rest = [c for c in docs.columns if c not in (text_col, "n_lines", "n_dropped")]
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = (
        docs.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("_id"), F.xxhash64(text).alias("_text"), F.posexplode(F.split(text, "\n", -1)).alias("_at", "_line"))
        .select("_id", "_text", "_at", line_key(F.col("_line")).alias("_key"))
        .where(F.char_length("_key") >= min_chars)
        .select("_id", "_text", "_at", F.xxhash64("_key").alias("_h1"), F.xxhash64(F.lit(1), "_key").alias("_h2"))
    )
    if min_docs == 2:
        holders = lines.groupBy("_h1", "_h2").agg(F.min("_id").alias("_keeper"), F.max("_id").alias("_last"))
        repeated = holders.where(F.col("_keeper") < F.col("_last"))
    else:
        holders = lines.groupBy("_h1", "_h2", "_id").agg(F.lit(1).alias("_one")).groupBy("_h1", "_h2")
        repeated = holders.agg(F.min("_id").alias("_keeper"), F.count("*").alias("_docs")).where(F.col("_docs") >= min_docs)
    lost = (
        lines.join(stored(repeated.select("_h1", "_h2", "_keeper"), "repeated_lines"), ["_h1", "_h2"])
        .where(F.col("_id") > F.col("_keeper"))
        .groupBy("_id", "_text")
        .agg(F.collect_set("_at").alias("_lost"))
    )
    split = docs.select(*rest, text.alias(text_col), F.col(id_col).alias("_id"), F.xxhash64(text).alias("_text"))
    joined = split.join(lost, ["_id", "_text"], "left").withColumn("_lines", F.split(text_col, "\n", -1))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_lost"))
    shorter = F.array_join(F.transform(kept, lambda i: F.get(F.col("_lines"), i)), "\n")
    order = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return joined.withColumns({
        "n_lines": F.size("_lines").cast("long"),
        "n_dropped": F.coalesce(F.size("_lost"), F.lit(0)).cast("long"),
        text_col: F.when(F.col("_lost").isNull(), F.col(text_col)).otherwise(shorter),
    }).select(*order, "n_lines", "n_dropped")
