"""Cleans a document table for language-model training and encodes what is left.

``STAGES`` lists the stages in order. Each takes the session, the documents that
the stage before it kept, and the corpus folder, and works on all of them. All
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sponsorscope.llm.bpe import encode_documents
from sponsorscope.llm.contamination import build_index, find_passages
from sponsorscope.llm.jobs import contaminated, tokenizer_file
from sponsorscope.llm.language import UNKNOWN, identify, train
from sponsorscope.llm.line_dedup import drop_repeated_lines
from sponsorscope.llm.near_dedup import near_duplicates
from sponsorscope.llm.shared import stored
from sponsorscope.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in any language, and fill in the language where it is missing.

    Where no document has a language to learn from, none can be told, and all stay.
    """
    model = train(docs)
    if model.languages == [UNKNOWN]:
        return docs
    found = identify(docs, model).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that several documents share out of all but one; ``n_chars`` follows the text."""
    kept = drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    spare = near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(stored(spare, "spare_documents"), "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    found = find_passages(build_index(docs), read_table(spark, sf_dir, "benchmark"))
    leaked = found.where(contaminated(F.col("n_hit"), F.col("n_words"))).select("doc_id")
    return docs.join(stored(leaked, "leaked_documents"), "doc_id", "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document that is left."""
    return encode_documents(docs, tokenizer_file())


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a corpus folder; each stage's result is stored and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
