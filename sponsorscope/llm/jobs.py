"""The corpus operators applied to the tables of a corpus folder.

Each job takes a session and the folder that holds ``documents.parquet``,
``pages.parquet``, ``labels.parquet`` and ``benchmark.parquet``, and covers whole
tables and whole texts. The tokenizer jobs read ``byte_bpe_50k.json`` from the
folder named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sponsorscope.llm.bpe import encode_documents, token_digests
from sponsorscope.llm.context_mixing import train as train_mixing
from sponsorscope.llm.contamination import build_index, find_passages
from sponsorscope.llm.html_labelled import PAGES
from sponsorscope.llm.html_text import extract_text, learn
from sponsorscope.llm.language import identify, train
from sponsorscope.llm.line_dedup import drop_repeated_lines
from sponsorscope.llm.near_dedup import near_duplicates
from sponsorscope.llm.text_scores import score_texts
from sponsorscope.llm.token_files import read_token_files, write_token_files
from sponsorscope.llm.toxicity import score_toxicity
from sponsorscope.llm.toxicity import train as train_toxicity
from sponsorscope.sources.tables import read_table

END_ID = 2


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fold(id_col: str, folds: int) -> Column:
    """The fold of a document: the remainder of the CRC-32 of its id written as text."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; the model learns from four fifths of them."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang", (fold("doc_id", 5) == 0).alias("held_out"))
    model = train(docs.where(~F.col("held_out")))
    return identify(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many lines each document has and loses, and a digest of the text that stays."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    encoded = encode_documents(read_table(spark, sf_dir, "documents"), tokenizer_file())
    return token_digests(encoded, tokenizer_file())


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all token ids in order of document, read the files back, and report where each document lies in them."""
    return read_token_files(write_token_files(read_table(spark, sf_dir, "documents"), tokenizer_file(), END_ID))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, and whether it is the one to keep."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))


def contaminated(n_hit: Column, n_words: Column) -> Column:
    """Whether benchmark passages make up a twentieth of a document or more."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    found = find_passages(build_index(read_table(spark, sf_dir, "documents")), read_table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
        F.size("near").cast("long").alias("n_near_items"),
    )


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; the model learns from three quarters of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").where(fold("doc_id", 4) != 2).select("doc_id", "toxic")
    model = train_toxicity(docs, labels)
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every saved web page."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages, learn(PAGES))


def document_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How probable every document is to a language model, and to counts of single words; both learn from six sevenths of the documents."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", (fold("doc_id", 7) != 2).alias("learned"))
    scored = score_texts(docs, train_mixing(docs.where("learned")))
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
