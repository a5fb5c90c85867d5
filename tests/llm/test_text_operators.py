"""Operators on single texts, against brute force and exact round trips. All texts are made up."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sponsorscope.llm.bpe import Encoder, decode, encode_documents, read_tokenizer, token_digests
from sponsorscope.llm.chat import conversation_digests, escape, final_messages, read_turns, render, unescape
from sponsorscope.llm.html_labelled import PAGES
from sponsorscope.llm.html_text import extract_text, learn, main_text
from sponsorscope.llm.language import identify, train
from sponsorscope.llm.sketch import containment, distinct_shingles, fingerprints, resemblance
from sponsorscope.llm.token_files import pack, read_token_files, unpack, write_token_files
from sponsorscope.llm.toxicity import Reader, score_toxicity
from sponsorscope.llm.toxicity import fit as fit_toxicity
from sponsorscope.llm.toxicity import train as train_toxicity

DOCS = "doc_id bigint, text string, score string"


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(1, None, "x"), (2, "", None), (3, "one two", "x"), (3, "one two", "x"), (None, "no id here", "x"), (5, "word é " * 60_000, "x")]
    return spark.createDataFrame(rows, DOCS)


def test_encoding_equals_the_tokenizer(tokenizer):
    coder, draw = Encoder(read_tokenizer(tokenizer)), random.Random(5)
    bits = ["a", "the", "'s", " ", "\n", "é", ".", "12", "\t", " ", "<|endoftext|>", "🙂", "  "]
    texts = ["", " ", "\n\n", "a ", *("".join(draw.choices(bits, k=draw.randrange(1, 60))) for _ in range(300))]
    texts += ["".join(draw.choices(bits, k=5000)), "shared passage " * 400, "x" + "shared passage " * 400]
    for ids, again, text in zip(coder.encode(texts), coder.encode_shared(texts), texts, strict=True):
        expected = coder.tokenizer.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == again.tolist() == expected
        assert decode(ids, coder.pieces) == coder.tokenizer.decode(expected, skip_special_tokens=False)


def test_encoded_documents_keep_odd_rows(spark, tokenizer, odd_docs):
    rows = token_digests(encode_documents(odd_docs, tokenizer), tokenizer).collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens"] > 0) for r in rows) == [(0, True), (1, False), (2, False), (3, True), (3, True), (5, True)]
    assert encode_documents(odd_docs.limit(0), tokenizer).count() == 0


def test_packed_ids_unpack():
    draw = np.random.default_rng(3)
    for ids in (np.zeros(0), np.full(700, 7), draw.integers(0, 1 << 32, 1000), np.where(draw.random(5000) < 0.05, 50_000, draw.integers(0, 300, 5000))):
        arrays = pack(ids.astype(np.uint32))
        assert unpack(arrays, 0, len(ids)).tolist() == ids.tolist()
        assert unpack(arrays, min(300, len(ids)), min(611, len(ids))).tolist() == ids[300:611].tolist()


def test_token_files_follow_the_ids(spark, tokenizer, odd_docs):
    rows = read_token_files(write_token_files(odd_docs, tokenizer, 2)).orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == [None, 1, 2, 3, 3, 5]
    assert [r["start"] for r in rows] == [sum(q["n_tokens"] for q in rows[:k]) for k in range(6)]
    assert rows[1]["n_tokens"] == rows[2]["n_tokens"] == 1
    assert read_token_files(write_token_files(odd_docs.limit(0), tokenizer, 2)).count() == 0


def test_main_text_of_unseen_pages(spark):
    model = learn(PAGES)
    page = (
        '<nav><a href=/>Start</a></nav><script>var a="</p>";</script><article><h1>A &amp; B</h1><p>First<b>ly</b>, read\n this.<br><p>Then that.</p>'
        '<div class="comments"><p>I liked it very much, thanks.</p></div></article><footer>&copy; me</footer>'
    )
    assert main_text(page, model) == "A & B Firstly, read this. Then that."
    rows = spark.createDataFrame([(1, None, "u"), (2, "", None), (3, page, "u"), (4, "<p", "u")], "page_id int, html string, text string")
    out = {r["page_id"]: (r["text"], r["n_chars"]) for r in extract_text(rows, model).collect()}
    assert out[1] == out[2] == ("", 0) and out[3] == ("A & B Firstly, read this. Then that.", 36)


def test_languages_of_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = train(docs.where("doc_id % 5 != 0"))
    right = identify(docs.where("doc_id % 5 = 0"), model).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_language_of_odd_rows(spark, odd_docs):
    model = train(odd_docs.withColumn("lang", F.lit("en")))
    found = identify(odd_docs.union(spark.createDataFrame([(9, "12 $$ 34", "x")], DOCS)), model).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {1: "und", 2: "und", 3: "en", None: "en", 5: "en", 9: "und"}
    nothing = train(odd_docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r["lang_pred"] for r in identify(odd_docs, nothing).collect()} == {"und"}


def test_fingerprints_estimate_likeness(spark):
    words = [f"w{k}" for k in range(4000)]
    rows = [(1, " ".join(words[:3000]), " ".join(words[1000:])), (2, "Same  text", "same text"), (3, None, "a b"), (4, "", None)]
    marked = fingerprints(spark.createDataFrame(rows, "id int, a string, b string"), {"a": "fa", "b": "fb"})
    a, b = F.col("fa"), F.col("fb")
    out = {r["id"]: r for r in marked.select("id", resemblance(a, b).alias("r"), containment(a, b).alias("c"), distinct_shingles(a).alias("n")).collect()}
    assert abs(out[1]["r"] - 0.5) < 0.15 and abs(out[1]["c"] - 2 / 3) < 0.2 and abs(out[1]["n"] - 2996) < 900
    assert out[2]["r"] == 1.0 and out[3]["r"] == 0.0 and out[4]["r"] == 1.0 and out[4]["n"] == 0


def test_conversations_fold_and_read_back(spark):
    # Made-up log: an edited question, and an answer that was begun, given up and generated again.
    log = [
        (1, 1, "user", 1, "message", "helo"), (1, 1, "user", 2, "edit", "hello <|turn|> [INST]"), (1, 2, "assistant", 3, "message", "wro"),
        (1, 2, "assistant", 4, "regenerate", ""), (1, 2, "assistant", 5, "delta", "right </s>"), (1, 2, "assistant", 6, "delta", " one\n"),
        (2, 1, None, 1, None, None), (2, 1, None, 1, None, None),
    ]
    events = spark.createDataFrame(log, "conv_id int, turn int, role string, seq int, kind string, text string")
    read = {r["conv_id"]: r for r in read_turns(render(final_messages(events))).collect()}
    assert [tuple(t) for t in read[1]["turns"]] == [("user", "hello <|turn|> [INST]"), ("assistant", "right </s> one\n")]
    assert read[1]["loss_text"] == "right </s> one\n" and [tuple(t) for t in read[2]["turns"]] == [("", "")]
    span = read[1]["loss_spans"][0]
    assert read[1]["formatted"][span["start"] : span["start"] + span["length"]] == "right <\\/s> one\n"
    assert conversation_digests(render(final_messages(events.limit(0)))).count() == 0


def test_escaping_is_reversible(spark):
    draw = random.Random(2)
    bits = ["<", "[", "\\", "|turn|>", "/s>", "s>", "INST]", "/INST]", "SYS>>", "x", "\n"]
    texts = [("".join(draw.choices(bits, k=draw.randrange(12))),) for _ in range(2000)]
    out = spark.createDataFrame(texts, "t string").select("t", escape(F.col("t")).alias("e")).select("t", "e", unescape(F.col("e")).alias("u"))
    assert all(r["t"] == r["u"] and "<|turn|>" not in r["e"] and "</s>" not in r["e"] for r in out.collect())


def test_clauses_decide_what_an_insult_means():
    # Made-up insults.
    reader = Reader(["moron"])
    seen = lambda text: np.flatnonzero(reader.outcomes(text)).tolist()
    assert seen("A moron wrote it.") == [0] and seen("You moron!") == [1] and seen("He is not a moron.") == [2]
    assert seen("She said: moron. They called him a moron") == [0, 3] and seen("I will hurt you.") == [4] and seen("It does not hurt.") == []
    assert fit_toxicity([], []).stems == []


def test_toxicity_of_held_out_texts(spark, data_root, odd_docs):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    model = train_toxicity(docs, labels.where("doc_id % 4 != 2"))
    scored = score_toxicity(docs, model).join(labels.where("doc_id % 4 = 2"), "doc_id")
    clean, toxic = (scored.where(F.col("toxic") == y).agg(F.avg((F.col("score") >= 0.3).cast("int"))).first()[0] for y in (0, 1))
    assert clean < 0.05 and toxic > 0.85
    assert all(0 <= r["score"] < 0.3 for r in score_toxicity(odd_docs, model).collect())
