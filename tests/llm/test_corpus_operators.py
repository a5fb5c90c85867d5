"""Operators that compare documents, against brute-force versions on small made-up corpora."""

import itertools
import random
import re

from pyspark.sql import functions as F

import corpus_pipeline
from sponsorscope.llm.components import connected_components
from sponsorscope.llm.contamination import build_index, find_passages
from sponsorscope.llm.line_dedup import drop_repeated_lines
from sponsorscope.llm.near_dedup import near_duplicates, pairs_by_rare_shingles
from sponsorscope.llm.shared import stored, with_keys

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(300, 200), (7, 7)]
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 160)}, 200: 200, 300: 200}


def test_rows_without_a_key_are_left_out_before_the_shuffle(spark, monkeypatch, capsys):
    rows = spark.createDataFrame([(k % 500 or None, f"text {k}") for k in range(1500)], "id bigint, text string")
    keys = stored(spark.createDataFrame([(k,) for k in range(0, 900, 7)], "id bigint"), "keys")
    expected = sorted(f"text {k}" for k in range(1500) if k % 500 and k % 500 % 7 == 0)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = with_keys(rows, keys, "id")
        assert found.columns == ["id", "text"] and sorted(r["text"] for r in found.collect()) == expected
        found.explain()
        plan = capsys.readouterr().out
        assert 0 < plan.index("Exchange hashpartitioning(id") < plan.index("getbit")
        monkeypatch.setattr("sponsorscope.llm.shared.KEY_BITS", 64)  # every bit is set
        assert sorted(r["text"] for r in with_keys(rows, keys, "id").collect()) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def edited(words: list[str], share: float, draw: random.Random) -> str:
    return " ".join(f"n{draw.random()}" if draw.random() < share else w for w in words)


def test_near_duplicates_equal_all_pairs(spark):
    draw = random.Random(11)
    texts: list[str | None] = [None, "", "  \n", "few words", "Few  words", "few words more"]
    for family in range(12):
        words = [f"f{family}w{draw.randrange(500)}" for _ in range(draw.choice([8, 30, 150, 400]))]
        texts += [edited(words, draw.choice([0, 0.005, 0.02, 0.04, 0.08]), draw) for _ in range(25)]
    sets = [frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if (w := WORD.findall((t or "").lower())) else frozenset() for t in texts]
    root = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(docs).collect()}
    assert found == {k: (len(sets[k]), root[k], root[k] == k) for k in range(len(texts))}


def test_shared_passages_alone_make_no_candidates(spark):
    """Two texts are alike and made of ten passages; each passage is also in forty texts that have little else in common."""
    passage = lambda k: range(10 * k, 10 * k + 10)
    sets = {1: [s for k in range(10) for s in passage(k)], 2: [s for k in range(10) for s in passage(k)]}
    for k in range(10):
        for other in range(40):
            name = 100 + 40 * k + other
            sets[name] = [*passage(k), *range(1000 * name, 1000 * name + 90)]
    table = spark.createDataFrame([(i, len(s), x) for i, s in sets.items() for x in s], "id bigint, n_shingles bigint, shingle bigint")
    probes, groups = spark.createDataFrame([(1,), (100,)], "id bigint"), spark.createDataFrame([], "id bigint, component bigint")
    assert [tuple(r) for r in pairs_by_rare_shingles(probes, table, groups).collect()] == [(1, 2)]


def test_near_duplicates_of_odd_rows(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, "on its own")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in found) == [(0, 0, True), (0, 0, True), (1, 1, True), (1, 1, True)]
    assert near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_repeated_lines_go_from_all_but_the_first(spark):
    rows = [
        (3, "own line three\n  SHARED LINE HERE \nend"), (1, "shared line here\nshared line here\nshort\nÀ la carte menu"),
        (2, "short\nShared Line Here\nà la carte menu"), (4, None), (5, "shared line here"), (None, "shared line here"),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("n_lines", F.lit("other"))
    out = {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in drop_repeated_lines(docs).collect()}
    assert out == {
        1: (rows[1][1], 4, 0), 2: ("short\nà la carte menu", 3, 1), 3: ("own line three\nend", 3, 1),
        4: ("", 1, 0), 5: ("", 1, 1), None: ("shared line here", 1, 0),
    }
    thrice = {r["doc_id"]: r["n_dropped"] for r in drop_repeated_lines(docs, min_docs=5).collect()}
    assert set(thrice.values()) == {0}


def test_passages_equal_a_plain_search(spark):
    draw = random.Random(4)
    words = lambda n: [draw.choice(["the", "of", "a", "Tea", "é", "x1"]) if draw.random() < 0.6 else f"w{draw.randrange(900)}" for _ in range(n)]
    items = [words(draw.choice([2, 13, 30])) for _ in range(30)] + [[]]
    docs = []
    for k in range(120):
        text = words(60)
        if k % 3 == 0:
            item = draw.choice(items)
            text[20:20] = item[draw.randrange(3) :]
        docs.append((k, ", ".join(text)))
    docs += [(500, None), (501, "")]
    windows = {(str(i), tuple(w.lower() for w in item[k : k + 13])) for i, item in enumerate(items) if item for k in range(max(1, len(item) - 12))}
    expected = {}
    for k, text in docs:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        hit, found = set(), set()
        for (item, window), at in itertools.product(windows, range(len(own))):
            if tuple(own[at : at + len(window)]) == window:
                hit.update(range(at, at + len(window)))
                found.add(item)
        expected[k] = (len(own), len(hit), sorted(found))
    bench = spark.createDataFrame([(i, " ".join(item) or None) for i, item in enumerate(items)], "item_id int, text string")
    rows = find_passages(build_index(spark.createDataFrame(docs, "doc_id bigint, text string")), bench).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in rows} == expected
    assert all(set(r["items"]) <= set(r["near"]) for r in rows)


def test_near_passages_allow_words_out_of_place(spark):
    bench = spark.createDataFrame([("q", "one two three four five")], "item_id string, text string")
    docs = spark.createDataFrame([(1, "so one two then three four five"), (2, "five four"), (3, "one two three four five")], "doc_id int, text string")
    assert {r["doc_id"]: (r["items"], r["near"]) for r in find_passages(build_index(docs), bench).collect()} == {
        1: ([], ["q"]), 2: ([], []), 3: (["q"], ["q"]),
    }


def test_pipeline_keeps_clean_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns, name
    out = corpus_pipeline.run(spark, sf0001)
    assert 0.8 * docs.count() < out.count() <= docs.count() and out.where("n_tokens * 4 != length(ids)").isEmpty()


def test_line_shared_by_all_documents_is_split_over_tasks(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    text = F.concat(F.lit("a line that all documents share\nthe line of "), F.col("doc_id"))
    docs = spark.range(0, 8000, 1, 16).withColumnRenamed("id", "doc_id").withColumn("text", text)
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        kept = drop_repeated_lines(docs)
        assert sum(row["n_dropped"] for row in kept.collect()) == 7999
        assert "skew=true" in kept._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
