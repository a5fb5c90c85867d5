"""Spelling variants, periodic stretches and text probabilities against plain versions of their rules. All texts are made up."""

import math
import random
import re
from collections import Counter

import pytest

from sponsorscope.llm.context_mixing import Bytes, Lessons, byte_code, mean_weights, plain, train
from sponsorscope.llm.runs import find_runs
from sponsorscope.llm.spelling import spelling_variants
from sponsorscope.llm.text_scores import score_texts

ODD_TEXTS = [None, "", " \n\t", "a", "É", "x" * 5000, "a\x00b", "word " * 3000]


def runs_by_trial(words):
    """Every period from every start, with the definition of a run checked word by word."""
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)  # smaller periods come first
            i = max(j, i + 1)
    return sorted(((s, length, q) for (s, length), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_trial_of_all_periods(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "A a A a A a A a", "a b " * 40]
    for _ in range(300):
        words = [rng.choice("aBc"[: rng.randint(1, 3)]) for _ in range(rng.randint(0, 60))]
        period = rng.randint(1, 6)
        texts.append(rng.choice([" ", "\n", "\t "]).join(words + words[-period:] * rng.randint(0, 6)))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id int, text string, runs string")
    for row in find_runs(docs.repartition(3)).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row["id"]] or "")
        runs = runs_by_trial(words)
        assert [tuple(r) for r in row["runs"]] == runs
        dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_spelling_variants_equal_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    stems = ["general", "éducation", "manage", "aaaaaa", "abababab"]
    words = []
    for stem in stems:
        words += [stem] * rng.randint(150, 300)
        for _ in range(25):
            at, letter = rng.randrange(len(stem)), rng.choice("abñ")
            variant = rng.choice([stem[:at] + stem[at + 1 :], stem[:at] + letter + stem[at:], stem[:at] + letter + stem[at + 1 :]])
            words += [variant] * rng.randint(1, 30)
    rng.shuffle(words)
    texts = ["; ".join(words[i::7]).replace("general", "GENERAL", 3) for i in range(7)] + ODD_TEXTS
    counts = Counter(w for w in words if len(w) >= 6)
    counts.update({w: n for t in ODD_TEXTS for w, n in Counter(re.findall("[a-z]{6,}", t or "")).items()})
    kept = {w: n for w, n in counts.items() if n >= 5}

    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    forms, partners = {}, {w: [v for v in kept if near(w, v)] for w in kept}
    for w, others in partners.items():
        best = min(others, key=lambda v: (-kept[v], v), default=None)
        forms[w] = best if best and kept[best] >= 5 * kept[w] else None
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(4)
    got = {r["word"]: r for r in spelling_variants(docs).collect()}
    assert set(got) == set(kept) and any(forms.values())
    for w, row in got.items():
        root = w
        while forms[root]:
            root = forms[root]
        assert tuple(row) == (w, forms[w], root, kept[w], len(partners[w]), kept.get(forms[w]))


@pytest.fixture(scope="module")
def talk(spark):
    rng = random.Random(5)
    words = ["the", "bank", "of", "river", "opens", "late", "Évora", "water"]
    texts = [" ".join(rng.choices(words, weights=range(8, 0, -1), k=rng.randint(3, 60))) for _ in range(300)] + ODD_TEXTS
    return spark.createDataFrame([(i, t, i % 5 != 0) for i, t in enumerate(texts)], "doc_id int, text string, learned boolean"), texts


def test_word_scores_equal_counting(spark, talk):
    docs, texts = talk
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + ["\n"] for t in texts]
    counts = Counter(w for i, ws in enumerate(tokens) if i % 5 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    rows = score_texts(docs.repartition(3), train(docs.where("learned"))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(r["base_score"], sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own), rel_tol=1e-9)
        assert r["score"] < 0
    held = [r for r in rows if r["doc_id"] % 5 == 0 and r["doc_id"] < 300]
    assert sum(r["score"] for r in held) > -len(held) * 40  # uniform bytes would cost about 300 a text


def test_model_spreads_probability_over_all_next_bytes(spark, talk):
    """The probabilities of all continuations of a text by one byte add up to that of the text's bytes so far."""
    from sponsorscope.llm.context_mixing import log_probability

    docs, _ = talk
    model = train(docs.where("learned"))
    whole = log_probability(model, [b"the ban" + bytes([b]) for b in range(256)])
    before = log_probability(model, [b"the ban"])
    assert math.isclose(sum(math.exp(x - before[0]) for x in whole), 1, rel_tol=1e-3)


def test_code_and_weights_are_learnt_from_every_text(spark):
    # Made-up texts: each of many has a pair of letters of its own.
    texts = [f"{chr(0x100 + i)}{chr(0x2000 + i)} of the river {i * i}" for i in range(1200)]
    model = train(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1))
    code, lessons = byte_code([plain(t) for t in texts]), Lessons()
    lessons.learn(code, Bytes([plain(t) for t in texts]))
    assert model.code.length.tolist() == code.length.tolist() and model.code.steps.tolist() == code.steps.tolist()
    answers = sum(code.length[Bytes([plain(t)]).symbols].sum() for t in texts)
    assert lessons.sums[:, 0, 0].sum() == answers
    assert model.weights == pytest.approx(mean_weights(lessons.sums.reshape(-1, 2).view("u8")), abs=0.02)


def test_no_text_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id int, text string, learned boolean")
    assert score_texts(empty, train(empty)).collect() == []
    assert spelling_variants(empty).collect() == [] and find_runs(empty).collect() == []
    unlearned = spark.createDataFrame([(1, "a b", None), (1, "a b", False)], "doc_id int, text string, learned boolean")
    rows = score_texts(unlearned, train(unlearned.where("learned"))).collect()
    assert [(r["n_tokens"], r["n_known"], r["train_tokens"]) for r in rows] == [(3, 0, 0)] * 2


def test_models_reach_executors_without_the_package():
    """What is sent unpickles in a process that cannot import the package."""
    import subprocess
    import sys

    from pyspark import cloudpickle

    from sponsorscope.llm.contamination import windows_of
    from sponsorscope.llm.language import fit

    data = cloudpickle.dumps((byte_code([b"ab"]), windows_of(["a b"], [0]), fit(["ab", "éé"], ["x", "y"])))
    code = "import sys, pickle; sys.path = [p for p in sys.path if p]; print(len(pickle.loads(sys.stdin.buffer.read())))"
    done = subprocess.run([sys.executable, "-c", code], input=data, capture_output=True, env={"PATH": "/usr/bin:/bin"}, cwd="/", check=True)
    assert done.stdout.strip() == b"3"
    assert Bytes([b"ab\n"]).symbols.tolist() == [10 << 8 | 97, 97 << 8 | 98, 98 << 8 | 10]
