"""Alias table, resolution tiers and ledger rows on small hand-made inputs."""

import random

from sponsorscope.functions.fuzzy import CandidateSet, token_sort_ratio
from sponsorscope.operators import resolve
from sponsorscope.operators.geo import attach_metros, geo_review_queue

GROUPS = "group_id int, canonical string, aliases array<string>"
LEDGER = "seq bigint, ledger string, name string, state string, decision string, tier string, score int, recorded_at timestamp"


def _groups(spark):
    return spark.createDataFrame(
        [
            (1, "ALPHABET / GOOGLE", ["Google LLC", "Alphabet Inc"]),
            (2, None, ["Orphan Alias"]),
            (3, "", ["Blank Group"]),
            (4, "SQUARE GROUP", ["Square", "Block Inc"]),
            # The same alias under a later group: the later canonical wins, the first position stays.
            (5, "BLOCK HOLDINGS", ["Block"]),
            (6, "   ", []),
        ],
        GROUPS,
    )


def test_alias_table(spark):
    rows = {r["alias_key"]: (r["canonical_group"], r["position"]) for r in resolve.alias_table(_groups(spark)).collect()}
    assert rows["GOOGLE"] == ("ALPHABET / GOOGLE", 1)
    assert rows["ALPHABET"] == ("ALPHABET / GOOGLE", 2)
    assert "ORPHAN ALIAS" not in rows and "BLANK" not in rows
    assert rows["SQUARE"] == ("SQUARE GROUP", 3)  # canonical 'SQUARE GROUP' normalises to SQUARE
    assert rows["BLOCK"] == ("BLOCK HOLDINGS", 5)
    assert rows[""] == ("   ", 8)


def test_resolution_tiers(spark):
    aliases = resolve.alias_table(_groups(spark))
    ledger = spark.createDataFrame(
        [
            (1, "employer_match", "MACROSOFT", None, "OLD DECISION", "manual", None, None),
            (2, "employer_match", "MACROSOFT", None, "ALPHABET / GOOGLE", "manual", None, None),
            (3, "employer_match", "IGNORED", None, "", "manual", None, None),
            (4, "employer_review", "BSQUARE", None, None, None, 92, None),
        ],
        LEDGER,
    )
    names = spark.createDataFrame(
        [("Google LLC",), ("Macrosoft Inc",), ("Googel",), ("BSquare",), ("Some Tiny Startup XYZ",), (None,), ("",)],
        "employer_name string",
    )
    got = {r["employer_name"]: (r["tier"], r["employer_group"]) for r in resolve.resolve_employers(names, aliases, ledger).collect()}
    assert got["Google LLC"] == ("exact_alias", "ALPHABET / GOOGLE")
    assert got["Macrosoft Inc"] == ("prior_decision", "ALPHABET / GOOGLE")
    assert got["BSquare"] == ("review", None)
    assert got["Some Tiny Startup XYZ"] == ("distinct", None)
    assert got[None] == ("empty", None) and got[""] == ("empty", None)
    assert got["Googel"][0] in ("review", "distinct", "token_sort_auto")
    decisions = resolve.resolve_employers(names, aliases, ledger)
    ledger_rows = resolve.employer_match_ledger(decisions, ledger).collect()
    assert [(r["employer_norm"], r["tier"], r["score"], r["origin"]) for r in ledger_rows] == [
        ("GOOGLE", "exact_alias", None, "auto")
    ]
    # BSQUARE was queued before, so the review queue has nothing new.
    assert resolve.employer_review_queue(decisions, ledger).count() == 0


def test_geo_queue_counts_spellings(spark):
    places = spark.createDataFrame(
        [("Made Up Town", "ZZ"), ("MADE UP TOWN", "zz"), ("Made-Up Town", "ZZ"), ("McLean", "VA"), (None, "VA"),
         ("Queued", "")],
        "worksite_city string, worksite_state string",
    )
    xwalk = spark.createDataFrame([("MCLEAN", "VA", "47900", "x"), ("MCLEAN", "VA", "47900", "x")],
                                  "city string, state string, cbsa_code string, cbsa_name string")
    ledger = spark.createDataFrame([(1, "geo_review", "QUEUED", None, None, None, None, None)], LEDGER)
    metros = attach_metros(places, xwalk)
    assert {(r["worksite_city"], r["cbsa_code"]) for r in metros.collect()} >= {("McLean", "47900")}
    queue = {(r["city"], r["state"]): r["spellings"] for r in geo_review_queue(metros, ledger).collect()}
    assert queue == {("MADE UP TOWN", "ZZ"): 3}


def test_best_candidate_equals_full_search():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("ABCD") for _ in range(rng.randint(0, 6)))
    rows = [(f"{word()} {word()}", f"g{i}", i) for i in range(60)]
    candidates = CandidateSet(rows)
    for text in ["", "ZZZ", *(f"{word()} {word()}" for _ in range(300))]:
        # The first of equal scores has the smallest position.
        scores = [token_sort_ratio(text, key) for key, _, _ in rows]
        assert candidates.best(text) == (scores.index(max(scores)), max(scores))
    assert CandidateSet([]).best("A") == (-1, -1.0)


def test_review_queue_row(spark):
    aliases = resolve.alias_table(_groups(spark))
    names = spark.createDataFrame([("BSquare",), ("B-Square Inc",), ("Google LLC",)], "employer_name string")
    ledger = spark.createDataFrame([], LEDGER)
    queue = resolve.employer_review_queue(resolve.resolve_employers(names, aliases, ledger), ledger).collect()
    assert ("BSQUARE", "SQUARE GROUP", 92, "") in [tuple(r) for r in queue]


def test_names_are_normalised_once_each_even_if_filtered(spark, tmp_path, capsys):
    from sponsorscope.operators.staging import distinct_employer_keys

    spark.createDataFrame([("Acme Inc",), ("Acme Inc",), ("Inc",), (None,)], "employer_name string").write.parquet(str(tmp_path / "filings"))
    keys = distinct_employer_keys(spark.read.parquet(str(tmp_path / "filings"))).filter("employer_norm <> ''")
    assert [tuple(r) for r in keys.collect()] == [("Acme Inc", "ACME")]
    keys.explain()
    below_grouping = capsys.readouterr().out.split("HashAggregate")[-1]
    assert "regexp_replace" not in below_grouping


def test_splitting_filings_normalises_each_employer_once(spark, tmp_path, capsys):
    from sponsorscope.operators.staging import with_employer_keys

    spark.createDataFrame([("Acme Inc",), ("Acme Inc",), ("Inc",), (None,)], "employer_name string").write.parquet(str(tmp_path / "filings"))
    keyed = with_employer_keys(spark.read.parquet(str(tmp_path / "filings")))
    assert sorted(r["employer_norm"] for r in keyed.collect()) == ["", "", "ACME", "ACME"]
    kept = keyed.filter("employer_norm <> ''").selectExpr("employer_name", "employer_norm", "length(employer_norm) AS n")
    assert [tuple(r) for r in kept.collect()] == [("Acme Inc", "ACME", 4)] * 2
    capsys.readouterr()
    kept.explain()
    assert capsys.readouterr().out.count("regexp_replace(regexp_replace(regexp_replace(") == 1
