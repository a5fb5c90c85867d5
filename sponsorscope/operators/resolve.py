"""Employer entity resolution: alias lookup, fuzzy matching, decisions and ledgers.

Only distinct names are resolved; the decisions are joined back to the filings
by the caller, so the hot employers of the filing table never reach this code
more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sponsorscope.config import Rules
from sponsorscope.functions.fuzzy import best_matches
from sponsorscope.functions.text import normalize_employer
from sponsorscope.operators.staging import distinct_employer_keys

# Upper bound on the curated alias keys shipped to every fuzzy-matching task.
MAX_ALIAS_KEYS = 200_000


def alias_table(groups: DataFrame) -> DataFrame:
    """Lookup from normalised alias key to corporate group.

    Groups are read in ``group_id`` order; a group without a canonical name is
    skipped. The canonical name and then each alias give a key. A key produced
    twice maps to the canonical of its last occurrence and keeps the position
    of its first.
    """
    kept = groups.filter(F.col("canonical").isNotNull() & (F.col("canonical") != F.lit("")))
    texts = F.concat(F.array(F.col("canonical")), F.coalesce(F.col("aliases"), F.array().cast("array<string>")))
    per_group = kept.select("group_id", "canonical", texts.alias("texts"))
    # Offset of each group's first key: keys produced by the groups before it.
    # One row per curated group, so this ordered window is small.
    offsets = per_group.select(
        "group_id",
        (
            F.sum(F.size("texts")).over(Window.orderBy("group_id").rowsBetween(Window.unboundedPreceding, -1))
        ).alias("offset"),
    )
    keyed = (
        per_group.join(offsets, "group_id")
        .select("canonical", F.coalesce("offset", F.lit(0)).alias("offset"), F.posexplode("texts").alias("idx", "text"))
        .select(
            normalize_employer(F.col("text")).alias("alias_key"),
            "canonical",
            (F.col("offset") + F.col("idx")).cast("int").alias("pos"),
        )
    )
    return keyed.groupBy("alias_key").agg(
        F.max_by("canonical", "pos").alias("canonical_group"),
        F.min("pos").alias("position"),
    )


def _alias_rows(aliases: DataFrame) -> list[tuple[str, str, int]]:
    bounded = aliases.select("alias_key", "canonical_group", "position").limit(MAX_ALIAS_KEYS + 1).collect()
    if len(bounded) > MAX_ALIAS_KEYS:
        raise ValueError(
            f"alias table has more than {MAX_ALIAS_KEYS} keys; fuzzy matching ships it to every task"
        )
    return [(r[0], r[1], r[2]) for r in bounded]


def fuzzy_alias_matches(names: DataFrame, aliases: DataFrame) -> DataFrame:
    """Best alias per distinct non-empty ``employer_norm`` by token-sort similarity.

    ``names`` has one row per distinct raw name (``employer_norm`` among its
    columns). Ties go to the alias with the smallest position. Names are
    compared with aliases only, never with each other.
    """
    # ``names`` holds one row per distinct raw name with its key. Scoring it
    # directly (keys repeated by a few spellings are scored again and folded
    # afterwards) keeps the key's regular expressions above that distinct:
    # a distinct-of-keys on top would let the optimizer drop the distinct on
    # names and normalise every filing instead of every name.
    matched = best_matches(names.select("employer_norm"), "employer_norm", _alias_rows(aliases))
    folded = matched.filter(F.col("text") != F.lit("")).groupBy("text").agg(
        F.min(F.struct("match_position", "match_key", "match_value", "score")).alias("m")
    )
    return folded.select(
        F.col("text").alias("employer_norm"),
        F.col("m.match_key").alias("alias_key"),
        F.col("m.match_value").alias("canonical_group"),
        F.col("m.score").alias("score"),
    )


def prior_employer_decisions(ledger: DataFrame) -> DataFrame:
    """Earlier accepted matches: ``employer_norm, prior_group``; the latest entry per name wins."""
    rows = ledger.filter(
        (F.col("ledger") == F.lit("employer_match"))
        & (F.length("name") > 0)
        & (F.length("decision") > 0)
    )
    return rows.groupBy(F.col("name").alias("employer_norm")).agg(
        F.max_by("decision", "seq").alias("prior_group")
    )


def resolve_employers(
    employer_names: DataFrame,
    aliases: DataFrame,
    ledger: DataFrame,
    rules: Rules = Rules(),
) -> DataFrame:
    """Corporate group per distinct raw employer name.

    First rule that applies: empty key (tier ``empty``); an earlier decision
    (``prior_decision``); an exact alias key (``exact_alias``); else the best
    fuzzy score: from the accept score ``token_sort_auto`` with the alias's
    group, from the review score ``review`` without a group, else
    ``distinct``. Thresholds compare unrounded scores. Only names that no earlier
    rule decides are scored.
    """
    names = distinct_employer_keys(employer_names)
    prior = prior_employer_decisions(ledger)
    exact = aliases.select("alias_key", F.col("canonical_group").alias("exact_group"))
    known = names.join(prior, "employer_norm", "left").join(exact, F.col("employer_norm") == F.col("alias_key"), "left")
    undecided = known.filter(F.col("prior_group").isNull() & F.col("exact_group").isNull())
    fuzzy = fuzzy_alias_matches(undecided, aliases).select(
        "employer_norm", F.col("canonical_group").alias("fuzzy_group"), F.col("score").alias("fuzzy_score")
    )
    joined = known.join(fuzzy, "employer_norm", "left")
    s = F.col("fuzzy_score")
    empty = F.col("employer_norm") == F.lit("")
    tier = (
        F.when(empty, F.lit("empty"))
        .when(F.col("prior_group").isNotNull(), F.lit("prior_decision"))
        .when(F.col("exact_group").isNotNull(), F.lit("exact_alias"))
        .when(s >= F.lit(rules.auto_accept_score), F.lit("token_sort_auto"))
        .when(s >= F.lit(rules.review_score), F.lit("review"))
        .otherwise(F.lit("distinct"))
    )
    group = (
        F.when(empty, F.lit(None).cast("string"))
        .when(F.col("prior_group").isNotNull(), F.col("prior_group"))
        .when(F.col("exact_group").isNotNull(), F.col("exact_group"))
        .when(s >= F.lit(rules.auto_accept_score), F.col("fuzzy_group"))
    )
    return joined.select(
        "employer_name",
        "employer_norm",
        group.alias("employer_group"),
        tier.alias("tier"),
        F.when(tier.isin("token_sort_auto", "review", "distinct"), s).alias("score"),
        F.col("fuzzy_group").alias("candidate_group"),
    )


def employer_match_ledger(decisions: DataFrame, ledger: DataFrame) -> DataFrame:
    """New accepted matches to append to the match ledger, none already recorded."""
    recorded = prior_employer_decisions(ledger).select("employer_norm")
    accepted = decisions.filter(F.col("tier").isin("exact_alias", "token_sort_auto"))
    fresh = accepted.join(recorded, "employer_norm", "left_anti")
    per_key = fresh.groupBy("employer_norm").agg(
        F.min(F.struct("employer_name", "employer_group", "tier", "score")).alias("d")
    )
    return per_key.select(
        "employer_norm",
        F.col("d.employer_group").alias("canonical_group"),
        F.col("d.tier").alias("tier"),
        F.when(F.col("d.tier") == F.lit("exact_alias"), F.lit(None)).otherwise(
            F.col("d.score").cast("int")
        ).cast("int").alias("score"),
        F.lit("auto").alias("origin"),
    )


def employer_review_queue(decisions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Names whose best fuzzy score falls in the review band, not queued before."""
    queued = ledger.filter(F.col("ledger") == F.lit("employer_review")).select(
        F.col("name").alias("employer_norm")
    )
    review = decisions.filter(F.col("tier") == F.lit("review")).join(queued, "employer_norm", "left_anti")
    per_key = review.groupBy("employer_norm").agg(
        F.min("candidate_group").alias("candidate_group"), F.min("score").alias("score")
    )
    return per_key.select(
        "employer_norm",
        "candidate_group",
        F.col("score").cast("int").alias("score"),
        F.lit("").alias("decision"),
    )
