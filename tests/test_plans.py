"""Plan shape: no Cartesian products, filters and columns pushed into scans."""

import pytest

from sponsorscope.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["score_mart", "personal_top_targets", "archetype_shortlists", "red_flag_employers", "changed_sources",
     "exempt_subcategory_shares", "employer_rollup", "regime_change_by_employer"],
)
def test_no_cartesian_products(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = jobs.aggregate_petitions(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "landed_at" not in plan.split("ReadSchema")[-1].split("\n")[0]


def test_python_runs_only_in_decoders(spark, sf0001):
    # Python evaluation appears only for fuzzy matching, never for row scoring.
    plan = _plan(jobs.mart_profile(spark, sf0001))
    assert plan.count("MapInPandas") <= 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_sequential_rank_spans_partitions(spark):
    from pyspark.sql import functions as F

    from sponsorscope.plans.views import sequential_rank

    df = spark.range(0, 5000, numPartitions=8).select(
        F.col("id"), ((F.col("id") * 7919) % 1013).alias("v")
    )
    ranked = sequential_rank(df, [F.col("v").desc(), F.col("id").asc()])
    assert ranked.rdd.getNumPartitions() > 1 or df.rdd.getNumPartitions() > 1
    rows = ranked.orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 5001))
    expected = sorted(((r["v"], r["id"]) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    assert [(r["v"], r["id"]) for r in rows] == expected
