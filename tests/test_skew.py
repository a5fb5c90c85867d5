"""The hot-key split join equals a plain left join."""

from pyspark.sql import functions as F

from sponsorscope.operators.skew import hot_keys, split_hot_join


def _compare(big, dim, hot):
    split = split_hot_join(big, dim, ["name"], ["key"], hot=hot)
    plain = big.join(dim, big["name"].eqNullSafe(dim["key"]), "left").select("id", "name", "grp")
    assert sorted(map(str, split.collect())) == sorted(map(str, plain.collect()))


def test_split_join_equals_plain_join(spark):
    # One key holds half of the rows; a null key and an unmatched key are included.
    big = spark.range(0, 4000).select(
        F.col("id"),
        F.when(F.col("id") % 2 == 0, F.lit("HOT")).when(F.col("id") % 97 == 1, F.lit(None))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string"))).alias("name"),
    )
    dim = spark.createDataFrame(
        [("HOT", "g-hot"), (None, "g-null"), *[(f"k{i}", f"g{i}") for i in range(40)]], "key string, grp string"
    )
    hot = hot_keys(big, ["name"], hot_rows=500)
    assert [tuple(r) for r in hot.collect()] == [("HOT", 4)]
    _compare(big, dim, hot)
    # Every key is hot, the null key too.
    _compare(big, dim, hot_keys(big, ["name"], hot_rows=1))
    # No key is.
    assert hot_keys(big, ["name"]).count() == 0
    _compare(big, dim, None)


def test_thousands_of_hot_keys(spark):
    big = spark.range(0, 20000).select("id", F.concat(F.lit("k"), (F.col("id") % 5000).cast("string")).alias("name"))
    dim = spark.range(0, 5000).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("key"), F.col("id").alias("grp"))
    hot = hot_keys(big, ["name"], hot_rows=2)
    assert hot.count() == 5000
    _compare(big, dim, hot)
