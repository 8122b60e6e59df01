"""The filter keeps every row with a match and hardly any other."""

from pyspark.sql import functions as F

from trackerlake.llm import membership
from trackerlake.llm.membership import probably_in, without


def test_all_matches_and_few_others(spark):
    rows = spark.range(50_000).select("id", F.lit("x").alias("place"), F.lit("y").alias("bits")).union(spark.sql("select null, 'x', 'y'"))
    chosen = spark.range(0, 50_000, 37).select("id")
    kept = [r.id for r in probably_in(rows, "id", chosen).collect()]
    assert set(range(0, 50_000, 37)) <= set(kept) and len(kept) < 1.15 * len(range(0, 50_000, 37)) + 4000 and None not in kept
    assert probably_in(rows, "id", chosen.limit(0)).count() == 0


def test_a_full_filter_lets_more_through(spark, monkeypatch):
    monkeypatch.setattr(membership, "MOST_BITS", 2 ** 15)
    chosen = spark.range(0, 200_000, 2).select("id")
    assert chosen.join(probably_in(spark.range(200_000), "id", chosen), "id", "left_anti").count() == 0


def test_rows_without_a_dropped_key_stay(spark):
    rows = spark.range(5000).select(F.when(F.col("id") > 0, F.col("id")).alias("key"), F.col("id").alias("place"))
    dropped = spark.range(0, 5000, 7).select(F.col("id").alias("key"))
    left = without(rows, "key", dropped)
    assert left.columns == rows.columns
    assert sorted(r.place for r in left.collect()) == [i for i in range(5000) if i == 0 or i % 7]
    assert without(rows, "key", dropped.limit(0)).count() == 5000
