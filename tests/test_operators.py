"""Small operators: newest row per key, size-checked broadcast, multiset comparison."""

from __future__ import annotations

import datetime

from trackerlake.operators.sizing import bounded_broadcast, bounded_broadcast_all
from trackerlake.operators.versions import latest_rows
from trackerlake.sources.snapshots import compare_rows


def test_latest_rows_ignores_late_older_versions_and_copies(spark):
    t = datetime.datetime
    # Made-up change rows: id 1 has a newer version, an exact copy and an older row that arrives last.
    rows = [(1, "b", t(2024, 5, 1)), (2, "x", t(2023, 1, 1)), (1, "b", t(2024, 5, 1)),
            (1, "a", t(2020, 1, 1)), (3, None, t(2021, 1, 1))]
    df = spark.createDataFrame(rows, "id long, v string, updated_on timestamp")
    got = sorted(tuple(r) for r in latest_rows(df).collect())
    assert got == [(1, "b", t(2024, 5, 1)), (2, "x", t(2023, 1, 1)), (3, None, t(2021, 1, 1))]
    assert latest_rows(df).columns == df.columns


def test_bounded_broadcast_falls_back_past_the_limit(spark):
    small, large = spark.range(5), spark.range(50)
    assert "broadcast" in str(bounded_broadcast(small, max_rows=10)._jdf.queryExecution().logical()).lower()
    assert "broadcast" not in str(bounded_broadcast(large, max_rows=10)._jdf.queryExecution().logical()).lower()
    checked = bounded_broadcast_all([small, large], max_rows=10)
    assert [d.count() for d in checked] == [5, 50]


def test_many_rows_in_small_files_are_not_broadcast(spark, tmp_path):
    spark.range(5000).write.parquet(f"{tmp_path}/ids")
    ids = spark.read.parquet(f"{tmp_path}/ids")
    plan = lambda side: ids.join(side, "id")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" in plan(ids) and "BroadcastExchange" in plan(bounded_broadcast(ids, max_rows=5000))
    assert "BroadcastExchange" not in plan(bounded_broadcast(ids, max_rows=4999))


def test_compare_rows_counts_duplicates(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "k long, v string")
    same = spark.createDataFrame([(2, None), (1, "x"), (1, "x")], "k long, v string")
    fewer = spark.createDataFrame([(1, "x"), (2, None)], "k long, v string")
    assert compare_rows(a, same).collect()[0]["same"]
    result = compare_rows(a, fewer).collect()[0]
    assert (result["left_rows"], result["right_rows"], result["same"]) == (3, 2, False)
    retyped = spark.createDataFrame([(1, "x")], "k int, v string")
    assert not compare_rows(fewer, retyped).collect()[0]["same"]
