"""Forest walks and nested-set numbering, against a plain recursive walk."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from trackerlake import jobs
from trackerlake.operators import hierarchy as H


def _nodes(spark, rows):
    return spark.createDataFrame(rows, "id long, parent_id long, root_id long, lft long, rgt long")


FOREST = [(1, None), (2, 1), (3, 1), (4, 2), (5, None), (6, 7), (7, None),
          (8, 99), (9, 8), (10, 11), (11, 10), (12, 12)]


def test_small_forest(spark):
    nodes = _nodes(spark, [(i, p, -1, -1, -1) for i, p in FOREST])
    got = {r["id"]: (r["root_id"], r["lft"], r["rgt"]) for r in H.rebuild_nested_set(nodes).collect()}
    assert got == {1: (1, 1, 8), 2: (1, 2, 5), 3: (1, 6, 7), 4: (1, 3, 4), 5: (5, 9, 10),
                   6: (7, 12, 13), 7: (7, 11, 14), 8: (-1, -1, -1), 9: (-1, -1, -1),
                   10: (-1, -1, -1), 11: (-1, -1, -1), 12: (-1, -1, -1)}
    reasons = {r["id"]: r["reason"] for r in H.unreachable_nodes(nodes).collect()}
    assert reasons == {8: "orphan", 9: "orphan", 10: "cycle", 11: "cycle", 12: "cycle"}


def test_too_deep_tree_fails(spark):
    chain = [(1, None)] + [(i, i - 1) for i in range(2, 103)]
    nodes = _nodes(spark, [(i, p, None, None, None) for i, p in chain])
    with pytest.raises(H.TreeTooDeep):
        H.root_paths(nodes)
    ok = _nodes(spark, [(i, p, None, None, None) for i, p in chain[:101]])
    assert H.root_paths(ok).agg(F.max("depth")).collect()[0][0] == 100


def test_deep_orphan_chain_is_not_a_failure(spark):
    chain = [(1, 0)] + [(i, i - 1) for i in range(2, 140)]
    nodes = _nodes(spark, [(i, p, None, None, None) for i, p in chain])
    assert H.unreachable_nodes(nodes).filter(F.col("reason") == "orphan").count() == 139


def test_rows_stay_small_on_long_chains_and_cycles(spark):
    n = 100_000
    orphans = spark.range(1, n + 1).select("id", (F.col("id") - 1).alias("parent_id"))
    ring = spark.range(n + 1, n + 1001).select("id", F.when(F.col("id") == n + 1000, n + 1).otherwise(F.col("id") + 1).alias("parent_id"))
    below = spark.range(n + 1001, n + 1301).select("id", (F.col("id") - 1).alias("parent_id"))
    walked = H.walk_forest(orphans.unionByName(ring).unionByName(below))
    rows = {r.status: (r.n, r.longest) for r in walked.groupBy("status").agg(F.count("*").alias("n"), F.max(F.size("seg")).alias("longest")).collect()}
    assert {status: count for status, (count, _) in rows.items()} == {"orphan": n, "cycle": 1300}
    assert all((longest or 0) <= H.MAX_DEPTH + 1 for _, longest in rows.values())


def _expected(source):
    con = duckdb.connect()
    rows = con.sql(f"SELECT id, parent_id FROM read_parquet('{source}/issues.parquet') "
                   "QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) = 1").fetchall()
    children = {}
    for i, p in rows:
        if p is not None:
            children.setdefault(p, []).append(i)
    out, counter = {}, [1]

    def walk(node, root, depth, path):
        lft = counter[0]
        counter[0] += 1
        size = 1
        for child in sorted(children.get(node, [])):
            size += walk(child, root, depth + 1, path + [child])
        out[node] = (root, lft, counter[0], depth, tuple(path), size)
        counter[0] += 1
        return size

    for root in sorted(i for i, p in rows if p is None):
        walk(root, root, 0, [root])
    return out, {i for i, _ in rows}


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_issue_forest_matches_recursive_walk(spark, data_dir, scratch, size):
    source = f"{data_dir}/{size}"
    want, all_ids = _expected(source)
    rebuilt = {r["id"]: (r["root_id"], r["lft"], r["rgt"]) for r in jobs.rebuild_nested_set(spark, source).collect()}
    assert set(rebuilt) == all_ids
    assert {k: rebuilt[k] for k in want} == {k: v[:3] for k, v in want.items()}
    paths = {r["id"]: (r["root_id"], r["depth"], tuple(r["path"])) for r in jobs.issue_root_paths(spark, source).collect()}
    assert paths == {k: (v[0], v[3], v[4]) for k, v in want.items()}
    unreachable = {r["id"] for r in jobs.unreachable_issues(spark, source).collect()}
    assert unreachable == all_ids - set(want)
    totals = {r["id"]: r["descendants"] for r in jobs.issue_subtree_totals(spark, source).collect()}
    assert totals == {k: v[5] - 1 for k, v in want.items()}
    bounds = sorted(b for k in want for b in rebuilt[k][1:])
    assert bounds == list(range(1, 2 * len(want) + 1))


def test_rebuild_is_idempotent(spark, data_dir):
    from trackerlake.plans.reports import current_issues
    from trackerlake.sources.tables import Tables
    once = H.rebuild_nested_set(current_issues(Tables(spark, f"{data_dir}/sf0.01")))
    once = once.cache()
    twice = H.rebuild_nested_set(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_project_nested_set(spark, data_dir, scratch):
    got = jobs.rebuild_project_nested_set(spark, f"{data_dir}/sf0.01")
    reached = got.join(H.root_paths(got).select("id"), "id", "left_semi")
    n = reached.count()
    bounds = sorted([r[0] for r in reached.select("lft").collect()] + [r[0] for r in reached.select("rgt").collect()])
    assert bounds == list(range(1, 2 * n + 1))


def test_sibling_sums_do_not_depend_on_id_spacing(spark, monkeypatch):
    roots = spark.range(3000).select((F.col("id") * 2 ** 20).alias("id"), F.lit(None).cast("long").alias("parent_id"), F.lit(1).alias("size"))
    totals = []
    group_by = type(roots).groupBy
    monkeypatch.setattr(type(roots), "groupBy", lambda self, *by: totals.append(self.select(*by).distinct().count()) or group_by(self, *by))
    rows = H._prefix_before(roots, F.col("parent_id"), "id", "size").collect()
    assert all(r.before == r.id >> 20 for r in rows) and len(rows) == 3000
    assert totals and max(totals) <= 8
