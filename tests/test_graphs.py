"""Graph walks against plain searches in Python."""

from __future__ import annotations

import random
from collections import defaultdict, deque

import duckdb
import pytest

from trackerlake import jobs
from trackerlake.operators import graphs as G


def _below(parents):
    """For every node, all nodes from which going up one or more steps arrives at it, and itself."""
    out = {node: {node} for node in parents}
    for node in parents:
        seen, at = set(), parents[node]
        while at in parents and at not in seen:
            out[at].add(node)
            seen.add(at)
            at = parents[at]
    return out


def test_sums_over_trees_cycles_and_orphans(spark):
    rng = random.Random(1)
    parents = {i: rng.choice([None, i, 999, *range(40)]) for i in range(40)}
    parents |= {100 + i: 100 + (i + 1) % 7 for i in range(7)} | {200: 103, 201: 200, 300: None} | {i: i - 1 for i in range(301, 340)}
    hours = {i: rng.choice([None, 1.5, 2.0]) for i in parents}
    nodes = spark.createDataFrame([(i, p, 1, hours[i]) for i, p in parents.items()], "id long, parent_id long, n long, hours double")
    got = {r.id: (r.n, r.hours) for r in G.sums_below(nodes, ["n", "hours"]).collect()}
    below = _below(parents)
    known = {i: [hours[j] for j in below[i] if hours[j] is not None] for i in parents}
    assert got == {i: (len(below[i]), sum(known[i]) if known[i] else None) for i in parents}


def test_cycles_have_their_smallest_id(spark):
    parents = {1: 1, 2: 3, 3: 2, 10: 11, 11: 12, 12: 10, 13: 12, 14: 13, 20: None, 21: 20, 30: 99}
    links = spark.createDataFrame(list(parents.items()), "id long, parent_id long")
    assert {r.id: r.cycle for r in G.cycle_members(links).collect()} == {1: 1, 2: 2, 3: 2, 10: 10, 11: 10, 12: 10}
    assert G.cycle_members(links.limit(0)).count() == 0


def test_least_steps_on_random_graphs(spark):
    rng = random.Random(2)
    edges = [(s, rng.randrange(12), rng.randrange(12)) for s in range(6) for _ in range(14)] * 2 + [(0, None, 1), (0, 1, None)]
    starts = [(s, rng.randrange(12)) for s in range(7)] + [(8, None)]
    ways, want = defaultdict(set), {}
    for s, a, b in edges:
        ways[s, a].add(b)
    for s, start in starts[:-1]:
        queue, want[s, start] = deque([start]), 0
        while queue:
            at = queue.popleft()
            for to in ways[s, at] - {None}:
                if (s, to) not in want:
                    want[s, to] = want[s, at] + 1
                    queue.append(to)
    got = G.least_steps(spark.createDataFrame(starts, "s long, node long"), spark.createDataFrame(edges, "s long, node long, to long"), ["s"]).collect()
    assert len(got) == len(want) and {(r.s, r.node): r.steps for r in got} == want


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_project_totals(spark, data_dir, scratch, size):
    source = f"{data_dir}/{size}"
    con = duckdb.connect()
    parents = dict(con.sql(f"select id, parent_id from '{source}/projects.parquet'").fetchall())
    own = {p: (n, o, h) for p, n, o, h in con.sql(f"""
        select project_id, count(*), count(s.id), sum(estimated_hours)
        from (select * from '{source}/issues.parquet' qualify row_number() over (partition by id order by updated_on desc) = 1) i
        left join (select id from '{source}/issue_statuses.parquet' where is_closed = 0) s on s.id = i.status_id group by 1""").fetchall()}
    below, rows = _below(parents), {r.project_id: r for r in jobs.project_tree_totals(spark, source).collect()}
    assert set(rows) == set(parents)
    for p, r in rows.items():
        parts = [own[q] for q in below[p] if q in own]
        assert (r.subprojects, r.issues, r.open_issues) == (len(below[p]) - 1, sum(n for n, _, _ in parts), sum(o for _, o, _ in parts))
        hours = [h for _, _, h in parts if h is not None]
        assert r.estimated_hours == (pytest.approx(sum(hours)) if hours else None)
    bounds = {r.id: r.rgt - r.lft for r in jobs.rebuild_project_nested_set(spark, source).where("lft is not null").collect()}
    chains = {p for p in parents if _ends_in_root(parents, p)}
    assert all(bounds[p] == 2 * rows[p].subprojects + 1 for p in chains)


def _ends_in_root(parents, node):
    for _ in parents:
        if parents[node] is None:
            return True
        if parents[node] not in parents:
            return False
        node = parents[node]
    return False
