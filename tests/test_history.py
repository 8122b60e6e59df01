"""Status histories, audits and trends against hand-written rows and plain recomputations."""

from __future__ import annotations

import datetime
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, spark_rows
from trackerlake import jobs
from trackerlake.operators.sequences import with_neighbours
from trackerlake.plans import history as H
from trackerlake.sources.schemas import SOURCE_SCHEMAS
from trackerlake.sources.tables import Tables


def _at(day, hour=0):
    return datetime.datetime(2024, 1, day, hour, tzinfo=datetime.timezone.utc)


def _table(spark, name, rows):
    """Rows of a source table from dicts; columns left out are NULL."""
    schema = SOURCE_SCHEMAS[name]
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields) for row in rows], schema)


def _tables(spark, issues, workflows=(), roles=(1, 2), statuses=((1, 0), (2, 0), (3, 1)), trackers=((1, 1),)):
    return Tables.from_frames(
        spark, issues=_table(spark, "issues", issues), workflows=_table(spark, "workflows", workflows),
        project_roles=_table(spark, "project_roles", [{"id": r, "name": "r"} for r in roles]),
        issue_statuses=_table(spark, "issue_statuses", [{"id": i, "is_closed": c} for i, c in statuses]),
        trackers=_table(spark, "trackers", [{"id": i, "default_status_id": s} for i, s in trackers]))


def _version(id_, day, status, tracker=1, **more):
    return {"id": id_, "updated_on": _at(day), "status_id": status, "tracker_id": tracker, **more}


def _way(role, tracker, old, new, type_="WorkflowTransition", **more):
    return {"role_id": role, "tracker_id": tracker, "old_status_id": old, "new_status_id": new, "type": type_, **more}


def test_one_sequence_is_spread_over_many_tasks(spark, many_parts):
    df = spark.range(5000).select(F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(-1).alias("k"), F.col("id").alias("o"), (F.col("id") * 2).alias("v"))
    out = with_neighbours(df.repartition(4, F.rand(3)), "k", "o", ["v"])
    assert out.where("k = -1").select(F.spark_partition_id()).distinct().count() > 3
    rows = {r.o: r for r in out.collect()}
    hot = [o for o in range(5000) if o % 10]
    for i, o in enumerate(hot):
        assert (rows[o].number, rows[o].following) == (i + 1, hot[i + 1] if i + 1 < len(hot) else None)
        assert rows[o].previous is None if i == 0 else rows[o].previous.v == 2 * hot[i - 1]
    assert all((rows[o].number, rows[o].following, rows[o].previous) == (1, None, None) for o in range(0, 5000, 10))


def test_history_and_audit_of_a_few_issues(spark, many_parts):
    issues = [_version(1, 3, 2), _version(1, 1, 1), _version(1, 3, 2), _version(1, 5, 2), _version(1, 6, 3), _version(2, 1, 1), _version(3, 1, 77), _version(3, 2, 1, 999)]
    ways = [_way(1, 1, 1, 2), _way(1, 1, 1, 2, assignee=1), _way(2, 1, 1, 2, "workflowTRANSITION"), _way(77, 1, 1, 2), _way(1, 1, 2, 3, "WorkflowPermission")]
    tables = _tables(spark, issues, ways)
    rows = sorted(tuple(r) for r in H.issue_status_history(tables).select("id", "version", "status_id", F.dayofmonth("left_on"), "seconds").collect())
    day = 86400.0
    assert rows == [(1, 1, 1, 3, 2 * day), (1, 2, 2, 5, 2 * day), (1, 3, 2, 6, day), (1, 4, 3, None, None), (2, 1, 1, None, None), (3, 1, 77, 2, day), (3, 2, 1, None, None)]
    changes = sorted(tuple(r) for r in H.status_change_audit(tables).drop("changed_on").collect())
    assert changes == [(1, 1, 1, 2, 2), (1, 1, 2, 3, 0), (3, 999, 77, 1, 0)]


def test_reachable_statuses(spark):
    ways = [_way(1, 1, 1, 2), _way(1, 1, 2, 3), _way(1, 1, 3, 1), _way(1, 1, 1, 9), _way(1, 1, 9, 4), _way(2, 1, 2, 3), _way(1, 2, 2, 1, "workflowtransition")]
    tables = _tables(spark, [], ways, statuses=[(1, 0), (2, 0), (3, 1), (4, 0)], trackers=[(1, 1), (2, 2), (3, 9)])
    got = sorted(tuple(r) for r in H.workflow_reachable_statuses(tables).collect())
    assert got == [(1, 1, 1, 0), (1, 1, 2, 1), (1, 1, 3, 2), (1, 2, 1, 1), (1, 2, 2, 0), (2, 1, 1, 0), (2, 2, 2, 0)]


def test_trend_of_a_few_issues(spark):
    issue = lambda id_, project, created, status, closed=None, updated=9: _version(id_, updated, status, project_id=project, created_on=_at(created, 23), closed_on=closed and _at(closed))
    tables = _tables(spark, [issue(1, 1, 1, 1), issue(2, 1, 1, 3, 4), issue(3, 1, 2, 3), issue(4, 1, 5, 3, 4), issue(5, 1, 4, 2, 4), issue(6, 7, 1, 88)])
    got = sorted((r.project_id, r.day.day, r.created, r.closed, r.open_issues) for r in H.project_issue_trend(tables).collect())
    assert got == [(1, 1, 2, 0, 2), (1, 2, 1, 0, 3), (1, 4, 1, 2, 2), (1, 5, 1, 0, 3), (1, 9, 0, 1, 2), (7, 1, 1, 0, 1)]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_laws_on_whole_tables(spark, data_dir, size):
    source, con = f"{data_dir}/{size}", duckdb.connect()
    history = jobs.issue_status_history(spark, source)
    newest = history.where("left_on is null").select("id", "status_id")
    assert_same(spark_rows(newest), spark_rows(jobs.current_issues(spark, source).select("id", "status_id")))
    spans = dict(con.sql(f"select id, epoch(max(updated_on)) - epoch(min(updated_on)) from '{source}/issues.parquet' group by 1").fetchall())
    assert {r.id: r.s or 0 for r in history.groupBy("id").agg(F.sum("seconds").alias("s")).collect()} == {i: pytest.approx(s, abs=1e-3) for i, s in spans.items()}
    changed = con.sql(f"""select count(*) from (select status_id, lag(status_id) over (partition by id order by updated_on) as before
                          from (select distinct id, updated_on, status_id from '{source}/issues.parquet')) where before <> status_id""").fetchall()[0][0]
    assert jobs.status_change_audit(spark, source).count() == changed

    rows, issues = jobs.project_issue_trend(spark, source).collect(), jobs.current_issues(spark, source)
    assert sum(r.created for r in rows) == issues.count()
    last = {}
    for r in sorted(rows, key=lambda r: r.day):
        last[r.project_id] = r.open_issues
    closed = {i for (i,) in con.sql(f"select id from '{source}/issue_statuses.parquet' where is_closed = 1").fetchall()}
    still = defaultdict(int)
    for r in issues.select("project_id", "status_id").collect():
        still[r.project_id] += r.status_id not in closed
    assert last == still
