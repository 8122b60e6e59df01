"""The nightly run: every output equals that of its own job, and a failure stops all that follows."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same, spark_rows
from trackerlake import jobs
from trackerlake.plans import hierarchy as Hi
from trackerlake.plans import maintenance as M
from trackerlake.plans import permissions as P
from trackerlake.plans import reports as R
from trackerlake.sources.csv_export import read_csv
from trackerlake.sources.tables import Tables


def _summaries(scratch):
    return [os.path.join(d, name) for d, names, _ in os.walk(scratch) for name in names if name in P.SUMMARIES]


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_outputs(spark, data_dir, scratch, size):
    source = f"{data_dir}/{size}"
    live = Tables(spark, source)
    rows = {(r.step, r.output): (r.row_count, r.repaired_rows) for r in jobs.nightly_maintenance(spark, source).collect()}
    assert len(rows) == 12 + 2 + 4 + 3
    assert all(rows["snapshot", name] == (live[name].count(), None) for name in live)

    rebuilt = {"issues": Hi.rebuild_issue_nested_set(live), "projects": Hi.rebuild_project_nested_set(live)}
    drift = {r.id for r in Hi.nested_set_drift(live, rebuilt["issues"]).collect()}
    assert rows["hierarchy", "issues"] == (rebuilt["issues"].count(), len(drift))
    mended = live.with_table("issues", rebuilt["issues"]).with_table("projects", rebuilt["projects"])
    for name, build in R.REPORTS.items():
        published = jobs.published_report(spark, name)
        assert_same(spark_rows(published), spark_rows(build(mended)))
        assert rows["report", name][0] == published.count()
    assert rows["report", "_issues"][1] == sum(r.id in drift for r in jobs.published_report(spark, "_issues").select("id").collect())
    assert rows["report", "_users"][1] is None

    matrix = P.permission_matrix(spark, live)
    for path in _summaries(scratch):
        name = os.path.basename(path)
        want = P.permission_summary(matrix, P.SUMMARIES[name])
        assert_same(spark_rows(read_csv(spark, path, want.schema, header=True)), spark_rows(want))
        assert rows["summary", name] == (want.count(), None)
    assert len(_summaries(scratch)) == 3


def test_reports_take_the_repaired_issues_as_they_are(spark, data_dir, scratch, monkeypatch):
    pick = R.current_issues

    def some_columns(tables, *columns):
        assert columns, "whole issues are picked again"
        return pick(tables, *columns)

    monkeypatch.setattr(R, "current_issues", some_columns)
    assert jobs.nightly_maintenance(spark, f"{data_dir}/sf0.001").count() == 21


@pytest.mark.parametrize("failing", ["snapshot_tables", "publish_table", "refresh_reports", "export_summary"])
def test_a_failed_step_stops_the_run_and_can_be_gone_on_with(spark, data_dir, scratch, monkeypatch, failing):
    source = f"{data_dir}/sf0.001"

    def fail(*_, **__):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(M, failing, fail)
        with pytest.raises(RuntimeError, match="stopped for the test"):
            jobs.nightly_maintenance(spark, source, "run")
    done = ["snapshot_tables", "publish_table", "refresh_reports", "export_summary"].index(failing)
    assert os.path.exists(f"{scratch}/snapshots/run/_manifest") == (done > 0)
    assert os.path.exists(f"{scratch}/maintenance/run/issues") == (done > 1)
    assert os.path.exists(f"{scratch}/reports") == (done > 2)
    assert not _summaries(scratch)
    assert jobs.nightly_maintenance(spark, source, "run").count() == 21
    assert len(os.listdir(f"{scratch}/snapshots")) == 1
