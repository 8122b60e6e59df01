"""Snapshots, restores, CSV exports, refreshes and streams: exact round trips."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from trackerlake import jobs
from trackerlake.plans import permissions as P
from trackerlake.plans import refresh as RF
from trackerlake.plans import reports as R
from trackerlake.sources import snapshots as S
from trackerlake.sources.csv_export import export_csv, read_csv
from trackerlake.sources.tables import SchemaMismatch, Tables, read_table


def _same(a, b):
    return a.schema == b.schema and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_snapshot_round_trip(spark, data_dir, scratch):
    source = f"{data_dir}/odd"
    live = Tables(spark, source)
    root = f"{scratch}/snaps"
    manifest = S.snapshot_tables({n: live[n] for n in live}, root, "20260101T000000Z")
    assert manifest.count() == 12
    with pytest.raises(FileExistsError):
        S.snapshot_tables({"issues": live["issues"]}, root, "20260101T000000Z")
    os.makedirs(f"{root}/20990101T000000Z/issues")  # an unfinished later snapshot is ignored
    report, restored = S.restore_tables(spark, root, None, f"{scratch}/restored")
    assert {r["label"] for r in report.collect()} == {"20260101T000000Z"}
    assert all(r["matches"] for r in report.collect())
    for name in live:
        assert _same(restored[name], live[name]), name
    verified = S.verify_snapshot(spark, live, root, "20260101T000000Z").collect()
    assert all(r["same_rows"] and r["snapshot_rows"] == r["source_rows"] for r in verified)
    changed = live.with_table("issues", live["issues"].limit(10))
    assert not [r for r in S.verify_snapshot(spark, changed, root, "20260101T000000Z").collect()
                if r["table_name"] == "issues"][0]["same_rows"]


def test_missing_column_fails(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/src/trackers.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, f"{scratch}/src", "trackers")


def test_csv_round_trip(spark, scratch):
    # Made-up rows with NULL, empty text, quotes, commas and texts that look like the mark for NULL.
    df = spark.createDataFrame([("a", None, 1), ("", "x,\"y\"", 2), (None, "", None), ("\\N", "\\\\N", 3), ("\\N\n", "N", 4)], "p string, q string, n int")
    path = f"{scratch}/out.csv"
    export_csv(df, path, header=True, sort_by=["n"])
    back = read_csv(spark, path, df.schema, header=True)
    assert _same(back, df)
    with pytest.raises(FileExistsError):
        export_csv(df, path, header=True)
    lines = open([os.path.join(path, f) for f in sorted(os.listdir(path)) if f.endswith(".csv")][0]).read()
    assert lines.startswith('"p","q","n"\n')


def test_every_summary_has_one_header(spark, data_dir, scratch):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        jobs.export_permission_csv(spark, f"{data_dir}/sf0.001")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for name in ("summary_all_statuses", "summary_open_statuses", "summary_closed_statuses"):
        files = [os.path.join(d, f) for d, _, found in os.walk(scratch) if os.path.basename(d) == name for f in found if f.endswith(".csv")]
        assert sum(open(f).read().count('"tracker"') for f in files) == 1


def test_permission_csv_export(spark, data_dir, scratch):
    out = {r["name"]: (r["data_rows"], r["header"]) for r in jobs.export_permission_csv(spark, f"{data_dir}/sf0.01").collect()}
    assert out["permission_matrix"] == (25 * 40 * 12 * 34, False)
    assert all(out[n][1] for n in ("summary_all_statuses", "summary_open_statuses", "summary_closed_statuses"))


def test_incremental_report_equals_full(spark, data_dir, scratch):
    t = Tables(spark, f"{data_dir}/sf0.01")
    cutoff = datetime.datetime(2025, 1, 1, tzinfo=datetime.timezone.utc)
    before = t.with_table("issues", t["issues"].filter(F.col("updated_on") < F.lit(cutoff)))
    merged = RF.merge_changed_issues(t, R.issues_report(before), cutoff)
    assert _same(merged, R.issues_report(t))


def test_streams_equal_batch_results(spark, data_dir, scratch):
    source = f"{data_dir}/odd"
    t = Tables(spark, source)
    current = jobs.stream_current_issues(spark, source)
    assert _same(current, R.current_issues(t))
    assert _same(jobs.stream_current_issues(spark, source), current)  # a restart changes nothing
    assert _same(jobs.stream_issues_report(spark, source), R.issues_report(t))
    assert _same(jobs.stream_custom_values_pivot(spark, source), R.custom_pivot(t, "issues"))
