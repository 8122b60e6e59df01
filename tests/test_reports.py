"""Report tables: a hand-traced project report, and laws over the test data."""

from __future__ import annotations

import datetime
import decimal
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.builders import tables
from trackerlake import jobs
from trackerlake.plans import reports as R
from trackerlake.plans.columns import ColumnClash, custom_field_columns, plan_columns
from trackerlake.sources.tables import Tables


def _project_fixture(spark):
    # Made-up projects, users and custom values.
    fields = [(1, "Go Live", "date", 0), (2, "Owner", "user", 0), (3, "Tags", "list", 1),
              (4, "Rate", "float", 0), (5, "Ships In", "version", 0)]
    values = [("Project", 1, 1, "2015-02-03"), ("Project", 1, 2, "2"), ("Project", 1, 3, "b"),
              ("Project", 1, 3, "a"), ("Project", 1, 4, "1.5"), ("Project", 1, 5, "1"),
              ("Project", 2, 2, "1"), ("Issue", 3, 1, "2015-01-01")]
    return tables(
        spark,
        projects=[{"id": 1, "name": "A", "status": 1}, {"id": 2, "name": "B", "status": 7},
                  {"id": 3, "name": "C", "status": 9}],
        users=[{"id": 1, "login": "ann", "lastname": "Lee"}, {"id": 2, "login": "", "lastname": "Ops"}],
        versions=[{"id": 1, "name": "v1"}],
        custom_fields=[{"id": i, "type": "ProjectCustomField", "name": n, "field_format": f, "multiple": m,
                        "role_ids": []} for i, n, f, m in fields],
        custom_values=[{"id": k, "customized_type": t, "customized_id": c, "custom_field_id": f, "value": v}
                       for k, (t, c, f, v) in enumerate(values)])


def test_projects_report_traced_by_hand(spark):
    report = R.projects_report(_project_fixture(spark))
    cols = ["id", "name", "status", "Go_Live", "Owner_id", "Tags", "Rate", "Ships_In_id", "status_name",
            "Owner", "Ships_In"]
    assert [c for c in report.columns if c in cols] == cols
    got = sorted(tuple(r) for r in report.select(cols).collect())
    assert got == [
        (1, "A", 1, datetime.date(2015, 2, 3), 2, "a,b", decimal.Decimal("1.5000000000"), 1, "active", "Ops", "v1"),
        (2, "B", 7, None, 1, None, None, None, None, "ann", None),
    ]
    assert R.projects_report(_project_fixture(spark), keep_empty=True).count() == 3


def test_users_report_traced_by_hand(spark):
    # Made-up users. "Segment" repeats across users and groups, and "Status" is a column of its own.
    fields = [(4, "UserCustomField", "Segment", "string"), (9, "GroupCustomField", "segment", "int"),
              (10, "UserCustomField", "Status", "bool")]
    values = [(1, 4, "north"), (1, 10, "1"), (2, 9, " 12 "), (2, 9, " 12 ")]
    report = R.users_report(tables(
        spark,
        users=[{"id": 1, "login": "ann", "lastname": "Lee", "status": 1}, {"id": 2, "login": "", "lastname": "Ops", "status": 1},
               {"id": 3, "login": "bo", "lastname": "Ray", "status": 3}],
        custom_fields=[{"id": i, "type": t, "name": n, "field_format": f, "multiple": 0, "role_ids": []} for i, t, n, f in fields],
        custom_values=[{"id": f, "customized_type": "Principal", "customized_id": u, "custom_field_id": f, "value": v}
                       for u, f, v in values]))
    got = sorted(tuple(r) for r in report.select("id", "status", "Segment", "segment9", "Status10").collect())
    assert got == [(1, 1, "north", None, True), (2, 1, None, 12, None)]


def test_versions_report_traced_by_hand(spark):
    # Made-up versions; the field "name" clashes with the column of the table.
    fields = [(3, "name", "string"), (5, "Signed off", "date")]
    values = [(1, 3, "Aurora"), (1, 5, "2020-02-29"), (2, 5, "2021-02-29"), (2, 3, "Borealis")]
    report = R.versions_report(tables(
        spark,
        versions=[{"id": 1, "project_id": 1, "name": "1.0"}, {"id": 2, "project_id": 1, "name": "2.0"}],
        custom_fields=[{"id": i, "type": "VersionCustomField", "name": n, "field_format": f, "multiple": 0, "role_ids": []}
                       for i, n, f in fields],
        custom_values=[{"id": 10 * v + f, "customized_type": "Version", "customized_id": v, "custom_field_id": f, "value": x}
                       for v, f, x in values]))
    got = sorted(tuple(r) for r in report.select("id", "name", "name3", "Signed_off").collect())
    assert got == [(1, "1.0", "Aurora", datetime.date(2020, 2, 29)), (2, "2.0", "Borealis", None)]


def test_column_plan_traced_by_hand(spark):
    fields = [(2, "issueCustomField", "Build", "int", 0), (7, "IssueCustomField", "build", "string", 0),
              (8, "IssueCustomField", "Reviewer", "user", 0), (9, "IssueCustomField", "Helpers", "user", 1),
              (5, "ProjectCustomField", "Build", "date", 0), (6, "TimeEntryCustomField", "Rate", "float", 0)]
    t = tables(spark, custom_fields=[{"id": i, "type": k, "name": n, "field_format": f, "multiple": m, "role_ids": []}
                                     for i, k, n, f, m in fields])
    plan = custom_field_columns(spark, t["custom_fields"])
    got = sorted(tuple(r) for r in plan.select("entity", "ordinal", "field_id", "column_name", F.coalesce("name_column", F.lit("-"))).collect())
    assert got == [("issues", 1, 2, "Build", "-"), ("issues", 2, 7, "build7", "-"), ("issues", 3, 8, "Reviewer_id", "Reviewer"),
                   ("issues", 4, 9, "Helpers", "-"), ("projects", 1, 5, "Build", "-")]


def test_unresolvable_clash_fails(spark):
    # Field 3's name and its name with the id appended are both taken by earlier fields.
    t = tables(spark, custom_fields=[
        {"id": i, "type": "VersionCustomField", "name": n, "field_format": "string", "multiple": 0,
         "role_ids": []} for i, n in ((1, "x"), (2, "X3"), (3, "x"))])
    with pytest.raises(ColumnClash):
        plan_columns(t["custom_fields"], "versions")


def test_unknown_entity_fails(spark):
    with pytest.raises(ValueError):
        plan_columns(tables(spark)["custom_fields"], "time_entries")


def _brute_typed(source):
    """Expected joined values per (issue, field) of issue fields, from plain Python."""
    con = duckdb.connect()
    rows = con.sql(f"SELECT DISTINCT * FROM read_parquet('{source}/custom_values.parquet') "
                   "WHERE lower(customized_type) = 'issue'").fetchall()
    grouped = defaultdict(list)
    for _id, _type, owner, field, value in rows:
        grouped[(owner, field)].append(value)
    joined = {}
    for key, vals in grouped.items():
        present = sorted(v for v in vals if v is not None)
        joined[key] = ",".join(present) if present else None
    return joined


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_pivot_cells_match_joined_values(spark, data_dir, size):
    source = f"{data_dir}/{size}"
    t = Tables(spark, source)
    specs = plan_columns(t["custom_fields"], "issues")
    texts = [s for s in specs if s["column_type"] == "string"]
    pivot = R.custom_pivot(t, "issues").select("id", *[s["column_name"] for s in texts]).collect()
    joined = _brute_typed(source)
    owners = {owner for owner, _ in joined}
    assert {r["id"] for r in pivot} == owners
    for r in pivot:
        for s in texts:
            raw = joined.get((r["id"], s["field_id"]))
            assert r[s["column_name"]] == (raw[:255] if raw is not None else None)


def test_issue_report_laws(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.01"
    report = jobs.issues_report(spark, source)
    ids = {r[0] for r in report.select("id").collect()}
    assert len(ids) == report.count()
    dropped = {r[0] for r in jobs.report_dropped_issues(spark, source).select("id").collect()}
    current = {r[0] for r in jobs.current_issues(spark, source).select("id").collect()}
    assert not ids & dropped and ids | dropped == current
    with_empty = jobs.issues_report_with_empty(spark, source)
    assert with_empty.join(report.select("id"), "id", "left_semi").exceptAll(report).count() == 0
    renamed = jobs.issues_report_renamed_ids(spark, source).withColumnsRenamed(
        {"visible_to_id": "assigned_to_id", "target_version_id": "fixed_version_id"})
    assert renamed.columns == report.columns and renamed.exceptAll(report).count() == 0


def test_current_issues_is_idempotent(spark, data_dir):
    t = Tables(spark, f"{data_dir}/odd")
    once = R.current_issues(t)
    twice = R.current_issues(t.with_table("issues", once))
    assert once.exceptAll(twice).count() == 0 and once.count() == twice.count()


def test_cardinality_estimate_within_bound(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    got = {r[0]: r[2] for r in jobs.custom_field_cardinality_approx(spark, source).collect()}
    con = duckdb.connect()
    exact = dict(con.sql(f"SELECT custom_field_id, count(DISTINCT value) FROM "
                         f"(SELECT DISTINCT * FROM read_parquet('{source}/custom_values.parquet')) GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[k] - d) <= 0.05 * d + 1 for k, d in exact.items())


def test_report_cells_come_from_pivot_and_lookups(spark, data_dir):
    t = Tables(spark, f"{data_dir}/odd")
    report = R.issues_report(t)
    specs = plan_columns(t["custom_fields"], "issues")
    custom = [s["column_name"] for s in specs]
    pivot = R.custom_pivot(t, "issues").select("id", *custom)
    assert report.select("id", *custom).exceptAll(pivot.join(report.select("id"), "id", "left_semi")).count() == 0
    trackers = {r["id"]: r["name"] for r in t["trackers"].collect()}
    users = {r["id"]: (r["login"], r["lastname"]) for r in t["users"].collect()}
    for r in report.select("tracker_id", "tracker", "author_id", "author", "assigned_to_id", "visible_to").collect():
        assert r["tracker"] == trackers[r["tracker_id"]]
        assert r["author"] == users[r["author_id"]][0]
        if r["assigned_to_id"] in users:
            login, lastname = users[r["assigned_to_id"]]
            assert r["visible_to"] == (lastname if login == "" else login)
        else:
            assert r["visible_to"] is None
