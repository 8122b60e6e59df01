"""The permission matrix and its summaries on a small hand-made configuration."""

from __future__ import annotations

from tests.builders import tables
from trackerlake.plans import permissions as P


def _config(spark):
    # A made-up configuration: three roles, one tracker, three statuses, three custom fields.
    return tables(
        spark,
        project_roles=[{"id": 1, "name": "Admin", "position": 1}, {"id": 2, "name": "Dev", "position": 2},
                       {"id": 3, "name": "Guest", "position": 3}],
        trackers=[{"id": 1, "name": "Bug", "position": 1, "fields_bits": 32}],
        issue_statuses=[{"id": 1, "name": "New", "position": 1, "is_closed": 0},
                        {"id": 2, "name": "Doing", "position": 2, "is_closed": 0},
                        {"id": 3, "name": "Done", "position": 3, "is_closed": 1}],
        custom_fields=[
            {"id": 3, "type": "IssueCustomField", "name": "Cost", "position": 1, "is_required": 1, "visible": 0,
             "multiple": 0, "field_format": "float", "tracker_ids": [1], "role_ids": [2]},
            {"id": 4, "type": "IssueCustomField", "name": "Notes", "position": 2, "is_required": 0, "visible": 1,
             "multiple": 0, "field_format": "text", "tracker_ids": [], "role_ids": []},
            {"id": 5, "type": "ProjectCustomField", "name": "Budget", "position": 1, "is_required": 0,
             "visible": 1, "multiple": 0, "field_format": "float", "tracker_ids": None, "role_ids": []}],
        workflows=[
            {"id": i, "type": t, "role_id": r, "tracker_id": 1, "old_status_id": s, "new_status_id": 0,
             "field_name": f, "rule": rule}
            for i, (t, r, s, f, rule) in enumerate([
                ("WorkflowPermission", 2, 3, "subject", "readonly"),
                ("WorkflowPermission", 2, 1, "due_date", "required"),
                ("WorkflowPermission", 2, 1, "description", "required"),
                ("WorkflowPermission", 2, 3, "3", "readonly"),
                ("WorkflowPermission", 3, 1, "3", "readonly"),
                ("WorkflowTransition", 2, 2, "subject", "readonly")])])


def test_matrix_cells(spark):
    matrix = P.permission_matrix(spark, _config(spark))
    assert matrix.count() == 3 * 1 * 3 * 16
    cells = {(r["r_name"], r["f_type"], r["f_id"], r["s_name"]): r["rule"] for r in matrix.collect()}
    assert [cells[("Dev", "standard", 3, s)] for s in ("New", "Doing", "Done")] == ["required", "required", "readonly"]
    assert [cells[("Dev", "standard", 4, s)] for s in ("New", "Doing", "Done")] == ["required", "optional", "optional"]
    assert {cells[("Dev", "standard", 12, s)] for s in ("New", "Doing", "Done")} == {"disabled"}
    assert [cells[("Dev", "custom", 3, s)] for s in ("New", "Doing", "Done")] == ["required", "required", "readonly"]
    assert {cells[("Dev", "custom", 4, s)] for s in ("New", "Doing", "Done")} == {"disabled"}
    assert {cells[("Guest", "standard", 3, s)] for s in ("New", "Doing", "Done")} == {"required"}
    assert {cells[("Guest", "custom", 3, s)] for s in ("New", "Doing", "Done")} == {"hidden"}


def test_summaries(spark):
    matrix = P.permission_matrix(spark, _config(spark))
    rows = {}
    for name, closed in (("all", None), ("open", 0), ("closed", 1)):
        summary = P.permission_summary(matrix, closed)
        assert summary.count() == 2 * 1 * 16
        rows[name] = {(r["role"], r["field"]): r["rule"] for r in summary.collect()}
    key = ("02:02:Dev", "03:03:subject")
    assert (rows["open"][key], rows["closed"][key], rows["all"][key]) == ("required", "readonly", "required")
    key = ("02:02:Dev", "21:03:Cost")
    assert (rows["open"][key], rows["closed"][key], rows["all"][key]) == ("required", "readonly", "required")
    assert rows["all"][("03:03:Guest", "21:03:Cost")] == "hidden"
    assert rows["all"][("02:02:Dev", "12:12:due_date")] == "disabled"
    diff = {(r["role"], r["field"]) for r in P.summary_open_closed_diff(matrix).collect()}
    assert ("02:02:Dev", "03:03:subject") in diff and ("03:03:Guest", "21:03:Cost") not in diff


def test_all_status_rank_is_max_of_open_and_closed(spark, data_dir):
    from trackerlake.sources.tables import Tables
    matrix = P.permission_matrix(spark, Tables(spark, f"{data_dir}/sf0.01")).cache()
    keys = ["tracker", "field", "role"]
    both = (P.permission_summary(matrix).alias("a")
            .join(P.permission_summary(matrix, 0).withColumnRenamed("rule_precedence", "o").drop("rule"), keys)
            .join(P.permission_summary(matrix, 1).withColumnRenamed("rule_precedence", "c").drop("rule"), keys))
    assert both.filter("rule_precedence <> greatest(o, c)").count() == 0
