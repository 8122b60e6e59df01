"""Reference SQL of the queries whose result plain SQL can state.

Each entry is DuckDB SQL over views named after the source tables; the tests
compare the Spark jobs with it. The SQL lives in ``.sql`` files beside the code
of the query it checks.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent

#: Query name to the .sql file that states its result.
ORACLE_FILES = {
    "current_issues": "plans/current_issues.sql",
    "joined_custom_values": "plans/joined_custom_values.sql",
    "sanitized_field_names": "plans/sanitized_field_names.sql",
    "user_display_names": "plans/user_display_names.sql",
    "project_status_names": "plans/project_status_names.sql",
    "issue_counts_by_project_status": "plans/issue_counts_by_project_status.sql",
    "assignee_open_issues": "plans/assignee_open_issues.sql",
    "field_tracker_links": "plans/field_tracker_links.sql",
    "field_role_links": "plans/field_role_links.sql",
    "permission_field_catalog": "plans/permission_field_catalog.sql",
    "permission_matrix": "plans/permission_matrix.sql",
    "source_integrity": "plans/source_integrity.sql",
    "custom_value_owner_integrity": "plans/custom_value_owner_integrity.sql",
    "workflow_rule_overrides": "plans/workflow_rule_overrides.sql",
    "disabled_fields_by_tracker": "plans/disabled_fields_by_tracker.sql",
    "report_dropped_issues": "plans/report_dropped_issues.sql",
    "load_tables": "plans/load_tables.sql",
    "issue_multi_values": "plans/issue_multi_values.sql",
    "issue_tree_sizes": "plans/issue_tree_sizes.sql",
    "unreachable_issues": "plans/unreachable_issues.sql",
    "issue_subtree_totals": "plans/issue_subtree_totals.sql",
    "issue_root_paths": "plans/issue_root_paths.sql",
    "rebuild_nested_set": "plans/rebuild_nested_set.sql",
    "nested_set_drift": "plans/nested_set_drift.sql",
    "rebuild_project_nested_set": "plans/rebuild_project_nested_set.sql",
    "values_on_disabled_fields": "plans/values_on_disabled_fields.sql",
}

#: Summaries of the matrix, stated over the matrix SQL: (status filter, query name).
_SUMMARIES = {
    "summary_all_statuses": "",
    "summary_open_statuses": "AND s_closed = 0",
    "summary_open_closed_diff": None,
    "summary_closed_statuses": "AND s_closed = 1",
}

_SUMMARY = """
SELECT DISTINCT tracker, field, role, rule_precedence,
       CASE rule_precedence WHEN 0 THEN 'disabled' WHEN 1 THEN 'hidden' WHEN 2 THEN 'readonly'
                            WHEN 3 THEN 'required' WHEN 4 THEN 'optional' END AS rule
FROM (SELECT tracker, field, role, max(rule_precedence) AS rule_precedence
      FROM matrix WHERE r_name IS NOT NULL AND lower(r_name) <> 'admin' {filter}
      GROUP BY r_id, t_id, f_type, f_id, tracker, field, role) AS best"""


def _load() -> dict[str, str]:
    out = {name: (_ROOT / rel).read_text() for name, rel in ORACLE_FILES.items()}
    matrix = out["permission_matrix"].strip()
    for name, status_filter in _SUMMARIES.items():
        if status_filter is not None:
            out[name] = f"WITH matrix AS ({matrix})" + _SUMMARY.format(filter=status_filter)
    open_sql = _SUMMARY.format(filter="AND s_closed = 0")
    closed_sql = _SUMMARY.format(filter="AND s_closed = 1")
    out["summary_open_closed_diff"] = (
        f"WITH matrix AS ({matrix}), o AS ({open_sql}), c AS ({closed_sql})\n"
        "SELECT o.tracker, o.field, o.role, o.rule AS open_rule, c.rule AS closed_rule\n"
        "FROM o JOIN c ON o.tracker = c.tracker AND o.field = c.field AND o.role = c.role\n"
        "WHERE o.rule_precedence <> c.rule_precedence")
    references = (_ROOT / "plans/field_references.sql").read_text()
    out["user_field_references"] = references.format(
        format="user", what="user's display name", id_col="user_id", name_col="display_name",
        name_expr="CASE WHEN t.login = '' THEN t.lastname ELSE t.login END", table="users")
    out["version_field_references"] = references.format(
        format="version", what="version's name", id_col="version_id", name_col="version_name",
        name_expr="t.name", table="versions")
    missing = (_ROOT / "plans/issue_required_fields_missing.sql").read_text()
    out["issue_required_fields_missing"] = f"WITH matrix AS ({matrix})\n" + missing.split("\n", 2)[2]
    out["rule_counts_by_role"] = (
        f"WITH matrix AS ({matrix})\n"
        "SELECT r_id, r_name, rule, count(*) AS cells FROM matrix GROUP BY r_id, r_name, rule")
    return out


ORACLE_SQL = _load()
