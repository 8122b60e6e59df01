"""Runnable jobs: each takes a Spark session and a source folder and returns a DataFrame.

A source folder holds the twelve issue-tracker tables as ``<table>.parquet``;
``catalog:<database>`` names a catalog database with these tables instead.
Jobs that publish tables write under the session's output root (see
:func:`trackerlake.sources.tables.output_root`) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackerlake.functions.names import decode_project_status, display_name
from trackerlake.plans import activity as A
from trackerlake.plans import columns as C
from trackerlake.plans import hierarchy as Hi
from trackerlake.plans import history as Hs
from trackerlake.plans import permissions as P
from trackerlake.plans import reports as R
from trackerlake.plans import values as V
from trackerlake.sources.releases import publish_together, read_released, release
from trackerlake.sources.tables import Tables, current_version, output_root


def _tables(spark: SparkSession, source: str) -> Tables:
    return Tables(spark, source)


# --- current state -----------------------------------------------------------

def current_issues(spark: SparkSession, source: str) -> DataFrame:
    """The newest version of every issue in the change extract."""
    return R.current_issues(_tables(spark, source))


# --- custom fields and values ----------------------------------------------

def sanitized_field_names(spark: SparkSession, source: str) -> DataFrame:
    """Clean column identifier of every catalog field name."""
    return C.sanitized_field_names(_tables(spark, source)["custom_fields"])


def custom_field_columns(spark: SparkSession, source: str) -> DataFrame:
    """The custom columns each report will have: name, type and name column."""
    return C.custom_field_columns(spark, _tables(spark, source)["custom_fields"])


def joined_custom_values(spark: SparkSession, source: str) -> DataFrame:
    """Values of each owner and field joined with commas."""
    from trackerlake.operators.eav import joined_custom_values as joined
    return joined(_tables(spark, source)["custom_values"])


def typed_custom_values(spark: SparkSession, source: str) -> DataFrame:
    """Joined values typed by their field's format."""
    t = _tables(spark, source)
    return V.typed_custom_values_report(spark, t["custom_values"], t["custom_fields"])


def custom_value_cast_failures(spark: SparkSession, source: str) -> DataFrame:
    """Per typed field, how many non-blank values fail to parse."""
    t = _tables(spark, source)
    return V.custom_value_cast_failures(spark, t["custom_values"], t["custom_fields"])


def custom_field_cardinality_approx(spark: SparkSession, source: str) -> DataFrame:
    """Approximate distinct values per custom field."""
    return V.custom_field_cardinality_approx(_tables(spark, source)["custom_values"])


def clean_custom_values(spark: SparkSession, source: str) -> DataFrame:
    """Splits the custom values into a clean table and a quarantine; returns the quarantined rows with their reason."""
    from trackerlake.plans.cleaning import split_custom_values
    _, quarantine = split_custom_values(_tables(spark, source), f"{output_root(spark)}/custom_values")
    return quarantine


def issue_multi_values(spark: SparkSession, source: str) -> DataFrame:
    """Values of multi-valued issue fields as sorted arrays."""
    t = _tables(spark, source)
    return V.issue_multi_values(spark, t["custom_values"], t["custom_fields"])


def issue_custom_pivot(spark: SparkSession, source: str) -> DataFrame:
    """Typed custom values of issues, one row per issue id and one column per field."""
    return R.custom_pivot(_tables(spark, source), "issues")


def user_display_names(spark: SparkSession, source: str) -> DataFrame:
    """Display name of every user and group."""
    users = _tables(spark, source)["users"]
    return users.select("id", display_name(F.col("login"), F.col("lastname")).alias("display_name"))


def project_status_names(spark: SparkSession, source: str) -> DataFrame:
    """Project status codes decoded to names."""
    projects = _tables(spark, source)["projects"]
    return projects.select("id", "status", decode_project_status(F.col("status")).alias("status_name"))


def user_field_references(spark: SparkSession, source: str) -> DataFrame:
    """Users referenced by single-valued user fields, with display names."""
    t = _tables(spark, source)
    return V.user_field_references(spark, t["custom_values"], t["custom_fields"], t["users"])


def version_field_references(spark: SparkSession, source: str) -> DataFrame:
    """Versions referenced by single-valued version fields, with names."""
    t = _tables(spark, source)
    return V.version_field_references(spark, t["custom_values"], t["custom_fields"], t["versions"])


# --- reports -------------------------------------------------------------------

def reports_home(spark: SparkSession) -> str:
    """Where every report job publishes; :func:`published_report` reads from there."""
    return f"{output_root(spark)}/reports"


def published_report(spark: SparkSession, name: str) -> DataFrame:
    """The newest ``_issues``, ``_projects``, ``_users`` or ``_versions``, whichever job wrote it."""
    return read_released(spark, reports_home(spark), name)


def _publish(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return publish_together(spark, reports_home(spark), {name: df})[name]


def issues_report(spark: SparkSession, source: str) -> DataFrame:
    """Publishes the flat issue report as ``_issues`` and returns it."""
    return _publish(spark, R.issues_report(_tables(spark, source)), "_issues")


def issues_report_with_empty(spark: SparkSession, source: str) -> DataFrame:
    """The issue report, keeping current issues that have no custom values."""
    return R.issues_report(_tables(spark, source), keep_empty=True)


def issues_report_renamed_ids(spark: SparkSession, source: str) -> DataFrame:
    """The issue report with the assignee and version ids named after their lookups."""
    return R.issues_report(_tables(spark, source), rename_ids=True)


def projects_report(spark: SparkSession, source: str) -> DataFrame:
    """Publishes the flat project report as ``_projects`` and returns it."""
    return _publish(spark, R.projects_report(_tables(spark, source)), "_projects")


def users_report(spark: SparkSession, source: str) -> DataFrame:
    """Publishes the flat user and group report as ``_users`` and returns it."""
    return _publish(spark, R.users_report(_tables(spark, source)), "_users")


def versions_report(spark: SparkSession, source: str) -> DataFrame:
    """Publishes the flat version report as ``_versions`` and returns it."""
    return _publish(spark, R.versions_report(_tables(spark, source)), "_versions")


def report_dropped_issues(spark: SparkSession, source: str) -> DataFrame:
    """Current issues the issue report leaves out, with the reasons."""
    return R.report_dropped_issues(_tables(spark, source))


# --- permission matrix ---------------------------------------------------------

def permission_field_catalog(spark: SparkSession, source: str) -> DataFrame:
    """Standard and issue custom fields with positions and sortable labels."""
    return P.permission_field_catalog_report(spark, _tables(spark, source)["custom_fields"])


def field_tracker_links(spark: SparkSession, source: str) -> DataFrame:
    """Distinct custom field to tracker links of the catalog."""
    return P.field_tracker_links(_tables(spark, source)["custom_fields"])


def field_role_links(spark: SparkSession, source: str) -> DataFrame:
    """Distinct custom field to role links of the catalog."""
    return P.field_role_links(_tables(spark, source)["custom_fields"])


def workflow_rule_overrides(spark: SparkSession, source: str) -> DataFrame:
    """The winning workflow permission rule of each cell."""
    return P.workflow_rule_overrides(spark, _tables(spark, source))


def disabled_fields_by_tracker(spark: SparkSession, source: str) -> DataFrame:
    """Fields each tracker switches off."""
    t = _tables(spark, source)
    return P.disabled_fields_by_tracker(spark, t["trackers"], t["custom_fields"])


def hidden_fields_by_role(spark: SparkSession, source: str) -> DataFrame:
    """Issue custom fields hidden from each role."""
    t = _tables(spark, source)
    return P.hidden_fields_by_role(spark, t["project_roles"], t["custom_fields"])


def permission_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Effective rule of every role, tracker, status and field."""
    return P.permission_matrix(spark, _tables(spark, source))


def rule_counts_by_role(spark: SparkSession, source: str) -> DataFrame:
    """Matrix cells per role and rule."""
    return P.rule_counts_by_role(P.permission_matrix(spark, _tables(spark, source)))


def summary_all_statuses(spark: SparkSession, source: str) -> DataFrame:
    """Most permissive rule per role, tracker and field over all statuses."""
    return P.permission_summary(P.permission_matrix(spark, _tables(spark, source)))


def summary_open_statuses(spark: SparkSession, source: str) -> DataFrame:
    """Most permissive rule per role, tracker and field over open statuses."""
    return P.permission_summary(P.permission_matrix(spark, _tables(spark, source)), closed=0)


def summary_closed_statuses(spark: SparkSession, source: str) -> DataFrame:
    """Most permissive rule per role, tracker and field over closed statuses."""
    return P.permission_summary(P.permission_matrix(spark, _tables(spark, source)), closed=1)


def summary_open_closed_diff(spark: SparkSession, source: str) -> DataFrame:
    """Triples whose rule differs between open and closed statuses."""
    return P.summary_open_closed_diff(P.permission_matrix(spark, _tables(spark, source)))


def export_permission_csv(spark: SparkSession, source: str) -> DataFrame:
    """Writes the matrix and the three summaries as CSV under a new folder; returns what was written."""
    from trackerlake.sources.csv_export import export_permission_files
    from trackerlake.sources.tables import fresh_location
    return export_permission_files(spark, _tables(spark, source), fresh_location(spark, "permission_csv"))


# --- issue checks and counts -----------------------------------------------------

def values_on_disabled_fields(spark: SparkSession, source: str) -> DataFrame:
    """Current issues holding values for custom fields their tracker does not use."""
    return A.values_on_disabled_fields(spark, _tables(spark, source))


def issue_required_fields_missing(spark: SparkSession, source: str) -> DataFrame:
    """Current issues lacking a value some non-admin role must fill in."""
    return A.issue_required_fields_missing(spark, _tables(spark, source))


def issue_counts_by_project_status(spark: SparkSession, source: str) -> DataFrame:
    """Current issues and estimated hours per project and status."""
    return A.issue_counts_by_project_status(_tables(spark, source))


def assignee_open_issues(spark: SparkSession, source: str) -> DataFrame:
    """Open current issues per assignee."""
    return A.assignee_open_issues(_tables(spark, source))


# --- hierarchies ---------------------------------------------------------------

def issue_root_paths(spark: SparkSession, source: str) -> DataFrame:
    """Root, depth and path of every reachable current issue."""
    return Hi.issue_root_paths(_tables(spark, source))


def rebuild_nested_set(spark: SparkSession, source: str) -> DataFrame:
    """Writes current issues with a rebuilt nested set to a new location and returns them."""
    from trackerlake.sources.tables import fresh_location
    location = fresh_location(spark, "issues_nested_set")
    Hi.rebuild_issue_nested_set(_tables(spark, source)).write.mode("errorifexists").parquet(location)
    return spark.read.parquet(location)


def rebuild_project_nested_set(spark: SparkSession, source: str) -> DataFrame:
    """Writes projects with a rebuilt nested set to a new location and returns them."""
    from trackerlake.sources.tables import fresh_location
    location = fresh_location(spark, "projects_nested_set")
    Hi.rebuild_project_nested_set(_tables(spark, source)).write.mode("errorifexists").parquet(location)
    return spark.read.parquet(location)


def unreachable_issues(spark: SparkSession, source: str) -> DataFrame:
    """Current issues no root reaches, as orphans or cycles."""
    return Hi.unreachable_issues(_tables(spark, source))


def nested_set_drift(spark: SparkSession, source: str) -> DataFrame:
    """Issues whose stored nested set differs from the rebuilt one."""
    return Hi.nested_set_drift(_tables(spark, source))


def issue_tree_sizes(spark: SparkSession, source: str) -> DataFrame:
    """Size and depth of each issue tree."""
    return Hi.issue_tree_sizes(_tables(spark, source))


def issue_subtree_totals(spark: SparkSession, source: str) -> DataFrame:
    """Descendants and subtree hours of each reachable issue."""
    return Hi.issue_subtree_totals(_tables(spark, source))


def project_tree_totals(spark: SparkSession, source: str) -> DataFrame:
    """Issues and hours of each project with all its subprojects."""
    return Hi.project_tree_totals(_tables(spark, source))


# --- statuses over time ------------------------------------------------------------

def issue_status_history(spark: SparkSession, source: str) -> DataFrame:
    """Every recorded version of each issue with its status and how long it stood."""
    return Hs.issue_status_history(_tables(spark, source))


def status_change_audit(spark: SparkSession, source: str) -> DataFrame:
    """Every recorded status change and the number of roles that may make it."""
    return Hs.status_change_audit(_tables(spark, source))


def workflow_reachable_statuses(spark: SparkSession, source: str) -> DataFrame:
    """Statuses each role can bring a new issue to, per tracker."""
    return Hs.workflow_reachable_statuses(_tables(spark, source))


def project_issue_trend(spark: SparkSession, source: str) -> DataFrame:
    """Issues created, closed and still open per project and day."""
    return Hs.project_issue_trend(_tables(spark, source))


# --- sources, snapshots and publishing -------------------------------------------

def load_tables(spark: SparkSession, source: str) -> DataFrame:
    """Reads the twelve source tables with declared schemas; counts and key problems per table."""
    from trackerlake.plans.integrity import load_report
    from trackerlake.sources.tables import load_tables as load
    return load_report(load(spark, source))


def load_catalog_tables(spark: SparkSession, source: str, database: str = "trackerlake") -> DataFrame:
    """Stores the source tables in a catalog database, reads them by name and describes every column.

    All jobs then accept ``catalog:<database>`` as their source.
    """
    from trackerlake.sources.catalog import described_columns, store_tables
    from trackerlake.sources.tables import load_tables as load
    return described_columns(spark, store_tables(load(spark, source), database, f"{output_root(spark)}/catalog/{database}"))


def source_integrity(spark: SparkSession, source: str) -> DataFrame:
    """Checked and dangling rows of every reference between the source tables."""
    from trackerlake.plans.integrity import source_integrity as integrity
    return integrity(_tables(spark, source))


def snapshot_root(spark: SparkSession) -> str:
    """Where snapshot jobs keep their labelled copies."""
    return f"{output_root(spark)}/snapshots"


def snapshot_tables(spark: SparkSession, source: str) -> DataFrame:
    """Writes a new labelled snapshot of the twelve source tables and returns its manifest."""
    from trackerlake.sources.snapshots import snapshot_label
    from trackerlake.sources.snapshots import snapshot_tables as snapshot
    from trackerlake.sources.tables import load_tables as load
    return snapshot(dict(load(spark, source).items()), snapshot_root(spark), snapshot_label())


def restore_latest_snapshot(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Restores the newest complete snapshot under ``root``, publishing its tables under ``target``."""
    from trackerlake.sources.snapshots import restore_tables as restore
    report, _ = restore(spark, root, None, target)
    return report


def nightly_maintenance(spark: SparkSession, source: str, label: str | None = None) -> DataFrame:
    """Backs up the sources, repairs both hierarchies, and publishes reports and permission summaries from the repaired tables.

    Give the ``label`` of a run that stopped to go on from its last finished step.
    """
    from trackerlake.plans.maintenance import maintain
    from trackerlake.sources.snapshots import snapshot_label
    from trackerlake.sources.tables import load_tables as load
    return maintain(load(spark, source), output_root(spark), snapshot_root(spark), reports_home(spark), label or snapshot_label())


def refresh_reports(spark: SparkSession, source: str) -> DataFrame:
    """Rebuilds the four report tables as one new refresh; returns its manifest."""
    from trackerlake.plans.refresh import refresh_reports as refresh
    from trackerlake.sources.tables import load_tables as load
    return refresh(load(spark, source), reports_home(spark))


# --- streams ---------------------------------------------------------------------

def _stream_target(spark: SparkSession, source: str, name: str) -> str:
    import hashlib
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{output_root(spark)}/streams/{name}/{digest}"


def stream_current_issues(spark: SparkSession, source: str) -> DataFrame:
    """Streams the issue changes of ``source`` into a current-issues table."""
    from trackerlake.streaming.upserts import stream_current_issues as run
    return run(spark, source, _stream_target(spark, source, "current_issues"))


def stream_issues_report(spark: SparkSession, source: str) -> DataFrame:
    """Streams the issue changes of ``source`` into the issue report.

    Only issues that change are evaluated again: a custom value that arrives
    later than its issue's last change is missing until the next full report.
    """
    from trackerlake.streaming.upserts import stream_issues_report as run
    target = _stream_target(spark, source, "issues_report")
    report = run(spark, source, target)
    release(spark, reports_home(spark), {"_issues": current_version(spark, f"{target}/_issues")})
    return report


def stream_custom_values_pivot(spark: SparkSession, source: str) -> DataFrame:
    """Streams the custom values of ``source`` into the issue custom-value pivot."""
    from trackerlake.streaming.upserts import stream_custom_values_pivot as run
    return run(spark, source, _stream_target(spark, source, "custom_values_pivot"))


def custom_value_owner_integrity(spark: SparkSession, source: str) -> DataFrame:
    """Custom value rows per owner type whose owner has no row in its table."""
    from trackerlake.plans.integrity import custom_value_owner_integrity as owner_integrity
    return owner_integrity(_tables(spark, source))
