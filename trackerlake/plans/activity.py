"""Issue-level checks and counts over current issues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackerlake.functions.names import display_name
from trackerlake.functions.values import is_blank
from trackerlake.plans import permissions as P
from trackerlake.plans.reports import current_issues
from trackerlake.plans.values import typed_custom_values
from trackerlake.sources.tables import Tables


def _issue_values(spark: SparkSession, tables: Tables) -> DataFrame:
    typed = typed_custom_values(spark, tables["custom_values"], tables["custom_fields"])
    return typed.filter(F.col("entity") == F.lit("issues"))


def issue_counts_by_project_status(tables: Tables) -> DataFrame:
    """Current issues and their estimated hours per known project and status."""
    issues = current_issues(tables, "project_id", "status_id", "estimated_hours")
    counts = issues.groupBy("project_id", "status_id").agg(
        F.count(F.lit(1)).alias("issues"), F.sum("estimated_hours").alias("estimated_hours"))
    projects = tables["projects"].select(F.col("id").alias("project_id"), F.col("name").alias("project"))
    statuses = tables["issue_statuses"].select(F.col("id").alias("status_id"), F.col("name").alias("status"),
                                               "is_closed")
    return (counts.join(projects, "project_id", "inner").join(statuses, "status_id", "inner")
                  .select("project_id", "status_id", "project", "status", "is_closed", "issues",
                          "estimated_hours"))


def assignee_open_issues(tables: Tables) -> DataFrame:
    """Open current issues per assignee (users and groups), with display names."""
    issues = current_issues(tables, "assigned_to_id", "status_id", "created_on")
    open_statuses = tables["issue_statuses"].filter(F.col("is_closed") == 0).select(
        F.col("id").alias("status_id"))
    open_issues = issues.join(open_statuses, "status_id", "left_semi")
    per_user = open_issues.groupBy(F.col("assigned_to_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("open_issues"), F.min("created_on").alias("oldest_created_on"))
    users = tables["users"].select(F.col("id").alias("user_id"),
                                   display_name(F.col("login"), F.col("lastname")).alias("display_name"),
                                   "type")
    return (per_user.join(users, "user_id", "inner")
                    .select("user_id", "display_name", "type", "open_issues", "oldest_created_on"))


def values_on_disabled_fields(spark: SparkSession, tables: Tables) -> DataFrame:
    """Current issues holding a value for a custom field their tracker does not use."""
    values = _issue_values(spark, tables).filter(F.col("raw_value").isNotNull()).select(
        F.col("customized_id").alias("issue_id"), "custom_field_id", "raw_value")
    issues = current_issues(tables, "id", "tracker_id").withColumnRenamed("id", "issue_id")
    issues = issues.join(tables["trackers"].select(F.col("id").alias("tracker_id")), "tracker_id", "left_semi")
    disabled = (P.disabled_fields_by_tracker(spark, tables["trackers"], tables["custom_fields"])
                .filter(F.col("f_type") == F.lit("custom"))
                .select("tracker_id", F.col("f_id").alias("custom_field_id")))
    hits = (values.join(issues, "issue_id", "inner")
                  .join(disabled, ["tracker_id", "custom_field_id"], "inner"))
    return (hits.groupBy("issue_id", "custom_field_id")
                .agg(F.first("tracker_id").alias("tracker_id"), F.min("raw_value").alias("raw_value"))
                .select("issue_id", "tracker_id", "custom_field_id", "raw_value"))


def issue_required_fields_missing(spark: SparkSession, tables: Tables) -> DataFrame:
    """Current issues lacking a value for a custom field some non-admin role must fill in.

    The required cells come from the permission matrix (a product of
    configuration tables, small enough for Spark to broadcast); each issue is
    matched to the cells of its tracker and status, and the values it has are
    removed with an anti-join.
    """
    required = P.required_custom_cells(P.permission_matrix(spark, tables)).select(
        F.col("t_id").alias("tracker_id"), F.col("s_id").alias("status_id"),
        F.col("f_id").alias("custom_field_id"), "requiring_roles")
    issues = current_issues(tables, "id", "tracker_id", "status_id").withColumnRenamed("id", "issue_id")
    wanted = issues.join(required, ["tracker_id", "status_id"], "inner")
    filled = (_issue_values(spark, tables).filter(~is_blank(F.col("raw_value")))
              .select(F.col("customized_id").alias("issue_id"), "custom_field_id"))
    return (wanted.join(filled, ["issue_id", "custom_field_id"], "left_anti")
                  .select("issue_id", "custom_field_id", "requiring_roles"))
