"""How issues moved through their statuses, and whether the workflow allowed it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackerlake.operators.graphs import least_steps
from trackerlake.operators.sequences import with_neighbours
from trackerlake.plans.reports import current_issues
from trackerlake.sources.tables import Tables

#: Type of the workflow rows that let a role change a status, in lower case.
TRANSITION = "workflowtransition"


def _versions(tables: Tables, *columns: str) -> DataFrame:
    """The recorded versions of all issues, copies once."""
    return tables["issues"].select("id", "updated_on", *columns).distinct()


def _transitions(tables: Tables) -> DataFrame:
    """(role_id, tracker_id, old_status_id, new_status_id) that the workflow allows, whoever wrote or has the issue."""
    return (tables["workflows"].where(F.lower("type") == TRANSITION)
                               .select("role_id", "tracker_id", "old_status_id", "new_status_id").distinct())


def issue_status_history(tables: Tables) -> DataFrame:
    """Each recorded version of each issue, with its status and how long it stood.

    The newest version still stands: its end and its seconds are NULL.
    """
    seconds = (F.unix_micros("following") - F.unix_micros("updated_on")) / 1_000_000
    return with_neighbours(_versions(tables, "status_id"), "id", "updated_on").select(
        "id", F.col("number").alias("version"), "status_id", F.col("updated_on").alias("entered_on"), F.col("following").alias("left_on"), seconds.alias("seconds"))


def status_change_audit(tables: Tables) -> DataFrame:
    """Each recorded status change, and how many known roles may make it; 0 means that it bypassed the workflow."""
    known = tables["project_roles"].select(F.col("id").alias("role_id"))
    allowed = (_transitions(tables).join(known, "role_id", "left_semi").groupBy("tracker_id", "old_status_id", "new_status_id")
                                   .agg(F.count(F.lit(1)).alias("allowed_roles")))
    versions = with_neighbours(_versions(tables, "status_id", "tracker_id"), "id", "updated_on", ["status_id"])
    changes = (versions.where(F.col("previous.status_id") != F.col("status_id"))
                       .select("id", F.col("updated_on").alias("changed_on"), "tracker_id", F.col("previous.status_id").alias("old_status_id"),
                               F.col("status_id").alias("new_status_id")))
    return (changes.join(allowed, ["tracker_id", "old_status_id", "new_status_id"], "left")
                   .select(*changes.columns, F.coalesce("allowed_roles", F.lit(0).cast("long")).alias("allowed_roles")))


def workflow_reachable_statuses(tables: Tables) -> DataFrame:
    """Statuses that each role can bring a new issue of each tracker to by itself, with the least number of changes."""
    statuses = tables["issue_statuses"].select(F.col("id").alias("to"))
    trackers = (tables["trackers"].select(F.col("id").alias("tracker_id"), F.col("default_status_id").alias("node"))
                                  .join(statuses.withColumnRenamed("to", "node"), "node", "left_semi"))
    # A row for each role and tracker is the result itself, not a step on the way to a smaller one.
    starts = tables["project_roles"].select(F.col("id").alias("role_id")).crossJoin(trackers)
    edges = (_transitions(tables).select("role_id", "tracker_id", F.col("old_status_id").alias("node"), F.col("new_status_id").alias("to"))
                                 .join(statuses, "to", "left_semi"))
    return least_steps(starts, edges, ["role_id", "tracker_id"]).select("role_id", "tracker_id", F.col("node").alias("status_id"), "steps")


def project_issue_trend(tables: Tables) -> DataFrame:
    """Issues created and closed on each day of a project, and those open at its end.

    An issue in a closed status was closed on the day of ``closed_on``, else of
    its last update. Issues are first counted by project and day, so the running
    balance of a project only sees its days.
    """
    closed = tables["issue_statuses"].where("is_closed = 1").select(F.col("id").alias("status_id"), F.lit(True).alias("is_closed"))
    issues = current_issues(tables, "id", "project_id", "status_id", "created_on", "closed_on", "updated_on").join(closed, "status_id", "left")
    day = lambda moment, opened, ended: F.struct(F.to_date(moment).alias("day"), F.lit(opened).alias("created"), F.lit(ended).alias("closed"))
    ended = F.when(F.col("is_closed"), day(F.coalesce("closed_on", "updated_on"), 0, 1))
    events = issues.select("project_id", F.explode(F.array_compact(F.array(day(F.col("created_on"), 1, 0), ended))).alias("e"))
    days = events.groupBy("project_id", "e.day").agg(F.sum("e.created").alias("created"), F.sum("e.closed").alias("closed"))
    so_far = Window.partitionBy("project_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("open_issues", F.sum(F.col("created") - F.col("closed")).over(so_far))
