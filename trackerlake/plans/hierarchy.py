"""Issue and project hierarchies: paths, repaired nested sets and tree statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackerlake.operators import hierarchy as H
from trackerlake.operators.graphs import sums_below
from trackerlake.plans.reports import current_issues
from trackerlake.sources.tables import Tables


def issue_root_paths(tables: Tables) -> DataFrame:
    """Root, depth and path of ids from the root for every reachable current issue."""
    return H.root_paths(current_issues(tables, "id", "parent_id"))


def rebuild_issue_nested_set(tables: Tables, links: DataFrame | None = None) -> DataFrame:
    """Current issues with root_id, lft and rgt recomputed from the parent links.

    ``links`` may give the ids and parents of the current issues where they are at hand.
    """
    return H.rebuild_nested_set(current_issues(tables), links=current_issues(tables, "id", "parent_id") if links is None else links)


def rebuild_project_nested_set(tables: Tables) -> DataFrame:
    """Projects with lft and rgt recomputed from the parent links."""
    return H.rebuild_nested_set(tables["projects"], root_col=None)


def unreachable_issues(tables: Tables) -> DataFrame:
    """Current issues no root reaches, marked 'orphan' or 'cycle'."""
    return H.unreachable_nodes(current_issues(tables, "id", "parent_id"))


def nested_set_drift(tables: Tables, rebuilt: DataFrame | None = None) -> DataFrame:
    """Issues whose stored (root_id, lft, rgt) differ from the rebuilt ones, NULL counting as a value."""
    stored = current_issues(tables, "id", "root_id", "lft", "rgt").select(
        "id", F.col("root_id").alias("stored_root_id"), F.col("lft").alias("stored_lft"),
        F.col("rgt").alias("stored_rgt"))
    fresh = rebuilt if rebuilt is not None else rebuild_issue_nested_set(tables)
    fresh = fresh.select("id", "root_id", "lft", "rgt")
    same = (stored["stored_root_id"].eqNullSafe(fresh["root_id"])
            & stored["stored_lft"].eqNullSafe(fresh["lft"])
            & stored["stored_rgt"].eqNullSafe(fresh["rgt"]))
    return (stored.join(fresh, "id", "inner").filter(~same)
                  .select("id", "stored_root_id", "stored_lft", "stored_rgt", "root_id", "lft", "rgt"))


def issue_tree_sizes(tables: Tables) -> DataFrame:
    """Nodes and depth of each issue tree."""
    paths = issue_root_paths(tables)
    return paths.groupBy("root_id").agg(F.count(F.lit(1)).alias("nodes"),
                                        F.max("depth").cast("int").alias("depth"))


def issue_subtree_totals(tables: Tables) -> DataFrame:
    """Descendants, subtree estimated hours and open descendants of every reachable issue.

    Each path is exploded into its ancestors, so every (ancestor, node) pair is
    aggregated once with a map-side partial sum; a huge tree adds rows, not a
    hot task.
    """
    issues = current_issues(tables, "id", "estimated_hours", "status_id")
    open_ids = tables["issue_statuses"].filter(F.col("is_closed") == 0).select(
        F.col("id").alias("status_id"), F.lit(1).alias("_open"))
    issues = issues.join(open_ids, "status_id", "left")
    paths = issue_root_paths(tables).join(issues, "id", "inner")
    pairs = paths.select("id", "estimated_hours", F.coalesce(F.col("_open"), F.lit(0)).alias("_open"),
                         F.explode("path").alias("ancestor"))
    return (pairs.groupBy(F.col("ancestor").alias("id"))
                 .agg((F.count(F.lit(1)) - 1).alias("descendants"),
                      F.sum("estimated_hours").alias("subtree_hours"),
                      F.sum(F.when(F.col("id") != F.col("ancestor"), F.col("_open")).otherwise(0))
                       .cast("long").alias("open_descendants")))


def project_tree_totals(tables: Tables) -> DataFrame:
    """Subprojects, issues, open issues and estimated hours of each project's whole tree.

    Members of a cycle of subprojects each have the whole cycle in their tree.
    Issues are counted by project first, so the trees are summed over projects.
    """
    open_ids = tables["issue_statuses"].where("is_closed = 0").select(F.col("id").alias("status_id"), F.lit(1).alias("open"))
    own = (current_issues(tables, "id", "project_id", "status_id", "estimated_hours").join(open_ids, "status_id", "left")
           .groupBy("project_id").agg(F.count(F.lit(1)).alias("issues"), F.count("open").alias("open_issues"), F.sum("estimated_hours").alias("estimated_hours")))
    projects = tables["projects"].select("id", "parent_id", "name")
    counted = (projects.join(own, projects["id"] == own["project_id"], "left")
                       .select("id", "parent_id", "name", F.lit(1).cast("long").alias("projects"), "issues", "open_issues", "estimated_hours"))
    totals = sums_below(counted, ["projects", "issues", "open_issues", "estimated_hours"])
    count = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    return totals.select(F.col("id").alias("project_id"), "name", (F.col("projects") - 1).alias("subprojects"), count("issues"), count("open_issues"), "estimated_hours")
