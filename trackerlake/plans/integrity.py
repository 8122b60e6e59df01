"""Checks of the source tables: counts, key problems and dangling references."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackerlake.plans.reports import current_issues
from trackerlake.sources.schemas import SOURCE_TABLES
from trackerlake.sources.tables import Tables

#: (child table, column, parent table) of every reference between source tables.
REFERENCES = (
    ("issues", "tracker_id", "trackers"),
    ("issues", "project_id", "projects"),
    ("issues", "category_id", "issue_categories"),
    ("issues", "status_id", "issue_statuses"),
    ("issues", "assigned_to_id", "users"),
    ("issues", "priority_id", "enumerations"),
    ("issues", "fixed_version_id", "versions"),
    ("issues", "author_id", "users"),
    ("issues", "parent_id", "issues"),
    ("projects", "parent_id", "projects"),
    ("versions", "project_id", "projects"),
    ("issue_categories", "project_id", "projects"),
    ("issue_categories", "assigned_to_id", "users"),
    ("custom_values", "custom_field_id", "custom_fields"),
    ("workflows", "role_id", "project_roles"),
    ("workflows", "tracker_id", "trackers"),
    ("workflows", "old_status_id", "issue_statuses"),
)


def table_health(df: DataFrame, name: str) -> DataFrame:
    """One row for ``df``: row count, NULL and repeated first-column keys, repeated rows.

    Rows are first grouped by all columns (copies collapse in the map-side
    partial aggregate), then by key, so both counts come from two shuffles.
    """
    key = df.columns[0]
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    keys = rows.groupBy(key).agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_distinct_rows"))
    return keys.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_keys"),
        F.count(F.col(key)).alias("_distinct_keys"),
        F.coalesce(F.sum("_distinct_rows"), F.lit(0)).cast("long").alias("_distinct_rows"),
    ).select("table_name", "row_count", "null_keys",
             (F.col("row_count") - F.col("_distinct_keys") - F.col("null_keys")).alias("repeated_keys"),
             (F.col("row_count") - F.col("_distinct_rows")).alias("repeated_rows"))


def load_report(tables: Tables) -> DataFrame:
    """Counts and key problems of all twelve source tables, read with their declared schemas."""
    parts = [table_health(tables[name], name) for name in SOURCE_TABLES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def source_integrity(tables: Tables) -> DataFrame:
    """Checked and dangling rows of every reference between the source tables.

    All references are unpivoted into one narrow (reference, value) table and
    matched against one table of (parent, id) in a single join, instead of one
    join of each wide child table per reference. Rows are counted by value first,
    so a status with a million issues joins as one row. Issues count in their current
    version; custom value copies count once.
    """
    children = {
        "issues": current_issues(tables, "id", *[column for child, column, _ in REFERENCES if child == "issues"]),
        "custom_values": tables["custom_values"].select("id", "custom_field_id").distinct(),
    }
    refs = None
    for child, column, parent in REFERENCES:
        frame = children.get(child, tables[child])
        part = frame.select(F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
                            F.lit(parent).alias("parent_table"), F.col(column).cast("long").alias("value"))
        refs = part if refs is None else refs.unionByName(part)
    parents = None
    for parent in sorted({p for _, _, p in REFERENCES}):
        frame = children.get(parent, tables[parent])
        part = frame.select(F.lit(parent).alias("_parent"), F.col("id").alias("_id")).distinct()
        parents = part if parents is None else parents.unionByName(part)
    checked = (refs.filter(F.col("value").isNotNull())
                   .groupBy("child_table", "child_column", "parent_table", "value").agg(F.count(F.lit(1)).alias("_n")))
    matched = checked.join(parents, (F.col("parent_table") == F.col("_parent")) & (F.col("value") == F.col("_id")),
                           "left")
    counts = matched.groupBy("child_table", "child_column", "parent_table").agg(
        F.sum("_n").alias("checked_rows"),
        F.sum(F.when(F.col("_id").isNull(), F.col("_n"))).alias("dangling_rows"))
    spark = tables.spark
    listed = spark.createDataFrame([(c, col, p) for c, col, p in REFERENCES],
                                   "child_table string, child_column string, parent_table string")
    return (listed.join(counts, ["child_table", "child_column", "parent_table"], "left")
                  .select("child_table", "child_column", "parent_table",
                          F.coalesce(F.col("checked_rows"), F.lit(0)).cast("long").alias("checked_rows"),
                          F.coalesce(F.col("dangling_rows"), F.lit(0)).cast("long").alias("dangling_rows")))


#: Owner table of each custom value type, compared ignoring case; other types have no owner table.
OWNER_TABLES = {"issue": "issues", "project": "projects", "version": "versions", "principal": "users"}


def custom_value_owner_integrity(tables: Tables) -> DataFrame:
    """Per customized_type as stored: value rows, and those whose owner id has no owner row.

    Copies of a value row count once. Issues count by their current version.
    A type with no owner table (such as TimeEntry) has ``owner_table`` NULL and
    is counted but not checked.
    """
    values = tables["custom_values"].select("id", "customized_type", "customized_id").distinct()
    owners = None
    for folded, table in OWNER_TABLES.items():
        frame = current_issues(tables, "id") if table == "issues" else tables[table]
        part = frame.select(F.lit(folded).alias("_type"), F.col("id").alias("_owner")).distinct()
        owners = part if owners is None else owners.unionByName(part)
    owner_table = None
    for folded, table in OWNER_TABLES.items():
        cond = F.lower(F.col("customized_type")) == F.lit(folded)
        owner_table = (F.when if owner_table is None else owner_table.when)(cond, F.lit(table))
    matched = (values.withColumn("owner_table", owner_table)
                     .join(owners, (F.lower(F.col("customized_type")) == F.col("_type"))
                           & (F.col("customized_id") == F.col("_owner")), "left"))
    return matched.groupBy("customized_type", "owner_table").agg(
        F.count(F.lit(1)).alias("value_rows"),
        F.count(F.when(F.col("owner_table").isNotNull() & F.col("_owner").isNull(), 1)).alias("dangling_rows"))
