"""The field permission matrix: the effective rule of every role, tracker, status and field.

A cell's rule is the first that applies of:

1. ``disabled``: the tracker switches the field off (a standard field by its
   bit in ``fields_bits``, a custom field by having no link to the tracker);
2. ``hidden``: a custom field not visible to all, and the role is not linked;
3. the workflow permission rule for the cell, as stored;
4. ``required``: the field itself is required;
5. ``optional``.

Summaries take the most permissive rule over a set of statuses. All inputs are
configuration tables (tens of rows each, a few thousand workflow rows). The
matrix is the product of four of them by definition; the sides of each cross
join are broadcast only after a bounded row count proves them small, and the
equi-joins are left to Spark's size statistics and adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackerlake.functions.labels import precedence_rule, rule_precedence, sort_label
from trackerlake.functions.values import parse_long
from trackerlake.operators.sizing import bounded_broadcast, bounded_broadcast_all
from trackerlake.sources.schemas import STANDARD_FIELDS, STANDARD_FIELDS_SCHEMA
from trackerlake.sources.tables import Tables

#: Custom field positions follow the standard fields, shifted by this much.
CUSTOM_POSITION_OFFSET = 20

MATRIX_COLUMNS = ("role", "tracker", "status", "field", "rule", "rule_precedence",
                  "r_pos", "r_id", "r_name", "t_pos", "t_id", "t_name",
                  "s_pos", "s_id", "s_name", "s_closed", "f_pos", "f_id", "f_name", "f_type")

#: The summaries, and whether each is of closed statuses (1), of open ones (0) or of all.
SUMMARIES = {"summary_all_statuses": None, "summary_open_statuses": 0, "summary_closed_statuses": 1}

SUMMARY_COLUMNS = ("tracker", "field", "role", "rule_precedence", "rule")


def standard_fields(spark: SparkSession) -> DataFrame:
    """The built-in issue fields with their required flag, position and disable bit.

    Built as an inline relation of literals, so it costs no data transfer from Python.
    """
    rows = [F.struct(*[F.lit(value).cast(field.dataType).alias(field.name)
                       for value, field in zip(row, STANDARD_FIELDS_SCHEMA.fields)])
            for row in STANDARD_FIELDS]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _is_issue_field(type_col: Column) -> Column:
    return F.lower(type_col) == F.lit("issuecustomfield")


def permission_field_catalog(spark: SparkSession, custom_fields: DataFrame) -> DataFrame:
    """Standard fields and issue custom fields, keyed by (f_type, f_id), with sortable labels.

    Also carries ``visible`` (custom fields) and ``disable_bit`` (standard fields).
    """
    std = standard_fields(spark).select(
        F.lit("standard").alias("f_type"), F.col("id").alias("f_id"), F.col("name").alias("f_name"),
        F.col("position").alias("f_pos"), F.col("is_required"),
        F.lit(None).cast("int").alias("visible"), F.col("disable_bit").cast("int").alias("disable_bit"))
    custom = custom_fields.filter(_is_issue_field(F.col("type"))).select(
        F.lit("custom").alias("f_type"), F.col("id").alias("f_id"), F.col("name").alias("f_name"),
        (F.col("position") + F.lit(CUSTOM_POSITION_OFFSET)).cast("int").alias("f_pos"),
        F.col("is_required"), F.col("visible"), F.lit(None).cast("int").alias("disable_bit"))
    catalog = std.unionByName(custom)
    return catalog.withColumn("field", sort_label(F.col("f_pos"), F.col("f_id"), F.col("f_name")))


def permission_field_catalog_report(spark: SparkSession, custom_fields: DataFrame) -> DataFrame:
    catalog = permission_field_catalog(spark, custom_fields)
    return catalog.select("f_type", "f_id", "f_name", "f_pos", "is_required", "field")


def _links(custom_fields: DataFrame, column: str, alias: str) -> DataFrame:
    return (custom_fields
            .select(F.col("id").alias("custom_field_id"), F.explode(column).alias(alias))
            .filter(F.col(alias).isNotNull())
            .distinct())


def field_tracker_links(custom_fields: DataFrame) -> DataFrame:
    """Distinct (custom_field_id, tracker_id) links listed in the catalog."""
    return _links(custom_fields, "tracker_ids", "tracker_id")


def field_role_links(custom_fields: DataFrame) -> DataFrame:
    """Distinct (custom_field_id, role_id) links listed in the catalog."""
    return _links(custom_fields, "role_ids", "role_id")


def _standard_bits() -> Column:
    """The standard fields that can be disabled, as a literal array of (f_id, bit)."""
    return F.array(*[F.struct(F.lit(fid).cast("long").alias("f_id"), F.lit(bit).alias("bit"))
                     for fid, _, _, _, bit in STANDARD_FIELDS if bit > 0])


def disabled_fields_by_tracker(spark: SparkSession, trackers: DataFrame, custom_fields: DataFrame,
                               catalog: DataFrame | None = None) -> DataFrame:
    """(tracker_id, f_type, f_id) of every field a tracker switches off.

    A standard field is off when the tracker's ``fields_bits`` has its bit set
    (NULL bits switch nothing off); a custom field is off when the catalog lists
    no link between it and the tracker.
    """
    standard = (trackers
                .select(F.col("id").alias("tracker_id"),
                        F.explode(F.filter(_standard_bits(),
                                           lambda s: (F.col("fields_bits").bitwiseAND(s["bit"])) != 0)).alias("s"))
                .select("tracker_id", F.lit("standard").alias("f_type"), F.col("s.f_id").alias("f_id")))
    checked = catalog is not None
    if catalog is None:
        catalog = permission_field_catalog(spark, custom_fields)
    catalog = catalog.filter(F.col("f_type") == "custom").select("f_type", "f_id")
    catalog = catalog if checked else bounded_broadcast(catalog)
    links = field_tracker_links(custom_fields).select(
        F.col("custom_field_id").alias("_link_field"), F.col("tracker_id").alias("_link_tracker"))
    custom = (trackers.select(F.col("id").alias("tracker_id"))
              .crossJoin(catalog)
              .join(links,
                    (F.col("tracker_id") == F.col("_link_tracker")) & (F.col("f_id") == F.col("_link_field")),
                    "left_anti"))
    return standard.unionByName(custom)


def hidden_fields_by_role(spark: SparkSession, roles: DataFrame, custom_fields: DataFrame,
                          catalog: DataFrame | None = None) -> DataFrame:
    """(role_id, f_id) of issue custom fields not visible to all that a role is not linked to."""
    checked = catalog is not None
    if catalog is None:
        catalog = permission_field_catalog(spark, custom_fields)
    catalog = catalog.filter((F.col("f_type") == "custom") & (F.col("visible") == 0)).select("f_id")
    catalog = catalog if checked else bounded_broadcast(catalog)
    links = field_role_links(custom_fields).select(
        F.col("custom_field_id").alias("_link_field"), F.col("role_id").alias("_link_role"))
    return (roles.select(F.col("id").alias("role_id"))
            .crossJoin(catalog)
            .join(links,
                  (F.col("role_id") == F.col("_link_role")) & (F.col("f_id") == F.col("_link_field")),
                  "left_anti"))


def workflow_rule_overrides(spark: SparkSession, tables: Tables, catalog: DataFrame | None = None) -> DataFrame:
    """The one workflow permission rule that applies to each cell that has any.

    Permission rows with a rule, for known roles, trackers and statuses, name a
    standard field by name (ignoring case) or a custom field by its id as text.
    Several rows may hit one cell; the lowest rank wins, then the smallest rule.
    """
    wf = tables["workflows"]
    wf = wf.filter((F.lower(F.col("type")) == F.lit("workflowpermission")) & F.col("rule").isNotNull())
    for table, key in (("project_roles", "role_id"), ("trackers", "tracker_id"),
                       ("issue_statuses", "old_status_id")):
        wf = wf.join(tables[table].select(F.col("id").alias(key)), key, "left_semi")
    if catalog is None:
        catalog = permission_field_catalog(spark, tables["custom_fields"])
    std = catalog.filter(F.col("f_type") == "standard").select(
        "f_type", "f_id", F.lower(F.col("f_name")).alias("_name"))
    custom = catalog.filter(F.col("f_type") == "custom").select("f_type", "f_id")
    by_name = wf.join(std, F.lower(wf["field_name"]) == std["_name"], "inner").drop("_name")
    by_id = wf.join(custom, parse_long(wf["field_name"]) == custom["f_id"], "inner")
    hits = by_name.unionByName(by_id).select(
        "role_id", "tracker_id", F.col("old_status_id").alias("status_id"), "f_type", "f_id",
        F.struct(rule_precedence(F.col("rule")).alias("rank"), F.col("rule")).alias("_hit"))
    return (hits.groupBy("role_id", "tracker_id", "status_id", "f_type", "f_id")
                .agg(F.min("_hit").alias("_win"))
                .select("role_id", "tracker_id", "status_id", "f_type", "f_id",
                        F.col("_win.rule").alias("rule"), F.col("_win.rank").cast("int").alias("rule_precedence")))


def permission_matrix(spark: SparkSession, tables: Tables) -> DataFrame:
    """Every role × tracker × status × field cell with its effective rule and labels."""
    roles = tables["project_roles"].select(
        sort_label(F.col("position"), F.col("id"), F.col("name")).alias("role"),
        F.col("position").alias("r_pos"), F.col("id").alias("r_id"), F.col("name").alias("r_name"))
    trackers = tables["trackers"].select(
        sort_label(F.col("position"), F.col("id"), F.col("name")).alias("tracker"),
        F.col("position").alias("t_pos"), F.col("id").alias("t_id"), F.col("name").alias("t_name"))
    statuses = tables["issue_statuses"].select(
        sort_label(F.col("position"), F.col("id"), F.col("name")).alias("status"),
        F.col("position").alias("s_pos"), F.col("id").alias("s_id"), F.col("name").alias("s_name"),
        F.col("is_closed").alias("s_closed"))
    catalog = permission_field_catalog(spark, tables["custom_fields"])
    # The sides of the cross joins below, each checked to be small before it is broadcast.
    trackers, statuses, catalog = bounded_broadcast_all([trackers, statuses, catalog])

    disabled = disabled_fields_by_tracker(spark, tables["trackers"], tables["custom_fields"], catalog).select(
        F.col("tracker_id").alias("t_id"), "f_type", "f_id", F.lit(True).alias("_disabled"))
    hidden = hidden_fields_by_role(spark, tables["project_roles"], tables["custom_fields"], catalog).select(
        F.col("role_id").alias("r_id"), F.lit("custom").alias("f_type"), "f_id", F.lit(True).alias("_hidden"))
    overrides = workflow_rule_overrides(spark, tables, catalog).select(
        F.col("role_id").alias("r_id"), F.col("tracker_id").alias("t_id"), F.col("status_id").alias("s_id"),
        "f_type", "f_id", F.col("rule").alias("_override"))

    # Roles come from one small file; spread before the product grows, so that many tasks build it.
    spread = roles.crossJoin(trackers).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "r_id", "t_id")
    grid = spread.crossJoin(statuses).crossJoin(catalog)
    cells = (grid.join(disabled, ["t_id", "f_type", "f_id"], "left")
                 .join(hidden, ["r_id", "f_type", "f_id"], "left")
                 .join(overrides, ["r_id", "t_id", "s_id", "f_type", "f_id"], "left"))
    rule = (F.when(F.col("_disabled"), F.lit("disabled"))
             .when(F.col("_hidden"), F.lit("hidden"))
             .when(F.col("_override").isNotNull(), F.col("_override"))
             .when(F.col("is_required") == 1, F.lit("required"))
             .otherwise(F.lit("optional")))
    return (cells.withColumn("rule", rule)
                 .withColumn("rule_precedence", rule_precedence(F.col("rule")))
                 .select(*MATRIX_COLUMNS))


def _non_admin(matrix: DataFrame) -> DataFrame:
    return matrix.filter(F.col("r_name").isNotNull() & (F.lower(F.col("r_name")) != F.lit("admin")))


def permission_summary(matrix: DataFrame, closed: int | None = None) -> DataFrame:
    """Most permissive rule per (role, tracker, field) over the statuses chosen by ``closed``.

    ``closed`` is None for all statuses, 0 for open and 1 for closed ones. The
    admin role is left out. Rows are grouped by ids, carrying the labels, and
    repeated label rows are then removed.
    """
    rows = _non_admin(matrix)
    if closed is not None:
        rows = rows.filter(F.col("s_closed") == closed)
    best = (rows.groupBy("r_id", "t_id", "f_type", "f_id", "tracker", "field", "role")
                .agg(F.max("rule_precedence").alias("rule_precedence")))
    return (best.select("tracker", "field", "role", "rule_precedence",
                        precedence_rule(F.col("rule_precedence")).alias("rule"))
                .distinct())


def summary_open_closed_diff(matrix: DataFrame) -> DataFrame:
    """Label triples whose most permissive rule differs between open and closed statuses."""
    keys = ["tracker", "field", "role"]
    opened = permission_summary(matrix, 0).select(*keys, F.col("rule_precedence").alias("_o"),
                                                  F.col("rule").alias("open_rule"))
    closed = permission_summary(matrix, 1).select(*keys, F.col("rule_precedence").alias("_c"),
                                                  F.col("rule").alias("closed_rule"))
    return (opened.join(closed, keys, "inner").filter(F.col("_o") != F.col("_c"))
                  .select(*keys, "open_rule", "closed_rule"))


def rule_counts_by_role(matrix: DataFrame) -> DataFrame:
    """Number of matrix cells per role and effective rule."""
    return matrix.groupBy("r_id", "r_name", "rule").agg(F.count(F.lit(1)).alias("cells")).select(
        "r_id", "r_name", "rule", "cells")


def required_custom_cells(matrix: DataFrame) -> DataFrame:
    """(t_id, s_id, f_id, requiring_roles) of custom fields some non-admin role must fill in."""
    required = _non_admin(matrix).filter(
        (F.lower(F.col("rule")) == F.lit("required")) & (F.col("f_type") == F.lit("custom")))
    return required.groupBy("t_id", "s_id", "f_id").agg(F.countDistinct("r_id").alias("requiring_roles"))
