"""Custom values as typed report cells, and the checks built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackerlake.functions import values as V
from trackerlake.functions.names import display_name
from trackerlake.operators import eav
from trackerlake.plans.columns import columns_frame, plan_rows

TYPED_COLUMNS = (
    ("bool_value", V.BOOL_TYPE),
    ("date_value", V.DATE_TYPE),
    ("decimal_value", V.DECIMAL_TYPE),
    ("long_value", V.LONG_TYPE),
    ("text_value", V.TEXT_TYPE),
)


def typed_custom_values(spark: SparkSession, custom_values: DataFrame, custom_fields: DataFrame,
                        field_format: str | None = None) -> DataFrame:
    """One row per (type, owner, field) of a planned report field, typed by its column.

    Exactly one of the five typed columns can be set, the one matching the
    field's column type; a value that does not parse leaves it NULL.
    ``field_format`` keeps the fields of one format. Values of other fields are
    filtered out in the scan, and the plan, a row per catalog field that the
    driver holds anyway, is broadcast.
    """
    rows = [row for row in plan_rows(custom_fields) if field_format in (None, row["field_format"])]
    planned = F.broadcast(columns_frame(spark, rows))
    wanted = F.col("custom_field_id").isin(sorted({row["field_id"] for row in rows}))
    joined = eav.joined_custom_values(custom_values.filter(wanted))
    matched = joined.join(
        planned,
        (joined["custom_field_id"] == planned["field_id"])
        & (F.lower(joined["customized_type"]) == planned["customized_type"]),
        "inner")
    typed = [F.when(F.col("column_type") == F.lit(dtype), V.cast_custom_value(F.col("value"), dtype))
             .cast(dtype).alias(name) for name, dtype in TYPED_COLUMNS]
    return matched.select(
        joined["customized_type"], joined["customized_id"], joined["custom_field_id"],
        F.col("column_name"), F.col("value").alias("raw_value"), *typed,
        F.col("entity"), F.col("column_type"), F.col("field_format"), F.col("name_column"))


def typed_custom_values_report(spark: SparkSession, custom_values: DataFrame,
                               custom_fields: DataFrame) -> DataFrame:
    typed = typed_custom_values(spark, custom_values, custom_fields)
    return typed.select("customized_type", "customized_id", "custom_field_id", "column_name",
                        "raw_value", *[name for name, _ in TYPED_COLUMNS])


def _typed_cell(dtype_col):
    cell = None
    for name, dtype in TYPED_COLUMNS:
        cond = dtype_col == F.lit(dtype)
        cell = (F.when if cell is None else cell.when)(cond, F.col(name).isNull())
    return cell


def custom_value_cast_failures(spark: SparkSession, custom_values: DataFrame,
                               custom_fields: DataFrame) -> DataFrame:
    """Per typed (non-text) field: non-blank values checked, and how many fail to parse."""
    typed = typed_custom_values(spark, custom_values, custom_fields).filter(
        F.col("column_type") != F.lit(V.TEXT_TYPE))
    checked = ~V.is_blank(F.col("raw_value"))
    failed = checked & _typed_cell(F.col("column_type"))
    names = custom_fields.select(F.col("id").alias("custom_field_id"), F.col("name").alias("field_name"))
    counts = (typed.groupBy("custom_field_id", "column_type")
                   .agg(F.count(F.when(checked, 1)).alias("checked"),
                        F.count(F.when(failed, 1)).alias("failures")))
    return (counts.join(names, "custom_field_id", "left")
                  .select("custom_field_id", "field_name", "column_type", "checked", "failures"))


def custom_field_cardinality_approx(custom_values: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Rows with a value, and an estimate of the distinct values, per custom field.

    Copies of a row (same id) count once. The estimate is HyperLogLog++ with the
    given relative standard error; values compare exactly, case and blanks
    included. Its partial sketches merge on the map side, so a hot field costs
    no more shuffle than a cold one.
    """
    rows = custom_values.select("id", "custom_field_id", "value").distinct()
    return rows.groupBy("custom_field_id").agg(
        F.count("value").alias("value_rows"),
        F.approx_count_distinct("value", relative_error).cast("double").alias("distinct_values"))


def issue_multi_values(spark: SparkSession, custom_values: DataFrame, custom_fields: DataFrame) -> DataFrame:
    """Values of multi-valued issue fields as sorted arrays, one row per issue and field."""
    multi_ids = [c["field_id"] for c in plan_rows(custom_fields)
                 if c["entity"] == "issues" and c["column_type"] == V.TEXT_TYPE]
    flags = custom_fields.filter(F.col("multiple") == 1).select(F.col("id").alias("custom_field_id"))
    issue_values = custom_values.filter(
        (F.lower(F.col("customized_type")) == F.lit("issue"))
        & F.col("custom_field_id").isin(multi_ids))
    issue_values = issue_values.join(flags, "custom_field_id", "left_semi")
    sets = eav.value_sets(issue_values, ("customized_id", "custom_field_id"))
    return sets.select("customized_id", "custom_field_id",
                       eav._sorted_values(F.col("cells")).alias("values"))


def field_references(spark: SparkSession, custom_values: DataFrame, custom_fields: DataFrame,
                     field_format: str) -> DataFrame:
    """Typed rows of single-valued user or version fields that hold an id."""
    typed = typed_custom_values(spark, custom_values, custom_fields, field_format)
    return typed.filter(F.col("name_column").isNotNull() & F.col("long_value").isNotNull())


def user_field_references(spark: SparkSession, custom_values: DataFrame, custom_fields: DataFrame,
                          users: DataFrame) -> DataFrame:
    refs = field_references(spark, custom_values, custom_fields, "user")
    names = users.select(F.col("id").alias("user_id"),
                         display_name(F.col("login"), F.col("lastname")).alias("display_name"))
    return (refs.select("entity", "customized_id", "custom_field_id", F.col("long_value").alias("user_id"))
                .join(names, "user_id", "left")
                .select("entity", "customized_id", "custom_field_id", "user_id", "display_name"))


def version_field_references(spark: SparkSession, custom_values: DataFrame, custom_fields: DataFrame,
                             versions: DataFrame) -> DataFrame:
    refs = field_references(spark, custom_values, custom_fields, "version")
    names = versions.select(F.col("id").alias("version_id"), F.col("name").alias("version_name"))
    return (refs.select("entity", "customized_id", "custom_field_id", F.col("long_value").alias("version_id"))
                .join(names, "version_id", "left")
                .select("entity", "customized_id", "custom_field_id", "version_id", "version_name"))
