"""Separating custom values that reports can use from those they cannot."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackerlake.functions.values import BOOL_TYPE, DATE_TYPE, DECIMAL_TYPE, LONG_TYPE, cast_custom_value, column_type, is_blank
from trackerlake.operators.stages import stored_stage
from trackerlake.plans.columns import ENTITIES
from trackerlake.sources.concurrent import run_all
from trackerlake.sources.tables import Tables, publish_table


def _owners(tables: Tables) -> DataFrame:
    """(owner_type, owner_id) of everything that can have custom values and has a table of its own."""
    ids = [tables[e.table].select(F.lit(e.customized_type).alias("owner_type"), F.col("id").alias("owner_id")) for e in ENTITIES.values()]
    return reduce(DataFrame.unionByName, ids).distinct()


def _fits(owner_type: Column, field_type: Column) -> Column:
    """Whether a field of ``field_type`` may hold values of an owner of this type, both in lower case."""
    principal = ENTITIES["users"]
    return F.when(owner_type == principal.customized_type, field_type.isin(*principal.field_types)).otherwise(field_type == F.concat(owner_type, F.lit("customfield")))


def judged_custom_values(tables: Tables) -> DataFrame:
    """The custom values, one row per id, with the first ``reason`` why no report can use one, or NULL.

    unknown_field: the catalog has no such field; wrong_entity: the field
    belongs to owners of another type; missing_owner: the owner is not in its
    table; bad_value: the value is neither blank nor of the field's type.
    """
    values = tables["custom_values"].distinct()
    owner_type = F.lower("customized_type")
    fields = tables["custom_fields"].select(F.col("id").alias("field_id"), F.lower("type").alias("field_type"),
                                            column_type(F.col("field_format"), F.col("multiple")).alias("column_type"))
    joined = values.join(fields, F.col("custom_field_id") == F.col("field_id"), "left")
    joined = joined.join(_owners(tables), (owner_type == F.col("owner_type")) & (F.col("customized_id") == F.col("owner_id")), "left")
    unreadable = reduce(lambda found, dtype: found | ((F.col("column_type") == dtype) & cast_custom_value(F.col("value"), dtype).isNull()),
                        (BOOL_TYPE, DATE_TYPE, DECIMAL_TYPE, LONG_TYPE), F.lit(False))
    reason = (F.when(F.col("field_id").isNull(), "unknown_field")
               .when(~_fits(owner_type, F.col("field_type")), "wrong_entity")
               .when(F.col("owner_id").isNull() & owner_type.isin(*(e.customized_type for e in ENTITIES.values())), "missing_owner")
               .when(~is_blank(F.col("value")) & unreadable, "bad_value"))
    return joined.select(*values.columns, reason.alias("reason"))


def split_custom_values(tables: Tables, target: str) -> tuple[DataFrame, DataFrame]:
    """Publishes the clean rows at ``target/clean`` and the others, with their reason, at ``target/quarantine``; returns both.

    The rows are judged once, and both tables are cut from that.
    """
    judged = stored_stage(judged_custom_values(tables), "judged-values")
    outputs = {"clean": judged.where("reason is null").drop("reason"), "quarantine": judged.where("reason is not null")}
    locations = run_all([lambda n=name, df=df: publish_table(df, f"{target.rstrip('/')}/{n}") for name, df in outputs.items()])
    clean, quarantine = map(tables.spark.read.parquet, locations)
    return clean, quarantine
