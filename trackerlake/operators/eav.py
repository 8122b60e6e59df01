"""Entity-attribute-value custom fields: collapsing, typing and pivoting.

``custom_values`` holds every custom field value of every entity as text, one
row per value; a multi-valued field repeats its (owner, field) once per value.
Rows with the same ``id`` are copies and count once.

Values are gathered per owner and field with ``collect_set`` of (id, value)
pairs: the set drops copies of a row already in the map-side partial
aggregate, so a burst of repeated rows never reaches one reducer, while equal
values of different rows are all kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackerlake.functions.values import cast_custom_value

OWNER_KEYS = ("customized_type", "customized_id", "custom_field_id")


def _sorted_values(cells: Column) -> Column:
    """Non-NULL values of an array of (id, value) structs, ascending by code point."""
    values = F.transform(cells, lambda c: c["value"])
    return F.array_sort(F.filter(values, lambda v: v.isNotNull()))


def _joined(values: Column) -> Column:
    return F.when(F.size(values) > 0, F.array_join(values, ","))


def value_sets(custom_values: DataFrame, keys: Sequence[str] = OWNER_KEYS) -> DataFrame:
    """One row per ``keys`` group with ``cells``: the distinct (id, value) pairs of the group."""
    return (custom_values
            .groupBy(*keys)
            .agg(F.collect_set(F.struct(F.col("id"), F.col("value"))).alias("cells")))


def joined_custom_values(custom_values: DataFrame) -> DataFrame:
    """Values of one (type, owner, field) joined with ',' in code-point order.

    ``value`` is NULL when every value of the group is NULL; an empty string is a
    value. ``value_count`` counts the non-NULL values. Nothing is cut.
    """
    sets = value_sets(custom_values)
    values = _sorted_values(F.col("cells"))
    return sets.select(*OWNER_KEYS, _joined(values).alias("value"),
                       F.size(values).cast("int").alias("value_count"))


def multi_values(custom_values: DataFrame) -> DataFrame:
    """The values of each (type, owner, field) as a sorted array; empty when all are NULL."""
    sets = value_sets(custom_values)
    return sets.select(*OWNER_KEYS, _sorted_values(F.col("cells")).alias("values"))


def pivot_custom_values(custom_values: DataFrame, columns: Sequence[dict],
                        owner: str = "customized_id", key_name: str = "id") -> DataFrame:
    """One row per owner and one typed column per planned field.

    ``custom_values`` should already be limited to one entity's values. Each
    column spec carries ``field_id``, ``column_name`` and ``column_type``; the
    cell is the field's joined value parsed as ``column_type``, NULL if the owner
    has none. Owners whose values all belong to unplanned fields still get a row.

    Values are first joined per (owner, field), which drops copies map-side and
    spreads one owner's fields over many tasks; each owner then gathers a map
    of at most one entry per field, so no task ever holds all raw values of a
    hot owner. The cells are plain map lookups, with no pivot value discovery.
    """
    joined = (value_sets(custom_values, (owner, "custom_field_id"))
              .select(F.col(owner), F.col("custom_field_id"),
                      _joined(_sorted_values(F.col("cells"))).alias("value")))
    by_owner = (joined.groupBy(F.col(owner).alias(key_name))
                      .agg(F.map_from_entries(F.collect_list(F.struct("custom_field_id", "value"))).alias("_m")))
    raw = [F.col(key_name)] + [F.try_element_at(F.col("_m"), F.lit(int(spec["field_id"])).cast("long")).alias(f"_r{i}")
                               for i, spec in enumerate(columns)]
    typed = [F.col(key_name)] + [cast_custom_value(F.col(f"_r{i}"), spec["column_type"]).alias(spec["column_name"])
                                 for i, spec in enumerate(columns)]
    return by_owner.select(raw).select(typed)
