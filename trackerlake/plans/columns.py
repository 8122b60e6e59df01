"""The custom columns of each report, planned from the field catalog.

A report's schema depends on the catalog: one column per custom field of the
entity, named by a cleaned form of the field name and typed by its format. The
catalog is configuration (tens to a few thousand rows), so it is the one input
collected to the driver, to fix the projection before the data is touched.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackerlake.functions.identifiers import sanitize_identifier
from trackerlake.functions.values import column_type
from trackerlake.sources import schemas


@dataclass(frozen=True)
class Entity:
    name: str
    customized_type: str          # custom_values.customized_type, lower case
    field_types: tuple[str, ...]  # custom_fields.type values, lower case
    table: str
    lookups: tuple[str, ...]      # name columns the report adds itself


ENTITIES: dict[str, Entity] = {
    "issues": Entity("issues", "issue", ("issuecustomfield",), "issues",
                     ("tracker", "project", "category", "status", "visible_to",
                      "priority", "target_version", "author")),
    "projects": Entity("projects", "project", ("projectcustomfield",), "projects", ("status_name",)),
    "versions": Entity("versions", "version", ("versioncustomfield",), "versions", ()),
    "users": Entity("users", "principal", ("usercustomfield", "groupcustomfield"), "users", ()),
}


def entity_of(name: str) -> Entity:
    try:
        return ENTITIES[name]
    except KeyError:
        raise ValueError(f"unknown report entity {name!r}; expected one of {sorted(ENTITIES)}") from None


COLUMNS_SCHEMA = T.StructType([
    T.StructField("entity", T.StringType()),
    T.StructField("field_id", T.LongType()),
    T.StructField("field_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("column_type", T.StringType()),
    T.StructField("name_column", T.StringType()),
    T.StructField("ordinal", T.IntegerType()),
])


class ColumnClash(ValueError):
    """Two report columns would get the same name, ignoring case."""


def sanitized_field_names(custom_fields: DataFrame) -> DataFrame:
    """Clean column identifier of every catalog field, made unique with the field id."""
    return custom_fields.select(
        F.col("id").alias("field_id"), F.col("name"),
        sanitize_identifier(F.col("name"), F.col("id")).alias("clean_name"))


def _candidates(custom_fields: DataFrame) -> list:
    entity = None
    for ent in ENTITIES.values():
        cond = F.lower(F.col("type")).isin(*ent.field_types)
        entity = (F.when if entity is None else entity.when)(cond, F.lit(ent.name))
    return (custom_fields
            .select(entity.alias("entity"), F.col("id"), F.col("name"),
                    F.col("field_format"), F.col("multiple"),
                    sanitize_identifier(F.col("name"), F.col("id")).alias("clean"),
                    sanitize_identifier(F.concat(F.col("name"), F.col("id").cast("string")),
                                        F.col("id")).alias("clean_with_id"),
                    column_type(F.col("field_format"), F.col("multiple")).alias("column_type"))
            .filter(F.col("entity").isNotNull())
            .orderBy("entity", "id")
            .collect())


def _names(clean: str, resolves: bool) -> tuple[str, str | None]:
    return (f"{clean}_id", clean) if resolves else (clean, None)


def plan_rows(custom_fields: DataFrame) -> list[dict]:
    """The column plan as plain rows, ordered by entity and field id."""
    planned: list[dict] = []
    taken: dict[str, set[str]] = {}
    ordinals: dict[str, int] = {}
    for row in _candidates(custom_fields):
        ent = ENTITIES[row["entity"]]
        if ent.name not in taken:
            base = [f.name for f in schemas.SOURCE_SCHEMAS[ent.table].fields]
            taken[ent.name] = {c.lower() for c in (*base, *ent.lookups)}
        used = taken[ent.name]
        if row["clean"] is None:
            raise ColumnClash(f"custom field {row['id']} has no name to build a column from")
        resolves = row["multiple"] != 1 and row["field_format"] in ("user", "version")
        names = _names(row["clean"], resolves)
        if any(n is not None and n.lower() in used for n in names):
            names = _names(row["clean_with_id"], resolves)
            if any(n is not None and n.lower() in used for n in names):
                raise ColumnClash(f"custom field {row['id']} ({row['name']!r}) clashes with "
                                  f"an existing {ent.name} column even with its id appended")
        used.update(n.lower() for n in names if n is not None)
        ordinals[ent.name] = ordinals.get(ent.name, 0) + 1
        planned.append({
            "entity": ent.name, "field_id": int(row["id"]), "field_name": row["name"],
            "column_name": names[0], "column_type": row["column_type"],
            "name_column": names[1], "ordinal": ordinals[ent.name],
            "field_format": row["field_format"],
        })
    return planned


def plan_columns(custom_fields: DataFrame, entity: str) -> list[dict]:
    """Column specs of one entity's report, in ordinal order."""
    ent = entity_of(entity)
    return [c for c in plan_rows(custom_fields) if c["entity"] == ent.name]


def custom_field_columns(spark: SparkSession, custom_fields: DataFrame) -> DataFrame:
    """The column plan of all four reports as a DataFrame."""
    rows = [tuple(r[f.name] for f in COLUMNS_SCHEMA.fields) for r in plan_rows(custom_fields)]
    return spark.createDataFrame(rows, COLUMNS_SCHEMA)


def columns_frame(spark: SparkSession, planned: list[dict]) -> DataFrame:
    """A list of column specs as a small DataFrame, for joining to value rows."""
    schema = T.StructType([
        T.StructField("entity", T.StringType()), T.StructField("customized_type", T.StringType()),
        T.StructField("field_id", T.LongType()), T.StructField("column_name", T.StringType()),
        T.StructField("column_type", T.StringType()), T.StructField("field_format", T.StringType()),
        T.StructField("name_column", T.StringType()),
    ])
    rows = [(c["entity"], ENTITIES[c["entity"]].customized_type, c["field_id"], c["column_name"],
             c["column_type"], c["field_format"], c["name_column"]) for c in planned]
    return spark.createDataFrame(rows, schema)
