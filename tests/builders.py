"""Building small source tables for tests, with every declared column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackerlake.sources.schemas import SOURCE_SCHEMAS
from trackerlake.sources.tables import Tables


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = SOURCE_SCHEMAS[name]
    data = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
    return spark.createDataFrame(data, schema)


def tables(spark: SparkSession, **rows: list[dict]) -> Tables:
    frames = {name: table(spark, name, rows.get(name, [])) for name in SOURCE_SCHEMAS}
    return Tables.from_frames(spark, **frames)
