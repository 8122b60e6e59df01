"""Source tables kept as named tables of a catalog database.

A database can stand wherever a job takes a source folder: written
``catalog:<database>``, its tables are read by name and checked against the
same declared schemas.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackerlake.sources.concurrent import run_all
from trackerlake.sources.schemas import SOURCE_SCHEMAS
from trackerlake.sources.tables import CATALOG, Tables, publish_table, table_name


def store_tables(tables: Tables, database: str, folder: str) -> str:
    """Stores the source tables in ``database`` and returns the name to read them by.

    The rows of each go to a new version folder below ``folder``. Only once all
    are written do the names change over to them, so a failed run leaves the
    database as it was, and readers of the earlier tables go on.
    """
    spark = tables.spark
    stored = run_all([lambda n=name: publish_table(tables[n], f"{folder.rstrip('/')}/{n}") for name in SOURCE_SCHEMAS])
    source = f"{CATALOG}{database}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, location in zip(SOURCE_SCHEMAS, stored):
        spark.sql(f"DROP TABLE IF EXISTS {table_name(source, name)}")
        spark.catalog.createTable(table_name(source, name), path=location, source="parquet", schema=SOURCE_SCHEMAS[name])
    return source


def described_columns(spark: SparkSession, source: str) -> DataFrame:
    """One row per table and column: its place, type, rows of the table, and rows where it is NULL.

    Each table is read once; all its columns are counted in the same pass.
    """
    tables = Tables(spark, source)

    def described(name: str) -> DataFrame:
        fields = SOURCE_SCHEMAS[name].fields
        counts = tables[name].agg(F.count(F.lit(1)).alias("row_count"), *(F.count(f.name).alias(f"c{i}") for i, f in enumerate(fields)))
        columns = F.array(*(F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("ordinal"), F.lit(f.dataType.simpleString()).alias("column_type"),
                                     (F.col("row_count") - F.col(f"c{i}")).alias("null_count")) for i, f in enumerate(fields)))
        return counts.select(F.lit(name).alias("table_name"), "row_count", F.explode(columns).alias("c")).select(
            "table_name", "c.column_name", "c.ordinal", "c.column_type", "row_count", "c.null_count")

    return reduce(DataFrame.unionByName, map(described, SOURCE_SCHEMAS))
