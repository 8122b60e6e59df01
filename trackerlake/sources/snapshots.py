"""Labelled, compressed snapshots of the source tables, and checked restores.

A snapshot is a folder ``root/label`` with one compressed Parquet copy per
table and a ``_manifest`` of row counts, written last: a label without a
manifest is an unfinished snapshot and is never restored. Earlier labels are
never touched. Row counts come from the written files' footers, so checking a
copy costs no second pass over the data.
"""

from __future__ import annotations

import datetime
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackerlake.sources.concurrent import run_all
from trackerlake.sources.tables import list_children, path_exists, publish_table

MANIFEST = "_manifest"
COMPRESSION = "zstd"

MANIFEST_SCHEMA = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


class SnapshotMismatch(RuntimeError):
    """A restored table does not hold the rows its manifest lists."""


def snapshot_label(now: datetime.datetime | None = None) -> str:
    """A label from a UTC time that sorts in time order."""
    now = now or datetime.datetime.now(datetime.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%fZ")


def snapshot_tables(tables: Mapping[str, DataFrame], root: str, label: str) -> DataFrame:
    """Writes a compressed copy of every table under ``root/label``, then the manifest.

    Fails if the label exists. Returns the manifest: label, table_name, row_count.
    """
    first = next(iter(tables.values()))
    spark = first.sparkSession
    folder = f"{root.rstrip('/')}/{label}"
    if path_exists(spark, folder):
        raise FileExistsError(f"snapshot {folder} already exists")
    def copy(name: str, df: DataFrame):
        location = f"{folder}/{name}"
        df.write.mode("errorifexists").option("compression", COMPRESSION).parquet(location)
        return (label, name, spark.read.parquet(location).count())

    rows = run_all([lambda n=name, d=df: copy(n, d) for name, df in tables.items()])
    manifest = spark.createDataFrame(rows, MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/{MANIFEST}")
    return spark.read.parquet(f"{folder}/{MANIFEST}")


def complete_labels(spark: SparkSession, root: str) -> list[str]:
    """Labels under ``root`` whose manifest was written, oldest first."""
    return [name for name in list_children(spark, root)
            if path_exists(spark, f"{root.rstrip('/')}/{name}/{MANIFEST}/_SUCCESS")]


def read_manifest(spark: SparkSession, root: str, label: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{label}/{MANIFEST}")


def _pick_label(spark: SparkSession, root: str, label: str | None) -> str:
    labels = complete_labels(spark, root)
    if label is None:
        if not labels:
            raise FileNotFoundError(f"no complete snapshot under {root}")
        return labels[-1]
    if label not in labels:
        raise FileNotFoundError(f"snapshot {label} under {root} is missing or incomplete")
    return label


def restore_tables(spark: SparkSession, root: str, label: str | None = None,
                   target: str | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Loads a snapshot (the newest complete one by default) and checks it against its manifest.

    Returns (report, tables): one report row per table with label, table_name,
    row_count and matches. Any mismatch raises ``SnapshotMismatch`` before
    anything is published; with ``target`` set, each table is then published
    under ``target/<table>``.
    """
    chosen = _pick_label(spark, root, label)
    folder = f"{root.rstrip('/')}/{chosen}"
    expected = {r["table_name"]: r["row_count"] for r in read_manifest(spark, root, chosen).collect()}
    restored = {name: spark.read.parquet(f"{folder}/{name}") for name in expected}
    counts = run_all([lambda df=df: df.count() for df in restored.values()])
    rows = [(chosen, name, got, got == expected[name]) for name, got in zip(restored, counts)]
    bad = [r[1] for r in rows if not r[3]]
    if bad:
        raise SnapshotMismatch(f"snapshot {chosen}: row counts differ from the manifest for {bad}")
    if target is not None:
        locations = run_all([lambda n=name, df=df: publish_table(df, f"{target.rstrip('/')}/{n}")
                             for name, df in restored.items()])
        restored = {name: spark.read.parquet(loc) for name, loc in zip(list(restored), locations)}
    schema = "label string, table_name string, row_count bigint, matches boolean"
    return spark.createDataFrame(rows, schema), restored


def compare_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row: left_rows, right_rows, and whether both hold the same multiset of rows.

    Rows of both sides are grouped by every column with a count per side, in
    one aggregation with map-side partial counts; the multisets are equal when
    no group has different counts. DataFrames with different columns or types
    are never the same.
    """
    if left.schema != right.schema:
        counts = left.agg(F.count(F.lit(1)).alias("left_rows")).collect()[0][0], \
            right.agg(F.count(F.lit(1)).alias("right_rows")).collect()[0][0]
        return left.sparkSession.createDataFrame([(counts[0], counts[1], False)],
                                                 "left_rows bigint, right_rows bigint, same boolean")
    cols = left.columns
    tagged = (left.select(*cols, F.lit(1).alias("_side"))
                  .unionByName(right.select(*cols, F.lit(-1).alias("_side"))))
    groups = tagged.groupBy(*cols).agg(F.count(F.when(F.col("_side") == 1, 1)).alias("_l"),
                                       F.count(F.when(F.col("_side") == -1, 1)).alias("_r"))
    return groups.agg(F.coalesce(F.sum("_l"), F.lit(0)).cast("long").alias("left_rows"),
                      F.coalesce(F.sum("_r"), F.lit(0)).cast("long").alias("right_rows"),
                      (F.count(F.when(F.col("_l") != F.col("_r"), 1)) == 0).alias("same"))


def verify_snapshot(spark: SparkSession, live: Mapping[str, DataFrame], root: str, label: str) -> DataFrame:
    """Per table of a snapshot's manifest: snapshot rows, live rows, and whether they are the same rows."""
    chosen = _pick_label(spark, root, label)
    folder = f"{root.rstrip('/')}/{chosen}"
    names = [r["table_name"] for r in read_manifest(spark, root, chosen).collect()]
    parts = []
    for name in names:
        compared = compare_rows(spark.read.parquet(f"{folder}/{name}"), live[name])
        parts.append(compared.select(F.lit(name).alias("table_name"), F.col("left_rows").alias("snapshot_rows"),
                                     F.col("right_rows").alias("source_rows"), F.col("same").alias("same_rows")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
