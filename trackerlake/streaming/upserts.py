"""Structured Streaming jobs that keep published tables current from change streams.

Each stream reads a table's folder as files arrive and hands every micro-batch
to ``foreachBatch``, which merges it into the published table and publishes a
new version (see :func:`trackerlake.sources.tables.publish_table`). A merge is
a function of the stored table and the batch only, and applying a batch twice
gives the same table, so a replay after a stop neither loses nor doubles rows;
the stream's own checkpoint, kept beside the table, records which files have
been read.

The merge rewrites the stored table once per micro-batch, so triggers should
be large (``availableNow`` with a generous ``maxFilesPerTrigger``); a table
format with row-level MERGE would make each batch cost only its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackerlake.operators.eav import pivot_custom_values
from trackerlake.operators.versions import latest_rows
from trackerlake.plans import reports as R
from trackerlake.plans.columns import ENTITIES, plan_columns
from trackerlake.sources.schemas import SOURCE_SCHEMAS
from trackerlake.sources.tables import (CATALOG, Tables, _conform, current_version, publish_table, read_published, stored_schema,
                                        table_name, table_path)


def read_change_stream(spark: SparkSession, source: str, name: str, files_per_trigger: int = 100) -> DataFrame:
    """A table of ``source`` read as a stream of files, with its declared schema.

    A table stored as one file is streamed from its folder, limited to that
    file name.
    """
    if source.startswith(CATALOG):
        return _conform(spark.readStream.option("maxFilesPerTrigger", files_per_trigger).table(table_name(source, name)), SOURCE_SCHEMAS[name], name)
    path = table_path(source, name)
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = (spark.readStream.schema(stored_schema(spark, path))
                   .option("maxFilesPerTrigger", files_per_trigger))
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        stream = reader.option("pathGlobFilter", jpath.getName()).parquet(str(jpath.getParent()))
    else:
        stream = reader.parquet(path)
    return _conform(stream, SOURCE_SCHEMAS[name], name)


def _stored_or_empty(spark: SparkSession, target: str, like: DataFrame) -> DataFrame:
    location = current_version(spark, target)
    if location is None:
        return spark.createDataFrame([], like.schema)
    return spark.read.parquet(location)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(handler)
                   .option("checkpointLocation", checkpoint)
                   .trigger(availableNow=True)
                   .start())
    query.awaitTermination()


def merge_current_issues(current: DataFrame, batch: DataFrame) -> DataFrame:
    """The newest version of each id over the stored table and a batch of change rows."""
    return latest_rows(current.unionByName(batch), "id", "updated_on")


def stream_current_issues(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Keeps ``target`` equal to the current issues as change rows stream in; returns the table."""
    stream = read_change_stream(spark, source, "issues")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        current = _stored_or_empty(spark, f"{target}/current_issues", batch)
        publish_table(merge_current_issues(current, batch), f"{target}/current_issues")

    _run(stream, upsert, f"{target}/_checkpoints/current_issues")
    return read_published(spark, f"{target}/current_issues")


def stream_issues_report(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Keeps the issue report at ``target/_issues`` current as issue changes stream in.

    Each batch updates the stored current issues, then recomputes the report
    rows of the batch's ids only: they are replaced, inserted, or deleted when
    they no longer qualify. The other sources are read as they are.
    """
    static = Tables(spark, source)
    stream = read_change_stream(spark, source, "issues")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        ids = batch.select("id").distinct()
        stored = _stored_or_empty(spark, f"{target}/current_issues", batch)
        current = merge_current_issues(stored, batch)
        current_location = publish_table(current, f"{target}/current_issues")
        current = spark.read.parquet(current_location)
        changed = current.join(ids, "id", "left_semi")
        values = static["custom_values"].join(ids.select(F.col("id").alias("customized_id")),
                                              "customized_id", "left_semi")
        fresh = R.issues_report(static.with_table("custom_values", values), issues=changed)
        report_location = current_version(spark, f"{target}/_issues")
        if report_location is None:
            merged = fresh
        else:
            merged = spark.read.parquet(report_location).join(ids, "id", "left_anti").unionByName(fresh)
        publish_table(merged, f"{target}/_issues")

    _run(stream, upsert, f"{target}/_checkpoints/issues_report")
    return read_published(spark, f"{target}/_issues")


def stream_custom_values_pivot(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Keeps the issue custom-value pivot at ``target/pivot`` current as values stream in.

    The distinct value rows are stored too (copies of an id count once wherever
    they arrive); each batch re-pivots only the issues it touches.
    """
    static = Tables(spark, source)
    specs = plan_columns(static["custom_fields"], "issues")
    issue_type = ENTITIES["issues"].customized_type
    stream = read_change_stream(spark, source, "custom_values")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        stored = _stored_or_empty(spark, f"{target}/values", batch)
        values = stored.unionByName(batch).distinct()
        values = spark.read.parquet(publish_table(values, f"{target}/values"))
        issue_rows = F.lower(F.col("customized_type")) == F.lit(issue_type)
        owners = batch.filter(issue_rows).select(F.col("customized_id").alias("id")).distinct()
        touched = values.filter(issue_rows).join(owners.select(F.col("id").alias("customized_id")),
                                                 "customized_id", "left_semi")
        fresh = pivot_custom_values(touched, specs)
        pivot_location = current_version(spark, f"{target}/pivot")
        if pivot_location is None:
            merged = fresh
        else:
            merged = spark.read.parquet(pivot_location).join(owners, "id", "left_anti").unionByName(fresh)
        publish_table(merged, f"{target}/pivot")

    _run(stream, upsert, f"{target}/_checkpoints/custom_values_pivot")
    return read_published(spark, f"{target}/pivot")
