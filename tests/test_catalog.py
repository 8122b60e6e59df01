"""Named tables as a source, and the columns of every part file."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, spark_rows
from trackerlake import jobs
from trackerlake.sources.catalog import described_columns, store_tables
from trackerlake.sources.part_files import common_columns, footer_reader
from trackerlake.sources.schemas import SOURCE_SCHEMAS
from trackerlake.sources.tables import SchemaMismatch, Tables, read_table


@pytest.fixture(scope="module")
def named(spark, data_dir, tmp_path_factory):
    return store_tables(Tables(spark, f"{data_dir}/odd"), "odd_tracker", str(tmp_path_factory.mktemp("catalog")))


@pytest.mark.parametrize("job", ["load_tables", "current_issues", "issues_report", "summary_open_statuses", "rebuild_project_nested_set",
                                 "snapshot_tables", "stream_current_issues"])
def test_jobs_give_the_same_from_named_tables(spark, data_dir, scratch, named, job):
    run = getattr(jobs, job)
    drop = ["label"] if job == "snapshot_tables" else []
    assert_same(spark_rows(run(spark, named).drop(*drop)), spark_rows(run(spark, f"{data_dir}/odd").drop(*drop)))


def test_every_column_is_described(spark, data_dir, named):
    rows = {(r.table_name, r.column_name): tuple(r)[2:] for r in described_columns(spark, named).collect()}
    assert len(rows) == sum(len(schema.fields) for schema in SOURCE_SCHEMAS.values())
    live = Tables(spark, f"{data_dir}/odd")
    for name in ("issues", "custom_fields", "workflows"):
        table = live[name].toPandas()
        for i, field in enumerate(SOURCE_SCHEMAS[name].fields):
            assert rows[name, field.name] == (i + 1, field.dataType.simpleString(), len(table), int(table[field.name].isna().sum()))


def test_tables_are_replaced_and_checked(spark, data_dir, scratch):
    live = Tables(spark, f"{data_dir}/odd")
    source = store_tables(live, "replaced", f"{scratch}/db")
    before = read_table(spark, source, "trackers")
    some = live["trackers"].limit(3)
    store_tables(live.with_table("trackers", some), "replaced", f"{scratch}/db")
    assert read_table(spark, source, "trackers").count() == 3 and before.count() == live["trackers"].count()
    spark.sql("DROP TABLE replaced.trackers")
    some.drop("position").write.option("path", f"{scratch}/bad").saveAsTable("replaced.trackers")
    with pytest.raises(SchemaMismatch, match="position"):
        read_table(spark, source, "trackers")


@pytest.mark.parametrize("lacking", [0, 1])
def test_a_column_missing_from_one_part_file_fails(spark, data_dir, scratch, lacking):
    live = Tables(spark, f"{data_dir}/odd")["issues"].coalesce(1)
    folder = f"{scratch}/src/issues.parquet"
    for part in (0, 1):
        (live.drop("closed_on") if part == lacking else live).write.mode("append").parquet(folder)
    with pytest.raises(SchemaMismatch, match="closed_on"):
        read_table(spark, f"{scratch}/src", "issues")


def test_files_that_only_spark_can_open(spark, scratch, monkeypatch):
    spark.range(4).withColumn("extra", F.lit(1)).repartition(2).write.parquet(f"{scratch}/parts")
    spark.range(4).coalesce(1).write.mode("append").parquet(f"{scratch}/parts")
    df = spark.read.parquet(f"{scratch}/parts")
    assert common_columns(spark, df) == {"id"}
    import pyarrow as pa
    unknown = pa.RecordBatch.from_arrays([pa.array(["viewfs://store/a.parquet"])], ["file"])
    assert next(footer_reader()(iter([unknown]))).column("columns").to_pylist() == [None]
    monkeypatch.setattr("trackerlake.sources.part_files.footer_reader",
                        lambda: lambda batches: (pa.RecordBatch.from_arrays([b.column("file"), pa.nulls(len(b), pa.list_(pa.string()))], ["file", "columns"]) for b in batches))
    assert common_columns(spark, df) == {"id"}
