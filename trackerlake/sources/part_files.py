"""Which columns the part files of a Parquet dataset hold.

Spark takes a dataset's schema from one of its files and reads a column that
another file lacks as NULL. The footers of all files are therefore read, in
tasks of their own; only the names of the columns come back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackerlake.sources.concurrent import run_all

#: Footers that one task reads.
FILES_PER_TASK = 200


def footer_reader() -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Function from files to (file, columns); columns are null where pyarrow has no access to their file system.

    It travels to the executors with its code, so this package need not be installed there.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.parquet as pq
        from pyarrow.fs import FileSystem

        for batch in batches:
            columns = []
            for file in batch.column("file").to_pylist():
                try:
                    store, path = FileSystem.from_uri(file)
                    columns.append(pq.read_schema(path, filesystem=store).names)
                except (OSError, ValueError):
                    columns.append(None)
            yield pa.RecordBatch.from_arrays([batch.column("file"), pa.array(columns, pa.list_(pa.string()))], ["file", "columns"])

    return read


def common_columns(spark: SparkSession, df: DataFrame) -> set[str]:
    """Names, in lower case, of the columns that every part file behind ``df`` has.

    Files in a store that only Spark can open have their schema read by Spark, one small job each.
    """
    names = {name.lower() for name in df.columns}
    files = df.inputFiles()
    if len(files) < 2:
        return names
    listed = spark.createDataFrame([(file,) for file in files], "file string").repartition(-(-len(files) // FILES_PER_TASK))
    found = listed.mapInArrow(footer_reader(), "file string, columns array<string>")
    kinds = found.groupBy(F.transform("columns", F.lower).alias("columns")).agg(F.collect_list(F.when(F.col("columns").isNull(), F.col("file"))).alias("unread"))
    for kind in kinds.collect():  # one row for each different set of columns
        if kind["columns"] is not None:
            names &= set(kind["columns"])
        for columns in run_all([lambda f=file: spark.read.parquet(f).columns for file in kind["unread"]]):
            names &= {name.lower() for name in columns}
    return names
