"""Comma-separated exports of DataFrames.

Every field is enclosed in double quotes, fields are separated by commas and
lines end with a line feed. NULL is written as ``"\\N"``, which keeps it distinct
from the empty text ``""``. A text that looks like this mark, with one backslash
or more before the N, is written with one more, which :func:`read_csv` takes off.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackerlake.sources.tables import path_exists

NULL_TOKEN = "\\N"

_WRITE_OPTIONS = {
    "quoteAll": "true",
    "sep": ",",
    "lineSep": "\n",
    "nullValue": NULL_TOKEN,
    "emptyValue": '""',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def _with_texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    """``df`` with ``change`` applied to its text columns."""
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({name: change(F.col(f"`{name}`")) for name in texts})


def _escaped(text: Column) -> Column:
    return F.when(text.rlike(r"\A\\+N\z"), F.concat(F.lit("\\"), text)).otherwise(text)


def _unescaped(text: Column) -> Column:
    return F.when(text.rlike(r"\A\\{2,}N\z"), F.substring(text, 2, 2**31 - 1)).otherwise(text)


def export_csv(df: DataFrame, path: str, header: bool, sort_by: Sequence[str] | None = None,
               single_file: bool = False) -> str:
    """Writes ``df`` as CSV under ``path``; fails if ``path`` already exists.

    ``sort_by`` orders the rows across the part files (a range-partitioned
    sort, so file order is row order). ``single_file`` merges a small result
    into one part file; leave it off for anything that grows with the data.
    """
    if path_exists(df.sparkSession, path):
        raise FileExistsError(f"CSV output {path} already exists")
    out = df
    if sort_by:
        out = out.orderBy(*sort_by)
    if single_file:
        out = out.coalesce(1)
    out = _with_texts(out, _escaped)  # after the sort, which keeps to the texts themselves
    writer = out.write.mode("errorifexists").option("header", str(header).lower())
    for key, value in _WRITE_OPTIONS.items():
        writer = writer.option(key, value)
    writer.csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool) -> DataFrame:
    """Reads back a file written by :func:`export_csv` with the given schema."""
    reader = spark.read.schema(schema).option("header", str(header).lower())
    for key in ("sep", "lineSep", "nullValue", "escape", "timestampFormat"):
        reader = reader.option(key, _WRITE_OPTIONS[key])
    # Texts may hold line feeds, so a file is read as a whole; large exports have many files.
    return _with_texts(reader.option("quote", '"').option("multiLine", "true").csv(path), _unescaped)


def export_summary(df: DataFrame, path: str) -> int:
    """Writes a permission summary as one sorted file with a header; returns its rows without the header.

    A summary is as small as the configuration that it comes from.
    """
    export_csv(df, path, header=True, sort_by=("tracker", "field", "role"), single_file=True)
    return df.count()


def export_permission_files(spark: SparkSession, tables, folder: str) -> DataFrame:
    """Writes the permission matrix (no header) and its three summaries (with header) as CSV.

    Summaries are sorted by tracker, field and role. Returns one row per output
    with its data row count and whether it has a header.
    """
    from trackerlake.plans import permissions as P

    matrix = P.permission_matrix(spark, tables).persist()
    folder = folder.rstrip("/")
    for name in ("permission_matrix", *P.SUMMARIES):
        if path_exists(spark, f"{folder}/{name}"):
            raise FileExistsError(f"CSV output {folder}/{name} already exists")
    export_csv(matrix, f"{folder}/permission_matrix", header=False)
    report = [("permission_matrix", matrix.count(), False)]
    report += [(name, export_summary(P.permission_summary(matrix, closed), f"{folder}/{name}"), True) for name, closed in P.SUMMARIES.items()]
    matrix.unpersist()
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("data_rows", T.LongType()),
                           T.StructField("header", T.BooleanType())])
    return spark.createDataFrame(report, schema)
