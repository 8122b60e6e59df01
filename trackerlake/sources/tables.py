"""Reading source tables with their declared schemas, and publishing results.

A source is a folder (local, HDFS, object store) holding one Parquet dataset per
table, named ``<table>.parquet``; a dataset may be a single file or a folder of
part files. ``catalog:<database>`` names the tables of a catalog database instead.
Reads check the stored schema against the declared one first: a column that is
missing, if only from one part file, or a type that cannot be widened safely
fails the load.
"""

from __future__ import annotations

import datetime
import tempfile
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackerlake.sources.part_files import common_columns
from trackerlake.sources.schemas import SOURCE_SCHEMAS

# Stored types that may be read as a wider declared type without loss.
_WIDENINGS = {
    (T.ByteType(), T.ShortType()), (T.ByteType(), T.IntegerType()), (T.ByteType(), T.LongType()),
    (T.ShortType(), T.IntegerType()), (T.ShortType(), T.LongType()),
    (T.IntegerType(), T.LongType()), (T.FloatType(), T.DoubleType()),
    (T.BooleanType(), T.IntegerType()),
}

OUTPUT_DIR_KEY = "trackerlake.output.dir"

#: Begins a source that is a catalog database and not a folder.
CATALOG = "catalog:"


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or stores it with an unusable type."""


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def table_name(source: str, name: str) -> str:
    """The full name of a table of a ``catalog:<database>`` source."""
    return f"{source.removeprefix(CATALOG)}.{name}"


_UTC_ZONES = {"UTC", "Etc/UTC", "Z", "+00:00", "GMT"}


def _utc_instant(column: str, session_zone: str):
    """A timestamp without zone, read as UTC wall-clock time, as a timestamp."""
    wall = F.col(column)
    if session_zone not in _UTC_ZONES:
        wall = F.convert_timezone(F.lit("UTC"), F.lit(session_zone), wall)
    return wall.cast(T.TimestampType()).alias(column)


def _conform(df: DataFrame, schema: T.StructType, name: str) -> DataFrame:
    stored = {f.name: f.dataType for f in df.schema.fields}
    zone = df.sparkSession.conf.get("spark.sql.session.timeZone", "UTC")
    columns = []
    for field in schema.fields:
        if field.name not in stored:
            raise SchemaMismatch(f"table {name!r} has no column {field.name!r}")
        have = stored[field.name]
        if have == field.dataType:
            columns.append(F.col(field.name))
        elif have == T.TimestampNTZType() and field.dataType == T.TimestampType():
            columns.append(_utc_instant(field.name, zone))
        elif (have, field.dataType) in _WIDENINGS:
            columns.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            raise SchemaMismatch(
                f"table {name!r} column {field.name!r} is {have.simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    return df.select(columns)


# Stored schemas already read, by (application, path, modification time, length).
_STORED: dict[tuple, T.StructType] = {}


def stored_schema(spark: SparkSession, path: str) -> T.StructType:
    """The columns that every part file of a Parquet dataset stores, read once per version of the path."""
    fs, jpath = _fs(spark, path)
    status = fs.getFileStatus(jpath)
    key = (spark.sparkContext.applicationId, path, status.getModificationTime(), status.getLen())
    if key not in _STORED:
        df = spark.read.parquet(path)
        everywhere = common_columns(spark, df)
        _STORED[key] = T.StructType([field for field in df.schema.fields if field.name.lower() in everywhere])
    return _STORED[key]


def read_table(spark: SparkSession, source: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """One source table with exactly its declared columns and types."""
    declared = schema if schema is not None else SOURCE_SCHEMAS[name]
    if source.startswith(CATALOG):
        return _conform(spark.table(table_name(source, name)), declared, name)
    path = table_path(source, name)
    return _conform(spark.read.schema(stored_schema(spark, path)).parquet(path), declared, name)


class Tables(Mapping):
    """The source tables of one read, loaded lazily and shared by every plan.

    Handing the same ``Tables`` to several plans gives them one consistent view
    of the sources: each table's files are listed once, when first used.
    """

    def __init__(self, spark: SparkSession, source: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.source = source
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, None, frames)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.source is None:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.source, name)
        return self._frames[name]

    def __iter__(self):
        return iter(SOURCE_SCHEMAS if self.source is not None else self._frames)

    def __len__(self) -> int:
        return len(list(iter(self)))

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        frames = dict(self._frames)
        frames[name] = df
        return Tables(self.spark, self.source, frames)


def load_tables(spark: SparkSession, source: str, names: Iterable[str] | None = None) -> Tables:
    """Reads the named source tables (all twelve by default), checking each schema now."""
    tables = Tables(spark, source)
    for name in (names if names is not None else SOURCE_SCHEMAS):
        tables[name]
    return tables


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    On a cluster ``spark.checkpoint.dir`` must be set. Only a local session
    without it (tests, a laptop) gets a fresh private folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running trackerlake jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="trackerlake-checkpoints-"))
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Where jobs publish tables: ``trackerlake.output.dir``, else a folder in ``spark.checkpoint.dir``.

    Both outlive the session, so a later one finds what this one published.
    """
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    root = f"{shared.rstrip('/')}/trackerlake-output"
    spark.conf.set(OUTPUT_DIR_KEY, root)
    return root


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, never used folder under the output root, for results that must not overwrite their input."""
    return f"{output_root(spark)}/{name}/{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty if it does not exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def _version_name() -> str:
    now = datetime.datetime.now(datetime.timezone.utc)
    return f"v{now.strftime('%Y%m%d%H%M%S%f')}-{uuid.uuid4().hex[:8]}"


def publish_table(df: DataFrame, target: str, compression: str = "snappy") -> str:
    """Publishes ``df`` as the new current version of the table at ``target``.

    Each publish writes a new version folder ``target/v<UTC time>-<id>``; Spark's
    job commit marks a finished write with ``_SUCCESS``. Readers take the newest
    finished version, so the earlier table stays readable until the new one is
    complete, and a job that stops half way leaves nothing a reader would pick.
    Earlier versions are kept; their retention is left to the operator.
    """
    location = f"{target.rstrip('/')}/{_version_name()}"
    df.write.mode("errorifexists").option("compression", compression).parquet(location)
    return location


def current_version(spark: SparkSession, target: str) -> str | None:
    """Folder of the newest finished version of a published table, or None."""
    for name in reversed(list_children(spark, target)):
        if name.startswith("v") and path_exists(spark, f"{target.rstrip('/')}/{name}/_SUCCESS"):
            return f"{target.rstrip('/')}/{name}"
    return None


def read_published(spark: SparkSession, target: str) -> DataFrame:
    """The current version of a table written by :func:`publish_table`."""
    location = current_version(spark, target)
    if location is None:
        raise FileNotFoundError(f"no finished table version under {target}")
    return spark.read.parquet(location)
