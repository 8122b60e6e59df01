"""The nightly run: back up, repair, report, summarise."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackerlake.operators.stages import stored_stage
from trackerlake.plans import hierarchy as Hi
from trackerlake.plans import permissions as P
from trackerlake.plans import reports as R
from trackerlake.plans.refresh import refresh_reports
from trackerlake.sources.concurrent import run_all
from trackerlake.sources.csv_export import export_summary
from trackerlake.sources.releases import read_record, read_released, write_record
from trackerlake.sources.schemas import SOURCE_SCHEMAS
from trackerlake.sources.snapshots import read_manifest, snapshot_tables
from trackerlake.sources.tables import Tables, _version_name, path_exists, publish_table

BOUNDS = ("root_id", "lft", "rgt")


def repaired_ids(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Ids whose nested-set columns differ between the two, NULL counting as a value."""
    bounds = [name for name in BOUNDS if name in stored.columns]
    fresh = rebuilt.select("id", F.struct(*bounds).alias("fresh"))
    return stored.select("id", F.struct(*bounds).alias("old")).join(fresh, "id").where(~F.col("old").eqNullSafe(F.col("fresh"))).select("id")


def maintain(tables: Tables, output: str, snapshots: str, reports: str, label: str) -> DataFrame:
    """One run named ``label``; returns a row per output: step, output, row_count, repaired_rows.

    The source tables are read once, into a snapshot; all later steps read from
    there, and take the issues and projects with repaired hierarchies instead
    of the stored ones. Each finished step is put on record with what it wrote.
    A failed step ends the run, so nothing later is published; running the same
    label again goes on after the last step on record. Only a snapshot that
    stopped half way is not gone on with: take a new label.
    """
    spark, run = tables.spark, f"{output.rstrip('/')}/maintenance/{label}"

    def step(name: str, work: Callable[[], dict]) -> dict:
        record = f"{run}/{name}.json"
        if not path_exists(spark, record):
            write_record(spark, record, work())
        return read_record(spark, record)

    def snapshot() -> dict:
        if not path_exists(spark, f"{snapshots}/{label}/_manifest/_SUCCESS"):
            snapshot_tables({name: tables[name] for name in SOURCE_SCHEMAS}, snapshots, label)
        return {"rows": [(r["table_name"], r["row_count"], None) for r in read_manifest(spark, snapshots, label).collect()]}

    def hierarchies() -> dict:
        rebuilt = {"issues": lambda t: Hi.rebuild_issue_nested_set(t, links=current), "projects": Hi.rebuild_project_nested_set}
        folders = run_all([lambda n=name, f=rebuild: publish_table(f(saved), f"{run}/{n}") for name, rebuild in rebuilt.items()])
        return {"folders": dict(zip(rebuilt, folders))}

    outputs = [("snapshot", *row) for row in step("snapshot", snapshot)["rows"]]
    # What the run read first is what it works on, whatever happens to the sources meanwhile.
    saved = Tables.from_frames(spark, **{name: spark.read.parquet(f"{snapshots}/{label}/{name}") for name in SOURCE_SCHEMAS})
    current = stored_stage(R.current_issues(saved, "id", "parent_id", *BOUNDS), "links")
    repaired = {name: spark.read.parquet(folder) for name, folder in step("hierarchy", hierarchies)["folders"].items()}
    changed = {"issues": repaired_ids(current, repaired["issues"]), "projects": repaired_ids(saved["projects"], repaired["projects"])}
    changed = {name: ids.persist() for name, ids in changed.items()}
    outputs += [("hierarchy", name, df.count(), changed[name].count()) for name, df in repaired.items()]
    mended = saved.with_table("issues", repaired["issues"]).with_table("projects", repaired["projects"])

    def report() -> dict:
        counts = {r["report"]: r["row_count"] for r in refresh_reports(mended, reports, issues=repaired["issues"]).collect()}
        within = lambda name: read_released(spark, reports, f"_{name}").join(changed[name], "id", "left_semi").count() if name in changed else None
        return {"rows": [(name, n, within(name[1:])) for name, n in counts.items()]}

    def summaries() -> dict:
        matrix = P.permission_matrix(spark, mended).persist()
        folder = f"{run}/summaries/{_version_name()}"
        rows = [(name, export_summary(P.permission_summary(matrix, closed), f"{folder}/{name}"), None) for name, closed in P.SUMMARIES.items()]
        matrix.unpersist()
        return {"folder": folder, "rows": rows}

    for name, work in (("report", report), ("summary", summaries)):
        outputs += [(name, *row) for row in step(name, work)["rows"]]
    for ids in changed.values():
        ids.unpersist()
    return spark.createDataFrame(outputs, "step string, output string, row_count long, repaired_rows long")
