"""Rebuilding and incrementally maintaining the published report tables."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackerlake.plans import reports as R
from trackerlake.sources.concurrent import run_all
from trackerlake.sources.releases import publish_together
from trackerlake.sources.tables import Tables

MANIFEST_SCHEMA = "report string, row_count long, columns int"


def refresh_reports(tables: Tables, home: str, issues: DataFrame | None = None) -> DataFrame:
    """Rebuilds all four reports from one read of the sources and releases them together under ``home``.

    ``issues`` may give the current issues where they are at hand, which saves picking the newest versions.
    A refresh that stops half way releases nothing (rerun it). Returns a row for each: report, row_count, columns.
    """
    given = {"_issues": {"issues": issues}}
    stored = publish_together(tables.spark, home, {name: build(tables, **given.get(name, {})) for name, build in R.REPORTS.items()})
    counts = run_all([df.count for df in stored.values()])
    return tables.spark.createDataFrame([(name, n, len(df.columns)) for (name, df), n in zip(stored.items(), counts)], MANIFEST_SCHEMA)


def changed_ids(issues: DataFrame, since: datetime.datetime) -> DataFrame:
    """Distinct ids with a version updated at or after ``since``."""
    return issues.filter(F.col("updated_on") >= F.lit(since)).select("id").distinct()


def report_rows_for(tables: Tables, ids: DataFrame) -> DataFrame:
    """Issue report rows of the given ids only, from their newest versions.

    Issues and custom values are cut to the ids before any grouping, so the
    work follows the number of changed issues, not the size of the tables.
    """
    issues = tables["issues"].join(ids, "id", "left_semi")
    values = tables["custom_values"].join(ids.select(F.col("id").alias("customized_id")),
                                          "customized_id", "left_semi")
    narrowed = tables.with_table("custom_values", values)
    return R.issues_report(narrowed, issues=R.latest_rows(issues, "id", "updated_on"))


def merge_changed_issues(tables: Tables, report: DataFrame, since: datetime.datetime) -> DataFrame:
    """``report`` with every issue changed since ``since`` replaced, inserted or deleted.

    Rows of other ids are kept as they are; a changed id that no longer
    qualifies for the report disappears.
    """
    ids = changed_ids(tables["issues"], since)
    kept = report.join(ids, "id", "left_anti")
    return kept.unionByName(report_rows_for(tables, ids))


def incremental_issues_report(tables: Tables, report: DataFrame, since: datetime.datetime, home: str) -> DataFrame:
    """Merges issues changed since ``since`` into ``report`` and releases the result as ``_issues`` under ``home``."""
    return publish_together(tables.spark, home, {"_issues": merge_changed_issues(tables, report, since)})["_issues"]
