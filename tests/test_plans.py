"""What the plans of frequent jobs read and move."""

from __future__ import annotations

import pytest

from trackerlake import jobs
from trackerlake.plans.reports import current_issues
from trackerlake.sources.tables import Tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [jobs.issue_counts_by_project_status, jobs.assignee_open_issues, jobs.source_integrity])
def test_only_needed_issue_columns_are_read(spark, data_dir, job):
    assert "description" not in plan(job(spark, f"{data_dir}/sf0.001"))


def test_narrow_current_issues_are_the_same(spark, data_dir):
    tables = Tables(spark, f"{data_dir}/odd")
    narrow, whole = current_issues(tables, "id", "status_id"), current_issues(tables).select("id", "status_id")
    assert narrow.exceptAll(whole).count() == 0 and whole.exceptAll(narrow).count() == 0


def test_field_references_filter_values_in_the_scan(spark, data_dir):
    text = plan(jobs.user_field_references(spark, f"{data_dir}/sf0.001"))
    scan = next(line for line in text.splitlines() if "FileScan" in line and "customized_type" in line)
    assert "PushedFilters" in scan and "custom_field_id" in scan.split("PushedFilters")[1].split("ReadSchema")[0]
