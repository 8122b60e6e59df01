"""Which custom values are put in quarantine, and why. All values are made up for the tests."""

from __future__ import annotations

import pytest

from trackerlake.plans.cleaning import split_custom_values
from trackerlake.sources.schemas import SOURCE_SCHEMAS
from trackerlake.sources.tables import Tables

FIELDS = [(1, "IssueCustomField", "int", 0), (2, "issueCustomField", "date", 0), (3, "ProjectCustomField", "string", 0), (4, "UserCustomField", "bool", 0),
          (5, "GroupCustomField", "float", 0), (6, "TimeEntryCustomField", "int", 0), (7, "IssueCustomField", "int", 1)]
VALUES = {
    ("Issue", 1, 1, " 12 "): None, ("Issue", 1, 1, "1.5"): "bad_value", ("Issue", 1, 1, "   "): None, ("Issue", 1, 1, None): None, ("Issue", 1, 1, "\t"): "bad_value",
    ("issue", 1, 2, "2024-02-30"): "bad_value", ("ISSUE", 1, 2, "2024-02-29"): None, ("Issue", 1, 7, "not a number"): None,
    ("Issue", 1, 99, "x"): "unknown_field", ("Nothing", 8, 99, "x"): "unknown_field", ("Issue", 8, 3, "x"): "wrong_entity", ("Issue", 8, 1, "x"): "missing_owner",
    ("Principal", 1, 4, "1"): None, ("Principal", 1, 5, "1.25"): None, ("Principal", 1, 1, "1"): "wrong_entity", ("User", 8, 4, "x"): "bad_value",
    ("TimeEntry", 8, 6, "5"): None, ("TimeEntry", 8, 6, "five"): "bad_value", ("Project", 1, 3, "x"): None, ("Version", 1, 3, "x"): "wrong_entity",
}


def _rows(tables, scratch):
    clean, bad = split_custom_values(tables, scratch)
    return clean, {r.id: r for r in bad.collect()}


def test_first_failing_reason(spark, scratch):
    ids = spark.createDataFrame([(1,)], "id long")
    fields = spark.createDataFrame([(*f, None) for f in FIELDS], "id long, type string, field_format string, multiple int, name string")
    values = spark.createDataFrame([(i, *v) for i, v in enumerate(VALUES)] * 2, SOURCE_SCHEMAS["custom_values"])
    tables = Tables.from_frames(spark, issues=ids.union(ids), projects=ids, versions=ids, users=ids, custom_fields=fields, custom_values=values)
    clean, bad = _rows(tables, scratch)
    assert {v: bad[i].reason if i in bad else None for i, v in enumerate(VALUES)} == VALUES
    assert sorted(r.id for r in clean.collect()) == [i for i, reason in enumerate(VALUES.values()) if reason is None]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_clean_and_bad_rows_make_all(spark, data_dir, scratch, size):
    tables = Tables(spark, f"{data_dir}/{size}")
    clean, bad = _rows(tables, scratch)
    kept = [r.id for r in clean.select("id").collect()]
    assert not set(kept) & set(bad) and len(set(kept)) == len(kept)
    assert set(kept) | set(bad) == {r.id for r in tables["custom_values"].select("id").distinct().collect()}
    assert {r.reason for r in bad.values()} == {"unknown_field", "wrong_entity", "missing_owner", "bad_value"}
    assert not _rows(tables.with_table("custom_values", clean), f"{scratch}/again")[1]
