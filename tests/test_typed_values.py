"""Typed custom values against an independent plain-Python parse of the same rules."""

from __future__ import annotations

import datetime
import decimal
import re
from collections import defaultdict

import duckdb
import pytest

from trackerlake.plans.columns import plan_rows
from trackerlake.plans.values import typed_custom_values_report
from trackerlake.sources.tables import Tables

_INT = re.compile(r"[+-]?[0-9]+")
_NUM = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def _number(text, places, max_abs):
    if not _NUM.fullmatch(text):
        return None
    value = decimal.Decimal(text).quantize(decimal.Decimal(1).scaleb(-places), rounding=decimal.ROUND_HALF_UP)
    return value if abs(value) < max_abs else None


def _expected(raw, column_type):
    if raw is None:
        return None
    text = raw.strip(" ")
    if column_type == "bigint":
        return int(text) if _INT.fullmatch(text) and -2**63 <= int(text) < 2**63 else None
    if column_type == "decimal(28,10)":
        return _number(text, 10, decimal.Decimal(10) ** 18)
    if column_type == "decimal(1,0)":
        return _number(text, 0, decimal.Decimal(10))
    if column_type == "date":
        if not _DATE.fullmatch(text):
            return None
        try:
            return datetime.date.fromisoformat(text)
        except ValueError:
            return None
    return raw[:255]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_typed_values_match_python_parse(spark, data_dir, size):
    source = f"{data_dir}/{size}"
    t = Tables(spark, source)
    plan = {(p["entity"], p["field_id"]): p for p in plan_rows(t["custom_fields"])}
    owner_entity = {"issue": "issues", "project": "projects", "version": "versions", "principal": "users"}
    rows = duckdb.connect().sql(
        f"SELECT DISTINCT * FROM read_parquet('{source}/custom_values.parquet')").fetchall()
    grouped = defaultdict(list)
    for _id, ctype, owner, field, value in rows:
        grouped[(ctype, owner, field)].append(value)
    want = {}
    for (ctype, owner, field), values in grouped.items():
        spec = plan.get((owner_entity.get(ctype.lower()), field))
        if spec is None:
            continue
        present = sorted(v for v in values if v is not None)
        raw = ",".join(present) if present else None
        want[(ctype, owner, field)] = (spec["column_name"], raw, spec["column_type"], _expected(raw, spec["column_type"]))
    names = {"decimal(1,0)": "bool_value", "date": "date_value", "decimal(28,10)": "decimal_value",
             "bigint": "long_value", "string": "text_value"}
    got = typed_custom_values_report(spark, t["custom_values"], t["custom_fields"]).collect()
    assert len(got) == len(want)
    for r in got:
        column_name, raw, column_type, value = want[(r["customized_type"], r["customized_id"], r["custom_field_id"])]
        assert (r["column_name"], r["raw_value"]) == (column_name, raw)
        for dtype, name in names.items():
            assert r[name] == (value if dtype == column_type else None), (r, value)


def test_cast_failures_match_python_parse(spark, data_dir):
    from trackerlake.plans.values import custom_value_cast_failures
    source = f"{data_dir}/sf0.01"
    t = Tables(spark, source)
    plan = {(p["entity"], p["field_id"]): p for p in plan_rows(t["custom_fields"])}
    owner_entity = {"issue": "issues", "project": "projects", "version": "versions", "principal": "users"}
    rows = duckdb.connect().sql(
        f"SELECT DISTINCT * FROM read_parquet('{source}/custom_values.parquet')").fetchall()
    grouped = defaultdict(list)
    for _id, ctype, owner, field, value in rows:
        grouped[(ctype, owner, field)].append(value)
    want = {}
    for (ctype, owner, field), values in grouped.items():
        spec = plan.get((owner_entity.get(ctype.lower()), field))
        if spec is None or spec["column_type"] == "string":
            continue
        present = sorted(v for v in values if v is not None)
        raw = ",".join(present) if present else None
        checked, failed = want.get(field, (0, 0))
        if raw is not None and raw.strip(" ") != "":
            checked += 1
            failed += _expected(raw, spec["column_type"]) is None
        want[field] = (checked, failed)
    got = {r["custom_field_id"]: (r["checked"], r["failures"])
           for r in custom_value_cast_failures(spark, t["custom_values"], t["custom_fields"]).collect()}
    assert got == want


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_pivot_cells_equal_typed_values(spark, data_dir, size):
    from trackerlake.plans.reports import custom_pivot
    t = Tables(spark, f"{data_dir}/{size}")
    names = {"decimal(1,0)": "bool_value", "date": "date_value", "decimal(28,10)": "decimal_value",
             "bigint": "long_value", "string": "text_value"}
    specs = [p for p in plan_rows(t["custom_fields"]) if p["entity"] == "issues"]
    typed = {}
    for r in typed_custom_values_report(spark, t["custom_values"], t["custom_fields"]).collect():
        if r["customized_type"].lower() == "issue":
            typed[(r["customized_id"], r["custom_field_id"])] = r
    for row in custom_pivot(t, "issues").collect():
        for spec in specs:
            cell = typed.get((row["id"], spec["field_id"]))
            want = cell[names[spec["column_type"]]] if cell is not None else None
            assert row[spec["column_name"]] == want
