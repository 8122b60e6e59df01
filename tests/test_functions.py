"""Column functions: identifier cleaning, value parsing, names and labels."""

from __future__ import annotations

import datetime
import decimal

import pytest
from pyspark.sql import functions as F

from trackerlake.functions.identifiers import sanitize_identifier
from trackerlake.functions.labels import precedence_rule, rule_precedence, sort_label
from trackerlake.functions.names import decode_project_status, display_name
from trackerlake.functions.values import cast_custom_value, column_type

# (name, unique, expected clean identifier)
IDENTIFIER_CASES = [
    ("plain name", "5", "plain_name"), ("under_score", "4", "under_score"), ("7 days", "3", "_7_days"),
    ("", "21", "_21"), ("#", "8", "_8"), ("50%", "9", "_50_9"), ("tab\there", "6", "tab_here6"),
    ("Größe (cm)", "12", "Gr__e__cm_12"), ("2nd Owner", "7", "_2nd_Owner"),
    ("Cost ($)", "5", "Cost____5"), ("a-b", "  ", "a_b0"), (None, "1", None), ("a-b", None, None),
    ("abc", None, "abc"), ("Fällig am", "14", "F_llig_am14"), ("x\U0001F600", "3", "x_3"),
]


def test_sanitize_identifier_cases(spark):
    df = spark.createDataFrame([(n, u) for n, u, _ in IDENTIFIER_CASES], "name string, u string")
    got = [r[0] for r in df.select(sanitize_identifier(F.col("name"), F.col("u"))).collect()]
    assert got == [want for _, _, want in IDENTIFIER_CASES]


def test_sanitized_names_are_identifiers(spark, data_dir):
    from trackerlake import jobs
    names = jobs.sanitized_field_names(spark, f"{data_dir}/sf0.01").collect()
    import re
    assert names and all(re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", r["clean_name"]) for r in names)


# (raw text, column type, expected value)
VALUE_CASES = [
    (" 42 ", "bigint", 42), ("+7", "bigint", 7), ("-3", "bigint", -3), ("007", "bigint", 7),
    ("9223372036854775808", "bigint", None), ("1.5", "bigint", None), ("n/a", "bigint", None),
    ("", "bigint", None), (None, "bigint", None), ("1,5", "decimal(28,10)", None),
    ("12.5", "decimal(28,10)", decimal.Decimal("12.5")), ("-0.00000000005", "decimal(28,10)", decimal.Decimal("-1E-10")),
    ("1e3", "decimal(28,10)", decimal.Decimal("1000")), (".5", "decimal(28,10)", None),
    ("1234567890123456789", "decimal(28,10)", None), ("1", "decimal(1,0)", decimal.Decimal("1")),
    ("9.5", "decimal(1,0)", None), ("-0.5", "decimal(1,0)", decimal.Decimal("-1")),
    ("true", "decimal(1,0)", None), ("2015-02-03", "date", datetime.date(2015, 2, 3)),
    (" 2015-02-03 ", "date", datetime.date(2015, 2, 3)), ("2023-02-30", "date", None),
    ("2015-2-3", "date", None), ("12/05/2023", "date", None), ("x" * 300, "string", "x" * 255),
    ("  padded  ", "string", "  padded  "), ("42\n", "bigint", None), ("1.5\n", "decimal(28,10)", None),
    ("2015-02-03\n", "date", None), ("0e50", "decimal(28,10)", decimal.Decimal(0)), ("-0.0E-99", "decimal(1,0)", decimal.Decimal(0)),
]


@pytest.mark.parametrize("raw,dtype,want", VALUE_CASES)
def test_cast_custom_value(spark, raw, dtype, want):
    df = spark.createDataFrame([(raw,)], "raw string")
    got = df.select(cast_custom_value(F.col("raw"), dtype).alias("v")).collect()[0]["v"]
    assert got == want


def test_column_types(spark):
    rows = [("bool", 0), ("date", 0), ("float", 0), ("int", 0), ("user", 0), ("version", 0),
            ("list", 0), ("text", 0), ("user", 1), ("int", 1)]
    df = spark.createDataFrame(rows, "fmt string, multiple int")
    got = [r[0] for r in df.select(column_type(F.col("fmt"), F.col("multiple"))).collect()]
    assert got == ["decimal(1,0)", "date", "decimal(28,10)", "bigint", "bigint", "bigint",
                   "string", "string", "string", "string"]


def test_display_name_and_status(spark):
    df = spark.createDataFrame([("", "Ops", 1), ("ann", "Lee", 5), ("  ", "X", 9), (None, "Y", 7)],
                               "login string, lastname string, status int")
    got = df.select(display_name(F.col("login"), F.col("lastname")),
                    decode_project_status(F.col("status"))).collect()
    assert [tuple(r) for r in got] == [("Ops", "active"), ("ann", "closed"), ("  ", "archived"), (None, None)]


def test_labels_and_ranks(spark):
    df = spark.createDataFrame([(3, 12, "x"), (123, 5, "y"), (None, 7, "z")], "p int, i long, n string")
    assert [r[0] for r in df.select(sort_label(F.col("p"), F.col("i"), F.col("n"))).collect()] == \
        ["03:12:x", "12:05:y", "07:z"]
    rules = spark.createDataFrame([("Disabled",), ("hidden",), ("READONLY",), ("required",), ("optional",),
                                   ("readonly ",), (None,)], "r string")
    ranks = [r[0] for r in rules.select(rule_precedence(F.col("r"))).collect()]
    assert ranks == [0, 1, 2, 3, 4, 4, 4]
    back = spark.createDataFrame([(i,) for i in range(6)], "k int")
    assert [r[0] for r in back.select(precedence_rule(F.col("k"))).collect()] == \
        ["disabled", "hidden", "readonly", "required", "optional", None]
