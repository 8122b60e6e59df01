"""Declared schemas of the issue-tracker source tables.

Every source table is read with these columns and types, never with an inferred
schema, so that a renamed or retyped column fails the load instead of silently
turning into NULLs further down the pipeline.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_D = T.DateType()
_TS = T.TimestampType()
_DBL = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ISSUES = _schema(
    ("id", _L), ("tracker_id", _L), ("project_id", _L), ("subject", _S),
    ("description", _S), ("due_date", _D), ("category_id", _L), ("status_id", _L),
    ("assigned_to_id", _L), ("priority_id", _L), ("fixed_version_id", _L),
    ("author_id", _L), ("lock_version", _I), ("created_on", _TS), ("updated_on", _TS),
    ("start_date", _D), ("done_ratio", _I), ("estimated_hours", _DBL), ("parent_id", _L),
    ("root_id", _L), ("lft", _L), ("rgt", _L), ("is_private", _I), ("closed_on", _TS),
)

CUSTOM_VALUES = _schema(
    ("id", _L), ("customized_type", _S), ("customized_id", _L),
    ("custom_field_id", _L), ("value", _S),
)

PROJECTS = _schema(
    ("id", _L), ("name", _S), ("description", _S), ("homepage", _S), ("is_public", _I),
    ("parent_id", _L), ("created_on", _TS), ("updated_on", _TS), ("identifier", _S),
    ("status", _I), ("lft", _L), ("rgt", _L), ("inherit_members", _I),
)

USERS = _schema(
    ("id", _L), ("login", _S), ("firstname", _S), ("lastname", _S), ("admin", _I),
    ("status", _I), ("language", _S), ("type", _S), ("created_on", _TS),
    ("last_login_on", _TS),
)

VERSIONS = _schema(
    ("id", _L), ("project_id", _L), ("name", _S), ("description", _S),
    ("effective_date", _D), ("status", _S), ("sharing", _S), ("created_on", _TS),
    ("updated_on", _TS),
)

ISSUE_CATEGORIES = _schema(
    ("id", _L), ("project_id", _L), ("name", _S), ("assigned_to_id", _L),
)

TRACKERS = _schema(
    ("id", _L), ("name", _S), ("position", _I), ("is_in_roadmap", _I),
    ("fields_bits", _I), ("default_status_id", _L), ("description", _S),
)

ISSUE_STATUSES = _schema(
    ("id", _L), ("name", _S), ("is_closed", _I), ("position", _I),
    ("default_done_ratio", _I),
)

PROJECT_ROLES = _schema(
    ("id", _L), ("name", _S), ("position", _I), ("assignable", _I), ("builtin", _I),
    ("permissions", _S), ("issues_visibility", _S),
)

ENUMERATIONS = _schema(
    ("id", _L), ("name", _S), ("position", _I), ("is_default", _I), ("type", _S),
    ("active", _I), ("project_id", _L),
)

CUSTOM_FIELDS = _schema(
    ("id", _L), ("type", _S), ("name", _S), ("field_format", _S),
    ("possible_values", _S), ("is_required", _I), ("is_for_all", _I), ("position", _I),
    ("searchable", _I), ("default_value", _S), ("visible", _I), ("multiple", _I),
    ("description", _S), ("tracker_ids", T.ArrayType(_L)), ("role_ids", T.ArrayType(_L)),
)

WORKFLOWS = _schema(
    ("id", _L), ("tracker_id", _L), ("old_status_id", _L), ("new_status_id", _L),
    ("role_id", _L), ("assignee", _I), ("author", _I), ("type", _S),
    ("field_name", _S), ("rule", _S),
)

#: The twelve source tables, in the order reports and manifests list them.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "issues": ISSUES,
    "custom_values": CUSTOM_VALUES,
    "projects": PROJECTS,
    "users": USERS,
    "versions": VERSIONS,
    "issue_categories": ISSUE_CATEGORIES,
    "trackers": TRACKERS,
    "issue_statuses": ISSUE_STATUSES,
    "project_roles": PROJECT_ROLES,
    "enumerations": ENUMERATIONS,
    "custom_fields": CUSTOM_FIELDS,
    "workflows": WORKFLOWS,
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)

#: The built-in issue fields that the permission matrix covers besides custom
#: fields: (id, name, is_required, position, disable_bit). A tracker disables a
#: field when its fields_bits has the field's disable bit set; bit 0 means the
#: field cannot be disabled.
STANDARD_FIELDS: tuple[tuple[int, str, int, int, int], ...] = (
    (1, "project_id", 1, 1, 0),
    (2, "tracker_id", 1, 2, 0),
    (3, "subject", 1, 3, 0),
    (4, "description", 0, 4, 0),
    (5, "priority_id", 1, 5, 0),
    (6, "is_private", 1, 6, 0),
    (7, "assigned_to_id", 0, 7, 1),
    (8, "category_id", 0, 8, 2),
    (9, "fixed_version_id", 0, 9, 4),
    (10, "parent_issue_id", 0, 10, 8),
    (11, "start_date", 0, 11, 16),
    (12, "due_date", 0, 12, 32),
    (13, "estimated_hours", 0, 13, 64),
    (14, "done_ratio", 0, 14, 128),
)

STANDARD_FIELDS_SCHEMA = T.StructType([
    T.StructField("id", _L, False),
    T.StructField("name", _S, False),
    T.StructField("is_required", _I, False),
    T.StructField("position", _I, False),
    T.StructField("disable_bit", T.ShortType(), False),
])
