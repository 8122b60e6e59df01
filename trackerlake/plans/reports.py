"""Flat report tables: entities with typed custom field columns and resolved names.

Each report is the entity table joined on ``id`` to its pivoted custom values,
then to the lookup tables that turn foreign keys into names. The pivot is
aggregated before the join, so the entity rows are never grouped. The joins are
plain equi-joins: Spark broadcasts a lookup table when its statistics show it is
small and falls back to a shuffled sort-merge join when not, and adaptive
execution splits a hot key (one project or author holding a large share of the
issues) across tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackerlake.functions.names import decode_project_status, display_name
from trackerlake.operators.eav import pivot_custom_values
from trackerlake.operators.versions import latest_rows
from trackerlake.plans.columns import entity_of, plan_columns
from trackerlake.sources.tables import Tables

RENAMED_IDS = {"assigned_to_id": "visible_to_id", "fixed_version_id": "target_version_id"}


@dataclass(frozen=True)
class Lookup:
    output: str
    key: str
    table: str
    value: str          # "name", "login" or "display_name"
    mandatory: bool


#: The issue report's fixed lookups, in output order. A mandatory lookup drops
#: issues whose key has no match; the others leave the name NULL.
ISSUE_LOOKUPS = (
    Lookup("tracker", "tracker_id", "trackers", "name", True),
    Lookup("project", "project_id", "projects", "name", True),
    Lookup("category", "category_id", "issue_categories", "name", False),
    Lookup("status", "status_id", "issue_statuses", "name", True),
    Lookup("visible_to", "assigned_to_id", "users", "display_name", False),
    Lookup("priority", "priority_id", "enumerations", "name", True),
    Lookup("target_version", "fixed_version_id", "versions", "name", False),
    Lookup("author", "author_id", "users", "login", True),
)


def _value(table: DataFrame, value: str) -> Column:
    if value == "display_name":
        return display_name(F.col("login"), F.col("lastname"))
    return F.col(value)


def lookup_names(tables: Tables, table: str, value: str, alias: str) -> DataFrame:
    """(``_key_<alias>``, ``alias``) pairs of one lookup table."""
    dim = tables[table]
    return dim.select(F.col("id").alias(f"_key_{alias}"), _value(dim, value).alias(alias))


def resolve_lookups(df: DataFrame, tables: Tables, lookups) -> DataFrame:
    """Adds one name column per lookup; mandatory lookups join inner, the others left.

    Inner joins go first so that rows they drop are not carried through the rest.
    """
    ordered = sorted(lookups, key=lambda lk: not lk.mandatory)
    out = df
    for lk in ordered:
        names = lookup_names(tables, lk.table, lk.value, lk.output)
        out = (out.join(names, out[lk.key] == names[f"_key_{lk.output}"],
                        "inner" if lk.mandatory else "left")
                  .drop(f"_key_{lk.output}"))
    return out


def field_name_lookups(specs: list[dict]) -> list[Lookup]:
    """Name columns of single-valued user and version fields."""
    out = []
    for spec in specs:
        if spec["name_column"] is None:
            continue
        if spec["field_format"] == "user":
            out.append(Lookup(spec["name_column"], spec["column_name"], "users", "display_name", False))
        else:
            out.append(Lookup(spec["name_column"], spec["column_name"], "versions", "name", False))
    return out


def entity_values(tables: Tables, entity: str) -> DataFrame:
    """The custom_values rows of one entity, matching the owner type ignoring case."""
    ent = entity_of(entity)
    cv = tables["custom_values"]
    return cv.filter(F.lower(F.col("customized_type")) == F.lit(ent.customized_type))


def current_issues(tables: Tables, *columns: str) -> DataFrame:
    """The newest version of every issue id in the change extract.

    Name the ``columns`` that are needed, all by default: the others are then
    neither read nor shuffled while the newest version is picked.
    """
    issues = tables["issues"]
    if not columns:
        return latest_rows(issues, "id", "updated_on")
    narrow = issues.select(*dict.fromkeys(("id", "updated_on", *columns)))
    return latest_rows(narrow, "id", "updated_on").select(*columns)


def custom_pivot(tables: Tables, entity: str) -> DataFrame:
    """One row per owner with values of the entity's type; one typed column per field."""
    specs = plan_columns(tables["custom_fields"], entity)
    return pivot_custom_values(entity_values(tables, entity), specs)


def _report(tables: Tables, entity: str, base: DataFrame, fixed_lookups, extra: list[Column],
            keep_empty: bool) -> DataFrame:
    specs = plan_columns(tables["custom_fields"], entity)
    pivot = pivot_custom_values(entity_values(tables, entity), specs)
    custom = [s["column_name"] for s in specs]
    joined = base.join(pivot, "id", "left" if keep_empty else "inner")
    name_lookups = field_name_lookups(specs)
    resolved = resolve_lookups(joined, tables, [*fixed_lookups, *name_lookups])
    return resolved.select(
        *base.columns, *custom, *[lk.output for lk in fixed_lookups], *extra,
        *[lk.output for lk in name_lookups])


def issues_report(tables: Tables, keep_empty: bool = False, rename_ids: bool = False,
                  issues: DataFrame | None = None) -> DataFrame:
    """Current issues with typed custom columns and the names of their lookups.

    Only issues with at least one custom value of type Issue are kept, unless
    ``keep_empty``; issues whose tracker, project, status, priority or author is
    unknown are always left out. ``rename_ids`` renames ``assigned_to_id`` and
    ``fixed_version_id`` after the lookups they feed. ``issues`` replaces the
    current issues, for refreshing a subset.
    """
    base = issues if issues is not None else current_issues(tables)
    report = _report(tables, "issues", base, ISSUE_LOOKUPS, [], keep_empty)
    return report.withColumnsRenamed(RENAMED_IDS) if rename_ids else report


def projects_report(tables: Tables, keep_empty: bool = False) -> DataFrame:
    """Projects with typed custom columns, status name and resolved owner and version names."""
    base = tables["projects"]
    return _report(tables, "projects", base, (),
                   [decode_project_status(F.col("status")).alias("status_name")], keep_empty)


def users_report(tables: Tables, keep_empty: bool = False) -> DataFrame:
    """Users and groups with the typed custom columns of both."""
    return _report(tables, "users", tables["users"], (), [], keep_empty)


def versions_report(tables: Tables, keep_empty: bool = False) -> DataFrame:
    """Versions with typed custom columns."""
    return _report(tables, "versions", tables["versions"], (), [], keep_empty)


REPORTS = {
    "_issues": issues_report,
    "_projects": projects_report,
    "_users": users_report,
    "_versions": versions_report,
}


def report_dropped_issues(tables: Tables) -> DataFrame:
    """Current issues the issues report leaves out, with a flag per reason."""
    keys = [lk.key for lk in ISSUE_LOOKUPS if lk.mandatory]
    issues = current_issues(tables, "id", *keys)
    owners = (entity_values(tables, "issues").select(F.col("customized_id").alias("_owner")).distinct())
    flagged = issues.join(owners, issues["id"] == owners["_owner"], "left")
    flags = [F.col("_owner").isNull().alias("no_custom_values")]
    for lk in ISSUE_LOOKUPS:
        if not lk.mandatory:
            continue
        keys = tables[lk.table].select(F.col("id").alias(f"_m_{lk.output}")).distinct()
        flagged = flagged.join(keys, flagged[lk.key] == keys[f"_m_{lk.output}"], "left")
        flags.append(F.col(f"_m_{lk.output}").isNull().alias(f"no_{lk.output}"))
    out = flagged.select("id", *flags)
    any_flag = None
    for c in out.columns[1:]:
        any_flag = F.col(c) if any_flag is None else any_flag | F.col(c)
    return out.filter(any_flag)
