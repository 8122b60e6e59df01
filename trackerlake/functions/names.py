"""Display names and decoded codes used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Project status codes and their names; other codes have no name.
PROJECT_STATUS_NAMES = {1: "active", 5: "closed", 9: "archived"}


def display_name(login: Column, lastname: Column) -> Column:
    """The login, or the last name when the login is empty (groups and built-ins).

    A login of blanks is not empty; a NULL login gives NULL.
    """
    return F.when(login == F.lit(""), lastname).otherwise(login)


def decode_project_status(status: Column) -> Column:
    """'active', 'closed' or 'archived' for codes 1, 5 and 9; NULL otherwise."""
    out = None
    for code, name in PROJECT_STATUS_NAMES.items():
        out = (F.when if out is None else out.when)(status == F.lit(code), F.lit(name))
    return out
