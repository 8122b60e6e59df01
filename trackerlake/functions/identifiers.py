"""Turning free-text field names into safe column identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def sanitize_identifier(name, unique) -> Column:
    """A column identifier made from ``name``, kept unique with ``unique`` if needed.

    A name is dirty when it is empty or holds a character other than ASCII
    letters, digits, underscore or space. A dirty name gets ``unique`` appended
    (``'0'`` when ``unique`` is blank), since cleaning could make it collide with
    another name. Every character other than ASCII letters, digits and
    underscore then becomes one underscore (each code point counts once), and a
    leading digit gets an underscore in front. Case is kept. A NULL name gives
    NULL, and so does a dirty name with a NULL ``unique``.
    """
    name, unique = _as_col(name), _as_col(unique).cast("string")
    dirty = (name == F.lit("")) | name.rlike("[^A-Za-z0-9_ ]")
    suffix = F.when(F.trim(unique) == F.lit(""), F.lit("0")).otherwise(unique)
    marked = F.when(dirty, F.concat(name, suffix)).otherwise(name)
    cleaned = F.regexp_replace(marked, "[^A-Za-z0-9_]", "_")
    return F.when(cleaned.rlike("^[0-9]"), F.concat(F.lit("_"), cleaned)).otherwise(cleaned)
