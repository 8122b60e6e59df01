"""Parsing the text of custom values into typed report columns.

Every custom value is stored as text. A field's format decides the type of its
report column; text that does not parse as that type becomes NULL instead of
failing the job. Parsing ignores spaces around the text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOOL_TYPE = "decimal(1,0)"
DATE_TYPE = "date"
DECIMAL_TYPE = "decimal(28,10)"
LONG_TYPE = "bigint"
TEXT_TYPE = "string"

#: Report column type of a single-valued field, by field format; any other
#: format, and every multi-valued field, gives text.
FORMAT_TYPES = {
    "bool": BOOL_TYPE,
    "date": DATE_TYPE,
    "float": DECIMAL_TYPE,
    "int": LONG_TYPE,
    "user": LONG_TYPE,
    "version": LONG_TYPE,
}

#: Longest text kept in a text column, in characters.
TEXT_LIMIT = 255

# \z is the very end of the text; $ would also match before a final line break.
_INTEGER = r"^[+-]?[0-9]+\z"
_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_ZERO = r"^[+-]?0+(\.0+)?([eE][+-]?[0-9]+)?\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def column_type(field_format: Column, multiple: Column) -> Column:
    """Report column type of a field: text when multi-valued, else by format."""
    by_format = F.lit(TEXT_TYPE)
    for fmt, dtype in reversed(list(FORMAT_TYPES.items())):
        by_format = F.when(field_format == F.lit(fmt), F.lit(dtype)).otherwise(by_format)
    return F.when(multiple == F.lit(1), F.lit(TEXT_TYPE)).otherwise(by_format)


def parse_long(raw: Column) -> Column:
    """An optional sign and digits within the 64-bit range, else NULL."""
    text = F.trim(raw)
    return F.when(text.rlike(_INTEGER), text.try_cast(LONG_TYPE))


def parse_decimal(raw: Column, dtype: str = DECIMAL_TYPE) -> Column:
    """Sign, digits, optional fraction and exponent, rounded half up to the scale of ``dtype``.

    NULL when the rounded value does not fit ``dtype``. A zero is zero whatever
    its exponent, which a cast refuses when it is large.
    """
    text = F.trim(raw)
    return F.when(text.rlike(_ZERO), F.lit(0).cast(dtype)).when(text.rlike(_NUMBER), text.try_cast(dtype))


def parse_bool(raw: Column) -> Column:
    """A number rounded half up to a whole number from -9 to 9, else NULL."""
    return parse_decimal(raw, BOOL_TYPE)


def parse_date(raw: Column) -> Column:
    """A real calendar date written yyyy-MM-dd, else NULL."""
    text = F.trim(raw)
    return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def cut_text(raw: Column) -> Column:
    """The first 255 characters, untrimmed."""
    return F.substring(raw, 1, TEXT_LIMIT)


_PARSERS = {
    BOOL_TYPE: parse_bool,
    DATE_TYPE: parse_date,
    DECIMAL_TYPE: parse_decimal,
    LONG_TYPE: parse_long,
    TEXT_TYPE: cut_text,
}


def cast_custom_value(raw: Column, dtype: str) -> Column:
    """The typed value of ``raw`` for a report column of type ``dtype``."""
    return _PARSERS[dtype](raw).cast(dtype)


def is_blank(raw: Column) -> Column:
    """True for NULL and for text made only of spaces."""
    return raw.isNull() | (F.trim(raw) == F.lit(""))
