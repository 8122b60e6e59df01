"""Column expressions that several text operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def whole_text(text: Column | str) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lowered and every other character as it is.

    ``lower`` gives the same for a text of ASCII characters only, and is faster.
    """
    return (F.when(F.octet_length(text) == F.length(text), F.lower(text))
             .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def crc_of_id(doc_id: Column) -> Column:
    """CRC-32 of an id written as text; deals documents into fixed folds."""
    return F.crc32(doc_id.cast("string").cast("binary"))
