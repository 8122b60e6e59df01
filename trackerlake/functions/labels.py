"""Sortable labels and rule ranks of the permission matrix."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Field rules from most restrictive to most permissive, with their ranks.
RULE_RANKS = {"disabled": 0, "hidden": 1, "readonly": 2, "required": 3, "optional": 4}

#: Rank of a rule that is none of the above.
UNKNOWN_RULE_RANK = 4


def lpad2(number: Column) -> Column:
    """The number in decimal, left-padded with '0' to two characters and cut to two."""
    return F.lpad(number.cast("string"), 2, "0")


def sort_label(position: Column, ident: Column, name: Column) -> Column:
    """A label like ``03:12:name`` that sorts by position, then id; NULL parts are left out."""
    return F.concat_ws(":", lpad2(position), lpad2(ident), name)


def rule_precedence(rule: Column) -> Column:
    """Rank of a rule, ignoring case: 0 disabled ... 4 optional; unknown text ranks 4."""
    folded = F.lower(rule)
    out = F.lit(UNKNOWN_RULE_RANK)
    for name, rank in reversed(list(RULE_RANKS.items())):
        out = F.when(folded == F.lit(name), F.lit(rank)).otherwise(out)
    return out


def precedence_rule(rank: Column) -> Column:
    """The rule name of a rank, NULL for a rank out of range."""
    out = None
    for name, value in RULE_RANKS.items():
        out = (F.when if out is None else out.when)(rank == F.lit(value), F.lit(name))
    return out
