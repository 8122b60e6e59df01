"""Reducing a change extract to the current state of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_rows(df: DataFrame, key: str | Sequence[str] = "id", order: str = "updated_on") -> DataFrame:
    """The row with the greatest ``order`` for each ``key``, columns unchanged.

    Rows that tie on (key, order) must be copies, so the choice is unique and
    independent of file or arrival order. The newest row is kept with a grouped
    ``max_by``, which Spark aggregates partially on the map side: repeats and
    old versions of a hot key collapse before the shuffle, so no task receives
    every version of one key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    newest = (df.groupBy(*keys)
                .agg(F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order)).alias("_row")))
    return newest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)
