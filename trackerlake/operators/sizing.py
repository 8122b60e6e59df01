"""Broadcasting a join side only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most rows a side may have to be broadcast by :func:`bounded_broadcast`.
BROADCAST_ROW_LIMIT = 200_000


def sized(df: DataFrame, rows: int, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df``, which has no more than ``rows`` rows, marked for broadcast if these are at most ``max_rows``, else for a shuffled join.

    Without a mark Spark goes by the size of the files. Columns of ids take a
    small part there of what they take in memory, so millions of rows would
    still be collected on the driver.
    """
    return F.broadcast(df) if rows <= max_rows else df.hint("merge")


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else for a shuffled join.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap however
    large the input is. Beyond the limit the join falls back to a shuffled
    join (or a partitioned product for a cross join).
    """
    return sized(df, df.limit(max_rows + 1).count(), max_rows)


def bounded_broadcast_all(frames: list[DataFrame], max_rows: int = BROADCAST_ROW_LIMIT) -> list[DataFrame]:
    """:func:`bounded_broadcast` for several DataFrames, counted together in one job."""
    if not frames:
        return []
    counts = None
    for i, df in enumerate(frames):
        part = df.limit(max_rows + 1).agg(F.lit(i).alias("i"), F.count(F.lit(1)).alias("n"))
        counts = part if counts is None else counts.unionByName(part)
    sizes = {row["i"]: row["n"] for row in counts.collect()}
    return [F.broadcast(df) if sizes[i] <= max_rows else df for i, df in enumerate(frames)]
