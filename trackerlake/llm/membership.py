"""Keeping rows away from the shuffle of a join that cannot concern them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackerlake.operators.sizing import bounded_broadcast

#: Bits of a filter for each key at least, and of a whole filter at most (64 MB).
BITS_PER_KEY, MOST_BITS = 16, 2 ** 29


def _marked(rows: DataFrame, key: str, chosen: DataFrame) -> DataFrame:
    """(row, hit) for each of ``rows``; ``hit`` is true for every key of ``chosen`` and a few others.

    The keys are hashed to the places of a bitmap of bounded size, which is
    broadcast in pages. With more keys than it has room for, more other rows
    are hit; a join must follow in any case. Rows without a key are not hit.
    """
    bits = min(MOST_BITS, max(2 ** 15, 1 << (BITS_PER_KEY * chosen.count()).bit_length()))
    place = F.pmod(F.xxhash64(key), F.lit(bits)) + 1
    pages = chosen.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    at = F.bitmap_bit_position("place")
    byte = F.conv(F.hex(F.substring("bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    hit = F.col(key).isNotNull() & (F.call_function("shiftright", byte, (at % 8).cast("int")) % 2 == 1)
    placed = rows.select(F.struct(*[rows[c] for c in rows.columns]).alias("row"), F.col(key), place.alias("place"))
    return (placed.join(F.broadcast(pages), F.bitmap_bucket_number("place") == F.col("page"), "left")
                  .select("row", F.coalesce(hit, F.lit(False)).alias("hit")))


def probably_in(rows: DataFrame, key: str, chosen: DataFrame) -> DataFrame:
    """The ``rows`` whose ``key`` is among those of ``chosen``, and a few others."""
    return _marked(rows, key, chosen).where("hit").select("row.*")


def without(rows: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """The ``rows`` whose ``key`` is not among those of ``dropped``, which has the same column.

    Only rows that may have to go are shuffled; the others pass straight through.
    """
    marked = _marked(rows, key, dropped)
    return marked.where("not hit").select("row.*").unionByName(
        marked.where("hit").select("row.*").join(bounded_broadcast(dropped.select(key)), key, "left_anti").select(*rows.columns))
