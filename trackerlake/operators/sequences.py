"""Neighbouring rows of long sequences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackerlake.operators.stages import stored_stage


def with_neighbours(df: DataFrame, key: str, order: str, carried: Sequence[str] = ()) -> DataFrame:
    """``df`` with ``number``, ``following`` and ``previous`` of each row in its key's sequence.

    ``number`` counts from 1 in the order of ``order``, which must not repeat
    within a key. ``following`` is the next row's ``order``, ``previous`` a
    struct of the ``carried`` columns of the row before; both are null at the
    ends. Rows are dealt by range of key and order, so a key that holds a large
    part of all rows is worked on by many tasks; where a sequence goes over
    from one to the next, a row for each part says what lies beside it.
    """
    dealt = stored_stage(df.repartitionByRange(key, order).withColumn("_part", F.spark_partition_id()), "sequences")
    own = Window.partitionBy(key, "_part").orderBy(order)
    before = F.struct(F.lit(True).alias("there"), *carried)
    inside = dealt.select("*", F.row_number().over(own).alias("_at"), F.lead(order).over(own).alias("_next"), F.lag(before).over(own).alias("_before"))
    parts = dealt.groupBy(key, "_part").agg(F.count(F.lit(1)).alias("_rows"), F.min(order).alias("_first"), F.max_by(before, order).alias("_last"))
    beside = Window.partitionBy(key).orderBy("_part")
    edges = (parts.select(key, "_part", (F.sum("_rows").over(beside) - F.col("_rows")).alias("_earlier"), F.lead("_first").over(beside).alias("_next_first"),
                          F.lag("_last").over(beside).alias("_last_before"))
                  .where("_next_first is not null or _last_before is not null"))
    joined = inside.join(edges, [key, "_part"], "left")
    previous = F.coalesce("_before", "_last_before")
    out = joined.select(*df.columns, (F.col("_at") + F.coalesce("_earlier", F.lit(0))).cast("int").alias("number"), F.coalesce("_next", "_next_first").alias("following"),
                        *([F.when(previous.isNotNull(), F.struct(*(previous[c].alias(c) for c in carried))).alias("previous")] if carried else []))
    return out
