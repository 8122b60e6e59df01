"""Mixing sources to target weights with hash-threshold histograms.

A document's place in the mix is a hash of its id and text; a stored row number
tells those apart that repeat both. Sizes are summed by source and hash bucket;
the bucket in which a source reaches its budget is the only one that is looked
at more finely, and so on until it holds a single document. What remains is one
hash threshold for each source, and a filter: nothing is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackerlake.llm.columns import WORD, whole_text
from trackerlake.llm.storage import stored
from trackerlake.operators.sizing import bounded_broadcast

#: Bits of the hash that place a document.
PLACE_BITS = 60
#: The last of them, which come from the row number.
ROW_BITS = 20


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """(source, source_size, target): ``sizes`` has one row for each source.

    Sources in code-point order, null last, take the weights in turn. A target
    is the smaller of ``most`` times the source's size and its weight's share,
    where the share is raised until the targets add up to all sizes. The
    windows hold one row for each source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[turn])
    weighed = weighed.withColumn("cap", F.col("source_size") * F.lit(float(most)))
    # With the sources in the order in which a rising share meets their caps,
    # the share is the largest of (total - caps before) / (weights from here).
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    share = weighed.withColumn("share", (F.sum("source_size").over(everything) - before) / left)
    return share.select("source", "source_size",
                        F.least("cap", F.max("share").over(everything) * F.col("weight")).alias("target"))


def _prefix(bits: int) -> Column:
    return F.shiftright("place", PLACE_BITS - bits)


def _boundary(buckets: DataFrame) -> DataFrame:
    """For each source, the bucket in which the running sum passes ``need``, and what that bucket must give."""
    running = F.sum("in_bucket").over(Window.partitionBy("source").orderBy("bucket"))
    return (buckets.withColumn("reached", running).where("reached > need")
                   .groupBy("source").agg(F.min(F.struct("bucket", "need", "reached", "in_bucket", "filled")).alias("b"))
                   .select("source", "b.bucket", (F.col("b.need") - F.col("b.reached") + F.col("b.in_bucket")).alias("need"),
                           "b.in_bucket", "b.filled"))


def _hash_bits(bits: int, *of: Column | str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*of), 64 - bits)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0,
                levels: int = 6, bits: int = 10, row: str | None = None) -> DataFrame:
    """One row per document row: doc_id, size, source_size, target, copies.

    Size is the number of words; a null text has none. ``copies`` says how often
    the mix takes the document: every document of a source as often as the
    target holds the whole source, and those below the source's threshold once
    more. The choice depends on ids and texts, so reruns agree; of rows that
    repeat both, as many are taken as the target asks for. A source without words has target 0 and no copies.
    ``row`` may name a column with stored row numbers, which is then returned too.
    """
    names = ["doc_id"] if row is None else ["doc_id", row]
    place = (F.shiftleft(_hash_bits(PLACE_BITS - ROW_BITS, "doc_id", "text"), ROW_BITS)
             + _hash_bits(ROW_BITS, F.monotonically_increasing_id() if row is None else F.col(row)))
    sized = stored(docs.select(*names, "source", F.regexp_count(whole_text("text"), F.lit(WORD)).cast("long").alias("size"),
                               place.alias("place")), "sized")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    targets = stored(targets.withColumn("whole", whole.cast("int")), "targets")
    need = F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0))

    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    totals = F.sum("size").alias("in_bucket"), F.count_if(F.col("size") > 0).alias("filled")
    sums = sized.groupBy("source", _prefix(bits).alias("bucket")).agg(*totals)
    budget = targets.select(F.col("source"), need.alias("need"))
    at = sums.join(budget, same(sums, budget)).select(sums["source"], "bucket", "in_bucket", "filled", "need")
    edge, level = stored(_boundary(at), "edge"), 1
    while level < levels and not edge.where("filled > 1").isEmpty():
        level += 1
        inside = bounded_broadcast(edge.select(F.col("source").alias("s"), F.col("bucket").alias("b"), "need"))
        finer = (sized.join(inside, sized["source"].eqNullSafe(F.col("s")) & (_prefix(bits * (level - 1)) == F.col("b")))
                      .groupBy("source", "need", _prefix(bits * level).alias("bucket")).agg(*totals))
        edge = stored(_boundary(finer), "edge")
    # The last bucket goes in where that brings the source nearer to its target.
    last = F.when(F.col("need") * 2 >= F.col("in_bucket"), F.col("bucket") + 1).otherwise(F.col("bucket"))
    limits = edge.select(F.col("source").alias("s"), last.alias("limit"))
    plan = (targets.join(limits, targets["source"].eqNullSafe(F.col("s")), "left")
                   .select(F.col("source").alias("name"), "source_size", "target", "whole", F.coalesce("limit", F.lit(0)).alias("limit")))
    plan = bounded_broadcast(plan)
    return (sized.join(plan, sized["source"].eqNullSafe(F.col("name")))
                 .select(*names, "size", "source_size", "target",
                         (F.col("whole") + (_prefix(bits * level) < F.col("limit")).cast("int")).alias("copies")))
