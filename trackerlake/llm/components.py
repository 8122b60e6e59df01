"""Connected components of an edge list, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackerlake.llm.storage import stored
from trackerlake.operators.sizing import sized


def _to_smallest(edges: DataFrame, both_ways: bool, rows: int) -> DataFrame:
    """Links the neighbours of every node to the smallest node among them and itself; there are about ``rows`` edges."""
    if both_ways:
        edges = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = edges.join(sized(least, rows), "u")
    if both_ways:
        return linked.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    return (linked.select(F.col("v").alias("u"), F.col("m").alias("v"))
                  .unionByName(least.select("u", F.col("m").alias("v"))).where("u != v").distinct())


def component_roots(edges: DataFrame) -> DataFrame:
    """(node, root) of every node of ``edges`` (u, v) but the roots; a root is its component's smallest node.

    Each round is written out, so neither the plan nor what a lost executor
    costs grows with the number of rounds.
    """
    upwards = lambda e: e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u != v")
    now, before = stored(upwards(edges).distinct(), "edges"), None
    while True:
        state = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or not state[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        now = stored(_to_smallest(upwards(_to_smallest(now, True, state[0])), False, state[0]), "edges")
