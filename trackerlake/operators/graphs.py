"""Walks over graphs kept as tables: least steps, cycles, and sums over everything below a node.

Every round of a walk is a join over rows of fixed size, written to the shared
checkpoint folder. Chains are followed by doubling: a row knows the node 1, 2,
4, ... steps up, so the number of rounds is the logarithm of the longest chain.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackerlake.operators.stages import stored_stage


def least_steps(starts: DataFrame, edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """(scope, node, steps) of all nodes that edges lead to from a start, by the fewest edges.

    ``starts`` has the ``scope`` columns and ``node``; ``edges`` has them with
    ``node`` and ``to``, and is followed within one scope only. The walk goes
    outwards one edge a round. A node reached before is not entered again, so
    loops end and repeated edges change nothing. Null nodes are neither
    starts nor entered.
    """
    scope, edges = list(scope), edges.where("node is not null and to is not null").distinct()
    edge = stored_stage(starts.where("node is not null").select(*scope, "node").distinct().withColumn("steps", F.lit(0)), "steps")
    seen = [edge]
    while not edge.isEmpty():
        reached = edge.join(edges, [*scope, "node"]).select(*scope, F.col("to").alias("node")).distinct()
        edge = stored_stage(reached.join(reduce(DataFrame.unionByName, seen), [*scope, "node"], "left_anti").withColumn("steps", F.lit(len(seen))), "steps")
        seen.append(edge)
    return reduce(DataFrame.unionByName, seen)


def cycle_members(links: DataFrame) -> DataFrame:
    """(id, cycle) of every node on a cycle of parent links; ``cycle`` is the cycle's smallest id.

    ``links`` has unique ids and one ``parent_id`` each. Going up 1, 2, 4, ...
    steps from all nodes that still can, the places arrived at become fewer
    until only cycles are left; once a round loses none, going up merely moves
    them around.
    """
    parents = links.where("parent_id is not null").select("id", F.col("parent_id").alias("up"))
    jumps = stored_stage(parents.join(links.select(F.col("id").alias("up")), "up", "left_semi"), "jumps")
    places, before = jumps.select("up").distinct().count(), None
    while places and places != before:
        further = jumps.select(F.col("id").alias("up"), F.col("up").alias("next"))
        jumps = stored_stage(jumps.join(further, "up").select("id", F.col("next").alias("up")), "jumps")
        before, places = places, jumps.select("up").distinct().count()
    on_cycle = jumps.select(F.col("up").alias("id")).distinct()
    # The smallest id among the next 1, 2, 4, ... members, until no member learns of a smaller one.
    state = stored_stage(parents.join(on_cycle, "id").withColumn("cycle", F.col("id")), "cycles")
    while True:
        ahead = state.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("cycle").alias("other"))
        joined = stored_stage(state.join(ahead, "up").select("id", F.col("next").alias("up"), F.least("cycle", "other").alias("cycle"),
                                                             (F.col("other") < F.col("cycle")).alias("learned")), "cycles")
        state = joined.drop("learned")
        if joined.where("learned").isEmpty():
            return state.select("id", "cycle")


def sums_below(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """``nodes`` with each measure summed over the node and everything below it.

    ``nodes`` has unique ids, ``parent_id`` and numeric measures. Everything
    below a node is what arrives at it by going up one or more steps, so each
    member of a cycle has the whole cycle and all that hangs from it. A parent
    id that is no node ends the way up. Nulls count as nothing; a sum without
    any value is null.
    """
    measures = list(measures)
    cycles = cycle_members(nodes.select("id", "parent_id"))
    # Without the links inside cycles, every way up ends.
    state = nodes.join(cycles, "id", "left").select("id", F.when(F.col("cycle").isNull(), F.col("parent_id")).alias("up"), *measures)
    state = stored_stage(state, "sums")
    while not state.where("up is not null").isEmpty():
        # Each node's sum reaches up to 1, 2, 4, ... steps down; the nodes that far below add theirs.
        arriving = state.where("up is not null").groupBy("up").agg(*(F.sum(m).alias(f"more_{m}") for m in measures)).withColumnRenamed("up", "at")
        further = state.select(F.col("id").alias("up"), F.col("up").alias("next"))
        both = lambda m: F.when(F.col(m).isNotNull() | F.col(f"more_{m}").isNotNull(), F.coalesce(m, F.lit(0)) + F.coalesce(f"more_{m}", F.lit(0))).alias(m)
        state = stored_stage(state.join(arriving, state["id"] == arriving["at"], "left").join(further, "up", "left")
                                  .select("id", F.col("next").alias("up"), *map(both, measures)), "sums")
    own = state.join(cycles, "id", "left")
    whole = own.where("cycle is not null").groupBy("cycle").agg(*(F.sum(m).alias(f"whole_{m}") for m in measures))
    totals = own.join(whole, "cycle", "left").select(
        "id", *(F.when(F.col("cycle").isNull(), F.col(m)).otherwise(F.col(f"whole_{m}")).alias(m) for m in measures))
    return nodes.drop(*measures).join(totals, "id")
