"""Forests given by parent links: paths from the roots, and nested-set numbering.

Paths are found by pointer jumping (see :func:`walk_forest`): a logarithmic
number of rounds, each a join of the unresolved nodes with all nodes. Every
round is written to the cluster's shared checkpoint folder, which cuts the
lineage and survives lost executors. Late rounds point many nodes at the same
few ancestors; that skewed key is split across tasks by adaptive execution.
Rows stay small: a path longer than a tree may be deep is no longer written
down, only counted.

The nested-set bounds of a depth-first walk (roots by id, children by id, one
counter for the whole forest) have a closed form that needs no sequential
walk. With ``size(u)`` the number of nodes in u's subtree and ``before(u)`` the
summed sizes of u's siblings with smaller ids (for roots: all earlier roots):

    lft(v) = sum over u on the path from v's root to v of (2 * before(u) + 1)
    rgt(v) = lft(v) + 2 * size(v) - 1

Sizes come from exploding each path into its ancestors and counting, which
aggregates partially on the map side; sibling prefix sums use a two-level
window (blocks of siblings, then block totals), so even one parent with a third of
all nodes as children is split over many tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from trackerlake.sources.tables import checkpoint_root

#: Deepest tree level allowed; deeper trees fail the job before anything is written.
MAX_DEPTH = 100


class TreeTooDeep(RuntimeError):
    """A tree has more levels than the walk allows."""


def _write_round(df: DataFrame, folder: str, round_no: int) -> tuple[DataFrame, dict]:
    """Writes one round's state to the shared checkpoint folder and reads it back.

    The write cuts the lineage and survives lost executors; the round's pending
    count and longest path are observed by the same job.
    """
    observation = Observation(f"forest_round_{round_no}")
    observed = df.observe(
        observation,
        F.count(F.when(F.col("status").isNull(), 1)).alias("pending"),
        F.max(F.when(F.col("status") == "root", F.col("length"))).alias("longest"))
    location = f"{folder}/round-{round_no}"
    observed.write.mode("errorifexists").parquet(location)
    return df.sparkSession.read.parquet(location), observation.get


def walk_forest(nodes: DataFrame, id_col: str = "id", parent_col: str = "parent_id",
                max_depth: int = MAX_DEPTH) -> DataFrame:
    """Resolves every node to the start of its chain of parent links.

    Returns (id, status, seg): ``status`` is 'root' with ``seg`` the path of ids
    from the node's root down to it; 'orphan' when going up ends at a parent id
    that is not a node; 'cycle' when going up comes back round. Node ids must be
    unique.

    This is pointer jumping: each round, every unresolved node prepends the
    known segment of the node its segment points past, so segment lengths
    double and a forest of depth d resolves in about log2(d) rounds, each one
    join of all unresolved nodes with all nodes. A round that resolves nothing
    leaves only nodes whose way up never ends: those of long cycles, and those
    below them. Fails with ``TreeTooDeep`` if a path from a root is longer than
    ``max_depth + 1`` ids; longer segments are null.
    """
    spark = nodes.sparkSession
    folder = f"{checkpoint_root(spark).rstrip('/')}/forest-{uuid.uuid4().hex}"
    links = nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent_id"))
    state = links.select(
        "id", F.col("parent_id").alias("next"), F.array(F.col("id")).alias("seg"), F.lit(1).cast("long").alias("length"),
        F.when(F.col("parent_id").isNull(), F.lit("root")).alias("status"))
    # Round 0 already makes the first jump, against the initial state itself.
    first = _jump(state.filter(F.col("status").isNull()), state, max_depth + 1)
    state, seen = _write_round(state.filter(F.col("status").isNotNull()).unionByName(first), folder, 0)
    resolved = [state.filter(F.col("status").isNotNull())]
    pending = state.filter(F.col("status").isNull())
    longest = seen["longest"] or 0
    round_no = 0
    while seen["pending"]:
        round_no += 1
        before = seen["pending"]
        state, seen = _write_round(_jump(pending, _union([*resolved, pending]), max_depth + 1), folder, round_no)
        if seen["pending"] == before:
            resolved.append(state.withColumn("status", F.lit("cycle")))
            break
        resolved.append(state.filter(F.col("status").isNotNull()))
        pending = state.filter(F.col("status").isNull())
        longest = max(longest, seen["longest"] or 0)
    if longest > max_depth + 1:
        raise TreeTooDeep(f"a tree is deeper than {max_depth} levels")
    return _union(resolved).select("id", "status", "seg")


def _jump(pending: DataFrame, latest: DataFrame, most: int) -> DataFrame:
    """One pointer jump: each pending node prepends the segment of the node it points past, up to ``most`` ids."""
    tops = latest.select(F.col("id").alias("_top"), F.col("next").alias("_next"),
                         F.col("seg").alias("_seg"), F.col("length").alias("_length"), F.col("status").alias("_status"))
    stepped = pending.join(tops, F.col("next") == F.col("_top"), "left")
    length = F.col("length") + F.coalesce("_length", F.lit(0))
    seg = F.when(F.col("_top").isNull(), F.col("seg")).when(length <= most, F.concat(F.col("_seg"), F.col("seg")))
    status = (F.when(F.col("_top").isNull(), F.lit("orphan"))
               .when(F.col("_status").isNotNull(), F.col("_status"))
               .when(F.size(F.array_distinct(seg)) < F.size(seg), F.lit("cycle")))
    return stepped.select("id", F.col("_next").alias("next"), seg.alias("seg"), length.alias("length"), status.alias("status"))


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def root_paths(nodes: DataFrame, id_col: str = "id", parent_col: str = "parent_id",
               max_depth: int = MAX_DEPTH) -> DataFrame:
    """(id, root_id, depth, path) of every node a root reaches."""
    walked = walk_forest(nodes, id_col, parent_col, max_depth).filter(F.col("status") == "root")
    return walked.select("id", F.col("seg")[0].alias("root_id"),
                         (F.size("seg") - 1).cast("int").alias("depth"), F.col("seg").alias("path"))


def unreachable_nodes(nodes: DataFrame, id_col: str = "id", parent_col: str = "parent_id",
                      max_depth: int = MAX_DEPTH) -> DataFrame:
    """(id, parent_id, reason) of nodes no root reaches: 'orphan' or 'cycle'.

    Going up from an orphan ends at a parent id that is not a node; going up
    from any other unreachable node comes back round, a self-parent included.
    """
    walked = walk_forest(nodes, id_col, parent_col, max_depth).filter(F.col("status") != "root")
    rows = nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent_id"))
    return rows.join(walked.select("id", F.col("status").alias("reason")), "id", "inner")


def subtree_sizes(paths: DataFrame) -> DataFrame:
    """(id, size): nodes in each reachable node's subtree, itself included."""
    return (paths.select(F.explode("path").alias("id"))
                 .groupBy("id").agg(F.count(F.lit(1)).alias("size")))


def _prefix_before(df: DataFrame, group: Column, order: str, weight: str) -> DataFrame:
    """Adds ``before``: the sum of ``weight`` over rows of the same group with smaller ``order``.

    Two levels keep every window small: a running sum within blocks, plus the
    running total of earlier blocks. The rows are dealt by range and written;
    what one partition holds of a group is a block, however far apart its ids are.
    """
    spark = df.sparkSession
    folder = f"{checkpoint_root(spark).rstrip('/')}/siblings-{uuid.uuid4().hex}"
    dealt = df.withColumn("_group", group).repartitionByRange("_group", order).withColumn("_block", F.spark_partition_id())
    dealt.write.parquet(folder)
    blocked = spark.read.schema(dealt.schema).parquet(folder)
    in_block = Window.partitionBy("_group", "_block").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    blocked = blocked.withColumn("_in_block", F.coalesce(F.sum(weight).over(in_block), F.lit(0)))
    totals = blocked.groupBy("_group", "_block").agg(F.sum(weight).alias("_block_total"))
    earlier = Window.partitionBy("_group").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_earlier", F.coalesce(F.sum("_block_total").over(earlier), F.lit(0)))
    totals = totals.select(F.col("_group").alias("_t_group"), F.col("_block").alias("_t_block"), "_earlier")
    # NULL is a group of its own (the roots), so the groups are matched null-safely.
    matched = blocked.join(totals, F.col("_group").eqNullSafe(F.col("_t_group"))
                           & (F.col("_block") == F.col("_t_block")), "inner")
    return (matched.withColumn("before", F.col("_earlier") + F.col("_in_block"))
                   .drop("_group", "_block", "_t_group", "_t_block", "_in_block", "_earlier"))


def nested_set_bounds(paths: DataFrame) -> DataFrame:
    """(id, root_id, lft, rgt) of one depth-first numbering of the whole forest.

    ``paths`` is the output of :func:`root_paths`; roots are numbered in id
    order, then the children of each node in id order, one counter throughout.
    """
    sizes = subtree_sizes(paths)
    nodes = (paths.select("id", "root_id", "path",
                          F.when(F.size("path") > 1, F.element_at("path", -2)).alias("parent_id"))
                  .join(sizes, "id", "inner"))
    # Roots are siblings of one another: their NULL parent ids form one group.
    group = F.col("parent_id")
    with_before = _prefix_before(nodes.select("id", "parent_id", "size"), group, "id", "size")
    weights = with_before.select(F.col("id").alias("_anc"), (2 * F.col("before") + 1).alias("_w"))
    lft = (paths.select("id", F.explode("path").alias("_anc"))
                .join(weights, "_anc", "inner")
                .groupBy("id").agg(F.sum("_w").alias("lft")))
    return (nodes.select("id", "root_id", "size").join(lft, "id", "inner")
                 .select("id", "root_id", F.col("lft").cast("long").alias("lft"),
                         (F.col("lft") + 2 * F.col("size") - 1).cast("long").alias("rgt")))


def rebuild_nested_set(nodes: DataFrame, id_col: str = "id", parent_col: str = "parent_id",
                       root_col: str | None = "root_id", lft_col: str = "lft", rgt_col: str = "rgt",
                       max_depth: int = MAX_DEPTH, links: DataFrame | None = None) -> DataFrame:
    """``nodes`` with root, lft and rgt recomputed for every reachable node.

    ``links`` may give the ids and parents alone where ``nodes`` is costly to compute.

    Unreachable nodes (orphans, cycles) keep all their values; so do all other
    columns. ``root_col`` None leaves out the root column (projects have none).
    """
    bounds = nested_set_bounds(root_paths(nodes if links is None else links, id_col, parent_col, max_depth))
    fresh = bounds.select(F.col("id").alias("_id"), F.col("root_id").alias("_root"),
                          F.col("lft").alias("_lft"), F.col("rgt").alias("_rgt"))
    joined = nodes.join(fresh, nodes[id_col] == fresh["_id"], "left")
    reached = F.col("_id").isNotNull()
    replaced = {lft_col: "_lft", rgt_col: "_rgt"}
    if root_col:
        replaced[root_col] = "_root"
    out = []
    for field in nodes.schema.fields:
        if field.name in replaced:
            out.append(F.when(reached, F.col(replaced[field.name])).otherwise(F.col(field.name))
                       .cast(field.dataType).alias(field.name))
        else:
            out.append(F.col(field.name))
    return joined.select(out)
