"""N-gram Jaccard join in a metric space.

The Jaccard distance of two shingle sets is a metric, so pivots split a set of
documents into Voronoi regions, and the triangle inequality says which documents
near a border must also be joined beyond it. Documents that share nothing are
all equally far from every pivot, so the search starts from regions of
documents that share a rare shingle:

1. A document of which too large a part occurs nowhere else has no partner.
2. The others are gathered by their rarest shared shingles; two documents that
   are similar enough share at least one of these.
3. Regions whose documents are not all linked yet are split by pivots again and
   again, each time by more of them; small ones are compared pair by pair.
   Documents within reach of one pivot are linked through it.

Every link that is used has been checked on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackerlake.llm.components import component_roots
from trackerlake.llm.membership import probably_in
from trackerlake.llm.storage import stored
from trackerlake.operators.sizing import bounded_broadcast, sized

#: Pivots of one region at first, and how many times as many it has at each further split.
PIVOTS = 8
#: Regions of up to so many documents are compared pair by pair.
LEAF = 16

_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word n-grams; a shorter text is one n-gram, an empty one has none."""
    tokens = (text or "").encode("utf-8", "replace").lower().split()  # bytes: lowers A-Z, splits at ASCII white space
    if not tokens:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    n = min(words, len(tokens))
    out = np.full(len(tokens) - n + 1, n, np.uint64)
    for i in range(n):
        out = (out ^ each[i:i + len(out)]) * _MIX
        out ^= out >> np.uint64(29)
    return np.unique(out)


def _digest(shingles: np.ndarray) -> tuple[int, int]:
    return tuple(np.frombuffer(xxhash.xxh3_128_digest(shingles.tobytes()), np.int64).tolist())


def _lists(sets: list[np.ndarray]) -> pa.Array:
    ends = np.append(0, np.cumsum([len(s) for s in sets]))
    values = np.concatenate(sets).view(np.int64) if sets else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n, d1, d2, low): size and digest of each shingle set, and the quarter of it with the smallest hashes."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                sets = [shingle_set(t.as_py(), words) for t in batch.column("text")]
                d1, d2 = zip(*map(_digest, sets))
                low = [s[:np.searchsorted(s, np.uint64(2 ** 62))] for s in sets]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(d1, pa.int64()),
                                                  pa.array(d2, pa.int64()), _lists(low)], ["doc_id", "n", "d1", "d2", "low"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, "doc_id long, n long, d1 long, d2 long, low array<long>")


def _whole_sets(docs: DataFrame, chosen: DataFrame, words: int) -> DataFrame:
    """(c, n, shingles) of the chosen sets, each read from the document ``c`` that stands for it."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                sets = [shingle_set(t.as_py(), words) for t in batch.column("text")]
                # Where rows repeat an id, only the text with the right digest counts.
                right = [_digest(s) == (a, b) for s, a, b in zip(sets, batch.column("d1").to_pylist(), batch.column("d2").to_pylist())]
                out = pa.RecordBatch.from_arrays([batch.column("c"), pa.array(map(len, sets), pa.int64()), _lists(sets)], ["c", "n", "shingles"])
                yield out.filter(pa.array(right))

    named = docs.select(F.col("doc_id").cast("long").alias("c"), "text")
    return (probably_in(named, "c", chosen).join(bounded_broadcast(chosen.select("c", "d1", "d2")), "c")
                .mapInArrow(collect, "c long, n long, shingles array<long>"))


def _may_have_partner(n: Column, alone: Column, percent: int) -> Column:
    return 100 * (n - alone) >= percent * n


def _regions(sets: DataFrame, percent: int) -> DataFrame:
    """(region, c, n, alone): documents gathered by their rarest shared shingles.

    In the order from rare to frequent, two sets that are similar enough have a
    common shingle among the first n - ceil(percent * n / 100) + 1 of either.
    From the first common one on, both must hold enough shingles for the overlap
    that sets of their sizes need. ``alone`` counts what no other set has.
    """
    tokens = sets.select("c", "n", F.explode("shingles").alias("h"))
    shared = tokens.groupBy("h").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    own = (tokens.join(shared, "h").groupBy("c", "n").agg(F.array_sort(F.collect_set(F.struct("df", "h"))).alias("own"))
                 .withColumn("alone", F.col("n") - F.size("own")))
    first = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - F.col("alone")
    members = own.select("c", "n", "alone", F.posexplode(F.slice("own", F.lit(1), F.greatest(first, F.lit(0)).cast("int"))).alias("at", "t"))
    members = stored(members.select(F.col("t.h").alias("region"), "c", "n", "alone", (F.col("n") - F.col("alone") - F.col("at")).alias("left")), "tokens")
    smallest = F.greatest(F.col("smallest"), F.ceil(F.col("n") * percent / 100))
    sizes = members.groupBy("region").agg(F.min("n").alias("smallest"), F.count(F.lit(1)).alias("size")).where("size > 1")
    return stored(members.join(sized(sizes, members.count()), "region").where((100 + percent) * F.col("left") >= percent * (F.col("n") + smallest))
                         .select("region", "c", "n", "alone"), "regions")


def _open_regions(members: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """(region, c, n, alone, root, kin, pivot, size) of what is left to compare in each region.

    A document has at most n - alone shingles in common with any other, which
    bounds the size of its partners by ``most``. If that is below its own size,
    its partners are all smaller, so every similar pair holds a ``firm`` document
    that could match its equal. Documents leave when nothing outside their own
    linked group fits their size. Pivots are firm documents outside the region's
    largest group, and those of that group once no other is left.
    """
    named = (members.join(bounded_broadcast(roots), members["c"] == roots["node"], "left")
                    .select("region", "c", "n", "alone", F.coalesce("root", "c").alias("root"),
                            F.floor((F.col("n") - F.col("alone")) * (100 + percent) / percent + 1e-9).alias("most"))
                    .withColumn("most", F.col("most") - F.col("n")))
    groups = named.groupBy("region", "root").agg(F.count(F.lit(1)).alias("rows"), F.max("most").alias("most"), F.min("n").alias("least"))
    main = groups.groupBy("region").agg(F.max(F.struct("rows", "root"))["root"].alias("main"))
    apart = F.col("root") != F.col("main")
    fits = (groups.join(main, "region").groupBy("region", "main")
                  .agg(F.max("most").alias("any_most"), F.min("least").alias("any_least"),
                       F.max(F.when(apart, F.col("most"))).alias("other_most"), F.min(F.when(apart, F.col("least"))).alias("other_least"))
                  .where("other_most is not null"))
    left = (named.join(fits, "region")
                 .where((F.col("n") <= F.when(apart, F.col("any_most")).otherwise(F.col("other_most")))
                        & (F.col("most") >= F.when(apart, F.col("any_least")).otherwise(F.col("other_least"))))
                 .select("region", "c", "n", "alone", "root", apart.alias("apart"), (F.col("most") >= F.col("n")).alias("firm")))
    # Many shingles gather the same documents; one region of each kind is enough.
    unlinked = (left.groupBy("region").agg(F.count(F.lit(1)).alias("size"), F.min("root").alias("low"), F.max("root").alias("high"),
                                           F.max("firm").alias("some"), F.max(F.col("firm") & F.col("apart")).alias("others"),
                                           F.bit_xor(F.xxhash64("c")).alias("a"), F.bit_xor(F.xxhash64("c", F.lit(1))).alias("b"))
                    .where("low < high and some").groupBy("size", "a", "b", "others").agg(F.min("region").alias("region")))
    return stored(left.join(unlinked.select("region", "size", "others"), "region")
                      .select("region", "c", "n", "alone", "root", F.when(F.col("apart"), F.col("root")).otherwise(F.col("c")).alias("kin"),
                              (F.col("firm") & (F.col("apart") == F.col("others"))).alias("pivot"), "size"), "members")


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (c, p) with the sizes of intersection and union of their sets."""
    pairs = stored(pairs.distinct(), "pairs")
    named = pairs.select("c").unionByName(pairs.select(F.col("p").alias("c"))).distinct()
    sets = sets.join(bounded_broadcast(named), "c", "left_semi")  # later rounds need few of the sets
    side = lambda name, to: sets.select(F.col("c").alias(name), F.col("n").alias(f"n_{to}"), F.col("shingles").alias(to))
    both = F.size(F.array_intersect("left", "right")).cast("long")
    return (bounded_broadcast(pairs).join(side("c", "left"), "c").join(side("p", "right"), "p").withColumn("common", both)
                 .select("c", "p", "common", (F.col("n_left") + F.col("n_right") - F.col("common")).alias("joint")))


def _nearest() -> Column:
    return F.min(F.struct("alone", "c"))["c"]


def _split(members: DataFrame, sets: DataFrame, percent: int, pivots: int) -> tuple[DataFrame, DataFrame]:
    """Compares large regions with pivots; returns the distances used and the regions that are left.

    Of the documents that may be pivots, those with the least that no other has
    are nearest to the rest.
    """
    reach, rows = 1 - percent / 100, members.count()
    slot = F.pmod(F.xxhash64("kin"), F.lit(pivots)).alias("slot")
    chosen = members.where("pivot").groupBy("region", slot).agg(_nearest().alias("p"))
    placed = stored(members.select("region", "c", "n", "alone").join(sized(chosen, rows), "region"), "placed")
    measured = stored(_compared(placed.select("c", "p"), sets), "measured")
    away = placed.join(bounded_broadcast(measured), ["c", "p"]).select("region", "c", "n", "alone", "slot", "p", (1 - F.col("common") / F.col("joint")).alias("d"))
    # Documents within reach of a pivot are linked through it. One of them matters
    # further only if a document out of reach may lie within reach of it.
    outside = away.where(F.col("d") > reach + 1e-9).groupBy("region", "slot").agg(F.min("d").alias("next"))
    settled = (F.col("d") <= reach + 1e-9) & (F.coalesce("next", F.lit(9.0)) - F.col("d") > reach + 1e-9)
    seen = (away.join(sized(outside, rows), ["region", "slot"], "left").groupBy("region", "c", "n", "alone")
                .agg(F.max(settled | (F.col("c") == F.col("p"))).alias("done"), F.min("d").alias("home"),
                     F.collect_list(F.struct("slot", "d")).alias("to")).where("not done"))
    near = F.filter("to", lambda t: t["d"] <= F.col("home") + 2 * reach + 1e-9)
    clear = F.size("near") == 1
    # A document near several borders also joins its like in a region of their own.
    spots = F.when(clear, F.transform("near", lambda t: t["slot"])).otherwise(F.concat(F.transform("near", lambda t: t["slot"]), F.array(F.lit(-1).cast("long"))))
    spread = seen.withColumn("near", near).select("region", "c", "n", "alone", clear.alias("clear"), F.explode(spots).alias("slot"))
    spread = stored(spread.select(F.xxhash64("region", "slot").alias("region"), "c", "n", "alone", (F.col("clear") | (F.col("slot") < 0)).alias("owns")), "split")
    return measured, spread.join(spread.where("owns").select("region").distinct(), "region", "left_semi").select("region", "c", "n", "alone")


def linked_sets(sets: DataFrame, percent: int) -> DataFrame:
    """(node, root) of all sets that a chain of similar pairs links to a smaller id."""
    def linked(pairs: DataFrame) -> DataFrame:
        return pairs.where((F.col("c") != F.col("p")) & (F.col("common") * 100 >= F.col("joint") * percent)).select(F.col("c").alias("u"), F.col("p").alias("v"))

    members = _regions(sets, percent)
    heads = members.groupBy("region").agg(_nearest().alias("p"))
    roots = component_roots(linked(_compared(members.join(sized(heads, members.count()), "region").where("c != p").select("c", "p"), sets)))
    members, pivots = _open_regions(members, roots, percent), PIVOTS
    while not members.isEmpty():
        small, large = members.where(F.col("size") <= LEAF), members.where(F.col("size") > LEAF)
        other = small.select("region", F.col("c").alias("p"), F.col("root").alias("p_root"))
        pairs = small.join(bounded_broadcast(other), "region").where("c > p and root != p_root").select("c", "p")
        measured, rest = _split(large, sets, percent, pivots)
        found = stored(linked(_compared(pairs, sets)).unionByName(linked(measured)), "links")
        if not found.isEmpty():
            roots = component_roots(found.unionByName(roots.select(F.col("node").alias("u"), F.col("root").alias("v"))))
        members, pivots = _open_regions(rest, roots, percent), pivots * PIVOTS
    return roots


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document row: doc_id, n_shingles, component_id.

    Two documents link when their sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100. ``component_id`` is the smallest
    id that links lead to, the own one included. Texts are compared with A-Z
    lowered. Null and empty texts have no shingles and no links. Equal sets are
    joined once, whatever the number of their copies. Every row is a document of
    its own, also where ids are missing or repeat: rows without an id link
    others like any row, and have no component_id where no linked row has an id.
    Other columns of ``docs`` are not read.
    """
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return _linked_documents(docs, words, percent)  # ids can stand for rows as they are
    rows = stored(docs.select(F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id().alias("row")), "rows")
    linked = _linked_documents(rows.select(F.col("row").alias("doc_id"), "text"), words, percent)
    linked = linked.select(F.col("doc_id").alias("row"), "n_shingles", F.col("component_id").alias("component"))
    members = stored(rows.select("doc_id", "row").join(linked, "row"), "linked")
    smallest = members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return members.join(smallest, "component").select("doc_id", "n_shingles", "component_id")


def _linked_documents(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The result of :func:`near_duplicates` for documents with one id each."""
    sketch = stored(sketches(docs, words), "sketches")
    some = sketch.where("n > 0")
    classes = stored(some.groupBy("d1", "d2", "n").agg(F.min("doc_id").alias("c")), "classes")
    owners = some.select("d1", F.explode("low").alias("h")).groupBy("h").agg(F.min("d1").alias("d1"), F.max("d1").alias("other"))
    alone = owners.where("d1 = other").groupBy("d1").agg(F.count(F.lit(1)).alias("alone"))
    chosen = (classes.where("c is not null").join(alone, "d1", "left")
                     .where(_may_have_partner(F.col("n"), F.coalesce("alone", F.lit(0)), percent)))
    sets = stored(_whole_sets(docs, stored(chosen.select("c", "d1", "d2"), "chosen"), words), "sets")
    roots = linked_sets(sets, percent)
    named = (classes.join(bounded_broadcast(roots), classes["c"] == roots["node"], "left")
                    .select("d1", "d2", F.coalesce("root", "c").alias("component_id")))
    return (sketch.select("doc_id", "n", "d1", "d2").join(named, ["d1", "d2"], "left")
                  .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))
