"""A prefix trie of conversations that are rebuilt from a shared head and an own ending.

Conversations are never written out again. The fingerprint of a run of turns is
a polynomial over the digests of its turns, so fingerprints form a monoid:
those of two runs and the length of the first give that of both together, and
one can be taken off the front again. Each rebuilt prefix is therefore a few
numbers: a prefix of the head's conversation, combined with a stretch of its
own one.

Prefixes with the same fingerprint are one node once their last turns, referred
to by SHA-256, and their parents are found to be the same; from the root down,
this makes whole prefixes equal. Should two differ, all is done again with
other bases.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackerlake.llm.columns import whole_text
from trackerlake.llm.storage import stored

#: The polynomials' modulus; products of two residues fit a long.
PRIME = 2 ** 31 - 1
#: Bases of a fingerprint's three polynomials.
BASES = (1_000_003, 715_827_883, 1_431_655_777)


def _power(base: int, exponent: Column) -> Column:
    """``base`` to a power from 0 to 2 ** 36 - 1, modulo PRIME, by the power's digits of four bits."""
    out = F.lit(1).cast("long")
    for digit in range(0, 36, 4):
        powers = F.lit(np.array([pow(base, n << digit, PRIME) for n in range(16)]))
        out = out * powers[F.shiftright(exponent, digit).bitwiseAND(15).cast("int")] % PRIME
    return out


def _residue(digest: Column, which: int) -> Column:
    """A turn's coefficient in one polynomial: 28 bits of its digest."""
    return F.conv(F.substring(digest, 1 + 7 * which, 7), 16, 10).cast("long") + 1


def ordered_turns(turns: DataFrame, bases: tuple[int, ...]) -> DataFrame:
    """(conv_id, at, turn, length, run, fingerprint) of every turn, in its conversation's order.

    ``at`` counts from 1; ``turn`` is the digest of role and text; ``run`` and
    ``fingerprint`` are the code points and the fingerprint of all turns up to
    this one. Turns are dealt by range, so a conversation of any length is
    spread; what the parts of one hold is combined afterwards.
    """
    text, role = whole_text("text"), whole_text("role")
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.col("turn").alias("number"), digest.alias("turn"),
                                                     F.length(text).cast("long").alias("length"))
    order = ["number", "turn"]
    dealt = stored(rows.repartitionByRange("conv_id", *order).withColumn("part", F.spark_partition_id()), "turns")
    so_far = Window.partitionBy("conv_id", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    dealt = dealt.withColumn("at", F.row_number().over(Window.partitionBy("conv_id", "part").orderBy(*order)).cast("long"))
    terms = [(_residue(F.col("turn"), i) * _power(base, F.col("at")) % PRIME) for i, base in enumerate(bases)]
    local = (dealt.select("*", *(term.alias(f"term{i}") for i, term in enumerate(terms)))
                  .select("conv_id", "part", "at", "turn", "length", F.sum("length").over(so_far).alias("run"),
                          *((F.sum(f"term{i}").over(so_far) % PRIME).alias(f"p{i}") for i in range(len(bases)))))
    # Only conversations that lie in several parts have anything before a part.
    wholes = local.groupBy("conv_id", "part").agg(F.max(F.struct("at", "run", *(f"p{i}" for i in range(len(bases))))).alias("w"))
    split = wholes.groupBy("conv_id").agg(F.count(F.lit(1)).alias("parts")).where("parts > 1")
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = lambda column: F.coalesce(F.sum(column).over(earlier), F.lit(0))
    moved = [(F.col(f"w.p{i}") * _power(base, F.col("turns_before")) % PRIME).alias(f"m{i}") for i, base in enumerate(bases)]
    before = (wholes.join(split, "conv_id").select("conv_id", "part", "w", sums("w.at").alias("turns_before"), sums("w.run").alias("run_before"))
                    .select("conv_id", "part", "turns_before", "run_before", *moved)
                    .select("conv_id", "part", "turns_before", "run_before", *((sums(f"m{i}") % PRIME).alias(f"b{i}") for i in range(len(bases)))))
    none = lambda name: F.coalesce(name, F.lit(0).cast("long"))
    joined = local.join(before, ["conv_id", "part"], "left").withColumn("turns_before", none("turns_before"))
    return joined.select("conv_id", (F.col("at") + F.col("turns_before")).alias("at"), "turn", "length", (F.col("run") + none("run_before")).alias("run"),
                         F.array(*((none(f"b{i}") + F.col(f"p{i}") * _power(base, F.col("turns_before"))) % PRIME for i, base in enumerate(bases))).alias("fingerprint"))


def rebuilt_prefixes(turns: DataFrame, head_of: Column, head_turns: Column, most: int, bases: tuple[int, ...]) -> DataFrame:
    """(conv_id, depth, turn, above, whole, fingerprint, parent, last) of every prefix of every rebuilt conversation.

    ``above`` counts the code points before its last turn, ``whole`` those of
    the conversation; ``last`` says that the conversation ends there.
    """
    empty = F.array(*[F.lit(0).cast("long")] * len(bases))
    ordered = stored(ordered_turns(turns, bases), "ordered")
    point = F.struct("at", "run", "fingerprint")
    # What a conversation gives up, and how many turns it has.
    own = (ordered.withColumn("wanted", head_turns).groupBy("conv_id")
                  .agg(F.max("at").alias("turns"), F.max("run").alias("all"), F.max(F.when(F.col("at") <= F.col("wanted"), point)).alias("dropped"))
                  .withColumn("wanted", head_turns).withColumn("source", head_of))
    heads = (ordered.where(F.col("at") <= most).groupBy(F.col("conv_id").alias("source"))
                    .agg(F.array_sort(F.collect_list(F.struct("at", "turn", "length", "run", "fingerprint"))).alias("head")))
    plans = (own.join(heads, "source", "left")
                .withColumn("head", F.when(F.col("head").isNull() | (F.col("wanted") < 1), F.array().cast(heads.schema["head"].dataType))
                            .otherwise(F.slice("head", F.lit(1), F.greatest(F.col("wanted"), F.lit(1)).cast("int")))))
    kept = F.element_at("head", -1)
    start = F.when(F.size("head") > 0, F.struct(kept["at"].alias("at"), kept["run"].alias("run"), kept["fingerprint"].alias("fingerprint")))
    zero = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("run"), empty.alias("fingerprint"))
    plans = stored(plans.select("conv_id", "turns", "all", "head", F.coalesce("dropped", zero).alias("dropped"), F.coalesce(start, zero).alias("start"))
                        .select("*", (F.col("start.at") + F.col("turns") - F.col("dropped.at")).alias("depths"),
                                (F.col("start.run") + F.col("all") - F.col("dropped.run")).alias("whole")), "plans")
    roots = plans.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit("").alias("turn"), F.lit(0).cast("long").alias("length"),
                         F.lit(0).cast("long").alias("run"), empty.alias("fingerprint"), "depths", "whole")
    from_head = (plans.select("conv_id", "depths", "whole", F.explode("head").alias("h"))
                      .select("conv_id", F.col("h.at").alias("depth"), "h.turn", "h.length", "h.run", "h.fingerprint", "depths", "whole"))
    # Taking the dropped run off the front, and putting the head there: turns move from place dropped.at to start.at.
    shift = F.col("dropped.at") - F.col("start.at")
    moved = lambda i, base: (F.col("fingerprint")[i] - F.col("dropped.fingerprint")[i] + PRIME) * _power(pow(base, -1, PRIME), shift) % PRIME
    ending = ordered.join(plans.select("conv_id", "dropped", "start", "depths", "whole"), "conv_id").where(F.col("at") > F.col("dropped.at"))
    from_own = ending.select("conv_id", (F.col("at") - shift).alias("depth"), "turn", "length", (F.col("run") - F.col("dropped.run") + F.col("start.run")).alias("run"),
                             F.array(*((F.col("start.fingerprint")[i] + moved(i, base)) % PRIME for i, base in enumerate(bases))).alias("fingerprint"), "depths", "whole")
    rows = roots.unionByName(from_head).unionByName(from_own)
    parent = F.array(*((F.col("fingerprint")[i] - _residue(F.col("turn"), i) * _power(base, F.col("depth")) % PRIME + PRIME) % PRIME
                       for i, base in enumerate(bases)))
    return rows.select("conv_id", "depth", "turn", (F.col("run") - F.col("length")).alias("above"), "whole", "fingerprint",
                       F.when(F.col("depth") > 0, parent).alias("parent"), (F.col("depth") == F.col("depths")).alias("last"))


def _digests_of_ends(prefixes: DataFrame) -> DataFrame:
    """(depth, fingerprint, ends_sha256) of the nodes where conversations end.

    The ids are sorted and written out in parts by range; a digest then reads
    the parts of its node one after another, and holds one at a time.
    """
    ends = prefixes.where("last").select("depth", "fingerprint", "conv_id")
    key = ["depth", "fingerprint"]
    dealt = stored(ends.repartitionByRange(*key, "conv_id").withColumn("part", F.spark_partition_id()), "ends")
    rank = F.row_number().over(Window.partitionBy(*key, "part").orderBy("conv_id"))
    written = (dealt.withColumn("some", F.floor((rank - 1) / 50_000)).groupBy(*key, "part", "some")
                    .agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = running = None
        for batch in batches:
            done = []
            for depth, fingerprint, ids in zip(*(batch.column(name).to_pylist() for name in (*key, "ids"))):
                if node != (depth, fingerprint):
                    done += [(*node, running.hexdigest())] if node else []
                    node, running = (depth, fingerprint), sha256(ids.encode())
                else:
                    running.update(f",{ids}".encode())
            yield _ends(done)
        yield _ends([(*node, running.hexdigest())] if node else [])

    return (written.repartition(*key).sortWithinPartitions(*key, "part", "some").select(*key, "ids")
                   .mapInArrow(digest, "depth long, fingerprint array<long>, ends_sha256 string"))


def _ends(rows: list[tuple]) -> pa.RecordBatch:
    depths, fingerprints, digests = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(depths, pa.int64()), pa.array(fingerprints, pa.list_(pa.int64())), pa.array(digests, pa.string())],
                                      ["depth", "fingerprint", "ends_sha256"])


def prefix_trie(turns: DataFrame, head_of: Column, head_turns: Column, most: int, bases: tuple[int, ...] = BASES) -> DataFrame:
    """The trie of all rebuilt conversations; one row per node.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by ``turn``,
    null first; turns with one number, by their content. Null roles and texts are empty.
    Rows without a conv_id are left out. Each conversation takes the first
    ``head_turns`` (0 to ``most``) turns of conversation ``head_of``, both
    given as expressions of conv_id, and goes on with its own turns after as many.

    Columns: conv_id, the smallest conversation through the node; depth, its
    turns (the root has none); parent_conv_id; n_convs; n_children; n_leaves,
    the nodes without children from here down; saved_tokens, the code points
    that need not be stored again from here down because conversations share
    them; ends_sha256 of the ids that end here, ascending, joined by commas.
    """
    prefixes = stored(rebuilt_prefixes(turns, head_of, head_turns, most, bases), "prefixes")
    key = ["depth", "fingerprint"]
    nodes = stored(prefixes.groupBy(*key).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.min("above").alias("above"), F.min("last").alias("leaf"),
        F.min("parent").alias("parent"), ((F.min("turn") == F.max("turn")) & F.min("parent").eqNullSafe(F.max("parent"))).alias("same")), "nodes")
    if not nodes.where("not same").isEmpty():
        return prefix_trie(turns, head_of, head_turns, most, tuple(base * 48_271 % PRIME for base in bases))

    # A node's smallest conversation is also that of all further nodes on its way, so each owns one stretch down to its end.
    # The others share what lies above their own stretch.
    owners = nodes.groupBy("conv_id").agg(F.min("above").alias("shared"), F.max("leaf").alias("leaf"))
    shared = F.coalesce("shared", "whole") - F.col("above")
    below = (prefixes.join(owners, "conv_id", "left").groupBy(*key)
                     .agg(F.sum(F.greatest(shared, F.lit(0))).alias("saved_tokens"), F.sum(F.when(F.col("leaf"), 1).otherwise(0)).alias("n_leaves")))
    up = [(F.col("depth") - 1).alias("depth"), F.col("parent").alias("fingerprint")]
    children = nodes.where("depth > 0").groupBy(*up).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("fingerprint").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(below, key).join(children, key, "left").join(_digests_of_ends(prefixes), key, "left").join(parents, ["depth", "parent"], "left")
                 .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"), "n_leaves",
                         "saved_tokens", F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256")))
