"""Exact deduplication with streaming keyed state.

Fingerprints of the documents flow through a Structured Streaming aggregation.
Its state is kept on disk by RocksDB, never expires, and holds for each digest
how many rows had it and the identifier and file of the row to keep. Keeping
the state folder lets later runs add new documents to what was seen before.

A digest that comes back is only a hint: the whole texts behind such digests
are then grouped by their bytes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackerlake.llm.columns import ascii_lower, whole_text
from trackerlake.llm.membership import probably_in
from trackerlake.llm.storage import new_folder, stored

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def fingerprints(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """(doc_id, digest, check, file) of each row; texts are compared with A-Z lowered, null as empty."""
    return (docs.select("doc_id", ascii_lower(whole_text("text")).alias("text"))
                .select("doc_id", digest(F.col("text")).alias("digest"), F.xxhash64("text").alias("check"),
                        F.input_file_name().alias("file")))


def seen_digests(spark: SparkSession, folder: str, state: str, files_per_batch: int = 1000) -> DataFrame:
    """Streams the fingerprint files of ``folder`` into ``state`` and returns a row for each digest there.

    Each micro-batch appends the digests that it touched. Counts and kept ids
    only grow, so the largest is the newest, also after a batch is replayed.
    """
    session = spark.newSession()
    partitions = "spark.sql.shuffle.partitions"  # fixed for the state when it is first made
    session.conf.set(partitions, spark.conf.get(partitions))
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    # RocksDB reserves disk for every open store, so each is closed when its task has ended.
    session.conf.set("spark.sql.streaming.stateStore.unloadOnCommit", "true")
    arriving = (session.readStream.schema(spark.read.parquet(folder).schema)
                       .option("maxFilesPerTrigger", files_per_batch).parquet(folder))
    counted = arriving.groupBy("digest").agg(F.count(F.lit(1)).alias("rows"),
                                             F.max(F.struct("doc_id", "file")).alias("keeper"))

    def save(batch: DataFrame, _: int) -> None:
        batch.write.mode("append").parquet(f"{state}/digests")

    (counted.writeStream.outputMode("update").foreachBatch(save).trigger(availableNow=True)
            .option("checkpointLocation", f"{state}/checkpoint").start().awaitTermination())
    return (spark.read.schema(counted.schema).parquet(f"{state}/digests")
                 .groupBy("digest").agg(F.max("rows").alias("rows"), F.max("keeper").alias("keeper")))


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document row: doc_id, digest, keep_id, group_size, kept.

    Of equal texts the row with the largest ``doc_id`` stays. Empty and null
    texts are equal to each other. Repeated rows of the id that stays all have
    ``kept`` true. Rows without an id count in their group, and stay only where
    no row of the group has an id. Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "fingerprints")
    fingerprints(docs, digest).write.parquet(folder)
    seen = seen_digests(spark, folder, new_folder(spark, "dedup-state"))
    again = stored(seen.where("rows > 1").select("digest"), "repeated")
    # Grouping by the text alone lets equal texts meet within each task first,
    # so a group of copies of any size reaches the shuffle as one row per task.
    named = docs.select("doc_id", ascii_lower(whole_text("text")).alias("text")).withColumn("digest", digest(F.col("text")))
    texts = (probably_in(named, "digest", again)
                 .join(again, "digest", "left_semi")
                 .groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    groups = texts.select(digest(F.col("text")).alias("digest"), F.xxhash64("text").alias("check"),
                          "keep_id", "group_size")
    rows = spark.read.parquet(folder).select("doc_id", "digest", "check")
    alone = F.col("group_size").isNull()
    return (rows.join(groups, ["digest", "check"], "left")
                .select("doc_id", "digest",
                        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"))
                .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id"))))
