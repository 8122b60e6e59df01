"""A bounded sample of labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_documents(docs: DataFrame, labels: DataFrame, label: str, usable: Column, limit: int) -> DataFrame:
    """(doc_id, text, label) of at most ``limit`` labelled documents.

    ``usable`` says, from ``doc_id``, which labels may be learnt from. Rows
    without a label are left out; an id that is labelled twice takes its
    largest label. The choice follows a hash of the id, so it is the same in
    every run. At most ``limit`` ids are broadcast, so the documents stay where
    they are.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & usable)
                   .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")
