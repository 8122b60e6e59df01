"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, source) and returns what it keeps of ``docs``,
with the columns that came in and, up to the mixing, a number for each row; the
last one returns the packed pieces. Between stages the documents are written as
Parquet, so a stage can be run again by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackerlake.llm.exact_dedup import exact_duplicates
from trackerlake.llm.jaccard_join import near_duplicates
from trackerlake.llm.jobs import END_ID, LEAST_SCORE, token_ranks
from trackerlake.llm.membership import without
from trackerlake.llm.mixing import mix_sources
from trackerlake.llm.packing import pack
from trackerlake.llm.quality import fit_quality, quality_score
from trackerlake.llm.storage import read, stored
from trackerlake.operators.sizing import sized


#: Column with a number for each row, as ids may be missing or repeat. The first stage adds it, mixing drops it.
ROW = "row_number_in_corpus"


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with stored row numbers, also where a stage is run by itself."""
    return docs if ROW in docs.columns else stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def keep_good(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects, and numbers the others."""
    forest = fit_quality(docs, read(spark, source, "labels"), "quality", F.lit(True))
    return docs.where(quality_score(F.col("text"), forest) >= LEAST_SCORE).withColumn(ROW, F.monotonically_increasing_id())


def keep_one_copy(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keeps one document of each group of equal texts: of those with the largest id, the last row."""
    docs = _numbered(docs)
    named = docs.select(F.struct("doc_id", ROW).alias("doc_id"), "text")
    copies = exact_duplicates(named).where("not kept").select(F.col("doc_id")[ROW].alias(ROW))
    return without(docs, ROW, stored(copies, "copies"))


def keep_one_alike(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keeps one document of each group of near copies: of those with the smallest id, the first row."""
    docs = _numbered(docs)
    alike = near_duplicates(docs.select(F.col(ROW).alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "component_id")
    ids = docs.select(ROW, "doc_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    members = stored(alike.join(ids, alike["row"] == ids[ROW]).select("component_id", "doc_id", "row"), "members")
    kept = members.groupBy("component_id").agg(first["row"].alias("row"))
    return without(docs, ROW, stored(members.join(sized(kept, members.count()), "row", "left_anti").select(F.col("row").alias(ROW)), "copies"))


def mix(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Takes each document as often as the mix of sources asks for, which may be never."""
    docs = _numbered(docs)
    copies = mix_sources(docs, row=ROW).where("copies > 0").select(F.col(ROW).alias("chosen"), "copies")
    whole = docs.select(F.col(ROW).alias("number"), F.struct(*[docs[c] for c in docs.columns if c != ROW]).alias("row"))
    return (whole.join(copies, whole["number"] == copies["chosen"])
                 .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Packs the documents into training sequences."""
    return pack(docs, token_ranks(), END_ID)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_one_copy),
    ("n-gram Jaccard join", keep_one_alike),
    ("mixing sources", mix),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """All stages over ``documents``; returns the packed pieces."""
    docs = read(spark, source, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source), name.replace(" ", "-"))
    return docs
