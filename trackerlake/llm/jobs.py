"""The text operators applied to the tables of a source folder.

Every job takes (spark, source) and returns one row per document, query or
piece; ``source`` holds ``documents``, ``labels`` and ``embeddings`` as Parquet.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackerlake.llm.alignment import align_tokens
from trackerlake.llm.columns import crc_of_id
from trackerlake.llm.conversation_trie import prefix_trie
from trackerlake.llm.exact_dedup import exact_duplicates
from trackerlake.llm.jaccard_join import near_duplicates
from trackerlake.llm.licenses import scan_licenses
from trackerlake.llm.mixing import mix_sources
from trackerlake.llm.packing import Vocabulary, pack
from trackerlake.llm.personal_data import KINDS, find_personal_data, spelled
from trackerlake.llm.quality import fit_quality, quality_score
from trackerlake.llm.storage import new_folder, read
from trackerlake.llm.token_files import read_tokens, write_tokens
from trackerlake.llm.toxicity import fit_toxicity, toxicity
from trackerlake.llm.vector_search import top_matches, whole_vectors

#: Scores from here on predict label 1.
LEAST_SCORE = 0.3
#: Id that ends a document in a packed sequence.
END_ID = 2
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Lists the added tokens of the same vocabulary.
TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"


def token_ranks(folder: str | None = None) -> Vocabulary:
    """The byte-pair ranks and added tokens in ``folder``, by default that of TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, RANK_FILE), "rb") as ranks, open(os.path.join(folder, TOKENIZER_FILE), encoding="utf-8") as tokenizer:
        return Vocabulary(ranks.read(), {t["content"]: t["id"] for t in json.load(tokenizer)["added_tokens"]})


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """The five best matches among all vectors for every vector whose id is divisible by 50."""
    vectors = whole_vectors(read(spark, source, "embeddings"), 256)
    return top_matches(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)


def exact_copies(spark: SparkSession, source: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    found = exact_duplicates(read(spark, source, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def similar_documents(spark: SparkSession, source: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.85 or more on four-word shingles."""
    return near_duplicates(read(spark, source, "documents"), words=4, percent=85)


def toxic_documents(spark: SparkSession, source: str) -> DataFrame:
    """Toxicity of each document with its offending sentences; a quarter of the ids is never learnt from."""
    docs, fold = read(spark, source, "documents"), crc_of_id(F.col("doc_id")) % 4
    model = fit_toxicity(docs, read(spark, source, "labels"), "toxic", fold != 2)
    return (docs.select("doc_id", (fold == 2).alias("held_out"), toxicity(F.col("text"), model).alias("t"))
                .select("doc_id", "held_out", "t.score", (F.col("t.score") >= LEAST_SCORE).cast("int").alias("predicted"), "t.offending"))


def packed_documents(spark: SparkSession, source: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return pack(read(spark, source, "documents"), token_ranks(), END_ID)


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Quality of each document; a fifth of the ids is never learnt from."""
    docs, fold = read(spark, source, "documents"), crc_of_id(F.col("doc_id")) % 5
    forest = fit_quality(docs, read(spark, source, "labels"), "quality", fold != 0)
    return (docs.select("doc_id", (fold == 0).alias("held_out"), quality_score(F.col("text"), forest).alias("score"))
                .withColumn("predicted", (F.col("score") >= LEAST_SCORE).cast("int")))


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """How many words of each document a mix with source weights 5, 2, 1 takes."""
    mixed = mix_sources(read(spark, source, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def license_notices(spark: SparkSession, source: str) -> DataFrame:
    """Licenses that each document names."""
    return scan_licenses(read(spark, source, "documents"))


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Personal data in each document: counts by kind, and all spans."""
    found = find_personal_data(read(spark, source, "documents"))
    count = lambda rank: F.size(F.filter("base", lambda s: s["kind"] == rank)).cast("long")
    return found.select("doc_id", *(count(rank).alias(f"n_{kind}") for rank, kind in enumerate(KINDS)),
                        F.sha2(spelled(F.col("base")).cast("binary"), 256).alias("base_sha256"), spelled(F.col("spans")).alias("spans"))


def token_files(spark: SparkSession, source: str) -> DataFrame:
    """Writes the token ids of all documents to compressed files and says where each document lies in them."""
    folder = new_folder(spark, "token-files")
    write_tokens(read(spark, source, "documents"), token_ranks(), 0, folder)
    return read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def aligned_tokens(spark: SparkSession, source: str) -> DataFrame:
    """How the tokens of a byte-level and of a sentencepiece vocabulary correspond in each document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE), "rb") as pieces:
        return align_tokens(read(spark, source, "documents"), token_ranks(), pieces.read())


def conversation_trie(spark: SparkSession, source: str) -> DataFrame:
    """The prefix trie of conversations that begin with up to five turns of the first one in their hundred."""
    conv_id = F.col("conv_id")
    return prefix_trie(read(spark, source, "conversations"), conv_id - conv_id % 100, crc_of_id(conv_id) % 6, 5)
