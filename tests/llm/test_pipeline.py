"""Pipeline stages on documents whose ids are missing or repeat."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.documents import documents, edited, words

#: Ids of six documents: two without an id, and two sources that both count from 0.
IDS = [None, None, 0, 1, 0, 1]


def numbered_anew(spark, texts, ids):
    given = F.array(*[F.lit(i).cast("long") for i in ids])
    return documents(spark, texts).withColumn("doc_id", F.get(given, F.col("doc_id").cast("int")))


def test_every_text_stays_once(spark):
    texts = ["one", "two", "three", "four", "five", "six"]
    docs = numbered_anew(spark, texts + ["ONE", "three", "three"], IDS + [None, 1, 1])
    kept = corpus_pipeline.keep_one_copy(spark, docs, "").collect()
    assert sorted(r.text.lower() for r in kept) == sorted(texts)
    assert {r.doc_id for r in kept if r.text == "three"} == {1}


def test_near_copies_are_told_apart_by_row(spark):
    rng = random.Random(5)
    texts = [words(rng, 200) for _ in IDS]
    docs = numbered_anew(spark, [" ".join(t) for t in [*texts, edited(rng, texts[0], 1), edited(rng, texts[3], 1)]], [*IDS, 0, 0])
    kept = Counter(r.text for r in corpus_pipeline.keep_one_alike(spark, docs, "").collect())
    assert len(kept) == 6 and set(kept.values()) == {1}
    assert all(" ".join(t) in kept for t in (texts[1], texts[2], texts[4], texts[5]))


def test_each_row_is_mixed_by_itself(spark):
    texts = [f"text {i} of two sources" for i in range(40)]
    docs = documents(spark, texts, ["a", "b"] * 20).withColumn("doc_id", F.lit(None).cast("long"))
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns
    taken = Counter(r.text for r in mixed.collect())
    assert taken and max(taken.values()) <= 3


def test_mixing_keeps_columns_of_any_name(spark):
    docs = documents(spark, [f"text {i}" for i in range(9)]).withColumns({"copies": F.lit(7), "row": F.lit("r"), "chosen": F.lit(None).cast("int")})
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns
    assert {(r.copies, r.row, r.chosen) for r in mixed.collect()} == {(7, "r", None)}
