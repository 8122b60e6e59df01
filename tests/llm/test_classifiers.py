"""Boosted trees, quality and toxicity, by accuracy on documents that were not learnt from."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tests.llm.documents import documents, words
from trackerlake.llm.boosting import fit
from trackerlake.llm.quality import fit_quality, quality_score, statistics
from trackerlake.llm.toxicity import fit_toxicity, sentences, toxicity

ODD = [None, "", " ", "\n\n", "word " * 40_000, "é" * 30_000, "퟿!?."]


def test_trees_learn_an_interaction_and_score_the_same_as_a_column(spark):
    rng = np.random.default_rng(0)
    x = rng.random((3000, 4))
    y = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.3)).astype(float)
    forest = fit(x[:2000], y[:2000], trees=30, depth=3)
    score = forest.predict(x[2000:])
    assert ((score > 0.5) == y[2000:]).mean() > 0.95
    df = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x[2000:2100])], "i int, a double, b double, c double, d double")
    got = df.select("i", forest.column([F.col(c) for c in "abcd"]).alias("p")).orderBy("i").collect()
    assert np.allclose([r.p for r in got], score[:100])


def test_trees_without_rows_or_with_one_label():
    assert fit(np.empty((0, 2)), np.empty(0)).predict(np.zeros((1, 2)))[0] == 0.5
    assert fit(np.zeros((9, 2)), np.ones(9)).predict(np.zeros((1, 2)))[0] > 0.9


def labelled(spark, good, bad):
    rng = random.Random(3)
    label = [int(rng.random() < 0.6) for _ in range(600)]
    docs = documents(spark, [(good if y else bad)(rng) for y in label] + ODD)
    labels = spark.createDataFrame([*enumerate(label), (0, None), (None, 1), (10**6, 1)], "doc_id long, y int")
    return docs, labels, label


def accuracy(docs, score, label):
    rows = docs.select("doc_id", score.alias("p")).collect()
    assert len(rows) == len(label) + len(ODD) and all(0 <= r.p <= 1 for r in rows)
    return np.mean([(r.p > 0.5) == label[r.doc_id] for r in rows if r.doc_id < len(label) and r.doc_id % 3 == 0])


def test_quality_on_held_out_documents(spark):
    def prose(rng):
        return " ".join(words(rng, rng.randrange(5, 200))) + "."

    def junk(rng):
        return rng.choice([lambda w: " | ".join(w), lambda w: " ".join(w[:2] * len(w)), lambda w: "!! ".join(w).upper()])(words(rng, 50))

    docs, labels, label = labelled(spark, prose, junk)
    forest = fit_quality(docs, labels, "y", F.col("doc_id") % 3 != 0)
    assert accuracy(docs, quality_score(F.col("text"), forest), label) > 0.95
    assert all(np.isfinite(statistics(t or "")).all() for t in ODD)


def test_toxic_sentences_on_held_out_documents(spark):
    def prose(rng):
        return ". ".join(" ".join(words(rng, 9, 300)) for _ in range(rng.randrange(1, 30)))

    def toxic(rng):  # made-up insults with varying endings
        return f"{prose(rng)}. You {rng.choice(['grumblo', 'snorkwit'])}{rng.choice(['s', 'ing', 'ed', 'ler'])} thing! {prose(rng)}"

    docs, labels, label = labelled(spark, toxic, prose)
    model = fit_toxicity(docs, labels, "y", F.col("doc_id") % 3 != 0)
    judged = toxicity(F.col("text"), model)
    assert accuracy(docs, judged["score"], label) > 0.95
    rows = docs.where("doc_id < 600").select("text", judged["offending"].alias("o")).collect()
    spans = [r.text[s.start:s.end] for r in rows for s in r.o]
    assert len(spans) > 200 and np.mean(["grumblo" in s or "snorkwit" in s for s in spans]) > 0.95


def test_sentences_keep_their_places():
    text = "One. Two!\nThree?? \r Four"
    assert ".".join(sentences(text)) == text.translate(str.maketrans("!?\n\r", "...."))


def test_no_labels_and_no_rows(spark):
    docs, labels, _ = labelled(spark, lambda rng: "a b", lambda rng: "c")
    model = fit_toxicity(docs, labels.limit(0), "y", F.lit(True))
    forest = fit_quality(docs, labels.limit(0), "y", F.lit(True))
    both = docs.select(toxicity(F.col("text"), model)["score"].alias("t"), quality_score(F.col("text"), forest).alias("q"))
    assert both.where("t < 0.3 and q = 0.5").count() == 600 + len(ODD)
    assert both.limit(0).count() == 0
