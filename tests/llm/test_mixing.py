"""Source mixing against targets worked out step by step, and the words that it takes."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.documents import documents, words
from trackerlake.llm.mixing import mix_sources


def shared_out(sizes, weights=(5, 2, 1), most=3):
    """Targets by sharing the excess of full sources again until none is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = sum(sizes.values()), {}
    while True:
        left = total - sum(full.values())
        open_ = [s for s in names if s not in full]
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        above = [s for s in open_ if share[s] > most * sizes[s]]
        if not above:
            return full | share
        full |= {s: most * sizes[s] for s in above}


def test_targets_and_taken_words(spark):
    rng = random.Random(4)
    texts, sources = [], []
    for source, n in (("a", 30), ("b", 900), (None, 400), ("Z", 500), ("ä", 50)):
        for _ in range(n):
            texts.append(" ".join(words(rng, rng.randrange(1, 60))))
            sources.append(source)
    texts += [None, "", "  \n"]
    sources += ["a", "empty", None]
    rows = mix_sources(documents(spark, texts, sources)).collect()
    assert len(rows) == len(texts)
    sizes, taken, target = {}, {}, {}
    for r in rows:
        s, n = sources[r.doc_id], len((texts[r.doc_id] or "").split())
        assert r["size"] == n and 0 <= r.copies <= 3
        sizes[s] = sizes.get(s, 0) + n
        taken[s] = taken.get(s, 0) + n * r.copies
        target[s] = r.target
    wanted = shared_out(sizes)
    for s in sizes:
        assert target[s] == pytest.approx(wanted[s])
        assert abs(taken[s] - target[s]) <= 60, s
    assert {(r.doc_id, r.copies) for r in mix_sources(documents(spark, texts, sources)).collect()} == {(r.doc_id, r.copies) for r in rows}


def test_no_rows_and_no_words(spark):
    assert mix_sources(documents(spark, [None]).limit(0)).count() == 0
    assert [tuple(r) for r in mix_sources(documents(spark, [None, ""])).select("size", "target", "copies").collect()] == [(0, 0.0, 0)] * 2


def test_rows_without_id_and_equal_rows_meet_the_target(spark):
    texts = [f"text {i} in words" for i in range(600)] + ["the same four words"] * 600 + ["others"] * 300
    docs = documents(spark, texts, ["a"] * 600 + ["b"] * 600 + ["c"] * 300).withColumn("doc_id", F.lit(None).cast("long"))
    rows = mix_sources(docs, weights=(5, 3, 1)).groupBy("target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()
    assert len(rows) == 3 and all(abs(r.taken - r.target) <= 4 for r in rows)
