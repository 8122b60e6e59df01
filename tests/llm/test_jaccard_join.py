"""The similarity join against comparing all pairs."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.documents import documents, edited, words
from trackerlake.llm import jaccard_join
from trackerlake.llm.jaccard_join import near_duplicates


def expected(texts, n, percent):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set())
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            a, b = sorted((find(i), find(j)))
            root[b] = a
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


def corpus(rng):
    texts = [None, "", " \n", "one two", "ONE two", "one two three", "Ünï x y z", "ünï x y z"]
    line = words(rng, 40)
    for size in (12, 60, 300):
        base = words(rng, size)
        texts += [" ".join(edited(rng, base, rng.randrange(1 + size // 25))) for _ in range(60)]
    step = words(rng, 200)
    for _ in range(40):  # a chain of copies that drift away from the first one
        step = edited(rng, step, 3)
        texts.append(" ".join(step))
    lines = [words(rng, 25) for _ in range(8)]
    texts += [" ".join(sum(rng.sample(lines, 5), line)) for _ in range(80)]  # all made of shared lines
    texts += [" ".join(words(rng, rng.randrange(5, 80)) + line) for _ in range(60)] + texts[20:50]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("n, percent, leaf", [(4, 85, 16), (5, 80, 3)])
def test_same_groups_as_all_pairs(spark, monkeypatch, n, percent, leaf):
    monkeypatch.setattr(jaccard_join, "LEAF", leaf)
    texts = corpus(random.Random(percent))
    rows = near_duplicates(documents(spark, texts), n, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected(texts, n, percent)


def test_one_text_with_copies_around_the_threshold(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "LEAF", 4)
    rng = random.Random(7)
    base, texts = words(rng, 150), []
    for i in range(250):
        copy = list(base)
        for _ in range(rng.choice([1, 3, 3, 4])):
            copy[rng.randrange(len(copy))] = f"edit{rng.randrange(400)}"
        texts.append(" ".join(copy[rng.choice([0, 0, 0, 2, 9]):]))
    rows = near_duplicates(documents(spark, texts), 4, 85).collect()
    want = expected(texts, 4, 85)
    assert 10 < len({root for _, root in want.values()}) < 240
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == want


def test_no_rows_repeated_rows_and_rows_without_id(spark):
    docs = documents(spark, ["a b c d e f g", "A b c d e f g", "x"])
    assert near_duplicates(docs.limit(0)).count() == 0
    rows = near_duplicates(docs.union(docs)).collect()
    assert sorted((r.doc_id, r.component_id) for r in rows) == [(0, 0)] * 2 + [(1, 0)] * 2 + [(2, 2)] * 2
    unnamed = docs.withColumn("doc_id", F.when(F.col("doc_id") == 1, 1))
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicates(unnamed).collect()) == [(0, 0), (0, 1), (1, 1)]


def test_rows_without_an_id_or_with_a_repeated_one(spark):
    rng = random.Random(11)
    first = words(rng, 60)
    middle = first[:56] + words(rng, 4)
    last = middle[4:] + words(rng, 4)
    apart, other = words(rng, 60), words(rng, 60)
    texts = [" ".join(t) for t in (first, middle, last, apart, other, apart, other)]
    ids = F.array(*[F.lit(i).cast("long") for i in (7, None, 9, 5, 5, 3, 4)])
    docs = documents(spark, texts).withColumn("doc_id", F.get(ids, F.col("doc_id").cast("int")))
    rows = near_duplicates(docs, 5, 80).collect()
    found = sorted((r.doc_id or 0, r.component_id) for r in rows)
    assert found == [(0, 7), (3, 3), (4, 4), (5, 3), (5, 4), (7, 7), (9, 7)]
