"""Top-k search against all products."""

from __future__ import annotations

import math
import random

import pytest

from trackerlake.llm.vector_search import top_matches, whole_vectors


def best(vectors, queries, k):
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items()}
    out = set()
    for q in queries:
        scored = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scored[:k])}
    return out


@pytest.mark.parametrize("block", [4096, 50])
def test_same_as_all_products(spark, block):
    rng = random.Random(1)
    vectors = {i: [rng.gauss(i % 5, 1) / 3 for _ in range(24)] for i in range(400)}
    vectors |= {i: vectors[7] for i in range(400, 440)}  # ties
    vectors |= {500: [1.0, 2.0], 501: [3.0, -4.0], 550: [1e3] * 24}
    odd = [(600, None), (650, [float("nan")] * 24), (700, [1.0, None]), (750, [float("inf")] * 24), (800, []), (None, [1.0] * 24)]
    df = spark.createDataFrame([(i, v, "x") for i, v in [*vectors.items(), *odd, (7, vectors[7])]], "vec_id long, embedding array<double>, score string")
    whole = whole_vectors(df, 256)
    found = top_matches(whole, whole.where("vec_id % 50 = 0"), 5, block=block).collect()
    assert {tuple(r) for r in found} == best(vectors, [i for i in vectors if i % 50 == 0], 5)
    assert len(found) == len({tuple(r) for r in found})


def test_no_rows(spark):
    empty = whole_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), 256)
    assert top_matches(empty, empty).count() == 0
