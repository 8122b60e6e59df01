"""Small tables of documents for tests. All texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

COLUMNS = "doc_id long, text string, source string, n string, size string, h string"


def documents(spark: SparkSession, texts, sources=None) -> DataFrame:
    """Documents with ids from 0, and extra columns whose names the operators use inside."""
    sources = sources or ["a"] * len(texts)
    rows = [(i, t, s, "x", "x", "x") for i, (t, s) in enumerate(zip(texts, sources))]
    return spark.createDataFrame(rows, COLUMNS)


def words(rng: random.Random, n: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def edited(rng: random.Random, text: list[str], changes: int) -> list[str]:
    out = list(text)
    for _ in range(changes):
        out[rng.randrange(len(out))] = f"new{rng.randrange(10**6)}"
    return out
