"""Exact deduplication against a grouping in Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from tests.llm.documents import documents
from trackerlake.llm.exact_dedup import exact_duplicates, fingerprints, seen_digests
from trackerlake.llm.storage import new_folder

TEXTS = ["One text", "one TEXT", None, "", "Éclair", "éclair", "É", "alone", "One text ", "x" * 50_000, "X" * 50_000, "one text"]


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def expected(texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[lowered(t)].append(i)
    return {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}


def test_groups_and_digests(spark):
    rows = exact_duplicates(documents(spark, TEXTS)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows} == expected(TEXTS)
    assert {r.doc_id: bytes(r.digest) for r in rows} == {i: hashlib.sha256(lowered(t).encode()).digest() for i, t in enumerate(TEXTS)}


def test_equal_digests_of_different_texts_are_told_apart(spark):
    by_length = lambda text: F.unhex(F.lpad(F.hex(F.length(text)), 8, "0"))
    rows = exact_duplicates(documents(spark, TEXTS), digest=by_length).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows} == expected(TEXTS)


def test_state_remembers_earlier_documents(spark):
    folder, state = new_folder(spark, "arriving"), new_folder(spark, "state")
    for start in (0, 10):
        docs = documents(spark, ["same", "other"]).withColumn("doc_id", F.col("doc_id") + start)
        fingerprints(docs).write.mode("append").parquet(folder)
        seen = seen_digests(spark, folder, state).collect()
    assert sorted((r.rows, r.keeper.doc_id) for r in seen) == [(2, 10), (2, 11)]


def test_rows_without_id_repeated_rows_and_no_rows(spark):
    docs = documents(spark, ["a", "a", "b", "b"]).withColumn("doc_id", F.when(F.col("text") == "b", F.col("doc_id")))
    rows = exact_duplicates(docs.union(docs.where("text = 'b'"))).collect()
    assert sorted((r.doc_id is None, r.group_size, r.kept) for r in rows) == [(False, 4, False)] * 2 + [(False, 4, True)] * 2 + [(True, 2, True)] * 2
    assert exact_duplicates(docs.limit(0)).count() == 0
