"""Token files: exact round trips, whole and in part, order and damage. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.documents import documents, words
from trackerlake.llm import token_files
from trackerlake.llm.jobs import token_ranks
from trackerlake.llm.packing import encoder
from trackerlake.llm.storage import new_folder
from trackerlake.llm.token_files import (coded_section, decode_block, decoded_section, encode_block, frequency_table,
                                         read_tokens, write_tokens)

CASES = {
    "one": np.zeros(1, np.int64),
    "same": np.full(300_000, 7),
    "uneven": np.minimum(np.random.default_rng(0).geometric(0.3, 400_000), 50_000),
    "flat": np.random.default_rng(1).integers(0, 2 ** 31, 5_000),
    "rare": np.append(np.zeros(999_999, np.int64), np.arange(50_000)),
}


@pytest.mark.parametrize("name", CASES)
def test_blocks_decode_to_what_was_encoded(name):
    ids = CASES[name]
    symbols, frequencies = frequency_table(ids)
    assert frequencies.sum() == 2 ** token_files.BITS and frequencies.min() > 0
    ranks = np.searchsorted(symbols, ids)
    words_, marks = encode_block(ranks, frequencies)
    assert (decode_block(words_, marks, len(ids), frequencies) == ranks).all()
    rng = random.Random(3)
    for _ in range(10):
        first = rng.randrange(len(ids))
        last = rng.randrange(first, len(ids) + 1)
        assert (decode_block(words_, marks, len(ids), frequencies, first=first, last=last) == ranks[first:last]).all()


def test_size_is_near_the_entropy():
    ids = CASES["uneven"]
    share = np.unique(ids, return_counts=True)[1] / len(ids)
    words_, _ = encode_block(np.searchsorted(np.unique(ids), ids), frequency_table(ids)[1])
    assert len(words_) * 8 <= 1.01 * len(ids) * -(share * np.log2(share)).sum()


def test_damage_is_noticed():
    section = coded_section([1], [CASES["uneven"].astype("<u4")])
    words_ = bytearray(section["blocks"][0]["words"])
    words_[len(words_) // 2] ^= 1
    section["blocks"][0]["words"] = bytes(words_)
    with pytest.raises(ValueError, match="damaged"):
        decoded_section(section)


def _written(spark, docs):
    folder = new_folder(spark, "token-files")
    write_tokens(docs, token_ranks(), 0, folder)
    return read_tokens(spark, folder)


def test_documents_come_back_in_order(spark, monkeypatch, many_parts):
    monkeypatch.setattr(token_files, "SECTION", 1000)
    rng = random.Random(4)
    texts = [None, "", "a  b", "<|endoftext|>", "long text " * 5000] + [" ".join(words(rng, rng.randrange(90))) for _ in range(300)]
    encode, at = encoder(token_ranks()), 0
    rows = {r.doc_id: r for r in _written(spark, documents(spark, texts).repartition(5)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        want = np.append(encode(text or ""), 0).astype("<u4")
        assert (rows[i].start, rows[i].n_tokens, bytes(rows[i].ids)) == (at, len(want), want.tobytes())
        at += len(want)


def test_missing_and_repeated_ids(spark):
    docs = documents(spark, ["one", "two", "two", "three"]).withColumn("doc_id", F.when(F.col("doc_id") > 0, 5))
    rows = sorted(_written(spark, docs).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 5, 5, 5] and len({r.start for r in rows}) == 4


def test_no_rows(spark):
    assert _written(spark, documents(spark, [None]).limit(0)).count() == 0
