"""Packing: every token once and in place, within all capacities, and about as tight as can be."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.documents import documents, words
from trackerlake.llm.jobs import token_ranks
from trackerlake.llm.packing import Capacity, best_fit, cuts, encoder, pack

TEXTS = [None, "", "a", "Two  spaces\n\nand lines ", "don't <|endoftext|> ünï 123", "x" * 3000, "long text " * 2000]


def test_ids_equal_those_of_the_vocabulary_file():
    from tokenizers import Tokenizer
    reader = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = encoder(token_ranks())
    for text in TEXTS[1:]:
        assert encode(text).tolist() == reader.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("gap", [" " * 2_000_000, "\n" * 2_000_000, " \n\t\u2003" * 30_000, " " * 99_999, " " * 99_998])
def test_long_white_space_has_the_same_ids(gap):
    from tokenizers import Tokenizer
    reader = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = encoder(token_ranks())
    for text in (gap, f"a{gap}b  c", f"{gap}b", f"a {gap}", f"a{gap}<|endoftext|>{gap}\x1c."):
        assert encode(text).tolist() == reader.encode(text, add_special_tokens=False).ids


def test_cuts():
    assert cuts(5, 4) == [(0, 1), (1, 4)] and cuts(8, 4) == [(0, 4), (4, 4)] and cuts(3, 4) == [(0, 3)]


@pytest.mark.parametrize("group", [4096, 40])
def test_pieces_hold_every_token_once(spark, group):
    rng = random.Random(2)
    texts = TEXTS + [" ".join(words(rng, rng.randrange(1, 400))) for _ in range(300)]
    rows = pack(documents(spark, texts), token_ranks(), 2, group=group).collect()
    encode, pieces, places = encoder(token_ranks()), defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        places[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.append(encode(text or ""), 2).astype("<u4")
        assert sorted(pieces[i]) == [(k, a, n, zlib.crc32(ids[a:a + n].tobytes())) for k, (a, n) in enumerate(cuts(len(ids), 1024))]
    for own in places.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 1024
    if group > 1000:
        assert len(places) <= 1.05 * sum(r.length for r in rows) / 1024 + 1


@pytest.mark.parametrize("choose", ["residual", "dot"])
def test_every_capacity_holds(choose):
    lengths = np.sort(np.random.default_rng(0).integers(1, 100, 700))[::-1]
    capacity = Capacity(tokens=100, documents=3, attention=10_000)
    bins, offsets = best_fit(lengths, capacity, choose)
    assert np.bincount(bins, lengths).max() <= 100 and np.bincount(bins).max() <= 3
    assert len(np.unique(np.stack([bins, offsets]), axis=1).T) == len(lengths)


def test_no_rows(spark):
    assert pack(documents(spark, [None]).limit(0), token_ranks(), 2).count() == 0


def test_rows_without_id_are_dealt_into_many_groups(spark):
    docs = documents(spark, ["some words"] * 2000).withColumn("doc_id", F.lit(None).cast("long"))
    rows = pack(docs, token_ranks(), 2, group=100).select((F.col("sequence_id") / 2 ** 32).cast("int").alias("part")).groupBy("part").count().collect()
    assert sum(r["count"] for r in rows) == 2000 and len(rows) == 20 and max(r["count"] for r in rows) < 200
