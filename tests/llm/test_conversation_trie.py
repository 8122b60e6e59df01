"""The prefix trie compared with a trie of texts written out. All turns are made up for the tests."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from trackerlake.llm import conversation_trie
from trackerlake.llm.conversation_trie import BASES, PRIME, prefix_trie

COLUMNS = "conv_id long, turn long, role string, text string, depth string, leaf string"


def _trie(spark, rows, **options):
    turns = spark.createDataFrame([(*row, "x", "x") for row in rows], COLUMNS)
    conv_id = F.col("conv_id")
    head = F.crc32(conv_id.cast("string").cast("binary")) % 6
    return sorted(tuple(r) for r in prefix_trie(turns.repartition(3), conv_id - conv_id % 10, head, 5, **options).collect())


def _written_out(rows):
    own = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            own[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(own):
        h = zlib.crc32(str(c).encode()) % 6
        turns = tuple(own.get(c - c % 10, [])[:h] + own[c][h:])
        ends[turns].append(str(c))
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    out, leaves, saved, children = [], defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    for node, convs in members.items():
        out.append((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children[node], leaves[node], saved[node],
                    sha256(",".join(ends[node]).encode()).hexdigest()))
    return sorted(out)


def _conversations(seed, n, turns, texts):
    rng = random.Random(seed)
    return [(c, t, rng.choice(["user", "assistant"]), rng.choice(texts)) for c in rng.sample(range(n * 2), n) for t in range(rng.randrange(1, turns))]


def test_like_a_trie_of_texts(spark, many_parts):
    rows = _conversations(1, 120, 12, ["", "a", "bb", "ünï", "\U0001f600 five"])
    rows += [(7, None, "user", "first"), (7, 2, None, None), (8, 3, "user", "x"), (8, 3, "user", "x"), (None, 1, "user", "left out")]
    # One long conversation that many tasks share, and copies of another.
    rows += [(300, t, "user", f"turn {t % 7}") for t in range(300)] + [(400 + c, t, "user", "same") for c in range(100) for t in range(8)]
    assert _trie(spark, rows) == _written_out(rows)


def test_fingerprints_that_meet_are_noticed(spark, monkeypatch):
    rows = _conversations(2, 60, 9, ["a", "b", "c"])
    tried = []
    whole = conversation_trie.rebuilt_prefixes
    # Bases of 0 leave nothing of a turn, so all prefixes of a length meet.
    monkeypatch.setattr(conversation_trie, "rebuilt_prefixes", lambda *a: tried.append(a[-1]) or whole(*a[:-1], (1, 1, 1) if len(tried) == 1 else BASES))
    assert _trie(spark, rows) == _written_out(rows) and len(tried) == 2 and tried[1] != tried[0]


def test_power(spark):
    exponents = [0, 1, 5, 63, 64, 4095, 4096, 123_456_789, 2 ** 36 - 1]
    got = spark.createDataFrame([(e,) for e in exponents], "e long").select(conversation_trie._power(BASES[0], F.col("e"))).collect()
    assert [r[0] for r in got] == [pow(BASES[0], e, PRIME) for e in exponents]


@pytest.mark.parametrize("rows", [[], [(None, 1, "user", "a")], [(3, 0, "user", "a")]])
def test_hardly_any_rows(spark, rows):
    assert _trie(spark, rows) == _written_out(rows)
