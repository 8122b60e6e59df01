"""Token alignment compared with a plain walk over every byte. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.documents import documents, words
from trackerlake.llm import alignment
from trackerlake.llm.alignment import align_tokens, last_of_group, links
from trackerlake.llm.jobs import PIECE_FILE, token_ranks

ODD = [None, "", " ", "  two  spaces ", "tab\tand\nline", "a▁b", "ﬁ x y", "é 　 k", "\U0001f600\U0001f600 a",
       "<|endoftext|> <s> <unk> <0x41>", "x" * 3000, "Donaudampfschiff ist zunehmend  übervoll"]


@pytest.fixture(scope="module")
def pieces():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE), "rb") as file:
        return file.read()


def _walk(texts, pieces):
    """Expected rows by owners of single bytes."""
    import sentencepiece
    from tokenizers import Tokenizer, decoders

    a_side = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_proto=pieces)
    letters = [chr(c) for c in (*range(33, 127), *range(161, 173), *range(174, 256))]
    spelled = dict(zip(letters, (ord(c) for c in letters)))
    spelled |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in spelled.values())}
    assert decoders.ByteLevel().decode(["Ġa"]) == " a"
    of_b = lambda p: bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode()
    rows, holders = [], Counter()
    for text in texts:
        whole = f" {text}".encode()
        a = a_side.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        a_bytes, b_bytes = [bytes(spelled[c] for c in a_side.id_to_token(i)) for i in a], [of_b(b_side.id_to_piece(i)) for i in b]
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            rows.append((0, 0, 0, [], ""))
            continue
        owner_a, owner_b = ([i for i, t in enumerate(side) for _ in t] for side in (a_bytes, b_bytes))
        pairs = list(dict.fromkeys(zip(owner_a, owner_b)))
        groups, ga, gb = [], [], []
        for at in range(len(whole)):
            ga, gb = ga + [owner_a[at]] * (owner_a[at] not in ga), gb + [owner_b[at]] * (owner_b[at] not in gb)
            if at + 1 == len(whole) or (owner_a[at + 1] != owner_a[at] and owner_b[at + 1] != owner_b[at]):
                groups.append(",".join(str(a[i]) for i in ga) + "|" + ",".join(str(b[i]) for i in gb))
                ga, gb = [], []
        linked = [(a[i], b[j]) for i, j in pairs]
        holders.update(set(linked))
        rows.append((len(a), len(b), len(groups), linked, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    highest = defaultdict(int)
    for (i, _), n in holders.items():
        highest[i] = max(highest[i], n)
    return [(na, nb, ng, len(linked), sum(holders[p] == highest[p[0]] for p in linked), sum(holders[p] for p in linked), digest)
            for na, nb, ng, linked, digest in rows]


@pytest.mark.parametrize("most", [60_000, 7])
def test_like_a_walk_over_bytes(spark, pieces, monkeypatch, most):
    monkeypatch.setattr(alignment, "CHUNK_DOCUMENTS", most)
    rng = random.Random(5)
    letters = "abcdefghij éü中\n"
    texts = ODD + ODD[3:5] + [" ".join(words(rng, rng.randrange(1, 60), 40)) for _ in range(40)]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randrange(1, 200))) for _ in range(60)]
    rows = {r.doc_id: tuple(r)[1:] for r in align_tokens(documents(spark, texts), token_ranks(), pieces).collect()}
    assert [rows[i] for i in range(len(texts))] == _walk(texts, pieces)


def test_pointers_and_links_on_random_cuts():
    rng = np.random.default_rng(6)
    for _ in range(50):
        n = int(rng.integers(1, 200))
        a, b = (np.union1d(rng.integers(1, n + 1, int(rng.integers(1, n + 1))), [n]) for _ in range(2))
        last_a, last_b = last_of_group(a, b)
        common = np.intersect1d(a, b)
        assert (b[last_a] == common[np.searchsorted(common, a)]).all() and (b[last_b] == common[np.searchsorted(common, b)]).all()
        owners = {(int(np.searchsorted(a, byte, "right")), int(np.searchsorted(b, byte, "right"))) for byte in range(n)}
        assert set(zip(*(side.tolist() for side in links(a, b)))) == owners


def test_missing_and_repeated_ids_and_no_rows(spark, pieces):
    docs = documents(spark, ["one", "one", "two"]).withColumn("doc_id", F.when(F.col("doc_id") > 0, 5))
    rows = align_tokens(docs, token_ranks(), pieces).collect()
    assert Counter(r.doc_id for r in rows) == {None: 1, 5: 2}
    assert sorted(r.count_sum / r.n_links for r in rows) == [1, 2, 2]
    assert align_tokens(docs.limit(0), token_ranks(), pieces).count() == 0
