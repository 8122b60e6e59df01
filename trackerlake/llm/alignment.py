"""Aligning two tokenizers' views of the same text.

Both tokenizers cut one run of bytes. Where a token of each ends at the same
byte, a group of corresponding tokens ends. Every token points to the token of
the other side that reaches farthest right among those it overlaps; the last
token of a group points to itself. Doubling all pointers of a chunk of
documents at once leads each token to the last one of its group, in as many
steps as the logarithm of the longest group.

How many documents of the corpus hold a pair of ids linked is counted from
chunks: each tells its distinct pairs once, and asks for their totals once.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackerlake.llm.packing import Vocabulary, encoder
from trackerlake.llm.storage import stored

#: A chunk is closed at so many characters or documents; a longer text is a chunk of its own.
CHUNK_LENGTH, CHUNK_DOCUMENTS = 4_000_000, 60_000

#: ``pairs`` ascend; ``holders`` says how many documents of the chunk hold each. ``owner`` and ``times`` (unsigned 16 and
#: 32-bit integers) list these documents and how often they hold the pair, pair after pair.
CHUNKS = ("chunk long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
          "groups_sha256 array<string>, pairs array<long>, holders array<int>, owner binary, times binary")
ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def last_of_group(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of A and of B, the place in B of the last token of its group.

    ``a_ends`` and ``b_ends`` are ascending byte offsets of the tokens' ends
    with the same last one.
    """
    to_b, to_a = np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)
    n = len(b_ends)  # tokens of B come first, then those of A
    pointer = np.concatenate([np.where(a_ends[to_a] == b_ends, np.arange(n), n + to_a), to_b])
    while not np.array_equal(further := pointer[pointer], pointer):
        pointer = further
    return pointer[n:], pointer[:n]


def links(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in A and in B of all pairs of tokens that share a byte.

    The ends of both sides cut the bytes into stretches; each lies in one pair, and no two in the same.
    """
    ends = np.union1d(a_ends, b_ends)
    return np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)


def _spellings(n: int, marks: str) -> np.ndarray:
    """Rows of bytes, padded with zeros: each id below ``n`` followed by each of ``marks``."""
    texts = np.array([f"{i}{mark}" for mark in marks for i in range(n)], "S")
    return texts.view(np.uint8).reshape(len(texts), -1)


class Aligner:
    """Both tokenizers, and the alignment of a list of texts."""

    def __init__(self, vocabulary: Vocabulary, pieces: bytes):
        import sentencepiece

        self.encode_a = encoder(Vocabulary(vocabulary.ranks, {}))
        tokens = {int(rank): len(base64.b64decode(token)) for token, rank in map(bytes.split, vocabulary.ranks.splitlines())}
        self.bytes_a = np.zeros(max(tokens) + 1, np.int64)
        self.bytes_a[list(tokens)] = list(tokens.values())
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.pieces = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                       for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.bytes_b = np.array(list(map(len, self.pieces)))
        self.spelled_a, self.spelled_b = _spellings(len(self.bytes_a), ",|"), _spellings(len(self.pieces), ",;")

    def chunk(self, texts: list[str | None]) -> dict:
        """The columns of CHUNKS but ``chunk`` and ``doc_id``."""
        spaced, b_ids = [f" {text}" if text else "" for text in texts], self.b.encode([text or "" for text in texts], num_threads=1)
        kept = [i for i, (text, ids) in enumerate(zip(spaced, b_ids)) if text and b"".join(map(self.pieces.__getitem__, ids)) == text.encode()]
        a_ids = [self.encode_a(spaced[i]) for i in kept]
        out = {name: np.zeros(len(texts), np.int64) for name in ("n_a", "n_b", "n_groups", "n_links")}
        out["groups_sha256"] = [""] * len(texts)
        if not kept:
            return out | {"pairs": [], "holders": [], "owner": b"", "times": b""}
        out["n_a"][kept], out["n_b"][kept] = list(map(len, a_ids)), [len(b_ids[i]) for i in kept]
        a, b = np.concatenate(a_ids).astype(np.int64), np.fromiter(chain.from_iterable(b_ids[i] for i in kept), np.int64, out["n_b"].sum())
        a_ends, b_ends = np.cumsum(self.bytes_a[a]), np.cumsum(self.bytes_b[b])
        last_a, last_b = last_of_group(a_ends, b_ends)
        b_stops = np.cumsum(out["n_b"][kept])
        ending = last_b == np.arange(len(b))
        out["n_groups"][kept] = np.diff(np.cumsum(ending)[b_stops - 1], prepend=0)
        for i, digest in zip(kept, self._digests(a, b, last_a, last_b, ending, b_stops)):
            out["groups_sha256"][i] = digest

        left, right = links(a_ends, b_ends)
        owner = np.searchsorted(b_stops, right, "right")
        out["n_links"][kept] = np.bincount(owner, minlength=len(kept))
        held, times = np.unique((a[left] * len(self.pieces) + b[right]) * len(kept) + owner, return_counts=True)
        pairs, holders = np.unique(held // len(kept), return_counts=True)
        return out | {"pairs": pairs, "holders": holders, "owner": np.array(kept, "<u2")[held % len(kept)].tobytes(), "times": times.astype("<u4").tobytes()}

    def _digests(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, ending: np.ndarray, b_stops: np.ndarray) -> list[str]:
        """SHA-256 of each text's groups, written ``a1,a2|b1;a3|b2,b3``."""
        # In the written order, a token of A stands behind the tokens of B in earlier groups; one of B behind those of A up to its own.
        first_b = np.append(0, np.flatnonzero(ending)[:-1] + 1)
        group_a, group_b = (np.cumsum(ending)[last] - 1 for last in (last_a, last_b))
        up_to = np.cumsum(np.bincount(group_a))
        codes, is_b = np.empty(len(a) + len(b), np.int64), np.zeros(len(a) + len(b), bool)
        place_b = np.arange(len(b)) + up_to[group_b]
        is_b[place_b] = True
        final_a = np.append(group_a[1:] != group_a[:-1], True)
        codes[np.arange(len(a)) + first_b[group_a]] = a + final_a * len(self.bytes_a)
        codes[place_b] = b + ending * len(self.pieces)
        width = max(self.spelled_a.shape[1], self.spelled_b.shape[1])
        written = np.zeros((len(codes), width), np.uint8)
        written[~is_b, :self.spelled_a.shape[1]] = self.spelled_a[codes[~is_b]]
        written[is_b, :self.spelled_b.shape[1]] = self.spelled_b[codes[is_b]]
        lengths = np.count_nonzero(written, axis=1)
        stops = np.cumsum(lengths)[place_b[b_stops - 1]]
        flat = written.ravel()
        flat = flat[flat != 0]
        return [hashlib.sha256(flat[start:stop - 1]).hexdigest() for start, stop in zip([0, *stops], stops)]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
    """(rows, texts): at most CHUNK_DOCUMENTS rows of a batch, closed at CHUNK_LENGTH characters."""
    for batch in batches:
        rows, texts, length = [], [], 0
        for row, text in zip(batch.select(["row", "doc_id"]).to_pylist(), batch.column("text")):
            rows.append(row)
            texts.append(text.as_py())
            length += len(texts[-1] or "")
            if length >= CHUNK_LENGTH or len(rows) == CHUNK_DOCUMENTS:
                yield rows, texts
                rows, texts, length = [], [], 0
        if rows:
            yield rows, texts


def _scores(chunk: dict, totals: pa.Table) -> pa.Table:
    """The rows of a chunk's documents, given (pair, total, best) for its pairs."""
    totals = totals.sort_by("pair")
    holders = np.array(chunk["holders"], np.int64)
    owner, times = np.frombuffer(chunk["owner"], "<u2"), np.frombuffer(chunk["times"], "<u4").astype(np.int64)
    n_best, count_sum = np.zeros((2, len(chunk["doc_id"])), np.int64)
    np.add.at(n_best, owner, times * np.repeat(totals.column("best").to_numpy(), holders))
    np.add.at(count_sum, owner, times * np.repeat(totals.column("total").to_numpy(), holders))
    numbers = [pa.array(chunk[name], pa.int64()) for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")]
    return pa.table([*numbers, pa.array(n_best), pa.array(count_sum), pa.array(chunk["groups_sha256"], pa.string())],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def align_tokens(docs: DataFrame, vocabulary: Vocabulary, pieces: bytes) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document.

    ``vocabulary`` (A, byte-level) reads a space and the text; ``pieces`` is a
    sentencepiece model (B) that adds the space itself. Strings of special
    tokens are plain text. Columns: doc_id; n_a and n_b, its tokens; n_groups;
    n_links, the pairs of tokens that share a byte; n_best, those links whose
    pair of ids is in the most documents among all pairs of its A id, ties
    included; count_sum, the number of documents with the link's pair, summed
    over the links; groups_sha256 of all groups, written ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts have no tokens, nor has a text that B does not give
    back byte by byte: their numbers are 0 and their digest is empty. Each row
    counts as a document, also where ids repeat or are missing. Columns other
    than ``doc_id`` and ``text`` are not read.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(vocabulary, pieces)
        for rows, texts in _chunks(batches):
            aligned = aligner.chunk(texts)
            yield pa.RecordBatch.from_arrays([pa.array([rows[0]["row"]], pa.int64()), pa.array([[r["doc_id"] for r in rows]], pa.list_(pa.int64())),
                                              *(pa.array([aligned[name]], kind) for name, kind in columns)], ["chunk", "doc_id", *dict(columns)])

    def score(_: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        return _scores(left.to_pylist()[0], right)

    longs = pa.list_(pa.int64())
    columns = [("n_a", longs), ("n_b", longs), ("n_groups", longs), ("n_links", longs), ("groups_sha256", pa.list_(pa.string())),
               ("pairs", longs), ("holders", pa.list_(pa.int32())), ("owner", pa.binary()), ("times", pa.binary())]
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    chunks = stored(rows.mapInArrow(cut, CHUNKS), "aligned")
    size = _piece_count(pieces)
    own = chunks.select("chunk", F.explode(F.arrays_zip("pairs", "holders")).alias("p")).select("chunk", F.col("p.pairs").alias("pair"), F.col("p.holders").alias("n"))
    totals = stored(own.groupBy("pair").agg(F.sum("n").alias("total")), "pair-totals")
    a_id = F.floor(F.col("pair") / size)
    highest = totals.groupBy(a_id.alias("a")).agg(F.max("total").alias("highest"))
    known = totals.join(highest, a_id == F.col("a")).select("pair", "total", (F.col("total") == F.col("highest")).cast("long").alias("best"))
    asked = own.select(F.col("chunk").alias("asking"), "pair").join(known, "pair")
    return chunks.drop("pairs").groupBy("chunk").cogroup(asked.groupBy("asking")).applyInArrow(score, ALIGNED)


def _piece_count(pieces: bytes) -> int:
    import sentencepiece
    return sentencepiece.SentencePieceProcessor(model_proto=pieces).get_piece_size()
