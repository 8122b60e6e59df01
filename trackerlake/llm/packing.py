"""Packing tokenized documents into training sequences by vector best fit."""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackerlake.llm.storage import stored

#: How a text is split before byte-pair merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for texts without two white-space characters in a row; it needs no look-ahead and runs faster.
SPLIT_SINGLE_SPACED = SPLIT.replace(r"|\s+(?!\S)", "")
_TWO_SPACES = re.compile(r"\s\s")
#: White space for which the look-ahead above would need more steps than it is allowed, and the character after it.
_LONG_GAP = re.compile(r"([\t-\r \x85\xa0  -     　]{99999,})(?=(.?))", re.DOTALL)

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACES = f"{PIECES}, bin int, offset long"


@dataclass(frozen=True)
class Capacity:
    """What one sequence may hold; attention cost is the sum of squared lengths."""

    tokens: int = 1024
    documents: int = 1024
    attention: int = 1024 ** 2


@dataclass(frozen=True)
class Vocabulary:
    """``ranks`` are the lines of a rank file: token in base64, then its id. ``added`` tokens are never split."""

    ranks: bytes
    added: dict[str, int]


def encoder(vocabulary: Vocabulary) -> Callable[[str], np.ndarray]:
    """Function from text to token ids; an added token gets its own id wherever it stands."""
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.ranks.splitlines())}
    general, single, gap = (tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=merges, special_tokens=vocabulary.added)
                            for name, pattern in (("general", SPLIT), ("single", SPLIT_SINGLE_SPACED), ("gap", r"\s+")))

    def encode(text: str) -> np.ndarray:
        if not _TWO_SPACES.search(text):
            return single.encode_to_numpy(text, allowed_special="all")
        ids, at = [], 0
        for found in _LONG_GAP.finditer(text) if len(text) > 99999 else ():
            # The last white space before a word goes with that word; before an added token it does not.
            end = found.end() - (bool(found[2]) and not text.startswith(tuple(vocabulary.added), found.end()))
            ids += [general.encode_to_numpy(text[at:found.start()], allowed_special="all"), gap.encode_to_numpy(text[found.start():end])]
            at = end
        return np.concatenate([*ids, general.encode_to_numpy(text[at:], allowed_special="all")])

    return encode


def cuts(length: int, most: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all are full but the first, which takes what is left over."""
    first = length % most or most
    return [(0, min(first, length))] + [(at, most) for at in range(first, length, most)]


def token_pieces(docs: DataFrame, vocabulary: Vocabulary, end_id: int, most: int) -> DataFrame:
    """Pieces of at most ``most`` tokens of each whole document, whose ids end with ``end_id``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(encode(text.as_py() or ""), end_id).astype("<u4")
                rows += [(doc_id, k, start, n, zlib.crc32(ids[start:start + n].tobytes()))
                         for k, (start, n) in enumerate(cuts(len(ids), most))]
            names = ("doc_id", "piece", "start", "length", "ids_crc32")
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], list(names)) if rows else \
                pa.RecordBatch.from_arrays([pa.array([], t) for t in types], list(names))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def best_fit(lengths: np.ndarray, capacity: Capacity, choose: str = "residual") -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece, given with the longest first.

    A piece goes to an open bin whose left-over tokens, documents and attention
    cost all suffice: the one with the smallest norm of what would remain
    ("residual"), or with the largest dot-product of left-over and demand
    ("dot"). If there is none, it opens a bin.
    """
    total = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    left = np.zeros((3, len(lengths)))
    number = np.zeros(len(lengths), int)
    bins, offsets = np.zeros(len(lengths), int), np.zeros(len(lengths), int)
    smallest = lengths.min(initial=0)
    opened = live = 0
    for i, n in enumerate(lengths):
        need = np.array([n, 1, n * n], float)
        if i % 256 == 0 and live:  # bins that can take nothing more are no longer looked at
            open_still = (left[0, :live] >= smallest) & (left[1, :live] >= 1)
            kept = int(open_still.sum())
            left[:, :kept], number[:kept] = left[:, :live][:, open_still], number[:live][open_still]
            live = kept
        fits = np.flatnonzero((left[0, :live] >= n) & (left[1, :live] >= 1) & (left[2, :live] >= n * n))
        if len(fits):
            if choose == "dot":
                at = fits[np.argmax((need / total ** 2) @ left[:, fits])]
            else:
                at = fits[np.argmin((((left[:, fits] - need[:, None]) / total[:, None]) ** 2).sum(0))]
        else:
            at, live = live, live + 1
            left[:, at], number[at] = total, opened
            opened += 1
        bins[i], offsets[i] = number[at], capacity.tokens - left[0, at]
        left[:, at] -= need
    return bins, offsets


def pack(docs: DataFrame, vocabulary: Vocabulary, end_id: int, capacity: Capacity = Capacity(), choose: str = "residual",
         group: int = 4096) -> DataFrame:
    """Packs all documents into sequences; one row per piece.

    Columns: doc_id, piece, start (ids of its document before it), length,
    ids_crc32, sequence_id and offset (its place in the sequence, without gaps).
    Null and empty texts hold the end id alone. Documents longer than a sequence
    are cut. Pieces are dealt by their row number into groups of about ``group``, each
    packed by itself, so no task holds more whatever the input; this costs at
    most a few part-filled sequences for each group. Repeated ids are packed
    once for each row.
    """
    if capacity.attention < capacity.tokens ** 2 or capacity.documents < 1:
        raise ValueError("a full sequence of one document must fit every capacity")
    pieces = stored(token_pieces(docs, vocabulary, end_id, capacity.tokens).withColumn("row", F.monotonically_increasing_id()), "pieces")
    groups = max(1, -(-pieces.count() // group))

    def place(table: pa.Table) -> pa.Table:
        own = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending"), ("row", "ascending")])
        own = own.drop_columns(["part", "row"])
        bins, offsets = best_fit(own.column("length").to_numpy(), capacity, choose)
        own = own.append_column("bin", pa.array(bins, pa.int32())).append_column("offset", pa.array(offsets, pa.int64()))
        return own.append_column("part", pa.array([table.column("part")[0].as_py()] * len(own), pa.int32()))

    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(groups)).cast("int"))
    return (dealt.groupBy("part").applyInArrow(place, f"{PLACES}, part int")
                 .select("doc_id", "piece", "start", "length", "ids_crc32",
                         (F.col("part").cast("long") * (1 << 32) + F.col("bin")).alias("sequence_id"), "offset"))
