"""Token ids in compressed files, by range asymmetric numeral systems (rANS).

A dataset of sections is written in ascending document order. A section holds
whole documents of a few million tokens: a frequency table counted over all of
them, a directory of its documents, and the blocks that share the table. Each
block is coded by many interleaved coders that take turns, so numpy advances
all of them at once. A block can be decoded by itself, from any of its
checkpoints, and carries a checksum of its bytes.

The ids leave the coder in reverse, so a checkpoint is the coders' state after
everything behind it was coded, and its place among the words of the block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackerlake.llm.packing import Vocabulary, encoder
from trackerlake.operators.sizing import bounded_broadcast

#: Frequencies of a table add up to 2 ** BITS.
BITS = 20
#: Most coders of a block, and how many ids each codes at least.
CODERS, LEAST_TURNS = 2048, 64
#: Turns from one checkpoint to the next.
CHECKPOINT = 128
#: Ids of a full block, and from how many on a section is closed.
BLOCK, SECTION = 2 ** 20, 2 ** 22

_LOW, _WORD = np.uint64(2 ** 31), np.uint64(32)

CODED = "array<struct<tokens: int, crc32: long, words: binary, checkpoints: array<struct<word: long, states: binary>>>>"
SECTIONS = ("file int, start long, n_tokens long, doc_ids array<long>, lengths array<long>, "
            f"symbols binary, frequencies binary, blocks {CODED}")


def frequency_table(ids: np.ndarray, bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids, ascending, and their frequencies, each at least 1 and 2 ** bits in all."""
    symbols, counts = np.unique(ids, return_counts=True)
    if len(symbols) > 2 ** bits:
        raise ValueError(f"{len(symbols)} different ids need a finer table than 2 ** {bits}")
    # One for each id, and the rest dealt along the running total, so that nothing is left over.
    dealt = np.cumsum(counts) * (2 ** bits - len(symbols)) // max(1, len(ids))
    return symbols, 1 + np.diff(dealt, prepend=0)


def encode_block(ranks: np.ndarray, frequencies: np.ndarray, bits: int = BITS) -> tuple[bytes, list[tuple[int, bytes]]]:
    """Words and checkpoints (word, states) of ids given as places in the table."""
    below = np.cumsum(frequencies) - frequencies
    share, start = frequencies.astype(np.uint64)[ranks], below.astype(np.uint64)[ranks]
    coders = min(CODERS, max(1, len(ranks) // LEAST_TURNS))
    states, out, written, marks = np.full(coders, _LOW), [], 0, []
    for turn in range((len(ranks) - 1) // coders, -1, -1):
        own = slice(turn * coders, (turn + 1) * coders)
        f, c = share[own], start[own]
        x = states[:len(f)]
        full = x >> np.uint64(63 - bits) >= f
        words = x[full].astype("<u4")
        if len(words):
            out.append(words)
            written += len(words)
            x[full] >>= _WORD
        times, rest = np.divmod(x, f)
        x[:] = (times << np.uint64(bits)) + rest + c
        if turn % CHECKPOINT == 0:
            marks.append((written, states.astype("<u8").tobytes()))
    words = np.concatenate(out[::-1]).tobytes() if out else b""
    return words, [(written - behind, own) for behind, own in reversed(marks)]


def decode_block(words: bytes, checkpoints: list[tuple[int, bytes]], n: int, frequencies: np.ndarray, bits: int = BITS,
                 first: int = 0, last: int | None = None) -> np.ndarray:
    """Places in the table of the ids from ``first`` up to ``last``, read from the checkpoint before them."""
    last = n if last is None else last
    if first >= last:
        return np.empty(0, np.int64)
    coders = len(checkpoints[0][1]) // 8
    mark = first // coders // CHECKPOINT
    at, states = checkpoints[mark]
    stream, x = np.frombuffer(words, "<u4").astype(np.uint64), np.frombuffer(states, "<u8").astype(np.uint64)
    share, below = frequencies.astype(np.uint64), (np.cumsum(frequencies) - frequencies).astype(np.uint64)
    of_slot = np.repeat(np.arange(len(frequencies)), frequencies)
    begin = mark * CHECKPOINT * coders
    out = np.empty(last - begin, np.int64)
    for i in range(begin, last, coders):
        live = x[:min(coders, n - i)]
        slots = live & np.uint64(2 ** bits - 1)
        symbols = of_slot[slots]
        out[i - begin:i - begin + coders] = symbols[:last - i]
        live[:] = share[symbols] * (live >> np.uint64(bits)) + slots - below[symbols]
        empty = np.flatnonzero(live < _LOW)
        live[empty] = live[empty] << _WORD | stream[at:at + len(empty)]
        at += len(empty)
    return out[first - begin:]


def checksum(words: bytes, checkpoints: list[tuple[int, bytes]]) -> int:
    crc = zlib.crc32(words)
    for word, states in checkpoints:
        crc = zlib.crc32(states, zlib.crc32(str(word).encode(), crc))
    return crc


def coded_section(doc_ids: list[int | None], texts: list[np.ndarray]) -> dict:
    """One section holding the ids of whole documents."""
    ids = np.concatenate(texts)
    symbols, frequencies = frequency_table(ids)
    blocks = []
    for at in range(0, len(ids), BLOCK):
        own = ids[at:at + BLOCK]
        words, marks = encode_block(np.searchsorted(symbols, own), frequencies)
        blocks.append({"tokens": len(own), "crc32": checksum(words, marks), "words": words,
                       "checkpoints": [{"word": word, "states": states} for word, states in marks]})
    return {"n_tokens": len(ids), "doc_ids": doc_ids, "lengths": [len(t) for t in texts],
            "symbols": symbols.astype("<u4").tobytes(), "frequencies": frequencies.astype("<u4").tobytes(), "blocks": blocks}


def decoded_section(section: dict) -> np.ndarray:
    """All ids of a section; a block that does not match its checksum raises ValueError."""
    symbols, frequencies = (np.frombuffer(section[name], "<u4") for name in ("symbols", "frequencies"))
    out = [np.empty(0, "<u4")]
    for block in section["blocks"]:
        marks = [(mark["word"], mark["states"]) for mark in block["checkpoints"]]
        if checksum(block["words"], marks) != block["crc32"]:
            raise ValueError("a block of token ids is damaged")
        out.append(symbols[decode_block(block["words"], marks, block["tokens"], frequencies.astype(np.int64))])
    return np.concatenate(out)


def _arrow_schema(spark: SparkSession, ddl: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(spark.createDataFrame([], ddl).schema)


def write_tokens(docs: DataFrame, vocabulary: Vocabulary, end_id: int, folder: str) -> None:
    """Writes the ids of every whole text, each ended by ``end_id``, to ``folder`` in ascending ``doc_id`` order.

    Null and empty texts hold the end id alone. Documents without an id come
    first. Rows that repeat an id are all written, side by side. A document is
    never cut: a very long one makes a long section of several blocks. Texts
    are dealt by range of id, text and row, so no id gathers rows in one task.
    Columns other than ``doc_id`` and ``text`` are not read.
    """
    schema = _arrow_schema(docs.sparkSession, SECTIONS)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, file = encoder(vocabulary), TaskContext.get().partitionId()
        doc_ids, texts, waiting, start = [], [], 0, 0

        def close() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"file": file, "start": start, **coded_section(doc_ids, texts)}], schema)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                doc_ids.append(doc_id)
                texts.append(np.append(encode(text.as_py() or ""), end_id).astype("<u4"))
                waiting += len(texts[-1])
                if waiting >= SECTION:
                    yield close()
                    doc_ids, texts, waiting, start = [], [], 0, start + waiting
        if texts:
            yield close()

    keys = ["doc_id", F.xxhash64("text"), "row"]
    rows = docs.select(F.col("doc_id").cast("long"), "text").withColumn("row", F.monotonically_increasing_id())
    (rows.repartitionByRange(*keys).sortWithinPartitions(*keys).select("doc_id", "text")
         .mapInArrow(code, SECTIONS).write.option("compression", "none").parquet(folder))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of each document that :func:`write_tokens` wrote.

    ``start`` counts the ids of all documents before it; ``ids`` holds unsigned
    little-endian 32-bit integers.
    """
    sections = spark.read.schema(SECTIONS).parquet(folder)
    files = sections.groupBy("file").agg(F.sum("n_tokens").alias("n_tokens"))  # a row for millions of ids
    before = F.sum("n_tokens").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    begins = bounded_broadcast(files.select("file", F.coalesce(before, F.lit(0)).alias("begin")))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                section = batch.slice(at, 1).to_pylist()[0]
                ids, lengths = decoded_section(section), np.array(section["lengths"], np.int64)
                ends = np.cumsum(lengths)
                for some in range(0, len(lengths), 10_000):
                    part = slice(some, some + 10_000)
                    texts = [ids[end - n:end].tobytes() for end, n in zip(ends[part], lengths[part])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(section["doc_ids"][part], pa.int64()), pa.array(ends[part] - lengths[part] + section["start"] + section["begin"]),
                         pa.array(lengths[part]), pa.array(texts, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return sections.join(begins, "file").mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
