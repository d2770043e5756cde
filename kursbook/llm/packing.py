"""Packing of documents into token sequences along a space-filling curve.

Each document becomes a hashed bag-of-tokens vector, projected to four
dimensions.  Sorting by the position on a Hilbert curve through that space
puts similar documents next to each other, and neighbours share sequences.
Range partitions are packed independently: documents are laid end to end and
cut every ``sequence_tokens``; what is left at the end of a partition is cut
into lengths that are powers of two, so no sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kursbook.llm import blocks
from kursbook.llm.tokens import WordIds, word_tokenizer

DIMENSIONS, BITS = 4, 8
HASHED = 1 << 12
PROJECTION = np.random.Generator(np.random.PCG64(4)).standard_normal((HASHED, DIMENSIONS)).astype(np.float32)
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position of each point (unsigned coordinates of ``bits`` bits) along the Hilbert curve, by exchange and inversion."""
    x = points.astype(np.int64).T.copy()
    top = 1 << (bits - 1)
    q = top
    while q > 1:
        for i in range(len(x)):
            inverted = (x[i] & q) > 0
            swap = np.where(inverted, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(inverted, q - 1, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = top
    while q > 1:
        flip ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            key = (key << 1) | ((row >> bit) & 1)
    return key


def curve_keys(ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Curve position of each document, from the direction of its projected token vector; every document has a token."""
    starts = np.cumsum(lengths) - lengths
    vectors = np.stack([np.add.reduceat(PROJECTION[ids % HASHED, d], starts) for d in range(DIMENSIONS)], axis=1)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return hilbert_keys(np.clip((vectors + 1) * (1 << (BITS - 1)), 0, (1 << BITS) - 1))


class Packer:
    """Lays documents end to end in sequences; yields (doc, start, length, ids, doc_tokens, sequence, offset)."""

    def __init__(self, first_sequence: int, size: int):
        self.sequence, self.size, self.used = first_sequence, size, 0
        self.open: list[tuple] = []

    def _close(self) -> list[tuple]:
        done = [(*piece[:5], self.sequence, piece[5]) for piece in self.open]
        self.sequence, self.used, self.open = self.sequence + 1, 0, []
        return done

    def add(self, doc: int | None, ids: np.ndarray, start: int = 0, doc_tokens: int | None = None) -> Iterator[tuple]:
        doc_tokens = len(ids) if doc_tokens is None else doc_tokens
        at = 0
        while at < len(ids):
            part = ids[at : at + self.size - self.used]
            self.open.append((doc, start + at, len(part), part, doc_tokens, self.used))
            self.used += len(part)
            at += len(part)
            if self.used == self.size:
                yield from self._close()

    def finish(self) -> Iterator[tuple]:
        """Cuts the last, partial sequence into powers of two."""
        rest, left = self.open, self.used
        self.open, self.used, full = [], 0, self.size
        for doc, start, _, ids, doc_tokens, _ in rest:
            while len(ids):
                if not self.used:
                    self.size = 1 << (left.bit_length() - 1)
                take = min(len(ids), self.size - self.used)
                left -= take
                yield from self.add(doc, ids[:take], start, doc_tokens)
                ids, start = ids[take:], start + take
        self.size = full


def pack_documents(
    docs: DataFrame, sequence_tokens: int = 4096, end_id: int = 2, tokenizer: str | None = None, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Pieces of documents with their place in a token sequence.

    A document is its token ids followed by ``end_id``; a null or empty text is
    the end id alone.  Each piece has ``doc_id``, its ``start`` and ``length`` in
    the document, the ``ids`` as little-endian unsigned 32-bit numbers,
    ``doc_tokens``, ``sequence_id`` and ``offset``.  Sequences have
    ``sequence_tokens`` ids or a smaller power of two.  Rows with the same id
    are packed as documents of their own.  ``tokenizer`` is the path of a
    tokenizer file that drops white space; by default the word vocabulary in
    the folder that TOKENIZER_DIR names.  Other columns are not read.
    """
    content = word_tokenizer(tokenizer)
    shared = docs.sparkSession.sparkContext.broadcast(content)
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds.of(shared.value)
        for batch in batches:
            for row, data, offsets in blocks.chunks(pa.chunked_array([batch.column(1)])):
                whole = data.tobytes()
                coded = [words.encode(whole[a:b]) + end for a, b in zip(offsets[:-1], offsets[1:])]
                ids = np.frombuffer(b"".join(coded), "<u4")
                lengths = np.array([len(c) // 4 for c in coded])
                ends = np.cumsum(lengths)
                width = 2 if ids.max() < 1 << 16 else 4
                narrow = ids.astype(f"<u{width}")
                packed = [narrow[b - n : b].tobytes() for b, n in zip(ends, lengths)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(coded)), pa.array(curve_keys(ids, lengths)), pa.array(packed, pa.binary()), pa.array([width] * len(coded), pa.int32())],
                    ["doc_id", "key", "ids", "width"],
                )
        # A worker that waits for its next task would keep what its batches took.
        pa.default_memory_pool().release_unused()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(TaskContext.get().partitionId() << 32, sequence_tokens)

        def table(pieces: list[tuple]) -> pa.RecordBatch:
            cols = list(zip(*pieces)) or [[]] * 7
            cols[3] = [ids.astype("<u4").tobytes() for ids in cols[3]]
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(cols, types)], ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                part = batch.slice(k, 1000)
                rows = zip(part.column(0).to_pylist(), part.column(1), part.column(2).to_pylist())
                yield table([piece for doc, ids, width in rows for piece in packer.add(doc, np.frombuffer(ids.as_buffer(), f"<u{width}"))])
        yield table(list(packer.finish()))

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    coded = blocks.landed(rows.mapInArrow(encode, "doc_id long, key long, ids binary, width int"), "token-ids")
    order = ["key", "doc_id"]
    return coded.repartitionByRange(blocks.shard_count(docs), *order).sortWithinPartitions(*order).select("doc_id", "ids", "width").mapInArrow(pack, PIECES)


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its token ids."""
    pieces = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
