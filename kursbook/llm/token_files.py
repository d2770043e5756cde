"""Token ids on disk, coded by a canonical length-limited Huffman code.

A token file is a folder of three Parquet tables, so it can lie in any store
that Spark reaches and a stopped task leaves nothing half written:

``code``    (id, length): the length of each id's code word.  Code words are
            canonical, so their lengths are all that is needed to decode.
``blocks``  runs of whole documents: their ids and lengths, the coded tokens as
            one bit stream (most significant bit first), and the bit offset of
            every 512th token.  Blocks are independent of each other.
``parts``   (part, start): the tokens before the first block of each part; it
            is written last, so a folder that has it is complete.

The code is made from the counts of all ids in the corpus.  A block is decoded
from all its checkpoints at once, one table look-up per token.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kursbook.llm import blocks
from kursbook.llm.tokens import WordIds, word_tokenizer
from kursbook.session import new_state_dir

#: Tokens between two checkpoints, and tokens after which a block ends with the document at hand.
STEP, BLOCK = 512, 1 << 20
BLOCKS = "part int, first long, n_tokens long, doc_ids array<long>, lengths array<long>, checkpoints array<long>, bits binary"


def code_lengths(counts: np.ndarray, longest: int) -> np.ndarray:
    """Lengths of the best prefix code for these positive counts with no code word over ``longest`` bits.

    Package-merge: every level pairs up the cheapest items of the one below and merges them with the symbols.
    """
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    by = np.argsort(counts, kind="stable")
    symbols = counts[by]
    level, symbol_at = symbols, [np.ones(n, bool)]
    for _ in range(max(longest, (n - 1).bit_length()) - 1):
        pairs = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([symbols, pairs])
        order = np.argsort(both, kind="stable")
        level = both[order]
        symbol_at.append(order < n)
    lengths, taken = np.zeros(n, np.int64), 2 * n - 2
    for is_symbol in reversed(symbol_at):
        used = int(is_symbol[:taken].sum())
        lengths[by[:used]] += 1
        taken = 2 * (taken - used)
    return lengths


class HuffmanCode:
    """A canonical code over token ids: shorter code words come first, and equal lengths follow the order of the ids."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        by = np.lexsort((ids, lengths))
        ids, lengths = ids[by], lengths[by]
        self.longest = int(lengths.max(initial=1))
        share = np.int64(1) << (self.longest - lengths)
        self.lengths = np.zeros(int(ids.max(initial=0)) + 1, np.int64)
        self.words = np.zeros(len(self.lengths), np.uint64)
        self.lengths[ids] = lengths
        self.words[ids] = (np.cumsum(share) - share) >> (self.longest - lengths)
        #: For every string of ``longest`` bits the id that it begins with, and in the last five bits the length of its code word.
        self.table = np.zeros(1 << self.longest, np.int64)
        self.table[: share.sum()] = np.repeat(ids.astype(np.int64) << 5 | lengths, share)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bit stream of the ids and the bit offset of every checkpoint."""
        length = self.lengths[ids]
        at = np.cumsum(length) - length
        # Each code word lies within 64 bits from the start of the 32-bit unit in which it begins.
        unit = at >> 5
        placed = self.words[ids] << (64 - length - (at & 31)).astype(np.uint64)
        sums = np.add.reduceat(placed, np.flatnonzero(np.diff(unit, prepend=-1)))
        out = np.zeros(len(sums) + 1, np.uint64)
        out[:-1] = sums >> np.uint64(32)
        out[1:] |= sums & np.uint64(0xFFFFFFFF)
        return out.astype(">u4").tobytes(), at[::STEP]

    def decode(self, bits: bytes, checkpoints: np.ndarray, n_tokens: int) -> np.ndarray:
        """``n_tokens`` ids from the first checkpoint on; all checkpoints advance together."""
        units = np.frombuffer(bits, ">u4").astype(np.uint64)
        units = np.concatenate([units, np.zeros(STEP * self.longest // 32 + 2, np.uint64)])
        pairs = units[:-1] << np.uint64(32) | units[1:]
        steps = min(STEP, n_tokens)
        ids, at = np.empty((steps, len(checkpoints)), "<u4"), checkpoints.astype(np.int64)
        mask, right = np.uint64((1 << self.longest) - 1), 64 - self.longest
        for k in range(steps):
            found = self.table[(pairs[at >> 5] >> (right - (at & 31)).astype(np.uint64)) & mask]
            ids[k] = found >> 5
            at += found & 31
        return ids.T.ravel()[:n_tokens]


def token_ids(docs: DataFrame, end_id: int, tokenizer: str | None, doc_id: str, text: str) -> DataFrame:
    """(doc_id, ids) of every row, the ids as little-endian numbers of two bytes, or of four for a vocabulary that needs them."""
    content = word_tokenizer(tokenizer)
    shared = docs.sparkSession.sparkContext.broadcast(content)
    kind = "<u2" if max(Tokenizer.from_str(content).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds.of(shared.value)
        for batch in batches:
            for row, data, offsets in blocks.chunks(pa.chunked_array([batch.column(1)])):
                whole = data.tobytes()
                coded = [words.encode(whole[a:b]) + end for a, b in zip(offsets[:-1], offsets[1:])]
                ids = [np.frombuffer(c, "<u4").astype(kind).tobytes() for c in coded]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(ids)), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids binary").withColumn("bytes_per_id", F.lit(int(kind[-1])))


def id_counts(coded: DataFrame) -> pa.Table:
    """(id, n): how often each id occurs; as many rows as the vocabulary has ids at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids, width in zip(batch.column(0), batch.column(1).to_pylist()):
                own = np.bincount(np.frombuffer(ids.as_buffer(), f"<u{width}"), minlength=len(total))
                own[: len(total)] += total
                total = own
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    return coded.select("ids", "bytes_per_id").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()


def write_token_file(
    docs: DataFrame, path: str, end_id: int = 1, tokenizer: str | None = None, longest_code: int = 18, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Writes the token ids of all documents to the new folder ``path``, in ascending order of ``doc_id``.

    A document is the ids of its text followed by ``end_id``; a null or empty
    text is the end id alone.  Rows without an id come first, and rows with
    the same id follow each other.  Code words have at most ``longest_code``
    bits (24 at most), or as many as the number of different ids needs.  An
    empty table gives a file without blocks.  Other columns are not read.
    """
    if not 1 <= longest_code <= 24:
        raise ValueError("longest_code must be from 1 to 24")
    spark = docs.sparkSession
    coded = blocks.landed(token_ids(docs, end_id, tokenizer, doc_id, text), "token-ids")
    counts = id_counts(coded)
    ids, lengths = counts["id"].to_numpy(), code_lengths(counts["n"].to_numpy(), longest_code)
    spark.createDataFrame(pa.table({"id": ids, "length": lengths})).coalesce(1).write.parquet(f"{path}/code")
    shared = spark.sparkContext.broadcast((ids, lengths))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, part, first = HuffmanCode(*shared.value), TaskContext.get().partitionId(), 0
        docs, held = [], []

        def block() -> pa.RecordBatch:
            sizes = [len(ids) for ids in held]
            bits, checkpoints = code.encode(np.concatenate(held))
            row = [part, first, sum(sizes), docs, sizes, checkpoints, bits]
            types = [pa.int32(), pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * 3, pa.binary()]
            names = ["part", "first", "n_tokens", "doc_ids", "lengths", "checkpoints", "bits"]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)], names)

        size = 0
        for batch in batches:
            for doc, ids, width in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                docs.append(doc)
                held.append(np.frombuffer(ids.as_buffer(), f"<u{width}"))
                size += len(held[-1])
                if size >= BLOCK:
                    yield block()
                    first, size, docs, held = first + size, 0, [], []
        if held:
            yield block()

    order = [F.col("doc_id"), F.xxhash64("ids")]
    ranged = coded.repartitionByRange(blocks.shard_count(docs), *order).sortWithinPartitions(*order)
    ranged.mapInArrow(pack, BLOCKS).write.parquet(f"{path}/blocks")
    parts = spark.read.parquet(f"{path}/blocks").groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").toArrow()
    n = parts["n"].to_numpy()
    spark.createDataFrame(pa.table({"part": parts["part"], "start": np.cumsum(n) - n})).coalesce(1).write.parquet(f"{path}/parts")


def _blocks_with_start(spark: SparkSession, path: str) -> tuple[DataFrame, object]:
    """The blocks with ``start``, the tokens before each, and the code as a broadcast."""
    code = spark.read.parquet(f"{path}/code").toArrow()
    shared = spark.sparkContext.broadcast((code["id"].to_numpy(), code["length"].to_numpy()))
    found = spark.read.parquet(f"{path}/blocks").join(spark.read.parquet(f"{path}/parts"), "part")
    return found.withColumn("start", F.col("start") + F.col("first")), shared


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document in a token file: the tokens before it and its ids as little-endian unsigned 32-bit numbers."""
    found, shared = _blocks_with_start(spark, path)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(*shared.value)
        for batch in batches:
            for start, docs, lengths, checkpoints, bits in zip(batch.column(0).to_pylist(), *batch.columns[1:]):
                ends = np.cumsum(lengths.values.to_numpy())
                ids = code.decode(bits.as_buffer(), checkpoints.values.to_numpy(), int(ends[-1]))
                offsets = pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int64))
                binary = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, offsets, pa.py_buffer(ids)]).cast(pa.binary())
                starts = start + np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_arrays([docs.values, pa.array(starts), binary], ["doc_id", "start", "ids"])

    return found.select("start", "doc_ids", "lengths", "checkpoints", "bits").mapInArrow(unpack, "doc_id long, start long, ids binary")


def read_tokens(spark: SparkSession, path: str, start: int, n_tokens: int) -> DataFrame:
    """(start, ids): the tokens from ``start`` on, in one piece per block; only the checkpoints in reach are decoded."""
    found, shared = _blocks_with_start(spark, path)
    end = start + n_tokens
    found = found.filter((F.col("start") < end) & (F.col("start") + F.col("n_tokens") > start))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(*shared.value)
        for batch in batches:
            for first, size, checkpoints, bits in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), *batch.columns[2:]):
                low, high = max(start - first, 0), min(end - first, size)
                a = low // STEP
                ids = code.decode(bits.as_buffer(), checkpoints.values.to_numpy()[a : -(-high // STEP)], high - a * STEP)
                yield pa.RecordBatch.from_arrays([pa.array([first + low]), pa.array([ids[low - a * STEP :].tobytes()], pa.binary())], ["start", "ids"])

    return found.select("start", "n_tokens", "checkpoints", "bits").mapInArrow(unpack, "start long, ids binary")


def token_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies in a token file written from all documents, with a checksum of the ids read back."""
    path = new_state_dir(spark, "token-file")
    write_token_file(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    found = read_documents(spark, path)
    return found.select("doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
