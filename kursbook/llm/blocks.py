"""Documents kept in blocks, and the exchange of hashed keys between blocks.

Finding text that repeats anywhere in a corpus needs every block of
documents to learn which of its keys other blocks hold too.  Shuffling one
row per key would cost several times the corpus; here a block sends its
keys sorted, without repeats and delta coded (two to six bytes each), to
shards by key range.  A shard merges what the blocks sent and answers each
block.  Hot keys cost one entry per block, however often they occur.

Documents are written once, bucketed by block, so the answers meet them
without moving any text again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kursbook.session import new_state_dir, scratch

SENT = "block long, channel int, shard long, n long, width int, keys binary, extra binary"
ANSWERED = "block long, channel int, shard long, n long, width int, keys binary"
#: Blocks per input partition, so that a block stays a fraction of what one task reads.
SPLIT = 4
#: Hashed marks of ids, 64 to a row; with as many ids as marks, most rows without an id in the set are moved too.
MARKS = 1 << 24


def landed(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared state folder and read back: a lineage cut that outlives lost executors."""
    path = new_state_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def decided(spark: SparkSession, make: Callable[[], DataFrame], job: str) -> DataFrame:
    """The rows that ``make`` returns, written as by ``landed``; whatever it wrote on the way is deleted."""
    path = new_state_dir(spark, job)
    with scratch(spark):
        rows = make()
        rows.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def likely_with_ids(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """All ``rows`` whose ``key`` is in ``ids`` and few others: a broadcast table of hashed marks, bounded in size, tells most of them apart."""
    mark = f"pmod(xxhash64({key}), {MARKS})"
    marks = ids.selectExpr(f"{mark} AS mark").groupBy(F.expr("mark DIV 64").alias("_at")).agg(F.expr("bit_or(shiftleft(1L, CAST(mark % 64 AS INT)))").alias("_marks"))
    marked = rows.join(F.broadcast(marks), F.expr(f"{mark} DIV 64 = _at"))
    return marked.filter(f"shiftright(_marks, CAST({mark} % 64 AS INT)) & 1 = 1").select(*rows.columns)


def with_ids(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """``rows`` joined with ``ids`` on ``key`` without shuffling the many large rows that have no match; ids may be any number, so they are not broadcast."""
    return likely_with_ids(rows, ids, key).join(ids.hint("merge"), key)


def shard_count(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def store_blocks(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(block, doc_id, text) of every row, written once and bucketed by block; no shuffle is needed for it."""
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    block = F.spark_partition_id().cast("long") * SPLIT + F.pmod(F.xxhash64("doc_id"), F.lit(SPLIT))
    name, path = f"text_blocks_{uuid.uuid4().hex}", new_state_dir(spark, "text-blocks")
    writer = rows.withColumn("block", block).write.bucketBy(shard_count(docs), "block")
    writer.option("path", path).saveAsTable(name)
    return spark.table(name)


def shards_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key; follows the order of the keys."""
    return ((keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


def pack(keys: np.ndarray) -> tuple[int, bytes]:
    """Ascending 64-bit keys as delta bytes, least significant plane first; as many planes as the largest delta needs."""
    if not len(keys):
        return 0, b""
    delta = np.diff(keys, prepend=np.uint64(0))
    width = max(1, (int(delta.max()).bit_length() + 7) // 8)
    planes = delta.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)[:, :width]
    return width, np.ascontiguousarray(planes.T).tobytes()


def unpack(n: int, width: int, data: bytes) -> np.ndarray:
    out = np.zeros((n, 8), np.uint8)
    if n:
        out[:, :width] = np.frombuffer(data, np.uint8).reshape(width, n).T
    return np.cumsum(out.view("<u8").ravel(), dtype=np.uint64)


class Sender:
    """Collects the rows that one block sends."""

    def __init__(self, block: int, shards: int):
        self.block, self.shards, self.rows = block, shards, []

    def send(self, channel: int, shard: np.ndarray, keys: np.ndarray, extra: np.ndarray | None = None) -> None:
        """``shard`` and ``keys`` ascend together; keys are unique within a shard. ``extra`` has a value for each key."""
        cuts = np.searchsorted(shard, np.arange(self.shards + 1, dtype=shard.dtype))
        for s in np.flatnonzero(np.diff(cuts)):
            part = slice(cuts[s], cuts[s + 1])
            width, data = pack(keys[part])
            more = b"" if extra is None else (np.packbits(extra[part]) if extra.dtype == bool else extra[part]).tobytes()
            self.rows.append((self.block, channel, int(s), int(cuts[s + 1] - cuts[s]), width, data, more))

    def table(self) -> pa.Table:
        names = ["block", "channel", "shard", "n", "width", "keys", "extra"]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
        cols = list(zip(*self.rows)) or [[] for _ in names]
        return pa.table([pa.array(c, t) for c, t in zip(cols, types)], names)


def _answers(sent: pa.Table, replies: list[tuple[int, int, bytes]]) -> pa.Table:
    n, width, data = zip(*replies)
    cols = [sent["block"], sent["channel"], sent["shard"], pa.array(n, pa.int64()), pa.array(width, pa.int32()), pa.array(data, pa.binary())]
    return pa.table(cols, ["block", "channel", "shard", "n", "width", "keys"])


def _parts(sent: pa.Table):
    cols = [sent[c].to_pylist() for c in ("channel", "block", "n", "width", "keys", "extra")]
    return list(zip(*cols))


def merge_sketches(width_bits: int) -> Callable[[pa.Table], pa.Table]:
    """Adds up the partition sketches of a shard, row by row of the count-min sketch; answers the cells that count two or more.

    A sketch arrives as its nonzero cells, with a bit for those that the
    partition itself counted more than once.  Counters stop at 2.
    """

    def merge(sent: pa.Table) -> pa.Table:
        parts = _parts(sent)
        replies: list = [None] * len(parts)
        for channel in sorted({p[0] for p in parts}):
            counters = np.zeros(1 << width_bits, np.uint8)
            own = [(i, unpack(p[2], p[3], p[4]), p[5]) for i, p in enumerate(parts) if p[0] == channel]
            for _, cells, more in own:
                twice = np.unpackbits(np.frombuffer(more, np.uint8), count=len(cells))
                counters[cells] = np.minimum(counters[cells] + 1 + twice, 2)
            for i, cells, _ in own:
                cells = cells[counters[cells] >= 2]
                replies[i] = (len(cells), *pack(cells))
        return _answers(sent, replies)

    return merge


def merge_names(sent: pa.Table) -> pa.Table:
    """Sorts the keys of all blocks and compares neighbours; answers the keys held more than once."""
    parts = _parts(sent)
    keys = [unpack(p[2], p[3], p[4]) for p in parts]
    twice = [k[np.unpackbits(np.frombuffer(p[5], np.uint8), count=len(k)).astype(bool)] for k, p in zip(keys, parts)]
    ranked = np.sort(np.concatenate(keys + twice))
    repeated = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
    replies = []
    for k in keys:
        at = np.searchsorted(repeated, k)
        held = k[repeated[np.minimum(at, len(repeated) - 1)] == k] if len(repeated) else k[:0]
        replies.append((len(held), *pack(held)))
    return _answers(sent, replies)


def merge_order(sent: pa.Table) -> pa.Table:
    """For each key a bit: does another block hold it, with a smaller order value if order values were sent?"""
    parts = _parts(sent)
    sizes = [p[2] for p in parts]
    keys = np.concatenate([unpack(p[2], p[3], p[4]) for p in parts])
    by = np.argsort(keys, kind="stable")
    ranked = keys[by]
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    count = np.diff(np.append(first, len(keys)))
    hit = np.empty(len(keys), bool)
    if any(p[5] for p in parts):
        order = np.concatenate([np.frombuffer(p[5], np.int64) for p in parts])[by]
        hit[by] = order > np.repeat(np.minimum.reduceat(order, first), count)
    else:
        hit[by] = np.repeat(count > 1, count)
    cuts = np.concatenate([[0], np.cumsum(sizes)])
    return _answers(sent, [(n, 0, np.packbits(hit[a : a + n]).tobytes()) for a, n in zip(cuts, sizes)])


def per_block(store: DataFrame, step: Callable[..., pa.Table], schema: str, **params) -> DataFrame:
    """``step(texts, **params)`` for the documents of each block."""

    def run(texts: pa.Table) -> pa.Table:
        return step(texts, **params)

    return store.groupBy("block").applyInArrow(run, schema)


def meet(store: DataFrame, answers: DataFrame, step: Callable[..., pa.Table], schema: str, **params) -> DataFrame:
    """``step(texts, answers, **params)`` for the documents of each block and what it was answered."""

    def run(texts: pa.Table, replies: pa.Table) -> pa.Table:
        return step(texts, replies, **params)

    return store.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(run, schema)


def ask(sent: DataFrame, merge: Callable[[pa.Table], pa.Table], job: str) -> DataFrame:
    """Sends the rows of all blocks to their shards and lands the answers."""
    return landed(sent.groupBy("shard").applyInArrow(merge, ANSWERED), job)


def answered(answers: pa.Table, channel: int, shards: int, width_bits: int | None = None) -> np.ndarray:
    """The keys answered on a channel; with ``width_bits``, cells of different shards are told apart by their shard."""
    out = []
    for c, s, n, width, data in zip(*(answers[x].to_pylist() for x in ("channel", "shard", "n", "width", "keys"))):
        if c == channel and n:
            keys = unpack(n, width, data)
            out.append(keys if width_bits is None else keys | np.uint64(s << width_bits))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def answered_bits(answers: pa.Table, channel: int) -> np.ndarray:
    """The bits answered on a channel, in the order of the keys that were sent."""
    rows = [(s, n, data) for c, s, n, data in zip(*(answers[x].to_pylist() for x in ("channel", "shard", "n", "keys"))) if c == channel]
    bits = [np.unpackbits(np.frombuffer(data, np.uint8), count=n) for _, n, data in sorted(rows, key=lambda r: r[0])]
    return np.concatenate(bits).astype(bool) if bits else np.zeros(0, bool)


class KeySet:
    """Membership in a set of 64-bit keys by a table of hashed slots; may say yes wrongly, never no."""

    def __init__(self, keys: np.ndarray, spare_bits: int = 5):
        self.shift = np.uint64(64 - min(26, max(10, len(keys).bit_length() + spare_bits)))
        self.slots = np.zeros(1 << (64 - int(self.shift)), bool)
        self.slots[self._slot(keys)] = True

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def has(self, keys: np.ndarray) -> np.ndarray:
        return self.slots[self._slot(keys)]


def chunks(texts: pa.ChunkedArray, most: int = 1 << 20):
    """(first row, bytes of whole texts, their offsets) in runs of about ``most`` bytes; null texts are empty."""
    row = 0
    for part in texts.fill_null("").cast(pa.large_binary()).chunks:
        offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
        data = np.frombuffer(part.buffers()[2] or b"", np.uint8)
        at = 0
        while at < len(part):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
            yield row + at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
            at = to
        row += len(part)
