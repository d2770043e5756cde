"""Removal of long byte strings that occur more than once, by difference-cover prefix names.

A suffix array would order every suffix of the corpus; only suffixes that
share their first ``length`` bytes matter here, so prefixes are named to
that depth and no deeper:

1. Of every 183 positions the 14 of a difference cover are sampled.  Two
   equal strings then have sampled positions at the same distance from
   their starts, whatever their alignment.
2. Sampled prefixes are named by triples: 8 bytes, then three names in a
   row make the name of 24, 72 and 216 bytes.  Sorting the names of all
   blocks brings equal prefixes together.
3. The remaining suffixes are merged in only where a sampled prefix behind
   their start repeats.  Their names reach the full length, are sorted the
   same way, and neighbours with the same name are equal strings.

Names are 64-bit hashes, because equality is all that is asked of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kursbook.llm import blocks
from kursbook.llm.repeated_windows import mixed

#: A perfect difference set: every distance modulo PERIOD is a difference of two of its members.
PERIOD = 183
COVER = np.array([0, 1, 3, 16, 23, 28, 42, 76, 82, 86, 119, 137, 154, 175])
SAMPLED_DEPTH = 216
NAME_BITS = 32
SHORTEST = SAMPLED_DEPTH + PERIOD - 1
TRIPLE = (np.uint64(0xA24BAED4963EE407), np.uint64(0x9FB21C651E98DF25), np.uint64(0xC2B2AE3D27D4EB4F))
#: What blocks ask: sampled prefixes, whole texts held by an earlier block, whole texts held by any other block, full prefixes.
SAMPLED, EARLIER, ELSEWHERE, FULL = 0, 1, 2, 3


def triple(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """The name of three names in a row."""
    out = a * TRIPLE[0]
    out += b * TRIPLE[1]
    out ^= out >> np.uint64(29)
    out += c
    out *= TRIPLE[2]
    out ^= out >> np.uint64(32)
    return out


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """Bytes i to i + 7 as one number, for every i."""
    data = np.ascontiguousarray(data)
    return np.ndarray((max(0, len(data) - 7),), "<u8", buffer=data, strides=(1,)) if len(data) > 7 else np.zeros(0, np.uint64)


def sampled_names(data: np.ndarray, text_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position, name of the next 216 bytes) at the positions of the difference cover."""
    at = (np.arange(0, len(data), PERIOD)[:, None] + COVER).ravel()
    at = at[at + SAMPLED_DEPTH <= len(data)]
    at = at[at + SAMPLED_DEPTH <= text_end[at]]
    raw = eight_bytes(data)

    def name(offset: int, depth: int) -> np.ndarray:
        if depth == 8:
            return raw[at + offset]
        third = depth // 3
        return triple(*(name(offset + k * third, third) for k in range(3)))

    return at, name(0, SAMPLED_DEPTH) if len(at) else np.zeros(0, np.uint64)


def full_names(data: np.ndarray, length: int) -> np.ndarray:
    """Name of the ``length`` bytes from every position; the last triple overlaps to end where they end."""
    names, depth = eight_bytes(data).copy(), 8
    while depth < length:
        reach = min(3 * depth, length) - depth
        n = len(names) - reach
        if n <= 0:
            return np.zeros(0, np.uint64)
        names = triple(names[:n], names[reach // 2 : reach // 2 + n], names[reach : reach + n])
        depth += reach
    return names


def _shard_cells(names: np.ndarray, shards: int) -> np.ndarray:
    return (blocks.shards_of(names, shards) << np.uint64(NAME_BITS)) | (mixed(names) & np.uint64((1 << NAME_BITS) - 1))


def _whole_names(data: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """Name of each whole text of at least ``length`` bytes; 0 for shorter ones."""
    padded = np.zeros(-(-len(data) // 8) * 8 + 8, np.uint8)
    out = np.zeros(len(offsets) - 1, np.uint64)
    for i in np.flatnonzero(np.diff(offsets) >= length):
        n = int(offsets[i + 1] - offsets[i])
        padded[:n] = data[offsets[i] : offsets[i + 1]]
        words = -(-n // 8)
        padded[n : words * 8] = 0
        one = mixed(padded[: words * 8].view("<u8") + np.arange(1, words + 1, dtype=np.uint64) * TRIPLE[0])
        out[i] = mixed(np.array([one.sum(dtype=np.uint64) + np.uint64(n)]))[0] | np.uint64(1)
    return out


def _ends(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(offsets[1:], np.diff(offsets))


def _ask_sampled(texts: pa.Table, length: int, shards: int) -> pa.Table:
    """Sends the names of sampled prefixes, and of whole texts so that only one of equal texts takes part later."""
    names, wholes = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    for _, data, offsets in blocks.chunks(texts["text"]):
        names.append(_shard_cells(sampled_names(data, _ends(offsets))[1], shards))
        wholes.append(_whole_names(data, offsets, length))
    block = texts["block"][0].as_py()
    out = blocks.Sender(block, shards)
    own, count = np.unique(np.concatenate(names), return_counts=True)
    out.send(SAMPLED, own >> np.uint64(NAME_BITS), own & np.uint64((1 << NAME_BITS) - 1), count > 1)
    own = np.unique(np.concatenate(wholes))
    own = own[own > 0]
    out.send(EARLIER, blocks.shards_of(own, shards), own, np.full(len(own), block, np.int64))
    out.send(ELSEWHERE, blocks.shards_of(own, shards), own)
    return out.table()


def _merge_first(sent: pa.Table) -> pa.Table:
    merges = ((SAMPLED, blocks.merge_names), (EARLIER, blocks.merge_order), (ELSEWHERE, blocks.merge_order))
    parts = [(merge, sent.filter(pc.equal(sent["channel"], channel))) for channel, merge in merges]
    return pa.concat_tables([merge(rows) for merge, rows in parts if len(rows)])


def _candidates(texts: pa.Table, answers: pa.Table, length: int, shards: int):
    """By chunk: data, offsets, window starts that may repeat, their names, and which whole texts repeat.

    Of equal texts only the first one lists its windows, for others to be compared with.
    """
    held = blocks.KeySet(blocks.answered(answers, SAMPLED, shards, NAME_BITS), spare_bits=9)
    chunks = list(blocks.chunks(texts["text"]))
    wholes = [_whole_names(data, offsets, length) for _, data, offsets in chunks]
    own, count = np.unique(np.concatenate(wholes or [np.zeros(0, np.uint64)]), return_counts=True)
    own, count = own[own > 0], count[own > 0]
    earlier = blocks.answered_bits(answers, EARLIER)
    again = blocks.answered_bits(answers, ELSEWHERE) | (count > 1)
    seen = earlier.copy()
    for (_, data, offsets), whole in zip(chunks, wholes):
        skip, copied = np.zeros(len(whole), bool), np.zeros(len(whole), bool)
        for i in np.flatnonzero(whole):
            k = np.searchsorted(own, whole[i])
            skip[i], copied[i], seen[k] = seen[k], again[k], True
        ends = _ends(offsets)
        at, names = sampled_names(data, ends)
        at = at[held.has(_shard_cells(names, shards))]
        change = np.zeros(len(data) + 1, np.int32)
        np.add.at(change, np.maximum(at - PERIOD + 1, 0), 1)
        change[at + 1] -= 1
        may = np.cumsum(change[:-1], dtype=np.int32) > 0
        may &= np.arange(len(data)) + length <= ends
        may &= np.repeat(~skip, np.diff(offsets))
        start = np.flatnonzero(may)
        names = full_names(data, length)[start] if len(start) else np.zeros(0, np.uint64)
        yield data, offsets, start, names, copied


def _ask_full(texts: pa.Table, answers: pa.Table, length: int, shards: int) -> pa.Table:
    out = blocks.Sender((texts if len(texts) else answers)["block"][0].as_py(), shards)
    if len(texts):
        own = np.unique(np.concatenate([c[3] for c in _candidates(texts, answers, length, shards)] or [np.zeros(0, np.uint64)]))
        out.send(FULL, blocks.shards_of(own, shards), own)
    return out.table()


def _remove(texts: pa.Table, answers: pa.Table, length: int, shards: int) -> pa.Table:
    n_bytes, spans, kept = [], [], []
    if len(texts):
        parts = list(_candidates(texts, answers, length, shards))
        own, count = np.unique(np.concatenate([p[3] for p in parts] or [np.zeros(0, np.uint64)]), return_counts=True)
        repeated = blocks.answered_bits(answers, FULL) | (count > 1)
        for data, offsets, start, names, copied in parts:
            start = start[repeated[np.searchsorted(own, names)]]
            change = np.zeros(len(data) + 1, np.int32)
            change[start] += 1
            change[start + length] -= 1
            gone = np.cumsum(change[:-1], dtype=np.int32) > 0
            gone |= np.repeat(copied, np.diff(offsets))
            for a, b in zip(offsets[:-1], offsets[1:]):
                own_gone = gone[a:b]
                edges = np.flatnonzero(np.diff(np.concatenate([[False], own_gone, [False]]).astype(np.int8)))
                spans.append([{"start": int(x), "end": int(y)} for x, y in edges.reshape(-1, 2)])
                kept.append((data[a:b][~own_gone] if len(edges) else data[a:b]).tobytes())
            n_bytes.extend(np.diff(offsets))
    ids = texts["doc_id"] if len(texts) else pa.array([], pa.int64())
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.table([ids, pa.array(n_bytes, pa.int64()), pa.array(spans, span), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])


def drop_repeated_bytes(docs: DataFrame, length: int = 400, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document without the bytes covered by a string of ``length`` bytes that also starts anywhere else.

    Returns one row per input row: ``doc_id``, ``n_bytes`` of the UTF-8 text,
    the removed ``spans`` (maximal, in bytes) and the ``kept`` bytes.  Strings
    never cross documents; a repeat within one document counts, overlapping
    or not.  Every copy is removed, also the first.  A null text is empty;
    rows with the same id are different documents; other columns are not
    read, whatever their names.
    """
    if length < SHORTEST:
        raise ValueError(f"length must be at least {SHORTEST}, so that equal strings share a sampled prefix")
    shards = blocks.shard_count(docs)
    store = blocks.store_blocks(docs, doc_id, text)
    params = {"length": length, "shards": shards}
    sampled = blocks.ask(blocks.per_block(store, _ask_sampled, blocks.SENT, **params), _merge_first, "sampled-names")
    full = blocks.ask(blocks.meet(store, sampled, _ask_full, blocks.SENT, **params), blocks.merge_order, "full-names")
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return blocks.meet(store, sampled.unionByName(full), _remove, schema, **params)


def repeated_byte_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each document, how many lie in repeated strings of 400 bytes, in how many runs, and a digest of the rest."""
    cut = drop_repeated_bytes(spark.read.parquet(f"{data_dir}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
