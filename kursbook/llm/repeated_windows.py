"""Removal of word windows that an earlier document already holds.

Method: a count-min prefilter.  Every block of documents builds a sketch of
the hashes of its windows; the merged sketches overestimate how often a
window occurs, never underestimate it.  A second pass groups exactly the
windows that the sketch counts twice or more, so no repeat is lost and most
unique windows are never shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kursbook.llm import blocks

#: Cells of a sketch row in one shard, as a power of two, and the multipliers that hash a window for each row.
CELL_BITS = 24
ROWS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
BYTE_VALUES = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        for key, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            table = np.full(max(n, 1 << 20), base, np.uint64)
            table[0] = 1
            _powers[key] = np.cumprod(table)
    return _powers["up"], _powers["down"]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word (bytes between white space) and, per text, the number of words before it."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    letter = ~SPACE[data]
    begins = letter.copy()
    begins[1:] &= ~letter[:-1]
    ends = letter.copy()
    ends[:-1] &= ~letter[1:]
    full = offsets[:-1] < offsets[1:]
    edge = offsets[:-1][full]
    begins[edge] = letter[edge]
    last = offsets[1:][full] - 1
    ends[last] = letter[last]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    up, down = _power(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[: len(data)], out=total[1:])
    return mixed((total[end + 1] - total[start]) * down[start] + (end - start).astype(np.uint64)), np.searchsorted(start, offsets)


def window_keys(words: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(start word, key) of every window of ``size`` words within one text; names of runs double until they span it."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    names, span = words, 1
    while span < size:
        step = min(span, size - span)
        names = mixed(names[: len(names) - step] * np.uint64(0xA24BAED4963EE407) + names[step:])
        span += step
    text_end = np.repeat(firsts[1:], np.diff(firsts))
    start = np.flatnonzero(np.arange(n) + size <= text_end[:n])
    return start, names[start]


def cells(keys: np.ndarray, row: int, shards: int) -> np.ndarray:
    """Cell of each window in one row of the sketch, with its shard above the cell bits."""
    x = mixed(keys * ROWS[row])
    return (blocks.shards_of(x, shards) << np.uint64(CELL_BITS)) | (x & np.uint64((1 << CELL_BITS) - 1))


def _block_windows(texts: pa.Table, size: int):
    for row, data, offsets in blocks.chunks(texts["text"]):
        words, firsts = word_hashes(data, offsets)
        start, keys = window_keys(words, firsts, size)
        yield row, data, offsets, firsts, start, keys


def _unique(sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(sorted_keys):
        return sorted_keys, np.zeros(0, np.int64)
    first = np.flatnonzero(np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]]))
    return sorted_keys[first], np.diff(np.append(first, len(sorted_keys)))


def _sketch(texts: pa.Table, size: int, shards: int) -> pa.Table:
    keys = np.concatenate([k for *_, k in _block_windows(texts, size)] or [np.zeros(0, np.uint64)])
    out = blocks.Sender(texts["block"][0].as_py(), shards)
    for row in range(len(ROWS)):
        own, count = _unique(np.sort(cells(keys, row, shards)))
        out.send(row, own >> np.uint64(CELL_BITS), own & np.uint64((1 << CELL_BITS) - 1), count > 1)
    return out.table()


def _estimated(answers: pa.Table, shards: int) -> list[blocks.KeySet]:
    return [blocks.KeySet(blocks.answered(answers, row, shards, CELL_BITS)) for row in range(len(ROWS))]


def _repeat_estimate(keys: np.ndarray, sketch: list[blocks.KeySet], shards: int) -> np.ndarray:
    hit = np.ones(len(keys), bool)
    for row, held in enumerate(sketch):
        hit[hit] = held.has(cells(keys[hit], row, shards))
    return hit


def _candidates(texts: pa.Table, answers: pa.Table, size: int, shards: int):
    """Ascending keys estimated repeated, the smallest document of the block for each, and the windows by chunk."""
    sketch = _estimated(answers, shards)
    ids = texts["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
    parts = []
    for row, data, offsets, firsts, start, keys in _block_windows(texts, size):
        hit = _repeat_estimate(keys, sketch, shards)
        start, keys = start[hit], keys[hit]
        parts.append((row, data, offsets, firsts, start, keys, ids[row + np.searchsorted(firsts, start, side="right") - 1]))
    keys = np.concatenate([p[5] for p in parts] or [np.zeros(0, np.uint64)])
    docs = np.concatenate([p[6] for p in parts] or [np.zeros(0, np.int64)])
    by = np.lexsort((docs, keys))
    own, count = _unique(keys[by])
    return own, docs[by][np.cumsum(count) - count], parts


def _ask_exact(texts: pa.Table, answers: pa.Table, size: int, shards: int) -> pa.Table:
    block = (texts if len(texts) else answers)["block"][0].as_py()
    out = blocks.Sender(block, shards)
    if len(texts):
        own, smallest, _ = _candidates(texts, answers, size, shards)
        out.send(len(ROWS), blocks.shards_of(own, shards), own, smallest)
    return out.table()


def _remove(texts: pa.Table, answers: pa.Table, size: int, shards: int) -> pa.Table:
    ids, n_words, n_removed, kept = [], [], [], []
    if len(texts):
        own, smallest, parts = _candidates(texts, answers, size, shards)
        earlier = blocks.answered_bits(answers, len(ROWS))
        ids = texts["doc_id"]
        for _, data, offsets, firsts, start, keys, docs in parts:
            at = np.searchsorted(own, keys)
            start = start[earlier[at] | (docs > smallest[at])]
            change = np.zeros(int(firsts[-1]) + 1, np.int64)
            np.add.at(change, start, 1)
            np.add.at(change, start + size, -1)
            gone = np.cumsum(change[:-1]) > 0
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[firsts])
            whole = data.tobytes()
            for i in range(len(offsets) - 1):
                words = whole[offsets[i] : offsets[i + 1]].split()
                if removed[i]:
                    words = [words[j] for j in np.flatnonzero(~gone[firsts[i] : firsts[i + 1]])]
                kept.append(b" ".join(words))
            n_words.extend(np.diff(firsts))
            n_removed.extend(removed)
    return pa.table(
        [pa.array(ids, pa.int64()) if isinstance(ids, list) else ids, pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
        ["doc_id", "n_words", "n_removed", "text"],
    )


def drop_repeated_windows(docs: DataFrame, size: int = 13, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document without the words covered by a window that also starts in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed`` and
    ``text``, the kept words joined by one space.  Words are runs of
    characters other than ASCII white space, compared as they are.  A null
    text has no words.  Rows that share an id never remove each other's
    words; a null id counts as larger than any other.  Other columns are
    not read, whatever their names.
    """
    shards = blocks.shard_count(docs)
    store = blocks.store_blocks(docs, doc_id, text)
    params = {"size": size, "shards": shards}
    estimates = blocks.ask(blocks.per_block(store, _sketch, blocks.SENT, **params), blocks.merge_sketches(CELL_BITS), "window-sketch")
    exact = blocks.ask(blocks.meet(store, estimates, _ask_exact, blocks.SENT, **params), blocks.merge_order, "window-groups")
    return blocks.meet(store, estimates.unionByName(exact), _remove, "doc_id long, n_words long, n_removed long, text string", **params)


def repeated_window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document, how many an earlier document repeats in windows of 13, and a digest of the rest."""
    kept = drop_repeated_windows(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
