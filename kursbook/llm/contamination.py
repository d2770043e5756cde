"""Benchmark items inside documents, by MinHash containment search partitioned by size.

MinHash compares sets of similar size, but an item is short and a document
may be long.  Items are therefore put in classes by their number of shingles,
each spanning a factor of two, and for each class the documents are cut into
overlapping segments of four times the class's smallest size: a contained item
always lies within one segment and makes up a quarter of it or more.  Segments
that share a minimum with an item give candidates; the exact share of the
item's shingles found in the document decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kursbook.llm import blocks
from kursbook.llm.repeated_windows import window_keys, word_hashes

SHINGLE = 5
PERMUTATIONS = 48
MULTIPLIERS = np.random.Generator(np.random.PCG64(5)).integers(1, 1 << 63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_keys(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """By chunk: first row, the shingle keys, and the number of shingles before each text. Words are compared in lower case."""
    lowered = pa.array([(t or "").encode().lower() for t in texts.to_pylist()], pa.binary())
    for row, data, offsets in blocks.chunks(pa.chunked_array([lowered])):
        words, firsts = word_hashes(data, offsets)
        start, keys = window_keys(words, firsts, size)
        yield row, keys, np.searchsorted(start, firsts)


class Items:
    """Test items by size class, with the minima that find them."""

    def __init__(self, items: pa.Table):
        self.ids = items["item_id"].to_pylist()
        self.keys: dict[int, np.ndarray] = {}
        self.size: dict[int, int] = {}
        classes: dict[int, list[int]] = defaultdict(list)
        short: dict[int, list[int]] = defaultdict(list)
        texts = items["text"].combine_chunks()
        n_words = [len((t or "").encode().split()) for t in texts.to_pylist()]
        for i, n in enumerate(n_words):
            if n:
                self.size[i] = min(n, SHINGLE)
        for size in sorted(set(self.size.values())):
            for row, keys, firsts in shingle_keys(texts, size):
                for i in range(len(firsts) - 1):
                    if self.size.get(row + i) == size:
                        self.keys[row + i] = own = np.unique(keys[firsts[i] : firsts[i + 1]])
                        if size == SHINGLE:
                            classes[len(own).bit_length() - 1].append(row + i)
                        else:
                            short[size].append(row + i)
        self.short = dict(short)
        self.minima = {}
        for c, members in sorted(classes.items()):
            least = np.array([[(self.keys[i] * m).min() for m in MULTIPLIERS] for i in members])
            self.minima[c] = [(np.sort(least[:, j]), np.array(members)[np.argsort(least[:, j])]) for j in range(PERMUTATIONS)]

    def candidates(self, keys: np.ndarray, firsts: np.ndarray) -> set[tuple[int, int]]:
        """(text, item) wherever a segment of the text and an item of its size class share a minimum."""
        found: set[tuple[int, int]] = set()
        if not len(keys) or not self.minima:
            return found
        lowest = min(self.minima)
        counts = np.diff(firsts)
        levels = {}
        for c in range(lowest, max(self.minima) + 1):
            blocks_of = -(-counts // (2 << c))
            levels[c] = np.repeat(np.arange(len(counts)), blocks_of), np.concatenate([[0], np.cumsum(blocks_of)])
        base_text, base_first = levels[lowest]
        starts = firsts[base_text] + (np.arange(len(base_text)) - base_first[base_text]) * (2 << lowest)
        for j, multiplier in enumerate(MULTIPLIERS):
            least = np.minimum.reduceat(keys * multiplier, starts)
            for c, (text, first) in levels.items():
                if c > lowest:
                    below = levels[c - 1][1]
                    least = np.minimum.reduceat(least, below[text] + 2 * (np.arange(len(text)) - first[text]))
                if c not in self.minima:
                    continue
                segment = least.copy()
                joined = text[1:] == text[:-1]
                segment[:-1][joined] = np.minimum(least[:-1], least[1:])[joined]
                values, members = self.minima[c][j]
                low, high = np.searchsorted(values, segment), np.searchsorted(values, segment, side="right")
                for s in np.flatnonzero(low < high):
                    found.update((int(text[s]), int(i)) for i in members[low[s] : high[s]])
        return found


def find_items(docs: DataFrame, items: DataFrame, least: float = 0.8, items_at_once: int = 20_000, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, item_id, containment) for every item of which a document holds at least ``least`` of the shingles.

    ``items`` has ``item_id`` and ``text``.  A shingle is five words, or the whole
    item if it has fewer; an item without words is in no document.  A null or
    empty document holds nothing.  Items are shared with all tasks in groups of
    about ``items_at_once``, and each group reads the documents once, so their
    number is not limited.  Repeated rows give repeated results.
    """
    spark = docs.sparkSession
    named = items.select("item_id", F.col("text").cast("string").alias("text"))
    groups = max(1, -(-named.count() // items_at_once))
    kind = named.schema["item_id"].dataType.simpleString()

    def search(group: int) -> DataFrame:
        shared = spark.sparkContext.broadcast(Items(named.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).toArrow()))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            wanted = shared.value
            for batch in batches:
                out = []
                for size in {SHINGLE, *wanted.short}:
                    for row, keys, firsts in shingle_keys(batch.column(1), size):
                        if size == SHINGLE:
                            pairs = wanted.candidates(keys, firsts)
                        else:
                            own = {int(wanted.keys[i][0]): [k for k in wanted.short[size] if wanted.keys[k][0] == wanted.keys[i][0]] for i in wanted.short[size]}
                            hits = np.flatnonzero(np.isin(keys, np.array(list(own), np.uint64)))
                            texts = np.searchsorted(firsts, hits, side="right") - 1
                            pairs = {(int(t), i) for t, h in zip(texts, hits) for i in own[int(keys[h])]}
                        for at, item in pairs:
                            share = np.isin(wanted.keys[item], keys[firsts[at] : firsts[at + 1]]).mean()
                            if share >= least:
                                out.append((batch.column(0)[row + at].as_py(), wanted.ids[item], float(share)))
                ids, found, shares = zip(*out) if out else ([], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, item_type), pa.array(shares, pa.float64())], ["doc_id", "item_id", "containment"])

        return docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string")).mapInArrow(run, f"doc_id long, item_id {kind}, containment double")

    item_type = named.select("item_id").limit(0).toArrow().schema.field(0).type
    return reduce(DataFrame.unionByName, [search(group) for group in range(groups)])


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents hold, with the share of each item's shingles found."""
    return find_items(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
