"""Near-duplicate documents by order-sensitive MinHash, verified by banded alignment.

Every document gets several sketches.  A sketch takes the few shingles with
the smallest hashes under its own permutation, each shingle labelled with
its occurrence number, and keeps them in text order; documents share a sketch
about as often as their texts agree in order, not only in content.
Documents that share a sketch are candidates and are aligned word by word.

Equal texts are joined to one representative first.  Then every document is
aligned with one that shares a sketch: first with the smallest id, then, round
by round, with the one of another group whose word counts are closest.  So a
group of near copies, however large, soon hangs together for one alignment per
document and round.  At last all documents of different groups that still
share a sketch are compared, so no close pair is skipped; word counts bound the
aligned words from above and spare most of these alignments.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kursbook.llm import blocks
from kursbook.llm.repeated_windows import mixed, window_keys, word_hashes

SHINGLE = 5
#: With one word in five replaced at random, two texts share a given sketch in 3 % of cases, and one of 84 in 93 %.
SKETCHES, MINIMA = 84, 2
MULTIPLIERS = np.random.Generator(np.random.PCG64(3)).integers(1, 1 << 63, SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SALT = np.uint64(0xC2B2AE3D27D4EB4F)
#: Words aligned at once; longer texts are aligned in stretches of this length.
STRETCH = 1 << 15
#: Words are counted in so many hashed bins, and in coarser ones for a first look at many documents.
BINS, COARSE = 4096, 256
#: Documents of one sketch are compared in parts of about this size, two parts at a time.
PART = 4096
#: Rounds of single alignments go on while this share of them finds a near-duplicate; the complete comparison does the rest.
WORTH = 0.1
#: Pairs that are worth a task of their own to align.
ALIGNED = 500
#: Links that one task joins at once.
LINKS = 1_000_000


def occurrence_labelled(keys: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Shingle keys that differ between the first, second, third ... occurrence in a text."""
    own = mixed(keys + text.astype(np.uint64) * SALT)
    by = np.argsort(own, kind="stable")
    ranked = own[by]
    first = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    at = np.arange(len(by))
    number = np.empty(len(by), np.uint64)
    number[by] = at - np.maximum.accumulate(np.where(first, at, 0))
    return mixed(keys + number * SALT)


def order_sketches(keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """(text, sketch): hash of the smallest labelled shingles in text order; ``starts`` begin the texts, none of them empty."""
    out = np.zeros((len(starts), SKETCHES), np.int64)
    place = np.arange(len(keys), dtype=np.uint64)
    low = np.uint64((1 << 28) - 1)
    none = np.uint64((1 << 64) - 1)
    for k, multiplier in enumerate(MULTIPLIERS):
        values = ((keys * multiplier) & ~low) | place
        places = []
        for _ in range(MINIMA):
            least = np.minimum.reduceat(values, starts)
            at = np.where(least == none, np.uint64(len(keys)), least & low).astype(np.int64)
            values[at[at < len(keys)]] = none
            places.append(at)
        sketch = np.full(len(starts), k, np.uint64)
        padded = np.append(keys, SALT)
        for at in np.sort(np.stack(places), axis=0):
            sketch = mixed(sketch * SALT + padded[at])
        out[:, k] = sketch.view(np.int64)
    return out


def packed_counts(bins: np.ndarray) -> bytes:
    """Number of words in each bin, from the bin of every word: as gaps between the sorted bins, or as counts if the words outnumber the bins."""
    dense = len(bins) > BINS
    values = np.bincount(bins, minlength=BINS) if dense else np.diff(np.sort(bins), prepend=0)
    values = values.astype(np.min_scalar_type(values.max()))
    return bytes([dense, values.itemsize]) + values.tobytes()


def unpacked_counts(data: bytes) -> np.ndarray:
    dense, size = data[:2]
    values = np.frombuffer(data, f"u{size}", offset=2)
    return (values if dense else np.bincount(np.cumsum(values, dtype=np.int64), minlength=BINS)).astype(np.float32)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lowered = pa.array([(t or "").encode().lower() for t in batch.column(1).to_pylist()], pa.binary())
        for row, data, offsets in blocks.chunks(pa.chunked_array([lowered])):
            words, firsts = word_hashes(data, offsets)
            n_words = np.diff(firsts)
            at = np.arange(len(words), dtype=np.uint64) - np.repeat(firsts[:-1], n_words).astype(np.uint64)
            placed = [np.concatenate([[np.uint64(0)], np.cumsum(mixed(words + (at + np.uint64(1)) * m))]) for m in MULTIPLIERS[:2]]
            wholes = [(mixed(t[firsts[1:]] - t[firsts[:-1]] + n_words.astype(np.uint64))).view(np.int64) for t in placed]
            start, keys = window_keys(words, firsts, SHINGLE)
            text = np.searchsorted(firsts, start, side="right") - 1
            has, starts = np.unique(text, return_index=True)
            sketches: list = [None] * len(n_words)
            bags: list = [None] * len(n_words)
            if len(has):
                bins = (mixed(words) % np.uint64(BINS)).astype(np.int64)
                for i, sketch in zip(has, order_sketches(occurrence_labelled(keys, text), starts)):
                    sketches[i] = sketch
                    bags[i] = packed_counts(bins[firsts[i] : firsts[i + 1]])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(n_words)), *map(pa.array, wholes), pa.array(n_words), pa.array(sketches, pa.list_(pa.int64())), pa.array(bags, pa.binary())],
                ["doc_id", "h1", "h2", "n_words", "sketches", "bag"],
            )


def possible_pairs(docs: pa.Table, least: float, closest: bool) -> pa.Table:
    """(guest, home, share): documents of different groups whose word counts allow the similarity, and the share that they allow.

    Both must share a sketch.  With ``closest``, every guest gets the one
    document that may be most similar.  Otherwise the finer word counts must
    allow the similarity too.
    """
    docs = docs.sort_by("n_words")
    n, ids, roots = (docs[c].to_numpy() for c in ("n_words", "doc_id", "root"))
    packed = docs["bag"].to_pylist()
    bags = np.stack([unpacked_counts(bag).reshape(COARSE, -1).sum(axis=1) for bag in packed])
    home, ones = np.flatnonzero(docs["is_home"].to_numpy()), np.ones(COARSE, np.float32)
    homes, sizes = bags[home], n[home]
    sketches = np.stack(docs["sketches"].to_numpy())
    found = []
    for i in np.flatnonzero(docs["is_guest"].to_numpy()):
        at = slice(np.searchsorted(sizes, least * n[i]), np.searchsorted(least * sizes, n[i], side="right"))
        share = np.minimum(homes[at], bags[i]) @ ones / np.maximum(sizes[at], n[i])
        keep = np.flatnonzero((share >= least) & (roots[home[at]] != roots[i]))
        keep = keep[(sketches[home[at][keep]] == sketches[i]).any(axis=1)]
        if closest and len(keep):
            keep = keep[[share[keep].argmax()]]
        elif len(keep):
            own = unpacked_counts(packed[i])
            keep = [k for k in keep if np.minimum(own, unpacked_counts(packed[home[at][k]])).sum() >= least * max(n[i], sizes[at][k])]
        found += [(ids[i], ids[home[at][k]], share[k]) for k in keep]
    guest, other, share = zip(*found) if found else ([], [], [])
    return pa.table([pa.array(guest, pa.int64()), pa.array(other, pa.int64()), pa.array(share, pa.float64())], ["guest", "home", "share"])


def aligned_words(a: list[bytes], b: list[bytes], band: int) -> int:
    """Length of the longest common subsequence that pairs words at most ``band`` places apart.

    Bits of one number are the places in a stretch of ``a``; a row of the
    alignment is a few operations on it.  What a row carries out of a stretch
    enters the same row of the next one, so stretches do not change the result.
    """
    total, carried = 0, bytearray(len(b))
    for start in range(0, len(a), STRETCH):
        part = a[start : start + STRETCH]
        places = place_masks(part)
        size = len(part)
        full = row = (1 << size) - 1
        near = (1 << (2 * band + 1)) - 1 if band < size else 0
        begin, end = max(0, start - band), min(len(b), start + size + band)
        carries = bytearray(len(b))
        for i in range(begin, end):
            mask, carry = places.get(b[i], 0), carried[i]
            if not mask and not carry:
                continue
            low = i - band - start
            if near:
                match = row & mask & (near << low if low >= 0 else near >> -low)
            else:
                high = i + band + 1 - start
                match = row & mask
                if high < size:
                    match &= (1 << high) - 1
                if low > 0:
                    match = match >> low << low
            if match or carry:
                added = row + match + carry
                carries[i] = added >> size
                row = (added | (row - match)) & full
        total += size - row.bit_count()
        carried = carries
    return total


def place_masks(words: list[bytes]) -> dict[bytes, int]:
    masks: dict[bytes, int] = {}
    for i, word in enumerate(words):
        masks[word] = masks.get(word, 0) | (1 << i)
    return masks


def alignment_similarity(a: list[bytes], b: list[bytes], least: float) -> float:
    """Aligned words as a share of the longer text; of pairs below ``least`` it is some share below ``least``."""
    longest = max(len(a), len(b))
    if not longest:
        return 1.0
    in_both = sum((Counter(a) & Counter(b)).values())
    if in_both < least * longest:
        return in_both / longest
    return aligned_words(a, b, int((1 - least) * longest) + 1) / longest


def verified(pairs: DataFrame, rows: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose texts in ``rows`` align to at least ``least``.

    Texts of ``a`` come first and meet those of ``b`` where these lie, so one document may be ``a`` of any number of pairs.
    """
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    bodies = blocks.landed(blocks.with_ids(rows, wanted, "doc_id").groupBy(F.col("doc_id").alias("rep")).agg(F.max("text").alias("text")), "near-texts")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column(2), batch.column(3)):
                a, b = (x.as_buffer().to_pybytes().lower().split() for x in (one, other))
                keep.append(alignment_similarity(a, b, least) >= least)
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(keep, pa.bool_())) for c in batch.columns[:2]], ["a", "b"])

    one = pairs.join(bodies.select(F.col("rep").alias("a"), F.col("text").alias("text_a")), "a")
    both = one.repartition(blocks.shard_count(rows), "b").join(bodies.select(F.col("rep").alias("b"), F.col("text").alias("text_b")), "b")
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, pairs.count() // ALIGNED)
    return both.select("a", "b", "text_a", "text_b").coalesce(tasks).mapInArrow(align, "a long, b long")


def lowest_of_each(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of the links (a, b), and for each the smallest node that the links connect it to."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while (apart := root[a] != root[b]).any():
        one, other = root[a[apart]], root[b[apart]]
        np.minimum.at(root, np.maximum(one, other), np.minimum(one, other))
        while (root[root] != root).any():
            root = root[root]
    return nodes, nodes[root]


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b): the smallest node it is connected to.

    Each task joins its own share of the links, at most about ``LINKS``.  If
    they are more than one share, two steps alternate that hang nodes below
    the smallest node in their neighbourhood until no root hangs below
    another node; each step is one grouping and one join, written out.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("a", pa.int64()), ("b", pa.int64())]))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in lowest_of_each(table["a"].to_numpy(), table["b"].to_numpy())], ["node", "root"])

    def hang(edges: DataFrame, larger_only: bool) -> DataFrame:
        both = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        if larger_only:
            both = both.unionByName(both.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        moved = both.join(least, "u")
        kept = moved.filter(F.col("v") > F.col("u")) if larger_only else moved
        out = kept.select(F.col("v").alias("a"), F.col("m").alias("b"))
        if not larger_only:
            out = out.unionByName(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
        return out.filter("a <> b").distinct()

    shares = links.count() // LINKS + 1
    joined = blocks.landed(links.select("a", "b").coalesce(shares).mapInArrow(join, "node long, root long"), "components")
    if shares == 1:
        return joined
    links = joined.select(F.col("node").alias("a"), F.col("root").alias("b"))
    while True:
        links = blocks.landed(hang(hang(links, True), False), "components")
        roots = links.select(F.col("b").alias("node")).distinct()
        if links.join(roots, links.a == roots.node, "left_semi").isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots.withColumn("root", F.col("node")))


def group_near_duplicates(docs: DataFrame, least: float = 0.8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, group_id) of every row: the smallest id of the near-duplicate group it belongs to.

    Texts are near-duplicates if at least ``least`` of the longer one's words
    align in order; words are compared in lower case.  Groups are connected:
    a member is close to some other member, not to all.  Texts of under five
    words join only equal ones, and so do null and empty texts.  Rows with the
    same id are in the same group; rows without an id are in none.
    """
    number = F.col(doc_id).cast("long").alias("doc_id")
    rows = docs.select(number, F.col(text).cast("string").alias("text")).filter("doc_id IS NOT NULL")
    groups = blocks.decided(docs.sparkSession, lambda: groups_of(rows, least), "near-groups")
    return docs.select(number).join(groups, "doc_id", "left")


def groups_of(rows: DataFrame, least: float) -> DataFrame:
    """(doc_id, group_id), one row per id."""
    spark = rows.sparkSession
    signed = blocks.landed(rows.mapInArrow(_signatures, "doc_id long, h1 long, h2 long, n_words long, sketches array<long>, bag binary"), "signatures")
    reps = signed.groupBy("h1", "h2").agg(F.min("doc_id").alias("rep"))
    texts = signed.join(reps.withColumnRenamed("rep", "doc_id"), ["h1", "h2", "doc_id"]).dropDuplicates(["doc_id", "h1", "h2"])
    members = signed.select("doc_id", "h1", "h2").distinct().join(reps, ["h1", "h2"]).select("doc_id", "rep")
    one = members.groupBy("doc_id").agg(F.min("rep").alias("first"))
    same_id = members.join(one, "doc_id").filter("rep <> first").select(F.col("rep").alias("a"), F.col("first").alias("b"))

    found = texts.select("doc_id", "n_words", F.posexplode("sketches").alias("k", "sketch"))
    several = found.groupBy("sketch").agg(F.count("*").alias("n")).filter("n > 1").select("sketch")
    shared = blocks.landed(found.join(several, "sketch"), "near-sketches")
    short = F.transform("sketches", lambda x: F.pmod(x, F.lit((1 << 31) - 1)).cast("int"))
    bags = texts.filter("bag IS NOT NULL").groupBy("doc_id").agg(F.max_by(F.struct("bag", short.alias("sketches")), "h1").alias("of")).select("doc_id", "of.*")
    bags = blocks.landed(bags, "near-bags")

    links = spark.createDataFrame([], "a long, b long")
    pairs, worth = blocks.landed(first_pairs(shared, least), "near-pairs"), True
    while worth:
        new = blocks.decided(spark, lambda: verified(pairs, rows, least), "near-links")
        worth = new.count() > WORTH * pairs.count()
        links = blocks.decided(spark, lambda: components(links.unionByName(new)).select(F.col("node").alias("a"), F.col("root").alias("b")), "near-stars")
        # Close texts share many sketches, so a quarter of them is enough to find a close one for most.
        met = shared.filter("sketch % 4 = 0") if worth else shared
        pairs = blocks.decided(spark, lambda: remaining_pairs(grouped(met, links), bags, least, closest=worth), "near-pairs")
    links = links.unionByName(blocks.decided(spark, lambda: verified(pairs, rows, least).unionByName(same_id), "near-links"))
    return one.join(components(links).withColumnRenamed("node", "first"), "first", "left").select("doc_id", F.coalesce("root", "first").alias("group_id"))


def grouped(shared: DataFrame, stars: DataFrame) -> DataFrame:
    """Documents by sketch with the group (``root``) that they belong to so far and its size; ``stars`` links each joined document to its root."""
    sizes = stars.groupBy(F.col("b").alias("root")).agg(F.count("*").alias("size"))
    roots = stars.select(F.col("a").alias("doc_id"), F.col("b").alias("root")).join(sizes, "root")
    return shared.join(roots, "doc_id", "left").withColumns({"root": F.coalesce("root", "doc_id"), "size": F.coalesce("size", F.lit(1))})


def first_pairs(shared: DataFrame, least: float) -> DataFrame:
    """At most one pair (a, b) for each document ``b``: the smallest id that shares a sketch and is not too short or too long."""
    first = F.min(F.struct(F.col("doc_id").alias("a"), F.col("n_words").alias("n")))
    met = shared.join(shared.groupBy("sketch").agg(first.alias("of")).select("sketch", "of.*"), "sketch")
    met = met.filter((F.col("doc_id") != F.col("a")) & (F.least("n", "n_words") >= least * F.greatest("n", "n_words")))
    return met.groupBy(F.col("doc_id").alias("b")).agg(F.min("a").alias("a"))


def meetings(shared: DataFrame) -> DataFrame:
    """Where documents of different groups that share a sketch meet: (place, home, guest, doc_id, n_words, root, is_home, is_guest).

    Documents of one sketch meet at its largest group, if at least half of
    that group has the sketch, else at the sketch itself.  So documents that
    share many sketches with a group meet it once, and what meets at a group
    stays in proportion to its sketches.  Those outside the group visit all
    others.  Both sides are cut into parts, and each part of one meets each of
    the other.
    """
    of_group, of_sketch = Window.partitionBy("sketch", "root"), Window.partitionBy("sketch")
    # Among equally large groups a hash decides: sketches of the same documents choose the same group, others seldom do.
    main = F.max(F.struct("n", F.xxhash64("root").alias("h"), "root", "size")).over(of_sketch)
    rows = shared.repartition("sketch").withColumn("n", F.count("*").over(of_group)).withColumns({"main": main, "all": F.count("*").over(of_sketch)}).filter("all > main.n")
    place = F.when(F.col("main.n") * 2 >= F.col("main.size"), F.col("main.root")).otherwise(F.col("sketch"))
    rows = rows.select(place.alias("place"), "doc_id", "n_words", "root", (F.col("root") != F.col("main.root")).alias("visits")).distinct()

    here, number = Window.partitionBy("place"), F.xxhash64("doc_id")
    homes, guests = (F.greatest(F.ceil(n.over(here) / PART), F.lit(1)).cast("int") for n in (F.count("*"), F.count_if("visits")))
    rows = rows.withColumns({"homes": homes, "guests": guests})
    rows = rows.withColumns({"at_home": F.pmod(number, "homes").cast("int"), "as_guest": F.pmod(number, "guests").cast("int")})
    met_at_home = F.transform(F.sequence(F.lit(0), F.col("guests") - 1), lambda g: F.struct(F.col("at_home").alias("home"), g.alias("guest")))
    visited = F.transform(F.sequence(F.lit(0), F.col("homes") - 1), lambda h: F.struct(h.alias("home"), F.col("as_guest").alias("guest")))
    placed = rows.select("*", F.inline(F.when(F.col("visits"), F.array_union(met_at_home, visited)).otherwise(met_at_home)))
    is_home, is_guest = F.col("home") == F.col("at_home"), F.col("visits") & (F.col("guest") == F.col("as_guest"))
    return placed.select("place", "home", "guest", "doc_id", "n_words", "root", is_home.alias("is_home"), is_guest.alias("is_guest"))


def remaining_pairs(shared: DataFrame, bags: DataFrame, least: float, closest: bool) -> DataFrame:
    """The pairs (a, b) of different groups that share a sketch and may be similar: all, or the closest one of each document."""

    def compare(docs: pa.Table) -> pa.Table:
        return possible_pairs(docs, least, closest)

    found = meetings(shared).join(bags, "doc_id").groupBy("place", "home", "guest").applyInArrow(compare, "guest long, home long, share double")
    if closest:
        return found.groupBy(F.col("guest").alias("b")).agg(F.max_by("home", F.struct("share", "home")).alias("a"))
    return found.select(F.least("guest", "home").alias("a"), F.greatest("guest", "home").alias("b")).distinct()


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return group_near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
