"""Near-duplicate groups against the alignment of all pairs, on made-up texts."""

import random

import numpy as np

from kursbook.llm import near_duplicates

SCHEMA = "doc_id long, text string"


def aligned(a, b):
    """Longest common subsequence of two word lists, row by row."""
    row = np.zeros(len(b) + 1, int)
    other = np.array(b)
    for word in a:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], np.where(other == word, row[:-1] + 1, 0)))
    return int(row[-1])


def changed(r, words, n):
    """The text with ``n`` words replaced by new ones."""
    out = list(words)
    for i in r.sample(range(len(words)), n):
        out[i] = f"n{r.randrange(10**9)}"
    return out


def test_groups_equal_the_alignment_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART", 16)
    r = random.Random(11)
    vocabulary = [f"w{i}" for i in range(3000)]
    passage = r.choices(vocabulary, k=30)
    texts = []
    for size, copies in ((100, 60), (60, 12), (250, 8), (40, 5)):
        base = r.choices(vocabulary, k=size)
        texts += [base] + [changed(r, base, r.randint(0, size // 8)) for _ in range(copies)]
    texts += [r.choices(vocabulary, k=20) + passage + r.choices(vocabulary, k=r.randint(5, 40)) for _ in range(60)]
    texts += [passage, passage + ["end"], texts[0] * 2, texts[0][:70], ["a"], ["a"], [], []]
    r.shuffle(texts)
    root = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            longest = max(len(texts[a]), len(texts[b]))
            if min(len(texts[a]), len(texts[b])) >= 0.8 * longest and (texts[a] == texts[b] or longest >= 5 and aligned(texts[a], texts[b]) >= 0.8 * longest):
                low, high = sorted((root[a], root[b]))
                root = [low if x == high else x for x in root]
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], SCHEMA).repartition(4)
    assert dict(near_duplicates.group_near_duplicates(frame).collect()) == dict(enumerate(root))


def test_word_counts_survive_packing():
    r = np.random.default_rng(3)
    for n in (1, 5, 300, near_duplicates.BINS, near_duplicates.BINS + 1, 100_000):
        for bins in (r.integers(0, near_duplicates.BINS, n), np.full(n, near_duplicates.BINS - 1)):
            assert (near_duplicates.unpacked_counts(near_duplicates.packed_counts(bins)) == np.bincount(bins, minlength=near_duplicates.BINS)).all()


def test_most_pairs_at_the_threshold_are_found(spark):
    r = random.Random(12)
    rows = []
    for i in range(400):
        words = [f"w{r.randrange(10**6)}" for _ in range(r.choice([100, 300]))]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(changed(r, words, len(words) // 5)))]
    groups = dict(near_duplicates.group_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect())
    assert sum(groups[2 * i + 1] == 2 * i for i in range(400)) >= 360


def test_repeated_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(4, text), (4, "another text that has the same id"), (9, f"{text} more"), (None, text), (None, None), (2, "another text that has the same id")]
    groups = sorted(near_duplicates.group_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect(), key=str)
    assert sorted((r.doc_id or 0, r.group_id or 0) for r in groups) == [(0, 0), (0, 0), (2, 2), (4, 2), (4, 2), (9, 2)]


def test_word_counts_are_shuffled_once_for_all_rounds(spark, monkeypatch, capsys):
    remaining, plans = near_duplicates.remaining_pairs, []

    def seen(shared, bags, *rest, **options):
        capsys.readouterr()
        bags.explain()
        plans.append(capsys.readouterr().out)
        return remaining(shared, bags, *rest, **options)

    monkeypatch.setattr(near_duplicates, "remaining_pairs", seen)
    words = [f"w{i}" for i in range(60)]
    frame = spark.createDataFrame([(i, " ".join(words[i:] + words[:i])) for i in range(4)], SCHEMA)
    assert near_duplicates.group_near_duplicates(frame).count() == 4
    assert plans and all("Scan parquet" in plan and "Exchange" not in plan for plan in plans)


def test_documents_that_share_many_sketches_with_a_group_meet_it_once(spark):
    sketches = range(1000, 1084)
    rows = [(s, doc, 100, 0, 30) for s in sketches for doc in range(30) if (doc + s) % 5] + [(s, 99, 100, 99, 1) for s in sketches]
    met = near_duplicates.meetings(spark.createDataFrame(rows, "sketch long, doc_id long, n_words long, root long, size long")).collect()
    assert sorted(r.doc_id for r in met) == [*range(30), 99]
    assert all(r.is_home for r in met) and [r.doc_id for r in met if r.is_guest] == [99]


def test_every_guest_meets_every_home_across_parts(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART", 4)
    rows = [(7, doc, 100, 0 if doc < 20 else doc, 20 if doc < 20 else 1) for doc in range(35)]
    met = near_duplicates.meetings(spark.createDataFrame(rows, "sketch long, doc_id long, n_words long, root long, size long")).collect()
    parts = {}
    for r in met:
        guests, homes = parts.setdefault((r.home, r.guest), ([], []))
        guests += [r.doc_id] * r.is_guest
        homes += [r.doc_id] * r.is_home
    pairs = sorted((g, h) for guests, homes in parts.values() for g in guests for h in homes)
    assert pairs == [(g, h) for g in range(20, 35) for h in range(35)]


def test_links_are_joined_within_and_across_tasks(spark, monkeypatch):
    r = random.Random(13)
    links = [(r.randrange(400), r.randrange(400)) for _ in range(180)] + [(i, i + 1) for i in range(500, 560)]
    root = {node: node for link in links for node in link}
    for a, b in links:
        low, high = sorted((root[a], root[b]))
        root = {node: low if of == high else of for node, of in root.items()}
    frame = spark.createDataFrame(links, "a long, b long").repartition(6)
    for most in (1000, 50):
        monkeypatch.setattr(near_duplicates, "LINKS", most)
        assert sorted(map(tuple, near_duplicates.components(frame).collect())) == sorted(root.items())
