"""Periodic runs against a comparison of all words at all lags, on small made-up texts."""

import random

import pytest

from kursbook.llm.periodic_runs import collapse_runs, run_digests


def all_runs(words, least=12):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = q
        while i < len(words):
            begin = i
            while i < len(words) and words[i] == words[i - q]:
                i += 1
            if i - begin + q >= max(least, 2 * q):
                found.setdefault((begin - q, i - begin + q), q)
            i += 1
    return sorted((start, length, q) for (start, length), q in found.items())


def made_texts():
    r = random.Random(3)
    old, new = "a", "a b"
    while len(new) < 500:
        old, new = new, f"{new} {old}"
    texts = ["x " * 300, new, ("a b " * 20 + "c ") * 3, "", None, " \n\t", "one", "w" * 5000]
    for _ in range(200):
        words = r.choices("abcd"[: r.randint(1, 4)], k=r.randint(1, 90))
        at, period = r.randrange(len(words)), r.randint(1, 30)
        texts.append(r.choice([" ", "\n", " \t"]).join(words[:at] + [words[at:][i % min(period, len(words) - at)] for i in range(len(words))]))
    return texts + [texts[-1]] * 2


def test_runs_and_collapsed_texts_equal_brute_force(spark):
    texts = made_texts()
    frame = spark.createDataFrame([(i, t, "old", 1.5) for i, t in enumerate(texts)], "doc_id long, text string, runs string, n_words double").repartition(3)
    rows = collapse_runs(frame).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = (texts[row.doc_id] or "").split()
        want = all_runs(words)
        assert [tuple(x) for x in row.runs] == want
        gone = {i for start, length, q in want for i in range(start + q, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone) and row.n_words == len(words)
    assert collapse_runs(frame.limit(0)).count() == 0


def test_longest_run_wins_and_ties_go_to_the_first(spark):
    frame = spark.createDataFrame([(1, "a b c " * 4 + "x " * 12 + "y"), (2, "no run here"), (None, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in run_digests(frame).collect()}
    assert (rows[1].n_runs, rows[1].start, rows[1].length, rows[1].period, rows[1].exponent_milli) == (2, 0, 12, 3, 4000)
    assert rows[2].n_runs == 0 and rows[2].start is None and rows[2].runs_sha256 == rows[None].runs_sha256 is not None


def test_short_runs_are_refused(spark):
    with pytest.raises(ValueError):
        collapse_runs(spark.createDataFrame([("a",)], "text string"), least=5)
