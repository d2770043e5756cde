"""Token files against the tokenizers library and plain Huffman codes, on small made-up texts."""

import heapq
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from kursbook.llm import token_files, tokens
from kursbook.llm.token_files import HuffmanCode, code_lengths


def huffman_cost(counts):
    heap, total = list(counts), 0
    heapq.heapify(heap)
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        total += both
        heapq.heappush(heap, both)
    return total


def test_code_lengths_are_best_and_limited():
    r = random.Random(1)
    for n in (2, 3, 7, 50, 300):
        counts = np.array([int(2 ** r.uniform(0, 30)) for _ in range(n)])
        free = code_lengths(counts, 24 if n > 7 else 30)
        assert int((free * counts).sum()) == huffman_cost(counts.tolist()) or free.max() == 24
        tight = code_lengths(counts, 9)
        assert tight.max() <= 9 and sum(2.0**-x for x in tight.tolist()) == 1
        assert (tight * counts).sum() >= (free * counts).sum()
    # Two bits suffice for four symbols, however unequal they are.
    assert code_lengths(np.array([1, 10, 100, 1000]), 2).tolist() == [2, 2, 2, 2]
    assert code_lengths(np.array([5]), 8).tolist() == [1]


@pytest.mark.parametrize("n", [1, 511, 512, 513, 40_000])
def test_bits_decode_from_any_checkpoint(n):
    r = np.random.Generator(np.random.PCG64(n))
    ids = np.minimum(r.geometric(0.01, n) * 37, 60_000).astype(np.uint16)
    used, counts = np.unique(ids, return_counts=True)
    code = HuffmanCode(used, code_lengths(counts, 12))
    bits, checkpoints = code.encode(ids)
    assert (code.decode(bits, checkpoints, n) == ids).all()
    last = len(checkpoints) - 1
    assert (code.decode(bits, checkpoints[last:], n - 512 * last) == ids[512 * last :]).all()


@pytest.fixture(scope="module")
def texts():
    r = random.Random(5)
    words = ["".join(r.choices("abcdeéß漢", k=r.randint(1, 6))) for _ in range(300)]
    out = [" ".join(r.choices(words, k=r.randint(0, 80))) for _ in range(60)]
    return out + [None, "", " \n", "A<|endoftext|>b", " ".join(r.choices(words, k=30_000)), out[3], out[3]]


def test_files_hold_every_document_in_order(spark, texts, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK", 5_000)
    rows = [(i * 3 % 67, t, 1, "x") for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, start int, ids string").repartition(4)
    token_files.write_token_file(frame, f"{tmp_path}/tokens")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want, stream = [], []
    for doc, text, *_ in sorted(rows, key=lambda x: x[0]):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        want.append((doc, len(stream), ids))
        stream += ids
    got = token_files.read_documents(spark, f"{tmp_path}/tokens").orderBy("start").collect()
    assert [(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in got] == want
    for start, n in ((0, 1), (700, 9_000), (len(stream) - 5, 50)):
        pieces = token_files.read_tokens(spark, f"{tmp_path}/tokens", start, n).orderBy("start").collect()
        assert np.concatenate([np.frombuffer(p.ids, "<u4") for p in pieces]).tolist() == stream[start : start + n]
        assert pieces[0].start == start


def test_repeated_and_missing_ids_and_empty_tables(spark, tmp_path):
    frame = spark.createDataFrame([(7, "b"), (None, "a"), (7, "b"), (None, None), (7, "c")], "doc_id long, text string")
    token_files.write_token_file(frame, f"{tmp_path}/odd")
    got = token_files.read_documents(spark, f"{tmp_path}/odd").orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, None, 7, 7, 7]
    assert sorted(len(r.ids) for r in got) == [4, 8, 8, 8, 8]
    token_files.write_token_file(frame.limit(0), f"{tmp_path}/empty")
    assert token_files.read_documents(spark, f"{tmp_path}/empty").count() == 0


def test_a_worker_keeps_no_more_words_than_it_may(monkeypatch):
    monkeypatch.setattr(tokens, "MOST_WORDS", 50)
    monkeypatch.setattr(tokens, "MOST_MISSED", 300)
    content, r = tokens.word_tokenizer(), random.Random(3)
    words, plain = tokens.WordIds(content), Tokenizer.from_str(content)
    for _ in range(5):
        # Made-up words, most of them new to every text.
        text = " ".join("".join(r.choices("abcdeé9-", k=5)) + r.choice(["", ",", "."]) for _ in range(200))
        assert np.frombuffer(words.encode(text.encode()), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
        assert len(words) <= 50
