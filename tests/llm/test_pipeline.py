"""Stages of the corpus pipeline on small made-up documents."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts], SCHEMA)


def words(seed, n=80):
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(10**6)}" for _ in range(n))


def test_one_of_each_group_stays_also_without_ids(spark):
    texts = [(3, words(1)), (3, words(1)), (5, words(1) + " more"), (None, words(1)), (None, words(2)), (None, words(2)), (None, None), (8, words(3)), (9, ""), (10, None)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, made(spark, texts), "").collect()
    assert sorted(((r.doc_id or 0), r.text or "") for r in kept) == sorted([(3, words(1)), (0, words(2)), (0, ""), (8, words(3)), (9, "")])


def test_shared_lines_go_and_lengths_follow(spark):
    line = "this line is in all of the documents"
    docs = made(spark, [(i, f"{line}\nown text {i}") for i in range(4)] + [(None, line), (7, None)])
    rows = {r.doc_id: r for r in corpus_pipeline.cut_shared_lines(spark, docs, "").collect()}
    assert [rows[i].text for i in range(3)] == ["own text 0", "own text 1", "own text 2"] and line in rows[3].text
    assert all(r.n_chars == len(r.text) for r in rows.values()) and rows[7].text == ""


def test_leaks_are_dropped(spark, tmp_path):
    spark.createDataFrame([(1, words(5, 40))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = made(spark, [(1, f"{words(6)} {words(5, 40)} {words(7)}"), (2, words(8)), (None, words(9)), (3, None)])
    assert sorted(r.doc_id or 0 for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()) == [0, 2, 3]


def test_the_whole_pipeline_keeps_every_token_once(spark, sf_small):
    pieces = corpus_pipeline.run(spark, sf_small).toPandas()
    whole = pieces.groupby("doc_id").agg(n=("length", "sum"), of=("doc_tokens", "first"))
    assert len(whole) > 20 and (whole.n == whole.of).all()
