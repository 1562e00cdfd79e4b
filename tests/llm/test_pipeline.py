"""Pipeline stages on made-up documents without an id or with a repeated one."""

import random

import corpus_pipeline


def words_of(rng, n):
    return ["".join(rng.choices("aeioulnrst", k=rng.randint(3, 7))) for _ in range(n)]


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, n_chars long").repartition(3)


def test_toxic_documents_go_whatever_their_id(spark, scratch_dir):
    rng = random.Random(3)
    words = words_of(rng, 300)
    text = lambda *more: " ".join(rng.sample(words, 30) + list(more) + rng.sample(words, 10))
    rows = [(i, text("grumbleton") if i % 4 == 0 else text(), 0) for i in range(300)]
    rows += [(i, text("grumbleton"), 0) for i in (None, None, 500, 500)] + [(None, "clean one", 0), (500, "clean two", 0)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    left = corpus_pipeline.drop_toxic(spark, documents(spark, rows), scratch_dir)
    assert left.columns == ["doc_id", "text", "n_chars"]
    found = [(r.doc_id, r.text) for r in left.collect()]
    assert len(found) == 225 + 2 and {(None, "clean one"), (500, "clean two")} <= set(found)
    assert not any("grumbleton" in t for _, t in found)


def test_one_near_duplicate_stays_whatever_their_ids(spark, scratch_dir):
    rng = random.Random(4)
    a, b, c = (" ".join(words_of(rng, 60)) for _ in range(3))
    rows = [(7, a, 0), (7, a, 0), (3, f"{a} more", 0), (None, a, 0), (None, b, 0), (None, b, 0), (7, c, 0), (None, None, 0)]
    left = corpus_pipeline.keep_one_of_near_duplicates(spark, documents(spark, rows), scratch_dir).collect()
    assert {(r.doc_id, r.text) for r in left} == {(3, f"{a} more"), (None, b), (7, c), (None, None)} and len(left) == 4


def test_benchmark_items_and_secrets_are_seen_whatever_the_id(spark, scratch_dir):
    rng = random.Random(5)
    item, clean = (" ".join(words_of(rng, 40)) for _ in range(2))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    rows = [(None, item, 0), (2, item, 0), (2, clean, 0), (None, clean, 0)]
    left = corpus_pipeline.drop_contaminated(spark, documents(spark, rows), scratch_dir).collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == [(0, clean), (2, clean)]
    # A credential made up for the test.
    rows = [(i, f"token=abcdef0123 {k}", 0) for k, i in enumerate((None, None, 4, 4, 4))]
    masked = corpus_pipeline.mask_secrets(spark, documents(spark, rows), scratch_dir).collect()
    assert sorted((r.text, r.doc_id, r.n_chars) for r in masked) == [(f"[secret] {k}", i, 10) for k, i in enumerate((None, None, 4, 4, 4))]
