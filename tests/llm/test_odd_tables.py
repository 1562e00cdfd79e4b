"""Repeated rows, one id with two texts, empty tables and clashing column names."""

import hashlib
import random
import string

import pytest

import corpus_pipeline
from tillsight.llm import chat, chunk_dedup, decontamination, jaccard, licenses, line_quality, secrets, toxicity

RNG = random.Random(11)
WORDS = ["".join(RNG.choices(string.ascii_lowercase, k=6)) for _ in range(4000)]
own = lambda n=80: " ".join(RNG.sample(WORDS, n))


def docs_of(spark, rows):
    """Documents with further columns named like those that the operators use themselves."""
    extra = "row long, digest long, given_id long, given long, unwanted_id long, masked_id long, spans string, text_key long, label int"
    return spark.createDataFrame([(i, t, "host", *[None] * 9) for i, t in rows], f"doc_id long, text string, source string, {extra}").repartition(3)


def test_chunks_of_repeated_ids(spark):
    passage, mine, other = own(), own(), own()
    rows = [(1, passage), (2, f"{passage} {mine}"), (2, f"{passage} {mine}"), (2, other), (None, passage)]
    found = chunk_dedup.remove_repeats(docs_of(spark, rows)).collect()
    second = [r for r in found if r.doc_id == 2]
    assert len(found) == 5 and all(r.n_spans == 1 and mine[40:] in r.text for r in second if mine[40:] in r.text)
    assert len([r for r in second if r.n_removed]) == 2
    assert [r.text for r in second if not r.n_removed] == [other]


def test_repeated_documents_are_judged_like_one(spark):
    menu = "home about contact " * 8
    text = lambda: f"{menu}\n{own(60)}"
    twice = text()
    rows = [(i, text()) for i in range(20)] + [(50, twice), (50, twice), (50, own())]
    found = line_quality.judge_documents(docs_of(spark, rows), max_repeat_share=1.0).collect()
    assert [(r.n_common_words, r.kept) for r in found if r.doc_id == 50 and r.n_words == 84] == [(24, True)] * 2
    assert len(found) == 23


def test_licenses_of_repeated_rows_and_short_notices(spark):
    texts = ["SPDX-License-Identifier: MIT", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007", "GNU Lesser General Public License, version 3"]
    rows = [(1, t) for t in texts] * 2 + [(1, "GNU General Public License, version 2")]
    found = licenses.scan_licenses(docs_of(spark, rows)).collect()
    assert sorted(r.labels for r in found) == ["gpl-2", "gpl-3", "gpl-3", "lgpl", "lgpl", "mit", "mit"]


def test_a_few_strings_do_not_make_a_word_random(spark):
    # A key made up for the test.
    rows = [(1, "see 8fJq2LrT0vXn5BzK7mWc3Yd1Hs"), (2, "see internationalisationofcounterrevolution")]
    found = {r.doc_id: r.n_random for r in secrets.scan_secrets(docs_of(spark, rows)).collect()}
    assert found[2] == 0


def test_empty_tables_give_empty_tables(spark):
    docs = docs_of(spark, [(1, "a")]).where("false")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    records = spark.createDataFrame([], "conv_id long, turn long, record string")
    for found in (
        chunk_dedup.remove_repeats(docs),
        line_quality.judge_documents(docs),
        licenses.scan_licenses(docs),
        secrets.scan_secrets(docs),
        toxicity.score_documents(docs, labels),
        decontamination.find_contaminated(docs, items),
        jaccard.near_duplicate_groups(docs),
        chat.read_back(chat.format_conversations(records, "conv_id", "turn")),
    ):
        assert found.count() == 0


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES[:-1]], ids=[n for n, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_clashing_columns(spark, scratch_dir, stage):
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, own(40))], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = docs_of(spark, [(1, own()), (2, own()), (2, own()), (None, None)])
    kept = stage(spark, docs, scratch_dir)
    assert kept.columns == docs.columns and sorted(kept.collect(), key=str) == sorted(docs.collect(), key=str)
    assert stage(spark, docs.where("false"), scratch_dir).count() == 0


@pytest.mark.parametrize("layout", ["turn", "messages"])
def test_turns_of_any_length_are_read(spark, layout):
    n = 25_000_000
    turn = lambda role: f"named_struct('role', '{role}', 'content', repeat('ab<', {n // 3}))"
    record = {"turn": turn("user"), "messages": f"named_struct('messages', array({turn('user')}, {turn('assistant')}))"}[layout]
    records = spark.range(1).selectExpr("id", "0 as turn", f"to_json({record}) as record")
    found = chat.read_back(chat.format_conversations(records, "id", "turn")).first()
    assert found.n_turns == (1 if layout == "turn" else 2)
    if layout == "messages":
        assert found.loss_sha256 == hashlib.sha256(b"ab<" * (n // 3)).hexdigest()


def test_records_that_cannot_be_read_are_listed(spark):
    records = ['{"role": "user", "text": "[{a}]"}', "no json", '{"other": 1}', None, '{"messages": "text"}']
    frame = spark.createDataFrame([(r,) for r in records], "record string")
    assert [r.record for r in chat.unreadable_records(frame).collect()] == ["no json", '{"other": 1}', '{"messages": "text"}']


def test_disguised_words_are_treated_alike_at_every_length(spark):
    text = lambda *more: " ".join([*RNG.sample(WORDS, 30), *more])
    texts = [text("grumbleton") if i % 4 == 0 else text() for i in range(300)]
    # One disguise, with plain letters around it, on either side of 24 characters.
    texts += [text(f"{'x' * k}-grumb1eton") for k in range(8, 20)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    rows = {r.doc_id: r.predicted for r in toxicity.score_documents(docs_of(spark, list(enumerate(texts))), labels).collect()}
    assert [rows[i] for i in range(300, 312)] == [1] * 12
