"""Byte-level BPE against the tokenizer library on whole texts."""

import os
import random

import numpy as np

from tillsight.llm import byte_pairs

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = ["a", "b", " ", "  ", "\n", "'", "s", "'s", "ll", "é", "你", "!", "<|endoftext|>", "1", " the", "ing", "　", "😀", "\t", "aaaa", "<|", "\x85", "\x1c"]


def whole(tokenizer, text):
    return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4")


def test_joined_halves_equal_the_whole():
    tokenizer = byte_pairs.load_tokenizer(TOKENIZER)
    table, rng = byte_pairs.token_bytes(tokenizer), random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices(rng.sample(PIECES, rng.choice([3, 8, len(PIECES)])), k=rng.randint(1, 60)))
        parts = byte_pairs.halves(text, rng.randint(1, 12), ["<|endoftext|>"])
        assert "".join(parts) == text
        joined = whole(tokenizer, parts[0])
        for part in parts[1:]:
            joined = byte_pairs.join_encodings(joined, whole(tokenizer, part), lambda t: whole(tokenizer, t), table)
        assert joined.tolist() == whole(tokenizer, text).tolist(), text


def test_documents_are_encoded_as_a_whole_and_decoded_again(spark):
    rng = random.Random(2)
    texts = [None, "", "One two  three\n\n four <|endoftext|> it's", "é" * 900, "a" * 5000, "😀 " * 700, "same", "same"]
    texts += ["".join(rng.choices(PIECES, k=rng.randint(100, 2000))) for _ in range(20)]
    rows = [(None if i % 9 == 8 else i // 2, t, i) for i, t in enumerate(texts)]  # null and repeated ids
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids long").repartition(3)
    encoded = byte_pairs.encode_documents(docs, TOKENIZER, part_chars=300)
    found = byte_pairs.decode_documents(encoded, TOKENIZER).collect()
    tokenizer = byte_pairs.load_tokenizer(TOKENIZER)
    expected = [(i, whole(tokenizer, t or "").tobytes(), t or "") for i, t, _ in rows]
    key = lambda row: (row[0] is None, row[0] or 0, row[2])
    assert sorted(((r.doc_id, bytes(r.ids), r.text) for r in found), key=key) == sorted(expected, key=key)
    assert byte_pairs.encode_documents(docs.where("false"), TOKENIZER).count() == 0


def test_bytes_that_are_no_text_are_decoded_as_the_library_does(spark):
    tokenizer, rng = byte_pairs.load_tokenizer(TOKENIZER), random.Random(3)
    lists = [[rng.randrange(50257) if k % 2 else rng.randrange(100, 256) for k in range(30)] for _ in range(50)]
    rows = [(i, np.array(ids, "<u4").tobytes()) for i, ids in enumerate(lists)]
    found = byte_pairs.decode_documents(spark.createDataFrame(rows, "doc_id long, ids binary"), TOKENIZER)
    assert {r.doc_id: r.text for r in found.collect()} == {i: tokenizer.decode(ids, skip_special_tokens=False) for i, ids in enumerate(lists)}
