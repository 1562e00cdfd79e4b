import os
import zlib

import numpy as np
import pytest

from tillsight.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_every_token_is_packed_once_without_gaps(spark):
    from tokenizers import Tokenizer

    texts = [None, "", "One, two. THREE", "É́ ça — naïve?!", "x" * 400, "a b\tc d\n" * 40, "same text", "same text", "J̌ İ Σς it's 5.,"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = packing.pack_documents(docs, TOKENIZER, max_tokens=32).collect()
    tokenizer, expected = Tokenizer.from_file(TOKENIZER), {}
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for piece, at in enumerate(range(0, len(ids), 32)):
            part = ids[at : at + 32]
            expected[i, piece] = (at, len(part), zlib.crc32(part.tobytes()))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected
    places = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert places.get(r.sequence_id, 0) == r.offset
        places[r.sequence_id] = r.offset + r.length
    assert max(places.values()) <= 32
    assert packing.pack_documents(docs.where("false"), TOKENIZER).count() == 0


@pytest.mark.parametrize("n", [0, 1, 300, 60_000])
def test_fillings_cover_all_pieces_in_nearly_the_fewest_sequences(n):
    size, rng = 64, np.random.default_rng(4)
    counts = np.zeros(size + 1, np.int64)
    np.add.at(counts, rng.integers(1, size + 1, n), 1)
    plan = packing.plan_fillings(counts, size)
    placed = np.zeros_like(counts)
    for times, filling in plan:
        assert sum(length * n for length, n in filling.items()) <= size
        for length, n in filling.items():
            placed[length] += n * times
    assert (placed == counts).all()
    # Pieces of over half a sequence need one each.
    fewest = max((counts * np.arange(size + 1)).sum() / size, counts[size // 2 + 1 :].sum())
    assert sum(times for times, _ in plan) <= 1.005 * fewest + 5
