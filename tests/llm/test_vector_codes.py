"""Vector codes against the same calculation without pivots or tasks."""

import math
from collections import defaultdict

import numpy as np

from tillsight.llm import vector_codes


def expected(rows, parts, entries, rounds, width):
    kept = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    whole = {i: [math.floor(1024 * x) for x in v] + [0] * (width - len(v)) for i, v, _ in kept}
    size = width // parts
    cut = {i: [v[k * size : (k + 1) * size] for k in range(parts)] for i, v in whole.items()}
    books = [[cut[i][k] for i in sorted(cut)[:entries]] for k in range(parts)]
    gap = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda part, book: min((gap(part, e), j) for j, e in enumerate(book))
    for _ in range(rounds):
        for k, book in enumerate(books):
            members = defaultdict(list)
            for p in cut.values():
                members[nearest(p[k], book)[1]].append(p[k])
            for j, m in members.items():
                book[j] = [sum(x) // len(m) for x in zip(*m, strict=True)]
    codes, labels = {}, defaultdict(int)
    for i, _, label in kept:
        found = [nearest(p, book) for p, book in zip(cut[i], books, strict=True)]
        codes[i] = "".join(f"{j:02x}" for _, j in found), sum(d for d, _ in found), label
        labels[label] += codes[i][1]
    return {i: (code, error, labels[label]) for i, (code, error, label) in codes.items()}, books


def test_codes_equal_a_search_of_every_entry(spark):
    rng = np.random.default_rng(8)
    vectors = [(i, rng.normal(0, 0.2, 12).round(2).tolist(), int(i % 5) if i % 7 else None) for i in range(400)]
    vectors += [(i, [0.25] * 12, 1) for i in range(400, 460)]  # copies and ties
    vectors += [(500, None, 1), (501, [None] * 12, 1), (502, [math.nan] * 12, 1), (503, [math.inf] * 12, 1), (-3, [1e30, -1e-9], 2)]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").repartition(5)
    codes, books = vector_codes.encode_vectors(frame.withColumn("id", frame.label), entries=20, rounds=3)
    plain = [(i, v and [None if x is None else float(np.float32(x)) for x in v], g) for i, v, g in vectors]
    plain[-1] = (-3, [2**26 / 1024, float(np.float32(-1e-9))], 2)  # the largest value there is
    want, want_books = expected(plain, 4, 20, 3, 12)
    assert {r.vec_id: (r.code, r.error, r.label_error) for r in codes.collect()} == want
    assert [b.tolist() for b in books] == want_books


def test_repeated_ids_and_empty_tables(spark):
    rows = [(1, [0.5, 1.0], None), (1, [0.5, 1.0], None), (None, [], 3)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    codes, books = vector_codes.encode_vectors(frame, parts=2)
    assert sorted((r.vec_id or 0, r.code, r.error) for r in codes.collect()) == [(0, "0202", 0), (1, "0000", 0), (1, "0000", 0)]
    codes, books = vector_codes.encode_vectors(frame.where("false"))
    assert codes.count() == 0 and books == []
