"""License scans by diagonal voting.

Rolling word k-grams of every document are joined to the positions at which
license notices have them. Each hit votes for a diagonal: its position in the
document less its position in the notice. Diagonals next to each other are
merged, which bridges inserted and dropped words, and a span counts when
enough of the notice's k-grams are found on its diagonals.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.tables import ids_and_texts, map_texts

#: Phrases that name a license by themselves: every place counts.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Notices by which a license is recognised even if a few words differ.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "this work is licensed under the gnu general public license version 3": "gpl-3",
    "under the terms of the gnu general public license as published by the free software foundation": "gpl",
    "under the terms of the gnu lesser general public license": "lgpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under a creative commons attribution 4 0 international license": "cc-by",
    "gnu general public license version 3": "gpl-3",
    "gnu general public license version 2": "gpl-2",
    "gnu lesser general public license version": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license version 2 0": "mpl",
    "spdx license identifier mit": "mit",
    "spdx license identifier apache 2 0": "apache-2",
    "spdx license identifier gpl 2 0": "gpl-2",
    "spdx license identifier gpl 3 0": "gpl-3",
    "spdx license identifier lgpl": "lgpl",
    "spdx license identifier mpl 2 0": "mpl",
    "spdx license identifier bsd 2 clause": "bsd",
    "spdx license identifier bsd 3 clause": "bsd",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
#: Notices of so few k-grams must be found whole: one word may tell two licenses apart.
SHORT_NOTICE = 4
#: ASCII letters in lower case; every other ASCII character but digits parts words.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256)
)


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split()


def _grams(words: list[bytes], ids: dict[bytes, int], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and numbers of the k-grams made of known words only."""
    codes = np.fromiter(map(ids.get, words, [-1] * len(words)), np.int64, len(words))
    if len(codes) < k:
        return codes[:0], codes[:0]
    n = len(codes) - k + 1
    grams, known = np.zeros(n, np.int64), np.ones(n, bool)
    for j in range(k):
        grams = grams * len(ids) + codes[j : j + n]
        known &= codes[j : j + n] >= 0
    at = np.flatnonzero(known)
    return at, grams[at]


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    k: int = 3,
    max_shift: int = 3,
    min_found: float = 0.7,
) -> DataFrame:
    """One row per document with the licenses named in it.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the
    places where the words of one of ``phrases`` (``k`` words or more) stand
    next to each other; ``labels`` adds the ``notices`` of which at least
    ``min_found`` (all, of short ones) is found on diagonals at most ``max_shift`` apart. ``score``
    is the largest share found of any phrase or notice. Null and empty texts
    have no words and no labels. Rows with equal ids are separate documents.
    """
    templates = [(t.encode().split(), label, exact) for d, exact in ((phrases, True), (notices, False)) for t, label in d.items()]
    ids = {w: i for i, w in enumerate(sorted({w for t, _, _ in templates for w in t}))}
    places = [
        (number, int(at), int(gram), len(words) - k + 1, label, exact)
        for number, (words, label, exact) in enumerate(templates)
        for at, gram in zip(*_grams(words, ids, k), strict=True)
    ]

    def start():
        def work(doc_ids: list, texts: list) -> Iterable[dict]:
            counts, hits = [], []
            for text in texts:
                words = words_of(text)
                at, grams = _grams(words, ids, k)
                counts.append(len(words))
                hits.append([{"at": a, "gram": g} for a, g in zip(at.tolist(), grams.tolist(), strict=True)])
            yield {"doc_id": doc_ids, "n_words": counts, "hits": hits}

        return work

    # The place table is as small as the notices given; Spark sends it to every task.
    notice_places = F.broadcast(
        docs.sparkSession.createDataFrame(
            places, "template int, template_at int, gram long, grams int, label string, exact boolean"
        )
    )
    scanned = map_texts(ids_and_texts(docs), start, "doc_id long, n_words long, hits array<struct<at:long,gram:long>>")
    scanned = scanned.withColumn("row", F.monotonically_increasing_id())
    votes = (
        scanned.select("row", "doc_id", "n_words", F.explode_outer("hits").alias("hit"))
        .select("row", "doc_id", "n_words", "hit.at", "hit.gram")
        .join(notice_places, "gram", "left")
        .groupBy("row", "doc_id", "n_words", "template", "grams", "label", "exact", (F.col("at") - F.col("template_at")).alias("diagonal"))
        .agg(F.bit_or(F.expr("shiftleft(1L, template_at)")).alias("found"))
    )
    by_template = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(by_template) > max_shift
    full = F.when(F.col("exact") & (F.bit_count("found") == F.col("grams")), F.col("diagonal"))
    spans = (
        votes.withColumn("span", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(by_template))
        .groupBy("row", "doc_id", "n_words", "template", "grams", "label", "span")
        .agg(
            F.count(full).alias("n_full"),
            F.min(full).alias("first_full"),
            F.max(full).alias("last_full"),
            (F.bit_count(F.bit_or("found")) / F.col("grams")).alias("share"),
            F.first("exact").alias("exact"),
        )
    )
    base = F.when(F.col("n_full") > 0, F.col("label"))
    enough = F.col("share") >= F.when(F.col("grams") <= SHORT_NOTICE, 1.0).otherwise(min_found)
    added = F.when(~F.col("exact") & enough, F.col("label"))
    listed = lambda *sets: F.array_join(F.array_sort(F.array_distinct(F.concat(*sets))), ",")
    return (
        spans.groupBy("row", "doc_id", "n_words")
        .agg(
            F.sum("n_full").alias("n_base"),
            F.min("first_full").alias("first_word"),
            F.max("last_full").alias("last_word"),
            F.collect_set(base).alias("base_set"),
            F.collect_set(added).alias("added_set"),
            F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
        )
        .select(
            "doc_id",
            "n_words",
            "n_base",
            "first_word",
            "last_word",
            listed("base_set").alias("base_labels"),
            listed("base_set", "added_set").alias("labels"),
            "score",
        )
    )
