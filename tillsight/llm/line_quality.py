"""Quality rules over documents: word and repetition counts, and lines that a
host repeats across its documents.

A line that stands in many different documents of one host is page furniture
(menus, notices), not text. Lines are lower-cased, blanks are squeezed and
digits become 0; a 64-bit hash of that stands for the line. Per host and line
the distinct documents are counted (exact copies of a document count once).
Lines in more than a given share of the host's documents are removed, and a document of which too little is left
is rejected.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.tables import map_texts, sent_if_small, stored

SYMBOLS = b"#*$%&|<>"
DIGITS = re.compile(rb"[0-9]")


def repeated_words(words: list[bytes], size: int = 3) -> int:
    """Words inside any ``size``-word window that occurs twice or more."""
    windows = list(zip(*(words[k:] for k in range(size)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    twice = np.fromiter((counts[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for k in range(size):
        covered[k : k + len(windows)] |= twice
    return int(covered.sum())


def document_lines(docs: DataFrame, host_col: str = "source") -> DataFrame:
    """Word and repetition counts per document, with its lines' hashes.

    Words are runs of anything but ASCII white space. ``lines`` holds the hash
    and number of words of each different line, counted with its repeats.
    Null texts have no words; a null host is a host of its own.
    """

    def start():
        def work(keys: list, texts: list) -> Iterable[dict]:
            ids, hosts = keys
            out: dict[str, list] = {n: [] for n in FIELDS}
            for doc_id, host, text in zip(ids, hosts, texts, strict=True):
                raw = text.encode()
                words = raw.split()
                chars = len(text) - sum(map(raw.count, (b" ", b"\t", b"\n", b"\v", b"\f", b"\r")))
                seen, repeats, hashes = set(), 0, {}
                for line in raw.split(b"\n"):
                    parts = line.split()
                    if parts:
                        repeats += line in seen
                        seen.add(line)
                        key = xxhash.xxh3_64_intdigest(DIGITS.sub(b"0", b" ".join(parts).lower())) - 2**63
                        hashes[key] = hashes.get(key, 0) + len(parts)
                row = (doc_id, host, xxhash.xxh3_64_intdigest(raw) - 2**63, len(words), chars)
                row += (len(raw) - len(raw.translate(None, SYMBOLS)), repeats, repeated_words(words))
                row += ([{"line": k, "words": n} for k, n in hashes.items()],)
                for name, value in zip(FIELDS, row, strict=True):
                    out[name].append(value)
            yield out

        return work

    rows = docs.select(
        F.col("doc_id").cast("long"),
        F.col(host_col).cast("string").alias("host"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
    )
    kinds = ("long", "string", *["long"] * 6, "array<struct<line:long,words:long>>")
    return map_texts(rows, start, ", ".join(f"{n} {k}" for n, k in zip(FIELDS, kinds, strict=True)))


FIELDS = ("doc_id", "host", "digest", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lines")


def judge_documents(
    docs: DataFrame,
    host_col: str = "source",
    min_words: int = 50,
    max_repeat_share: float = 0.5,
    line_share: float = 0.05,
    line_limit: int = 5,
    min_left_share: float = 0.3,
) -> DataFrame:
    """One row per document with its counts and whether to keep it.

    ``base_failed``: fewer than ``min_words`` words, or over
    ``max_repeat_share`` of them in repeated three-word windows. Otherwise a
    document is kept unless removing the lines that over ``line_share`` of
    its host's different documents carry, and over ``line_limit`` of them,
    leaves less than ``min_left_share`` of its words. Every row is judged by
    itself, whatever ids repeat. An empty table gives an empty table.
    """
    table = stored(document_lines(docs, host_col).withColumn("row", F.monotonically_increasing_id()), "document-lines")
    lines = table.select("row", "host", "digest", F.explode("lines").alias("l")).select("row", "host", "digest", "l.*")
    sizes = table.select(F.col("host").alias("sized_host"), "digest").distinct().groupBy("sized_host").agg(F.count("*").alias("host_documents"))
    common = (
        lines.groupBy("host", "line", "digest")
        .agg(F.lit(1).alias("one"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("documents"))
        .where(F.col("documents") > line_limit)
        .join(sent_if_small(stored(sizes, "host-sizes")), F.col("host").eqNullSafe(F.col("sized_host")))
        .where(F.col("documents") > line_share * F.col("host_documents"))
        .select(F.col("host").alias("common_host"), F.col("line").alias("common_line"))
    )
    removed = (
        lines.join(common, F.col("host").eqNullSafe(F.col("common_host")) & (F.col("line") == F.col("common_line")))
        .groupBy(F.col("row").alias("removed_row"))
        .agg(F.sum("words").alias("n_common_words"))
    )
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeat_share * F.col("n_words"))
    common_words = F.coalesce("n_common_words", F.lit(0))
    enough = F.col("n_words") - common_words >= min_left_share * F.col("n_words")
    return table.join(removed, F.col("row") == F.col("removed_row"), "left").select(
        *[c for c in FIELDS if c not in ("host", "digest", "lines")],
        common_words.alias("n_common_words"),
        failed.alias("base_failed"),
        (~failed & enough).alias("kept"),
    )
