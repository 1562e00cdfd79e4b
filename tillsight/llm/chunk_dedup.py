"""Substring dedup by content-defined chunks.

A gear hash rolls over each text and cuts it where the hash of the last few
bytes has a given pattern. Cuts depend on the content alone, so an insertion
shifts text without changing the chunks after it. Chunks that an earlier
document has as well are found by their digest and cut out.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.tables import ids_and_texts, map_texts, stored

GEAR = np.random.default_rng(20).integers(0, 2**32, 256, np.uint32)
#: Bytes that the rolling hash remembers: twice for each doubling.
DOUBLINGS = 4


def chunk_ends(data: np.ndarray, mask_bits: int, min_bytes: int) -> list[int]:
    """Where the chunks of a UTF-8 text end, the last at its end.

    Cuts fall between characters, and chunks have ``min_bytes`` or more, save the last.
    """
    hashes = GEAR[data]
    for k in range(DOUBLINGS):
        longer = hashes.copy()
        longer[1 << k :] += hashes[: -(1 << k)] << np.uint32(1 << k)
        hashes = longer
    # The high bits of the remembered part mix all its bytes.
    cut = (hashes >> np.uint32((1 << DOUBLINGS) - mask_bits)) & np.uint32((1 << mask_bits) - 1) == 0
    cut[:-1] &= (data[1:] & 0xC0) != 0x80
    ends, last = [], 0
    for end in (np.flatnonzero(cut) + 1).tolist():
        if end - last >= min_bytes and len(data) - end > 0:
            ends.append(end)
            last = end
    return [*ends, len(data)]


def document_chunks(docs: DataFrame, mask_bits: int = 5, min_bytes: int = 32) -> DataFrame:
    """One row per chunk: doc_id, text_key, start, end (bytes) and its 128-bit digest as two numbers."""

    def start():
        def work(keys: list, texts: list) -> Iterable[dict]:
            rows = list(zip(*keys, texts, strict=True))
            for at in range(0, len(rows), 500):
                out: list[list] = [[], [], [], [], [], []]
                for doc_id, text_key, text in rows[at : at + 500]:
                    raw = text.encode()
                    if raw:
                        ends = chunk_ends(np.frombuffer(raw, np.uint8), mask_bits, min_bytes)
                        starts = [0, *ends[:-1]]
                        digests = [xxhash.xxh3_128_intdigest(raw[a:b]) for a, b in zip(starts, ends, strict=True)]
                        high, low = [(d >> 64) - 2**63 for d in digests], [d % 2**64 - 2**63 for d in digests]
                        same = [doc_id] * len(ends), [text_key] * len(ends)
                        for column, values in zip(out, (*same, starts, ends, high, low), strict=True):
                            column += values
                yield dict(zip(("doc_id", "text_key", "start", "end", "high", "low"), out, strict=True))

        return work

    return map_texts(docs, start, "doc_id long, text_key long, start int, end int, high long, low long")


def remove_repeats(docs: DataFrame, mask_bits: int = 5, min_bytes: int = 32, min_run_bytes: int = 64) -> DataFrame:
    """One row per document, without what earlier documents have as well.

    Returns doc_id, text (what is left), n_bytes, n_removed and n_spans. A
    chunk is removed when a document with a smaller id has it and the
    neighbouring chunks removed with it make ``min_run_bytes`` or more. Runs
    of any length go when they are the whole document, or reach its end with
    more than the last chunk, so exact copies leave nothing. Rows with equal
    ids lose nothing to each other, and rows without an id are returned whole.
    Null texts count as empty.
    """
    texts = ids_and_texts(docs).select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    chunks = stored(document_chunks(texts.where("doc_id is not null"), mask_bits, min_bytes), "chunks")
    repeated = (
        chunks.groupBy("high", "low")
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .where("first_id < last_id")
        .select("high", "low", "first_id")
    )
    # A span travels as one number, its start above its end: much less memory than a struct.
    span = F.shiftleft(F.col("start").cast("long"), 32) + F.col("end")
    spans = (
        chunks.join(repeated, ["high", "low"])
        .where(F.col("doc_id") > F.col("first_id"))
        .groupBy("doc_id", "text_key")
        .agg(F.sort_array(F.collect_set(span)).alias("spans"))  # equal rows have the same spans
    )

    def start():
        def work(keys: list, kept: list) -> Iterable[dict]:
            out: dict[str, list] = {n: [] for n in ("doc_id", "text", "n_bytes", "n_removed", "n_spans")}
            for doc_id, spans, text in zip(*keys, kept, strict=True):
                raw, runs = text.encode(), []
                for begin, end in (divmod(span, 2**32) for span in spans or ()):
                    if runs and runs[-1][1] == begin:
                        runs[-1][1:] = end, runs[-1][2] + 1
                    else:
                        runs.append([begin, end, 1])
                runs = [(a, b) for a, b, n in runs if b - a >= min_run_bytes or b == len(raw) and (a == 0 or n > 1)]
                edges = [0, *(x for run in runs for x in run), len(raw)]
                left = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                row = (doc_id, left.decode(), len(raw), len(raw) - len(left), len(runs))
                for name, value in zip(out, row, strict=True):
                    out[name].append(value)
            yield out

        return work

    joined = texts.join(spans, ["doc_id", "text_key"], "left").select("doc_id", "spans", "text")
    return map_texts(joined, start, "doc_id long, text string, n_bytes long, n_removed long, n_spans long")
