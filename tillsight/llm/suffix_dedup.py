"""Exact substring dedup: bytes that an earlier document has as well.

Two places match when ``LENGTH`` bytes from them on are equal. Sorting every
suffix of a corpus is out of reach, so suffixes are first narrowed down:

1. Every string of ``LENGTH`` bytes has an anchor, the piece of ``ANCHOR``
   bytes in it that hashes lowest. Equal strings have equal anchors, so only
   anchors that stand in two documents matter. About one byte in sixteen
   starts an anchor, and their hashes travel packed.
2. The text around the anchors that are left is dealt out by anchor, and each
   share is sorted by bucket-pointer refinement: suffixes start in buckets by
   their first eight bytes, and every bucket is refined by the bucket numbers
   found eight, sixteen and more bytes further on, so that each round uses the
   last one's numbers. After ``LENGTH`` bytes a bucket holds equal strings,
   and all but its least document lose them.

Anchors and surroundings that a batch of documents repeats are settled in the
batch, so a passage that many documents share makes one row per batch. A common
anchor may stand in ever new surroundings, too many for one task to sort. Those
are cut into their strings, which are dealt out by all their bytes.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.tables import ids_and_texts, map_texts, sent_if_small, stored

LENGTH, ANCHOR = 50, 20
#: Bytes of text whose anchors are counted in one task, or whose surroundings are sorted in one.
COUNTED_BYTES, SORTED_BYTES = 48_000_000, 6_000_000
BATCH_BYTES, BATCH_ROWS = 1_000_000, 100_000
#: Common anchors are sent to every task, so at most about this many count as common.
MAX_COMMON = 4_000_000
TABLE = np.random.default_rng(3).integers(0, 2**64, 256, np.uint64)
STEP = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)


def anchor_runs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of string starts that have one anchor, over texts laid end to end.

    Returns the first and last start of each run and the anchor's hash. Works
    through ``BATCH_BYTES`` starts at a time, where a run may end early.
    """
    found = []
    for at in range(0, max(len(data), 1), BATCH_BYTES):
        part = data[at : at + BATCH_BYTES + LENGTH - 1]
        first, last, hashes = _runs(part, np.clip(ends - at, 0, len(part)))
        found.append((first + at, last + at, hashes))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def _runs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """The runs of a few texts, or of a part of one."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    two = TABLE[data]
    power, parts = STEP, {}
    for size in (1, 2, 4, 8):
        parts[size] = two
        two, power = two[:-size] * power + two[size:], power * power
    hashes = two[: len(data) - ANCHOR + 1] * STEP + parts[4][16 : 16 + len(data) - ANCHOR + 1]
    hashes = (hashes ^ (hashes >> np.uint64(31))) * MIX
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    size = 1
    while size * 2 <= LENGTH - ANCHOR + 1:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    rest = LENGTH - ANCHOR + 1 - size
    least = np.minimum(least[: len(least) - rest], least[rest:])
    start_of = np.repeat(ends - np.diff(ends, prepend=0), np.diff(ends, prepend=0))
    whole = start_of[: len(least)] == start_of[LENGTH - 1 :]
    starts = np.flatnonzero(whole)
    least = least[starts]
    new = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (np.diff(starts) != 1)]) if len(starts) else starts
    last = np.r_[new[1:] - 1, len(starts) - 1] if len(starts) else new
    return starts[new], starts[last], hashes[(least[new] & np.uint64(0xFFFFFFFF)).astype(np.int64)]


def _batches(texts: list) -> Iterable[tuple[range, bytes, np.ndarray]]:
    """Which texts, their bytes laid end to end, and where each ends.

    A text longer than ``BATCH_BYTES`` stands alone, so that its runs are the
    same whatever texts come with it.
    """
    at, raws, size = 0, [], 0
    for i, text in enumerate(texts):
        raw = text.encode()
        if raws and size + len(raw) > BATCH_BYTES:
            yield range(at, i), b"".join(raws), np.cumsum([len(r) for r in raws])
            at, raws, size = i, [], 0
        raws.append(raw)
        size += len(raw)
    if raws:
        yield range(at, len(texts)), b"".join(raws), np.cumsum([len(r) for r in raws])


def _packed(part: np.ndarray, parts: int, **columns: np.ndarray) -> dict[str, list]:
    """Columns dealt out by ``part`` as binary values, one row for each."""
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    return {n: [c[order[a:b]].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)] for n, c in columns.items()}


def shared_anchors(texts: DataFrame, n_bytes: int, common_above: int) -> DataFrame:
    """doc_id and ``runs``: the packed numbers of its runs whose anchor another document has.

    Rows without doc_id list the ``common`` anchors, which start more than
    ``common_above`` runs, by the packed lower halves of their hashes, with the
    number of these runs. Texts with one doc_id share a list, so a text may be
    given runs that only another one needs.
    """
    common_above = max(common_above, n_bytes // 16 // MAX_COMMON)
    parts = max(1, -(-n_bytes // COUNTED_BYTES))

    def start():
        def work(ids: list, batch: list) -> Iterable[dict]:
            for some, data, ends in _batches(batch):
                first, _, hashes = anchor_runs(np.frombuffer(data, np.uint8), ends)
                doc = np.searchsorted(ends, first, "right")
                run = np.arange(len(first)) - np.searchsorted(doc, doc)
                doc = np.array(ids[some.start : some.stop], np.int64)[doc] if len(doc) else doc
                order = np.lexsort((doc, hashes))
                h, d = hashes[order], doc[order]
                edge = np.r_[True, h[1:] != h[:-1]] if len(h) else np.zeros(0, bool)
                group = np.cumsum(edge) - 1
                begin = np.flatnonzero(edge)
                several = d[begin] != d[np.r_[begin[1:], len(h)] - 1] if len(h) else np.zeros(0, bool)
                known = np.zeros(len(h), bool)
                known[order] = several[group]
                to = (hashes >> np.uint64(32)) % np.uint64(parts)
                ask, shared = ~known, h[begin][several]
                times = np.diff(begin, append=len(h))[several].astype(np.uint32)
                out = _packed(to[ask], parts, doc=doc[ask], run=run[ask].astype(np.uint32), hash=hashes[ask].astype(np.uint32))
                out |= _packed((shared >> np.uint64(32)) % np.uint64(parts), parts, shared=shared.astype(np.uint32), times=times)
                by_doc = doc[known].view(np.uint64) % np.uint64(parts)
                out |= _packed(by_doc, parts, known_doc=doc[known], known_run=run[known].astype(np.uint32))
                yield {"part": list(range(parts)), **out}

        return work

    kinds = {"doc": np.int64, "run": np.uint32, "hash": np.uint32, "shared": np.uint32, "times": np.uint32, "known_doc": np.int64, "known_run": np.uint32}

    def count(table: pa.Table) -> pa.Table:
        c = {n: np.frombuffer(b"".join(table[n].to_pylist()), kind) for n, kind in kinds.items()}
        order = np.lexsort((c["doc"], c["hash"]))
        h, d = c["hash"][order], c["doc"][order]
        begin = np.flatnonzero(np.r_[True, h[1:] != h[:-1]]) if len(h) else np.zeros(0, np.int64)
        several = h[begin][d[begin] != d[np.r_[begin[1:], len(h)] - 1]] if len(h) else h
        found = np.isin(c["hash"], np.concatenate([several, c["shared"]]))
        doc, run = np.concatenate([c["doc"][found], c["known_doc"]]), np.concatenate([c["run"][found], c["known_run"]])
        out = _packed(doc.view(np.uint64) % np.uint64(parts), parts, doc=doc, run=run)
        anchors, which = np.unique(np.concatenate([h[begin], c["shared"]]), return_inverse=True)
        times = np.bincount(which, np.concatenate([np.diff(begin, append=len(h)), c["times"]]), len(anchors))
        common = times > common_above
        columns = [pa.array(range(parts), pa.int32()), pa.array(out["doc"], pa.binary()), pa.array(out["run"], pa.binary())]
        columns += [pa.array([first, *[None] * (parts - 1)], kind) for first, kind in ((anchors[common].tobytes(), pa.binary()), (int(times[common].sum()), pa.int64()))]
        return pa.table(columns, names=["part", "doc", "run", "common", "n_common"])

    def gather(table: pa.Table) -> pa.Table:
        doc, run = (np.frombuffer(b"".join(table[n].to_pylist()), kinds[n]) for n in ("doc", "run"))
        order = np.lexsort((run, doc))
        doc, run = doc[order], run[order]
        new = np.r_[True, (doc[1:] != doc[:-1]) | (run[1:] != run[:-1])] if len(doc) else np.zeros(0, bool)
        doc, run = doc[new], run[new]
        ids, begin = np.unique(doc, return_index=True)
        runs = [r.tobytes() for r in np.split(run, begin[1:])] if len(ids) else []
        common = [(c, n) for c, n in zip(table["common"].to_pylist(), table["n_common"].to_pylist(), strict=True) if n]
        columns = [*ids.tolist(), *[None] * len(common)], [*runs, *[None] * len(common)], [*[None] * len(ids), *(c for c, _ in common)], [*[None] * len(ids), *(n for _, n in common)]
        kinds_out = pa.int64(), pa.binary(), pa.binary(), pa.int64()
        return pa.table([pa.array(*x) for x in zip(columns, kinds_out, strict=True)], names=["doc_id", "runs", "common", "n_common"])

    schema = "part int, " + ", ".join(f"{n} binary" for n in kinds)
    counted = map_texts(texts, start, schema).groupBy("part").applyInArrow(count, "part int, doc binary, run binary, common binary, n_common long")
    return counted.groupBy("part").applyInArrow(gather, "doc_id long, runs binary, common binary, n_common long")


def refine_buckets(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Numbers that are equal where ``LENGTH`` bytes of ``data`` from the starts on are.

    Needs ``LENGTH`` bytes after every start.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    first = np.lib.stride_tricks.sliding_window_view(padded, 8)[: len(data)]
    bucket = np.unique(np.ascontiguousarray(first).view(np.uint64).ravel(), return_inverse=True)[1]
    depth = 8
    while depth * 2 <= LENGTH:
        bucket = np.unique(bucket[:-depth] << 32 | bucket[depth:], return_inverse=True)[1]
        depth *= 2
    return np.unique(bucket[starts] << 32 | bucket[starts + LENGTH - depth], return_inverse=True)[1]


def repeated_spans(texts: DataFrame, shared: DataFrame, parts: int) -> DataFrame:
    """Spans (doc_id, version, start, end) of strings that also start in an earlier document."""
    packed = [r.common for r in shared.where("n_common > 0").select("common").toLocalIterator()]  # bounded by MAX_COMMON
    common = texts.sparkSession.sparkContext.broadcast(np.unique(np.frombuffer(b"".join(packed), np.uint32)))
    names = ("part", "doc_id", "version", "start", "end", "text", "anchor")

    def start():
        def strings(data: bytes, doc_id: int, runs: Iterable[tuple], seen: dict[bytes, int]) -> Iterable[tuple]:
            """Start, end, text and anchor of what is to be compared; no text where all of it is lost."""
            for a, b, anchor, is_common in runs:
                text = data[a:b]
                if seen.setdefault(text, doc_id) < doc_id:
                    yield a, b, b"", anchor
                elif not is_common:
                    yield a, b, text, anchor
                else:
                    for s in range(a, b - LENGTH + 1):
                        text = data[s : s + LENGTH]
                        settled = seen.setdefault(text, doc_id) < doc_id
                        yield s, s + LENGTH, b"" if settled else text, zlib.crc32(text) >> 1

        def work(keys: list, batch: list) -> Iterable[dict]:
            seen: dict[bytes, int] = {}
            for some, data, ends in _batches(batch):
                rows: dict[str, list] = {n: [] for n in names}
                first, last, hashes = anchor_runs(np.frombuffer(data, np.uint8), ends)
                doc = np.searchsorted(ends, first, "right")
                runs_before, begin = np.searchsorted(doc, np.arange(len(ends) + 1)), ends - np.diff(ends, prepend=0)
                for i in sorted(range(len(some)), key=lambda i: keys[0][some[i]]):
                    doc_id, version, at = keys[0][some[i]], keys[1][some[i]], int(begin[i])
                    every = np.frombuffer(keys[2][some[i]], np.uint32) + runs_before[i]
                    every = every[every < runs_before[i + 1]]
                    for k in range(0, len(every), BATCH_ROWS):
                        chosen = every[k : k + BATCH_ROWS]
                        is_common = np.isin(hashes[chosen].astype(np.uint32), common.value).tolist()
                        anchors = (hashes[chosen] >> np.uint64(33)).tolist()
                        runs = zip(first[chosen].tolist(), (last[chosen] + LENGTH).tolist(), anchors, is_common, strict=True)
                        for a, b, text, anchor in strings(data, doc_id, runs, seen):
                            row = (anchor if text else doc_id) % parts, doc_id, version, a - at, b - at, text, anchor
                            for name, value in zip(names, row, strict=True):
                                rows[name].append(value)
                        if len(rows["part"]) > BATCH_ROWS:
                            yield rows
                            rows = {n: [] for n in names}
                if len(seen) > 4 * BATCH_ROWS:
                    seen.clear()
                yield rows

        return work

    def find(table: pa.Table) -> pa.Table:
        doc, version, begin, end, anchor = (table[n].to_numpy() for n in ("doc_id", "version", "start", "end", "anchor"))
        texts = table["text"].to_pylist()
        # Of equal surroundings only the least document's are sorted; the others are lost.
        numbers: dict[bytes, int] = {}
        number = np.array([numbers.setdefault(t, len(numbers)) for t in texts], np.int64)
        least = np.full(len(numbers), np.iinfo(np.int64).max)
        np.minimum.at(least, number, doc)
        gone = doc > least[number]
        if b"" in numbers:
            gone |= number == numbers[b""]
        out = [doc[gone]], [version[gone]], [begin[gone]], [end[gone]]
        # An anchor whose surroundings are all equal needs no sorting.
        kinds = np.unique(np.stack([anchor[~gone], number[~gone]]), axis=1)[0]
        anchors, times = np.unique(kinds, return_counts=True)
        rest = np.flatnonzero(~gone & np.isin(anchor, anchors[times > 1]))
        if len(rest):
            data = np.frombuffer(b"".join([texts[i] for i in rest]), np.uint8)
            sizes = end[rest] - begin[rest]
            n_starts = sizes - LENGTH + 1
            within = np.arange(n_starts.sum()) - np.repeat(np.cumsum(n_starts) - n_starts, n_starts)
            row = np.repeat(np.arange(len(rest)), n_starts)
            bucket = refine_buckets(data, (np.cumsum(sizes) - sizes)[row] + within)
            owner = doc[rest][row]
            first = np.full(bucket.max() + 1, np.iinfo(np.int64).max)
            np.minimum.at(first, bucket, owner)
            lost = np.flatnonzero(owner > first[bucket])
            if len(lost):
                new = np.flatnonzero(np.r_[True, (np.diff(lost) != 1) | (row[lost[1:]] != row[lost[:-1]])])
                a, b = lost[new], lost[np.r_[new[1:], len(lost)] - 1]
                out[0].append(owner[a])
                out[1].append(version[rest][row[a]])
                out[2].append(begin[rest][row[a]] + within[a])
                out[3].append(begin[rest][row[b]] + within[b] + LENGTH)
        return pa.table([pa.array(np.concatenate(c), pa.int64()) for c in out], names=["doc_id", "version", "start", "end"])

    joined = texts.join(shared, "doc_id").select("doc_id", "version", "runs", "text")
    around = map_texts(joined, start, "part int, doc_id long, version long, start int, end int, text binary, anchor int")
    return around.groupBy("part").applyInArrow(find, "doc_id long, version long, start long, end long")


def merged(spans: Column) -> Column:
    """Sorted (start, end) spans with overlapping and touching ones made one.

    No span may end before an earlier one does.
    """
    first = F.filter(spans, lambda s, i: F.coalesce(F.get(spans, i - 1)["end"] < s["start"], F.lit(True)))
    last = F.filter(spans, lambda s, i: F.coalesce(F.get(spans, i + 1)["start"] > s["end"], F.lit(True)))
    return F.zip_with(first, last, lambda a, b: F.struct(a["start"].alias("start"), b["end"].alias("end")))


def with_versions(texts: DataFrame) -> DataFrame:
    """Add ``version``, which tells different texts with one doc_id apart and is 0 for all others."""
    version = F.xxhash64("text")
    several = texts.groupBy("doc_id").agg(F.min(version).alias("least"), F.max(version).alias("most"))
    several = stored(several.where("doc_id is not null and least < most").select("doc_id", F.lit(True).alias("several")), "repeated-ids")
    joined = texts.join(sent_if_small(several), "doc_id", "left")
    return joined.select("doc_id", F.when(F.col("several"), version).otherwise(F.lit(0)).alias("version"), "text")


def remove_repeated_bytes(docs: DataFrame, common_above: int = 10_000) -> DataFrame:
    """One row per document, without bytes that earlier documents have.

    A byte goes when a string of ``LENGTH`` bytes over it also starts in a
    document with a smaller id. Returns doc_id, n_bytes, n_removed, n_spans
    (longest removed runs), kept (what is left, as bytes) and kept_sha256.
    Strings are judged on the texts as given. Rows without an id are returned
    whole, and null texts count as empty. Rows with one id, equal or not, are
    judged one by one and take nothing from each other.

    Surroundings of anchors that stand in more than ``common_above`` places are
    shared out among tasks; the result is the same whatever the number.
    """
    texts = with_versions(ids_and_texts(docs))
    named = texts.where("doc_id is not null")
    n_bytes = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shared = stored(shared_anchors(named.select("doc_id", "text"), n_bytes, common_above), "shared-anchors")
    n_runs, n_common = shared.agg(F.sum(F.octet_length("runs")) / 4, F.sum("n_common")).first()
    # A run of starts and the bytes after it are some 70 bytes long, and hold up to 31 strings.
    around = int(n_runs or 0) * 70 + (n_common or 0) * 31 * LENGTH
    spans = repeated_spans(named, shared, max(1, -(-around // SORTED_BYTES)))
    lists = spans.groupBy("doc_id", "version").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    lists = stored(lists.select("doc_id", "version", merged(F.col("spans")).alias("spans")), "repeated-spans")

    def start():
        def work(keys: list, batch: list) -> Iterable[dict]:
            out: dict[str, list] = {n: [] for n in ("doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256")}
            for doc_id, gone, text in zip(*keys, batch, strict=True):
                raw = text.encode()
                edges = [0, *(x for s in gone or () for x in (s["start"], s["end"])), len(raw)]
                kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                row = (doc_id, len(raw), len(raw) - len(kept), len(gone or ()), kept, hashlib.sha256(kept).hexdigest())
                for name, value in zip(out, row, strict=True):
                    out[name].append(value)
            yield out

        return work

    joined = texts.join(sent_if_small(lists), ["doc_id", "version"], "left").select("doc_id", "spans", "text")
    return map_texts(joined, start, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
