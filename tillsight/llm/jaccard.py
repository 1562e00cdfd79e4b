"""Exact n-gram Jaccard join: near-duplicate groups by shared word shingles.

Two documents link when their shingle sets have a Jaccard similarity of at
least ``MIN_PERCENT`` percent. No link is lost:

1. A document that links has at most a quarter of its shingles to itself.
   Counting which shingles no other text has rules out most documents. For
   the count, half of all shingles travel as packed 32-bit hashes, once per
   batch of documents however many of them have a shingle.
2. The rest form families that share one of the quarter of shingles that are
   rarest among them; documents that link always do.
3. In a family each document is compared with the least one it shares such a
   shingle with, which settles groups of near copies in one step.
4. Where a family is still in parts, signature trees finish it: the nodes of a
   tree hold the size range and OR-combined bitmaps of the sets below, and a
   traversal of two trees at once skips the pairs of nodes whose bitmaps
   cannot overlap enough. Large families are dealt out in pairs of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.components import connected_components
from tillsight.llm.tables import ids_and_texts, map_texts, sent_if_small, stored

MIN_PERCENT = 75
WORDS = 5
#: Shingles counted together in one task, and those of a block of a family.
COUNTED_TOGETHER, BLOCK_SHINGLES = 3_000_000, 500_000
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)
BITS, FAN_OUT = 1024, 8
#: A set takes as much room in a block as one of this many shingles at least, for its bitmap.
LEAST_ROOM = 32
#: Pairs of nodes that are followed down two trees at a time, and pairs of sets that are compared at a time.
FOLLOWED_PAIRS, YIELDED_PAIRS = 4096, 200_000


def shingle_set(text: str) -> np.ndarray:
    """The sorted hashes of a text's different shingles.

    Words are parted by ASCII white space and A to Z are lower-cased. A text
    of fewer than five words has one shingle, and one without words has none.
    """
    words = text.encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(len(hashes) - WORDS + 1, min(len(hashes), 1))
    total = np.full(n, min(len(hashes), WORDS), np.uint64)
    for k in range(min(WORDS, len(hashes))):
        total += (hashes[k : k + n] ^ (hashes[k : k + n] >> np.uint64(29))) * FACTORS[k]
    total = (total ^ (total >> np.uint64(32))) * FACTORS[1]
    return np.unique(total ^ (total >> np.uint64(29)))


def set_digest(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63


def document_sets(texts: DataFrame) -> DataFrame:
    """doc_id, n_shingles and a digest that equal sets share."""

    def start():
        def work(ids: list, batch: list) -> Iterable[dict]:
            sets = [shingle_set(t) for t in batch]
            yield {"doc_id": ids, "n_shingles": [len(s) for s in sets], "digest": [set_digest(s) for s in sets]}

        return work

    return map_texts(texts, start, "doc_id long, n_shingles long, digest long")


def own_shingles(texts: DataFrame, n_shingles: int) -> DataFrame:
    """For each digest, how many of half of its shingles no other set has, if any."""
    buckets = max(1, -(-n_shingles // 2 // COUNTED_TOGETHER))
    sums = pa.schema([("part", pa.int32()), ("digests", pa.binary()), ("n_own", pa.binary())])

    def start():
        def work(_: list, batch: list) -> Iterable[dict]:
            for at in range(0, len(batch), 2000):
                sets = {set_digest(s): s for s in map(shingle_set, batch[at : at + 2000])}
                digests = np.array(list(sets), np.int64)
                every = np.concatenate(list(sets.values())) if sets else np.zeros(0, np.uint64)
                owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets.values()])
                half = every < np.uint64(1 << 63)
                every, owner = every[half], owner[half]
                values, where, times = np.unique(every, return_inverse=True, return_counts=True)
                # Shingles of several sets travel once, without an owner.
                shared, single = values[times > 1], times[where] == 1
                every, owner = every[single], owner[single]
                parts = [(every >> np.uint64(31)) % np.uint64(buckets), (shared >> np.uint64(31)) % np.uint64(buckets)]
                out: dict[str, list] = {"bucket": [], "digests": [], "counts": [], "shingles": [], "shared": []}
                for bucket in range(buckets):
                    mine = parts[0] == bucket
                    counts = np.bincount(owner[mine], minlength=len(sets))
                    there = np.flatnonzero(counts)
                    out["bucket"].append(bucket)
                    out["digests"].append(digests[there].tobytes())
                    out["counts"].append(counts[there].astype(np.uint32).tobytes())
                    out["shingles"].append(every[mine].astype(np.uint32).tobytes())
                    out["shared"].append(shared[parts[1] == bucket].astype(np.uint32).tobytes())
                yield out

        return work

    def count(table: pa.Table) -> pa.Table:
        joined = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
        digests, counts = joined("digests", np.int64), joined("counts", np.uint32).astype(np.int64)
        shingles, shared = joined("shingles", np.uint32), joined("shared", np.uint32)
        # A set that came in several batches counts once.
        first = np.zeros(len(digests), bool)
        first[np.unique(digests, return_index=True)[1]] = True
        shingles, digests, counts = shingles[np.repeat(first, counts)], digests[first], counts[first]
        both = np.sort(np.concatenate([shingles, np.unique(shared)]))
        twice = np.unique(both[1:][both[1:] == both[:-1]])
        own = ~np.isin(shingles, twice, assume_unique=False)
        n_own = np.add.reduceat(own, np.cumsum(counts) - counts, dtype=np.int64) if len(counts) else counts
        parts = digests.view(np.uint64) % np.uint64(buckets)
        packed = [(p, digests[parts == p].tobytes(), n_own[parts == p].tobytes()) for p in range(buckets)]
        return pa.table(dict(zip(("part", "digests", "n_own"), zip(*packed, strict=True), strict=True)), schema=sums)

    def add(table: pa.Table) -> pa.Table:
        digests, n_own = (np.frombuffer(b"".join(table[n].to_pylist()), np.int64) for n in ("digests", "n_own"))
        values, where = np.unique(digests, return_inverse=True)
        return pa.table({"digest": values, "n_own": np.bincount(where, n_own, len(values)).astype(np.int64)})

    packed = map_texts(texts, start, "bucket int, digests binary, counts binary, shingles binary, shared binary")
    counted = packed.groupBy("bucket").applyInArrow(count, "part int, digests binary, n_own binary")
    return counted.groupBy("part").applyInArrow(add, "digest long, n_own long")


def _sets_of(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """node, n and shingles of the documents in ``nodes`` (doc_id)."""

    def start():
        def work(ids: list, batch: list) -> Iterable[dict]:
            sets = [np.sort(shingle_set(t).view(np.int64)) for t in batch]
            yield {"node": ids, "n": [len(s) for s in sets], "shingles": sets}

        return work

    chosen = texts.join(sent_if_small(nodes), "doc_id", "left_semi")
    return map_texts(chosen, start, "node long, n long, shingles array<long>")


def _rarest(sets: DataFrame) -> DataFrame:
    """node and the shingles (rarest first) of which linked sets share one."""
    rows = sets.select("node", "n", F.explode("shingles").alias("shingle"))
    counts = rows.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    order = Window.partitionBy("node").orderBy("sets", "shingle")
    shared = rows.join(counts, "shingle").withColumn("place", F.row_number().over(order))
    # A set's own shingles are rarer still and come before these.
    n_shared = F.count("*").over(Window.partitionBy("node"))
    needed = F.col("n") - F.ceil(F.col("n") * MIN_PERCENT / 100) + 1
    return shared.withColumn("n_own", F.col("n") - n_shared).where(F.col("place") + F.col("n_own") <= needed).select("node", "shingle")


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """Per set, how many shingles fall on each of ``BITS`` places: bitmaps in unary."""
    bits = np.zeros((len(sets), BITS), np.uint16)
    for row, s in zip(bits, sets, strict=True):
        row[:] = np.minimum(np.bincount(s.view(np.uint64) % np.uint64(BITS), minlength=BITS), 65535)
    return bits


def _tree(sets: list[np.ndarray], parts: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Levels (bitmaps, least and largest size, least and largest part) from the sets up to one root."""
    sizes = np.array([len(s) for s in sets])
    levels = [(_bitmaps(sets), sizes, sizes, parts, parts)]
    while len(levels[-1][1]) > 1:
        at = np.arange(0, len(levels[-1][1]), FAN_OUT)
        joins = (np.maximum, np.minimum, np.maximum, np.minimum, np.maximum)
        levels.append(tuple(join.reduceat(below, at) for join, below in zip(joins, levels[-1], strict=True)))
    return levels


def tree_pairs(a: list[np.ndarray], b: list[np.ndarray], part_a: np.ndarray, part_b: np.ndarray) -> Iterator[np.ndarray]:
    """Pairs (i, j) of sets of ``a`` and ``b`` of different parts that may be similar enough.

    A limited number of node pairs is followed at a time, down to the sets, so
    memory does not grow with the number of pairs. Nodes that hold the same
    single part are skipped, so a large part costs no pairs of its own.
    """
    trees = _tree(a, part_a), _tree(b, part_b)
    waiting = [(len(trees[0]) - 1, len(trees[1]) - 1, np.zeros((1, 2), np.int64))]
    found, n_found = [], 0
    while waiting:
        *depth, pairs = waiting.pop()
        left, right = ([level[pairs[:, k]] for level in trees[k][depth[k]][1:]] for k in (0, 1))
        least = np.maximum(left[0], right[0]) * MIN_PERCENT
        one_part = (left[2] == right[3]) & (left[3] == right[2])  # least = largest on both sides
        keep = (np.minimum(left[1], right[1]) * 100 >= least) & ~one_part
        pairs, least = pairs[keep], least[keep]
        overlap = np.minimum(*(trees[k][depth[k]][0][pairs[:, k]] for k in (0, 1))).sum(1, dtype=np.int64)
        pairs = pairs[overlap * 100 >= least]
        if not any(depth):
            found.append(pairs)
            n_found += len(pairs)
            if n_found >= YIELDED_PAIRS:
                yield np.concatenate(found)
                found, n_found = [], 0
            continue
        for k in (0, 1):
            if depth[k]:
                depth[k] -= 1
                below = len(trees[k][depth[k]][1])
                grown = np.repeat(pairs, FAN_OUT, axis=0)
                grown[:, k] = grown[:, k] * FAN_OUT + np.tile(np.arange(FAN_OUT), len(pairs))
                pairs = grown[grown[:, k] < below]
        waiting.extend((*depth, pairs[at : at + FOLLOWED_PAIRS]) for at in range(0, len(pairs), FOLLOWED_PAIRS))
    if n_found:
        yield np.concatenate(found)


def _tree_order(sets: list[np.ndarray], parts: np.ndarray) -> np.ndarray:
    """An order by size that keeps each part together."""
    sizes = np.array([len(s) for s in sets])
    names, part = np.unique(parts, return_inverse=True)
    least = np.full(len(names), np.iinfo(np.int64).max)
    np.minimum.at(least, part, sizes)
    return np.lexsort((sizes, part, least[part]))


def links_between(a: list[np.ndarray], b: list[np.ndarray], part_a: np.ndarray, part_b: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links between the sets of ``a`` and ``b`` that join different parts."""
    ends: dict[int, int] = {}

    def end(x: int) -> int:
        while ends.setdefault(x, x) != x:
            ends[x] = x = ends[ends[x]]
        return x

    order_a, order_b = _tree_order(a, part_a), _tree_order(b, part_b)
    names_a, names_b = part_a.tolist(), part_b.tolist()
    for pairs in tree_pairs([a[i] for i in order_a], [b[j] for j in order_b], part_a[order_a], part_b[order_b]):
        pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
        for some in np.split(pairs, np.flatnonzero(np.diff(pairs[:, 0])) + 1):
            i = int(order_a[some[0, 0]])
            others = [j for j in order_b[some[:, 1]].tolist() if end(names_b[j]) != end(names_a[i])]
            if not others:
                continue
            every = np.concatenate([b[j] for j in others])
            at = np.minimum(np.searchsorted(a[i], every), len(a[i]) - 1)
            sizes = np.array([len(b[j]) for j in others])
            both = np.add.reduceat(a[i][at] == every, np.cumsum(sizes) - sizes, dtype=np.int64)
            for j in np.flatnonzero(both * 100 >= (len(a[i]) + sizes - both) * MIN_PERCENT):
                if end(names_b[others[j]]) != end(names_a[i]):
                    ends[end(names_b[others[j]])] = end(names_a[i])
                    yield i, others[j]


def _finish_families(sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """Links (a, b) between the parts of each family; nodes: node, n, family, part."""
    open_families = nodes.groupBy("family").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low != high")
    nodes = nodes.join(open_families.select("family"), "family", "left_semi")
    parts = nodes.groupBy("family", "part").agg(F.sum(F.greatest("n", F.lit(LEAST_ROOM))).alias("part_shingles"))
    # Large parts have blocks of their own, small ones share blocks.
    own = F.when(F.col("part_shingles") > BLOCK_SHINGLES, F.col("part"))
    parts = parts.withColumn("own", own)
    sizes = parts.groupBy("family", "own").agg(F.ceil(F.sum("part_shingles") / BLOCK_SHINGLES).alias("n_blocks"))
    sizes = sizes.withColumnsRenamed({"family": "f", "own": "o"})
    dealt = nodes.join(parts.drop("part_shingles"), ["family", "part"]).join(
        sizes, (F.col("family") == F.col("f")) & F.col("own").eqNullSafe(F.col("o"))
    )
    block = F.struct("family", "own", F.pmod(F.xxhash64("node"), F.col("n_blocks")).alias("k"))
    dealt = stored(dealt.select("node", "part", F.xxhash64(block).alias("block"), "family", "own"), "family-blocks")
    blocks = dealt.select("block", "family", "own").distinct()
    others = blocks.withColumnsRenamed({"block": "block_b", "own": "own_b"})
    different = F.col("own").isNull() | F.col("own_b").isNull() | (F.col("own") != F.col("own_b"))
    pairs = blocks.join(others, "family").where((F.col("block") <= F.col("block_b")) & different)
    sides = pairs.select("block", "block_b", F.explode(F.array_distinct(F.array("block", "block_b"))).alias("side"))
    members = sides.join(dealt.select(F.col("block").alias("side"), "node", "part"), "side").join(sets, "node")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = (rows[rows["side"] == rows[name].iloc[0]] for name in ("block", "block_b"))
        found = links_between(list(a["shingles"]), list(b["shingles"]), a["part"].to_numpy(), b["part"].to_numpy())
        ids_a, ids_b = a["node"].to_numpy(), b["node"].to_numpy()
        return pd.DataFrame([(ids_a[i], ids_b[j]) for i, j in found], columns=["a", "b"])

    return members.groupBy("block", "block_b").applyInPandas(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id.

    component_id is the least doc_id that links lead to. Documents without
    words link with nothing, and documents of fewer than five words only with
    the same words. Rows without an id are left out; null texts have no words.
    """
    texts = ids_and_texts(docs).where("doc_id is not null")
    table = stored(document_sets(texts), "shingle-counts")
    classes = table.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"))
    total = table.agg(F.sum("n_shingles")).first()[0] or 0
    n_own = F.coalesce("n_own", F.lit(0))
    near = classes.join(own_shingles(texts, total), "digest", "left").where(n_own * 100 <= F.col("n") * (100 - MIN_PERCENT))
    sets = stored(_sets_of(texts, stored(near.select(F.col("node").alias("doc_id")), "near-ids")), "near-sets")

    rarest = stored(_rarest(sets), "rarest-shingles")
    least = rarest.groupBy("shingle").agg(F.min("node").alias("a"))
    leaders = stored(rarest.join(least, "shingle").where("node != a").select("a", F.col("node").alias("b")).distinct(), "leaders")
    of = lambda name: sets.select(F.col("node").alias(name), F.col("n").alias(f"n_{name}"), F.col("shingles").alias(f"s_{name}"))
    both = F.size(F.array_intersect("s_a", "s_b"))
    alike = both * 100 >= (F.col("n_a") + F.col("n_b") - both) * MIN_PERCENT
    links = stored(leaders.join(of("b"), "b").join(of("a"), "a").where(alike).select("a", "b"), "leader-links")

    families = connected_components(leaders).withColumnRenamed("component", "family")
    parts = connected_components(links).withColumnRenamed("component", "part")
    nodes = sets.select("node", "n").join(families, "node").join(parts, "node", "left")
    nodes = stored(nodes.withColumn("part", F.coalesce("part", "node")), "families")
    links = links.union(_finish_families(sets, nodes))

    joined = connected_components(links)
    named = classes.join(joined, "node").select(F.col("digest"), "component")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")).otherwise(F.col("doc_id"))
    return (
        table.join(classes.select("digest", "node"), "digest", "left")
        .join(named, "digest", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
    )
