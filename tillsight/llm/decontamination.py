"""Benchmark decontamination: find test items inside long documents.

MinHash signatures of a short item and a long document hardly ever agree, so
the search is for containment: under one hash function the least shingle of an
item is a random one of its shingles, and a document that contains a share c of
the item has it with probability c. Items are parted by size, and each part
gets as many hash functions as its items need. Documents that hold any
signature shingle are candidates, and counting the item's shingles in them
decides. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.tables import stored

#: Rows of item shingles up to which they are sent to every task.
MAX_BROADCAST_ROWS = 2_000_000


def shingles(text: Column, size: int = 5) -> Column:
    """Hashes of all runs of ``size`` words, in order, lower-cased.

    Words are parted by ASCII white space. With fewer words the whole text is
    one shingle; null texts and texts without words have none.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    run = lambda ws: lambda i: F.xxhash64(*(F.get(ws, i + k) for k in range(size)))
    made = F.transform(
        F.array(words), lambda ws: F.transform(F.sequence(F.lit(0), F.greatest(F.size(ws) - size, F.lit(0))), run(ws))
    )
    return F.when(F.size(words) > 0, F.get(made, F.lit(0))).otherwise(F.array().cast("array<bigint>"))


def item_signatures(items: DataFrame, max_hashes: int = 16) -> DataFrame:
    """The least shingles of each item (item_id, shingle).

    Items are parted by the power of two below their number of shingles. A
    part of items of 2 ** p shingles or more uses 2 ** p hash functions, up to
    ``max_hashes``; an item of which three quarters are in a document is then
    missed with a chance of 0.25 ** 16.
    """
    part = F.floor(F.log2("n_shingles"))
    hashes = F.least(F.pow(F.lit(2), part + 1), F.lit(max_hashes)).cast("int")
    return (
        items.select("item_id", "shingle", F.explode(F.sequence(F.lit(1), hashes)).alias("hash"))
        .groupBy("item_id", "hash")
        .agg(F.min_by("shingle", F.xxhash64("hash", "shingle")).alias("shingle"))
        .select("item_id", "shingle")
        .distinct()
    )


def find_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_containment: float = 0.75, size: int = 5
) -> DataFrame:
    """Pairs (doc_id, item_id) of which the document contains the item.

    Also returns the item's different shingles, how many of them the document
    has, and their share, which is at least ``min_containment``. Null ids,
    null texts and texts without words are in no pair; items of fewer than
    ``size`` words are only found in documents made up of just these words.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("long"), shingles(F.col("text"), size).alias("s"))
    items = items.select("item_id", F.explode("s").alias("shingle")).distinct()
    sizes = items.groupBy("item_id").agg(F.count("*").alias("n_shingles"))
    items = stored(items.join(sizes, "item_id"), "benchmark-shingles")
    small = items.count() <= MAX_BROADCAST_ROWS
    sent = F.broadcast if small else lambda df: df
    found = (
        texts.select("doc_id", F.explode(shingles(F.col("text"), size)).alias("shingle"))
        .join(sent(item_signatures(items)), "shingle")
        .select("doc_id", "item_id")
        .distinct()
    )
    candidates = stored(found, "contamination-candidates")
    held = (
        texts.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
        .select("doc_id", F.explode(shingles(F.col("text"), size)).alias("shingle"))
        .join(sent(items), "shingle")
        .groupBy("doc_id", "item_id", "n_shingles")
        .agg(F.count_distinct("shingle").alias("n_found"))
    )
    return (
        held.join(candidates, ["doc_id", "item_id"], "left_semi")
        .withColumn("containment", F.col("n_found") / F.col("n_shingles"))
        .where(F.col("containment") >= min_containment)
    )
