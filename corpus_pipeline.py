"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, sf_dir), works on all documents that the stage
before it kept, and is written as Parquet before the next one starts. Stages
decide on rows, so documents without an id or with a repeated one count too.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import decontamination, jaccard, packing, secrets, toxicity
from tillsight.llm.queries import read
from tillsight.llm.tables import stored, without


def numbered(docs: DataFrame) -> DataFrame:
    """The documents as a new doc_id for every row, the text, and all other columns in ``given``."""
    given = F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("given")
    rows = docs.select(F.monotonically_increasing_id().alias("doc_id"), docs["text"], given)
    return stored(rows, "numbered-documents")  # the numbers would differ if they were made again


def with_given_columns(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Numbered documents with the columns they came with."""
    return rows.select(*[F.col("text") if c == "text" else F.col("given")[c].alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not scored as toxic."""
    rows = numbered(docs)
    scores = toxicity.score_documents(rows, read(spark, sf_dir, "labels"), labelled_by="given.doc_id")
    return with_given_columns(without(rows, scores.where("predicted = 1")), docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates one document with the least id."""
    rows = numbered(docs)
    groups = jaccard.near_duplicate_groups(rows).join(rows.select("doc_id", F.col("given.doc_id").alias("given_id")), "doc_id")
    groups = stored(groups.select("doc_id", "given_id", "component_id"), "near-duplicate-groups")
    order = F.struct(F.col("given_id").isNull().alias("unnamed"), "given_id", "doc_id")
    kept = groups.groupBy("component_id").agg(F.min(order).alias("first")).select("first.doc_id")
    return with_given_columns(without(rows, groups.join(kept, "doc_id", "left_anti")), docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    rows = numbered(docs)
    found = decontamination.find_contaminated(rows, read(spark, sf_dir, "benchmark"))
    return with_given_columns(without(rows, found), docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets masked; n_chars follows the text."""
    masked = with_given_columns(secrets.mask_secrets(numbered(docs)), docs.columns)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 4096."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
