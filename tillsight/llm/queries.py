"""The operators applied to whole tables, with the parameters used in production.

Every function takes the session and a folder of Parquet tables.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import (
    byte_pairs,
    chunk_dedup,
    decontamination,
    jaccard,
    licenses,
    line_quality,
    packing,
    secrets,
    suffix_dedup,
    toxicity,
    vector_codes,
)


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens, packed into sequences of 4096."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(read(spark, tables_dir, "documents"), tokenizer)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents hold credentials."""
    return secrets.scan_secrets(read(spark, tables_dir, "documents"))


def held_out() -> F.Column:
    """Whether a document's label is kept for testing: a third of all ids."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is to be labelled toxic."""
    scores = toxicity.score_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"), ~held_out())
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and repetition counts per document, and whether to keep it."""
    return line_quality.judge_documents(read(spark, tables_dir, "documents"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which licenses each document names."""
    return licenses.scan_licenses(read(spark, tables_dir, "documents"))


def chunk_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the passages that earlier documents have."""
    return chunk_dedup.remove_repeats(read(spark, tables_dir, "documents"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items."""
    return decontamination.find_contaminated(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their word shingles."""
    return jaccard.near_duplicate_groups(read(spark, tables_dir, "documents"))


def exactly_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses when repeated strings of 50 bytes are removed."""
    return suffix_dedup.remove_repeated_bytes(read(spark, tables_dir, "documents")).drop("kept")


def vector_part_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's code, its errors and a digest of the codebooks."""
    codes, books = vector_codes.encode_vectors(read(spark, tables_dir, "embeddings"))
    components = ",".join(str(x) for book in books for x in book.ravel().tolist())
    digest = F.lit(hashlib.sha256(components.encode()).hexdigest())
    return codes.select("vec_id", "code", "error", "label_error", digest.alias("codebooks_sha256"))


def byte_pair_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoded = byte_pairs.decode_documents(byte_pairs.encode_documents(read(spark, tables_dir, "documents"), tokenizer), tokenizer)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
