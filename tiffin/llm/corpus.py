"""Helpers for reading corpus tables and sampling training data."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SAMPLE_BUCKETS = 1 << 40


def read_table(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{table}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def assign_fold(num_folds: int) -> Column:
    """Return a document's zero-based fold: the CRC-32 of its `doc_id` as a string, modulo `num_folds`."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return `(doc_id, label, text)` for at most `max_examples` labelled documents, sampled by a hash of their id.

    Rows with a null id, text or label are dropped. Duplicate ids keep the maximum label and text. Only the sampled
    labels are broadcast, so the corpus is scanned but not shuffled.
    """
    doc_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLE_BUCKETS))
    # Downsample first so that the top-k does not collect `max_examples` rows from every partition.
    candidates = doc_labels.filter(
        bucket
        <= (2 * max_examples + 100) / max(doc_labels.count(), 1) * _SAMPLE_BUCKETS
    )
    sampled_labels = candidates.orderBy(bucket, "doc_id").limit(max_examples)
    examples = (
        documents.select("doc_id", "text")
        .dropna()
        .join(F.broadcast(sampled_labels), "doc_id")
    )
    return examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
