"""From raw documents to training tokens: select, deduplicate, decontaminate, redact and encode.

Each stage takes the output of the previous stage. `sf_dir` is the corpus directory, from which stages read the labels
and the benchmark. All stages except the last preserve the input schema, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tiffin.llm.corpus import read_table, resolve_tokenizer_path
from tiffin.llm.decontamination import drop_contaminated
from tiffin.llm.jobs import PIECE_MODEL
from tiffin.llm.near_duplicates import drop_near_duplicates
from tiffin.llm.quality import drop_low_quality, fit_quality_model
from tiffin.llm.secret_examples import starter_findings
from tiffin.llm.secret_scan import fit_secret_forest, redact_secrets
from tiffin.llm.sentence_pieces import encode_pieces
from tiffin.session import build_session
from tiffin.sources.scratch import materialize


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality, including null and blank texts. Duplicate rows get the same result."""
    model = fit_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_low_quality(docs, model)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest ID. Rows with no words or a null ID are kept."""
    return drop_near_duplicates(docs, percent=80, width=5)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows of documents that contain a benchmark passage. Rows with no words or a null ID are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No rows are dropped, and null text stays null."""
    return redact_secrets(docs, fit_secret_forest(starter_findings(spark)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece token IDs to each row and verify them by decoding. Null or empty text produces no tokens."""
    return encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("quality", select_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", redact),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`. Each result is written to the shared directory as Parquet and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--input", required=True, help="a folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the encoded documents"
    )
    args = parser.parse_args()
    run(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
