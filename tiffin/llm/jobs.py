"""Corpus processing jobs that read the `documents`, `labels`, `benchmark` and `pages` tables from a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.corpus import assign_fold, read_table, resolve_tokenizer_path
from tiffin.llm.decontamination import find_contamination, build_benchmark_index
from tiffin.llm.language_id import fit_language_model, identify_languages
from tiffin.llm.near_duplicates import find_near_duplicates
from tiffin.llm.quality import fit_quality_model, score_quality
from tiffin.llm.secret_examples import starter_findings
from tiffin.llm.secret_scan import fit_secret_forest, scan_secrets
from tiffin.llm.sentence_pieces import encode_pieces
from tiffin.llm.token_files import read_token_files, write_token_files
from tiffin.llm.toxicity import fit_toxicity_model, score_toxicity
from tiffin.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from tiffin.sources.scratch import scratch_path

URL_RULES = (
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to character models trained on the rule-matched URLs."""
    pages = read_table(spark, corpus_dir, "pages").select("page_id", "url")
    return filter_urls(pages, URL_RULES).drop("url")


def languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language. One third of the documents are `held_out` from training for evaluation."""
    documents = read_table(spark, corpus_dir, "documents").withColumn(
        "held_out", assign_fold(3) == 1
    )
    model = fit_language_model(documents.filter("not held_out"))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document for toxicity and report the flagged clauses. One fifth are `held_out` from training."""
    documents = read_table(spark, corpus_dir, "documents")
    held_out = assign_fold(5) == 0
    model = fit_toxicity_model(
        documents, read_table(spark, corpus_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "clauses"
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster documents at 85% Jaccard similarity on five-word shingles and mark each cluster's lowest ID as `kept`."""
    return find_near_duplicates(
        read_table(spark, corpus_dir, "documents"), percent=85
    ).drop("n_rows")


def token_files(
    spark: SparkSession,
    corpus_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as Simple-8b shards of token IDs, then read back each document's location and checksum."""
    shard_dir = output_dir or scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, corpus_dir, "documents"),
        shard_dir,
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
    )
    return read_token_files(spark, shard_dir, with_ids=False)


def benchmark_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """For each document, count the words covered by ten-word benchmark passages and the benchmark items matched."""
    benchmark = read_table(spark, corpus_dir, "benchmark")
    return find_contamination(
        build_benchmark_index(read_table(spark, corpus_dir, "documents"), benchmark),
        benchmark,
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_positions)) as n_hit",
        "bigint(size(item_ids)) as n_items",
        "sha2(array_join(item_ids, ','), 256) as items_sha256",
        "size(hit_positions) > 0 as contaminated",
    )


def sentence_pieces(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece IDs and report whether the text round-trips through decoding."""
    documents = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    return encode_pieces(
        documents, resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    ).drop("text")


def secrets(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Detect credentials in each document and return the findings with the redacted text."""
    scanned = scan_secrets(
        read_table(spark, corpus_dir, "documents"),
        fit_secret_forest(starter_findings(spark)),
    )
    return scanned.select("doc_id", "n_candidates", "secrets", "redacted")


def quality_grades(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Grade each document and mark the high-quality ones as `selected`. One fifth are `held_out` from training."""
    documents = read_table(spark, corpus_dir, "documents")
    held_out = assign_fold(5) == 0
    model = fit_quality_model(
        documents, read_table(spark, corpus_dir, "labels").filter(~held_out)
    )
    graded = score_quality(documents, model)
    return graded.select(
        "doc_id",
        held_out.alias("held_out"),
        "expected_grade",
        "tail_probability",
        "selected",
    )
