"""Benchmark decontamination: find training documents that contain benchmark passages using a positional index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.columns import let
from tiffin.llm.phrase_index import (
    PhraseIndex,
    build_index,
    find_phrases,
    tokenize_words,
)
from tiffin.plans.joins import broadcast_if_small, skew_join
from tiffin.sources.scratch import materialize, scratch_path

WINDOW_WORDS = 10


def build_benchmark_windows(
    benchmark: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """Return `(item_id, phrase)` for each distinct sliding window of `width` words in a benchmark item.

    A non-empty item with fewer than `width` words produces a single window.
    """

    def build_windows(words: Column) -> Column:
        start_words = F.slice(
            words, 1, F.greatest(F.size(words) - (width - 1), F.lit(1))
        )
        return F.transform(
            start_words, lambda _, i: F.array_join(F.slice(words, i + 1, width), " ")
        )

    phrase = F.explode(
        F.array_distinct(let(tokenize_words("text"), build_windows))
    ).alias("phrase")
    return benchmark.select(F.col("item_id").cast("string"), phrase)


def build_benchmark_index(documents: DataFrame, benchmark: DataFrame) -> PhraseIndex:
    """Build a temporary index of `documents`, restricted to the benchmark's vocabulary.

    To reuse one index across many benchmarks, build a full index with `build_index` instead.
    """
    terms = benchmark.select(F.explode(tokenize_words("text")).alias("term"))
    return build_index(
        documents, scratch_path(documents.sparkSession, "postings"), terms
    )


def find_contamination(
    index: PhraseIndex, benchmark: DataFrame, width: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return `(doc_id, n_words, hit_positions, item_ids)` for every indexed document.

    `hit_positions` holds the sorted word positions covered by any matching window, and `item_ids` holds the matching
    benchmark items, sorted as strings. Both are empty for uncontaminated, null or empty text. An item with a null ID
    contributes to `hit_positions` but not to `item_ids`. Duplicate documents and items are counted once.
    """
    windows = build_benchmark_windows(benchmark, width)
    occurrences = materialize(find_phrases(index, windows, slop), "occurrences")
    hits = occurrences.selectExpr(
        "doc_id", "explode(sequence(first, last)) as position"
    )
    matched_items = skew_join(
        occurrences.select("doc_id", "phrase").distinct(), windows, "phrase", "inner"
    )
    doc_matches = (
        hits.unionByName(matched_items.drop("phrase"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set("position")).alias("hit_positions"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    array_exprs = (
        f"coalesce({name}, array()) as {name}" for name in ("hit_positions", "item_ids")
    )
    return (
        index.lengths()
        .join(doc_matches, "doc_id", "left")
        .selectExpr("doc_id", "bigint(n_words) as n_words", *array_exprs)
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that contain any benchmark window. All columns and rows with a null `doc_id` are preserved."""
    occurrences = find_phrases(
        build_benchmark_index(documents, benchmark),
        build_benchmark_windows(benchmark, width),
    )
    contaminated_ids = materialize(
        occurrences.select("doc_id").distinct(), "contaminated"
    )
    return documents.join(broadcast_if_small(contaminated_ids), "doc_id", "left_anti")
