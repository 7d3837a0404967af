"""FracMinHash document fingerprints, which keep every shingle hash below a fixed fraction of the hash range.

A sketch is a sorted array of hashes that samples about 1/`scale` of a text's distinct word shingles. The same shingles
are sampled in every text, so the sketch of a union is the union of the sketches. Unlike fixed-size sketches, these can
also estimate the containment of a short text in a much longer one. Only compare sketches built with the same settings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.columns import let, null_to_empty
from tiffin.plans.joins import skew_join

SCALE = 8
SHINGLE_WORDS = 5

_HASH_BITS = 63


def fingerprint_documents(
    documents: DataFrame, scale: int = SCALE, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a deterministic `sketch` of the full `text` and its string representation, `fingerprint`.

    Null or blank text has an empty sketch, and short text may too. Duplicate rows are preserved, and existing columns
    with the output names are overwritten.
    """
    sketched = documents.withColumn(
        "sketch", compute_sketch(F.col("text"), scale, width)
    )
    return sketched.withColumn("fingerprint", sketch_to_string(F.col("sketch")))


def compute_sketch(
    text: Column, scale: int = SCALE, width: int = SHINGLE_WORDS
) -> Column:
    """Compute the FracMinHash sketch of `text`, lowercased and split on whitespace.

    Non-blank text with fewer than `width` words is treated as a single shingle.
    """
    words = F.regexp_extract_all(null_to_empty(text), F.lit(r"\S+"), 0)

    def hash_shingles(word_hashes: Column) -> Column:
        def hash_shingle(first_hash: Column, i: Column) -> Column:
            return F.shiftrightunsigned(
                F.xxhash64(
                    first_hash, *(F.get(word_hashes, i + j) for j in range(1, width))
                ),
                1,
            )

        return F.transform(
            F.slice(
                word_hashes, 1, F.greatest(F.size(word_hashes) - (width - 1), F.lit(1))
            ),
            hash_shingle,
        )

    shingle_hashes = let(
        F.transform(words, lambda word: F.xxhash64(F.lower(word))), hash_shingles
    )
    return F.sort_array(F.array_distinct(downsample_sketch(shingle_hashes, scale)))


def downsample_sketch(sketch: Column, scale: int) -> Column:
    """Downsample a sketch to a larger `scale` without rereading the text."""
    return F.filter(sketch, lambda value: value <= (1 << _HASH_BITS) // scale - 1)


def merge_sketches(left: Column, right: Column) -> Column:
    """Return the sorted union of two sketches."""
    return F.sort_array(F.array_union(left, right))


def sketch_to_string(sketch: Column) -> Column:
    return F.array_join(F.transform(sketch, lambda value: F.hex(value)), ",")


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity. Two empty sketches score 1; to compare texts, see `estimate_text_jaccard`."""

    def compute_jaccard(n_shared: Column) -> Column:
        return F.coalesce(
            F.try_divide(n_shared, F.size(left) + F.size(right) - n_shared), F.lit(1.0)
        )

    return let(F.size(F.array_intersect(left, right)), compute_jaccard)


def estimate_text_jaccard(
    left_text: Column,
    right_text: Column,
    left_sketch: Column,
    right_sketch: Column,
    width: int = SHINGLE_WORDS,
) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches.

    Two empty sketches carry no information, so that case falls back to an exact comparison of the full shingle sets.
    This is cheap because such texts have few shingles.
    """
    exact_jaccard = let(
        F.array(
            compute_sketch(left_text, 1, width), compute_sketch(right_text, 1, width)
        ),
        lambda pair: estimate_jaccard(pair[0], pair[1]),
    )
    return F.when(
        (F.size(left_sketch) == 0) & (F.size(right_sketch) == 0), exact_jaccard
    ).otherwise(estimate_jaccard(left_sketch, right_sketch))


def estimate_containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of `query` shingles found in `reference`. Return null if the `query` sketch is empty."""
    return F.try_divide(F.size(F.array_intersect(query, reference)), F.size(query))


def estimate_corpus_containment(documents: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return `(doc_id, containment)`, the fraction of each document's `sketch` found in any sketch of `corpus`.

    The corpus hashes stay in a distributed DataFrame, so `corpus` can be any size. Rows with the same `doc_id`,
    including null, are merged into one document. Containment is null for an empty sketch.
    """
    corpus_hashes = corpus.select(
        F.explode("sketch").alias("hash"), F.lit(True).alias("known")
    ).distinct()
    doc_hashes = documents.select(
        "doc_id", F.explode_outer("sketch").alias("hash")
    ).distinct()
    containment = F.try_divide(F.count("known"), F.count("hash"))
    return (
        skew_join(doc_hashes, corpus_hashes, "hash")
        .groupBy("doc_id")
        .agg(containment.alias("containment"))
    )
