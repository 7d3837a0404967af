"""Tests that sketches sample a fixed fraction of shingles, merge exactly and estimate overlap at any size ratio."""

import pytest
from pyspark.sql import functions as F

from tests.llm.brute_force import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    collect_by_id,
    make_documents_df,
    generate_text,
    shingles,
)
from tiffin.llm.fingerprints import (
    downsample_sketch,
    estimate_containment,
    estimate_corpus_containment,
    fingerprint_documents,
    merge_sketches,
    estimate_jaccard,
    compute_sketch,
    estimate_text_jaccard,
)


def make_sketches_df(spark, a, b, scale):
    texts_df = spark.createDataFrame([(a, b)], "a string, b string")
    return texts_df.select(
        compute_sketch(texts_df.a, scale).alias("a"),
        compute_sketch(texts_df.b, scale).alias("b"),
    )


@pytest.mark.parametrize(
    "other",
    ["One two", "one\tTWO three ", generate_text(1, 30) + " " + generate_text(2, 30)],
)
def test_estimates_are_exact_at_scale_one(spark, other):
    for text in ("one two three", generate_text(1, 50)):
        a, b = shingles(text), shingles(other)
        pair_df = make_sketches_df(spark, text, other, 1)
        actual = pair_df.select(
            F.size(pair_df.a),
            estimate_jaccard(pair_df.a, pair_df.b),
            estimate_containment(pair_df.a, pair_df.b),
        ).first()
        assert tuple(actual) == (len(a), len(a & b) / len(a | b), len(a & b) / len(a))


def test_empty_sketches_fall_back_to_exact_jaccard(spark):
    rows = [
        ("red fox", "red fox", 1.0),
        ("red fox", "old owl", 0.0),
        ("a b c d e f", "a b c d e g", 1 / 3),
    ]
    pairs_df = spark.createDataFrame(
        [*rows, ("red fox", None, 0.0), ("", None, 1.0)],
        "a string, b string, alike double",
    )
    a = compute_sketch(pairs_df.a, 1 << 20)
    b = compute_sketch(pairs_df.b, 1 << 20)
    for merged_sketch, actual, expected in pairs_df.select(
        merge_sketches(a, b),
        estimate_text_jaccard(pairs_df.a, pairs_df.b, a, b),
        "alike",
    ).collect():
        assert (merged_sketch, actual) == ([], expected)


def test_estimates_containment_of_short_text_in_long_text(spark):
    short_text = " ".join(VERY_LONG_TEXT.split()[-1500:]) + " " + generate_text(3, 500)
    pair_df = make_sketches_df(spark, short_text, VERY_LONG_TEXT, 8)
    size, containment, jaccard = pair_df.select(
        F.size(pair_df.b),
        estimate_containment(pair_df.a, pair_df.b),
        estimate_jaccard(pair_df.a, pair_df.b),
    ).first()
    assert (
        size == pytest.approx(250_000 / 8, rel=0.03)
        and containment == pytest.approx(0.75, abs=0.08)
        and jaccard < 0.01
    )


def test_merge_and_downsample_matches_direct_sketch(spark):
    words = generate_text(4, 900).split()
    halves_df = make_sketches_df(spark, " ".join(words[:504]), " ".join(words[500:]), 4)
    merged, direct = halves_df.select(
        downsample_sketch(merge_sketches(halves_df.a, halves_df.b), 16),
        compute_sketch(F.lit(" ".join(words)), 16),
    ).first()
    assert merged == direct != []


def test_estimates_corpus_containment(spark):
    corpus_df = fingerprint_documents(
        make_documents_df(
            spark,
            [
                (1, generate_text(5, 400)),
                (2, generate_text(6, 400)),
                (2, generate_text(6, 400)),
            ],
        ),
        1,
    )
    rows = [
        (1, f"{generate_text(5, 52)} {generate_text(6, 52)}"),
        (2, generate_text(7, 50)),
        (None, None),
    ]
    result_df = estimate_corpus_containment(
        fingerprint_documents(make_documents_df(spark, rows), 1), corpus_df
    )
    assert collect_by_id(result_df, "containment") == {1: 0.96, 2: 0, None: None}


def test_handles_edge_case_rows(spark):
    result_df = fingerprint_documents(
        make_documents_df(spark, EDGE_CASE_ROWS, "sketch", "fingerprint"), scale=1
    )
    results_by_id = collect_by_id(
        result_df, "fingerprint", estimate_jaccard(F.col("sketch"), F.col("sketch"))
    )
    assert [
        doc_id for doc_id, (fingerprint, _) in results_by_id.items() if not fingerprint
    ] == [1, 2, 3]
    assert {jaccard for _, jaccard in results_by_id.values()} == {
        1
    } and result_df.count() == len(EDGE_CASE_ROWS)
    assert fingerprint_documents(make_documents_df(spark, [])).isEmpty()
