"""Tests that the quality model learns ordinal grades and detects low-quality text in held-out documents."""

import numpy as np
import pytest

from tests.llm.brute_force import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents_df,
    generate_text,
)
from tests.support import collect_sorted_rows
from tiffin.llm import jobs
from tiffin.llm.corpus import sample_labelled_documents, read_table
from tiffin.llm.fitting import minimize
from tiffin.llm.quality import drop_low_quality, fit_quality_model, score_quality


def generate_graded_text(seed: int, grade: int) -> str:
    """Generate synthetic text for a grade from 0 to 3, corrupting more words at lower grades."""
    return " ".join(
        word if i % 3 < grade else f"{word.upper()}###"
        for i, word in enumerate(generate_text(seed, 60).split())
    )


def test_minimize_converges_on_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        return (1 - x) ** 2 + 10 * (y - x * x) ** 2, np.array(
            [2 * x - 2 - 40 * x * (y - x * x), 20 * (y - x * x)]
        )

    assert minimize(rosenbrock, np.zeros(2)) == pytest.approx([1, 1], abs=0.01)


def test_learns_four_ordinal_grades(spark):
    docs = make_documents_df(
        spark, [(n, generate_graded_text(n, n % 4)) for n in range(240)]
    )
    labels_df = docs.filter("doc_id < 200").selectExpr("doc_id", "doc_id % 4 as stars")
    model = fit_quality_model(docs, labels_df, "stars", n_grades=4)
    assert (np.diff(model.thresholds) > 0).all()
    predictions = collect_by_id(
        score_quality(docs.filter("doc_id >= 200"), model, least_grade=2),
        "expected_grade",
        "selected",
    )
    assert predictions == {
        n: (pytest.approx(n % 4, abs=0.35), n % 4 >= 2) for n in range(200, 240)
    }


def test_held_out_accuracy(spark, sample_dir):
    predictions_df = jobs.quality_grades(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(int(selected) = quality))")
        .first()[0]
        >= 0.97
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = make_documents_df(spark, [(n, "text") for n in range(2000)])
    labels_df = docs.selectExpr("doc_id", "1 as quality")
    first, second = (
        collect_sorted_rows(sample_labelled_documents(docs, df, "quality", 50))
        for df in (labels_df, labels_df.repartition(7))
    )
    assert first == second and len(first) == 50


def test_handles_edge_case_rows_without_valid_labels(spark):
    input_df = make_documents_df(spark, EDGE_CASE_ROWS, "selected", "row")
    model = fit_quality_model(
        input_df,
        spark.createDataFrame(
            [(4, None), (5, 7), (None, 1)], "doc_id long, quality int"
        ),
    )
    grades = collect_by_id(score_quality(input_df, model), "expected_grade")
    assert grades == {
        doc_id: 0.5 if text and text.strip() else 0 for doc_id, text in EDGE_CASE_ROWS
    }
    remaining_rows = collect_sorted_rows(
        drop_low_quality(input_df, model), "doc_id", "selected", "row"
    )
    assert remaining_rows == [
        (doc_id, "extra", "extra") for doc_id in (-(2**63), 4, 4, 5, None)
    ]
    assert score_quality(make_documents_df(spark, []), model).isEmpty()
