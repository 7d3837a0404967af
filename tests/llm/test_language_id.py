"""Tests for language identification: held-out accuracy and agreement with reference naive Bayes posteriors."""

import math
import re
from collections import Counter

import pytest

from tests.llm.brute_force import EDGE_CASE_ROWS, collect_by_id, make_documents_df
from tests.support import collect_sorted_rows
from tiffin.llm import jobs, language_id
from tiffin.llm.corpus import read_table
from tiffin.llm.language_id import fit_language_model, identify_languages

SAMPLES = [
    ("en", "The cat sat on the mat."),
    ("en", "that is it"),
    ("de", "Die Katze saß auf der Matte!"),
]


def fit(spark, samples, **options):
    return fit_language_model(
        spark.createDataFrame(samples, "lang string, text string"), **options
    )


def test_held_out_accuracy(spark, sample_dir):
    predictions_df = jobs.languages(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        >= 0.99
    )


def test_posteriors_match_unhashed_naive_bayes(spark):
    def extract_ngrams(text):
        normalized = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
        return [
            normalized[i : i + n]
            for n in (1, 2, 3, 4)
            for i in range(len(normalized) - n + 1)
        ]

    def compute_joint_likelihood(language, text):
        language_samples = [sample for label, sample in SAMPLES if label == language]
        counts = Counter(
            ngram for sample in language_samples for ngram in extract_ngrams(sample)
        )
        return len(language_samples) * math.prod(
            (counts[ngram] + 1) / (counts.total() + 2**22)
            for ngram in extract_ngrams(text)
        )

    texts = ["a", "SASS, 12 saß", "the", "ü"]
    model = fit(
        spark, SAMPLES + [(None, "x"), ("fr", None)], hash_bits=22, smoothing=1.0
    )
    predictions = collect_by_id(
        identify_languages(
            make_documents_df(spark, list(enumerate(texts))).coalesce(1), model
        ),
        "lang_pred",
        "score",
    )
    for doc_id, text in enumerate(texts):
        likelihoods = {
            language: compute_joint_likelihood(language, text)
            for language in ("de", "en")
        }
        best_language = max(likelihoods, key=likelihoods.get)
        assert predictions[doc_id] == (
            best_language,
            pytest.approx(likelihoods[best_language] / sum(likelihoods.values()), 1e-3),
        )


def test_handles_edge_case_rows_and_ties(spark):
    model = fit(spark, [("b", "same"), ("a", "same")])
    predictions_df = identify_languages(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (6, "12 + 3!")], "score", "gram"),
        model,
    )
    assert Counter(
        collect_sorted_rows(predictions_df, "lang_pred", "score", "gram")
    ) == {("und", 0, "extra"): 4, ("a", 0.5, "extra"): 5}
    assert identify_languages(make_documents_df(spark, []), model).isEmpty()


def test_empty_training_set_predicts_undetermined(spark):
    assert collect_by_id(
        identify_languages(make_documents_df(spark, [(1, "text")]), fit(spark, [])),
        "lang_pred",
    ) == {1: "und"}


def test_rejects_model_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_CELLS", 1 << 17)
    with pytest.raises(ValueError, match="languages"):
        fit(spark, SAMPLES)
