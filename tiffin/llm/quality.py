"""Text quality classifier using ordinal regression with a cumulative logit link on hashed text features.

A single weight vector scores each text, and ordered thresholds divide the scores into grades, so that
`P(grade > k) = sigmoid(score - threshold[k])`. Each word contributes to four features: its hash bucket, its shape, and
the distances to the previous occurrences of the word and of the bigram it ends. A feature's value is the square root of
its relative frequency, which makes texts of different lengths comparable.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.batches import (
    hash_strings,
    get_offsets_and_bytes,
    sizes_to_offsets,
    segment_sums,
    split_words,
    with_computed_columns,
)
from tiffin.llm.columns import select_with_row_struct, null_to_empty
from tiffin.llm.corpus import sample_labelled_documents
from tiffin.llm.fitting import minimize, sigmoid

WORD_BUCKETS = 1 << 12

# A word shape encodes the classes of the first and last bytes, an upper-case flag, and the log2-bucketed length.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "\"'()[]-",
    string.punctuation,
)
_BYTE_CLASS = np.array(
    [
        next((n for n, chars in enumerate(_CHAR_CLASSES, 1) if chr(byte) in chars), 0)
        for byte in range(256)
    ]
)
_SHAPES, _DISTANCES = 8 * 8 * 2 * 8, 16
N_FEATURES = WORD_BUCKETS + _SHAPES + 2 * _DISTANCES


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    thresholds: np.ndarray


class _SparseMatrix(NamedTuple):
    """A compressed sparse row (CSR) matrix with `N_FEATURES` columns."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return segment_sums(weights.take(self.columns) * self.values, self.offsets)

    def transposed_times(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns,
            np.repeat(row_weights, np.diff(self.offsets)) * self.values,
            N_FEATURES,
        )


def fit_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    rating_col: str = "quality",
    n_grades: int = 2,
    max_examples: int = 8_000,
    l2_penalty: float = 0.05,
) -> QualityModel:
    """Fit a model to document `ratings` from 0 to `n_grades - 1`, ignoring null and out-of-range ratings.

    Uses at most `max_examples` rated documents. Features (up to `N_FEATURES` per document) are extracted on executors
    and collected to the driver for fitting. With no training examples, all grades are equally likely.
    """

    def featurize(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        for matrix in map(_extract_features, batches):
            yield [
                pa.ListArray.from_arrays(matrix.offsets, part)
                for part in (matrix.columns, matrix.values)
            ]

    valid_ratings = ratings.filter(F.col(rating_col).between(0, n_grades - 1))
    sample = sample_labelled_documents(
        documents, valid_ratings, rating_col, max_examples
    )
    featurized = with_computed_columns(
        sample, F.col("text"), "columns array<short>, values array<float>", featurize
    )
    table = featurized.drop("text").toArrow().sort_by("doc_id")
    columns = table["columns"].combine_chunks()
    values = table["values"].combine_chunks()
    offsets = sizes_to_offsets(columns.value_lengths().to_numpy())
    matrix = _SparseMatrix(
        offsets,
        columns.flatten().to_numpy().astype(np.intp),
        values.flatten().to_numpy(),
    )
    return _fit_ordinal_regression(
        matrix, table["label"].to_numpy(), n_grades, l2_penalty
    )


def score_quality(
    documents: DataFrame, model: QualityModel, least_grade: int = 1, cutoff: float = 0.5
) -> DataFrame:
    """Add `expected_grade`, `tail_probability` (`P(grade >= least_grade)`) and `selected` (probability >= `cutoff`).

    Null or blank text gets grade 0 with probability 1. Duplicate rows are preserved, and existing columns with the
    output names are overwritten.
    """
    if not 1 <= least_grade <= len(model.thresholds):
        raise ValueError(f"least_grade must be from 1 to {len(model.thresholds)}")

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        for matrix in map(_extract_features, batches):
            tail_probs = sigmoid(
                matrix.times(model.weights) - model.thresholds[:, None]
            ) * (np.diff(matrix.offsets) > 0)
            yield tail_probs.sum(axis=0), tail_probs[least_grade - 1], tail_probs[
                least_grade - 1
            ] >= cutoff

    schema = "expected_grade double, tail_probability double, selected boolean"
    return with_computed_columns(
        documents, null_to_empty("text"), schema, score_batches
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, least_grade: int = 1, cutoff: float = 0.5
) -> DataFrame:
    """Return the rows selected by `score_quality`, with their original columns unchanged."""
    return (
        score_quality(
            select_with_row_struct(documents, "text"), model, least_grade, cutoff
        )
        .filter("selected")
        .select("row.*")
    )


def _extract_features(texts: pa.Array) -> _SparseMatrix:
    vocabulary, codes, rows = split_words(texts)
    prev_codes = np.where(np.diff(rows, prepend=-1), 0, np.roll(codes, 1) + 1)
    bigram_codes = (
        pa.array(codes.astype(np.int64) << 32 | prev_codes)
        .dictionary_encode()
        .indices.to_numpy()
    )
    columns = (
        (hash_strings(vocabulary) % WORD_BUCKETS).astype(np.int32).take(codes),
        WORD_BUCKETS + _encode_word_shapes(vocabulary).take(codes),
        WORD_BUCKETS + _SHAPES + _repeat_distances(codes, rows),
        WORD_BUCKETS + _SHAPES + _DISTANCES + _repeat_distances(bigram_codes, rows),
    )
    row_starts = (rows * N_FEATURES).astype(np.int32)
    flat_indices, counts = np.unique(
        np.concatenate([row_starts + indices for indices in columns]),
        return_counts=True,
    )
    row_indices, column_indices = np.divmod(flat_indices, N_FEATURES)
    values = np.sqrt(counts / np.bincount(rows)[row_indices]).astype(np.float32)
    return _SparseMatrix(
        sizes_to_offsets(np.bincount(row_indices, minlength=len(texts))),
        column_indices,
        values,
    )


def _bit_lengths(values: np.ndarray, n_buckets: int) -> np.ndarray:
    return np.minimum(np.frexp(values)[1], n_buckets - 1)


def _encode_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    offsets, data = get_offsets_and_bytes(vocabulary)
    data = np.append(data, np.uint8(0))
    boundary_classes = (
        _BYTE_CLASS[data[offsets[:-1]]] * 8 + _BYTE_CLASS[data[offsets[1:] - 1]]
    )
    is_upper = pc.ascii_is_upper(vocabulary).to_numpy(zero_copy_only=False)
    return (
        (boundary_classes * 2 + is_upper) * 8 + _bit_lengths(np.diff(offsets), 8)
    ).astype(np.int32)


def _repeat_distances(codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the log2-bucketed distance to each code's previous occurrence in the same text, or 0 if there is none."""
    sorted_keys = np.sort(codes.astype(np.int64) << 32 | np.arange(len(codes)))
    positions = sorted_keys & 0xFFFFFFFF
    repeats = np.flatnonzero(
        (np.diff(sorted_keys >> 32) == 0) & (np.diff(rows[positions]) == 0)
    )
    distances = np.zeros(len(codes), np.int32)
    distances[positions[repeats + 1]] = _bit_lengths(
        positions[repeats + 1] - positions[repeats], _DISTANCES
    )
    return distances


def _fit_ordinal_regression(
    matrix: _SparseMatrix, grades: np.ndarray, n_grades: int, l2_penalty: float
) -> QualityModel:
    """Fit by L2-penalised maximum likelihood, optimising the first threshold and log gaps to keep thresholds ordered."""
    uniform_thresholds = np.log(np.arange(1, n_grades) / np.arange(n_grades - 1, 0, -1))
    initial_params = np.concatenate(
        [
            np.zeros(N_FEATURES),
            uniform_thresholds[:1],
            np.log(np.diff(uniform_thresholds)),
        ]
    )

    def to_model(params: np.ndarray) -> QualityModel:
        return QualityModel(
            params[:N_FEATURES],
            np.cumsum([params[N_FEATURES], *np.exp(params[N_FEATURES + 1 :])]),
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = to_model(params)
        scores = matrix.times(model.weights)
        edges = np.array([-np.inf, *model.thresholds, np.inf])
        p_at_least = sigmoid(scores - edges[grades])
        p_greater = sigmoid(scores - edges[grades + 1])
        likelihood = np.maximum(p_at_least - p_greater, 1e-12)
        lower = p_at_least * (1 - p_at_least) / likelihood
        upper = p_greater * (1 - p_greater) / likelihood
        edge_gradient = np.bincount(grades, lower, n_grades + 1) - np.bincount(
            grades + 1, upper, n_grades + 1
        )
        gap_gradient = np.cumsum(edge_gradient[-2:0:-1])[::-1] * np.array(
            [1, *np.diff(model.thresholds)]
        )
        gradient = np.concatenate(
            [matrix.transposed_times(upper - lower), gap_gradient]
        )
        delta = params - initial_params
        return (
            l2_penalty / 2 * (delta @ delta) - np.log(likelihood).sum(),
            gradient + l2_penalty * delta,
        )

    return to_model(minimize(objective, initial_params))
