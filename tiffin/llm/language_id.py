"""Language identification using multinomial naive Bayes over hashed character n-grams.

Letters are lowercased and each run of non-letters is collapsed to one space, so digits and symbols carry no weight.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.batches import (
    map_chunks,
    sizes_to_offsets,
    segment_sums,
    to_list,
    with_computed_columns,
)
from tiffin.llm.columns import null_to_empty

UNDETERMINED = "und"

# Maximum model size (languages x buckets), since the model is collected to the driver and broadcast.
MAX_CELLS = 1 << 25

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    longest_gram: int
    hash_bits: int


def fit_language_model(
    labelled_documents: DataFrame,
    max_ngram_size: int = 4,
    hash_bits: int = 17,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Fit the model on n-gram counts from rows with non-null `text` and `lang`. Rows are not deduplicated.

    Counts are pre-aggregated within each task, so the shuffle and the result are bounded by the model size.
    """
    examples = labelled_documents.select("lang", "text").dropna()
    n_buckets = 1 << hash_bits
    doc_counts = dict(
        examples.groupBy("lang")
        .count()
        .orderBy("lang")
        .take(MAX_CELLS // n_buckets + 1)
    )
    if len(doc_counts) * n_buckets > MAX_CELLS:
        raise ValueError(
            f"more than {MAX_CELLS // n_buckets} languages; lower hash_bits"
        )
    language_to_index = {language: index for index, language in enumerate(doc_counts)}

    def count_ngrams(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_language = defaultdict(lambda: np.zeros(n_buckets + 1, np.int64))
        for chunk in chunks:
            for language in chunk["lang"].unique():
                code_points, offsets = _extract_code_points(
                    chunk["text"].filter(pc.equal(chunk["lang"], language))
                )
                for buckets in _hash_ngrams(
                    code_points, offsets, max_ngram_size, hash_bits
                ):
                    counts_by_language[
                        language_to_index[language.as_py()]
                    ] += np.bincount(buckets, minlength=n_buckets + 1)
        for index, bucket_counts in counts_by_language.items():
            nonzero_buckets = np.flatnonzero(bucket_counts[:n_buckets])
            yield pa.record_batch(
                {
                    "cell": index * n_buckets + nonzero_buckets,
                    "count": bucket_counts[nonzero_buckets],
                }
            )

    partial_counts = map_chunks(examples, count_ngrams, "cell long, count long")
    cell_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.full((len(doc_counts), n_buckets), smoothing)
    counts.ravel()[cell_counts["cell"].to_numpy()] += cell_counts["count"].to_numpy()
    log_probabilities = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    log_priors = np.log(
        np.array(list(doc_counts.values())) / max(sum(doc_counts.values()), 1)
    )
    return LanguageModel(
        tuple(doc_counts), log_priors, log_probabilities, max_ngram_size, hash_bits
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of the full `text`, and `score`, its posterior probability.

    The prediction is `und` with score 0 if the text is null or has no letters, or if the model is empty. Ties are
    broken alphabetically. Duplicate rows are preserved, and existing columns with the output names are overwritten.
    """
    if not model.languages:
        return documents.withColumns(
            {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
        )
    # Pad with a zero column for the sentinel bucket, which holds n-grams that cross a text boundary.
    broadcast_log_probs = documents.sparkSession.sparkContext.broadcast(
        np.pad(model.log_probabilities, [(0, 0), (0, 1)])
    )
    languages = np.array(model.languages)
    log_priors = model.log_priors
    max_ngram_size = model.longest_gram
    hash_bits = model.hash_bits

    def predict_chunks(chunks: Iterator[pa.Array]) -> Iterator[tuple]:
        for texts in chunks:
            code_points, offsets = _extract_code_points(texts)
            log_joint = np.tile(log_priors[:, None], len(texts))
            # `buckets` and `offsets` are the column indices and row pointers of a sparse (CSR) matrix of ones.
            for buckets in _hash_ngrams(
                code_points, offsets, max_ngram_size, hash_bits
            ):
                log_joint += [
                    segment_sums(row.take(buckets), offsets)
                    for row in broadcast_log_probs.value
                ]
            posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
            has_letter = np.diff(offsets) > 1
            yield np.where(
                has_letter, languages[log_joint.argmax(axis=0)], UNDETERMINED
            ), posterior * has_letter

    return with_computed_columns(
        documents,
        null_to_empty("text"),
        "lang_pred string, score double",
        predict_chunks,
    )


def _extract_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated, normalized code points of all texts and the offset of each text.

    Each text is padded with a space on both sides. A text with no letters is reduced to a single space.
    """
    padded = [f" {text} " for text in to_list(texts)]
    offsets = sizes_to_offsets([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    translation_table = np.bincount(code_points).astype(np.uint32)
    unique_codes = np.flatnonzero(translation_table)
    translation_table[unique_codes] = [
        ord(char.lower()[0]) if char.isalpha() else _SPACE
        for char in map(chr, unique_codes.tolist())
    ]
    code_points = translation_table.take(code_points)
    keep_mask = code_points != _SPACE
    keep_mask[1:] = keep_mask[1:] | keep_mask[:-1]
    keep_mask[offsets[:-1]] = True
    keep_indices = np.flatnonzero(keep_mask)
    return code_points.take(keep_indices), np.searchsorted(keep_indices, offsets)


def _hash_ngrams(
    code_points: np.ndarray, offsets: np.ndarray, max_ngram_size: int, hash_bits: int
) -> Iterator[np.ndarray]:
    """For each n-gram size, yield the hash bucket of the n-gram starting at every position.

    N-grams that run past the end of their text get the sentinel bucket `2 ** hash_bits`.
    """
    hashes = np.zeros(len(code_points), np.uint32)
    for shift in range(max_ngram_size):
        hashes = (
            hashes ^ (hashes >> 15) ^ np.roll(code_points, -shift)
        ) * _HASH_MULTIPLIER
        buckets = (hashes >> (32 - hash_bits)).astype(np.intp)
        for distance_from_end in range(1, shift + 1):
            buckets[np.maximum(offsets[1:] - distance_from_end, offsets[:-1])] = (
                1 << hash_bits
            )
        yield buckets
