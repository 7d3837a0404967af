"""Tests that near-duplicate connected components match brute-force pairwise comparison, regardless of slice size."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.brute_force import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    collect_by_id,
    compute_expected_components,
    make_documents_df,
    generate_text,
)
from tests.support import collect_sorted_rows
from tiffin.llm import jobs, near_duplicates
from tiffin.llm.corpus import read_table
from tiffin.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tiffin.llm.set_sketch import (
    estimate_similarity,
    merge_registers,
    compute_registers,
)
from tiffin.plans import joins


def mutate_text(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def test_registers_merge_and_estimate_similarity():
    elements = np.random.default_rng(1).integers(-(2**63), 2**63, 3000)
    spans = [
        (0, 1000),
        (0, 1000),
        (100, 1100),
        (0, 500),
        (1000, 3000),
        (0, 3000),
        (0, 0),
    ]
    sets = [elements[start:end] for start, end in spans]
    registers = compute_registers(pa.array(sets))
    estimates = estimate_similarity(
        registers[0], 1000, registers[1:5], np.array([1000, 1000, 500, 2000])
    )
    assert estimates == pytest.approx([1, 900 / 1100, 0.5, 0], abs=0.06)
    assert (merge_registers(registers[[0, 4, 6]]) == registers[5]).all()
    assert (compute_registers(pa.array(sets[3:4]))[0] == registers[3]).all()


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = compute_expected_components(
        collect_sorted_rows(
            read_table(spark, sample_dir, "documents"), "doc_id", "text"
        ),
        85,
    )
    assert (
        collect_by_id(
            jobs.near_duplicates(spark, sample_dir), "n_shingles", "component_id"
        )
        == expected
    )


def test_dense_clusters_chains_and_templates_in_small_slices_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "SLICE_SHINGLES", 4000)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    base_text = generate_text(1, 150)
    chain_words = generate_text(2, 500).split()
    dense_cluster = [mutate_text(base_text, seed, seed % 5) for seed in range(100)]
    peripheral_variants = [
        mutate_text(text, 1000 + seed, 1)
        for seed, text in enumerate(dense_cluster[4::5])
    ]
    chain = [" ".join(chain_words[start : start + 150]) for start in range(0, 350, 9)]
    templated = [
        f"{generate_text(3, 120)} {generate_text(seed, 16)}" for seed in range(200, 260)
    ]
    texts = (
        dense_cluster
        + peripheral_variants
        + chain
        + templated
        + [templated[0] + " more"]
    )
    rows = list(zip(random.Random(1).sample(range(-500, 500), len(texts)), texts))
    result_df = find_near_duplicates(make_documents_df(spark, rows), percent=85)
    assert collect_by_id(
        result_df, "n_shingles", "component_id"
    ) == compute_expected_components(rows, 85)


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = generate_text(5, 104).split()
    rows = [
        *EDGE_CASE_ROWS,
        (6, "twice\nthe same  ROW"),
        (7, "émile İ ß 梦 🙂 \x00 1"),
        (8, VERY_LONG_TEXT + " end"),
    ]
    rows += [
        (10, " ".join(words)),
        (11, " ".join(words[:89])),
        (12, " ".join(words[16:])),
    ]
    result_df = find_near_duplicates(
        make_documents_df(spark, rows, "registers", "area"), percent=85
    )
    expected = compute_expected_components(
        [row for row in rows if row[0] is not None], 85
    )
    assert collect_by_id(result_df, "n_shingles", "component_id") == expected
    assert collect_sorted_rows(
        result_df.filter("not kept or n_rows > 1"), "doc_id"
    ) == [(4,), (6,), (8,), (11,)]


@pytest.mark.parametrize("percent", [50, 80])
def test_links_all_pairs_at_exact_threshold(spark, percent):
    full_texts = [generate_text(seed, 104) for seed in range(1, 1501)]
    prefixes = [" ".join(text.split()[: percent + 4]) for text in full_texts]
    result_df = find_near_duplicates(
        make_documents_df(spark, list(enumerate(full_texts + prefixes))), percent
    )
    assert collect_by_id(result_df, "component_id") == {
        doc_id: doc_id % len(full_texts) for doc_id in range(2 * len(full_texts))
    }


@pytest.mark.parametrize("percent", [0, 1, 101])
def test_rejects_unsupported_thresholds(spark, percent):
    with pytest.raises(ValueError, match="cannot find overlaps"):
        find_near_duplicates(make_documents_df(spark, []), percent)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    input_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS[:-1], (6, "twice the same row")], "kept"
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "extra") for doc_id in (1, 2, 3, 4, 5, None)
    ]


def test_handles_empty_table(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()
