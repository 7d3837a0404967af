"""Tests that index-based decontamination matches a brute-force sliding-window search."""

import random
from itertools import product

import duckdb
import pytest

from tests.llm.brute_force import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    collect_by_id,
    make_documents_df,
)
from tests.support import assert_rows, collect_sorted_rows
from tiffin.llm import jobs
from tiffin.llm.decontamination import (
    find_contamination,
    drop_contaminated,
    build_benchmark_index,
)
from tiffin.llm.phrase_index import build_index, find_phrases, open_index
from tiffin.llm.specs import BENCHMARK_OVERLAP_SQL
from tiffin.plans import joins


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def make_phrases_df(spark, texts):
    return spark.createDataFrame([(text,) for text in texts], "phrase string")


def test_benchmark_overlap_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
    assert_rows(
        jobs.benchmark_overlap(spark, sample_dir),
        connection.execute(BENCHMARK_OVERLAP_SQL).fetchall(),
    )


def test_finds_phrases_of_frequent_terms_without_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    texts = [random.Random(seed).choices("aaabbc", k=60) for seed in range(10)]
    phrases = [
        list(words) for length in (1, 2, 5) for words in product("abc", repeat=length)
    ] + [["a", "z"]]
    build_index(
        make_documents_df(
            spark, [(n, " ".join(words)) for n, words in enumerate(texts)]
        ),
        str(tmp_path / "index"),
    )
    matches_df = find_phrases(
        open_index(spark, str(tmp_path / "index")),
        make_phrases_df(spark, map(" ".join, phrases)),
    )
    expected = [
        (" ".join(phrase), doc_id, start, start + len(phrase) - 1, True)
        for (doc_id, words), phrase, start in product(
            enumerate(texts), phrases, range(60)
        )
        if words[start : start + len(phrase)] == phrase
    ]
    assert_rows(matches_df, expected)


@pytest.mark.parametrize(
    ("slop", "expected"),
    [(0, {1: (1, 4, True)}), (1, {1: (1, 4, True), 2: (0, 4, False)})],
)
def test_proximity_search_respects_slop(spark, tmp_path, slop, expected):
    rows = [
        (1, "See: the QUICK, brown fox"),
        (2, "the quick dark brown fox"),
        (3, "the x x x quick x x brown fox"),
    ]
    index = build_index(make_documents_df(spark, rows), str(tmp_path / "index"))
    matches_df = find_phrases(
        index, make_phrases_df(spark, ["the quick brown fox"]), slop
    )
    assert collect_by_id(matches_df, "first", "last", "exact") == expected


def test_handles_edge_case_rows(spark):
    suffix = " ".join(VERY_LONG_TEXT.split()[-12:])
    items = [
        (9, "the same"),
        (10, "Same row!"),
        (10, "Same row!"),
        (11, suffix),
        (None, "Émile"),
        (12, "émile İ"),
    ]
    items = make_benchmark_df(spark, [*items, (13, None), (14, "?!")])
    input_df = make_documents_df(spark, EDGE_CASE_ROWS, "term", "position")
    assert collect_by_id(
        find_contamination(build_benchmark_index(input_df, items), items),
        "n_words",
        "hit_positions",
        "item_ids",
    ) == {
        **dict.fromkeys((1, 2, 3), (0, [], [])),
        4: (4, [1, 2, 3], ["10", "9"]),
        5: (6, [0], []),
        -(2**63): (250_000, list(range(249_988, 250_000)), ["11"]),
    }
    assert collect_sorted_rows(
        drop_contaminated(input_df, items), "doc_id", "term"
    ) == [(n, "extra") for n in (1, 2, 3, None)]


def test_handles_empty_tables(spark):
    empty_benchmark_df = make_benchmark_df(spark, [])
    benchmark_df = make_benchmark_df(spark, [(1, "a")])
    assert collect_sorted_rows(
        find_contamination(
            build_benchmark_index(
                make_documents_df(spark, [(1, "a b")]), empty_benchmark_df
            ),
            empty_benchmark_df,
        )
    ) == [(1, 2, [], [])]
    assert find_contamination(
        build_benchmark_index(make_documents_df(spark, []), benchmark_df), benchmark_df
    ).isEmpty()
