"""Brute-force reference implementations of the corpus operators, and small test corpora."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

LOWER_ASCII = str.maketrans(ascii_uppercase, ascii_lowercase)


def generate_text(seed: int, n_words: int) -> str:
    """Generate a sequence of random words that is distinct for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("etaoinshr", k=rng.randint(2, 7))) for _ in range(n_words)
    )


VERY_LONG_TEXT = generate_text(0, 250_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "Twice the SAME row"),
    (4, "Twice the SAME row"),
    (None, "A row without an id"),
    (5, "Émile İ ß 梦 🙂 \x00 1"),
    (-(2**63), VERY_LONG_TEXT),
]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], *extra_columns: str
) -> DataFrame:
    """Build a documents DataFrame from `(doc_id, text)` rows, with null `lang`, `source` and `n_chars`.

    `extra_columns` are added as constant columns to test for column name collisions.
    """
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    df = spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )
    extra_exprs = (f"'extra' as `{name}`" for name in extra_columns)
    return df.selectExpr(
        "*",
        "string(null) as lang",
        "string(null) as source",
        "bigint(null) as n_chars",
        *extra_exprs,
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    rows = df.select("doc_id", *columns).collect()
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_ASCII))
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def compute_expected_components(
    rows: list[tuple], percent: int
) -> dict[int, tuple[int, int]]:
    """Return `(n_shingles, component_id)` per document ID by comparing all document pairs that share a shingle."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    parent = {doc_id: doc_id for doc_id in shingle_sets}
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)

    def find_root(doc_id: int) -> int:
        return doc_id if parent[doc_id] == doc_id else find_root(parent[doc_id])

    for a, b in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        intersection_size = len(shingle_sets[a] & shingle_sets[b])
        if 100 * intersection_size >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - intersection_size
        ):
            min_root, max_root = sorted((find_root(a), find_root(b)))
            parent[max_root] = min_root
    return {
        doc_id: (len(doc_shingles), find_root(doc_id))
        for doc_id, doc_shingles in shingle_sets.items()
    }
