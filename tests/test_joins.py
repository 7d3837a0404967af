"""Equi-join rewrites return the same pairs as a filtered cross join, and skewed keys are split."""

import random
from functools import cache

import pytest
from pyspark.sql import functions as F

from tests.one_at_a_time import holds
from tests.support import assert_rows, session_settings
from tiffin.jobs.ordering import screen_orders
from tiffin.plans.components import connected_components
from tiffin.plans.joins import (
    join_at_most,
    join_containing,
    join_similar,
    skew_join,
    key_range_predicate,
)


def generate_random_texts(seed, alphabet, max_length, count):
    rng = random.Random(seed)
    return sorted(
        {
            "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
            for _ in range(count)
        }
    )


def column(spark, values, schema):
    return spark.createDataFrame([(value,) for value in values], schema)


@pytest.mark.parametrize("key", [None, "id"])
def test_substring_join_with_wildcards_and_special_characters(spark, key):
    alphabet = "aaabbb%_\\\n.([é😀$"
    texts = generate_random_texts(1, alphabet, 12, 150)
    patterns = generate_random_texts(2, alphabet, 5, 300)
    texts_df = spark.createDataFrame(enumerate(texts), "id long, text string")
    joined = join_containing(
        texts_df, "text", column(spark, patterns, "pattern string"), "pattern", key
    )
    expected = [
        (text, pattern)
        for text in texts
        for pattern in patterns
        if holds(text, pattern)
    ]
    assert_rows(joined.select("text", "pattern"), expected)


def test_substring_join_matches_end_of_long_text_without_catastrophic_backtracking(
    spark,
):
    texts = spark.createDataFrame(
        [(1, "a" * 300_000 + "prawn")], "id long, text string"
    )
    patterns = column(
        spark, ["prawn", "a%" * 30 + "pr_wn", "a%" * 30 + "crab"], "pattern string"
    )
    assert join_containing(texts, "text", patterns, "pattern", key="id").count() == 2


def test_fuzzy_join(spark):
    @cache
    def edit_distance(a, b):
        if not a or not b:
            return len(a + b)
        return min(
            edit_distance(a[1:], b) + 1,
            edit_distance(a, b[1:]) + 1,
            edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
        )

    texts = generate_random_texts(3, "aabc_é😀", 8, 200)
    terms = generate_random_texts(4, "aabc%é😀", 8, 60)
    joined = join_similar(
        column(spark, texts, "text string"), column(spark, terms, "term string"), 2
    )
    assert_rows(
        joined,
        [
            (a, b, edit_distance(a, b))
            for a in texts
            for b in terms
            if edit_distance(a, b) <= 2
        ],
    )


def test_inequality_join_over_full_int64_range(spark):
    values = [
        -(2**63),
        -7,
        -1,
        0,
        1,
        2,
        3,
        4,
        511,
        512,
        513,
        2**13,
        2**14,
        2**40,
        2**63 - 1,
    ]
    joined = join_at_most(
        column(spark, [None, *values], "most long"),
        "most",
        column(spark, values, "n long"),
        "n",
    )
    assert_rows(
        joined,
        [
            (upper_bound, value)
            for upper_bound in values
            for value in values
            if value <= upper_bound
        ],
    )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, capsys):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    skewed_df = spark.range(0, 150_000, 1, 12).selectExpr(
        "id", "if(id % 3 = 0, 0, id) as key"
    )
    with session_settings(spark, settings):
        joined = skew_join(skewed_df, skewed_df.groupBy("key").count(), "key")
        total = (
            joined.groupBy("key")
            .agg(F.max_by("count", "id").alias("count"))
            .agg(F.sum("count"))
        )
        assert total.collect()[0][0] == 150_000
        total.explain()
    assert "skew=true" in capsys.readouterr().out


def test_screening_shuffles_requests_at_most_three_times(spark, sample_dir):
    def count_request_shuffles(node):
        children = [node.children().apply(i) for i in range(node.children().size())]
        child_counts = [
            count
            for count in map(count_request_shuffles, children)
            if count is not None
        ]
        if child_counts:
            return max(child_counts) + (node.nodeName() == "Exchange")
        return 0 if "request_id" in node.output().toString() else None

    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "16k",
    }
    with session_settings(spark, settings | {"spark.sql.shuffle.partitions": "2"}):
        assert (
            count_request_shuffles(
                screen_orders(spark, sample_dir)._jdf.queryExecution().executedPlan()
            )
            <= 3
        )


def test_key_range_predicate_covers_batch_keys_with_few_false_positives(spark):
    keys = [-(2**63), -5, 17, 400_000, *range(900_000, 901_000), 2**63 - 1]
    batch = column(spark, [None, *keys], "id long")
    assert batch.filter(key_range_predicate(batch, "id")).count() == len(keys)
    assert (
        spark.range(1_000_000).filter(key_range_predicate(batch, "id")).count() == 1002
    )
    assert key_range_predicate(batch.limit(0), "id") == "false"


@pytest.mark.usefixtures("as_on_a_cluster")
def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(5).sample(range(1000, 1300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 600)),
        (-1, 2),
        (2, 3),
        (3, -1),
        (9, 9),
    ]
    expected = [(node, 1000) for node in range(1001, 1300)] + [
        (node, 400) for node in range(401, 600)
    ]
    assert_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long")),
        [*expected, (2, -1), (3, -1)],
    )
