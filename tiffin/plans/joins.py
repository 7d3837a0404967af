"""Skew-tolerant joins, and inequality, substring and fuzzy joins expressed as equi-joins.

Spark broadcasts a side when its file size or shuffle output is below the session's threshold, and shuffles it
otherwise. This module only hints a broadcast after measuring the data, or for a table of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.text import contains_pattern, char_ngrams, required_ngram
from tiffin.session import get_target_parallelism

# Values of this many bits or more share one bucket, which limits row replication in `join_at_most`.
_TOP_MAGNITUDE = 14

BROADCAST_BYTES = 32 << 20
_MAX_KEY_RANGES = 12

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
SIEVE_WORDS = 1 << 18


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def skew_join(
    df: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, which may be skewed on the join key, to `other`.

    Adaptive query execution splits a skewed partition only when both sides of a join come directly from a shuffle
    and nothing downstream relies on the join's partitioning. The split is silently skipped when `other` was just
    aggregated on the key or the next step reuses the key. Joining on computed copies of the key avoids both cases.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_aliases = [f"_on_{key}" for key in keys]
    key_exprs = [
        f"greatest({key}, {key}) as {alias}" for key, alias in zip(keys, key_aliases)
    ]
    right = other.selectExpr(*key_exprs, f"* except ({', '.join(keys)})")
    return (
        df.selectExpr(*key_exprs, "*").join(right, key_aliases, how).drop(*key_aliases)
    )


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Keep rows whose `keys` occur in `keys_df`, plus some false positives, to reduce shuffling in a later exact join.

    The keys are broadcast as a Bloom filter, so `df` is not shuffled. More keys raise the false positive rate, but
    memory use stays bounded. The keys must have the same types on both sides.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"pmod({key_hash}, {SIEVE_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (48, 54)
    )
    bloom_filter = keys_df.groupBy(F.expr(f"{word_index} as _word")).agg(
        F.expr(f"bit_or({bitmask}) as _bits")
    )
    return df.join(
        F.broadcast(bloom_filter),
        F.expr(f"_word = {word_index} and (~_bits & ({bitmask})) = 0"),
        "left_semi",
    )


def _fits_broadcast(df: DataFrame) -> bool:
    return (
        df.selectExpr("coalesce(sum(octet_length(to_json(struct(*)))), 0)").first()[0]
        <= BROADCAST_BYTES
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if `df` serialized as JSON fits in `BROADCAST_BYTES`, and a sort-merge join otherwise.

    Measuring the size executes the plan, so pass a stored table or something cheaply derived from one.
    """
    return df.hint("broadcast" if _fits_broadcast(df) else "merge")


def key_range_predicate(batch: DataFrame, key: str) -> str:
    """Build a SQL predicate covering every integer `key` in `batch` with a few ranges, split at the widest gaps.

    A scan with this predicate can use Parquet statistics to skip historical files that are irrelevant to the batch.
    Keys are first bucketed by their leading bits, so at most a few thousand ranges are collected to the driver.
    """
    shift = f"greatest(length(bin({key})) - 7, 0)"
    buckets = batch.filter(f"{key} is not null").groupBy(
        F.expr(f"shiftleft(shiftright({key}, {shift}), {shift})")
    )
    ranges = sorted(
        buckets.agg(F.min(key).alias("low"), F.max(key).alias("high"))
        .select("low", "high")
        .collect()
    )
    split_indices = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1].high - ranges[i].low
    )[: _MAX_KEY_RANGES - 1]
    slices = pairwise(sorted({0, *split_indices, len(ranges)}))
    return (
        " or ".join(
            f"{key} between {ranges[start].low} and {ranges[end - 1].high}"
            for start, end in slices
        )
        or "false"
    )


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores, by `keys` if given or round-robin otherwise, before an expensive per-row step."""
    return df.repartition(get_target_parallelism(df.sparkSession), *keys)


def scalar(df: DataFrame, agg_expr: str) -> Column:
    """Return a SQL aggregate over `df` as a scalar subquery, usable as a column of any other DataFrame."""
    return df.selectExpr(agg_expr).scalar()


def _magnitude(value: str) -> str:
    return f"if({value} > 0, least(length(bin({value})), {_TOP_MAGNITUDE}), 0)"


def join_at_most(df: DataFrame, limit: str, other: DataFrame, value: str) -> DataFrame:
    """Join each row of `df` to the rows of `other` whose integer `value` is at most that row's `limit`.

    Each row of `other` is replicated to the bucket for its bit length and all higher buckets, and `df` probes by the
    bit length of its limit. Only candidate pairs within a factor of two of the limit are generated and then dropped.
    Most rows share a few bit lengths, so if `other` is too large to broadcast, the join is salted: `other` is
    replicated once per task and `df` is distributed evenly across the replicas.
    """
    bucketed = other.selectExpr(
        "*", f"explode(sequence({_magnitude(value)}, {_TOP_MAGNITUDE})) as _magnitude"
    )
    probes = df.selectExpr("*", f"{_magnitude(limit)} as _magnitude")
    if _fits_broadcast(bucketed):
        candidates = probes.join(F.broadcast(bucketed), "_magnitude")
    else:
        num_salts = get_target_parallelism(df.sparkSession)
        hashable_cols = [name for name, dtype in df.dtypes if "map<" not in dtype]
        salted = bucketed.selectExpr(
            "*", f"explode(sequence(0L, {num_salts - 1})) as _copy"
        ).hint("merge")
        candidates = probes.withColumn(
            "_copy", F.pmod(F.xxhash64(*hashable_cols), num_salts)
        ).join(salted, ["_magnitude", "_copy"])
    return candidates.filter(f"{value} <= {limit}").drop("_magnitude", "_copy")


def _join_probes(probes: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Join a heavily exploded probe side in which few rows have a match.

    Spark underestimates the size of an exploded side, so it must never be broadcast. The semi-join can broadcast only
    the other side, and when it does, unmatched probes are dropped before the shuffle.
    """
    return probes.join(other, list(on), "left_semi").hint("merge").join(other, list(on))


def join_containing(
    texts: DataFrame,
    text: str,
    patterns: DataFrame,
    pattern: str,
    key: str | None = None,
) -> DataFrame:
    """Join each row of `texts` to the rows of `patterns` whose `pattern` occurs in its `text`.

    Candidates come from an equi-join on a literal n-gram of the pattern, and are then checked against the full pattern.
    For long texts, pass a unique `key`: the index stores it instead, and the text is joined back for candidates only.
    """
    ngram_index = texts.select(
        key or "*", F.explode(char_ngrams(text)).alias("_fragment")
    )
    patterns = patterns.withColumn("_fragment", required_ngram(pattern))
    if key is None:
        candidates = _join_probes(ngram_index, patterns, ["_fragment"])
    else:
        candidates = skew_join(
            ngram_index.hint("merge").join(patterns, "_fragment"), texts, key, "inner"
        )
    return candidates.filter(contains_pattern(text, pattern)).drop("_fragment")


def join_similar(texts: DataFrame, terms: DataFrame, max_edits: int) -> DataFrame:
    """Fuzzy join distinct `text`s to distinct `term`s within `max_edits`, adding the Levenshtein `edit_distance`.

    If a term is split into `max_edits + 1` segments, at least one is unchanged in a match and shifts by at most
    `max_edits` (Li et al., "Pass-Join", 2011). A text is only compared to terms of similar length with such a segment.
    """
    start = f"term_length * part div {max_edits + 1}"
    width = f"term_length * (part + 1) div {max_edits + 1} - {start}"
    segment_ids = f"explode(sequence(0, {max_edits})) as part"
    offsets = f"explode(sequence(-{max_edits}, {max_edits}))"
    segments = terms.selectExpr("*", "length(term) as term_length", segment_ids)
    segments = segments.selectExpr("*", f"substr(term, {start} + 1, {width}) as piece")
    probes = (
        texts.selectExpr("text", f"{offsets} as growth")
        .selectExpr("text", "length(text) + growth as term_length", segment_ids)
        .selectExpr("*", f"{offsets} as shift")
        .filter(f"{start} + shift >= 0")
        .selectExpr("*", f"substr(text, {start} + shift + 1, {width}) as piece")
    )
    return (
        _join_probes(probes, segments, ["piece", "term_length", "part"])
        .selectExpr(
            "text",
            *terms.columns,
            f"bigint(levenshtein(text, term, {max_edits})) as edit_distance",
        )
        .filter("edit_distance >= 0")
        .distinct()
    )
