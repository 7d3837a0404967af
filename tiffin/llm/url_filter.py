"""Allow or block URLs by rule, falling back to a classifier trained on the URLs that match a rule.

Two character-level Markov models, one for allowed and one for blocked URLs, interpolate all context lengths up to
`order` with Witten-Bell smoothing, which downweights rarely seen contexts. A URL's `log_ratio` is its mean
log-likelihood per character under the blocked model minus that under the allowed one. The models are stored as count
DataFrames, so both fitting and scoring run as joins and aggregations.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.columns import lower_ascii, null_to_empty, with_struct_fields
from tiffin.plans.joins import broadcast_if_small, skew_join
from tiffin.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# One fold of labelled URLs is held out for calibration and scored with counts from the other folds.
CALIBRATION_FOLDS = 5
# Number of symbols in the uniform base distribution used for smoothing.
ALPHABET_SIZE = 128

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
_MIN_VARIANCE = 1e-4


class Rule(NamedTuple):
    """Matches URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """`counts` has columns `(context, symbol, allow, block)`. The log-odds of blocking are linear in `log_ratio`."""

    counts: DataFrame
    order: int
    slope: float = 1.0
    intercept: float = 0.0


def filter_urls(
    pages: DataFrame, rules: Sequence[Rule], order: int = 4, threshold: float = 0.5
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `log_ratio` and `block_probability` based on the `url` column.

    The models are trained on all URLs that match a rule. Unmatched URLs are blocked if `block_probability` exceeds
    `threshold`. Null or empty URLs have no score and are allowed. Duplicate rows are preserved, and existing columns
    with the output names are overwritten.
    """
    labelled = apply_rules(pages, rules)
    scored = score_urls(labelled, fit_url_model(labelled, order))
    model_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return scored.withColumn("verdict", F.coalesce("verdict", model_verdict))


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the `host` and `path` of `url` (empty if it has no `://`), plus the longest matching `rule` and its `verdict`.

    `rule` and `verdict` are null if no rule matches. Ties in length go to the first rule listed.
    """
    host, path = (
        F.regexp_extract(null_to_empty("url"), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    parsed = pages.withColumns({"host": lower_ascii(host), "path": path})
    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    no_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    return with_struct_fields(
        parsed,
        F.coalesce(*map(_match_rule, longest_first), no_match),
        ["rule", "verdict"],
    )


def _match_rule(rule: Rule) -> Column:
    is_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
        "path"
    ).startswith(rule.path)
    return F.when(
        is_match,
        F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        ),
    )


def fit_url_model(labelled: DataFrame, order: int = 4) -> UrlModel:
    """Fit the model on distinct `(url, verdict)` pairs whose verdict is `ALLOW` or `BLOCK`.

    If either verdict is missing from the calibration fold, the log-odds are the uncalibrated `log_ratio`.
    """
    examples = labelled.select("url", "verdict").filter(
        (F.col("url") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    examples = examples.distinct().withColumn(
        "calibrating", F.crc32("url") % CALIBRATION_FOLDS == 0
    )
    ngram_counts = (
        _extract_ngrams(examples, order, "verdict", "calibrating")
        .groupBy("gram", "calibrating")
        .agg(
            *(
                F.count_if(F.col("verdict") == verdict).alias(verdict)
                for verdict in (ALLOW, BLOCK)
            )
        )
    )
    sum_exprs = [F.sum(verdict).alias(verdict) for verdict in (ALLOW, BLOCK)]
    fold_counts = (
        _explode_contexts(ngram_counts, order)
        .groupBy("context", "symbol", "calibrating")
        .agg(*sum_exprs)
    )
    fold_counts = materialize(fold_counts, "url_counts")
    holdout_scores = score_urls(
        examples.filter("calibrating"),
        UrlModel(fold_counts.filter("not calibrating"), order),
    )
    return _calibrate(
        UrlModel(fold_counts.groupBy("context", "symbol").agg(*sum_exprs), order),
        holdout_scores,
    )


def _calibrate(model: UrlModel, scored: DataFrame) -> UrlModel:
    """Fit a Gaussian to each verdict's log ratios with a pooled variance, which makes the log-odds linear."""
    moments = (
        scored.groupBy("verdict")
        .agg(F.count("*"), F.avg("log_ratio"), F.var_pop("log_ratio"))
        .collect()
    )
    if len(moments) < 2:
        return model
    (_, n_allowed, allowed_mean, allowed_variance), (
        _,
        n_blocked,
        blocked_mean,
        blocked_variance,
    ) = sorted(moments)
    pooled_variance = (n_allowed * allowed_variance + n_blocked * blocked_variance) / (
        n_allowed + n_blocked
    )
    slope = max(blocked_mean - allowed_mean, 0) / max(pooled_variance, _MIN_VARIANCE)
    intercept = (
        math.log(n_blocked / n_allowed) - slope * (blocked_mean + allowed_mean) / 2
    )
    return replace(model, slope=slope, intercept=intercept)


def score_urls(pages: DataFrame, model: UrlModel) -> DataFrame:
    """Add `log_ratio` and `block_probability`, null for a null or empty `url`. Each distinct URL is scored once."""
    urls = pages.select("url").filter("url != ''").distinct()
    ngrams = _extract_ngrams(
        urls.withColumn("url_key", _url_key()), model.order, "url_key"
    )
    ratios = materialize(
        _ngram_log_ratios(ngrams.select("gram").distinct(), model), "url_ratios"
    )
    means = (
        ngrams.join(broadcast_if_small(ratios), "gram")
        .groupBy("url_key")
        .agg(F.avg("ratio").alias("log_ratio"))
    )
    scores = (
        urls.withColumn("url_key", _url_key()).join(means, "url_key").drop("url_key")
    )
    log_odds = F.col("log_ratio") * model.slope + model.intercept
    return skew_join(pages.drop("log_ratio"), scores, "url").withColumn(
        "block_probability", 1 / (1 + F.exp(-log_odds))
    )


def _url_key() -> Column:
    """Hash `url` to a fixed-size join key. Repeating the URL on each n-gram row would be quadratic in its length."""
    return F.unhex(F.md5("url"))


def _extract_ngrams(urls: DataFrame, order: int, *passthrough_cols: str) -> DataFrame:
    """Return one `gram` row per URL character and end marker, with that symbol and the `order` preceding ones."""
    padded = F.concat(F.lit(_START * order), F.lower("url"), F.lit(_END))
    ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
    return urls.select(*passthrough_cols, F.explode_outer(ngrams).alias("gram"))


def _explode_contexts(ngrams: DataFrame, order: int) -> DataFrame:
    """Explode each n-gram into its last `symbol` and preceding `context` for each length (`depth`) from 0 to `order`."""
    return ngrams.selectExpr("*", f"explode(sequence(0, {order})) as depth").selectExpr(
        "*",
        f"substr(gram, {order + 1} - depth, depth) as context",
        f"substr(gram, {order + 1}) as symbol",
    )


def _ngram_log_ratios(ngrams: DataFrame, model: UrlModel) -> DataFrame:
    contexts = model.counts.groupBy("context").agg(
        *(F.sum(verdict).alias(f"{verdict}_total") for verdict in (ALLOW, BLOCK)),
        *(
            F.count_if(F.col(verdict) > 0).alias(f"{verdict}_kinds")
            for verdict in (ALLOW, BLOCK)
        ),
    )
    levels = skew_join(
        skew_join(
            _explode_contexts(ngrams, model.order), model.counts, ["context", "symbol"]
        ),
        contexts,
        "context",
    )
    count_cols = [
        f"{verdict}{suffix}"
        for verdict in (ALLOW, BLOCK)
        for suffix in ("", "_total", "_kinds")
    ]
    grouped = (
        levels.fillna(0)
        .groupBy("gram")
        .agg(
            F.sort_array(F.collect_list(F.struct("depth", *count_cols))).alias("levels")
        )
    )
    return grouped.select(
        "gram",
        F.log(_smoothed_probability(BLOCK) / _smoothed_probability(ALLOW)).alias(
            "ratio"
        ),
    )


def _smoothed_probability(verdict: str) -> Column:
    """Compute the Witten-Bell interpolated probability, starting from the empty context.

    Each level weights the lower-order estimate by the number of distinct symbols seen after its context.
    """

    def interpolate(lower_order: Column, level: Column) -> Column:
        count = level[verdict]
        total = level[f"{verdict}_total"]
        n_distinct = level[f"{verdict}_kinds"]
        return F.when(
            total > 0, (count + n_distinct * lower_order) / (total + n_distinct)
        ).otherwise(lower_order)

    return F.aggregate("levels", F.lit(1 / ALPHABET_SIZE), interpolate)
