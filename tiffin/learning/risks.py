"""Risk models for customer churn (lapse) and unconfirmed deliveries."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.labels import HAS_PORTIONS
from tiffin.model import Tables
from tiffin.operators.trips import trips
from tiffin.plans.joins import skew_join, scalar
from tiffin.sources.scratch import materialize

# A customer is active if they ordered in the last 28 days, and lapses if they do not order in the next 14.
ACTIVE_DAYS = 28
LAPSE_DAYS = 14

# Training snapshots are taken these many days before the cut-off, so their labels are known by the cut-off.
TRAINING_LAGS = (14, 21, 28, 35)

LAPSE_FEATURES = ("1D", "ln(days_since_order)", "ln(active_days)")

# With sparse history, the weights shrink towards the prior that long inactivity and infrequent orders predict a lapse.
PRIOR_WEIGHTS = (-1.0, 1.0, -1.0)

# Pseudo-count of trips used to smooth each courier's rate towards the overall rate.
PRIOR_TRIPS = 20


def _build_activity_features(
    orders: DataFrame, cut_off: dt.date, lags: tuple[int, ...]
) -> DataFrame:
    """Return activity features and the `lapsed` label for customers active at each lag (in days) before `cut_off`."""
    lagged = orders.filter(HAS_PORTIONS).select(
        "user_id", "ordered_at", F.explode(F.lit(list(lags))).alias("lag")
    )
    return (
        lagged.withColumn(
            "age", F.expr(f"datediff(date'{cut_off}', to_date(ordered_at)) - lag")
        )
        .filter(f"age between {1 - LAPSE_DAYS} and {ACTIVE_DAYS}")
        .groupBy("user_id", "lag")
        .agg(
            F.expr("count_if(age > 0) as recent_orders"),
            F.expr("bigint(min(if(age > 0, age, null))) as days_since_order"),
            F.expr(
                "bit_count(bit_or(if(age > 0, shiftleft(1L, age), 0))) as active_days"
            ),
            F.expr("bool_and(age > 0) as lapsed"),
        )
        .filter("recent_orders > 0")
    )


def _fit_logistic(
    features: np.ndarray, events: np.ndarray, trials: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights to grouped counts, with a unit normal prior centred on `PRIOR_WEIGHTS`."""
    weights = np.zeros(len(PRIOR_WEIGHTS))
    for _ in range(50):
        probability = 0.5 * (1 + np.tanh(features @ weights / 2))
        gradient = features.T @ (events - trials * probability) - (
            weights - PRIOR_WEIGHTS
        )
        neg_hessian = (
            features.T * (trials * probability * (1 - probability))
        ) @ features + np.eye(len(weights))
        weights += np.linalg.solve(neg_hessian, gradient)
    return weights


def predict_lapse(
    orders: DataFrame, cut_off: dt.date, training_lags: tuple[int, ...] = TRAINING_LAGS
) -> DataFrame:
    """Return the lapse probability and actual outcome for each customer active before `cut_off`.

    Both features are day counts up to 28, so Spark aggregates any number of customers into at most 784 groups with
    exact counts. Fitting on those takes one pass over the data and is deterministic.
    """
    if min(training_lags) < LAPSE_DAYS:
        raise ValueError(
            f"a training lag below {LAPSE_DAYS} days would look past the cut-off"
        )
    grouped_counts = (
        _build_activity_features(orders, cut_off, training_lags)
        .groupBy("days_since_order", "active_days")
        .agg(F.count_if("lapsed").alias("events"), F.count("*").alias("trials"))
        .selectExpr(*LAPSE_FEATURES, "events", "trials")
    )
    training_data = np.array(sorted(grouped_counts.collect()), dtype=float).reshape(
        -1, len(LAPSE_FEATURES) + 2
    )
    weights = _fit_logistic(
        training_data[:, :-2], training_data[:, -2], training_data[:, -1]
    )
    log_odds = sum(
        F.expr(feature) * float(weight)
        for feature, weight in zip(LAPSE_FEATURES, weights)
    )
    probability = (1 / (1 + F.exp(-log_odds))).alias("lapse_probability")
    return _build_activity_features(orders, cut_off, (0,)).select(
        "user_id", "recent_orders", "days_since_order", probability, "lapsed"
    )


def predict_unconfirmed(
    tables: Tables, cut_off: dt.date, last_date: dt.date
) -> DataFrame:
    """Return the `risk` that each delivery from `cut_off` to `last_date` stays unconfirmed, and the actual outcome.

    Missed confirmations depend on the courier, so the risk is their historical rate, shrunk towards the overall rate.
    """
    deliveries = trips(tables).selectExpr(
        "delivery_id", "courier_id", "delivery_date", "not delivered as unconfirmed"
    )
    history = (
        deliveries.filter(F.col("delivery_date") < cut_off)
        .groupBy("courier_id")
        .agg(F.count_if("unconfirmed").alias("missed"), F.count("*").alias("trips"))
    )
    history = materialize(history, "records")
    overall_rate = scalar(
        history, "(coalesce(sum(missed), 0) + 1) / (coalesce(sum(trips), 0) + 2)"
    )
    risk = (F.zeroifnull("missed") + PRIOR_TRIPS * overall_rate) / (
        F.zeroifnull("trips") + PRIOR_TRIPS
    )
    scored = skew_join(
        deliveries.filter(F.col("delivery_date").between(cut_off, last_date)),
        history,
        "courier_id",
    )
    return scored.select(
        "delivery_id", "courier_id", "delivery_date", risk.alias("risk"), "unconfirmed"
    )
