"""Conversion attribution from recommendations to orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.clock import epoch_minute, seconds_between
from tiffin.model import Changes, Tables
from tiffin.operators.logs import filter_unprocessed
from tiffin.plans.joins import skew_join, key_range_predicate
from tiffin.plans.ordering import latest_before, sequenced

CONVERSIONS = "recommendation_conversions"
CONVERSION_EVENTS = "conversion_events"

WINDOW_MINUTES = 30


def match_conversions(events: DataFrame) -> DataFrame:
    """Match each recommendation in the deduplicated `events` to its user's first order in the attribution window.

    Events are scanned in reverse chronological order, carrying the last order seen. This avoids joining
    recommendations to orders, so a user with many of both costs no more than the same events spread across users.
    """
    reverse_time_order = [
        "user_id",
        F.desc("requested_at"),
        F.expr("kind = 'recommend'"),
        F.desc("request_id"),
    ]
    order_struct = "if(kind = 'order', struct(request_id, requested_at, menu_id), null)"
    within_window = (
        f"next.requested_at - requested_at <= interval {WINDOW_MINUTES} minutes"
    )
    return (
        latest_before(
            sequenced(events, reverse_time_order), ["user_id"], next=order_struct
        )
        .filter("kind = 'recommend'")
        .withColumn("next", F.expr(f"if({within_window}, next, null)"))
        .withColumn(
            "seconds_to_order", seconds_between("requested_at", "next.requested_at")
        )
        .selectExpr(
            "request_id",
            "user_id",
            "next.request_id as order_request_id",
            "next.menu_id",
            "seconds_to_order",
        )
    )


def update_conversions(tables: Tables, requests: DataFrame) -> Changes:
    """Append new recommendation and order events, and recompute the conversions they can affect.

    Events are bucketed into periods the length of the attribution window. A new event affects its user's
    recommendations in the same and the previous period, and these can only match orders up to the next period.
    """
    period = F.floor(epoch_minute("requested_at") / WINDOW_MINUTES).alias("period")
    events = requests.select(
        "request_id", "requested_at", "kind", "user_id", "menu_id", period
    ).distinct()
    new_events = relevant_events = filter_unprocessed(events, tables, CONVERSION_EVENTS)
    if CONVERSION_EVENTS in tables:
        period_offsets = "stack(5, 'recommend', -1, 'recommend', 0, 'order', -1, 'order', 0, 'order', 1) as (kind, shift)"
        affected_keys = requests.select("user_id", period, F.expr(period_offsets))
        affected_keys = affected_keys.selectExpr(
            "user_id", "kind", "period + shift as period"
        ).distinct()
        history = tables[CONVERSION_EVENTS].filter(
            key_range_predicate(affected_keys, "period")
        )
        # Force a sort-merge join: Spark would estimate size from the compressed files and broadcast millions of rows.
        relevant_events = new_events.unionByName(
            skew_join(
                history, affected_keys.hint("merge"), affected_keys.columns, "left_semi"
            )
        )
    return Changes(
        upsert={CONVERSIONS: match_conversions(relevant_events)},
        append={CONVERSION_EVENTS: new_events},
    )
