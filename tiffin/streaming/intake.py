"""Streaming jobs that apply requests and edits to the stored tables.

Stock and couriers are shared by all users, so their state cannot be partitioned by key. Instead, the published tables
carry state between micro-batches. There is no watermark: late rows are processed when they arrive.
Each function returns a `DataStreamWriter`; the caller sets the trigger and starts the query.
"""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tiffin.model import Changes, Tables
from tiffin.operators.booking import place_orders, process_in_turn
from tiffin.operators.budgets import spend_budgets
from tiffin.operators.deliveries import confirm_deliveries
from tiffin.operators.derived import precompute
from tiffin.operators.intake import daily_calories
from tiffin.operators.logs import BY_ARRIVAL, get_requests
from tiffin.operators.targets import upsert_targets
from tiffin.operators.updates import apply_updates
from tiffin.sources.releases import Publisher
from tiffin.streaming.history import BookingHistory, build_confirmation_view
from tiffin.streaming.runner import publish_each_batch


def take_orders(requests: DataFrame, publisher: Publisher) -> DataStreamWriter:
    """Validate and book orders as they arrive. Apart from duplicates, `requests` must have ascending `request_id`s."""
    history = BookingHistory(publisher.opening)

    def process_batch(tables: Tables, batch_df: DataFrame) -> Changes:
        return place_orders(
            history.view(tables), get_requests(batch_df, "order"), BY_ARRIVAL
        )

    return publish_each_batch(
        requests.filter("kind = 'order'"), publisher, "orders", process_batch
    )


def take_confirmations(requests: DataFrame, publisher: Publisher) -> DataStreamWriter:
    """Mark deliveries as delivered, processing confirmations in arrival order."""

    def process_batch(tables: Tables, batch_df: DataFrame) -> Changes:
        view = build_confirmation_view(publisher.opening, tables, batch_df)
        return confirm_deliveries(view, get_requests(batch_df, "confirm"), BY_ARRIVAL)

    return publish_each_batch(
        requests.filter("kind = 'confirm'"), publisher, "confirmations", process_batch
    )


def take_orders_and_confirmations(
    requests: DataFrame, publisher: Publisher
) -> DataStreamWriter:
    """Process orders and confirmations as one sequence, so that a confirmation frees its courier for the next order.

    A schedule created by the stream can be confirmed by any later request, in the same micro-batch or a later one.
    """
    history = BookingHistory(publisher.opening)

    def process_batch(tables: Tables, batch_df: DataFrame) -> Changes:
        orders = get_requests(batch_df, "order")
        confirmations = get_requests(batch_df, "confirm")
        view = history.view(tables, confirmations)
        return process_in_turn(
            view, orders, confirmations, order=BY_ARRIVAL, confirm_new_schedules=True
        )

    return publish_each_batch(
        requests.filter("kind in ('order', 'confirm')"),
        publisher,
        "service",
        process_batch,
    )


def take_targets(requests: DataFrame, publisher: Publisher) -> DataStreamWriter:
    """Upsert target requests into the targets table. Requests may arrive out of order."""

    def process_batch(tables: Tables, batch_df: DataFrame) -> Changes:
        return upsert_targets(tables, get_requests(batch_df, "target"))

    return publish_each_batch(
        requests.filter("kind = 'target'"), publisher, "targets", process_batch
    )


def take_user_updates(edits: DataFrame, publisher: Publisher) -> DataStreamWriter:
    """Apply updates to the users table. Edits may arrive out of order."""

    def process_batch(tables: Tables, batch_df: DataFrame) -> Changes:
        return apply_updates(tables, batch_df, "users")

    return publish_each_batch(
        edits.filter("table_name = 'users' and kind = 'update'"),
        publisher,
        "user_updates",
        process_batch,
    )


def track_calorie_budgets(
    requests: DataFrame, publisher: Publisher
) -> DataStreamWriter:
    """Accept orders as they arrive while they fit the user's daily calorie budget, and publish the changed budgets."""
    calorie_lookups = precompute(publisher.opening, daily_calories)

    def process_batch(tables: Tables, batch_df: DataFrame) -> Changes:
        return spend_budgets(
            ChainMap(calorie_lookups, tables), get_requests(batch_df, "order")
        )

    return publish_each_batch(
        requests.filter("kind = 'order'"), publisher, "calorie_budgets", process_batch
    )
