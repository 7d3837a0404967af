"""Jobs that replay a stored log through a stream in several micro-batches and return the final state.

Use them for backfills or test runs. The same streams run on live input through `tiffin.streaming`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.jobs.ordering import ORDER_DECISION_COLUMNS
from tiffin.jobs.service import OUTCOME_TABLES
from tiffin.operators import (
    booking,
    budgets,
    conversions,
    deliveries,
    hourly_demand,
    targets,
    updates,
)
from tiffin.plans.joins import union_all
from tiffin.sources.releases import Publisher
from tiffin.streaming import intake, monitors
from tiffin.streaming.runner import replay


def stream_orders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process orders as they arrive, checking each against the remaining calories, stock and courier capacity."""
    tables = replay(
        intake.take_orders, "requests", Publisher(spark, input_dir, output_dir)
    )
    return tables[booking.ORDER_OUTCOMES].select(*ORDER_DECISION_COLUMNS)


def stream_confirmations(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process delivery confirmations as they arrive from couriers."""
    tables = replay(
        intake.take_confirmations, "requests", Publisher(spark, input_dir, output_dir)
    )
    return tables[deliveries.CONFIRM_OUTCOMES].select(
        *deliveries.CONFIRM_DECISION_COLUMNS
    )


def stream_orders_with_confirmations(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process orders and confirmations in one stream, so that a confirmation frees its courier for the next order."""
    tables = replay(
        intake.take_orders_and_confirmations,
        "requests",
        Publisher(spark, input_dir, output_dir),
    )
    decisions = union_all(
        tables[OUTCOME_TABLES[kind]].withColumn("kind", F.lit(kind))
        for kind in ("order", "confirm")
    )
    return decisions.select(
        "request_id", "kind", *ORDER_DECISION_COLUMNS[1:], "schedule_id", "rows_updated"
    )


def stream_targets(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert targets as requests arrive and return the table with the id of the request that last set each row."""
    tables = replay(
        intake.take_targets, "requests", Publisher(spark, input_dir, output_dir)
    )
    latest = targets.latest_targets(tables[targets.TARGET_OUTCOMES])
    return tables["targets"].join(
        latest.selectExpr("user_id", "request_id as last_request_id"), "user_id", "left"
    )


def stream_user_updates(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply partial user updates, which may be late or duplicated, and return the users table."""
    tables = replay(
        intake.take_user_updates, "edits", Publisher(spark, input_dir, output_dir)
    )
    return updates.with_edit_history(tables, "users").drop("edits_applied")


def stream_calorie_budget(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each user's daily calorie budget, accepting order requests while they fit within it."""
    return replay(
        intake.track_calorie_budgets,
        "requests",
        Publisher(spark, input_dir, output_dir),
    )[budgets.BUDGETS]


def stream_stock_levels(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update ingredient balances as accepted orders arrive."""
    tables = replay(
        monitors.track_stock_levels,
        "meal_orders",
        Publisher(spark, input_dir, output_dir),
    )
    return tables[monitors.STOCK_LEVELS]


def stream_order_demand(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate hourly demand per dish as requests arrive, including how much of it is blocked by allergies."""
    tables = replay(
        monitors.track_order_demand, "requests", Publisher(spark, input_dir, output_dir)
    )
    return tables[hourly_demand.ORDER_DEMAND]


def stream_recommendation_conversions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match each recommendation in the stream to the same user's first order request within 30 minutes."""
    tables = replay(
        monitors.track_conversions, "requests", Publisher(spark, input_dir, output_dir)
    )
    return tables[conversions.CONVERSIONS]
