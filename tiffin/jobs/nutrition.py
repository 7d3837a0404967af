"""Jobs for nutrition: targets, scheduled calories and dish recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.functions.labels import ACCEPTED, first_matching_label
from tiffin.functions.nutrition import MACROS
from tiffin.model import get_columns
from tiffin.operators import day_plans, intake, menus, targets
from tiffin.operators.logs import recommendation_days, get_requests
from tiffin.sources.releases import Publisher, load_tables


def nutrition_targets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the daily calories and macros, or a reject code, for each target request. Nothing is persisted."""
    tables = load_tables(spark, input_dir)
    computed = targets.compute_targets(
        tables, get_requests(tables["requests"], "target")
    )
    return computed.select(
        "request_id", "user_id", "target_kcal", *MACROS, "reject_code"
    )


def refresh_targets(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each user's latest valid target. Returns the table with rows marked `INSERTED`, `UPDATED` or `KEPT`."""
    publisher = Publisher(spark, input_dir, output_dir)
    before = publisher.tables
    after = publisher.commit(
        "targets",
        targets.upsert_targets(before, get_requests(before["requests"], "target")),
    )
    refreshed = (
        after[targets.TARGET_OUTCOMES]
        .filter(ACCEPTED)
        .selectExpr("user_id", "true as is_refreshed")
        .distinct()
    )
    outcome = first_matching_label(
        INSERTED="was_stored is null", UPDATED="is_refreshed", KEPT="true"
    )
    return (
        after["targets"]
        .join(
            before["targets"].selectExpr("user_id", "true as was_stored"),
            "user_id",
            "left",
        )
        .join(refreshed, "user_id", "left")
        .select(*get_columns("targets"), outcome.alias("outcome"))
    )


def daily_calories(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate scheduled meals and calories per user and delivery date."""
    return intake.daily_calories(load_tables(spark, input_dir))


def daily_fulfilment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify the day in each fulfilment request as no intake, deficit, surplus or on target."""
    tables = load_tables(spark, input_dir)
    fulfilment = intake.daily_fulfilment(
        tables, get_requests(tables["requests"], "fulfilment")
    )
    result_columns = ["target_kcal", "scheduled_kcal", "gap_kcal", "status", "analysis"]
    return fulfilment.select(
        "request_id", "user_id", "for_date", "user_name", *result_columns, "reject_code"
    )


def remaining_calories(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the user's remaining calories on the date of each recommendation request."""
    tables = load_tables(spark, input_dir)
    return intake.remaining_calories(
        tables, recommendation_days(tables["requests"])
    ).select(
        "request_id",
        "user_id",
        "for_date",
        "target_kcal",
        "scheduled_kcal",
        "remaining_kcal",
        "reject_code",
    )


def safe_menus(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all allergen-free dishes within the day's remaining calories for each recommendation request."""
    tables = load_tables(spark, input_dir)
    user_day_columns = [
        "user_id",
        "for_date",
        "user_name",
        "target_kcal",
        "scheduled_kcal",
        "remaining_kcal",
    ]
    recommendations = menus.safe_menus(tables, recommendation_days(tables["requests"]))
    return recommendations.select(
        "request_id", "menu_id", *user_day_columns, "menu_name", "kcal", "price"
    )


def fulfilment_calendar(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each user-day with a meal as under, on or over target, with rolling seven-day calories."""
    return intake.fulfilment_calendar(load_tables(spark, input_dir))


def deficit_streaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive days on which a user's calories are well below target."""
    return intake.deficit_streaks(load_tables(spark, input_dir))


def nutritionist_caseload(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report weekly target adherence for each nutritionist's clients."""
    return intake.nutritionist_caseload(load_tables(spark, input_dir))


def stale_targets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find targets that no longer match the user's measurements, and count scheduled days over the recomputed cap."""
    return intake.stale_targets(load_tables(spark, input_dir))


def plan_safe_day(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each subscriber's cheapest daily plan of three allergen-free dishes that meets the calorie target."""
    return day_plans.plan_safe_day(load_tables(spark, input_dir))
