"""Compute users' scheduled calorie intake and compare it with their targets."""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.clock import week_start
from tiffin.functions.labels import nullify_if_rejected, first_matching_label
from tiffin.functions.nutrition import (
    TOLERANCE_KCAL,
    resting_energy_kcal,
    intake_status,
)
from tiffin.model import Tables
from tiffin.operators.derived import derived
from tiffin.operators.trips import (
    delivery_date_predicate,
    scheduled_orders,
    filter_by_delivery_date,
)
from tiffin.plans.joins import skew_join, bloom_prefilter
from tiffin.plans.ordering import sequenced, totals_before

ANALYSIS_SQL = """
    case status
        when 'NO_INTAKE' then concat('no meals scheduled for ', for_date)
        when 'DEFICIT' then concat(gap_kcal, ' kcal below target')
        when 'ON_TARGET' then 'on target'
        when 'SURPLUS' then concat(-gap_kcal, ' kcal above target')
    end"""


def _meals(tables: Tables) -> DataFrame:
    return skew_join(
        scheduled_orders(tables),
        tables["menus"].select("menu_id", "kcal"),
        "menu_id",
        "inner",
    )


@derived
def daily_calories(tables: Tables) -> DataFrame:
    """Aggregate meals and calories per user and delivery date, using current dish calories and including undelivered meals."""
    meals_by_day = _meals(tables).groupBy("user_id", "delivery_date")
    return meals_by_day.agg(
        F.expr("count(*) as meals"), F.expr("sum(kcal * portions) as scheduled_kcal")
    )


def with_scheduled_kcal(df: DataFrame, tables: Tables, date_column: str) -> DataFrame:
    """Add `scheduled_kcal` for each row's user on the date in `date_column`, defaulting to 0 if there are no meals."""
    daily_totals = daily_calories(tables).selectExpr(
        "user_id", f"delivery_date as {date_column}", "scheduled_kcal"
    )
    return skew_join(df, daily_totals, ["user_id", date_column]).fillna(
        0, ["scheduled_kcal"]
    )


def day_facts(tables: Tables, user_days: DataFrame) -> DataFrame:
    """Enrich each `(user_id, for_date)` row with the user's name, target and scheduled calories."""
    user_names = tables["users"].select("user_id", "user_name")
    user_targets = (
        tables["targets"]
        .select("user_id", "target_kcal")
        .join(user_names, "user_id", "full")
    )
    pruned_tables = filter_by_delivery_date(
        tables, delivery_date_predicate(user_days, "for_date")
    )
    keys = user_days.selectExpr(
        "bigint(user_id) as user_id", "date(for_date) as delivery_date"
    )
    pruned_tables = ChainMap(
        {
            "daily_calories": bloom_prefilter(
                daily_calories(pruned_tables), keys, *keys.columns
            )
        },
        pruned_tables,
    )
    return with_scheduled_kcal(
        skew_join(user_days, user_targets, "user_id"), pruned_tables, "for_date"
    )


def with_remaining_kcal(facts: DataFrame) -> DataFrame:
    return (
        facts.withColumn(
            "reject_code", first_matching_label(NO_TARGET="target_kcal is null")
        )
        .withColumns(nullify_if_rejected("user_name", "scheduled_kcal"))
        .withColumn("remaining_kcal", F.expr("target_kcal - scheduled_kcal"))
    )


def with_analysis(df: DataFrame) -> DataFrame:
    """Rename `remaining_kcal` to `gap_kcal` and add each day's intake `status` and `analysis` text."""
    gaps = df.withColumnRenamed("remaining_kcal", "gap_kcal")
    return gaps.withColumn("status", intake_status()).withColumn(
        "analysis", F.expr(ANALYSIS_SQL)
    )


def remaining_calories(tables: Tables, user_days: DataFrame) -> DataFrame:
    """Return `day_facts` with the remaining calories, or a `NO_TARGET` reject code if the user has no target."""
    return with_remaining_kcal(day_facts(tables, user_days))


def daily_fulfilment(tables: Tables, user_days: DataFrame) -> DataFrame:
    """Classify calorie intake against the target for each `(user_id, for_date)` row."""
    return with_analysis(remaining_calories(tables, user_days))


def classified_days(tables: Tables) -> DataFrame:
    """Return daily calorie totals with `gap_kcal` and `status`, for users with a target and dates with a meal."""
    return (
        daily_calories(tables)
        .join(
            tables["targets"].select("user_id", "nutritionist_id", "target_kcal"),
            "user_id",
        )
        .withColumn("gap_kcal", F.expr("target_kcal - scheduled_kcal"))
        .withColumn("status", intake_status())
    )


def fulfilment_calendar(tables: Tables) -> DataFrame:
    """Return classified days with a rolling seven-day total. Each user's window has one row per date, not per order."""
    week_window = (
        Window.partitionBy("user_id")
        .orderBy(F.unix_date("delivery_date"))
        .rangeBetween(-6, 0)
    )
    columns = [
        "user_id",
        "delivery_date",
        "target_kcal",
        "scheduled_kcal",
        "gap_kcal",
        "status",
    ]
    return classified_days(tables).select(
        *columns, F.sum("scheduled_kcal").over(week_window).alias("week_kcal")
    )


def deficit_streaks(tables: Tables, min_days: int = 3) -> DataFrame:
    """Find streaks of at least `min_days` consecutive deficit days. Date minus row number is constant within a streak."""
    streak_key = "date_sub(delivery_date, row_number() over (partition by user_id order by delivery_date))"
    return (
        classified_days(tables)
        .filter("status = 'DEFICIT'")
        .withColumn("run", F.expr(streak_key))
        .groupBy("user_id", "run")
        .agg(
            F.min("delivery_date").alias("start_date"),
            F.max("delivery_date").alias("end_date"),
            F.count("*").alias("streak_days"),
            F.sum("gap_kcal").alias("missing_kcal"),
        )
        .filter(f"streak_days >= {min_days}")
        .drop("run")
    )


def nutritionist_caseload(tables: Tables) -> DataFrame:
    """Return the client count, client days by status and exact median calorie gap per nutritionist and week.

    The median is computed from a histogram of gaps, so the window does not grow with the number of clients.
    """
    group_keys = ["nutritionist_id", "week_start"]
    is_first_day = "row_number() over (partition by user_id, week_start order by delivery_date) = 1"
    histogram = (
        classified_days(tables)
        .withColumn("week_start", week_start("delivery_date"))
        .withColumn("first_day", F.expr(is_first_day))
        .groupBy(*group_keys, "gap_kcal", "status")
        .agg(F.count("*").alias("days"), F.count_if("first_day").alias("clients"))
    )
    group_window = Window.partitionBy(*group_keys)
    running_window = group_window.orderBy("gap_kcal", "status").rowsBetween(
        Window.unboundedPreceding, 0
    )
    cumulative = histogram.withColumns(
        {
            "all_days": F.sum("days").over(group_window),
            "days_so_far": F.sum("days").over(running_window),
        }
    )
    lower_median = "min(gap_kcal) filter (where 2 * days_so_far >= all_days)"
    upper_median = "min(gap_kcal) filter (where 2 * days_so_far > all_days)"
    return cumulative.groupBy(*group_keys).agg(
        F.sum("clients").alias("clients"),
        F.sum("days").alias("client_days"),
        F.expr("sum(if(status = 'DEFICIT', days, 0)) as deficit_days"),
        F.expr("sum(if(status = 'ON_TARGET', days, 0)) as on_target_days"),
        F.expr("sum(if(status = 'SURPLUS', days, 0)) as surplus_days"),
        F.expr(f"({lower_median} + {upper_median}) / 2 as median_gap_kcal"),
    )


def stale_targets(tables: Tables) -> DataFrame:
    """Find targets outside the tolerance of the current resting energy estimate, and count scheduled days above that estimate."""
    drifted_targets = (
        tables["targets"]
        .select("user_id", "nutritionist_id", "target_kcal")
        .join(
            tables["users"].select(
                "user_id", resting_energy_kcal().alias("formula_kcal")
            ),
            "user_id",
        )
        .withColumn("drift_kcal", F.expr("target_kcal - formula_kcal"))
        .filter(f"abs(drift_kcal) > {TOLERANCE_KCAL}")
    )
    return (
        drifted_targets.join(daily_calories(tables), "user_id", "left")
        .groupBy(*drifted_targets.columns)
        .agg(F.expr("count_if(scheduled_kcal > formula_kcal) as days_over"))
    )


def meals_over_cap(tables: Tables) -> DataFrame:
    """Return scheduled meals where the user's running daily calorie total, by order time, exceeds the target."""
    day_keys = ["user_id", "delivery_date"]
    meals = _meals(tables).selectExpr(
        "schedule_id",
        "order_id",
        *day_keys,
        "ordered_at",
        "kcal * portions as meal_kcal",
    )
    candidate_days = (
        meals.groupBy(*day_keys)
        .agg(F.expr("sum(greatest(meal_kcal, 0)) as peak_kcal"))
        .join(tables["targets"].select("user_id", "target_kcal"), "user_id")
        .filter("peak_kcal > target_kcal")
    )
    sorted_meals = sequenced(
        skew_join(meals, candidate_days, day_keys, "inner"),
        [*day_keys, "ordered_at", "order_id", "schedule_id"],
    )
    return (
        totals_before(sorted_meals, day_keys, earlier_kcal="meal_kcal")
        .withColumn("excess_kcal", F.expr("earlier_kcal + meal_kcal - target_kcal"))
        .filter("excess_kcal > 0")
        .select(
            "schedule_id",
            "order_id",
            *day_keys,
            "target_kcal",
            "meal_kcal",
            "excess_kcal",
        )
    )
