"""Approximate dashboard metrics that accept a small, known error to avoid shuffling every customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.clock import week_start
from tiffin.model import Tables
from tiffin.operators.intake import classified_days
from tiffin.plans.joins import skew_join

# Standard errors of about 1.2% and 0.8%.
DISTINCT_ERROR = 0.015
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

ACTIVITY_WINDOWS = (1, 7, 28)


def dish_customers(orders: DataFrame) -> DataFrame:
    """Count orders and approximate distinct customers per dish, by week and overall.

    The estimate depends only on the set of customers and is unaffected by duplicates or row order.
    """
    weekly_orders = orders.select(
        "menu_id", week_start("ordered_at").alias("week_start"), "user_id"
    )
    return (
        weekly_orders.groupingSets(
            [["menu_id", "week_start"], ["menu_id"]], "menu_id", "week_start"
        )
        .agg(
            F.count("*").alias("order_count"),
            F.approx_count_distinct("user_id", DISTINCT_ERROR).alias("customers"),
        )
        .selectExpr("if(week_start is null, 'ALL', 'WEEK') as grain", "*")
    )


def rolling_active_users(orders: DataFrame) -> DataFrame:
    """Estimate rolling 1-, 7- and 28-day distinct customers for each date with orders by merging daily HLL sketches."""
    daily_sketches = orders.groupBy(F.to_date("ordered_at").alias("day")).agg(
        F.count("*").alias("orders"),
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
    )
    estimates = (
        F.expr(
            f"hll_sketch_estimate(hll_union_agg(users) filter (where age < {window_days})) as users_{window_days}d"
        )
        for window_days in ACTIVITY_WINDOWS
    )
    return (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {max(ACTIVITY_WINDOWS) - 1})) as age"
        )
        .groupBy(F.date_add("day", "age").alias("order_date"))
        .agg(F.expr("max(orders) filter (where age = 0) as order_count"), *estimates)
        .filter("order_count is not null")
    )


def intake_quantiles(tables: Tables) -> DataFrame:
    """Estimate the p10, p50 and p90 gap between target and scheduled calories for each delivery date."""
    quantiles = F.percentile_approx("gap_kcal", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        classified_days(tables)
        .groupBy("delivery_date")
        .agg(F.count("*").alias("user_count"), quantiles.alias("gaps"))
        .selectExpr(
            "delivery_date",
            "user_count",
            "gaps[0] as gap_p10",
            "gaps[1] as gap_p50",
            "gaps[2] as gap_p90",
        )
    )


def find_heavy_hitters(log: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return users who account for at least `min_percent` of the requests of a kind.

    Deduplication already requires a shuffle by request. After that, exact partial counts cost no more than a
    sketch, so these counts are exact.
    """
    requests = (
        log.filter("user_id is not null")
        .select("request_id", "kind", "user_id")
        .distinct()
    )
    user_counts = requests.groupBy("kind", "user_id").agg(
        F.count("*").alias("request_count")
    )
    kind_totals = user_counts.groupBy("kind").agg(
        F.sum("request_count").alias("kind_total")
    )
    return skew_join(user_counts, kind_totals, "kind").filter(
        f"100 * request_count >= {min_percent} * kind_total"
    )
