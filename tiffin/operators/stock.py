"""Compute ingredient demand from orders, and the resulting stock levels.

Orders are aggregated per dish before the join to recipes, so an ingredient used in every dish, such as packaging, does
not become a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.labels import HAS_PORTIONS, first_matching_label
from tiffin.functions.stock import (
    GRAMS_PER_KG,
    IS_WEIGHED,
    balance,
    min_feasible_portions,
    kilograms_to_borrow,
    max_feasible_portions,
)
from tiffin.model import Tables
from tiffin.operators.derived import derived
from tiffin.operators.logs import BY_TIME
from tiffin.operators.trips import scheduled_orders
from tiffin.plans.joins import skew_join, scalar
from tiffin.plans.ordering import sequenced, totals_before


@derived
def dish_needs(tables: Tables) -> DataFrame:
    """Return the per-portion `amount` for each dish and stocked ingredient, with its `unit` and `balance`."""
    amounts = (
        tables["recipes"]
        .groupBy("menu_id", "stock_id")
        .agg(F.sum("amount").alias("amount"))
    )
    return skew_join(
        amounts,
        tables["stock"].select("stock_id", "unit", balance().alias("balance")),
        "stock_id",
        "inner",
    )


@derived
def portion_limits(tables: Tables) -> DataFrame:
    """Return the `fewest_portions` and `most_portions` that stock allows in one order, for each dish with a recipe."""
    limits = [
        F.max(min_feasible_portions()).alias("fewest_portions"),
        F.min(max_feasible_portions()).alias("most_portions"),
    ]
    return dish_needs(tables).groupBy("menu_id").agg(*limits)


def check_stock(tables: Tables, requests: DataFrame) -> DataFrame:
    """Count the ingredients with insufficient stock for each request that has portions, evaluated in isolation."""
    requests = requests.filter(HAS_PORTIONS)
    join_keys = ["menu_id", "portions"]
    shortages = (
        skew_join(
            requests.select(*join_keys).distinct(),
            dish_needs(tables),
            "menu_id",
            "inner",
        )
        .filter("cast(portions as decimal(19)) * amount > balance")
        .groupBy(*join_keys)
        .agg(F.count("*").alias("short_ingredients"))
    )
    checked = skew_join(requests, shortages, join_keys).fillna(0, ["short_ingredients"])
    return checked.withColumn(
        "reject_code", first_matching_label(OUT_OF_STOCK="short_ingredients > 0")
    )


def ingredient_use(tables: Tables, orders: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate `demand` by `group_cols` and ingredient, with counts of the contributing `meals` and `dishes`."""
    per_dish = (
        orders.filter(HAS_PORTIONS)
        .groupBy(*group_cols, "menu_id")
        .agg(F.sum("portions").alias("portions"), F.count("*").alias("meals"))
    )
    return (
        skew_join(per_dish, dish_needs(tables), "menu_id", "inner")
        .groupBy(*group_cols, "stock_id", "unit")
        .agg(
            F.expr("sum(amount * portions) as demand"),
            F.sum("meals").alias("meals"),
            F.count("*").alias("dishes"),
        )
    )


def ingredient_demand(tables: Tables) -> DataFrame:
    """Return the demand per ingredient and delivery date. An order is counted once for each of its schedules."""
    return ingredient_use(tables, scheduled_orders(tables), "delivery_date")


def normalize_stock(stock: DataFrame) -> DataFrame:
    """Convert whole kilograms to cover negative `loose_grams`, adding `borrowed_kg`. Grams are never converted back."""
    return stock.withColumn("borrowed_kg", kilograms_to_borrow()).withColumns(
        {
            "quantity": F.expr("quantity - borrowed_kg"),
            "loose_grams": F.expr(
                f"if(borrowed_kg > 0, pmod(loose_grams, {GRAMS_PER_KG}), loose_grams)"
            ),
        }
    )


def subtract_usage(stock: DataFrame) -> DataFrame:
    """Subtract the `used` column from `loose_grams` for weighed ingredients, and from `quantity` for all others."""
    updated_cols = {
        "quantity": F.expr(f"if({IS_WEIGHED}, quantity, quantity - used)"),
        "loose_grams": F.expr(f"if({IS_WEIGHED}, loose_grams - used, loose_grams)"),
    }
    return normalize_stock(stock.withColumns(updated_cols)).drop("borrowed_kg")


def deduct_stock(tables: Tables, orders: DataFrame) -> DataFrame:
    """Deduct all `orders` from the stock table without checking availability, and add the amount `used`."""
    usage = ingredient_use(tables, orders).selectExpr("stock_id", "demand as used")
    return subtract_usage(
        tables["stock"].join(usage, "stock_id", "left").fillna(0, ["used"])
    )


def stockout_points(tables: Tables, requests: DataFrame) -> DataFrame:
    """Find each ingredient's stockout point and shortfall, assuming all requests are fulfilled in time order.

    Per-request running totals are computed only for ingredients that can run out.
    """
    queue = sequenced(
        requests.filter(HAS_PORTIONS).select(*BY_TIME, "menu_id", "portions"), BY_TIME
    )
    requirements = dish_needs(tables)
    totals = (
        skew_join(
            requirements,
            queue.groupBy("menu_id").agg(F.sum("portions").alias("portions")),
            "menu_id",
            "inner",
        )
        .groupBy("stock_id", "balance")
        .agg(
            F.expr("sum(amount * portions) as total_demand"),
            F.expr("sum(greatest(amount, 0) * portions) as peak"),
        )
    )
    at_risk = skew_join(
        requirements,
        totals.filter("peak > balance").select("stock_id"),
        "stock_id",
        "left_semi",
    )
    shortages = (
        totals_before(
            skew_join(queue, at_risk, "menu_id", "inner"),
            ["stock_id"],
            used="amount * portions",
        )
        .filter("used + amount * portions > balance")
        .groupBy("stock_id")
        .agg(
            F.count("*").alias("short_requests"),
            F.min_by("request_id", "position").alias("first_short_request_id"),
            F.min("requested_at").alias("runs_out_at"),
        )
    )
    return (
        tables["stock"]
        .select("stock_id", balance().alias("balance"))
        .join(totals.select("stock_id", "total_demand"), "stock_id", "left")
        .fillna(0, ["total_demand"])
        .withColumn("shortfall", F.expr("greatest(total_demand - balance, 0)"))
        .join(shortages, "stock_id", "left")
        .fillna(0, ["short_requests"])
    )


def stock_cover(tables: Tables, days: int = 28) -> DataFrame:
    """Estimate days of cover per ingredient from average usage over the `days`-day window ending at the latest order."""
    orders = tables["meal_orders"].withColumn("order_date", F.to_date("ordered_at"))
    recent_orders = orders.filter(
        F.col("order_date") > scalar(orders, f"date_sub(max(order_date), {days})")
    )
    peak_expr = f"if(count(*) < {days}, greatest(max(demand), 0), max(demand))"
    usage = (
        ingredient_use(tables, recent_orders, "order_date")
        .groupBy("stock_id")
        .agg(
            F.sum("demand").alias("recent_use"),
            F.expr(f"{peak_expr} as peak_daily_use"),
        )
    )
    return (
        tables["stock"]
        .select("stock_id", "admin_id", balance().alias("balance"))
        .join(usage, "stock_id", "left")
        .fillna(0, ["recent_use", "peak_daily_use"])
        .withColumn(
            "days_of_cover",
            F.expr(
                f"if(recent_use > 0, cast(balance as double) * {days} / recent_use, null)"
            ),
        )
    )


def production_plan(tables: Tables) -> DataFrame:
    """Return the portions to cook per delivery date, slot and dish, with each dish's share of the slot."""
    dish_totals = (
        scheduled_orders(tables)
        .filter(HAS_PORTIONS)
        .groupBy("delivery_date", F.lower("slot").alias("slot"), "menu_id")
        .agg(
            F.count("*").alias("meals"),
            F.sum("portions").alias("portions"),
            F.count_distinct("user_id").alias("customers"),
        )
        .withColumn(
            "slot_share",
            F.expr("portions / sum(portions) over (partition by delivery_date, slot)"),
        )
    )
    return skew_join(dish_totals, tables["menus"], "menu_id").select(
        "delivery_date",
        "slot",
        "menu_id",
        "menu_name",
        "meals",
        "portions",
        "customers",
        "slot_share",
    )
