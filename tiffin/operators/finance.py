"""Receipts, statements and sales reports. Amounts always use the price recorded at order time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.clock import month_start, week_start
from tiffin.functions.labels import HAS_PORTIONS, IS_BROWSING, first_matching_label
from tiffin.model import Tables
from tiffin.operators.derived import derived
from tiffin.operators.trips import trips
from tiffin.plans.joins import skew_join, scalar


@derived
def delivered_lines(tables: Tables) -> DataFrame:
    """Return one row per completed delivery of a stored order, with the order's user, dish and price."""
    completed_trips = trips(tables).filter("delivered and order_id is not null")
    line_items = skew_join(completed_trips, tables["meal_orders"], "order_id", "inner")
    return line_items.select(
        "delivery_id", "order_id", "user_id", "menu_id", "total_price"
    )


def receipt_status(tables: Tables, requests: DataFrame) -> DataFrame:
    """Add the user's `delivered_orders` to each receipt request, and a `reject_code` if no receipt can be issued."""
    line_counts = (
        delivered_lines(tables).groupBy("user_id").agg(F.count("*").alias("lines"))
    )
    accounts = (
        tables["users"]
        .selectExpr("user_id", f"{IS_BROWSING} as browsing")
        .join(line_counts, "user_id", "left")
    )
    reject_code = first_matching_label(
        USER_NOT_FOUND="browsing is null",
        NOT_SUBSCRIBED="browsing",
        NO_DELIVERED_ORDERS="lines is null",
    )
    delivered_count = F.expr(
        "if(not browsing, coalesce(lines, 0), null) as delivered_orders"
    )
    return skew_join(requests, accounts, "user_id").select(
        *requests.columns, delivered_count, reject_code.alias("reject_code")
    )


def receipts(tables: Tables, requests: DataFrame | None = None) -> DataFrame:
    """Return one line item per completed delivery to a non-browsing user, limited to users in `requests` if given."""
    customers = (
        tables["users"].filter(f"not {IS_BROWSING}").select("user_id", "user_name")
    )
    if requests is not None:
        customers = customers.join(
            requests.select("user_id").distinct(), "user_id", "left_semi"
        )
    line_items = skew_join(delivered_lines(tables), customers, "user_id", "inner")
    return skew_join(line_items, tables["menus"], "menu_id", "inner").select(
        "delivery_id", "user_id", "order_id", "user_name", "menu_name", "total_price"
    )


def with_above_average_flag(menus: DataFrame) -> DataFrame:
    """Return an `above_average` price flag per dish. Comparing price * count with the total avoids rounding the mean."""
    decimal_price = "cast(price as decimal(19))"
    is_above_average = F.expr(decimal_price) * scalar(menus, "count(*)") > scalar(
        menus, f"sum({decimal_price})"
    )
    return menus.select("menu_id", is_above_average.alias("above_average"))


def menu_recap_status(tables: Tables, requests: DataFrame) -> DataFrame:
    """Add the dish's `order_count` and `above_average` to each recap request, rejecting dishes with no orders."""
    order_counts = (
        tables["meal_orders"].groupBy("menu_id").agg(F.count("*").alias("order_count"))
    )
    dish_stats = order_counts.join(
        with_above_average_flag(tables["menus"]), "menu_id", "full"
    )
    enriched_requests = skew_join(requests, dish_stats, "menu_id").fillna(
        0, ["order_count"]
    )
    return enriched_requests.withColumn(
        "reject_code", first_matching_label(NO_ORDERS="order_count = 0")
    )


def above_average_orders(tables: Tables, requests: DataFrame) -> DataFrame:
    """Return orders for the requested dishes whose current price is above the catalogue mean."""
    requested_ids = requests.select("menu_id").distinct()
    above_avg_dishes = (
        with_above_average_flag(tables["menus"])
        .filter("above_average")
        .join(requested_ids, "menu_id", "left_semi")
    )
    orders = skew_join(tables["meal_orders"], above_avg_dishes, "menu_id", "left_semi")
    return orders.select("order_id", "user_id", "menu_id", "total_price")


def _first_deliveries(tables: Tables) -> DataFrame:
    return (
        trips(tables)
        .filter("delivered")
        .groupBy("order_id")
        .agg(F.min("delivery_date").alias("delivered_on"))
    )


def revenue_rollup(tables: Tables) -> DataFrame:
    """Aggregate booked and delivered revenue by month, slot and dish, with subtotals at each coarser grain.

    Orders are pre-aggregated per customer at the finest grain, so only those sums are expanded to the four grains.
    """
    dimensions = ["month_start", "slot", "menu_id"]
    measures = {
        "order_count": "1L",
        "portions": "portions",
        "booked_revenue": "total_price",
        "delivered_revenue": "if(delivered_on is null, 0, total_price)",
    }
    order_count, *other_sums = (F.sum(name).alias(name) for name in measures)
    totals = (
        tables["meal_orders"]
        .join(_first_deliveries(tables), "order_id", "left")
        .groupBy(
            month_start("ordered_at").alias("month_start"),
            F.lower("slot").alias("slot"),
            "menu_id",
            "user_id",
        )
        .agg(
            *(F.expr(f"sum({measure}) as {name}") for name, measure in measures.items())
        )
        .rollup(*dimensions)
        .agg(
            F.expr(
                "array('DISH', 'SLOT', 'MONTH', 'TOTAL')[bit_count(grouping_id())] as grain"
            ),
            order_count,
            F.count_distinct("user_id").alias("customers"),
            *other_sums,
        )
    )
    return totals.selectExpr("grain", "* except (grain)")


def customer_statements(tables: Tables) -> DataFrame:
    """Return the order count, billed amount and running total per customer and month of each order's first delivery."""
    return (
        tables["meal_orders"]
        .join(_first_deliveries(tables), "order_id")
        .groupBy("user_id", month_start("delivered_on").alias("month_start"))
        .agg(F.count("*").alias("billed_orders"), F.sum("total_price").alias("amount"))
        .withColumn(
            "amount_to_date",
            F.expr("sum(amount) over (partition by user_id order by month_start)"),
        )
    )


def top_dishes_weekly(tables: Tables, top_n: int = 10) -> DataFrame:
    """Return the `top_n` best-selling dishes per week and slot, with each dish's rank exactly one week earlier."""
    sales = (
        tables["meal_orders"]
        .filter(HAS_PORTIONS)
        .groupBy(
            week_start("ordered_at").alias("week_start"),
            F.lower("slot").alias("slot"),
            "menu_id",
        )
        .agg(F.sum("portions").alias("portions"), F.sum("total_price").alias("revenue"))
        .join(tables["menus"].select("menu_id", "menu_name"), "menu_id")
    )
    rank_window = Window.partitionBy("week_start", "slot").orderBy(
        F.desc("portions"), F.desc("revenue"), "menu_id"
    )
    previous_week_window = (
        Window.partitionBy("slot", "menu_id")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        sales.withColumn("sales_rank", F.row_number().over(rank_window).cast("bigint"))
        .withColumn("previous_rank", F.max("sales_rank").over(previous_week_window))
        .filter(f"sales_rank <= {top_n}")
        .select(
            "week_start",
            "slot",
            "sales_rank",
            "menu_id",
            "menu_name",
            "portions",
            "revenue",
            "previous_rank",
        )
    )


def price_history(orders: DataFrame) -> DataFrame:
    """Build each dish's price validity periods from its most frequent unit price per day, taking the highest on ties."""
    daily_prices = (
        orders.filter(
            f"{HAS_PORTIONS} and total_price > 0 and try_mod(total_price, portions) = 0"
        )
        .groupBy(
            "menu_id",
            F.expr("to_date(ordered_at) as day"),
            F.expr("total_price div portions as unit_price"),
        )
        .agg(F.count("*").alias("orders"))
        .groupBy("menu_id", "day")
        .agg(
            F.max(F.struct("orders", "unit_price")).alias("usual"),
            F.sum("orders").alias("orders"),
        )
        .selectExpr(
            "menu_id",
            "day",
            "usual.unit_price",
            "orders",
            "orders - usual.orders as off_price",
        )
    )
    window_clause = "over (partition by menu_id order by day)"
    return (
        daily_prices.withColumn(
            "changed_on",
            F.expr(f"if(unit_price = lag(unit_price) {window_clause}, null, day)"),
        )
        .withColumn("valid_from", F.expr(f"max(changed_on) {window_clause}"))
        .groupBy("menu_id", "valid_from", "unit_price")
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("off_price").alias("off_price_orders"),
        )
        .withColumn(
            "valid_to",
            F.expr("lead(valid_from) over (partition by menu_id order by valid_from)"),
        )
        .select(
            "menu_id",
            "valid_from",
            "valid_to",
            "unit_price",
            "order_count",
            "off_price_orders",
        )
    )
