"""Jobs for finance: receipts, recaps, statements and sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.operators import finance
from tiffin.operators.logs import get_requests
from tiffin.sources.releases import load_tables


def receipt_status(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate each receipt request, returning a reject code if it cannot be served."""
    tables = load_tables(spark, input_dir)
    statuses = finance.receipt_status(
        tables, get_requests(tables["requests"], "receipt")
    )
    return statuses.select("request_id", "user_id", "delivered_orders", "reject_code")


def receipts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one receipt line per completed delivery for each requesting customer not in browsing status."""
    tables = load_tables(spark, input_dir)
    return finance.receipts(tables, get_requests(tables["requests"], "receipt"))


def menu_recap_status(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check whether the dish in each recap request has orders and whether it is priced above the catalogue mean."""
    tables = load_tables(spark, input_dir)
    return finance.menu_recap_status(
        tables, get_requests(tables["requests"], "recap")
    ).drop("requested_at")


def above_average_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return orders for dishes that appear in recap requests and are priced above the catalogue mean."""
    tables = load_tables(spark, input_dir)
    return finance.above_average_orders(
        tables, get_requests(tables["requests"], "recap")
    )


def revenue_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate booked and delivered revenue by month, meal slot and dish, with subtotals."""
    return finance.revenue_rollup(load_tables(spark, input_dir))


def customer_statements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise delivered orders per customer and month, with a running total of the amount billed."""
    return finance.customer_statements(load_tables(spark, input_dir))


def top_dishes_weekly(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ten best-selling dishes per week and meal slot, with their rank in the previous week."""
    return finance.top_dishes_weekly(load_tables(spark, input_dir))


def price_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconstruct each dish's price periods from its orders, and report orders charged a different price in each."""
    return finance.price_history(load_tables(spark, input_dir)["meal_orders"])
