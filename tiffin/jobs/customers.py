"""Jobs for exact and approximate customer analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.operators import customers, estimates
from tiffin.operators.logs import get_requests
from tiffin.sources.releases import load_tables


def linked_accounts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group accounts by person or household, linking them transitively through shared addresses and identities."""
    return customers.linked_accounts(load_tables(spark, input_dir)["users"])


def subscription_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each user's browsing and subscription periods, with the order requests made in each."""
    tables = load_tables(spark, input_dir)
    return customers.subscription_history(
        tables, tables["edits"], get_requests(tables["requests"], "order")
    )


def retention_cohorts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute weekly customer retention, with cohorts defined by the week of the first order."""
    return customers.retention_cohorts(load_tables(spark, input_dir)["meal_orders"])


def approx_dish_customers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of distinct customers for each dish, per week and overall."""
    return estimates.dish_customers(load_tables(spark, input_dir)["meal_orders"])


def approx_rolling_active_users(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of customers who ordered in the rolling 1-, 7- and 28-day windows ending on each date."""
    return estimates.rolling_active_users(load_tables(spark, input_dir)["meal_orders"])


def approx_intake_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate quantiles of the gap between target and scheduled calories for each delivery date."""
    return estimates.intake_quantiles(load_tables(spark, input_dir))


def approx_heavy_requesters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find heavy hitters: accounts that send at least 1% of the requests of a given kind."""
    return estimates.find_heavy_hitters(load_tables(spark, input_dir)["requests"])
