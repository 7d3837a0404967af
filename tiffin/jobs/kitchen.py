"""Jobs for kitchen planning and inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.model import Changes
from tiffin.operators import baskets, stock, updates
from tiffin.operators.logs import get_requests, filter_unprocessed
from tiffin.operators.rows import conform_to_schema
from tiffin.sources.releases import Publisher, load_tables
from tiffin.sources.scratch import materialize


def ingredient_demand(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the demand from scheduled orders per ingredient and delivery date, in grams or pieces."""
    return stock.ingredient_demand(load_tables(spark, input_dir))


def deduct_stock(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduct all input orders from stock and publish the closing stock. Returns usage and balances.

    Use only on an opening balance with no orders deducted yet. Placing and importing orders already deduct stock.
    """
    publisher = Publisher(spark, input_dir, output_dir)
    closing_stock = materialize(
        stock.deduct_stock(publisher.tables, publisher.tables["meal_orders"]), "stock"
    )
    publisher.commit(
        "deduction",
        Changes(replace={"stock": conform_to_schema("stock", closing_stock)}),
    )
    return closing_stock.select("stock_id", "unit", "used", "quantity", "loose_grams")


def recount_stock(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the stock counts from the edit log, then borrow kilograms wherever loose grams are negative."""
    publisher = Publisher(spark, input_dir, output_dir)
    tables = publisher.tables
    outcomes_table = updates.outcomes_table("stock")
    pending_edits = filter_unprocessed(tables["edits"], tables, outcomes_table)
    decisions = materialize(
        updates.decide_updates(tables, pending_edits, "stock"), "counts"
    )
    closing_stock = materialize(
        stock.normalize_stock(updates.merge_updates(tables, decisions, "stock")),
        "stock",
    )
    publisher.commit(
        "recount",
        Changes(
            replace={"stock": conform_to_schema("stock", closing_stock)},
            append={outcomes_table: decisions},
        ),
    )
    return closing_stock.select(
        "stock_id", "ingredient", "unit", "quantity", "loose_grams", "borrowed_kg"
    )


def stockout_points(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the request at which each ingredient would run out if all requests were fulfilled, and the shortfall."""
    tables = load_tables(spark, input_dir)
    return stock.stockout_points(tables, get_requests(tables["requests"], "order"))


def stock_cover(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute days of stock cover per ingredient, based on consumption over the last four weeks."""
    return stock.stock_cover(load_tables(spark, input_dir))


def kitchen_production_plan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the portions to cook per dish, date and meal slot."""
    return stock.production_plan(load_tables(spark, input_dir))


def dish_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find dish pairs that co-occur in a customer's day, with their lift, as candidates for daily menus."""
    return baskets.dish_pairs(load_tables(spark, input_dir))
