"""Jobs that validate, admit and book orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.model import Tables
from tiffin.operators import amendments, booking, imports, orders, stock
from tiffin.operators.logs import get_requests
from tiffin.sources.releases import Publisher, load_tables

ORDER_DECISION_COLUMNS = [
    "request_id",
    "reject_code",
    "order_id",
    "delivery_date",
    "total_price",
    "courier_id",
]


def _load_order_requests(
    spark: SparkSession, input_dir: str
) -> tuple[Tables, DataFrame]:
    tables = load_tables(spark, input_dir)
    return tables, get_requests(tables["requests"], "order")


def quote_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the delivery date, price and calories of each order request."""
    quotes = orders.quote_orders(*_load_order_requests(spark, input_dir))
    return quotes.select(
        "request_id", "delivery_date", "total_price", "order_kcal", "reject_code"
    )


def check_eligibility(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check whether the user of each order request is subscribed and has a nutrition target."""
    checked = orders.check_eligibility(*_load_order_requests(spark, input_dir))
    return checked.select(
        "request_id", "user_id", "subscribed", "has_target", "reject_code"
    )


def check_calorie_cap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check each order request independently against the user's remaining calories on the delivery date."""
    checked = orders.check_calorie_cap(*_load_order_requests(spark, input_dir))
    return checked.select(
        "request_id",
        "delivery_date",
        "order_kcal",
        "scheduled_kcal",
        "target_kcal",
        "reject_code",
    )


def check_allergens(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the user's allergies that conflict with the dish in each order request."""
    return orders.check_allergens(*_load_order_requests(spark, input_dir)).select(
        "request_id", "clashes", "reject_code"
    )


def check_stock(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the ingredients with insufficient stock for each order request, evaluated independently."""
    checked = stock.check_stock(*_load_order_requests(spark, input_dir))
    return checked.select("request_id", "short_ingredients", "reject_code")


def screen_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Dry-run each order request independently and return the first rule that it would violate."""
    screened = orders.screen_orders(*_load_order_requests(spark, input_dir))
    return screened.select("request_id", "delivery_date", "total_price", "reject_code")


def substitute_dishes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Suggest the eligible dish closest in price for each request rejected for calories, an allergy or stock."""
    return orders.substitute_dishes(*_load_order_requests(spark, input_dir))


def place_orders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Admit order requests in time order, subject to shared calorie, stock and courier limits. Returns each decision.

    Publishes the accepted orders with their schedules and deliveries, the remaining stock, and `order_outcomes`.
    """
    publisher = Publisher(spark, input_dir, output_dir)
    tables = publisher.apply(
        "orders",
        booking.place_orders,
        get_requests(publisher.tables["requests"], "order"),
    )
    return tables[booking.ORDER_OUTCOMES].select(*ORDER_DECISION_COLUMNS)


def admit_orders_with_edits(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Place orders against the subscriptions, allergies and dishes as of each request's time. Returns each decision.

    A new allergy, a cancellation or a dish update takes effect from the next order and is not retroactive. The edits
    are published together with the bookings, each with its outcome.
    """
    publisher = Publisher(spark, input_dir, output_dir)
    requests = get_requests(publisher.tables["requests"], "order")
    edits = publisher.tables["edits"]
    tables = publisher.apply(
        "orders and edits", amendments.admit_orders_with_edits, requests, edits
    )
    return tables[booking.ORDER_OUTCOMES].select(*ORDER_DECISION_COLUMNS)


def import_orders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load order history from the edit log, enforcing subscription, allergy and stock rules. Returns each decision.

    Publishes the orders, any accompanying schedules and deliveries, the remaining stock, and `import_outcomes`.
    """
    publisher = Publisher(spark, input_dir, output_dir)
    tables = publisher.apply(
        "imports", imports.import_orders, publisher.tables["edits"]
    )
    return tables[imports.IMPORT_OUTCOMES].select(
        "edit_id",
        "reject_code",
        "order_id",
        "ordered_at",
        "total_price",
        "delivery_date",
        "delivery_status",
    )


def lost_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count rejected order requests per rule and day, with the potential revenue lost."""
    return booking.lost_sales(*_load_order_requests(spark, input_dir))
