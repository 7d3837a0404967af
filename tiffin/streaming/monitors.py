"""Streaming metrics that leave the stored tables unchanged. Rows may arrive out of order and arbitrarily late."""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tiffin.functions.labels import HAS_PORTIONS
from tiffin.model import Changes, Tables
from tiffin.operators.allergens import blocked_dishes
from tiffin.operators.conversions import update_conversions
from tiffin.operators.derived import precompute
from tiffin.operators.hourly_demand import add_demand
from tiffin.operators.logs import get_requests
from tiffin.operators.stock import dish_needs, subtract_usage
from tiffin.sources.releases import Publisher
from tiffin.sources.scratch import materialize
from tiffin.streaming.runner import publish_each_batch

STOCK_LEVELS = "stock_levels"


def track_stock_levels(orders: DataFrame, publisher: Publisher) -> DataStreamWriter:
    """Publish the opening stock minus the usage of accepted `orders`. The streaming state is one row per ingredient."""
    requirements_df = materialize(
        dish_needs(publisher.opening).select("menu_id", "stock_id", "amount"), "needs"
    )
    usage_df = (
        orders.filter(HAS_PORTIONS)
        .join(requirements_df, "menu_id")
        .groupBy("stock_id")
        .agg(
            F.count("*").alias("order_count"),
            F.expr("sum(amount * portions) as used"),
            F.max("ordered_at").alias("last_ordered_at"),
        )
    )

    def process_batch(tables: Tables, updated_usage_df: DataFrame) -> Changes:
        levels_df = subtract_usage(tables["stock"].join(updated_usage_df, "stock_id"))
        columns = [
            "stock_id",
            "order_count",
            "used",
            "quantity",
            "loose_grams",
            "last_ordered_at",
        ]
        return Changes(upsert={STOCK_LEVELS: levels_df.select(*columns)})

    return publish_each_batch(
        usage_df, publisher, STOCK_LEVELS, process_batch
    ).outputMode("update")


def track_order_demand(requests: DataFrame, publisher: Publisher) -> DataStreamWriter:
    """Publish counts of requests, portions and allergy-blocked requests per clock hour and dish."""
    bitmaps = precompute(publisher.opening, blocked_dishes)

    def process_batch(tables: Tables, batch_df: DataFrame) -> Changes:
        return add_demand(ChainMap(bitmaps, tables), get_requests(batch_df, "order"))

    return publish_each_batch(
        requests.filter("kind = 'order'"), publisher, "order_demand", process_batch
    )


def track_conversions(requests: DataFrame, publisher: Publisher) -> DataStreamWriter:
    """Publish each recommendation with its subsequent order, updating the attribution when a late order arrives."""
    events_df = requests.filter(
        "kind in ('recommend', 'order') and user_id is not null"
    )
    return publish_each_batch(events_df, publisher, "conversions", update_conversions)
