"""Detect duplicate orders that were resubmitted with new IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.clock import epoch_minute, hour_start, seconds_between
from tiffin.plans.joins import skew_join
from tiffin.sources.scratch import materialize

DUPLICATE_KEYS = ["user_id", "menu_id", "slot", "portions"]


def _find_duplicate_candidates(orders: DataFrame) -> DataFrame:
    """Filter out orders that cannot have a duplicate within one minute, reducing the rows to sort.

    Orders are bucketed by a hash of their duplicate keys and hour. Orders in the last minute of an hour are always
    kept and also count towards the next hour's bucket. Hash collisions only produce extra candidates.
    """
    is_last_minute = "minute(ordered_at) = 59"
    bucket, next_bucket = (
        F.xxhash64(*DUPLICATE_KEYS, hour_start(ts))
        for ts in ("ordered_at", "ordered_at + interval 1 hour")
    )
    bucket_ids = F.when(F.expr(is_last_minute), F.array(bucket, next_bucket)).otherwise(
        F.array(bucket)
    )
    buckets = orders.select(F.explode(bucket_ids).alias("cell"))
    shared_buckets = (
        buckets.groupBy("cell")
        .agg(F.count("*").alias("neighbours"))
        .filter("neighbours > 1")
    )
    candidates = skew_join(
        orders.withColumn("cell", bucket), shared_buckets, "cell"
    ).filter(f"neighbours > 1 or {is_last_minute}")
    return candidates.select(*orders.columns)


def duplicate_orders(orders: DataFrame) -> DataFrame:
    """Return orders placed within 60 seconds of a matching order, each linked to the first order in its chain.

    Matching orders in the same clock minute always belong to one chain, so they are pre-aggregated. The window
    then processes at most one row per minute, regardless of how many times an order was submitted.
    """
    orders = _find_duplicate_candidates(
        orders.withColumn("slot", F.lower("slot"))
    ).withColumn("minute", epoch_minute("ordered_at"))
    orders = materialize(orders, "suspects")
    minute_stats = orders.groupBy(*DUPLICATE_KEYS, "minute").agg(
        F.min(F.struct("ordered_at", "order_id")).alias("first"),
        F.max("ordered_at").alias("last_at"),
        F.count("*").alias("submissions"),
    )
    minute_window = Window.partitionBy(*DUPLICATE_KEYS).orderBy("minute")
    chains = (
        minute_stats.withColumn("previous_at", F.lag("last_at").over(minute_window))
        .withColumn(
            "follows_on",
            F.expr("first.ordered_at - previous_at <= interval 60 seconds"),
        )
        .withColumn(
            "original",
            F.last(F.expr("if(follows_on, null, first)"), ignorenulls=True).over(
                minute_window
            ),
        )
        .filter("follows_on or submissions > 1")
        .select(*DUPLICATE_KEYS, "minute", "original")
    )
    duplicates = skew_join(orders, chains, [*DUPLICATE_KEYS, "minute"], "inner").filter(
        "order_id != original.order_id"
    )
    return duplicates.select(
        "order_id",
        F.col("original.order_id").alias("original_order_id"),
        "user_id",
        seconds_between("original.ordered_at", "ordered_at").alias("seconds_after"),
        "total_price",
    )
