"""Courier availability and order assignment.

A courier with a delivery in transit is busy for that entire date. Each order gets the free courier with the lowest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.clock import month_start
from tiffin.functions.labels import first_matching_label
from tiffin.model import COURIER, Tables
from tiffin.operators.derived import derived
from tiffin.operators.trips import open_trips, trips
from tiffin.plans.joins import skew_join, scalar, repartition_across_cores, union_all
from tiffin.plans.matching import match_lowest_rank
from tiffin.plans.ordering import with_row_number, sequenced
from tiffin.sources.scratch import materialize

SHIFT_KEYS = ["delivery_date", "courier_id"]

# Ranks are generated in chunks of this size, so that a date with many orders is spread across tasks.
RANKS_PER_RUN = 1024


def couriers(tables: Tables) -> DataFrame:
    return (
        tables["staff"]
        .filter(f"staff_role = '{COURIER}'")
        .selectExpr("staff_id as courier_id")
    )


@derived
def roster(tables: Tables) -> DataFrame:
    """Return the couriers with a 1-based `rank` in ascending id order."""
    return with_row_number(
        sequenced(couriers(tables), ["courier_id"]), [], "rank"
    ).select("rank", "courier_id")


@derived
def busy_couriers(tables: Tables) -> DataFrame:
    """Return the distinct `(delivery_date, courier_id)` pairs where a courier on staff has a delivery in transit."""
    return (
        open_trips(tables)
        .select(*SHIFT_KEYS)
        .distinct()
        .join(couriers(tables), "courier_id")
    )


def _cross_join_courier_dates(
    tables: Tables, df: DataFrame, date_col: str
) -> DataFrame:
    """Cross join couriers with the distinct dates in `df`. The date list is bounded by the calendar, not data size."""
    couriers_with_dates = couriers(tables).withColumn(
        "dates", scalar(df, f"collect_set({date_col})")
    )
    return couriers_with_dates.select(F.explode("dates").alias(date_col), "courier_id")


def free_couriers(tables: Tables, df: DataFrame) -> DataFrame:
    """Return the couriers who are free on each `delivery_date` in `df`."""
    busy = open_trips(tables).select(*SHIFT_KEYS).distinct()
    return _cross_join_courier_dates(tables, df, "delivery_date").join(
        busy, SHIFT_KEYS, "left_anti"
    )


def with_free_courier_count(df: DataFrame, tables: Tables) -> DataFrame:
    """Add `free_couriers`, the number of couriers who are not busy on the row's `delivery_date`.

    The counts are small enough to broadcast, since there is only one row per calendar date.
    """
    busy_counts = (
        busy_couriers(tables).groupBy("delivery_date").agg(F.count("*").alias("busy"))
    )
    joined = df.join(F.broadcast(busy_counts), "delivery_date", "left")
    return joined.withColumn(
        "free_couriers", scalar(couriers(tables), "count(*)") - F.zeroifnull("busy")
    ).drop("busy")


def shortlist_couriers(tables: Tables, orders: DataFrame) -> DataFrame:
    """Return the candidate couriers for `orders` as `(delivery_date, rank, courier_id)` with a `busy` flag.

    A date with n orders and b busy couriers needs at most the n + b lowest ids, so the cost scales with the number of
    orders rather than couriers times dates.
    """
    rank_chunks = (
        orders.select("delivery_date")
        .union(busy_couriers(tables).select("delivery_date"))
        .groupBy("delivery_date")
        .agg(F.count("*").alias("reach"))
        .selectExpr("*", f"explode(sequence(1, reach, {RANKS_PER_RUN})) as start")
    )
    ranks = repartition_across_cores(rank_chunks, "delivery_date", "start").selectExpr(
        "delivery_date",
        f"explode(sequence(start, least(start + {RANKS_PER_RUN - 1}, reach))) as rank",
    )
    candidates = ranks.hint("merge").join(roster(tables), "rank")
    flagged = candidates.join(
        busy_couriers(tables).withColumn("busy", F.lit(True)).hint("merge"),
        SHIFT_KEYS,
        "left",
    )
    return materialize(flagged.fillna(False, ["busy"]), "shortlist")


def assign_couriers(orders: DataFrame, candidates: DataFrame) -> DataFrame:
    """Assign each date's k-th sequenced order to its k-th free courier in `candidates`, or reject as `NO_COURIER`."""
    available = candidates.filter("not busy").selectExpr(
        *SHIFT_KEYS, "rank as position"
    )
    numbered_couriers = (
        with_row_number(available, ["delivery_date"], "turn")
        .drop("position")
        .hint("merge")
    )
    assigned = with_row_number(orders, ["delivery_date"], "turn").join(
        numbered_couriers, ["delivery_date", "turn"], "left"
    )
    return assigned.withColumn(
        "reject_code", first_matching_label(NO_COURIER="courier_id is null")
    ).drop("turn")


def assign_returning_couriers(
    orders: DataFrame,
    candidates: DataFrame,
    returns: DataFrame,
    in_batch_returns: DataFrame | None = None,
) -> DataFrame:
    """Assign each of the sequenced `orders` the lowest `courier_id` in `candidates` that is free at its position.

    Every order must have a free candidate. `returns` gives the `position` at which a busy courier becomes free for the
    rest of a date. `in_batch_returns` gives the same for the courier assigned to the order at position `taker`.
    """
    initially_free = candidates.filter("not busy").withColumn(
        "position", F.expr("-rank")
    )
    availability = union_all(
        [
            initially_free,
            candidates.filter("busy").hint("merge").join(returns, SHIFT_KEYS),
        ]
    )
    max_rank = candidates.agg(F.max("rank")).first()[0] or 0
    matches = match_lowest_rank(
        orders, availability, "delivery_date", max_rank, in_batch_returns
    )
    ranks = orders.select("position", "delivery_date").join(
        matches.hint("merge"), "position"
    )
    assignments = ranks.join(
        candidates.hint("merge"), ["delivery_date", "rank"]
    ).select("position", "courier_id")
    return orders.join(assignments.hint("merge"), "position")


def double_bookings(tables: Tables) -> DataFrame:
    """Find couriers with more than one delivery in transit on the same date."""
    return (
        open_trips(tables)
        .groupBy("courier_id", "delivery_date")
        .agg(
            F.count("*").alias("open_deliveries"),
            F.count_distinct("schedule_id").alias("open_schedules"),
            F.min("delivery_id").alias("first_delivery_id"),
            F.max("delivery_id").alias("last_delivery_id"),
        )
        .filter("open_deliveries > 1")
    )


def workload(tables: Tables) -> DataFrame:
    """Return each courier's trip counts and rank by trips for every month that has a schedule.

    Ranks are computed from the number of couriers per trip count, which avoids sorting a month's couriers in one task.
    Days of the month are aggregated into a bitmask to count distinct days without a second shuffle.
    """
    count_columns = ["trips", "active_days", "delivered", "in_transit"]
    monthly_counts = (
        trips(tables)
        .groupBy(month_start("delivery_date").alias("month_start"), "courier_id")
        .agg(
            F.count("*").alias("trips"),
            F.expr(
                "cast(bit_count(bit_or(shiftleft(1L, day(delivery_date)))) as bigint) as active_days"
            ),
            F.count_if("delivered").alias("delivered"),
            F.count_if("in_transit").alias("in_transit"),
        )
    )
    months = tables["schedules"].select(
        month_start("delivery_date").alias("month_start")
    )
    workloads = _cross_join_courier_dates(tables, months, "month_start").join(
        monthly_counts, ["month_start", "courier_id"], "left"
    )
    workloads = materialize(workloads.fillna(0, count_columns), "workload")
    ranks = (
        workloads.groupBy("month_start", "trips")
        .agg(F.count("*").alias("tied"))
        .withColumn(
            "load_rank",
            F.expr(
                "1 + sum(tied) over (partition by month_start order by trips desc) - tied"
            ),
        )
    )
    return skew_join(workloads, ranks, ["month_start", "trips"]).select(
        "month_start", "courier_id", *count_columns, "load_rank"
    )
