"""Join orders, schedules and deliveries. The order, not the schedule, is the source of truth for user and dish."""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame

from tiffin.functions.labels import IS_DELIVERED, IS_IN_TRANSIT
from tiffin.model import Tables
from tiffin.operators.derived import derived
from tiffin.plans.joins import skew_join

# The schedules table and the derived tables that may have been precomputed from it for all dates.
_DATED_TABLES = ("schedules", "daily_calories", "open_trips")


def delivery_date_predicate(df: DataFrame, *date_exprs: str) -> str:
    """Build a SQL predicate matching `delivery_date` against the values of `date_exprs` in `df`.

    Only distinct calendar dates are collected, so the list stays small.
    """
    epoch_days = set().union(
        *df.selectExpr(
            *(f"collect_set(unix_date({expr}))" for expr in date_exprs)
        ).first()
    )
    in_list = ", ".join(f"date_from_unix_date({day})" for day in sorted(epoch_days))
    return f"delivery_date in ({in_list})" if in_list else "false"


def filter_by_delivery_date(tables: Tables, predicate: str) -> Tables:
    """Return `tables` with the dated tables filtered by a delivery date `predicate`.

    Requests cover a few days while the tables hold the full history, so this prunes most of the input to every join.
    """
    return ChainMap(
        {
            name: tables[name].filter(predicate)
            for name in _DATED_TABLES
            if name in tables
        },
        tables,
    )


def scheduled_orders(tables: Tables) -> DataFrame:
    """Return one row per schedule of an existing order: the order's columns, `schedule_id` and `delivery_date`."""
    schedules = (
        tables["schedules"]
        .filter("order_id is not null")
        .select("schedule_id", "order_id", "delivery_date")
    )
    return skew_join(schedules, tables["meal_orders"], "order_id", "inner")


def trips(tables: Tables) -> DataFrame:
    """Inner join deliveries to schedules, adding each schedule's order, date and denormalized user and dish."""
    deliveries = tables["deliveries"].selectExpr(
        "delivery_id",
        "schedule_id",
        "courier_id",
        f"{IS_IN_TRANSIT} as in_transit",
        f"{IS_DELIVERED} as delivered",
    )
    schedules = tables["schedules"].selectExpr(
        "schedule_id",
        "order_id",
        "delivery_date",
        "user_id as scheduled_user_id",
        "menu_id as scheduled_menu_id",
    )
    return skew_join(deliveries, schedules, "schedule_id", "inner")


@derived
def open_trips(tables: Tables) -> DataFrame:
    """Return in-transit deliveries with their schedule, courier and date."""
    return (
        trips(tables)
        .filter("in_transit")
        .select("delivery_id", "schedule_id", "courier_id", "delivery_date")
    )
