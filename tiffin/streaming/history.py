"""Historical state lookups for streams, with a cost that scales with the micro-batch rather than the full history.

The initial snapshot is immutable, and the stream records later changes in append-only outcome tables. Both are
filtered on the micro-batch's dates and IDs, so predicate pushdown skips older Parquet files.

Snapshot rows are never joined to new rows. An orphaned row that references an ID the stream assigns later therefore
stays orphaned, and outcomes do not depend on batch boundaries.
"""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.labels import ACCEPTED
from tiffin.model import DELIVERED, Tables
from tiffin.operators.booking import ORDER_OUTCOMES
from tiffin.operators.couriers import roster
from tiffin.operators.deliveries import CONFIRM_OUTCOMES, dispatch
from tiffin.operators.derived import precompute
from tiffin.operators.intake import daily_calories
from tiffin.operators.orders import profiles, with_dish
from tiffin.operators.rows import last_keys
from tiffin.operators.trips import open_trips
from tiffin.plans.joins import skew_join, key_range_predicate


def _get_newly_accepted_requests(
    initial_tables: Tables, tables: Tables, outcome_table: str
) -> DataFrame:
    accepted_df = tables[outcome_table].filter(ACCEPTED)
    return (
        accepted_df.join(initial_tables[outcome_table], "request_id", "left_anti")
        if outcome_table in initial_tables
        else accepted_df
    )


def build_confirmation_view(
    initial_tables: Tables, tables: Tables, confirmations: DataFrame
) -> Tables:
    """Return the current `tables` with schedules and deliveries pruned by the schedule ID range of `confirmations`."""
    range_filter = key_range_predicate(confirmations, "schedule_id")
    view = {
        name: initial_tables[name].filter(range_filter)
        for name in ("schedules", "deliveries")
    }
    if CONFIRM_OUTCOMES in tables:
        confirmed_df = (
            _get_newly_accepted_requests(initial_tables, tables, CONFIRM_OUTCOMES)
            .filter(range_filter)
            .selectExpr("schedule_id", "true as done")
        )
        status = F.when(F.col("done"), DELIVERED).otherwise(F.col("status"))
        view["deliveries"] = (
            skew_join(view["deliveries"], confirmed_df, "schedule_id")
            .withColumn("status", status)
            .drop("done")
        )
    return ChainMap(view, tables)


class BookingHistory:
    """Precomputes lookup tables from the initial snapshot and updates them incrementally with the stream's bookings."""

    def __init__(self, initial_tables: Tables):
        self._opening = initial_tables
        self._at_opening = precompute(
            initial_tables, profiles, roster, daily_calories, open_trips, last_keys
        )
        self._opening_keys = self._newest_keys = (
            self._at_opening["last_keys"].first().asDict()
        )

    def view(self, tables: Tables, confirmations: DataFrame | None = None) -> Tables:
        """Return the current `tables` plus the lookup tables needed to process orders and any `confirmations`."""
        lookups = {
            name: self._at_opening[name] for name in ("daily_calories", "open_trips")
        }
        snapshot_filter = f"schedule_id <= {self._opening_keys['schedule_id']}"
        delivery_tables = {
            name: self._opening[name].filter(snapshot_filter)
            for name in ("schedules", "deliveries")
        }
        if ORDER_OUTCOMES in tables:
            bookings_df = tables[ORDER_OUTCOMES].filter(
                f"order_id > {self._opening_keys['order_id']}"
            )
            lookups["daily_calories"] = self._daily_calories(bookings_df)
            lookups["open_trips"] = lookups["open_trips"].union(
                bookings_df.select(*lookups["open_trips"].columns)
            )
            lookups["last_keys"] = self._last_keys(bookings_df)
            delivery_tables = {
                name: delivery_tables[name].unionByName(new_df)
                for name, new_df in dispatch(bookings_df).append.items()
            }
        if CONFIRM_OUTCOMES in tables:
            confirmed_df = _get_newly_accepted_requests(
                self._opening, tables, CONFIRM_OUTCOMES
            )
            closed_trips_df = confirmed_df.selectExpr(
                "schedule_id", "due_date as delivery_date"
            )
            lookups["open_trips"] = lookups["open_trips"].join(
                closed_trips_df, closed_trips_df.columns, "left_anti"
            )
        if confirmations is not None:
            tables = build_confirmation_view(
                ChainMap(delivery_tables, self._opening), tables, confirmations
            )
        return ChainMap(lookups, self._at_opening, tables)

    def _daily_calories(self, bookings_df: DataFrame) -> DataFrame:
        group_keys = ["user_id", "delivery_date"]
        meals_df = with_dish(self._opening, bookings_df).selectExpr(
            *group_keys, "1L as meals", "kcal * portions as scheduled_kcal"
        )
        agg_exprs = (F.sum(name).alias(name) for name in ("meals", "scheduled_kcal"))
        return (
            self._at_opening["daily_calories"]
            .unionByName(meals_df)
            .groupBy(*group_keys)
            .agg(*agg_exprs)
        )

    def _last_keys(self, bookings_df: DataFrame) -> DataFrame:
        """Update and return each key's high-water mark. Keys increase monotonically, so only new bookings are read."""
        new_bookings_df = bookings_df.filter(
            f"order_id > {self._newest_keys['order_id']}"
        )
        max_exprs = (
            f"greatest(max({key}), {max_id}) as {key}"
            for key, max_id in self._newest_keys.items()
        )
        self._newest_keys = new_bookings_df.selectExpr(*max_exprs).first().asDict()
        return bookings_df.sparkSession.range(1).selectExpr(
            *(f"{max_id}L {key}" for key, max_id in self._newest_keys.items())
        )
