"""Schedule and delivery creation, delivery confirmation, and manifests of open deliveries."""

from __future__ import annotations

import datetime as dt
from collections import ChainMap
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.clock import delivery_date
from tiffin.functions.labels import ACCEPTED, IS_DELIVERED, first_matching_label
from tiffin.model import DELIVERED, IN_TRANSIT, Changes, Tables, key_of
from tiffin.operators.couriers import (
    SHIFT_KEYS,
    assign_couriers,
    busy_couriers,
    couriers,
    roster,
    shortlist_couriers,
)
from tiffin.operators.derived import with_precomputed
from tiffin.operators.logs import BY_TIME, filter_unprocessed
from tiffin.operators.rows import conform_to_schema, last_keys, next_key
from tiffin.operators.trips import open_trips, trips
from tiffin.plans.joins import skew_join, bloom_prefilter, union_all
from tiffin.plans.ordering import with_row_number, sequenced
from tiffin.session import run_concurrently
from tiffin.sources.scratch import materialize, materialize_all

CONFIRM_OUTCOMES = "confirmation_outcomes"
SCHEDULING_OUTCOMES = "scheduling_outcomes"

CONFIRM_DECISION_COLUMNS = ["request_id", "schedule_id", "reject_code", "rows_updated"]


def dispatch(assigned: DataFrame, confirmed: DataFrame | None = None) -> Changes:
    """Append one schedule and one delivery per row, marked in transit unless its `schedule_id` is in `confirmed`.

    The courier is recorded on the delivery only.
    """
    deliveries = assigned.withColumn("status", F.lit(IN_TRANSIT))
    if confirmed is not None:
        delivered = confirmed.select("schedule_id", F.lit(DELIVERED).alias("status"))
        deliveries = assigned.join(delivered, "schedule_id", "left").fillna(
            IN_TRANSIT, ["status"]
        )
    return Changes(
        append={
            "schedules": conform_to_schema("schedules", assigned.drop("courier_id")),
            "deliveries": conform_to_schema("deliveries", deliveries),
        }
    )


def create_deliveries(tables: Tables) -> Changes:
    """Schedule all unscheduled orders chronologically, as long as their delivery date has free couriers."""
    scheduled = tables["schedules"].select("order_id").distinct()
    unscheduled = tables["meal_orders"].join(scheduled, "order_id", "left_anti")
    dated_orders = unscheduled.withColumn(
        "delivery_date", delivery_date("slot", "ordered_at")
    )
    queue, prepared_tables = run_concurrently(
        lambda: sequenced(
            dated_orders.drop("slot", "portions", "total_price"),
            ["ordered_at", "order_id"],
        ),
        lambda: with_precomputed(tables, busy_couriers, roster, last_keys),
    )
    valid_orders = queue.filter("delivery_date is not null")
    assigned = materialize(
        assign_couriers(
            valid_orders, shortlist_couriers(prepared_tables, valid_orders)
        ),
        "assigned",
    )
    keys = {
        key_of(table): next_key(prepared_tables, table, "number")
        for table in ("schedules", "deliveries")
    }
    booked = with_row_number(assigned.filter(ACCEPTED), [], "number").withColumns(keys)
    invalid_orders = queue.filter("delivery_date is null").withColumn(
        "reject_code", F.lit("INVALID_SLOT")
    )
    outcomes = union_all(
        [booked, assigned.filter(f"not {ACCEPTED}"), invalid_orders]
    ).drop("position", "number")
    outcomes = materialize(outcomes, "scheduled")
    return dispatch(outcomes.filter(ACCEPTED)) | Changes(
        replace={SCHEDULING_OUTCOMES: outcomes}
    )


def decide_confirmations(
    tables: Tables, requests: DataFrame, order: Sequence[str] = BY_TIME
) -> DataFrame:
    """Add `reject_code`, `rows_updated` and the schedule's `due_date` to confirmations.

    Per schedule, the first request on or after the due date succeeds. It is found by aggregation, which avoids sorting
    the requests of a hot key. A schedule's status is the maximum of its deliveries' statuses.
    """
    is_done = f"bool_or({IS_DELIVERED}) and not bool_or(lower(status) > '{DELIVERED}')"
    schedule_states = (
        tables["deliveries"]
        .groupBy("schedule_id")
        .agg(F.count("*").alias("trips"), F.expr(f"{is_done} as done"))
        .join(
            tables["schedules"].select("schedule_id", "delivery_date").hint("merge"),
            "schedule_id",
        )
    )
    first_valid_requests = (
        requests.groupBy("schedule_id", F.to_date("requested_at").alias("request_date"))
        .agg(F.min(F.struct(*order)).alias("first"))
        .join(schedule_states.hint("merge"), "schedule_id")
        .groupBy(*schedule_states.columns)
        .agg(
            F.expr(
                "min(if(request_date >= delivery_date and not done, first, null)).request_id as winner"
            )
        )
    )
    return _with_confirmation_outcome(
        skew_join(requests, first_valid_requests, "schedule_id"), requests.columns
    )


def decide_new_confirmations(requests: DataFrame, bookings: DataFrame) -> DataFrame:
    """Apply the `decide_confirmations` rules to sequenced `requests` for schedules booked in the same sequence.

    `bookings` has `(schedule_id, delivery_date, taker)`, where `taker` is the position of the order.
    """
    joined = skew_join(requests, bookings, "schedule_id").withColumn(
        "trips", F.expr("if(taker < position, 1L, null)")
    )
    joined = joined.withColumn(
        "delivery_date", F.expr("if(trips = 1, delivery_date, null)")
    )
    valid_requests = joined.filter("delivery_date <= to_date(requested_at)")
    first_valid_requests = valid_requests.groupBy("schedule_id").agg(
        F.min_by("request_id", "position").alias("winner")
    )
    return _with_confirmation_outcome(
        skew_join(joined, first_valid_requests, "schedule_id"),
        [*requests.columns, "taker"],
    )


def _with_confirmation_outcome(
    requests: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    reject_code = first_matching_label(
        SCHEDULE_NOT_FOUND="trips is null",
        FUTURE_DELIVERY="delivery_date > to_date(requested_at)",
        ALREADY_CONFIRMED="request_id is distinct from winner",
    )
    validated = requests.withColumn("reject_code", reject_code)
    rows_updated = f"if({ACCEPTED}, trips, 0) as rows_updated"
    return validated.selectExpr(
        *passthrough_columns, "reject_code", rows_updated, "delivery_date as due_date"
    )


def confirm_deliveries(
    tables: Tables, requests: DataFrame, order: Sequence[str] = BY_TIME
) -> Changes:
    """Process new confirmations and mark all deliveries of each confirmed schedule as delivered."""
    pending = filter_unprocessed(requests, tables, CONFIRM_OUTCOMES)
    requested_ids = requests.selectExpr("bigint(schedule_id) as schedule_id")
    deliveries, schedules = materialize_all(
        deliveries=bloom_prefilter(tables["deliveries"], requested_ids, "schedule_id"),
        schedules=bloom_prefilter(
            tables["schedules"].select("schedule_id", "delivery_date"),
            requested_ids,
            "schedule_id",
        ),
    )
    pruned_tables = ChainMap({"deliveries": deliveries, "schedules": schedules}, tables)
    outcomes = materialize(
        decide_confirmations(pruned_tables, pending, order), "confirmations"
    )
    confirmed = skew_join(
        deliveries, outcomes.filter(ACCEPTED).hint("merge"), "schedule_id", "left_semi"
    )
    return Changes(
        upsert={"deliveries": confirmed.withColumn("status", F.lit(DELIVERED))},
        append={CONFIRM_OUTCOMES: outcomes},
    )


def courier_returns(
    tables: Tables, outcomes: DataFrame, order: Sequence[str]
) -> DataFrame:
    """For each date and busy courier, return the confirmation, if any, that closes their last open delivery."""
    accepted_confirmations = outcomes.filter(ACCEPTED).select(
        "schedule_id", F.struct(*order).alias("closing")
    )
    return (
        skew_join(open_trips(tables), accepted_confirmations, "schedule_id")
        .groupBy(*SHIFT_KEYS)
        .agg(
            F.max("closing").alias("last"),
            F.expr("bool_and(closing is not null) as all_closed"),
        )
        .filter("all_closed")
        .join(couriers(tables), "courier_id")
        .select(*SHIFT_KEYS, "last.*")
    )


def manifests(tables: Tables, report_date: dt.date) -> DataFrame:
    """List in-transit deliveries with courier, customer and meal details. Rows with no lookup match are retained."""
    orders = tables["meal_orders"].select(
        "order_id", "user_id", "menu_id", "slot", "portions"
    )
    lines = skew_join(
        trips(tables).filter("in_transit"), orders, "order_id"
    ).withColumns(
        {
            "user_id": F.coalesce("user_id", "scheduled_user_id"),
            "menu_id": F.coalesce("menu_id", "scheduled_menu_id"),
        }
    )
    courier_names = tables["staff"].selectExpr(
        "staff_id as courier_id", "staff_name as courier_name"
    )
    lines = skew_join(
        skew_join(
            skew_join(lines, courier_names, "courier_id"), tables["users"], "user_id"
        ),
        tables["menus"],
        "menu_id",
    )
    overdue = F.greatest(
        F.datediff(F.lit(report_date), "delivery_date"), F.lit(0)
    ).cast("bigint")
    contact_columns = ["courier_id", "courier_name", "user_id", "user_name", "address"]
    meal_columns = ["menu_name", "slot", "portions"]
    return lines.select(
        "delivery_id",
        "delivery_date",
        *contact_columns,
        *meal_columns,
        overdue.alias("days_overdue"),
    )
