"""Order booking: run admission checks, create order, schedule and delivery rows, and deduct stock."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.clock import truncate_to_second
from tiffin.functions.labels import ACCEPTED
from tiffin.model import Changes, Tables, key_of
from tiffin.operators import couriers
from tiffin.operators.deliveries import (
    CONFIRM_OUTCOMES,
    confirm_deliveries,
    courier_returns,
    decide_new_confirmations,
    dispatch,
)
from tiffin.operators.derived import Derivation, precompute, with_precomputed
from tiffin.operators.intake import daily_calories
from tiffin.operators.logs import BY_TIME, REQUEST_ARGUMENTS, filter_unprocessed
from tiffin.operators.orders import prune_to_request_dates, order_facts, profiles
from tiffin.operators.rationing import admit_orders
from tiffin.operators.rows import (
    BOOKING_TABLES,
    conform_to_schema,
    prune_below_known_keys,
    last_keys,
    next_key,
)
from tiffin.operators.stock import deduct_stock, dish_needs
from tiffin.operators.targets import TARGET_OUTCOMES, upsert_targets
from tiffin.operators.trips import open_trips
from tiffin.plans.joins import skew_join, scalar, union_all
from tiffin.plans.ordering import interleave, with_row_number, sequenced
from tiffin.session import run_concurrently
from tiffin.sources.scratch import materialize, materialize_all

ORDER_OUTCOMES = "order_outcomes"

_REQUEST_COLUMNS = [
    "request_id",
    "requested_at",
    *REQUEST_ARGUMENTS["order"],
    "reject_code",
]


def record_orders(tables: Tables, orders: DataFrame) -> Changes:
    """Append accepted orders and deduct their ingredients from stock."""
    return Changes(
        append={"meal_orders": conform_to_schema("meal_orders", orders)},
        replace={"stock": conform_to_schema("stock", deduct_stock(tables, orders))},
    )


def with_booking_history(
    tables: Tables, requests: DataFrame, derive_meals: Derivation
) -> Tables:
    """Materialize `derive_meals` and `open_trips` for the dates of the order `requests`, along with `last_keys`.

    The orders and trips on those dates provide a lower bound for the `last_keys` scan.
    """
    pruned_tables = prune_to_request_dates(tables, requests)
    orders, trips = materialize_all(
        near_orders=pruned_tables["meal_orders"].select(
            "order_id", "user_id", "menu_id", "portions"
        ),
        open_trips=open_trips(pruned_tables),
    )
    precomputed = run_concurrently(
        lambda: precompute(
            ChainMap({"meal_orders": orders}, pruned_tables), derive_meals
        ),
        lambda: precompute(
            prune_below_known_keys(tables, union_all([orders, trips])), last_keys
        ),
    )
    return ChainMap({"open_trips": trips}, *precomputed, tables)


def prepare_order_tables(
    tables: Tables, requests: DataFrame, *extra_lookups: Derivation
) -> Tables:
    """Prune tables to the dates of `requests` and materialize the admission lookups and unpruned `extra_lookups`."""
    global_lookups, pruned_tables = run_concurrently(
        lambda: precompute(tables, dish_needs, last_keys, *extra_lookups),
        lambda: with_precomputed(
            prune_to_request_dates(tables, requests),
            couriers.busy_couriers,
            daily_calories,
        ),
    )
    return ChainMap(global_lookups, pruned_tables)


def _admit(
    order_tables: Tables, queue: DataFrame, returns: DataFrame | None
) -> DataFrame:
    """Accept or reject a queue of order facts. Each row of `returns` frees a courier for later orders on its date."""
    decisions = admit_orders(order_tables, queue, returns=returns)
    return materialize(
        decisions.select(*_REQUEST_COLUMNS, "position", "delivery_date", "total_price"),
        "decided",
    )


def _allocate_booking_keys(order_tables: Tables, accepted: DataFrame) -> DataFrame:
    """Allocate order, schedule and delivery ids for the accepted orders, keyed by `position`."""
    keys = (
        next_key(order_tables, table, "number").alias(key_of(table))
        for table in BOOKING_TABLES
    )
    return (
        with_row_number(accepted.select("position"), [], "number")
        .select("position", *keys)
        .hint("merge")
    )


def _book(
    order_tables: Tables,
    decisions: DataFrame,
    assigned: DataFrame,
    delivered: DataFrame | None = None,
) -> Changes:
    """Allocate keys to the accepted orders and record every decision. `assigned` holds those orders with couriers."""
    booked = assigned.join(
        _allocate_booking_keys(order_tables, decisions.filter(ACCEPTED)), "position"
    )
    booked = booked.select(
        *_REQUEST_COLUMNS,
        *map(key_of, BOOKING_TABLES),
        *couriers.SHIFT_KEYS,
        "total_price",
    )
    outcomes = materialize(
        union_all(
            [booked, decisions.filter(f"not {ACCEPTED}").select(*_REQUEST_COLUMNS)]
        ),
        "booked",
    )
    normalised_columns = {
        "slot": F.lower("slot"),
        "ordered_at": truncate_to_second("requested_at"),
    }
    orders = outcomes.filter(ACCEPTED).withColumns(normalised_columns)
    return (
        record_orders(order_tables, orders)
        | dispatch(orders, delivered)
        | Changes(append={ORDER_OUTCOMES: outcomes})
    )


def admit_and_book(
    order_tables: Tables, queue: DataFrame, returns: DataFrame | None = None
) -> Changes:
    """Run admission on a queue of order facts and book the accepted orders, using `prepare_order_tables` output."""
    decisions, candidates = run_concurrently(
        lambda: _admit(order_tables, queue, returns),
        lambda: couriers.shortlist_couriers(order_tables, queue.filter(ACCEPTED)),
    )
    if returns is None:
        return _book(
            order_tables,
            decisions,
            couriers.assign_couriers(decisions.filter(ACCEPTED), candidates),
        )
    return _book(
        order_tables,
        decisions,
        couriers.assign_returning_couriers(
            decisions.filter(ACCEPTED), candidates, returns
        ),
    )


def place_orders(
    tables: Tables, requests: DataFrame, order: Sequence[str] = BY_TIME
) -> Changes:
    """Evaluate unprocessed order requests sequentially, sorted by `order`, and book the accepted ones."""
    requests = filter_unprocessed(requests, tables, ORDER_OUTCOMES)
    order_tables = prepare_order_tables(tables, requests, profiles)
    return admit_and_book(
        order_tables, sequenced(order_facts(order_tables, requests), order)
    )


def with_effective_target(
    facts: DataFrame, target_outcomes: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Use the computed target for orders after their user's first accepted target request.

    Later requests compute the same calories, since the formula reads only the users table.
    """
    renewals = (
        target_outcomes.filter(ACCEPTED)
        .groupBy("user_id")
        .agg(
            F.min(F.struct(*order)).alias("renewed_at"),
            F.max("target_kcal").alias("renewed_kcal"),
        )
    )
    effective_target = F.expr(
        f"if(struct({', '.join(order)}) > renewed_at, renewed_kcal, target_kcal)"
    )
    return (
        skew_join(facts, renewals, "user_id")
        .withColumn("target_kcal", effective_target)
        .drop("renewed_at", "renewed_kcal")
    )


def process_in_turn(
    tables: Tables,
    orders: DataFrame,
    confirmations: DataFrame,
    targets: DataFrame | None = None,
    order: Sequence[str] = BY_TIME,
    confirm_new_schedules: bool = False,
) -> Changes:
    """Apply orders, confirmations and target requests as one sequence, each seeing the effects of earlier requests.

    Targets and confirmations of existing schedules do not depend on orders, so they are processed first. Each order is
    then checked against the effective target and courier availability as of its position. With
    `confirm_new_schedules`, a confirmation can also apply to a schedule booked earlier in the same sequence.
    """
    orders = filter_unprocessed(orders, tables, ORDER_OUTCOMES)
    confirm_changes, target_changes, order_tables = run_concurrently(
        lambda: confirm_deliveries(tables, confirmations, order),
        lambda: Changes() if targets is None else upsert_targets(tables, targets),
        lambda: prepare_order_tables(tables, orders, profiles),
    )
    facts = order_facts(order_tables, orders)
    outcomes = confirm_changes.append[CONFIRM_OUTCOMES]
    if targets is not None:
        facts = with_effective_target(
            facts, target_changes.append[TARGET_OUTCOMES], order
        )
    id_offset = F.try_subtract("schedule_id", next_key(order_tables, "schedules", "0"))
    may_be_new = F.lit(confirm_new_schedules) & id_offset.between(
        1, scalar(orders, "count(*)")
    )
    deferred = outcomes.filter(may_be_new).select(*confirmations.columns)
    queue, returns, deferred = interleave(
        [*order, "courier_id"],
        facts,
        courier_returns(order_tables, outcomes, order),
        deferred,
    )
    if not confirm_new_schedules or deferred.isEmpty():
        return (
            confirm_changes
            | target_changes
            | admit_and_book(order_tables, queue, returns)
        )

    booking_changes, deferred_outcomes = _book_and_confirm(
        order_tables, queue, returns, deferred
    )
    outcomes = outcomes.join(deferred, "request_id", "left_anti").unionByName(
        deferred_outcomes.select(*outcomes.columns)
    )
    return (
        replace(confirm_changes, append={CONFIRM_OUTCOMES: outcomes})
        | target_changes
        | booking_changes
    )


def _book_and_confirm(
    order_tables: Tables, queue: DataFrame, returns: DataFrame, confirmations: DataFrame
) -> tuple[Changes, DataFrame]:
    """Book orders and evaluate the interleaved confirmations that reference schedule ids not yet allocated.

    The two depend on each other, so they are resolved by fixed-point iteration. Admission initially assumes that the
    first confirmation of each id frees a courier on its request date, as it does in real logs. It is rerun with the
    actual returns only if they differ on a date with a courier shortage. Each iteration is correct up to its first
    wrong assumption, so the loop converges to the result of sequential processing.
    """
    return_keys = ["delivery_date", "position"]
    first_confirmation = F.expr(
        "min(struct(position, to_date(requested_at) as delivery_date)) as first"
    )
    assumed_returns = (
        confirmations.groupBy("schedule_id")
        .agg(first_confirmation)
        .select("first.*")
        .select(*return_keys)
    )
    shortage_dates = (
        queue.groupBy("delivery_date")
        .agg(F.expr("count(*) > min(free_couriers) as short"))
        .filter("short")
    )
    while True:
        decisions = _admit(order_tables, queue, union_all([returns, assumed_returns]))
        accepted = decisions.filter(ACCEPTED)
        bookings = accepted.join(
            _allocate_booking_keys(order_tables, accepted), "position"
        )
        bookings = bookings.selectExpr(
            "schedule_id", "delivery_date", "position as taker"
        )
        confirm_outcomes = materialize(
            decide_new_confirmations(confirmations, bookings), "confirmations"
        )
        delivered = confirm_outcomes.filter(ACCEPTED).withColumnRenamed(
            "due_date", "delivery_date"
        )
        mismatches = (
            assumed_returns.union(delivered.select(*return_keys))
            .groupBy(*return_keys)
            .count()
            .filter("count = 1")
        )
        if mismatches.join(shortage_dates, "delivery_date", "left_semi").isEmpty():
            break
        assumed_returns = delivered.select(*return_keys)
    assigned = couriers.assign_returning_couriers(
        accepted,
        couriers.shortlist_couriers(order_tables, accepted),
        returns,
        delivered,
    )
    return _book(order_tables, decisions, assigned, delivered), confirm_outcomes


def _simulate_admission(
    tables: Tables, requests: DataFrame, limit_couriers: bool
) -> DataFrame:
    order_tables = prepare_order_tables(tables, requests, profiles)
    return admit_orders(
        order_tables,
        sequenced(order_facts(order_tables, requests), BY_TIME),
        limit_couriers,
    )


def lost_sales(tables: Tables, requests: DataFrame) -> DataFrame:
    """Aggregate request count, user count, quoted price and share of daily requests by date and admission outcome."""
    return (
        _simulate_admission(tables, requests, limit_couriers=True)
        .withColumn("outcome", F.expr("coalesce(reject_code, 'ACCEPTED')"))
        .groupBy(F.to_date("requested_at").alias("request_date"), "outcome")
        .agg(
            F.count("*").alias("request_count"),
            F.count_distinct("user_id").alias("user_count"),
            F.expr("coalesce(sum(total_price), 0) as quoted_price"),
        )
        .withColumn(
            "day_share",
            F.expr(
                "request_count / sum(request_count) over (partition by request_date)"
            ),
        )
    )


def courier_shortfall(tables: Tables, requests: DataFrame) -> DataFrame:
    """Count, per delivery date, the orders admissible with unlimited couriers and the extra couriers they need."""
    return (
        _simulate_admission(tables, requests, limit_couriers=False)
        .filter("delivery_date is not null")
        .groupBy("delivery_date")
        .agg(
            F.expr(f"count_if({ACCEPTED}) as admissible_orders"),
            F.expr(f"sum(if({ACCEPTED}, total_price, 0)) as revenue"),
            F.max("free_couriers").alias("free_couriers"),
        )
        .withColumn(
            "extra_couriers", F.expr("greatest(admissible_orders - free_couriers, 0)")
        )
    )
