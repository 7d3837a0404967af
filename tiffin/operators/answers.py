"""Compute point-in-time results for every request.

Receipts, recaps, recommendations and fulfilment checks are read-only queries. Write requests are therefore applied
first, and each query then combines the stored totals with a running total of the writes accepted before it.
"""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.labels import (
    ACCEPTED,
    IS_BROWSING,
    IS_DELIVERED,
    nullify_if_rejected,
    first_matching_label,
)
from tiffin.model import Changes, Tables
from tiffin.operators.allergens import blocked_dishes
from tiffin.operators.booking import (
    ORDER_OUTCOMES,
    process_in_turn,
    with_booking_history,
    with_effective_target,
)
from tiffin.operators.deliveries import CONFIRM_OUTCOMES
from tiffin.operators.derived import with_precomputed
from tiffin.operators.finance import with_above_average_flag
from tiffin.operators.intake import (
    daily_calories,
    day_facts,
    with_analysis,
    with_remaining_kcal,
)
from tiffin.operators.logs import BY_TIME, get_requests, filter_unprocessed
from tiffin.operators.menus import suitable_dishes
from tiffin.operators.targets import TARGET_OUTCOMES
from tiffin.operators.trips import scheduled_orders
from tiffin.plans.joins import skew_join, bloom_prefilter, union_all
from tiffin.plans.ordering import interleave, sequenced, totals_as_of, totals_before
from tiffin.session import run_concurrently
from tiffin.sources.scratch import materialize, materialize_all

REQUEST_OUTCOMES = "request_outcomes"
RECEIPT_LINES = "receipt_lines"
RECAP_LINES = "recap_lines"
RECOMMENDED_DISHES = "recommended_dishes"
FULFILMENT_ANSWERS = "fulfilment_answers"

_RESULT_COLUMNS = ("line_count", "amount", "schedule_id", "courier_id")
_QUERY_KINDS = ("receipt", "recap", "recommend", "fulfilment")


def answer_requests(tables: Tables, log: DataFrame) -> Changes:
    """Process new requests of all seven kinds in chronological order.

    Each receipt or recap line is stored once, under the first request that returns it; later requests include it too.
    """
    order_requests, confirm_requests, target_requests = (
        get_requests(log, kind) for kind in ("order", "confirm", "target")
    )
    queries = filter_unprocessed(log, tables, REQUEST_OUTCOMES).filter(
        F.col("kind").isin(*_QUERY_KINDS)
    )
    # Materialize inputs shared by several steps to avoid rescanning the full log or history.
    confirm_requests, queries = materialize_all(
        to_confirm=confirm_requests, questions=queries
    )
    tables = with_precomputed(tables, blocked_dishes)
    booking_tables = with_booking_history(tables, order_requests, daily_calories)
    changes = process_in_turn(
        booking_tables,
        order_requests,
        confirm_requests,
        target_requests,
        confirm_new_schedules=True,
    )
    orders, confirmations, targets = map(
        changes.append.get, (ORDER_OUTCOMES, CONFIRM_OUTCOMES, TARGET_OUTCOMES)
    )
    accepted_orders = orders.filter(ACCEPTED)
    (receipts, receipt_lines), (recaps, recap_lines), (calorie_budgets, dishes) = (
        run_concurrently(
            lambda: _answer_receipts(
                tables,
                get_requests(queries, "receipt"),
                accepted_orders,
                confirmations.filter(ACCEPTED),
            ),
            lambda: _answer_recaps(
                tables, get_requests(queries, "recap"), accepted_orders
            ),
            lambda: _answer_calorie_requests(tables, queries, accepted_orders, targets),
        )
    )
    budgets_with_counts = calorie_budgets.join(
        dishes.groupBy("request_id").count(), "request_id", "left"
    )
    projections = [
        (
            orders,
            "'order' as kind",
            "total_price as amount",
            "schedule_id",
            "courier_id",
        ),
        (confirmations, "'confirm' as kind", "rows_updated as amount"),
        (targets, "'target' as kind", "target_kcal as amount"),
        (receipts, "'receipt' as kind", "line_count", "amount"),
        (
            recaps,
            "'recap' as kind",
            "if(above_average, orders, 0) as line_count",
            "if(above_average, sales, 0) amount",
        ),
        (
            budgets_with_counts,
            "kind",
            "if(kind = 'recommend', coalesce(count, 0), 1) line_count",
            "remaining_kcal as amount",
        ),
    ]
    outcomes = union_all(
        df.selectExpr("request_id", "reject_code", *columns)
        for df, *columns in projections
    )
    outcomes = outcomes.withColumns(nullify_if_rejected(*_RESULT_COLUMNS))
    result_tables = {
        REQUEST_OUTCOMES: outcomes.select(
            "request_id", "kind", "reject_code", *_RESULT_COLUMNS
        ),
        RECEIPT_LINES: receipt_lines,
        RECAP_LINES: recap_lines,
        RECOMMENDED_DISHES: dishes,
        FULFILMENT_ANSWERS: with_analysis(
            calorie_budgets.filter("kind = 'fulfilment'").drop("kind")
        ),
    }
    return changes | Changes(append=result_tables)


def _query_ledger_as_of(
    requests: DataFrame,
    key: str,
    stored_entries: DataFrame,
    new_entries: DataFrame,
    eligible_keys: DataFrame,
    **sum_exprs: str,
) -> tuple[DataFrame, DataFrame]:
    """Compute point-in-time totals per `key` over `stored_entries` and the `new_entries` added by logged requests.

    Returns the `requests` with `sum_exprs` summed as of each request, and the entries for `eligible_keys`, joined with
    the columns of `eligible_keys` and the `request_id` of the first request that includes each entry.
    """
    timeline = sequenced(
        union_all([requests.withColumn("asks", F.lit(1)), new_entries]), BY_TIME
    ).drop("requested_at")
    timeline = timeline.withColumns(
        {
            "request_id": F.expr("if(asks = 1, request_id, null)"),
            "account": F.struct(key),
        }
    )
    timeline = totals_before(timeline, ["account"], turn="asks", **sum_exprs).drop(
        "account", "position"
    )
    timeline = materialize(
        timeline.withColumns({name: F.expr(f"{name} * asks") for name in sum_exprs}),
        "ledger",
    )
    stored_totals = stored_entries.groupBy(key).agg(
        *(F.expr(f"sum({expr}) as stored_{name}") for name, expr in sum_exprs.items())
    )
    total_exprs = (
        f"{name} + coalesce(stored_{name}, 0) as {name}" for name in sum_exprs
    )
    results = skew_join(timeline.filter("asks = 1"), stored_totals, key).selectExpr(
        "request_id", key, *total_exprs
    )
    ranked_requests = timeline.filter("asks = 1").select(key, "turn", "request_id")
    # Stored entries always belong to their key's first request, so they need no join with later requests.
    first_requests = materialize(
        skew_join(
            ranked_requests.filter("turn = 0").drop("turn"), eligible_keys, key, "inner"
        ),
        "first_requests",
    )
    new_lines = timeline.filter("asks is null").select(*stored_entries.columns, "turn")
    new_lines = skew_join(new_lines, first_requests.drop("request_id"), key, "inner")
    new_lines = skew_join(
        new_lines, ranked_requests.hint("merge"), [key, "turn"], "inner"
    ).drop("turn")
    return results, skew_join(stored_entries, first_requests, key, "inner").unionByName(
        new_lines
    )


def _answer_receipts(
    tables: Tables,
    requests: DataFrame,
    accepted_orders: DataFrame,
    confirmations: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return receipt totals and lines. Orders are prefiltered to the requesting users before joining to deliveries."""
    line_columns = ["delivery_id", "user_id", "order_id", "menu_name", "total_price"]
    orders, accepted_orders = (
        bloom_prefilter(df, requests, "user_id")
        for df in (tables["meal_orders"], accepted_orders)
    )
    deliveries = tables["deliveries"].selectExpr(
        "delivery_id", "schedule_id", f"{IS_DELIVERED} as delivered"
    )
    existing_meals = skew_join(
        scheduled_orders(ChainMap({"meal_orders": orders}, tables)),
        deliveries,
        "schedule_id",
        "inner",
    )
    meals = skew_join(
        union_all([existing_meals, accepted_orders.drop(*BY_TIME)]),
        tables["menus"],
        "menu_id",
    )
    meals = materialize(
        meals.selectExpr(
            *line_columns, "if(delivered, null, schedule_id) schedule_id", "delivered"
        ),
        "meals",
    )
    newly_delivered = skew_join(
        meals.filter("delivered is not true"), confirmations, "schedule_id", "inner"
    ).select(*line_columns, *BY_TIME)
    users = tables["users"].selectExpr(
        "user_id", "user_name", f"{IS_BROWSING} as browsing"
    )
    results, lines = _query_ledger_as_of(
        requests,
        "user_id",
        meals.filter("delivered").select(*line_columns),
        newly_delivered,
        users.filter("not browsing"),
        deliveries="int(delivery_id is not null)",
        line_count="int(menu_name is not null)",
        amount="if(menu_name is null, 0, total_price)",
    )
    reject_code = first_matching_label(
        USER_NOT_FOUND="browsing is null",
        NOT_SUBSCRIBED="browsing",
        NO_DELIVERED_ORDERS="deliveries = 0",
    )
    results = skew_join(results, users, "user_id").withColumn(
        "reject_code", reject_code
    )
    return results, lines.filter("menu_name is not null").select(
        *line_columns, "user_name", "request_id"
    )


def _answer_recaps(
    tables: Tables, requests: DataFrame, accepted_orders: DataFrame
) -> tuple[DataFrame, DataFrame]:
    line_columns = ["order_id", "user_id", "menu_id", "total_price"]
    dishes = materialize(with_above_average_flag(tables["menus"]), "dishes")
    stored_entries = tables["meal_orders"].select(*line_columns)
    new_entries = accepted_orders.select(*line_columns, *BY_TIME)
    sum_exprs = {"orders": "int(order_id is not null)", "sales": "total_price"}
    eligible_keys = dishes.filter("above_average").select("menu_id").distinct()
    results, lines = _query_ledger_as_of(
        requests, "menu_id", stored_entries, new_entries, eligible_keys, **sum_exprs
    )
    results = skew_join(results, dishes, "menu_id").withColumn(
        "reject_code", first_matching_label(NO_ORDERS="orders = 0")
    )
    return results, lines.select(*line_columns, "request_id")


def _answer_calorie_requests(
    tables: Tables, log: DataFrame, accepted_orders: DataFrame, targets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the remaining calories as of each recommendation or fulfilment request, and the recommended dishes.

    Recommendations can reach requests x catalogue size rows, so recomputing the join is cheaper than materializing it.
    """
    queries = union_all(
        get_requests(log, kind).withColumn("kind", F.lit(kind))
        for kind in ("recommend", "fulfilment")
    )
    queries = queries.withColumn(
        "for_date", F.expr("if(kind = 'recommend', to_date(requested_at), for_date)")
    )
    meals = accepted_orders.selectExpr(
        *BY_TIME, "user_id", "delivery_date as for_date", "menu_id", "portions"
    )
    queries, meals = interleave(
        BY_TIME, queries, bloom_prefilter(meals, queries, "user_id", "for_date")
    )
    meals = skew_join(meals, tables["menus"], "menu_id")
    intake = with_effective_target(day_facts(tables, queries), targets, BY_TIME)
    intake = totals_as_of(
        materialize(intake, "days"),
        meals,
        ["user_id", "for_date"],
        booked_kcal="kcal * portions",
    )
    intake = intake.withColumn(
        "scheduled_kcal", F.expr("scheduled_kcal + booked_kcal")
    ).drop("booked_kcal", "position")
    calorie_budgets = materialize(with_remaining_kcal(intake), "days")
    budget_columns = [
        "request_id",
        "reject_code",
        "user_id",
        "user_name",
        "remaining_kcal",
    ]
    dishes = suitable_dishes(
        tables, calorie_budgets.filter("kind = 'recommend'").select(*budget_columns)
    )
    return calorie_budgets, dishes.select(
        "request_id", "menu_id", "menu_name", "kcal", "price"
    )
