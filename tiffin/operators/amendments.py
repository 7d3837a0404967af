"""Validate orders against the subscriptions, allergies and dishes in effect at request time.

Edits never depend on orders, so they are processed first. Orders and accepted edits are then sequenced on one timeline,
and each order does an as-of lookup of the latest preceding change. No replay is needed.
"""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.labels import ACCEPTED, IS_SUBSCRIBED
from tiffin.functions.text import contains_pattern
from tiffin.model import Changes, Tables
from tiffin.operators.booking import (
    ORDER_OUTCOMES,
    admit_and_book,
    prepare_order_tables,
    with_booking_history,
)
from tiffin.operators.couriers import with_free_courier_count
from tiffin.operators.derived import derived
from tiffin.operators.inserts import INSERT_OUTCOMES, append_rows
from tiffin.operators.intake import daily_calories
from tiffin.operators.logs import filter_unprocessed
from tiffin.operators.orders import price_orders, standings
from tiffin.operators.trips import scheduled_orders
from tiffin.operators.updates import apply_updates, outcomes_table
from tiffin.plans.joins import skew_join, bloom_prefilter, union_all
from tiffin.plans.ordering import interleave, latest_as_of, latest_before, totals_as_of
from tiffin.session import run_concurrently
from tiffin.sources.scratch import materialize

_DISH_COLUMNS = ("price", "kcal", "allergen_category", "ingredients")
_USER_DAY_KEYS = ["user_id", "delivery_date"]

# Timeline position of stored rows, which sort before every log entry.
_INITIAL_POSITION = "-1L"


def admit_orders_with_edits(
    tables: Tables, requests: DataFrame, log: DataFrame
) -> Changes:
    """Apply the user updates, dish updates and allergy inserts in `log`, and book each order as of its request time.

    An edit takes effect from its own timestamp (inclusive) and never invalidates a previously accepted order.
    """
    user_changes, menu_changes, allergy_changes, order_tables = run_concurrently(
        lambda: apply_updates(tables, log, "users"),
        lambda: apply_updates(tables, log, "menus"),
        lambda: append_rows(tables, log, ["allergies"]),
        lambda: _prepare_tables(tables, requests),
    )
    insert_outcomes = allergy_changes.append[INSERT_OUTCOMES].withColumnRenamed(
        "row_id", "allergy_id"
    )
    orders = filter_unprocessed(requests, tables, ORDER_OUTCOMES)
    orders, status_edits, dish_edits, new_allergies = _sequence_orders_and_edits(
        orders.withColumn("moment", F.col("requested_at")),
        _select_accepted_edits(
            user_changes.append[outcomes_table("users")].filter(
                "values.status is not null"
            ),
            "user_id",
            "values.status",
        ),
        _select_accepted_edits(
            menu_changes.append[outcomes_table("menus")], "menu_id", "values", "named"
        ),
        _select_accepted_edits(
            insert_outcomes.join(allergy_changes.append["allergies"], "allergy_id"),
            "user_id",
            "allergy",
        ),
    )
    versions = materialize(_dish_versions(tables["menus"], dish_edits), "dish_versions")

    orders = totals_as_of(
        orders.drop("moment"),
        dish_edits.filter("values.kcal is not null"),
        [],
        epoch="1",
    )
    orders = latest_as_of(
        orders, status_edits, ["user_id"], now_subscribed=IS_SUBSCRIBED
    )
    orders = skew_join(
        price_orders(_with_dish_version(orders, versions)),
        standings(order_tables),
        "user_id",
    )
    orders = materialize(
        orders.withColumn("subscribed", F.coalesce("now_subscribed", "subscribed")),
        "orders",
    )
    allergy_flags, (scheduled_kcal, later_kcal) = run_concurrently(
        lambda: _allergic_orders(orders, versions, tables["allergies"], new_allergies),
        lambda: _calories_by_epoch(orders, versions, order_tables),
    )
    # All three lookups share the join key `position`, so the orders are shuffled only once.
    for lookup in (allergy_flags, scheduled_kcal, later_kcal):
        orders = orders.join(lookup.hint("merge"), "position", "left")
    enriched_orders = with_free_courier_count(
        orders.fillna(0, ["scheduled_kcal"]), order_tables
    )
    return (
        user_changes
        | menu_changes
        | allergy_changes
        | admit_and_book(order_tables, materialize(enriched_orders, "queue"))
    )


@derived
def stored_meals(tables: Tables) -> DataFrame:
    """Return the total scheduled `portions` per user, delivery date and dish."""
    return (
        scheduled_orders(tables)
        .groupBy(*_USER_DAY_KEYS, "menu_id")
        .agg(F.sum("portions").alias("portions"))
    )


def _prepare_tables(tables: Tables, requests: DataFrame) -> Tables:
    """Run `prepare_order_tables` for the order requests, including the `stored_meals` for their dates."""
    request_dates = materialize(
        requests.selectExpr("to_date(requested_at) as requested_at").distinct(),
        "request_days",
    )
    # Calories are computed per epoch here. Pass the unused `daily_calories` as a lazy plan so it is never evaluated.
    overrides = {"daily_calories": daily_calories(tables)}
    return prepare_order_tables(
        ChainMap(overrides, with_booking_history(tables, request_dates, stored_meals)),
        request_dates,
        standings,
    )


def _sequence_orders_and_edits(orders: DataFrame, *edits: DataFrame) -> list[DataFrame]:
    """Interleave orders and edits by `moment`. Edits are materialized separately so reading them scans no orders."""
    tagged_edits = union_all(
        df.withColumn("source", F.lit(i)) for i, df in enumerate(edits)
    )
    orders, tagged_edits = interleave(
        ["moment", "request_id", "edit_id"], orders, tagged_edits
    )
    tagged_edits = materialize(tagged_edits, "edits_in_force")
    sequenced_edits = (
        tagged_edits.filter(f"source = {i}").select(*df.columns, "position")
        for i, df in enumerate(edits)
    )
    return [orders, *sequenced_edits]


def _select_accepted_edits(outcomes: DataFrame, *columns: str) -> DataFrame:
    return outcomes.filter(ACCEPTED).selectExpr(
        "edited_at as moment", "edit_id", *columns
    )


def _dish_versions(menus: DataFrame, edits: DataFrame) -> DataFrame:
    """Return each dish's stored version and one version per edit, with the `position` at which each takes effect."""
    update_exprs = {
        name: f"if(array_contains(named, '{name}'), struct(values.{name} as value), null)"
        for name in _DISH_COLUMNS
    }
    edits = latest_before(
        edits,
        ["menu_id"],
        **{f"earlier_{name}": expr for name, expr in update_exprs.items()},
    )
    latest_exprs = (
        f"coalesce({expr}, earlier_{name}, struct({name} as value)).value"
        for name, expr in update_exprs.items()
    )
    edited_versions = skew_join(edits, menus, "menu_id").selectExpr(
        "menu_id", "position", *latest_exprs
    )
    return menus.selectExpr(
        "menu_id", f"{_INITIAL_POSITION} as position", *_DISH_COLUMNS
    ).union(edited_versions)


def _with_dish_version(df: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the dish's `version`, `price` and `kcal` as of each row's position."""
    versioned = latest_as_of(df, versions, ["menu_id"], version="position")
    return skew_join(
        versioned,
        versions.selectExpr("menu_id", "position as version", "price", "kcal"),
        ["menu_id", "version"],
    )


def _lookup_per_order(
    orders: DataFrame, lookup: DataFrame, join_keys: list[str], alias: str, expr: str
) -> DataFrame:
    """Return `position` and the max of SQL `expr` as `alias` for the few orders that match `lookup` on `join_keys`."""
    candidates = bloom_prefilter(
        orders.select("position", *join_keys), lookup, *join_keys
    )
    matched = skew_join(candidates, lookup.hint("merge"), join_keys, "inner")
    return matched.groupBy("position").agg(F.expr(f"max({expr}) as {alias}"))


def _allergic_orders(
    orders: DataFrame,
    versions: DataFrame,
    stored_allergies: DataFrame,
    new_allergies: DataFrame,
) -> DataFrame:
    """Return `(position, allergic)` for orders with a conflict; `allergic` means the allergy precedes the order."""
    conflicts = materialize(
        _first_conflicts(orders, versions, stored_allergies, new_allergies), "clashes"
    )
    return _lookup_per_order(
        orders,
        conflicts,
        ["user_id", "menu_id", "version"],
        "allergic",
        "allergic_since < position",
    )


def _first_conflicts(
    orders: DataFrame,
    versions: DataFrame,
    stored_allergies: DataFrame,
    new_allergies: DataFrame,
) -> DataFrame:
    """Return the position of the earliest conflicting allergy, if any, for each user and ordered dish version."""
    user_allergies = (
        union_all(
            [
                stored_allergies.withColumn("position", F.expr(_INITIAL_POSITION)),
                new_allergies,
            ]
        )
        .groupBy("user_id", F.lower("allergy").alias("allergy_text"))
        .agg(F.min("position").alias("since"))
    )
    dishes = versions.selectExpr(
        "menu_id",
        "position as version",
        "lower(allergen_category) as category",
        "lower(ingredients) as contents",
    )
    candidates = bloom_prefilter(
        orders.select("user_id", "menu_id", "version"), user_allergies, "user_id"
    ).distinct()
    candidates = skew_join(candidates, user_allergies.hint("merge"), "user_id", "inner")
    return (
        skew_join(candidates, dishes, ["menu_id", "version"], "inner")
        .filter(
            contains_pattern("allergy_text", "category")
            | contains_pattern("contents", "allergy_text")
        )
        .groupBy("user_id", "menu_id", "version")
        .agg(F.min("since").alias("allergic_since"))
    )


def _calories_by_epoch(
    orders: DataFrame, versions: DataFrame, tables: Tables
) -> tuple[DataFrame, DataFrame]:
    """Recompute meal calories for each epoch (interval between calorie edits) in which the user orders for that day.

    Returns two DataFrames keyed by order `position`: `scheduled_kcal` for the day's stored meals, and `later_kcal` for
    the order in later epochs. Days with no stored meals whose orders share one epoch have neither and skip the joins.
    """
    orders = orders.filter(ACCEPTED)
    multi_epoch_days = (
        orders.groupBy(*_USER_DAY_KEYS)
        .agg(F.expr("min(epoch) < max(epoch) as spans"))
        .filter("spans")
    )
    existing_meals = stored_meals(tables)
    multi_epoch_days = materialize(multi_epoch_days, "spanning_days")
    orders = bloom_prefilter(
        orders,
        existing_meals.select(*_USER_DAY_KEYS).union(
            multi_epoch_days.select(*_USER_DAY_KEYS)
        ),
        *_USER_DAY_KEYS,
    )
    orders = materialize(
        orders.select(*existing_meals.columns, "position", "epoch"), "recounted_orders"
    )
    epochs = (
        orders.groupBy(*_USER_DAY_KEYS, "epoch")
        .agg(F.min("position").alias("position"))
        .hint("merge")
    )
    requested_meals = orders.selectExpr(
        *existing_meals.columns, "position as ticket", "epoch as own_epoch"
    )
    meals = skew_join(
        union_all([existing_meals, requested_meals]), epochs, _USER_DAY_KEYS, "inner"
    ).filter("ticket is null or own_epoch < epoch")
    meals = _with_dish_version(materialize(meals.drop("own_epoch"), "meals"), versions)
    order_kcal = F.try_multiply("kcal", "portions").alias("order_kcal")
    meals = materialize(
        meals.select(*_USER_DAY_KEYS, "epoch", "ticket", order_kcal), "meals"
    )
    daily_totals = (
        meals.filter("ticket is null")
        .groupBy(*_USER_DAY_KEYS, "epoch")
        .agg(F.sum("order_kcal").alias("kcal"))
    )
    scheduled_kcal = _lookup_per_order(
        orders, daily_totals, [*_USER_DAY_KEYS, "epoch"], "scheduled_kcal", "kcal"
    )
    meals_by_order = meals.filter("ticket is not null").groupBy(
        F.col("ticket").alias("position")
    )
    return scheduled_kcal, meals_by_order.agg(
        F.collect_list(F.struct("epoch", "order_kcal")).alias("later_kcal")
    )
