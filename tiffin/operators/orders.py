"""Validate each order request independently against the current tables, without consuming any resources."""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.clock import delivery_date
from tiffin.functions.labels import (
    ACCEPTED,
    IS_SUBSCRIBED,
    nullify_if_rejected,
    first_matching_label,
)
from tiffin.model import Tables
from tiffin.operators.allergens import IS_BLOCKED, allergen_conflicts, blocked_by_user
from tiffin.operators.couriers import with_free_courier_count
from tiffin.operators.derived import derived, with_precomputed
from tiffin.operators.intake import with_scheduled_kcal
from tiffin.operators.stock import portion_limits
from tiffin.operators.trips import delivery_date_predicate, filter_by_delivery_date
from tiffin.plans.joins import (
    join_at_most,
    skew_join,
    scalar,
    bloom_prefilter,
    repartition_across_cores,
)
from tiffin.session import run_concurrently
from tiffin.sources.scratch import materialize

# Calorie totals that overflow int64 are null, and count as over any target unless they are negative.
OVER_TARGET = "coalesce(order_kcal > target_kcal - scheduled_kcal, kcal > 0)"
OVERFLOWS_INT64 = "total_price is null or order_kcal is null"
EXCEEDS_STOCK = "(portions < fewest_portions or portions > most_portions) is true"


def deliverable_dates_predicate(requests: DataFrame) -> str:
    """Build a SQL predicate matching the possible delivery dates of `requests`."""
    return delivery_date_predicate(
        requests, "to_date(requested_at)", "date_add(to_date(requested_at), 1)"
    )


def prune_to_request_dates(tables: Tables, requests: DataFrame) -> Tables:
    """Return `tables` with schedules and their orders pruned to the possible delivery dates of `requests`."""
    pruned = filter_by_delivery_date(tables, deliverable_dates_predicate(requests))
    return ChainMap(
        {
            "meal_orders": bloom_prefilter(
                tables["meal_orders"], pruned["schedules"], "order_id"
            )
        },
        pruned,
    )


def with_delivery_date(requests: DataFrame) -> DataFrame:
    """Add `delivery_date` based on the slot's cut-off time; null for an unknown slot."""
    return requests.withColumn("delivery_date", delivery_date("slot", "requested_at"))


def with_dish(tables: Tables, requests: DataFrame) -> DataFrame:
    """Add the dish's per-portion `price` and `kcal`; null for an unknown dish."""
    return skew_join(
        requests, tables["menus"].select("menu_id", "price", "kcal"), "menu_id"
    )


def price_orders(requests: DataFrame, **extra_rules: str) -> DataFrame:
    """Add the delivery date and totals to requests that have `price` and `kcal`, or a `reject_code` if invalid.

    `total_price` and `order_kcal` are null on int64 overflow. `extra_rules` maps additional reject codes to predicates.
    """
    totals = {
        "total_price": F.try_multiply("price", "portions"),
        "order_kcal": F.try_multiply("kcal", "portions"),
    }
    reject_code = first_matching_label(
        INVALID_PORTIONS="portions is null or portions < 1",
        INVALID_SLOT="delivery_date is null",
        MENU_NOT_FOUND="price is null",
        **extra_rules,
    )
    priced = (
        with_delivery_date(requests)
        .withColumns(totals)
        .withColumn("reject_code", reject_code)
    )
    return priced.withColumns(nullify_if_rejected("delivery_date", *totals))


def quote_orders(tables: Tables, requests: DataFrame) -> DataFrame:
    """Compute each request's delivery date and price. Totals that overflow int64 are rejected as `OUT_OF_RANGE`."""
    return price_orders(with_dish(tables, requests), OUT_OF_RANGE=OVERFLOWS_INT64)


@derived
def standings(tables: Tables) -> DataFrame:
    """Return `subscribed` (null for an unknown user) and `target_kcal` (null without a target) per user id."""
    accounts = tables["users"].selectExpr("user_id", f"{IS_SUBSCRIBED} as subscribed")
    return accounts.join(
        tables["targets"].select("user_id", "target_kcal"), "user_id", "full"
    )


@derived
def profiles(tables: Tables) -> DataFrame:
    """Return one row per user with the `standings` and `blocked` dishes needed to validate an order."""
    return standings(tables).join(blocked_by_user(tables), "user_id", "left")


def check_eligibility(tables: Tables, requests: DataFrame) -> DataFrame:
    """Check for a subscription, then a calorie target. Unknown users can only fail the target check."""
    return skew_join(requests, standings(tables), "user_id").withColumns(
        {
            "has_target": F.expr("target_kcal is not null"),
            "reject_code": first_matching_label(
                NOT_SUBSCRIBED="not subscribed", NO_TARGET="target_kcal is null"
            ),
        }
    )


def check_calorie_cap(tables: Tables, requests: DataFrame) -> DataFrame:
    """Check each quotable request against the user's remaining calories on the delivery date, with no tolerance."""
    quoted = skew_join(
        quote_orders(tables, requests).filter(ACCEPTED), tables["targets"], "user_id"
    )
    return with_scheduled_kcal(
        quoted, prune_to_request_dates(tables, requests), "delivery_date"
    ).withColumn(
        "reject_code",
        first_matching_label(NO_TARGET="target_kcal is null", CALORIE_CAP=OVER_TARGET),
    )


def check_allergens(tables: Tables, requests: DataFrame) -> DataFrame:
    """Check each requested dish against all of the user's allergies."""
    conflicts = allergen_conflicts(tables["allergies"], tables["menus"]).select(
        "user_id", "menu_id", "clashes"
    )
    checked = skew_join(requests, conflicts, ["user_id", "menu_id"]).fillna(
        0, ["clashes"]
    )
    return checked.withColumn(
        "reject_code", first_matching_label(ALLERGEN="clashes > 0")
    )


def order_facts(tables: Tables, requests: DataFrame) -> DataFrame:
    """Price each request and enrich it with the user's profile, scheduled calories and courier availability.

    Requests are shuffled at most twice: by user, then by user and date.
    """
    enriched = skew_join(
        price_orders(with_dish(tables, requests)), profiles(tables), "user_id"
    )
    enriched = enriched.withColumn("allergic", F.expr(IS_BLOCKED)).drop("blocked")
    return with_free_courier_count(
        with_scheduled_kcal(enriched, tables, "delivery_date"), tables
    )


def screen_orders(tables: Tables, requests: DataFrame) -> DataFrame:
    """Validate each request in isolation, setting `reject_code` to the first rule it violates."""
    # Materializing the limits gives Spark size statistics, so it broadcasts them without first shuffling the requests.
    limits, pruned = run_concurrently(
        lambda: portion_limits(with_precomputed(tables, portion_limits)),
        lambda: prune_to_request_dates(tables, requests),
    )
    enriched = skew_join(order_facts(pruned, requests), limits, "menu_id")
    first_violation = first_matching_label(
        NO_TARGET="target_kcal is null",
        CALORIE_CAP=OVER_TARGET,
        NOT_SUBSCRIBED="not subscribed",
        ALLERGEN="allergic",
        OUT_OF_STOCK=EXCEEDS_STOCK,
        MISSING_PARENT="subscribed is null",
        NO_COURIER="free_couriers = 0",
        OUT_OF_RANGE=OVERFLOWS_INT64,
    )
    return enriched.withColumn(
        "reject_code", F.coalesce("reject_code", first_violation)
    )


def substitute_dishes(tables: Tables, requests: DataFrame) -> DataFrame:
    """For requests rejected because of their dish, count the valid substitutes and pick the closest in price.

    Catalogue searches are deduplicated by blocked dishes, portions, calorie allowance and price.
    """
    tables = with_precomputed(tables, profiles, portion_limits)
    dishes = (
        tables["menus"]
        .select("menu_id", "price", "kcal")
        .join(portion_limits(tables), "menu_id", "left")
    )
    rejected = screen_orders(tables, requests).filter(
        "reject_code in ('CALORIE_CAP', 'ALLERGEN', 'OUT_OF_STOCK')"
    )
    kcal_left = "(target_kcal - scheduled_kcal)"
    # Cap allowances at the highest-calorie dish, since all larger allowances match the same dishes.
    allowance = F.least(
        F.expr(f"({kcal_left} - pmod({kcal_left}, portions)) div portions"),
        scalar(tables["menus"], "max(kcal)"),
    )
    blocked = F.expr("coalesce(map_entries(blocked), array()) as blocked")
    search_key = F.struct(
        blocked,
        "portions",
        allowance.alias("allowance"),
        F.col("price").alias("asked_price"),
    )
    rejected = skew_join(
        rejected, profiles(tables).select("user_id", "blocked"), "user_id"
    ).select(
        "request_id",
        "reject_code",
        F.when(F.expr("subscribed and free_couriers > 0"), search_key).alias("search"),
    )
    rejected = materialize(rejected, "refused")
    searches = repartition_across_cores(
        rejected.select("search").dropna(), "search"
    ).distinct()
    searches = searches.select("search", "search.*").withColumn(
        "blocked", F.map_from_entries("blocked")
    )
    substitutes = (
        join_at_most(searches, "allowance", dishes, "kcal")
        .filter(f"not ({EXCEEDS_STOCK} or {IS_BLOCKED})")
        .groupBy("search")
        .agg(
            F.count("*").alias("candidates"),
            F.expr("min(struct(abs(price - asked_price), price, menu_id)) as best"),
        )
    )
    return skew_join(rejected, substitutes, "search").selectExpr(
        "request_id",
        "reject_code",
        "coalesce(candidates, 0) as candidates",
        "best.menu_id as substitute_menu_id",
        "(best.price - search.asked_price) * search.portions as price_change",
    )
