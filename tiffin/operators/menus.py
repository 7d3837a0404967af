"""Match users to the dishes that satisfy their allergy and calorie constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.labels import ACCEPTED, IS_SUBSCRIBED
from tiffin.model import Tables
from tiffin.operators.allergens import (
    IS_BLOCKED,
    blocked_dishes,
    expand_bitmaps,
    with_blocked_dishes,
)
from tiffin.operators.intake import remaining_calories
from tiffin.plans.joins import join_at_most, scalar, repartition_across_cores, union_all
from tiffin.plans.ordering import sequenced, totals_before


def subscribers_with_target(tables: Tables) -> DataFrame:
    """Return `(user_id, target_kcal)` for users eligible to order: subscribers with a calorie target."""
    subscribers = tables["users"].filter(IS_SUBSCRIBED)
    return (
        tables["targets"]
        .select("user_id", "target_kcal")
        .join(subscribers, "user_id", "left_semi")
    )


def safe_menus(tables: Tables, user_dates: DataFrame) -> DataFrame:
    """Join each `(user_id, for_date)` row to the allergen-safe dishes where one portion fits the remaining calories."""
    return suitable_dishes(tables, remaining_calories(tables, user_dates))


def suitable_dishes(tables: Tables, budgets: DataFrame) -> DataFrame:
    """Join the `remaining_calories` rows of known users to the allergen-safe dishes within their calorie budget."""
    valid_budgets = budgets.filter(f"{ACCEPTED} and user_name is not null")
    budgets = repartition_across_cores(
        with_blocked_dishes(valid_budgets, tables), *budgets.columns
    )
    dishes = tables["menus"].select("menu_id", "menu_name", "kcal", "price")
    within_budget = join_at_most(budgets, "remaining_kcal", dishes, "kcal")
    return within_budget.filter(f"not {IS_BLOCKED}").drop("blocked", "reject_code")


def dish_reach(tables: Tables) -> DataFrame:
    """Count the allergic, over-target and reachable users per dish, among subscribers with a calorie target.

    Dishes and distinct targets are unioned and sorted by calories, so a running total counts the users whose target is
    below each dish. Allergic users are aggregated by bitmap and target before expansion to avoid a user-dish join.
    """
    subscribers = subscribers_with_target(tables)
    dishes = tables["menus"].select("menu_id", "kcal")
    # Cap targets at the highest-calorie dish, since all larger targets are equivalent.
    subscribers = subscribers.withColumn(
        "target_kcal", F.least("target_kcal", scalar(dishes, "max(kcal)"))
    )
    target_counts = subscribers.groupBy(F.col("target_kcal").alias("kcal")).agg(
        F.count("*").alias("users")
    )
    by_kcal = sequenced(
        union_all([dishes.withColumn("users", F.lit(0)), target_counts]),
        ["kcal", "users", "menu_id"],
    )
    running_totals = totals_before(by_kcal, [], users_below="users").filter(
        "menu_id is not null"
    )
    bitmaps = (
        blocked_dishes(tables)
        .join(subscribers, "user_id")
        .groupBy("dish_word", "dish_bits", "target_kcal")
        .count()
    )
    allergic_counts = (
        expand_bitmaps(bitmaps, dishes)
        .groupBy("menu_id")
        .agg(
            F.sum("count").alias("allergic_users"),
            F.expr("sum(if(target_kcal < kcal, count, 0)) as allergic_below"),
        )
    )
    return (
        running_totals.join(allergic_counts, "menu_id", "left")
        .fillna(0, ["allergic_users", "allergic_below"])
        .selectExpr(
            "menu_id",
            "allergic_users",
            "users_below - allergic_below as over_target_users",
        )
        .withColumn(
            "reachable_users",
            scalar(by_kcal, "sum(users)")
            - F.expr("allergic_users + over_target_users"),
        )
    )
