"""Match users' free-text allergies against dishes.

An allergy conflicts with a dish if it contains the dish's allergen category, or if the dish's ingredient text contains
it. Matching is case-insensitive and ignores word boundaries and synonyms. Each distinct allergy text is matched once,
regardless of how many users share it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.model import Tables
from tiffin.operators.derived import derived
from tiffin.operators.trips import trips
from tiffin.plans.joins import (
    join_containing,
    join_similar,
    skew_join,
    repartition_across_cores,
)

MAX_TYPOS = 2

_MATCH_KEYS = ["allergy_text", "menu_id"]
_DISH_WORD = "shiftright(menu_id, 6)"
_DISH_BIT = "int(menu_id & 63)"

# SQL expressions over the `blocked` column added by `with_blocked_dishes`.
IS_BLOCKED = f"(bit_get(blocked[{_DISH_WORD}], {_DISH_BIT}) <=> 1)"
BLOCKED_COUNT = (
    "aggregate(map_values(blocked), 0, (total, bits) -> total + bit_count(bits))"
)


def with_allergy_text(allergies: DataFrame) -> DataFrame:
    """Return allergies with their text lowercased as `allergy_text`."""
    return allergies.selectExpr(
        "allergy_id", "user_id", "lower(allergy) as allergy_text"
    )


def _match_allergies(allergies: DataFrame, menus: DataFrame) -> DataFrame:
    """Return `(allergy_text, menu_id, by_category)` for each category match and each ingredient match."""
    allergy_texts = with_allergy_text(allergies).select("allergy_text").distinct()
    categories = menus.selectExpr(
        "menu_id", "lower(allergen_category) as category"
    ).filter("category is not null")
    ingredients = menus.selectExpr("menu_id", "lower(ingredients) as contents")
    by_category = join_containing(allergy_texts, "allergy_text", categories, "category")
    by_ingredient = join_containing(
        ingredients, "contents", allergy_texts, "allergy_text", key="menu_id"
    )
    return by_category.selectExpr(*_MATCH_KEYS, "true as by_category").union(
        by_ingredient.selectExpr(*_MATCH_KEYS, "false")
    )


def find_conflicting_dishes(allergies: DataFrame, menus: DataFrame) -> DataFrame:
    """Return one row per conflicting `(allergy_text, menu_id)`, with `by_category` and `by_ingredient` flags."""
    return (
        repartition_across_cores(_match_allergies(allergies, menus), *_MATCH_KEYS)
        .groupBy(*_MATCH_KEYS)
        .agg(
            F.expr("bool_or(by_category) as by_category"),
            F.expr("bool_or(not by_category) as by_ingredient"),
        )
    )


def allergen_conflicts(allergies: DataFrame, menus: DataFrame) -> DataFrame:
    """Return each conflicting user-dish pair with its match flags, count (`clashes`) and lowest `allergy_id`."""
    user_allergies = (
        with_allergy_text(allergies)
        .groupBy("user_id", "allergy_text")
        .agg(F.count("*").alias("clashes"), F.min("allergy_id").alias("allergy_id"))
    )
    return (
        skew_join(
            user_allergies,
            find_conflicting_dishes(allergies, menus),
            "allergy_text",
            "inner",
        )
        .groupBy("user_id", "menu_id")
        .agg(
            F.bool_or("by_category").alias("by_category"),
            F.bool_or("by_ingredient").alias("by_ingredient"),
            F.sum("clashes").alias("clashes"),
            F.min("allergy_id").alias("allergy_id"),
        )
    )


@derived
def blocked_dishes(tables: Tables) -> DataFrame:
    """Return the dishes each user is allergic to as a bitmap: `(user_id, dish_word, dish_bits)`, 64 dish ids per row.

    One allergy blocks dozens of dishes, so this is about a tenth the size of `allergen_conflicts`.
    """
    allergy_bitmaps = (
        _match_allergies(tables["allergies"], tables["menus"])
        .groupBy("allergy_text", F.expr(f"{_DISH_WORD} as dish_word"))
        .agg(F.expr(f"bit_or(shiftleft(1L, {_DISH_BIT})) as dish_bits"))
    )
    user_bitmaps = skew_join(
        with_allergy_text(tables["allergies"]), allergy_bitmaps, "allergy_text", "inner"
    )
    return user_bitmaps.groupBy("user_id", "dish_word").agg(
        F.bit_or("dish_bits").alias("dish_bits")
    )


def with_allergic_flag(df: DataFrame, tables: Tables) -> DataFrame:
    """Add an `allergic` flag indicating whether each row's `user_id` is allergic to its `menu_id`."""
    joined = skew_join(
        df.withColumn("dish_word", F.expr(_DISH_WORD)),
        blocked_dishes(tables),
        ["user_id", "dish_word"],
    )
    return joined.selectExpr(
        "* except (dish_word, dish_bits)",
        f"bit_get(dish_bits, {_DISH_BIT}) <=> 1 as allergic",
    )


def expand_bitmaps(bitmaps: DataFrame, dishes: DataFrame) -> DataFrame:
    """Join each bitmap row (`dish_word`, `dish_bits`) to the `dishes` whose bit is set."""
    joined = skew_join(
        bitmaps,
        dishes.withColumn("dish_word", F.expr(_DISH_WORD)),
        "dish_word",
        "inner",
    )
    return joined.filter(f"bit_get(dish_bits, {_DISH_BIT}) = 1")


def blocked_by_user(tables: Tables) -> DataFrame:
    """Collect each allergic user's bitmap into `blocked`, a map of word index to bits, for use with `IS_BLOCKED`.

    The map size is bounded by the dish catalogue, regardless of how many allergies the user has.
    """
    bitmap = F.expr(
        "map_from_entries(sort_array(collect_list(struct(dish_word, dish_bits)))) as blocked"
    )
    return blocked_dishes(tables).groupBy("user_id").agg(bitmap)


def with_blocked_dishes(df: DataFrame, tables: Tables) -> DataFrame:
    """Add the `blocked` map of each row's user; it is empty for a user without allergies."""
    joined = skew_join(df, blocked_by_user(tables), "user_id")
    return joined.withColumn("blocked", F.expr("coalesce(blocked, map())"))


def exposure_audit(tables: Tables) -> DataFrame:
    """Return stored orders that conflict with the customer's allergies, with their delivery status as `exposure`."""
    conflicts = allergen_conflicts(tables["allergies"], tables["menus"])
    unsafe_orders = skew_join(
        tables["meal_orders"], conflicts, ["user_id", "menu_id"], "inner"
    )
    delivery_statuses = (
        trips(tables)
        .groupBy("order_id")
        .agg(
            F.bool_or("delivered").alias("delivered"),
            F.bool_or("in_transit").alias("in_transit"),
        )
    )
    exposure_expr = "case when delivered then 'DELIVERED' when in_transit then 'IN_TRANSIT' else 'NONE' end as exposure"
    joined = unsafe_orders.join(delivery_statuses, "order_id", "left")
    return joined.selectExpr(
        "order_id", "user_id", "menu_id", "allergy_id", exposure_expr
    )


def retag_impact(tables: Tables, new_menus: DataFrame) -> DataFrame:
    """Return in-transit deliveries that are safe for the customer under the stored menus but not under `new_menus`."""
    join_keys = ["user_id", "menu_id"]
    new_conflicts = with_allergic_flag(
        allergen_conflicts(tables["allergies"], new_menus), tables
    ).filter("not allergic")
    in_transit = skew_join(
        trips(tables).filter("in_transit"), tables["meal_orders"], "order_id", "inner"
    )
    return skew_join(in_transit, new_conflicts, join_keys, "inner").select(
        "delivery_id",
        "order_id",
        *join_keys,
        "delivery_date",
        "courier_id",
        "allergy_id",
    )


def unmatched_allergies(tables: Tables) -> DataFrame:
    """Return allergy texts that match no dish, with the nearest category or ingredient within `MAX_TYPOS` edits.

    Empty categories are ignored here because they match every allergy without identifying an allergen.
    """
    menus = tables["menus"].withColumn(
        "allergen_category", F.expr("nullif(allergen_category, '')")
    )
    unmatched = (
        with_allergy_text(tables["allergies"])
        .groupBy("allergy_text")
        .agg(F.count_distinct("user_id").alias("user_count"))
        .join(_match_allergies(tables["allergies"], menus), "allergy_text", "left_anti")
    )
    known_terms = menus.selectExpr("lower(allergen_category) as term").union(
        tables["stock"].selectExpr("lower(ingredient)")
    )
    allergy_texts = tables["allergies"].selectExpr("lower(allergy) as text").distinct()
    nearest_terms = (
        join_similar(
            allergy_texts, known_terms.filter("term != ''").distinct(), MAX_TYPOS
        )
        .groupBy("text")
        .agg(F.expr("min(struct(edit_distance, term)) as nearest"))
        .selectExpr(
            "text as allergy_text",
            "nearest.term as nearest_term",
            "nearest.edit_distance",
        )
    )
    return unmatched.join(nearest_terms, "allergy_text", "left")
