"""Suggest allergen categories for untagged dishes.

Two signals are combined as log odds: which tags co-occur with a dish's ingredient terms elsewhere in the catalogue,
and whether customers who are allergic to a category avoid the dish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.labels import HAS_PORTIONS
from tiffin.functions.text import normalise_words, word_spans
from tiffin.model import Tables
from tiffin.operators.allergens import with_allergy_text
from tiffin.plans.joins import join_containing, skew_join, scalar, union_all
from tiffin.sources.scratch import materialize, materialize_all

# Smoothing pseudo-count of dishes without the tag, so that a single co-occurrence carries little weight.
PRIOR_DISHES = 2

# Minimum number of dishes in which a term and a tag must co-occur to count as evidence.
MIN_SUPPORT = 3

# A dish counts as avoided only if its allergic customer count is at least this many standard deviations below expected.
MIN_SHORTFALL = 2.5

# Probability that a tag applies to a dish whose ingredients name the category explicitly.
NAMED_CATEGORY_PROBABILITY = 0.9


def extract_dish_tags(menus: DataFrame) -> DataFrame:
    """Explode each dish's comma-separated allergen categories into distinct `(menu_id, category)` rows."""
    exploded = menus.select(
        "menu_id", F.explode(F.split("allergen_category", ",")).alias("tag")
    )
    return (
        exploded.select("menu_id", normalise_words("tag").alias("category"))
        .filter("category != ''")
        .distinct()
    )


def extract_dish_terms(menus: DataFrame) -> DataFrame:
    """Return distinct `(menu_id, term)` rows for the unigrams and bigrams in each ingredient of a dish."""
    exploded = menus.select(
        "menu_id", F.explode(F.split("ingredients", ",")).alias("ingredient")
    )
    spans = exploded.withColumn("words", normalise_words("ingredient")).select(
        "menu_id", F.inline(word_spans("words"))
    )
    return spans.selectExpr("menu_id", "span as term").distinct()


def estimate_tag_probabilities(terms: DataFrame, tags: DataFrame) -> DataFrame:
    """Return `(term, category, chance)`, where `chance` is the smoothed P(category | term) among tagged dishes."""
    term_counts = (
        terms.join(tags, "menu_id", "left_semi")
        .groupBy("term")
        .agg(F.count("*").alias("dishes"))
    )
    cooccurrences = (
        terms.join(tags, "menu_id")
        .groupBy("term", "category")
        .agg(F.count("*").alias("tagged"))
    )
    frequent_pairs = cooccurrences.filter(f"tagged >= {MIN_SUPPORT}").join(
        term_counts, "term"
    )
    return frequent_pairs.selectExpr(
        "term", "category", f"tagged / (dishes + {PRIOR_DISHES}) as chance"
    )


def get_user_dish_pairs(tables: Tables) -> DataFrame:
    """Return the `(user_id, menu_id)` pairs of all orders, deduplicated so that no high-volume account dominates."""
    return (
        tables["meal_orders"]
        .filter(HAS_PORTIONS)
        .select("user_id", "menu_id")
        .distinct()
    )


def _get_allergic_users(allergies: DataFrame, categories: DataFrame) -> DataFrame:
    user_allergies = with_allergy_text(allergies)
    allergy_texts = user_allergies.select("allergy_text").distinct()
    matches = join_containing(allergy_texts, "allergy_text", categories, "category")
    return (
        skew_join(user_allergies, matches, "allergy_text", "inner")
        .select("user_id", "category")
        .distinct()
    )


def _with_avoidance(
    pairs: DataFrame, user_dishes: DataFrame, allergic_users: DataFrame
) -> DataFrame:
    """Add the observed allergic customer count, and the count expected by chance, to each `(menu_id, category)`."""
    observed = (
        skew_join(user_dishes, allergic_users, "user_id", "inner")
        .groupBy("menu_id", "category")
        .agg(F.count("*").alias("allergic_customers"))
    )
    category_totals = observed.groupBy("category").agg(
        F.sum("allergic_customers").alias("group_tries")
    )
    dish_totals = user_dishes.groupBy("menu_id").agg(F.count("*").alias("customers"))
    expected = F.try_divide(
        F.expr("double(customers) * group_tries"), scalar(user_dishes, "count(*)")
    )
    return (
        skew_join(pairs, category_totals, "category")
        .join(dish_totals, "menu_id", "left")
        .join(observed, ["menu_id", "category"], "left")
        .select(
            *pairs.columns, "allergic_customers", expected.alias("expected_customers")
        )
        .fillna(0, ["allergic_customers", "expected_customers"])
    )


def suggest_tags(tables: Tables, min_confidence: float = 0.5) -> DataFrame:
    """Return the likely categories of each untagged dish, with supporting evidence and a `confidence` from 0 to 1.

    `slip` is the relative rate at which allergic customers order a dish despite its tag, estimated from tagged dishes.
    A Poisson likelihood ratio compares that rate with the baseline rate. The ratio is omitted where the order rules
    already block those customers (e.g. "eggplant" matches an egg allergy), since that avoidance is not voluntary.
    """
    menus = tables["menus"]
    tags, terms, user_dishes = materialize_all(
        tags=extract_dish_tags(menus),
        terms=extract_dish_terms(menus),
        tried=get_user_dish_pairs(tables),
    )
    categories = tags.select("category").distinct()
    category_terms = categories.selectExpr(
        "category as term", "category", f"{NAMED_CATEGORY_PROBABILITY}D as chance"
    )
    candidates = (
        skew_join(
            terms.join(tags, "menu_id", "left_anti"),
            estimate_tag_probabilities(terms, tags).union(category_terms),
            "term",
            "inner",
        )
        .groupBy("menu_id", "category")
        .agg(F.expr("max(struct(chance, term)) as clue"))
    )
    allergic_users = _get_allergic_users(tables["allergies"], categories)
    pairs = materialize(
        _with_avoidance(union_all([candidates, tags]), user_dishes, allergic_users),
        "evidence",
    )
    allergic_order_rate = (
        "least(1D, (sum(allergic_customers) + 1) / (sum(expected_customers) + 1))"
    )
    is_blocked = "allergen_category <=> '' or contains(lower(ingredients), category)"
    is_avoided = f"expected_customers - allergic_customers >= {MIN_SHORTFALL} * sqrt(expected_customers)"
    log_ratio = "allergic_customers * ln(slip) + expected_customers * (1 - slip)"
    avoidance = f"case when {is_blocked} then 0 when {is_avoided} then {log_ratio} else least({log_ratio}, 0) end"
    return (
        pairs.filter("clue is not null")
        .withColumn("slip", scalar(pairs.filter("clue is null"), allergic_order_rate))
        .join(menus, "menu_id")
        .withColumn(
            "log_odds", F.expr(f"ln(clue.chance / (1 - clue.chance)) + {avoidance}")
        )
        .selectExpr(
            "menu_id",
            "menu_name",
            "category as suggested_category",
            "round(1 / (1 + exp(-log_odds)), 6) as confidence",
            "clue.term as telling_ingredient",
            "clue.chance as ingredient_chance",
            "allergic_customers",
            "expected_customers",
        )
        .filter(f"confidence > {min_confidence}")
    )
