"""Group free-text allergy descriptions by the allergen they refer to.

Each description is first matched to the terms it mentions, ignoring case, accents, typos and surrounding words.
Each term is then mapped to the catalogue's allergen categories using its highest-priority evidence.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.text import normalise_words, word_spans
from tiffin.learning.allergen_tags import (
    extract_dish_tags,
    extract_dish_terms,
    get_user_dish_pairs,
    estimate_tag_probabilities,
)
from tiffin.model import Tables
from tiffin.operators.allergens import (
    MAX_TYPOS,
    allergen_conflicts,
    find_conflicting_dishes,
    with_allergy_text,
)
from tiffin.plans.joins import join_similar, skew_join, scalar, union_all
from tiffin.sources.scratch import materialize, materialize_all

# Known synonyms for common food allergens. The catalogue may never mention them, so learning them from the tables
# alone could take a very large number of orders.
GLOSSARY = {
    "dairy": ("milk", "lactose", "casein", "whey"),
    "gluten": ("wheat", "coeliac", "celiac"),
    "peanut": ("groundnut",),
    "shellfish": ("crustaceans", "molluscs", "shrimp"),
    "soy": ("soya", "soybean"),
    "tree nut": ("almond", "cashew", "hazelnut", "pecan", "pistachio", "walnut"),
}

# A short phrase becomes a term once `MIN_USERS` users have it, unless it matches a term `DOMINANCE` times as frequent.
MIN_USERS = 3
DOMINANCE = 3

# A term maps to a category if most of its dishes have that tag, or if its users order at most `MAX_TRIED_SHARE` of the
# expected number of the category's dishes. The expected number must reach `MIN_EXPECTED_TRIES` to be reliable.
MIN_TAG_PROBABILITY = 0.5
MAX_TRIED_SHARE = 0.4
MIN_EXPECTED_TRIES = 30

MIN_SUFFIX_LENGTH = 3


def _get_glossary_terms(
    categories: DataFrame, glossary: Mapping[str, Sequence[str]]
) -> DataFrame:
    glossary_map = F.from_json(
        F.lit(json.dumps(dict(glossary))), "map<string, array<string>>"
    )
    return categories.select(
        F.explode(glossary_map[F.col("category")]).alias("term"), "category"
    )


def _get_suffix_terms(categories: DataFrame) -> DataFrame:
    """Return `(term, category)` for the suffixes of each category name, e.g. "nut" for "peanut" and "tree nut"."""
    suffixes = (
        rf"regexp_extract_all(category, r'(?<=.)(?=(\S.{{{MIN_SUFFIX_LENGTH - 1},}}))')"
    )
    return categories.selectExpr(f"explode({suffixes}) as term", "category")


def _match_terms(phrases: DataFrame, known_terms: DataFrame) -> DataFrame:
    """Fuzzy-match `phrases`, which has columns `(words, users)`, to terms and return the `(words, term)` pairs.

    A span counts as a typo only if it is much rarer than the term, which prevents "mild" from matching "milk". Each
    word keeps only its best match, and bigrams take precedence, so "tree nut" does not also match "nut".
    """
    spans = phrases.select("words", "users", F.inline(word_spans("words")))
    counts = materialize(
        spans.groupBy(F.col("span").alias("text")).agg(F.sum("users").alias("uses")),
        "usage",
    )
    frequent_phrases = phrases.filter(
        f"users >= {MIN_USERS} and words != '' and size(split(words, ' ')) <= 2"
    )
    terms = (
        frequent_phrases.selectExpr("words as term", "false as known")
        .union(known_terms.selectExpr("term", "true as known"))
        .groupBy("term")
        .agg(F.bool_or("known").alias("known"))
        .join(counts.toDF("term", "term_uses"), "term", "left")
        .fillna(0, ["term_uses"])
    )
    is_similar = "edit_distance <= greatest(length(text), length(term)) div 3"
    has_only_insertions = (
        "edit_distance = length(text) - length(term) and left(text, 1) = left(term, 1)"
    )
    is_typo = f"({is_similar} or {has_only_insertions}) and uses <= greatest(1, term_uses / {DOMINANCE})"
    matches = (
        join_similar(counts, terms, MAX_TYPOS)
        .join(counts, "text")
        .filter(f"edit_distance = 0 or ({is_typo})")
    )
    matches = materialize(
        skew_join(spans, matches.withColumnRenamed("text", "span"), "span", "inner"),
        "readings",
    )

    redundant_terms = matches.filter(
        f"term != words and term_uses >= {DOMINANCE} * users"
    )
    redundant_terms = redundant_terms.selectExpr(
        "words as term", "false as known"
    ).distinct()
    best_matches = (
        skew_join(matches, redundant_terms, ["term", "known"], "left_anti")
        .selectExpr("*", "explode(sequence(start, start + width - 1)) as word")
        .groupBy("words", "word")
        .agg(
            F.expr("min(struct(-width, edit_distance, -term_uses, term)).term as term")
        )
    )
    return materialize(best_matches.select("words", "term").distinct(), "mentions")


def _find_avoided_categories(
    tables: Tables, user_terms: DataFrame, tags: DataFrame
) -> DataFrame:
    """Return the `(term, category)` pairs where users with the term voluntarily avoid the category's dishes.

    Dishes blocked for a user by the literal allergen match are not avoided voluntarily, so they are excluded from both
    the user's observed count and the count expected from overall popularity.
    """
    join_keys = ["user_id", "menu_id"]
    user_dishes, blocked = materialize_all(
        tried=skew_join(get_user_dish_pairs(tables), tags, "menu_id", "inner"),
        blocked=allergen_conflicts(tables["allergies"], tables["menus"]).select(
            *join_keys
        ),
    )
    dish_counts = user_dishes.groupBy("menu_id", "category").agg(
        F.count("*").alias("appeal")
    )
    totals = dish_counts.groupBy("category").agg(F.sum("appeal").alias("appeal"))
    baselines = (
        user_terms.select("user_id")
        .distinct()
        .withColumn("offer", scalar(totals, "collect_list(struct(*))"))
    )
    contributions = union_all(
        [
            baselines.selectExpr("user_id", "inline(offer)"),
            skew_join(blocked, dish_counts, "menu_id", "inner").selectExpr(
                "user_id", "category", "-appeal as appeal"
            ),
            user_dishes.join(blocked, join_keys, "left_anti").selectExpr(
                "user_id", "category", "1 as tries"
            ),
        ]
    )
    expected = "sum(tries) over (partition by user_id) * try_divide(appeal, sum(appeal) over (partition by user_id))"
    return (
        contributions.groupBy("user_id", "category")
        .agg(F.sum("appeal").alias("appeal"), F.count("tries").alias("tries"))
        .withColumn("expected", F.expr(expected))
        .join(user_terms, "user_id")
        .groupBy("term", "category")
        .agg(F.sum("tries").alias("tries"), F.sum("expected").alias("expected"))
        .filter(
            f"expected >= {MIN_EXPECTED_TRIES} and tries <= {MAX_TRIED_SHARE} * expected"
        )
    )


def learn_synonyms(
    tables: Tables, glossary: Mapping[str, Sequence[str]] = GLOSSARY
) -> DataFrame:
    """Return one row per `allergy_text` and matching `allergen`. Rows with the same allergen form a synonym group.

    `term` is the matched term, and `evidence` is the source that maps it to a category. A term without evidence is
    treated as its own allergen. `missed_dishes` counts the category's dishes that the literal match fails to block.
    `glossary` lists known synonyms by category; pass an empty mapping to learn from the tables alone.
    """
    user_allergies = with_allergy_text(tables["allergies"]).select(
        "user_id", "allergy_text", normalise_words("allergy_text").alias("words")
    )
    texts = user_allergies.groupBy("allergy_text", "words").agg(
        F.count_distinct("user_id").alias("user_count")
    )
    texts, tags = materialize_all(texts=texts, tags=extract_dish_tags(tables["menus"]))
    categories = tags.groupBy("category").agg(F.count("*").alias("dishes"))
    category_terms = categories.selectExpr("category as term", "category")
    glossary_terms = _get_glossary_terms(categories, glossary)
    phrases = texts.groupBy("words").agg(F.sum("user_count").alias("users"))
    mentions = _match_terms(phrases, category_terms.union(glossary_terms))

    user_terms = (
        skew_join(user_allergies, mentions, "words", "inner")
        .select("user_id", "term")
        .distinct()
    )
    sources_by_priority = {
        "CATEGORY": category_terms,
        "GLOSSARY": glossary_terms,
        "FAMILY": _get_suffix_terms(categories),
        "INGREDIENT": estimate_tag_probabilities(
            extract_dish_terms(tables["menus"]), tags
        ).filter(f"chance >= {MIN_TAG_PROBABILITY}"),
        "AVOIDANCE": _find_avoided_categories(tables, user_terms, tags),
    }
    term_categories = (
        union_all(
            source.selectExpr(
                "term", "category", f"{-rank} as trust", f"'{evidence}' as evidence"
            )
            for rank, (evidence, source) in enumerate(sources_by_priority.items())
        )
        .selectExpr("*", "max(trust) over (partition by term) as best_trust")
        .filter("trust = best_trust")
    )
    blocked = skew_join(
        find_conflicting_dishes(tables["allergies"], tables["menus"]),
        tags,
        "menu_id",
        "inner",
    )
    blocked = blocked.groupBy("allergy_text", F.col("category").alias("allergen")).agg(
        F.count("*").alias("blocked")
    )
    grouped = (
        skew_join(skew_join(texts, mentions, "words"), term_categories, "term")
        .groupBy(
            "allergy_text",
            F.expr("coalesce(category, term, words) as allergen"),
            "user_count",
        )
        .agg(F.expr("max(struct(trust, term, evidence)) as reading"))
        .join(blocked, ["allergy_text", "allergen"], "left")
    )
    return skew_join(
        grouped, categories.withColumnRenamed("category", "allergen"), "allergen"
    ).selectExpr(
        "allergy_text",
        "allergen",
        "reading.term",
        "coalesce(reading.evidence, 'NONE') as evidence",
        "user_count",
        "coalesce(dishes, 0) - coalesce(blocked, 0) as missed_dishes",
    )
