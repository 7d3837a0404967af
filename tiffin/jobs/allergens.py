"""Jobs for allergen safety checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.operators import allergens, menus, updates
from tiffin.operators.rows import conform_to_schema
from tiffin.sources.releases import load_tables
from tiffin.sources.scratch import materialize


def allergen_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each user-dish pair with an allergen conflict, flagged as a category or ingredient match."""
    tables = load_tables(spark, input_dir)
    conflicts = allergens.allergen_conflicts(tables["allergies"], tables["menus"])
    return conflicts.select("user_id", "menu_id", "by_category", "by_ingredient")


def allergen_exposure_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return stored orders that conflict with the customer's current allergies, and whether they were delivered."""
    return allergens.exposure_audit(load_tables(spark, input_dir))


def allergen_retag_impact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find in-transit deliveries that pending changes to dish tags and ingredients would make unsafe."""
    tables = load_tables(spark, input_dir)
    decisions = updates.decide_updates(tables, tables["edits"], "menus")
    updated_menus = updates.merge_updates(tables, decisions, "menus", only_edited=True)
    return allergens.retag_impact(
        tables, materialize(conform_to_schema("menus", updated_menus), "menus")
    )


def unmatched_allergies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find allergy terms that match no dish, and suggest spelling corrections from the known terms."""
    return allergens.unmatched_allergies(load_tables(spark, input_dir))


def dish_reach(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report, per dish, the subscribers who could order it and those excluded by an allergy or their target."""
    return menus.dish_reach(load_tables(spark, input_dir))
