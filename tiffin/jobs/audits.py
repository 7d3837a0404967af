"""Read-only data quality checks on the stored tables and pending edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.operators import duplicates, edits, inserts, intake, integrity
from tiffin.sources.releases import load_tables


def apply_defaults(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the default values applied to columns that insert payloads omit."""
    return edits.apply_defaults(load_tables(spark, input_dir)["edits"])


def check_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report malformed payloads and not-null, enum, length and range violations in inserts and updates."""
    return edits.check_columns(load_tables(spark, input_dir)["edits"])


def check_primary_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find primary keys that would be duplicated if inserts with explicit keys were loaded without validation."""
    tables = load_tables(spark, input_dir)
    return inserts.key_collisions(tables, tables["edits"])


def check_foreign_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find orphaned foreign key values in the stored tables."""
    return integrity.check_foreign_keys(load_tables(spark, input_dir))


def reconcile_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find orders with missing, multiple or inconsistent schedules, or with too few or too many deliveries."""
    return integrity.reconcile_orders(load_tables(spark, input_dir))


def duplicate_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find orders resubmitted within a minute under a new id, and link each to its original."""
    return duplicates.duplicate_orders(load_tables(spark, input_dir)["meal_orders"])


def calorie_cap_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find stored meals that exceed the current calorie cap, e.g. after imports, lowered targets or dish updates."""
    return intake.meals_over_cap(load_tables(spark, input_dir))
