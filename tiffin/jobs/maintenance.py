"""Jobs that modify the stored tables directly. Rejected edits are published with their reason."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.labels import ACCEPTED
from tiffin.model import BROWSING, get_columns
from tiffin.operators import customers, inserts, recipes, removals, updates
from tiffin.sources.releases import Publisher, load_tables


def assign_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Preview the id of each inserted order, delivery and allergy, auto-incrementing from its table's maximum."""
    tables = load_tables(spark, input_dir)
    assigned_ids = inserts.assign_ids(
        tables, tables["edits"], ["meal_orders", "deliveries", "allergies"]
    )
    return assigned_ids.selectExpr("edit_id", "table_name", "row_id as new_id")


def register_users(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate sign-ups, assign ids and append them. Returns each outcome with the created user, if any."""
    publisher = Publisher(spark, input_dir, output_dir)
    tables = publisher.apply(
        "sign-ups", inserts.append_rows, publisher.tables["edits"], ["users"]
    )
    outcomes = (
        tables[inserts.INSERT_OUTCOMES]
        .filter("table_name = 'users'")
        .withColumnRenamed("row_id", "user_id")
    )
    registered = outcomes.filter(ACCEPTED).join(tables["users"], "user_id")
    all_signups = registered.unionByName(
        outcomes.filter(f"not {ACCEPTED}"), allowMissingColumns=True
    )
    return all_signups.select("edit_id", "reject_code", *get_columns("users"))


def append_rows(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert allergies, deliveries, dishes and ingredients, enforcing all constraints. Returns each edit's outcome."""
    publisher = Publisher(spark, input_dir, output_dir)
    table_names = ["allergies", "deliveries", "menus", "stock"]
    tables = publisher.apply(
        "inserts", inserts.append_rows, publisher.tables["edits"], table_names
    )
    outcomes = tables[inserts.INSERT_OUTCOMES]
    return outcomes.filter(outcomes["table_name"].isin(table_names)).select(
        "edit_id", "table_name", "reject_code", "row_id"
    )


def _apply_table_updates(
    spark: SparkSession, input_dir: str, output_dir: str | None, table: str
) -> DataFrame:
    publisher = Publisher(spark, input_dir, output_dir)
    tables = publisher.apply(
        "updates", updates.apply_updates, publisher.tables["edits"], table
    )
    return updates.with_edit_history(tables, table).drop("last_edited_at")


def update_users(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge status, address and measurement updates into `users`. Returns the table with edit counts."""
    return _apply_table_updates(spark, input_dir, output_dir, "users")


def update_menus(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge tag, price, calorie and ingredient updates into `menus`. Returns the table with edit counts."""
    return _apply_table_updates(spark, input_dir, output_dir, "menus")


def expire_subscriptions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: dt.date = dt.date(2024, 1, 15),
) -> DataFrame:
    """Reset subscribers to browsing after four weeks without an order, unless a meal is due. Returns each outcome.

    The four-week window ends the day before `as_of`. Subscribers who have never ordered also expire.
    """
    publisher = Publisher(spark, input_dir, output_dir)
    dormant = customers.dormant_subscribers(publisher.tables, as_of, days=28)
    outcomes, changes = updates.update_rows(
        publisher.tables, "users", dormant, {"status": F.lit(BROWSING)}
    )
    publisher.commit("expiry", changes)
    return outcomes.select("user_id", "last_ordered_at", "reject_code")


def maintain_recipes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge recipe inserts, updates and deletes. Returns the table with rows marked `INSERTED`, `UPDATED` or `KEPT`."""
    publisher = Publisher(spark, input_dir, output_dir)
    merged, changes = recipes.merge_recipe_edits(
        publisher.tables, publisher.tables["edits"]
    )
    publisher.commit("recipes", changes)
    return merged


def delete_rows(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply deletes with cascade, set-null and restrict actions. Returns each outcome with affected row counts."""
    publisher = Publisher(spark, input_dir, output_dir)
    return publisher.apply("deletes", removals.delete_rows, publisher.tables["edits"])[
        removals.DELETE_OUTCOMES
    ]


def rekey_rows(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update user and dish primary keys, cascading to all referencing rows. Returns each edit's outcome."""
    publisher = Publisher(spark, input_dir, output_dir)
    tables = publisher.apply("rekeys", removals.rekey_rows, publisher.tables["edits"])
    return tables[removals.REKEY_OUTCOMES].withColumnRenamed("row_id", "old_key")
