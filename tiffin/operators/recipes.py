"""Merge recipe inserts, updates and deletes in a single step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.labels import first_matching_label
from tiffin.model import Changes, Tables, get_columns
from tiffin.operators.inserts import INSERT_OUTCOMES, append_rows
from tiffin.operators.logs import filter_unprocessed
from tiffin.operators.removals import DELETE_OUTCOMES, accepted_keys, decide_deletes
from tiffin.operators.updates import decide_updates, merge_updates, outcomes_table
from tiffin.session import run_concurrently
from tiffin.sources.scratch import materialize

UPDATE_OUTCOMES = outcomes_table("recipes")


def merge_recipe_edits(tables: Tables, log: DataFrame) -> tuple[DataFrame, Changes]:
    """Return the merged recipes, each with its `outcome`, and the changes to commit.

    Updates and deletes apply only to rows that existed before the batch, and deletes take precedence over updates.
    """
    inserts, updates, deletes = run_concurrently(
        lambda: append_rows(tables, log, ["recipes"]).append,
        lambda: materialize(
            decide_updates(
                tables, filter_unprocessed(log, tables, UPDATE_OUTCOMES), "recipes"
            ),
            "updates",
        ),
        lambda: materialize(
            decide_deletes(
                tables, filter_unprocessed(log, tables, DELETE_OUTCOMES), ["recipes"]
            ),
            "deletes",
        ),
    )
    retained = (
        merge_updates(tables, updates, "recipes")
        .join(accepted_keys(deletes, "recipes", "recipe_id"), "recipe_id", "left_anti")
        .select(
            *get_columns("recipes"),
            first_matching_label(KEPT="new_amount is null", UPDATED="true").alias(
                "outcome"
            ),
        )
    )
    merged = retained.unionByName(
        inserts["recipes"].withColumn("outcome", F.lit("INSERTED"))
    )
    outcomes = {
        INSERT_OUTCOMES: inserts[INSERT_OUTCOMES],
        UPDATE_OUTCOMES: updates,
        DELETE_OUTCOMES: deletes,
    }
    return merged, Changes(replace={"recipes": merged.drop("outcome")}, append=outcomes)
