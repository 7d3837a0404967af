"""Update stored rows using column assignments or partial updates from the edit log."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.labels import ACCEPTED, first_matching_label
from tiffin.model import PAYLOAD_FIELDS, Changes, Tables, key_of
from tiffin.operators.edits import IS_INVALID, read_payloads
from tiffin.operators.integrity import constraint_violations
from tiffin.operators.logs import filter_unprocessed, with_later_outcomes, with_log_date
from tiffin.operators.rows import conform_to_schema
from tiffin.plans.joins import skew_join
from tiffin.sources.scratch import materialize


def update_rows(
    tables: Tables,
    table: str,
    target_rows: DataFrame,
    assignments: Mapping[str, Column],
) -> tuple[DataFrame, Changes]:
    """Apply `assignments` to the `target_rows` of `table`, like SQL `UPDATE`, enforcing the declared constraints.

    Returns the updated rows, each with the `column_name` and `reject_code` of any violation, and the changes that
    upsert the valid rows. A value that fails to cast is `OUT_OF_RANGE`. Only assigned columns are validated.
    """
    key = key_of(table)
    dtypes = dict(tables[table].dtypes)
    if key in assignments:
        raise ValueError(
            f"{key} is the key of {table}; change it with a rekey edit, which carries it to other tables"
        )
    casts = {name: value.try_cast(dtypes[name]) for name, value in assignments.items()}
    failed_cast_col = F.coalesce(
        *(
            F.when(assignments[name].isNotNull() & casts[name].isNull(), name)
            for name in casts
        )
    )
    updated = materialize(
        target_rows.withColumns({**casts, "misfit": failed_cast_col}), "assigned"
    )
    violations = constraint_violations(
        updated, table, tables, only=assignments
    ).withColumnRenamed("row_id", key)
    rejection_cols = {
        "column_name": F.coalesce("misfit", "column_name"),
        "reject_code": F.expr("if(misfit is null, reject_code, 'OUT_OF_RANGE')"),
    }
    outcomes = (
        updated.join(violations, key, "left").withColumns(rejection_cols).drop("misfit")
    )
    return outcomes, Changes(
        upsert={table: conform_to_schema(table, outcomes.filter(ACCEPTED))}
    )


def outcomes_table(table: str) -> str:
    return f"{table}_update_outcomes"


def decide_updates(tables: Tables, log: DataFrame, table: str) -> DataFrame:
    """Parse and validate the distinct updates to `table`. An invalid value or unknown key rejects the whole edit."""
    key = key_of(table)
    edits = skew_join(
        read_payloads(log, table, "update"),
        tables[table].selectExpr(key, "true as is_stored"),
        key,
    )
    reject_code = first_matching_label(
        INVALID_ROW=IS_INVALID, NOT_FOUND="is_stored is null"
    ).alias("reject_code")
    outcomes = edits.select(
        "edit_id",
        "edited_at",
        key,
        "payload",
        "values",
        "named",
        "violations",
        reject_code,
    )
    return with_log_date(outcomes, "edited_at")


def edit_summary(outcomes: DataFrame, table: str) -> DataFrame:
    """Aggregate accepted edits by key into `edits_applied`, `last_edited_at` and the latest edit per column.

    The latest edit that sets a column is returned as `new_<column>`.
    """
    latest_edit_exprs = (
        f"max(struct(edited_at, edit_id, values.{field.name} as value))"
        f" filter (where array_contains(named, '{field.name}')) as new_{field.name}"
        for field in PAYLOAD_FIELDS[table]
    )
    agg_exprs = (
        "count(*) as edits_applied",
        "max(edited_at) as last_edited_at",
        *latest_edit_exprs,
    )
    return outcomes.filter(ACCEPTED).groupBy(key_of(table)).agg(*map(F.expr, agg_exprs))


def merge_updates(
    tables: Tables, outcomes: DataFrame, table: str, only_edited: bool = False
) -> DataFrame:
    """Merge the latest valid edit to each column into `table` and add the `edit_summary` columns.

    The latest edits are selected with `max`, so the merge is idempotent and independent of arrival order.
    """
    merged = tables[table].join(
        edit_summary(outcomes, table), key_of(table), "inner" if only_edited else "left"
    )
    columns = [field.name for field in PAYLOAD_FIELDS[table]]
    return merged.withColumns(
        {
            name: F.expr(f"if(new_{name} is null, {name}, new_{name}.value)")
            for name in columns
        }
    )


def apply_updates(tables: Tables, log: DataFrame, table: str) -> Changes:
    """Process new updates to `table`. A late-arriving edit only changes columns that no newer edit has set."""
    key = key_of(table)
    outcomes_name = outcomes_table(table)
    outcomes = materialize(
        decide_updates(tables, filter_unprocessed(log, tables, outcomes_name), table),
        "updates",
    )
    history = with_later_outcomes(outcomes, tables, outcomes_name, key)
    updated = conform_to_schema(
        table, merge_updates(tables, history, table, only_edited=True)
    )
    return Changes(upsert={table: updated}, append={outcomes_name: outcomes})


def with_edit_history(tables: Tables, table: str) -> DataFrame:
    """Add `edits_applied` and `last_edited_at` to each row of a table that has had updates applied."""
    key = key_of(table)
    history = edit_summary(tables[outcomes_table(table)], table).select(
        key, "edits_applied", "last_edited_at"
    )
    return tables[table].join(history, key, "left").fillna(0, ["edits_applied"])
