"""Delete rows and update primary keys, applying the referential actions declared by the foreign keys.

Every edit is validated against the pre-batch snapshot, so edits in the same batch do not see each other's effects.
An edit can target any table whose primary key column is in the log; key updates also need a `new_<key>` column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.labels import ACCEPTED, first_matching_label
from tiffin.model import (
    CASCADE,
    FOREIGN_KEYS,
    RESTRICT,
    SET_NULL,
    STORED_TABLES,
    Changes,
    Tables,
    key_of,
)
from tiffin.operators.edits import get_edits
from tiffin.operators.logs import BY_EDIT_TIME, filter_unprocessed
from tiffin.plans.joins import skew_join, union_all
from tiffin.sources.scratch import materialize

DELETE_OUTCOMES = "delete_outcomes"
REKEY_OUTCOMES = "rekey_outcomes"

_SELF_ACTION = "itself"
_ROW_KEYS = ["table_name", "row_id"]


def _addressable_tables(log: DataFrame, *prefixes: str) -> list[str]:
    """Return the tables whose key column appears in `log` with each of `prefixes`.

    `targets` is excluded because it shares its primary key with `users`.
    """
    table_names = (table for table in STORED_TABLES if table != "targets")
    return [
        table
        for table in table_names
        if all(prefix + key_of(table) in log.columns for prefix in prefixes)
    ]


def _key_columns(table: str, parents: Sequence[str]) -> list[tuple[str, str, str]]:
    """Return `(column, parent, action)` for each column of `table` that holds a primary key of one of `parents`."""
    primary_key = [(key_of(table), table, _SELF_ACTION)] if table in parents else []
    foreign_keys = (
        fk for fk in FOREIGN_KEYS if fk.table == table and fk.parent in parents
    )
    return primary_key + [(fk.column, fk.parent, fk.on_delete) for fk in foreign_keys]


def _id_column(table_names: Sequence[str], prefix: str = "") -> str:
    return (
        "case table_name "
        + " ".join(
            f"when '{table}' then {prefix}{key_of(table)}" for table in table_names
        )
        + " end"
    )


def _count_references(
    tables: Tables, table_names: Sequence[str], edits: DataFrame
) -> DataFrame:
    """For each `(table_name, row_id)` in `edits`, flag whether it exists and count references by referential action.

    Each table is scanned once, reading only its key columns.
    """
    scans = []
    for table in STORED_TABLES:
        if columns := _key_columns(table, table_names):
            entries = ", ".join(
                f"'{parent}', {column}, '{action}'"
                for column, parent, action in columns
            )
            scans.append(
                tables[table].selectExpr(
                    f"stack({len(columns)}, {entries}) as (table_name, row_id, action)"
                )
            )
    lookup_keys = materialize(edits.select(*_ROW_KEYS).distinct(), "keys")
    return (
        skew_join(union_all(scans), lookup_keys, _ROW_KEYS, "inner")
        .groupBy(*_ROW_KEYS)
        .agg(
            F.expr(f"bool_or(action = '{_SELF_ACTION}') as is_stored"),
            F.expr(f"count_if(action = '{RESTRICT}') as restricting"),
            F.expr(f"count_if(action = '{CASCADE}') as cascading"),
            F.expr(f"count_if(action = '{SET_NULL}') as nulling"),
        )
    )


def _flag_duplicates(
    edits: DataFrame, all_edits: DataFrame, key_cols: Sequence[str], flag_col: str
) -> DataFrame:
    """Flag the edits that have the same `key_cols` as an earlier edit in `all_edits`."""
    earliest = all_edits.groupBy(*key_cols).agg(
        F.min(F.struct(*BY_EDIT_TIME)).alias("first")
    )
    return (
        skew_join(edits, earliest, key_cols)
        .withColumn(flag_col, F.expr("edit_id != first.edit_id"))
        .drop("first")
    )


def decide_deletes(
    tables: Tables, log: DataFrame, table_names: Sequence[str]
) -> DataFrame:
    """Return the outcome of each delete on `table_names`, with counts of the rows it would cascade to or set to null."""
    keyed_log = log.selectExpr(
        "edit_id",
        "edited_at",
        "table_name",
        "kind",
        f"{_id_column(table_names)} as row_id",
    )
    edits = get_edits(keyed_log, table_names, "delete")
    reject_code = first_matching_label(
        NOT_FOUND="is_stored is not true",
        RESTRICTED="restricting > 0",
        ALREADY_DELETED="is_repeat",
    )
    checked = _flag_duplicates(
        skew_join(edits, _count_references(tables, table_names, edits), _ROW_KEYS),
        edits,
        _ROW_KEYS,
        "is_repeat",
    )
    return checked.withColumn("reject_code", reject_code).selectExpr(
        "edit_id",
        *_ROW_KEYS,
        "reject_code",
        f"if({ACCEPTED}, cascading, 0) as rows_cascaded",
        f"if({ACCEPTED}, nulling, 0) as rows_nulled",
    )


def accepted_keys(
    outcomes: DataFrame, table: str, key_alias: str, *extra_exprs: str
) -> DataFrame:
    """Select the keys of the accepted edits to `table` as `key_alias`, along with any `extra_exprs`."""
    return outcomes.filter(f"{ACCEPTED} and table_name = '{table}'").selectExpr(
        f"row_id as {key_alias}", *extra_exprs
    )


def delete_rows(tables: Tables, log: DataFrame) -> Changes:
    """Apply unprocessed deletes. Cascading one level is enough because no cascade target has child tables."""
    table_names = _addressable_tables(log, "")
    outcomes = materialize(
        decide_deletes(
            tables, filter_unprocessed(log, tables, DELETE_OUTCOMES), table_names
        ),
        "deletes",
    )
    remaining = {}
    for table in STORED_TABLES:
        df = tables[table]
        for column, parent, action in _key_columns(table, table_names):
            if action in (_SELF_ACTION, CASCADE):
                df = skew_join(
                    df, accepted_keys(outcomes, parent, column), column, "left_anti"
                )
            elif action == SET_NULL:
                df = skew_join(
                    df,
                    accepted_keys(outcomes, parent, column, "true as is_gone"),
                    column,
                )
                df = df.withColumn(column, F.expr(f"if(is_gone, null, {column})")).drop(
                    "is_gone"
                )
        remaining[table] = df
    return Changes(replace=remaining, append={DELETE_OUTCOMES: outcomes})


def decide_rekeys(tables: Tables, log: DataFrame) -> DataFrame:
    """Return the outcome of each key update from `row_id` to `new_key`, and the number of rows it would cascade to."""
    table_names = _addressable_tables(log, "", "new_")
    key_exprs = [
        f"{_id_column(table_names)} as row_id",
        f"{_id_column(table_names, 'new_')} as new_key",
    ]
    edits = get_edits(
        log.selectExpr("edit_id", "edited_at", "table_name", "kind", *key_exprs),
        table_names,
        "rekey",
    )
    new_key_cols = ["table_name", "new_key"]
    existing_keys = union_all(
        tables[table].selectExpr(
            f"'{table}' as table_name",
            f"{key_of(table)} as new_key",
            "true as is_in_use",
        )
        for table in table_names
    )
    checked = skew_join(
        skew_join(edits, _count_references(tables, table_names, edits), _ROW_KEYS),
        existing_keys,
        new_key_cols,
    )
    checked = _flag_duplicates(
        _flag_duplicates(checked, edits, _ROW_KEYS, "repeats_old"),
        edits,
        new_key_cols,
        "repeats_new",
    )
    # An orphaned `targets` row may already use a user's new key, so cascading to their own target would collide.
    for key in ("row_id", "new_key"):
        target_keys = tables["targets"].selectExpr(
            "'users' as table_name", f"user_id as {key}", f"true as {key}_has_target"
        )
        checked = skew_join(checked, target_keys, ["table_name", key])
    reject_code = first_matching_label(
        NOT_FOUND="is_stored is not true",
        NULL_VALUE="new_key is null",
        DUPLICATE_KEY="is_in_use or repeats_old or repeats_new or (row_id_has_target and new_key_has_target)",
    )
    rows_changed = (
        f"if({ACCEPTED}, restricting + cascading + nulling, 0) as rows_changed"
    )
    outcomes = checked.withColumn("reject_code", reject_code)
    return outcomes.selectExpr(
        "edit_id", *_ROW_KEYS, "new_key", "reject_code", rows_changed
    )


def rekey_rows(tables: Tables, log: DataFrame) -> Changes:
    """Apply unprocessed primary key updates and cascade them to all referencing rows."""
    outcomes = materialize(
        decide_rekeys(tables, filter_unprocessed(log, tables, REKEY_OUTCOMES)), "rekeys"
    )
    rekeyed = {}
    for table in STORED_TABLES:
        for column, parent, _ in _key_columns(
            table, _addressable_tables(log, "", "new_")
        ):
            df = skew_join(
                rekeyed.get(table, tables[table]),
                accepted_keys(outcomes, parent, column, "new_key"),
                column,
            )
            rekeyed[table] = df.withColumn(column, F.coalesce("new_key", column)).drop(
                "new_key"
            )
    return Changes(replace=rekeyed, append={REKEY_OUTCOMES: outcomes})
