"""Parse edit log payloads: validate them against the schema, cast values, and apply defaults."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.payload import (
    default_text,
    has_payload_key,
    typed_value,
    violations_expr,
    with_payload_entries,
)
from tiffin.model import PAYLOAD_FIELDS, Field
from tiffin.plans.joins import repartition_across_cores

IS_INVALID = "violations != ''"

_EDIT_COLUMNS = ["edit_id", "edited_at", "table_name", "kind", "payload"]


def _filter_edits(log: DataFrame, table_names: Iterable[str], *kinds: str) -> DataFrame:
    return log.filter(
        F.col("table_name").isin(*table_names) & F.col("kind").isin(*kinds)
    )


def get_edits(log: DataFrame, table_names: Iterable[str], *kinds: str) -> DataFrame:
    """Return the distinct edits of the given kinds for the tables in `table_names`."""
    return _filter_edits(log, table_names, *kinds).distinct()


def _parse_payloads(edits: DataFrame, fields: Iterable[Field] = ()) -> DataFrame:
    """Parse payloads, first repartitioning by edit ID and deduplicating because parsing costs far more than reading."""
    return with_payload_entries(
        repartition_across_cores(edits, "edit_id").distinct(), fields
    )


def read_payloads(log: DataFrame, table: str, kind: str) -> DataFrame:
    """Return the distinct inserts or updates for `table` with their payloads parsed.

    Adds `values`, a struct with every declared field; `named`, the keys present in the payload; and `violations`,
    which lists each invalid column with its reject code and is empty for a valid payload.
    """
    fields = PAYLOAD_FIELDS[table]
    values_sql = ", ".join(
        f"{typed_value(field, fill_default=kind == 'insert')} as {field.name}"
        for field in fields
    )
    payload_exprs = [
        f"struct({values_sql}) as values",
        "payload_keys as named",
        f"{violations_expr(fields)} as violations",
    ]
    return _parse_payloads(_filter_edits(log, [table], kind), fields).selectExpr(
        *log.columns, *payload_exprs
    )


def check_columns(log: DataFrame) -> DataFrame:
    """Return one row per insert or update and column that violates a not-null, enum, length or range constraint."""
    table_cases = " ".join(
        f"when '{table}' then {violations_expr(fields)}"
        for table, fields in PAYLOAD_FIELDS.items()
    )
    fields_by_name = {
        field.name: field for fields in PAYLOAD_FIELDS.values() for field in fields
    }
    violations_sql = f"explode_outer(str_to_map(case table_name {table_cases} end)) as (column_name, reject_code)"
    return (
        _parse_payloads(
            _filter_edits(
                log.select(*_EDIT_COLUMNS), PAYLOAD_FIELDS, "insert", "update"
            ),
            fields_by_name.values(),
        )
        .selectExpr("*", violations_sql)
        .filter("reject_code is not null")
        .select("edit_id", "column_name", "table_name", "reject_code")
    )


def apply_defaults(log: DataFrame) -> DataFrame:
    """Return one row per default applied to a key missing from an insert. Explicit nulls are not defaulted."""
    default_fields = [
        (table, field)
        for table, fields in PAYLOAD_FIELDS.items()
        for field in fields
        if field.default
    ]
    stack_args = ", ".join(
        f"'{field.name}', if(table_name = '{table}' and not {has_payload_key(field)}, {default_text(field)}, null)"
        for table, field in default_fields
    )
    return (
        _parse_payloads(
            _filter_edits(log.select(*_EDIT_COLUMNS), dict(default_fields), "insert")
        )
        .selectExpr(
            "edit_id",
            "table_name",
            f"stack({len(default_fields)}, {stack_args}) as (column_name, default_value)",
        )
        .filter("default_value is not null")
        .select("edit_id", "column_name", "table_name", "default_value")
    )
