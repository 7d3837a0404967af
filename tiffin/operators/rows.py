"""Conform new rows to a stored table's schema and generate their primary keys."""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.model import Tables, get_fields, key_of
from tiffin.operators.derived import derived
from tiffin.plans.joins import scalar, union_all

BOOKING_TABLES = ("meal_orders", "schedules", "deliveries")


def conform_to_schema(table: str, df: DataFrame) -> DataFrame:
    """Select and cast the columns of `table` in schema order, filling missing nullable columns with null."""
    fields = get_fields(table)
    missing_cols = {
        field.name: F.lit(None)
        for field in fields
        if field.nullable and field.name not in df.columns
    }
    return df.withColumns(missing_cols).selectExpr(
        *(f"cast({field.name} as {field.type})" for field in fields)
    )


@derived
def last_keys(tables: Tables) -> DataFrame:
    """Return one row with the maximum key of each of `BOOKING_TABLES`, named after its key column; 0 if empty."""
    keys = union_all(tables[table].select(key_of(table)) for table in BOOKING_TABLES)
    return keys.selectExpr(
        *(f"coalesce(max({key}), 0) as {key}" for key in keys.columns)
    )


def prune_below_known_keys(tables: Tables, known_keys: DataFrame) -> Tables:
    """Prune rows below each table's maximum in `known_keys`. These keys must exist, so `last_keys` is unchanged.

    Keys increase monotonically, so Parquet statistics let the max-key scan skip most of the historical data.
    """
    lower_bounds = (
        known_keys.select(
            *(F.max(key_of(table)).alias(table) for table in BOOKING_TABLES)
        )
        .first()
        .asDict()
    )
    pruned = {
        name: tables[name].filter(F.col(key_of(name)) >= key)
        for name, key in lower_bounds.items()
        if key is not None
    }
    return ChainMap(pruned, tables)


def next_key(tables: Tables, table: str, offset_expr: str) -> Column:
    """Generate a new row's key as the maximum existing key plus `offset_expr`. Gaps are not reused."""
    return scalar(last_keys(tables), "struct(*)")[key_of(table)] + F.expr(offset_expr)
