"""Check stored tables for constraint violations and cross-table consistency."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.payload import rule_violation_conditions
from tiffin.model import (
    FOREIGN_KEYS,
    STORED_TABLES,
    ForeignKey,
    Tables,
    get_columns,
    get_fields,
    get_foreign_keys,
    key_of,
)
from tiffin.plans.joins import skew_join, union_all


def parent_keys(tables: Tables, fk: ForeignKey) -> DataFrame:
    """Return the parent keys that a foreign key may reference, aliased to the foreign key's column name."""
    parents = tables[fk.parent]
    if fk.role:
        parents = parents.filter(f"staff_role = '{fk.role}'")
    return parents.selectExpr(f"{key_of(fk.parent)} as {fk.column}")


def _find_orphans(
    df: DataFrame, parent_tables: Tables, fk: ForeignKey, row_id: str | None = None
) -> DataFrame:
    fk_values = df.selectExpr(
        f"{row_id or key_of(fk.table)} as row_id", f"{fk.column} as missing_value"
    )
    valid_keys = parent_keys(parent_tables, fk).toDF("missing_value")
    orphans = skew_join(
        fk_values.filter("missing_value is not null"),
        valid_keys,
        "missing_value",
        "left_anti",
    )
    return orphans.selectExpr(
        f"'{fk.table}' as table_name", f"'{fk.column}' as column_name", "*"
    )


def check_foreign_keys(tables: Tables) -> DataFrame:
    """Return one row per stored row and foreign key that references a missing parent."""
    return union_all(_find_orphans(tables[fk.table], tables, fk) for fk in FOREIGN_KEYS)


def duplicate_keys(tables: Tables) -> DataFrame:
    """Return `(table_name, key_value, holders)` for each duplicate primary key. All other code assumes keys are unique."""
    keys = (
        tables[name].selectExpr(f"'{name}' as table_name", f"{key_of(name)} key_value")
        for name in STORED_TABLES
    )
    return (
        union_all(keys)
        .groupBy("table_name", "key_value")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )


def column_violations(
    df: DataFrame, table: str, row_id: str | None = None
) -> DataFrame:
    """Return `(row_id, column_name, reject_code)` for each value in `df` that violates a column constraint of `table`."""
    checks = []
    for field in get_fields(table):
        rules = (
            {} if field.nullable else {"NULL_VALUE": f"{field.name} is null"}
        ) | rule_violation_conditions(field, field.name)
        checks += [(field.name, code, condition) for code, condition in rules.items()]
    stack_args = ", ".join(
        f"'{name}', '{code}', {condition}" for name, code, condition in checks
    )
    return (
        df.filter(" or ".join(condition for _, _, condition in checks))
        .selectExpr(row_id or key_of(table), f"stack({len(checks)}, {stack_args})")
        .toDF("row_id", "column_name", "reject_code", "broken")
        .filter("broken")
        .drop("broken")
    )


def constraint_violations(
    df: DataFrame,
    table: str,
    parent_tables: Tables,
    only: Collection[str] | None = None,
    row_id: str | None = None,
) -> DataFrame:
    """Return one `(row_id, column_name, reject_code)` per invalid row, checking all columns or just those in `only`.

    Invalid values take precedence over missing parents. Rows are identified by primary key unless `row_id` names another column.
    """
    checked_columns = list(only or get_columns(table))
    violations = [
        column_violations(df, table, row_id).filter(
            F.col("column_name").isin(checked_columns)
        )
    ] + [
        _find_orphans(df, parent_tables, fk, row_id).selectExpr(
            "row_id", "column_name", "'MISSING_PARENT' as reject_code"
        )
        for fk in get_foreign_keys(table)
        if fk.column in checked_columns
    ]
    first_violation = F.expr(
        "min(struct(reject_code = 'MISSING_PARENT', column_name, reject_code)) as first"
    )
    return (
        union_all(violations)
        .groupBy("row_id")
        .agg(first_violation)
        .select("row_id", "first.column_name", "first.reject_code")
    )


def reconcile_orders(tables: Tables) -> DataFrame:
    """Reconcile orders with their schedules and deliveries, returning one row per order and issue."""
    trip_counts = (
        tables["deliveries"].groupBy("schedule_id").agg(F.count("*").alias("trips"))
    )
    schedules = (
        tables["schedules"]
        .filter("order_id is not null")
        .selectExpr(
            "schedule_id",
            "order_id",
            "user_id as scheduled_user_id",
            "menu_id as scheduled_menu_id",
        )
        .join(trip_counts, "schedule_id", "left")
    )
    checks = {
        "NO_SCHEDULE": "if(count(schedule_id) = 0, 0L, null)",
        "SEVERAL_SCHEDULES": "if(count(schedule_id) > 1, count(schedule_id), null)",
        "USER_MISMATCH": "nullif(count_if(scheduled_user_id != user_id), 0)",
        "MENU_MISMATCH": "nullif(count_if(scheduled_menu_id != menu_id), 0)",
        "NO_DELIVERY": "nullif(count_if(schedule_id is not null and trips is null), 0)",
        "SEVERAL_DELIVERIES": "nullif(count_if(trips > 1), 0)",
    }
    orders = tables["meal_orders"].select("order_id", "user_id", "menu_id")
    return (
        union_all(
            [
                skew_join(schedules, orders, "order_id", "inner"),
                orders.select("order_id"),
            ]
        )
        .groupBy("order_id")
        .agg(
            *(F.expr(f"{count_sql} as {issue}") for issue, count_sql in checks.items())
        )
        .unpivot("order_id", list(checks), "issue", "schedules_affected")
        .filter("schedules_affected is not null")
    )


def user_digest(tables: Tables) -> DataFrame:
    """Return all users with metrics that detect lossy copies by depending on timestamps, nulls and empty strings."""
    orders_by_user = tables["meal_orders"].groupBy("user_id")
    metric_dfs = [
        orders_by_user.agg(
            F.count("*").alias("order_count"),
            F.max("ordered_at").alias("last_ordered_at"),
        ),
        tables["schedules"]
        .filter("order_id is null")
        .groupBy("user_id")
        .agg(F.count("*").alias("unlinked_schedules")),
        tables["allergies"]
        .filter("allergy = ''")
        .groupBy("user_id")
        .agg(F.count("*").alias("empty_allergies")),
    ]
    digest = tables["users"]
    for metric_df in metric_dfs:
        digest = digest.join(metric_df, "user_id", "left")
    return digest.fillna(0, ["order_count", "unlinked_schedules", "empty_allergies"])
