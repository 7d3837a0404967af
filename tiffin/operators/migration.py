"""Import and export tables in the Indonesian schema."""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.model import (
    ADMIN,
    COURIER,
    NUTRITIONIST,
    Changes,
    Tables,
    get_foreign_keys,
    key_of,
)
from tiffin.operators.quarantine import (
    QUARANTINE,
    to_quarantine_rows,
    split_valid_invalid,
)
from tiffin.operators.rows import conform_to_schema
from tiffin.plans.joins import skew_join, scalar, union_all
from tiffin.plans.ordering import with_row_number, sequenced
from tiffin.session import run_concurrently
from tiffin.sources.indonesian import (
    STAFF_TABLE_MAPPINGS,
    TABLE_COLUMNS,
    from_indonesian,
    to_indonesian,
)
from tiffin.sources.scratch import materialize, materialize_all

DUMP_OUTCOMES = "dump_outcomes"

# When staff ids collide across roles, the role listed first keeps its id.
_ROLE_PRECEDENCE = [COURIER, NUTRITIONIST, ADMIN]

# Courier names are nullable in the stored tables but required in the Indonesian schema.
_IS_UNNAMED_COURIER = f"staff_role = '{COURIER}' and staff_name is null"
_NAME_MISSING = ("'staff_name' as column_name", "'NULL_VALUE' as reject_code")


def import_dump(dump: DataFrame) -> Changes:
    """Overwrite the stored tables with a dump's valid rows, recording each row's outcome and any rejection reason.

    Rows are validated using their source ids, and staff against their own role's table. A row is `INVALID` if it
    violates a table constraint, duplicates an earlier row's key or belongs to an unknown table. It is `ORPHANED` if a
    parent row is missing or rejected.
    """
    parsed = from_indonesian(dump)
    id_map, duplicates = run_concurrently(
        lambda: _new_staff_ids(parsed["staff"]), lambda: _find_duplicate_rows(parsed)
    )
    rejected = {
        table: duplicates.filter(F.col("table_name") == table).drop("table_name")
        for table in parsed
    }
    unnamed_couriers = (
        parsed["staff"]
        .filter(_IS_UNNAMED_COURIER)
        .join(duplicates, "dump_id", "left_anti")
    )
    rejected["staff"] = rejected["staff"].union(
        unnamed_couriers.selectExpr("dump_id", *_NAME_MISSING)
    )
    deduplicated = {
        table: df.join(rejected[table], "dump_id", "left_anti")
        for table, df in parsed.items()
    }
    valid, invalid = split_valid_invalid(deduplicated, row_id="dump_id")

    unknown_table_rows = dump.filter(
        ~F.col("source_table").isin(*TABLE_COLUMNS)
    ).selectExpr(
        "dump_id",
        "source_table",
        "'source_table' column_name",
        "'BAD_ENUM' reject_code",
        "to_json(struct(*)) as row",
    )
    quarantine_dfs = (
        to_quarantine_rows(
            df.unionByName(parsed[table].join(rejected[table], "dump_id")),
            table,
            "dump_id",
            "source_table",
        )
        for table, df in invalid.items()
    )
    remapped = {
        table: _remap_staff_ids(df, table, id_map) for table, df in valid.items()
    }
    quarantine, *materialized = materialize_all(
        quarantine=union_all([*quarantine_dfs, unknown_table_rows]), **remapped
    )
    valid = dict(zip(remapped, materialized))

    outcome_expr = (
        "if(reject_code = 'MISSING_PARENT', 'ORPHANED', 'INVALID') as outcome"
    )
    outcomes = [
        quarantine.selectExpr(
            "dump_id", "source_table", "row_id as source_id", "table_name", outcome_expr
        )
    ]
    for table, df in valid.items():
        outcome_cols = (
            f"'{table}' as table_name",
            "'KEPT' as outcome",
            f"{key_of(table)} as row_id",
            "staff_ref",
        )
        outcomes.append(
            df.selectExpr("dump_id", "source_table", "source_id", *outcome_cols)
        )
    tables = {table: conform_to_schema(table, df) for table, df in valid.items()}
    return Changes(
        replace={**tables, QUARANTINE: quarantine, DUMP_OUTCOMES: union_all(outcomes)}
    )


def _find_duplicate_rows(tables: Tables) -> DataFrame:
    """Return the rows that duplicate the key of an earlier row, by `dump_id`, in the same source table."""
    keys = union_all(
        df.selectExpr("dump_id", "source_table", f"{key_of(table)} as key").withColumns(
            {"table_name": F.lit(table), "column_name": F.lit(key_of(table))}
        )
        for table, df in tables.items()
    )
    counts = keys.groupBy("source_table", "key").agg(
        F.min("dump_id").alias("first"), F.count("*").alias("holders")
    )
    duplicates = skew_join(
        keys, counts.filter("holders > 1"), ["source_table", "key"], "inner"
    ).filter("dump_id > first")
    violations = duplicates.selectExpr(
        "dump_id", "table_name", "column_name", "'DUPLICATE_KEY' as reject_code"
    )
    return materialize(violations, "repeats")


def _new_staff_ids(staff: DataFrame) -> DataFrame:
    """Return `(staff_role, staff_id, new_id)` for ids that collide with those of a higher-precedence role.

    New ids are assigned sequentially after the current maximum.
    """
    rank = F.array_position(F.lit(_ROLE_PRECEDENCE), F.col("staff_role")).alias("rank")
    ids = (
        staff.filter("staff_id is not null")
        .select("staff_role", "staff_id", rank)
        .distinct()
    )
    collisions = ids.selectExpr(
        "*", "min(rank) over (partition by staff_id) as keeper"
    ).filter("rank > keeper")
    numbered = with_row_number(
        sequenced(collisions, ["rank", "staff_id"]), [], "number"
    )
    new_id = (scalar(staff, "max(staff_id)") + F.col("number")).alias("new_id")
    return materialize(numbered.select("staff_role", "staff_id", new_id), "staff_ids")


def _remap_staff_ids(df: DataFrame, table: str, id_map: DataFrame) -> DataFrame:
    """Remap staff ids, adding the original primary key as `source_id` and the referenced staff id as `staff_ref`."""
    df = df.selectExpr(
        "*", f"{key_of(table)} as source_id", "bigint(null) as staff_ref"
    )
    if table == "staff":
        df = skew_join(df, id_map, ["staff_role", "staff_id"])
        return df.withColumn("staff_id", F.coalesce("new_id", "staff_id"))
    for fk in get_foreign_keys(table):
        if fk.role:
            role_ids = id_map.filter(F.col("staff_role") == fk.role).selectExpr(
                f"staff_id as {fk.column}", "new_id"
            )
            remapped_cols = dict.fromkeys(
                (fk.column, "staff_ref"), F.coalesce("new_id", fk.column)
            )
            df = (
                skew_join(df, role_ids, fk.column)
                .withColumns(remapped_cols)
                .drop("new_id")
            )
    return df


def export_tables(tables: Tables) -> dict[str, DataFrame]:
    """Export the rows that satisfy relational constraints as the twelve Indonesian tables, and quarantine the rest."""
    staff = tables["staff"]
    has_known_role = F.col("staff_role").isin(*STAFF_TABLE_MAPPINGS)
    valid, invalid = split_valid_invalid(
        ChainMap(
            {"staff": staff.filter(has_known_role & ~F.expr(_IS_UNNAMED_COURIER))},
            tables,
        )
    )
    unknown_roles = staff.filter(~has_known_role).selectExpr(
        "*", "'staff_role' as column_name", "'BAD_ENUM' as reject_code"
    )
    invalid["staff"] = union_all(
        [
            invalid["staff"],
            unknown_roles,
            staff.filter(_IS_UNNAMED_COURIER).selectExpr("*", *_NAME_MISSING),
        ]
    )
    quarantine = union_all(
        to_quarantine_rows(df, table) for table, df in invalid.items()
    )
    return to_indonesian(valid) | {QUARANTINE: quarantine}
