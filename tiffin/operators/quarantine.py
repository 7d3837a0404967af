"""Quarantine stored rows that violate a declared constraint, along with all rows that depend on them."""

from __future__ import annotations

from collections.abc import Iterator
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.model import (
    STORED_TABLES,
    Changes,
    Tables,
    get_columns,
    get_foreign_keys,
    key_of,
)
from tiffin.operators.integrity import constraint_violations
from tiffin.plans.joins import union_all
from tiffin.sources.scratch import materialize_all

QUARANTINE = "quarantine"


def _tables_in_dependency_order() -> Iterator[tuple[str, ...]]:
    """Yield batches of stored tables in topological order, with parent tables in earlier batches."""
    sorter = TopologicalSorter(
        {
            table: [fk.parent for fk in get_foreign_keys(table)]
            for table in STORED_TABLES
        }
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        yield ready
        sorter.done(*ready)


def to_quarantine_rows(
    invalid_rows: DataFrame, table: str, *passthrough_cols: str
) -> DataFrame:
    """Convert rows with a `column_name` and `reject_code` to the quarantine schema, serializing their values as JSON."""
    row_json = f"to_json(struct({', '.join(get_columns(table))})) as row"
    source_cols = (f"'{table}' as table_name", f"{key_of(table)} as row_id")
    return invalid_rows.selectExpr(
        *passthrough_cols, *source_cols, "column_name", "reject_code", row_json
    )


def split_valid_invalid(
    tables: Tables, row_id: str | None = None
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Split each table into valid rows and invalid rows with their rejection reason.

    Rows are identified by the `row_id` column if given, otherwise by primary key.
    """
    valid, invalid = {}, {}
    for batch in _tables_in_dependency_order():
        checks = {
            table: constraint_violations(tables[table], table, valid, row_id=row_id)
            for table in batch
        }
        for table, violations in zip(batch, materialize_all(**checks)):
            key = row_id or key_of(table)
            violations = violations.withColumnRenamed("row_id", key)
            valid[table], invalid[table] = tables[table].join(
                violations, key, "left_anti"
            ), tables[table].join(violations, key)
    return valid, invalid


def sift(tables: Tables) -> Changes:
    """Overwrite the stored tables with their valid rows, and quarantine the rest as JSON with a rejection reason."""
    valid, invalid = split_valid_invalid(tables)
    return Changes(
        replace={
            **valid,
            QUARANTINE: union_all(
                to_quarantine_rows(df, table) for table, df in invalid.items()
            ),
        }
    )


def summary(tables: Tables) -> DataFrame:
    """Return row counts by outcome and the sum of the retained keys for each table processed by `sift`."""
    valid_stats = union_all(
        tables[table].selectExpr(
            f"'{table}' as table_name",
            "count(*) as rows_kept",
            f"coalesce(sum(cast({key_of(table)} as decimal(38,0))), 0) as key_sum",
        )
        for table in STORED_TABLES
    )
    quarantine_stats = (
        tables[QUARANTINE]
        .groupBy("table_name")
        .agg(
            F.expr("count_if(reject_code != 'MISSING_PARENT') as rows_invalid"),
            F.expr("count_if(reject_code = 'MISSING_PARENT') as rows_orphaned"),
        )
    )
    count_cols = ["rows_invalid", "rows_orphaned", "rows_kept"]
    counts = valid_stats.join(quarantine_stats, "table_name", "left").fillna(
        0, count_cols
    )
    return counts.selectExpr(
        "table_name", f"{' + '.join(count_cols)} as rows_read", *count_cols, "key_sum"
    )
