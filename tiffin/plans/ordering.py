"""Compute running totals and row numbers over a total order without shuffling a whole group to one task.

`sequenced` assigns rows an increasing `position`. Prefix scans then run at two levels: a window within each block of
positions, and a window over one summary row per block. Even a group containing every row stays distributed.
Grouping columns must not be null.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.plans.joins import union_all
from tiffin.sources.scratch import materialize

# A block spans 2 ** BLOCK_BITS positions.
BLOCK_BITS = 16


def sequenced(rows: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Add an increasing, non-consecutive `position` following the sort key `order`, which must be unique per row.

    Positions depend on the range boundaries that Spark samples, so the result is materialized to keep them stable.
    """
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        sorted_rows.withColumn("position", F.monotonically_increasing_id()), "sequenced"
    )


def interleave(order: Sequence[str], *dfs: DataFrame) -> list[DataFrame]:
    """Add positions from one shared sequence to each DataFrame. Missing `order` columns are null and sort first."""
    combined = sequenced(
        union_all(df.withColumn("_frame", F.lit(i)) for i, df in enumerate(dfs)), order
    )
    return [
        combined.filter(f"_frame = {i}").select(*df.columns, "position")
        for i, df in enumerate(dfs)
    ]


def _block() -> str:
    return f"shiftright(position, {BLOCK_BITS}) as _block"


def _preceding_window(partition_cols: Sequence[str], order: str) -> str:
    partition_clause = (
        f"partition by {', '.join(partition_cols)}" if partition_cols else ""
    )
    return f"over ({partition_clause} order by {order} rows between unbounded preceding and 1 preceding)"


def _prefix_scan(
    rows: DataFrame,
    by: Sequence[str],
    values: Mapping[str, str],
    block_agg: str,
    running_agg: str,
    result_template: str = "{0}",
) -> DataFrame:
    """Add `running_agg` of each value over the preceding rows. `block_agg` reduces a block to one equivalent value.

    The aggregate of the preceding blocks is prepended to each block as a carry-in row. There is no join, so nothing
    can be broadcast, and a scan's block summaries do not need to evaluate upstream scans.
    """
    block_keys = [*by, "_block"]
    output_cols = [*by, *(name for name in rows.columns if name not in by)]
    non_null_rows = rows.filter(
        " and ".join(f"{name} is not null" for name in [*by, "position"])
    )
    rows = non_null_rows.selectExpr(
        "*", _block(), *(f"{sql} as _{name}" for name, sql in values.items())
    )
    summaries = rows.groupBy(*block_keys).agg(
        *(F.expr(block_agg.format(f"_{name}")).alias(f"_{name}") for name in values)
    )
    agg_exprs = {name: running_agg.format(f"_{name}") for name in values}
    carry_in = summaries.selectExpr(
        *block_keys,
        *(
            f"{agg_exprs[name]} {_preceding_window(by, '_block')} as _{name}"
            for name in values
        ),
    )
    carry_in = carry_in.filter(" or ".join(f"_{name} is not null" for name in values))
    result_exprs = (
        result_template.format(
            f"{agg_exprs[name]} {_preceding_window(block_keys, 'position')}"
        )
        + f" as {name}"
        for name in values
    )
    return (
        union_all([rows, carry_in])
        .selectExpr(*output_cols, *result_exprs)
        .filter("position is not null")
    )


def totals_before(rows: DataFrame, by: Sequence[str], **steps: str) -> DataFrame:
    """Add the sum of each named SQL expression over the group's preceding rows, or 0 for the first row."""
    return _prefix_scan(rows, by, steps, "sum({0})", "sum({0})", "coalesce({0}, 0)")


def with_row_number(rows: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    """Add column `name` with the 1-based row number within each group."""
    return _prefix_scan(
        rows, by, {name: "1"}, "sum({0})", "sum({0})", "coalesce({0}, 0) + 1"
    )


def latest_before(rows: DataFrame, by: Sequence[str], **values: str) -> DataFrame:
    """Add the last non-null value of each named SQL expression over the group's preceding rows."""
    return _prefix_scan(
        rows,
        by,
        values,
        "max_by({0}, position) filter (where {0} is not null)",
        "last({0}, true)",
    )


def _as_of_join(
    scan_fn: Callable[..., DataFrame],
    rows: DataFrame,
    changes: DataFrame,
    by: Sequence[str],
    values: Mapping[str, str],
) -> DataFrame:
    change_values = changes.selectExpr(
        *by, "position", *(f"{sql} as _new_{name}" for name, sql in values.items())
    )
    combined = union_all(
        [rows.withColumn("_asks", F.lit(True)), change_values]
    ).withColumn("_group", F.struct(*by))
    scanned = scan_fn(
        combined, ["_group"] if by else [], **{name: f"_new_{name}" for name in values}
    )
    return scanned.filter("_asks").select(*rows.columns, *values)


def latest_as_of(
    rows: DataFrame, changes: DataFrame, by: Sequence[str], **values: str
) -> DataFrame:
    """As-of join `rows` to the last non-null `values` in the group's preceding `changes`. `by` columns may be null."""
    return _as_of_join(latest_before, rows, changes, by, values)


def totals_as_of(
    rows: DataFrame, changes: DataFrame, by: Sequence[str], **steps: str
) -> DataFrame:
    """As-of join `rows` to the sums of `steps` over the group's preceding `changes`. `by` columns may be null."""
    return _as_of_join(totals_before, rows, changes, by, steps)


def _with_prefix_sum_and_min(
    rows: DataFrame, window: str, steps: Mapping[str, str], name: str, cap: str
) -> DataFrame:
    """Unroll the recurrence `total = least(total + step, cap)` into `total = _sum + least(start, _dip)`.

    `_sum_<name>` is the exclusive prefix sum of the steps. `_dip` is the minimum, over the preceding rows, of the cap
    minus the inclusive prefix sum.
    """
    sum_exprs = (
        f"coalesce(sum({step}) {window}, 0) as _sum_{column}"
        for column, step in steps.items()
    )
    gap_expr = f"{cap} - _sum_{name} - ({steps[name]}) as _gap"
    return (
        rows.selectExpr("*", *sum_exprs)
        .selectExpr("*", gap_expr)
        .selectExpr("*", f"min(_gap) {window} as _dip")
    )


def capped_total_before(
    rows: DataFrame, by: Sequence[str], name: str, step: str, cap: str, **plain: str
) -> DataFrame:
    """Add column `name` with a running total that starts at 0 and follows `total = least(total + step, cap)`.

    `step` and `cap` are SQL expressions, and a null cap means no limit. The total excludes the current row. A block
    reduces to a single step and cap, so the same recurrence carries the total across blocks. Any `plain` expressions
    are summed without a cap in the same scan, as in `totals_before`.
    """
    block_keys = [*by, "_block"]
    steps = {name: step, **plain}
    local_scan = _with_prefix_sum_and_min(
        rows.selectExpr("*", _block()),
        _preceding_window(block_keys, "position"),
        steps,
        name,
        cap,
    )
    block_steps = {column: f"_step_{column}" for column in steps}
    summaries = local_scan.groupBy(*block_keys).agg(
        F.expr(f"sum({step}) + min(_gap) as _cap"),
        *(F.expr(f"sum({steps[column]}) as _step_{column}") for column in steps),
    )
    block_offsets = _with_prefix_sum_and_min(
        summaries, _preceding_window(by, "_block"), block_steps, name, "_cap"
    ).selectExpr(
        *block_keys,
        f"_sum_{name} + least(0, _dip) as _start",
        *(f"_sum_{column} as _start_{column}" for column in plain),
    )
    return local_scan.join(block_offsets.hint("merge"), block_keys).selectExpr(
        *rows.columns,
        f"_sum_{name} + least(_start, _dip) as {name}",
        *(f"_sum_{column} + _start_{column} as {column}" for column in plain),
    )
