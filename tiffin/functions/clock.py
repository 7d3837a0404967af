"""Date and time expressions in the service's local time, independent of the system clock and session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiffin.model import SLOT_CUT_OFFS


def epoch_minute(ts_col: str) -> Column:
    """Return `ts_col` as whole minutes since the epoch."""
    return F.expr(
        f"unix_date(cast({ts_col} as date)) * 1440L + hour({ts_col}) * 60 + minute({ts_col})"
    )


def truncate_to_second(ts_col: str) -> Column:
    """Truncate `ts_col` to whole seconds."""
    return F.expr(
        f"{ts_col} - make_dt_interval(0, 0, 0, extract(second from {ts_col}) % 1)"
    )


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the number of whole seconds from `start_col` to `end_col`."""
    return F.expr(f"cast({end_col} - {start_col} as bigint)")


def hour_start(ts_col: str) -> Column:
    return F.expr(
        f"cast(cast({ts_col} as date) as timestamp_ntz) + make_dt_interval(0, hour({ts_col}))"
    )


def week_start(ts_col: str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return F.trunc(F.to_date(ts_col), "week")


def month_start(ts_col: str) -> Column:
    return F.trunc(F.to_date(ts_col), "month")


def delivery_date(slot_col: str, ts_col: str) -> Column:
    """Return the delivery date for an order placed at `ts_col`, or null for an unknown slot.

    The cutoff is inclusive and fractional seconds are ignored.
    """
    cutoff_cases = " ".join(
        f"when '{slot}' then interval '{cutoff}' hour to second"
        for slot, cutoff in SLOT_CUT_OFFS.items()
    )
    time_of_day = (
        f"make_dt_interval(0, hour({ts_col}), minute({ts_col}), second({ts_col}))"
    )
    return F.expr(
        f"date_add(cast({ts_col} as date), cast({time_of_day} > case lower({slot_col}) {cutoff_cases} end as int))"
    )
