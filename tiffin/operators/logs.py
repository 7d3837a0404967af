"""Filter the request log by kind and deduplicate requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.labels import ACCEPTED
from tiffin.model import Tables
from tiffin.plans.joins import broadcast_if_small, skew_join, key_range_predicate

REQUEST_ARGUMENTS = {
    "order": ("user_id", "menu_id", "slot", "portions"),
    "confirm": ("schedule_id",),
    "fulfilment": ("user_id", "for_date"),
    "target": ("user_id", "nutritionist_id"),
    "recommend": ("user_id",),
    "receipt": ("user_id",),
    "recap": ("menu_id",),
}

# Batch jobs read the whole log and sort by event time. Streaming jobs cannot wait for late data, so they use arrival order.
BY_TIME = ("requested_at", "request_id")
BY_ARRIVAL = ("request_id",)
BY_EDIT_TIME = ("edited_at", "edit_id")


def get_requests(log: DataFrame, kind: str) -> DataFrame:
    """Return the distinct requests of `kind`, with their ID, timestamp and arguments."""
    return (
        log.filter(f"kind = '{kind}'")
        .select("request_id", "requested_at", *REQUEST_ARGUMENTS[kind])
        .distinct()
    )


def recommendation_days(log: DataFrame) -> DataFrame:
    """Return the distinct recommendation requests, with `for_date` set to the request date."""
    return get_requests(log, "recommend").selectExpr(
        "request_id", "user_id", "to_date(requested_at) as for_date"
    )


def filter_unprocessed(
    log: DataFrame, tables: Tables, outcomes_table: str
) -> DataFrame:
    """Return log rows that have no entry in `outcomes_table`, using the first column as the join key.

    Outcomes are published together with their effects, so this check handles both late-arriving duplicates
    and reruns of a job on its own output. Only outcomes with IDs near those in `log` are read.
    """
    if outcomes_table not in tables:
        return log
    key = log.columns[0]
    processed_keys = (
        tables[outcomes_table].filter(key_range_predicate(log, key)).select(key)
    )
    return skew_join(log, broadcast_if_small(processed_keys), key, "left_anti")


def with_log_date(outcomes: DataFrame, time_column: str) -> DataFrame:
    """Add `logged_on`, the date of `time_column`. Parquet file skipping works on dates but not on TIMESTAMP_NTZ."""
    return outcomes.withColumn("logged_on", F.to_date(time_column))


def with_later_outcomes(
    new_outcomes: DataFrame, tables: Tables, outcomes_table: str, key: str
) -> DataFrame:
    """Union `new_outcomes` with published outcomes that could supersede them.

    These share a `key` with an accepted new outcome and were logged on or after the earliest accepted one's date.
    """
    if outcomes_table not in tables:
        return new_outcomes
    accepted = new_outcomes.filter(ACCEPTED)
    recent_outcomes = tables[outcomes_table].filter(
        F.col("logged_on") >= F.lit(accepted.agg(F.min("logged_on")).first()[0])
    )
    return new_outcomes.unionByName(
        skew_join(recent_outcomes, accepted.select(key).distinct(), key, "left_semi")
    )
