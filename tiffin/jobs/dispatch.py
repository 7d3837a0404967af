"""Jobs for courier dispatch and deliveries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tiffin.functions.labels import ACCEPTED
from tiffin.model import Changes
from tiffin.operators import booking, couriers, deliveries, orders
from tiffin.operators.derived import with_precomputed
from tiffin.operators.logs import BY_TIME, get_requests
from tiffin.plans.ordering import sequenced
from tiffin.session import run_concurrently
from tiffin.sources.releases import Publisher, load_tables

MANIFESTS = "courier_manifests"


def free_couriers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the available couriers for each delivery date that has valid order requests."""
    tables = load_tables(spark, input_dir)
    requests = get_requests(tables["requests"], "order")
    return couriers.free_couriers(
        orders.prune_to_request_dates(tables, requests),
        orders.quote_orders(tables, requests),
    )


def assign_couriers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign valid order requests to available couriers per date, matching the earliest request to the lowest id."""
    tables = load_tables(spark, input_dir)
    requests = get_requests(tables["requests"], "order")
    valid_requests = (
        orders.quote_orders(tables, requests)
        .filter(ACCEPTED)
        .select(*BY_TIME, "delivery_date")
    )
    queue, pruned_tables = run_concurrently(
        lambda: sequenced(valid_requests, BY_TIME),
        lambda: with_precomputed(
            orders.prune_to_request_dates(tables, requests),
            couriers.busy_couriers,
            couriers.roster,
        ),
    )
    assignments = couriers.assign_couriers(
        queue, couriers.shortlist_couriers(pruned_tables, queue)
    )
    return assignments.select(
        "request_id", "delivery_date", "courier_id", "reject_code"
    )


def create_deliveries(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a schedule and a delivery for every stored order that has no schedule. Returns the outcome of each."""
    publisher = Publisher(spark, input_dir, output_dir)
    tables = publisher.apply("scheduling", deliveries.create_deliveries)
    return tables[deliveries.SCHEDULING_OUTCOMES].select(
        "order_id",
        "delivery_date",
        "courier_id",
        "schedule_id",
        "delivery_id",
        "reject_code",
    )


def confirm_deliveries(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply courier confirmations in time order, rejecting unknown, early and duplicate ones. Returns each decision."""
    publisher = Publisher(spark, input_dir, output_dir)
    requests = get_requests(publisher.tables["requests"], "confirm")
    tables = publisher.apply("confirmations", deliveries.confirm_deliveries, requests)
    return tables[deliveries.CONFIRM_OUTCOMES].select(
        *deliveries.CONFIRM_DECISION_COLUMNS
    )


def courier_shortfall(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the additional couriers needed per date so that no otherwise valid order is rejected."""
    tables = load_tables(spark, input_dir)
    return booking.courier_shortfall(tables, get_requests(tables["requests"], "order"))


def courier_manifests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: dt.date = dt.date(2024, 1, 15),
) -> DataFrame:
    """Publish the open deliveries, partitioned by date, with customer, address, dish and days overdue on `as_of`."""
    publisher = Publisher(spark, input_dir, output_dir)
    manifests = deliveries.manifests(publisher.tables, as_of)
    rebalanced = manifests.hint("rebalance", "delivery_date")
    changes = Changes(
        replace={MANIFESTS: rebalanced}, partition_by={MANIFESTS: "delivery_date"}
    )
    return publisher.commit("manifests", changes)[MANIFESTS].select(*manifests.columns)


def courier_double_bookings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find couriers with more than one in-transit delivery on the same date."""
    return couriers.double_bookings(load_tables(spark, input_dir))


def courier_workload(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the monthly distribution of trips across all couriers, including idle ones."""
    return couriers.workload(load_tables(spark, input_dir))
