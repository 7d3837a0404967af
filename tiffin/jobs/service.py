"""Jobs that run the whole service over the request log."""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.model import Changes, Tables
from tiffin.operators import (
    answers,
    booking,
    customers,
    deliveries,
    finance,
    intake,
    menus,
    targets,
)
from tiffin.operators.derived import with_precomputed
from tiffin.operators.logs import recommendation_days, get_requests
from tiffin.plans.joins import union_all
from tiffin.sources.releases import Publisher

ACCOUNT_SUMMARY = "account_summary"

OUTCOME_TABLES = {
    "order": booking.ORDER_OUTCOMES,
    "confirm": deliveries.CONFIRM_OUTCOMES,
    "target": targets.TARGET_OUTCOMES,
}


def _build_reports(tables: Tables) -> Changes:
    """Build the responses to read-only requests and the per-user account summary."""
    tables, request_log = (
        with_precomputed(tables, intake.daily_calories, finance.delivered_lines),
        tables["requests"],
    )
    return Changes(
        replace={
            "receipt_outcomes": finance.receipt_status(
                tables, get_requests(request_log, "receipt")
            ),
            "fulfilment_outcomes": intake.daily_fulfilment(
                tables, get_requests(request_log, "fulfilment")
            ),
            "recommendation_outcomes": intake.remaining_calories(
                tables, recommendation_days(request_log)
            ),
            "recap_outcomes": finance.menu_recap_status(
                tables, get_requests(request_log, "recap")
            ),
            "receipts": finance.receipts(tables, get_requests(request_log, "receipt")),
            "recaps": finance.above_average_orders(
                tables, get_requests(request_log, "recap")
            ),
            "recommendations": menus.safe_menus(
                tables, recommendation_days(request_log)
            ),
            ACCOUNT_SUMMARY: customers.account_summary(
                tables, tables[booking.ORDER_OUTCOMES]
            ),
        }
    )


def run_business_flow(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process targets, orders, confirmations and read-only requests, in that order, and return the account summary.

    Each stage publishes one release. A rerun with the same input and output skips stages that are already published.
    """
    publisher = Publisher(spark, input_dir, output_dir)
    initial_tables = publisher.opening
    request_log = publisher.opening["requests"]

    def confirm_existing_schedules(tables: Tables) -> Changes:
        # The request log predates this run, so it cannot reference schedule ids that this run generated.
        confirmation_tables = ChainMap(
            {"schedules": initial_tables["schedules"]}, tables
        )
        return deliveries.confirm_deliveries(
            confirmation_tables, get_requests(request_log, "confirm")
        )

    stages = {
        "targets": lambda tables: targets.upsert_targets(
            tables, get_requests(request_log, "target")
        ),
        "orders": lambda tables: booking.place_orders(
            tables, get_requests(request_log, "order")
        ),
        "confirmations": confirm_existing_schedules,
        "reports": _build_reports,
    }
    last_published = publisher.resume(origin=initial_tables.fingerprint())
    num_completed = list(stages).index(last_published) + 1 if last_published else 0
    for name, stage in list(stages.items())[num_completed:]:
        publisher.apply(name, stage)
    return publisher.tables[ACCOUNT_SUMMARY]


def process_request_log(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply targets, orders and confirmations in time order, as a live service would, and return each decision.

    A target update or delivery confirmation takes effect for the next order. All tables are published in one release.
    """
    publisher = Publisher(spark, input_dir, output_dir)
    requests = [
        get_requests(publisher.tables["requests"], kind)
        for kind in ("order", "confirm", "target")
    ]
    tables = publisher.apply("requests", booking.process_in_turn, *requests)
    decisions = union_all(
        tables[name].withColumn("kind", F.lit(kind))
        for kind, name in OUTCOME_TABLES.items()
    )
    return decisions.select(
        "request_id",
        "kind",
        "reject_code",
        "delivery_date",
        "courier_id",
        "target_kcal",
    )


def answer_requests(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all seven request types in time order, each against the table state produced by earlier requests.

    A new booking can be confirmed and is visible to later receipts, recaps, recommendations and fulfilment checks.
    Returns each request's outcome. The updated tables and all response rows are published in one release.
    """
    publisher = Publisher(spark, input_dir, output_dir)
    return publisher.apply(
        "answers", answers.answer_requests, publisher.tables["requests"]
    )[answers.REQUEST_OUTCOMES]
