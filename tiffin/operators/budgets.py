"""Running calorie budgets per user and delivery date, with no other order rule applied."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.labels import ACCEPTED
from tiffin.model import Changes, Tables
from tiffin.operators.intake import with_scheduled_kcal
from tiffin.operators.logs import filter_unprocessed
from tiffin.operators.orders import deliverable_dates_predicate, quote_orders
from tiffin.operators.rationing import admit_on_calories
from tiffin.operators.trips import filter_by_delivery_date
from tiffin.plans.joins import skew_join
from tiffin.sources.scratch import materialize

BUDGETS = "calorie_budgets"
BUDGET_OUTCOMES = "budget_outcomes"

_USER_DAY_KEYS = ["user_id", "delivery_date"]


def spend_budgets(tables: Tables, requests: DataFrame) -> Changes:
    """Accept new order requests that fit the budget, in arrival order. Usage starts at the calories already scheduled.

    Budgets are independent of one another, so no global sort is needed: the request id serves as the queue position.
    """
    date_filter = deliverable_dates_predicate(requests)
    quoted = quote_orders(
        tables, filter_unprocessed(requests, tables, BUDGET_OUTCOMES)
    ).filter(ACCEPTED)
    enriched = skew_join(
        quoted, tables["targets"].select("user_id", "target_kcal"), "user_id", "inner"
    )
    enriched = with_scheduled_kcal(
        enriched, filter_by_delivery_date(tables, date_filter), "delivery_date"
    )
    if BUDGETS in tables:
        existing_budgets = (
            tables[BUDGETS]
            .filter(date_filter)
            .withColumnRenamed("scheduled_kcal", "spent")
            .drop("remaining_kcal")
        )
        enriched = skew_join(enriched, existing_budgets, _USER_DAY_KEYS).withColumn(
            "scheduled_kcal", F.coalesce("spent", "scheduled_kcal")
        )
    else:
        enriched = enriched.withColumns(
            {"granted_requests": F.lit(0), "refused_requests": F.lit(0)}
        )

    queue = materialize(enriched.withColumn("position", F.col("request_id")), "queue")
    decisions = materialize(admit_on_calories(tables, queue), "decided")
    spent_kcal = f"max(scheduled_kcal) + sum(if({ACCEPTED}, order_kcal, 0))"
    budgets = decisions.groupBy(*_USER_DAY_KEYS).agg(
        F.expr(
            f"coalesce(max(granted_requests), 0) + count_if({ACCEPTED}) as granted_requests"
        ),
        F.expr(
            "coalesce(max(refused_requests), 0) + count(reject_code) as refused_requests"
        ),
        F.expr(f"{spent_kcal} as scheduled_kcal"),
        F.expr(f"max(target_kcal) - ({spent_kcal}) as remaining_kcal"),
    )
    outcomes = decisions.select(
        "request_id", *_USER_DAY_KEYS, "order_kcal", "reject_code"
    )
    return Changes(
        upsert={BUDGETS: budgets},
        keys={BUDGETS: _USER_DAY_KEYS},
        append={BUDGET_OUTCOMES: outcomes},
    )
