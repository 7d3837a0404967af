"""Customer analytics: linked accounts, subscription history and retention."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.clock import week_start
from tiffin.functions.labels import ACCEPTED, HAS_PORTIONS, IS_SUBSCRIBED
from tiffin.functions.text import normalise_text
from tiffin.model import Tables
from tiffin.operators.finance import receipts
from tiffin.operators.intake import classified_days
from tiffin.operators.trips import scheduled_orders
from tiffin.operators.updates import decide_updates
from tiffin.plans.components import connected_components
from tiffin.plans.joins import skew_join, scalar, union_all
from tiffin.plans.ordering import latest_before, sequenced, totals_before
from tiffin.sources.scratch import materialize


def linked_accounts(users: DataFrame) -> DataFrame:
    """Group accounts that are transitively linked by a shared address, or a shared name, age and sex.

    To avoid pairwise comparison, each address is represented by its lowest user id, its `home`. Each identity then
    adds edges from its `home` ids to the lowest of them, and the groups are the connected components.
    """
    identity_keys = ["name", "age", "sex"]
    accounts = users.withColumns(
        {"name": normalise_text("user_name"), "address": normalise_text("address")}
    )
    accounts = skew_join(
        accounts,
        accounts.groupBy("address").agg(F.min("user_id").alias("home")),
        "address",
    )
    accounts = materialize(
        accounts.selectExpr(
            "user_id", *identity_keys, "status", "coalesce(home, user_id) as home"
        ),
        "people",
    )
    edges = skew_join(
        accounts,
        accounts.groupBy(*identity_keys).agg(F.min("home").alias("first_home")),
        identity_keys,
        "inner",
    )
    roots = connected_components(
        edges.selectExpr("home as a", "first_home as b")
    ).withColumnRenamed("node", "home")
    grouped = skew_join(accounts, roots, "home").withColumn(
        "group_id", F.coalesce("root", "home")
    )
    sizes = grouped.groupBy("group_id").agg(
        F.count("*").alias("group_size"),
        F.expr(f"count_if({IS_SUBSCRIBED}) as subscribers"),
    )
    return skew_join(grouped.select("user_id", "group_id"), sizes, "group_id")


def subscription_history(
    tables: Tables, edits: DataFrame, orders: DataFrame
) -> DataFrame:
    """Build each user's status history (SCD Type 2), with the number of order requests in each period.

    Stored statuses, status edits and requests are merged into one timeline, where an edit sorts before a request with
    the same timestamp. A request's period number is the count of status changes before it.
    """
    status_edits = decide_updates(tables, edits, "users").filter(
        f"{ACCEPTED} and array_contains(named, 'status')"
    )
    timeline = union_all(
        [
            status_edits.selectExpr(
                "user_id",
                "edited_at as moment",
                "false as is_order",
                "edit_id as id",
                "values.status",
            ),
            tables["users"].selectExpr(
                "user_id", "false as is_order", "lower(status) as status"
            ),
            orders.filter("user_id is not null").selectExpr(
                "user_id",
                "requested_at as moment",
                "true as is_order",
                "request_id as id",
            ),
        ]
    )
    timeline = sequenced(timeline, ["user_id", "moment", "is_order", "id"])
    statuses = latest_before(
        timeline.filter("not is_order"), ["user_id"], previous="status"
    )
    changes = materialize(
        statuses.filter("status is distinct from previous").drop("previous"), "changes"
    )
    running_counts = totals_before(
        changes.unionByName(timeline.filter("is_order")),
        ["user_id"],
        opened="int(not is_order)",
    )
    period_events = running_counts.selectExpr(
        "*",
        "explode(if(is_order, array(opened), array(opened, opened + 1))) as period_no",
    )
    return (
        period_events.filter("period_no > 0")
        .groupBy("user_id", "period_no")
        .agg(
            F.expr("max(status) filter (where period_no > opened) as status"),
            F.expr("max(moment) filter (where period_no > opened) as valid_from"),
            F.expr(
                "max(moment) filter (where period_no = opened and not is_order) as valid_to"
            ),
            F.count_if("is_order").alias("order_requests"),
        )
    )


def dormant_subscribers(tables: Tables, as_of: dt.date, days: int) -> DataFrame:
    """Find subscribers who never ordered or last did over `days` days before `as_of`, with no meal due from `as_of`."""
    last_orders = (
        tables["meal_orders"]
        .groupBy("user_id")
        .agg(F.max("ordered_at").alias("last_ordered_at"))
    )
    users_with_meals_due = (
        scheduled_orders(tables)
        .filter(F.col("delivery_date") >= as_of)
        .select("user_id")
        .distinct()
    )
    return (
        tables["users"]
        .filter(IS_SUBSCRIBED)
        .join(last_orders, "user_id", "left")
        .filter(
            F.col("last_ordered_at").isNull()
            | (F.datediff(F.lit(as_of), "last_ordered_at") > days)
        )
        .join(users_with_meals_due, "user_id", "left_anti")
    )


def retention_cohorts(orders: DataFrame) -> DataFrame:
    """Compute weekly active users, revenue and retention for each cohort, defined by the week of first order."""
    orders = orders.filter(HAS_PORTIONS).withColumn("week", week_start("ordered_at"))
    cohorts = (
        orders.groupBy("user_id", "week")
        .agg(F.sum("total_price").alias("revenue"))
        .withColumn("cohort_week", F.expr("min(week) over (partition by user_id)"))
        .groupBy("cohort_week", "week")
        .agg(F.expr("struct(count(*) as users, sum(revenue) as revenue) as activity"))
        .groupBy("cohort_week")
        .agg(
            F.expr("map_from_entries(collect_list(struct(week, activity))) as by_week")
        )
        .withColumn("last_week", scalar(orders, "max(week)"))
    )
    return (
        cohorts.selectExpr(
            "*",
            "explode(sequence(0, datediff(last_week, cohort_week) div 7)) as weeks_since",
        )
        .selectExpr(
            "*", "by_week[date_add(cohort_week, int(7 * weeks_since))] as activity"
        )
        .selectExpr(
            "cohort_week",
            "weeks_since",
            "by_week[cohort_week].users as cohort_size",
            "coalesce(activity.users, 0) as active_users",
            "coalesce(activity.revenue, 0) as revenue",
        )
        .withColumn("retention", F.expr("active_users / cohort_size"))
    )


def account_summary(tables: Tables, order_outcomes: DataFrame) -> DataFrame:
    """Return one row per user with their calorie target, order outcomes, receipt totals and days on target."""
    order_stats = order_outcomes.groupBy("user_id").agg(
        F.count("order_id").alias("accepted_orders"),
        F.count("reject_code").alias("rejected_orders"),
        F.sum("total_price").alias("booked_price"),
    )
    receipt_stats = receipts(tables).groupBy("user_id")
    receipt_stats = receipt_stats.agg(
        F.count("*").alias("receipt_lines"), F.sum("total_price").alias("receipt_total")
    )
    days = (
        classified_days(tables)
        .groupBy("user_id")
        .agg(F.expr("count_if(status = 'ON_TARGET') as on_target_days"))
    )
    summary = (
        tables["users"]
        .join(tables["targets"], "user_id", "left")
        .select("user_id", "target_kcal")
    )
    for stats in (order_stats, receipt_stats, days):
        summary = summary.join(stats, "user_id", "left").fillna(0, stats.columns[1:])
    return summary
