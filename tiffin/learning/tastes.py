"""Rank dishes by customer preference and segment customers by meal slot."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.labels import HAS_PORTIONS
from tiffin.model import EVENING, MIDDAY, MORNING, Tables
from tiffin.operators.allergens import BLOCKED_COUNT, IS_BLOCKED, with_blocked_dishes
from tiffin.plans.joins import skew_join, scalar
from tiffin.plans.ordering import with_row_number, sequenced
from tiffin.session import map_concurrently
from tiffin.sources.scratch import materialize

# Pseudo-count of orders used to smooth each customer's history towards overall popularity.
PRIOR_ORDERS = 20

SLOT_SHARES = {
    "morning_share": MORNING,
    "midday_share": MIDDAY,
    "evening_share": EVENING,
}
SEEDS = (1, 2, 3)

# Maximum number of rows added to the k-means input by replicating frequent points.
SEEDING_ROWS = 20_000


def rank_safe_menus(tables: Tables, cut_off: dt.date, top_k: int = 5) -> DataFrame:
    """Return each customer's top safe dishes. `score` is the dish's smoothed share of their orders before `cut_off`.

    Dishes that a customer never ordered rank by popularity alone. Limiting the candidates to their previously ordered
    dishes and the most popular safe dishes therefore still gives the exact top k.
    """
    past_orders = (
        tables["meal_orders"]
        .filter(HAS_PORTIONS)
        .filter(f"ordered_at < timestamp_ntz'{cut_off}'")
    )
    past_orders = skew_join(past_orders, tables["menus"], "menu_id", "left_semi")
    counts = materialize(
        past_orders.groupBy("user_id", "menu_id").agg(F.count("*").alias("orders")),
        "tastes",
    )
    dish_totals = counts.groupBy("menu_id").agg(F.sum("orders").alias("sold"))
    sales = (
        tables["menus"]
        .select("menu_id")
        .join(dish_totals, "menu_id", "left")
        .fillna(0, ["sold"])
    )
    ranked = with_row_number(sequenced(sales, [F.desc("sold"), "menu_id"]), [], "place")
    ranked = materialize(
        ranked.withColumn(
            "popularity", F.try_divide("sold", scalar(counts, "sum(orders)"))
        ),
        "chart",
    )

    customers = (
        skew_join(counts, ranked.select("menu_id", "place"), "menu_id", "inner")
        .groupBy("user_id")
        .agg(
            F.sum("orders").alias("total"),
            F.expr("map_from_entries(collect_list(struct(place, orders))) as history"),
        )
    )
    candidate_ranks = (
        f"array_union(map_keys(history), sequence(1L, {top_k} + {BLOCKED_COUNT}))"
    )
    candidates = (
        with_blocked_dishes(customers, tables)
        .selectExpr("*", f"explode({candidate_ranks}) as place")
        .selectExpr(
            "user_id",
            "total",
            "blocked",
            "place",
            "coalesce(history[place], 0) as orders",
        )
    )
    rank_window = Window.partitionBy("user_id").orderBy(F.desc("score"), "menu_id")
    return (
        skew_join(candidates, ranked, "place", "inner")
        .filter(f"not {IS_BLOCKED}")
        .withColumn(
            "score",
            F.expr(
                f"(orders + {PRIOR_ORDERS} * popularity) / (total + {PRIOR_ORDERS})"
            ),
        )
        .withColumn("pick_rank", F.row_number().over(rank_window))
        .filter(f"pick_rank <= {top_k}")
        .selectExpr("user_id", "bigint(pick_rank) as pick_rank", "menu_id", "score")
    )


def _build_weighted_points(customers: DataFrame, num_customers: int) -> DataFrame:
    """Aggregate customers into distinct slot-share points, weighted by customer count.

    K-means initialisation ignores weights, which would bias the initial centres towards rare points. To compensate,
    frequent points are replicated in proportion to their weight, which is split evenly among the copies.
    """
    copies = (
        f"int(least(count, ceil(count / {num_customers} * {SEEDING_ROWS}))) as copies"
    )
    points = (
        customers.groupBy(*SLOT_SHARES)
        .count()
        .selectExpr("*", copies)
        .sortWithinPartitions(*SLOT_SHARES)
    )
    return points.selectExpr(
        *SLOT_SHARES, "explode(array_repeat(count / copies, copies)) as weight"
    )


def segment_users(
    orders: DataFrame, num_segments: int = 4, min_orders: int = 5
) -> DataFrame:
    """Cluster customers by their share of orders in each meal slot, using the lowest-cost of several k-means runs."""
    shares = (
        F.expr(f"count_if(slot = '{slot}') / count(*) as {name}")
        for name, slot in SLOT_SHARES.items()
    )
    customers = (
        orders.filter(HAS_PORTIONS)
        .withColumn("slot", F.lower("slot"))
        .filter(F.col("slot").isin(*SLOT_SHARES.values()))
        .groupBy("user_id")
        .agg(F.count("*").alias("orders"), *shares)
        .filter(f"orders >= {min_orders}")
    )
    customers = materialize(customers.drop("orders"), "shares")
    num_customers = customers.count()
    if not num_customers:
        return customers.withColumn("segment", F.lit(0))
    features = array_to_vector(F.array(*SLOT_SHARES))
    points = materialize(
        _build_weighted_points(customers, num_customers), "points"
    ).withColumn("features", features)

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, seed=seed, weightCol="weight", maxIter=100, tol=1e-6
        ).fit(points)

    best_model = min(
        map_concurrently(fit, SEEDS).values(),
        key=lambda model: model.summary.trainingCost,
    )
    segmented = best_model.transform(customers.withColumn("features", features))
    return segmented.selectExpr(*customers.columns, "prediction as segment")
