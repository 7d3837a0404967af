"""Daily meal plans: the cheapest three distinct allergen-safe dishes that together meet a calorie target.

Users with the same blocked dishes share one search, which covers all their targets. The search is a dynamic program
over calorie totals, so its cost scales with dishes times distinct totals rather than the number of triples.
"""

from __future__ import annotations

import json
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.nutrition import TOLERANCE_KCAL
from tiffin.model import Tables
from tiffin.operators.allergens import with_blocked_dishes
from tiffin.operators.menus import subscribers_with_target
from tiffin.plans.joins import skew_join, repartition_across_cores
from tiffin.session import get_target_parallelism
from tiffin.sources.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHARDS_PER_PARTITION = 4

# Targets are grouped into buckets of this many kcal, which bounds the number of targets per search.
TARGET_SPAN = 4096

_PLAN_SCHEMA = "diet string, target_kcal bigint, plan_price bigint, plan_kcal bigint, menu_ids array<bigint>"
_INFINITE_COST = np.iinfo(np.int64).max // 4


class _Catalogue:
    """Dishes sorted by id, with precomputed calorie totals for their combinations.

    `singles` and `doubles` hold the distinct totals of one and two dishes. `single_of` maps a dish to its index in
    `singles`, and `double_of` maps a (dish, single total) pair to its index in `doubles`. `totals` holds the sum of
    every (dish, double total) pair in ascending order, and `by_total` holds the flat index of each entry's pair.
    """

    def __init__(self, dishes: pd.DataFrame):
        dishes = dishes.sort_values("menu_id")
        self.ids, self.kcal, self.price = (
            dishes[name].to_numpy(np.int64) for name in ("menu_id", "kcal", "price")
        )
        self.singles, self.single_of = np.unique(self.kcal, return_inverse=True)
        self.doubles, self.double_of = np.unique(
            np.add.outer(self.kcal, self.singles), return_inverse=True
        )
        triple_totals = np.add.outer(self.kcal, self.doubles).ravel()
        self.by_total = np.argsort(triple_totals, kind="stable")
        self.totals = triple_totals[self.by_total]

    def cheapest_plans(self, blocked_bitmap: dict[int, int], targets: np.ndarray):
        """Yield `(target, price, kcal, menu_ids)` for each target that can be met without dishes in `blocked_bitmap`.

        `one_dish_cost[i, t]` and `two_dish_cost[i, t]` are the lowest prices of one and two dishes with last dish `i`
        and total `t`. `three_dish_cost` adds the third dish and is sorted like `totals`, so a target maps to a slice.
        """
        is_blocked = [
            blocked_bitmap.get(menu_id >> 6, 0) >> (menu_id & 63) & 1
            for menu_id in self.ids.tolist()
        ]
        price = np.where(is_blocked, _INFINITE_COST, self.price)[:, None]
        dish_idx = np.arange(len(price))[:, None]
        one_dish_cost = np.full((len(price), len(self.singles)), _INFINITE_COST)
        one_dish_cost[dish_idx, self.single_of[:, None]] = price
        two_dish_cost = np.full((len(price), len(self.doubles)), _INFINITE_COST)
        two_dish_cost[dish_idx, self.double_of.reshape(one_dish_cost.shape)] = (
            _prefix_min_cost(one_dish_cost) + price
        )
        three_dish_cost = (_prefix_min_cost(two_dish_cost) + price).ravel()[
            self.by_total
        ]

        starts = np.searchsorted(self.totals, targets - TOLERANCE_KCAL, "left")
        ends = np.searchsorted(self.totals, targets, "right")
        for target, start, end in zip(targets, starts, ends):
            if start == end:
                continue
            best_idx = start + three_dish_cost[start:end].argmin()
            if three_dish_cost[best_idx] < _INFINITE_COST // 2:
                third, double_idx = divmod(self.by_total[best_idx], len(self.doubles))
                second = two_dish_cost[:third, double_idx].argmin()
                single_idx = np.searchsorted(
                    self.singles, self.doubles[double_idx] - self.kcal[second]
                )
                first = one_dish_cost[:second, single_idx].argmin()
                yield target, three_dish_cost[best_idx], self.totals[
                    best_idx
                ], self.ids[[first, second, third]]


def _prefix_min_cost(costs: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix minimum of `costs`: row i has the lowest cost per total using dishes before i."""
    return np.vstack(
        [np.full_like(costs[:1], _INFINITE_COST), np.minimum.accumulate(costs[:-1])]
    )


def _plan_shard(diets: pd.DataFrame, dishes: pd.DataFrame) -> pd.DataFrame:
    plans = []
    if len(diets) and len(dishes) >= 3:
        catalogue = _Catalogue(dishes)
        for row in diets.itertuples():
            blocked_bitmap = {
                int(word): bits for word, bits in json.loads(row.diet).items()
            }
            plans += [
                (row.diet, *plan)
                for plan in catalogue.cheapest_plans(blocked_bitmap, row.targets)
            ]
    return pd.DataFrame(
        plans, columns=["diet", "target_kcal", "plan_price", "plan_kcal", "menu_ids"]
    )


def plan_safe_day(tables: Tables) -> DataFrame:
    """For each subscriber with a target, return the cheapest plan at most `TOLERANCE_KCAL` below it, or nulls."""
    users = with_blocked_dishes(subscribers_with_target(tables), tables)
    users = materialize(
        users.withColumn("diet", F.to_json("blocked")).drop("blocked"), "diets"
    )
    num_shards = get_target_parallelism(users.sparkSession) * SHARDS_PER_PARTITION
    diets = (
        users.groupBy("diet", F.expr(f"target_kcal div {TARGET_SPAN} as span"))
        .agg(F.collect_set("target_kcal").alias("targets"))
        .withColumn("shard", F.expr(f"int(pmod(xxhash64(diet, span), {num_shards}))"))
    )
    dishes = tables["menus"].selectExpr(
        "menu_id", "kcal", "price", f"explode(sequence(0, {num_shards - 1})) as shard"
    )
    cogrouped = (
        repartition_across_cores(diets, "shard")
        .groupBy("shard")
        .cogroup(repartition_across_cores(dishes, "shard").groupBy("shard"))
    )
    return skew_join(
        users,
        cogrouped.applyInPandas(_plan_shard, _PLAN_SCHEMA),
        ["diet", "target_kcal"],
    ).drop("diet")
