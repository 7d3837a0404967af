"""Market basket analysis of dishes ordered together. A basket is the set of one user's dishes on one delivery date."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.labels import HAS_PORTIONS
from tiffin.model import Tables
from tiffin.operators.trips import scheduled_orders
from tiffin.plans.joins import skew_join, scalar
from tiffin.sources.scratch import materialize

BASKET_KEYS = ["user_id", "delivery_date"]

# Maximum number of baskets a task puts into one matrix; counts up to this size are exact in float32.
BASKETS_PER_MATRIX = 4096


def _count_cooccurrences(baskets: DataFrame) -> DataFrame:
    """Count the baskets that contain each pair of dishes. The `dishes` arrays must be non-empty.

    Each task multiplies a basket-by-dish incidence matrix with its transpose to avoid exploding baskets into pairs.
    """

    def count_pairs(batches):
        for batch in batches:
            for start in range(0, len(batch), BASKETS_PER_MATRIX):
                chunk = (
                    batch["dishes"].iloc[start : start + BASKETS_PER_MATRIX].tolist()
                )
                menu_ids, column_indices = np.unique(
                    np.concatenate(chunk), return_inverse=True
                )
                incidence = np.zeros((len(chunk), len(menu_ids)), np.float32)
                incidence[
                    np.repeat(np.arange(len(chunk)), [len(basket) for basket in chunk]),
                    column_indices,
                ] = 1
                counts = np.triu(incidence.T @ incidence, 1)
                a, b = counts.nonzero()
                yield pd.DataFrame(
                    {
                        "menu_id_a": menu_ids[a],
                        "menu_id_b": menu_ids[b],
                        "baskets": counts[a, b].astype(int),
                    }
                )

    partial_counts = baskets.select("dishes").mapInPandas(
        count_pairs, "menu_id_a bigint, menu_id_b bigint, baskets bigint"
    )
    return partial_counts.groupBy("menu_id_a", "menu_id_b").agg(
        F.sum("baskets").alias("baskets")
    )


def dish_pairs(tables: Tables, min_baskets: int = 3) -> DataFrame:
    """Return dish pairs that co-occur in at least `min_baskets` baskets, with their lift.

    Dishes below this minimum support cannot form such a pair and are pruned first, so rare dish ids cannot inflate
    the baskets of a high-volume user.
    """
    basket_items = materialize(
        scheduled_orders(tables)
        .where(HAS_PORTIONS)
        .select(*BASKET_KEYS, "menu_id")
        .distinct(),
        "held",
    )
    frequent_dishes = materialize(
        basket_items.groupBy("menu_id").count().where(f"count >= {min_baskets}"),
        "dishes",
    )
    baskets = (
        skew_join(basket_items, frequent_dishes, "menu_id", "left_semi")
        .repartition(*BASKET_KEYS)
        .groupBy(*BASKET_KEYS)
    )
    baskets = baskets.agg(F.collect_list("menu_id").alias("dishes")).where(
        "size(dishes) > 1"
    )
    pairs = _count_cooccurrences(baskets).where(f"baskets >= {min_baskets}")
    for side in "ab":
        pairs = skew_join(
            pairs,
            frequent_dishes.toDF(f"menu_id_{side}", f"baskets_{side}"),
            f"menu_id_{side}",
        )
    total_baskets = scalar(basket_items.select(*BASKET_KEYS).distinct(), "count(*)")
    return pairs.withColumn(
        "lift",
        F.expr("double(baskets)")
        * total_baskets
        / F.expr("double(baskets_a) * baskets_b"),
    )
