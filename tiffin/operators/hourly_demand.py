"""Incrementally aggregate order demand by clock hour and dish."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.clock import hour_start
from tiffin.functions.labels import HAS_PORTIONS
from tiffin.model import Changes, Tables
from tiffin.operators.allergens import with_allergic_flag
from tiffin.operators.logs import filter_unprocessed
from tiffin.plans.joins import skew_join

ORDER_DEMAND = "order_demand"
COUNTED_REQUESTS = "counted_requests"

_HOURLY_KEYS = ["hour_start", "menu_id"]


def add_demand(tables: Tables, requests: DataFrame) -> Changes:
    """Merge unprocessed order requests into the hourly totals of requests, portions and allergy-blocked requests."""
    valid_requests = skew_join(
        requests.filter(HAS_PORTIONS), tables["menus"], "menu_id", "left_semi"
    )
    valid_requests = valid_requests.withColumn("hour_start", hour_start("requested_at"))
    new_requests = filter_unprocessed(valid_requests, tables, COUNTED_REQUESTS)
    demand = with_allergic_flag(new_requests, tables).selectExpr(
        *_HOURLY_KEYS,
        "1L as request_count",
        "portions",
        "bigint(allergic) as allergen_requests",
    )
    if ORDER_DEMAND in tables:
        demand = demand.unionByName(
            tables[ORDER_DEMAND].join(
                valid_requests.select(*_HOURLY_KEYS).distinct(),
                _HOURLY_KEYS,
                "left_semi",
            )
        )
    totals = demand.groupBy(*_HOURLY_KEYS).agg(
        *(
            F.sum(name).alias(name)
            for name in demand.columns
            if name not in _HOURLY_KEYS
        )
    )
    return Changes(
        upsert={ORDER_DEMAND: totals},
        keys={ORDER_DEMAND: _HOURLY_KEYS},
        append={COUNTED_REQUESTS: new_requests.select("request_id")},
    )
