"""Forecast ingredient demand as the typical meal volume for a weekday times the ingredient's usage rate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.stock import GRAMS_PER_KG, IS_WEIGHED, balance
from tiffin.plans.joins import skew_join, scalar
from tiffin.sources.scratch import materialize

BASELINE_DAYS = 28

# Recency weight before decay. Weights are integers, which keeps sums exact, and have a minimum of 1.
_FULL_WEIGHT = 1024


def forecast_demand(
    demand: DataFrame, cut_off: dt.date, horizon: int = 14, half_life: int = 56
) -> DataFrame:
    """Forecast `horizon` days starting at `cut_off`, alongside a flat `baseline` and the `actual` demand, if known.

    Weekly seasonality is pooled across all ingredients to reduce noise, and uses the median to be robust to holidays.
    An ingredient's usage rate is the average of its mean daily rate, which keeps rare ingredients above zero, and its
    median daily rate, which limits the effect of bulk orders. All earlier dates contribute, with weights that decay
    exponentially with a half-life of `half_life` days.
    """
    demand = materialize(
        demand.withColumn("age", F.datediff(F.lit(cut_off), "delivery_date")), "demand"
    )
    history = demand.filter("age > 0")
    weight = F.expr(
        f"greatest(bigint({_FULL_WEIGHT} * pow(0.5, age / {half_life})), 1)"
    )
    volumes = (
        history.groupBy("age")
        .agg(F.sum("meals").alias("volume"))
        .withColumn("weight", weight)
    )
    median_volume = F.expr("percentile(volume, 0.5, weight) as usual_volume")
    seasonality = volumes.groupBy(F.expr("pmod(-age, 7) as weekday")).agg(median_volume)

    daily_demand = skew_join(history, volumes, "age")
    totals = daily_demand.groupBy("stock_id").agg(
        F.expr(
            f"sum(if(age <= {BASELINE_DAYS}, demand, 0)) / {BASELINE_DAYS} as baseline"
        ),
        (
            F.expr("sum(demand * weight)") / scalar(volumes, "sum(volume * weight)")
        ).alias("mean_rate"),
        (scalar(volumes, "sum(weight)") - F.sum("weight")).alias("unused_weight"),
    )
    rates = daily_demand.selectExpr("stock_id", "demand / volume as rate", "weight")
    rates = rates.union(totals.selectExpr("stock_id", "0D", "unused_weight"))
    medians = rates.groupBy("stock_id").agg(
        F.expr("percentile(rate, 0.5, weight) as median_rate")
    )
    ingredients = totals.join(medians, "stock_id").withColumn(
        "rate", F.expr("(mean_rate + median_rate) / 2")
    )
    future = ingredients.selectExpr(
        "stock_id", "baseline", "rate", f"explode(sequence(0, {horizon - 1})) as ahead"
    )
    future = future.withColumns(
        {
            "delivery_date": F.date_add(F.lit(cut_off), "ahead"),
            "weekday": F.expr("ahead % 7"),
        }
    )
    return (
        skew_join(future, seasonality, "weekday")
        .join(demand, ["stock_id", "delivery_date"], "left")
        .withColumn("forecast", F.expr("greatest(rate * usual_volume, 0D)"))
        .selectExpr(
            "stock_id",
            "delivery_date",
            "forecast",
            "baseline",
            "coalesce(demand, 0) as actual",
        )
    )


def plan_purchases(forecasts: DataFrame, stock: DataFrame) -> DataFrame:
    """Compute `to_buy`, the minimum whole kilograms or pieces that cover the forecast, per ingredient and date.

    Forecasts are non-negative, so cumulative purchases equal the cumulative shortfall, rounded up. Any surplus carries
    over to the next date.
    """
    date_window = "over (partition by stock_id order by delivery_date)"
    pack_size = F.expr(f"if({IS_WEIGHED}, {GRAMS_PER_KG}, 1) as pack")
    return (
        forecasts.join(
            stock.select(
                "stock_id", "unit", balance().alias("opening_balance"), pack_size
            ),
            "stock_id",
        )
        .withColumn(
            "shortfall", F.expr(f"sum(forecast) {date_window} - opening_balance")
        )
        .withColumn("bought", F.expr("greatest(ceil(shortfall / pack), 0)"))
        .selectExpr(
            "stock_id",
            "delivery_date",
            "unit",
            "opening_balance",
            "forecast",
            f"bought - lag(bought, 1, 0) {date_window} as to_buy",
            "bought * pack - shortfall as closing_balance",
        )
    )
