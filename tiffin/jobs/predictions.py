"""Jobs for machine learning and forecasting.

Jobs with an `as_of` date train only on earlier data. If the tables extend past that date, the result includes the
actual outcome next to the prediction, so that every run is also a backtest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tiffin.learning import allergen_tags, demand, risks, synonyms, tastes
from tiffin.operators import stock
from tiffin.sources.releases import load_tables

DEFAULT_CUT_OFF = dt.date(2024, 1, 1)


def forecast_ingredient_demand(
    spark: SparkSession, input_dir: str, as_of: dt.date = DEFAULT_CUT_OFF
) -> DataFrame:
    """Forecast each ingredient's daily demand over a two-week horizon, for purchasing."""
    return demand.forecast_demand(
        stock.ingredient_demand(load_tables(spark, input_dir)), as_of
    )


def plan_purchases(
    spark: SparkSession, input_dir: str, as_of: dt.date = DEFAULT_CUT_OFF
) -> DataFrame:
    """Compute the whole kilograms or pieces to buy per ingredient and date so that stock covers the forecast."""
    forecasts = forecast_ingredient_demand(spark, input_dir, as_of)
    return demand.plan_purchases(forecasts, load_tables(spark, input_dir)["stock"])


def rank_safe_menus(
    spark: SparkSession, input_dir: str, as_of: dt.date = DEFAULT_CUT_OFF
) -> DataFrame:
    """Recommend the five allergen-free dishes that each customer is most likely to order."""
    return tastes.rank_safe_menus(load_tables(spark, input_dir), as_of)


def predict_lapse(
    spark: SparkSession, input_dir: str, as_of: dt.date = DEFAULT_CUT_OFF
) -> DataFrame:
    """Predict each active customer's probability of churn, defined as no orders in the next two weeks."""
    return risks.predict_lapse(load_tables(spark, input_dir)["meal_orders"], as_of)


def predict_unconfirmed_deliveries(
    spark: SparkSession, input_dir: str, as_of: dt.date = DEFAULT_CUT_OFF
) -> DataFrame:
    """Predict the risk that each delivery in the next 13 days stays unconfirmed, blocking its receipt and courier."""
    return risks.predict_unconfirmed(
        load_tables(spark, input_dir), as_of, as_of + dt.timedelta(days=12)
    )


def segment_users(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster regular customers into four segments by the meal slots that they order."""
    return tastes.segment_users(load_tables(spark, input_dir)["meal_orders"])


def suggest_allergen_tags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Suggest categories for untagged dishes, based on their ingredients and on what allergic customers avoid."""
    return allergen_tags.suggest_tags(load_tables(spark, input_dir))


def learn_allergy_synonyms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group allergy terms by the allergen they refer to, and count the dishes that each currently fails to match."""
    return synonyms.learn_synonyms(load_tables(spark, input_dir))
