"""Models beat their baselines on held-out data, cover the expected rows, and leak no data from after the cut-off."""

import datetime as dt
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.canteen import make_timestamp, rows
from tests.support import (
    run_duckdb_query,
    read_tables,
    collect_sorted_rows,
    write_tables,
)
from tiffin.jobs.specs import read_sql_spec
from tiffin.learning import allergen_tags, demand, risks, synonyms, tastes
from tiffin.operators.stock import ingredient_demand
from tiffin.sources.releases import load_tables

CUT_OFF = dt.date(2024, 1, 1)


def assert_ranks_well(scores, labels, min_auc):
    """Assert that scores are in [0, 1] and, given enough samples of each class, ROC AUC is at least `min_auc`."""
    scores = pd.Series(scores, dtype=float)
    labels = np.array(labels, dtype=bool)
    assert scores.between(0, 1).all()
    positives = labels.sum()
    negatives = (~labels).sum()
    if min(positives, negatives) >= 100:
        assert (
            scores.rank()[labels].mean() - (positives + 1) / 2
        ) / negatives >= min_auc


@pytest.mark.job("forecast_ingredient_demand")
def test_forecast_beats_trailing_mean_baseline(run):
    history = defaultdict(Counter)
    for day, stock_id, _, amount, *_ in run_duckdb_query(
        run.input_dir, read_sql_spec("ingredient_demand")
    ).fetchall():
        history[stock_id][(day - CUT_OFF).days] = amount
    expected = [
        (
            stock_id,
            CUT_OFF + dt.timedelta(horizon),
            sum(series[-lag] for lag in range(1, 29)) / 28,
            series[horizon],
        )
        for stock_id, series in sorted(history.items())
        for horizon in range(14)
        if min(series) < 0
    ]
    assert collect_sorted_rows(run.result.drop("forecast")) == expected
    pdf = run.result.toPandas()
    assert (np.isfinite(pdf.forecast) & (pdf.forecast >= 0)).all()
    if run.before["schedules"].count() >= 10_000:
        assert (pdf.forecast - pdf.actual).abs().sum() <= 0.9 * (
            pdf.baseline - pdf.actual
        ).abs().sum()


def test_forecast_includes_ingredients_without_recent_demand(spark):
    daily_demand = [
        (CUT_OFF - dt.timedelta(age), 1 + (age > 600), 100, 1) for age in range(1, 700)
    ]
    history = spark.createDataFrame(
        daily_demand, "delivery_date date, stock_id long, demand long, meals long"
    )
    min_forecast = dict(
        collect_sorted_rows(
            demand.forecast_demand(history, CUT_OFF).groupBy("stock_id").min("forecast")
        )
    )
    assert 0 < min_forecast[2] < 1 and 99 < min_forecast[1] < 100


@pytest.mark.job("plan_purchases")
def test_purchases_are_minimum_needed_to_cover_forecast(run):
    stock = {row["stock_id"]: row for row in read_tables(run.input_dir)["stock"]}
    balances = {}
    for stock_id, _, unit, opening, forecast, to_buy, closing in collect_sorted_rows(
        run.result
    ):
        pack_size = 1000 if unit == "kg" else 1
        item = stock[stock_id]
        assert (unit, opening) == (
            item["unit"],
            item["quantity"] * pack_size + item["loose_grams"] * (unit == "kg"),
        )
        balances[stock_id] = (
            balances.get(stock_id, opening) + to_buy * pack_size - forecast
        )
        assert closing == pytest.approx(balances[stock_id], abs=1e-3)
        assert closing >= -1e-3 and (
            to_buy == 0 or (to_buy > 0 and closing < pack_size)
        )


@pytest.mark.job("rank_safe_menus")
def test_recommendations_are_allergen_safe_and_beat_popularity_baseline(run):
    tables = read_tables(run.input_dir)
    dishes = {dish["menu_id"] for dish in tables["menus"]}
    unsafe = {
        row[:2]
        for row in run_duckdb_query(
            run.input_dir, read_sql_spec("allergen_conflicts")
        ).fetchall()
    }
    train, holdout = Counter(), Counter()
    for order in tables["meal_orders"]:
        if order["portions"] >= 1 and order["menu_id"] in dishes:
            (train if order["ordered_at"].date() < CUT_OFF else holdout)[
                order["user_id"], order["menu_id"]
            ] += 1
    order_counts = Counter(menu_id for _, menu_id in train.elements())
    ranking = sorted(dishes, key=lambda menu_id: (-order_counts[menu_id], menu_id))
    baseline = {
        user: [dish for dish in ranking if (user, dish) not in unsafe][:5]
        for user in {u for u, _ in train}
    }

    actual = collect_sorted_rows(run.result)
    assert [row[:2] for row in actual] == sorted(
        (user, n + 1) for user in baseline for n in range(len(baseline[user]))
    )
    recommendations = {(user, dish) for user, _, dish, _ in actual}
    assert len(recommendations) == len(actual) and not recommendations & unsafe
    assert all(a[3] >= b[3] for a, b in zip(actual, actual[1:]) if a[0] == b[0])
    if holdout.total() >= 1000:
        baseline_hits = sum(
            holdout[user, dish] for user in baseline for dish in baseline[user]
        )
        assert sum(holdout[pair] for pair in recommendations) >= 1.3 * baseline_hits


@pytest.mark.job("predict_lapse")
def test_lapse_predictions_meet_auc_threshold(run):
    expected = run_duckdb_query(
        run.input_dir,
        """select user_id, count(*) filter (age between 1 and 28) as recent, min(age) filter (age > 0),
                  count(*) filter (age between -13 and 0) = 0
           from (select user_id, date '2024-01-01' - ordered_at::date as age from meal_orders where portions >= 1)
           group by user_id having recent > 0 order by user_id""",
    )
    assert (
        collect_sorted_rows(run.result.drop("lapse_probability")) == expected.fetchall()
    )
    pdf = run.result.toPandas()
    assert_ranks_well(pdf.lapse_probability, pdf.lapsed, 0.8)


@pytest.mark.job("predict_unconfirmed_deliveries")
def test_unconfirmed_delivery_predictions_meet_auc_threshold(run):
    expected = run_duckdb_query(
        run.input_dir,
        f"""select delivery_id, courier_id, delivery_date, not delivered from ({read_sql_spec("trips")})
            where delivery_date between '2024-01-01' and '2024-01-13' order by delivery_id""",
    )
    assert collect_sorted_rows(run.result.drop("risk")) == expected.fetchall()
    pdf = run.result.toPandas()
    assert_ranks_well(pdf.risk, pdf.unconfirmed, 0.65)


def test_models_do_not_leak_future_data(spark, sample_dir):
    def collect_predictions(tables):
        return [
            collect_sorted_rows(
                demand.forecast_demand(ingredient_demand(tables), CUT_OFF).drop(
                    "actual"
                )
            ),
            collect_sorted_rows(tastes.rank_safe_menus(tables, CUT_OFF)),
            collect_sorted_rows(
                risks.predict_lapse(tables["meal_orders"], CUT_OFF).drop("lapsed")
            ),
            collect_sorted_rows(
                risks.predict_unconfirmed(tables, CUT_OFF, dt.date(2024, 1, 13)).drop(
                    "unconfirmed"
                )
            ),
        ]

    tables = dict(load_tables(spark, sample_dir))
    future_orders = tables["meal_orders"].where(F.to_date("ordered_at") >= CUT_OFF)
    is_future = F.col("delivery_date") >= CUT_OFF
    past_schedules = (
        tables["schedules"]
        .where(~is_future)
        .join(future_orders, "order_id", "left_anti")
    )
    tables["schedules"] = past_schedules.unionByName(
        tables["schedules"].where(is_future)
    )
    deliveries = tables["deliveries"].join(
        tables["schedules"].select("schedule_id", "delivery_date"), "schedule_id"
    )
    perturbed_tables = {
        "meal_orders": tables["meal_orders"].exceptAll(future_orders).repartition(5),
        "deliveries": deliveries.withColumn(
            "status", F.when(is_future, "lost").otherwise(F.col("status"))
        ),
    }
    assert collect_predictions(tables | perturbed_tables) == collect_predictions(tables)


@pytest.mark.job("segment_users")
def test_segments_are_compact_and_converged(run):
    shares = ", ".join(
        f"count(*) filter (lower(slot) = '{slot}') / count(*)"
        for slot in ("pagi", "siang", "malam")
    )
    expected = run_duckdb_query(
        run.input_dir,
        f"""select user_id, {shares} from meal_orders where portions >= 1 and lower(slot) in ('pagi', 'siang', 'malam')
            group by user_id having count(*) >= 5 order by user_id""",
    )
    assert collect_sorted_rows(run.result.drop("segment")) == expected.fetchall()
    assert_well_segmented(run.result)


def test_segmentation_weights_order_patterns_by_user_count(spark):
    common = [(10, 5, 5)] * 2000 + [(12, 4, 4)] * 2000 + [(10, 8, 2)] * 2000
    outliers = [
        (morning, midday, 6 - morning - midday)
        for morning in range(7)
        for midday in range(7 - morning)
    ]
    patterns = spark.createDataFrame(
        enumerate(map(list, common + outliers)), "user_id long, times array<int>"
    )
    slots = "flatten(zip_with(array('pagi', 'siang', 'malam'), times, (slot, n) -> array_repeat(slot, n)))"
    assert_well_segmented(
        tastes.segment_users(
            patterns.selectExpr("user_id", f"explode({slots}) slot", "1 portions")
        )
    )


def assert_well_segmented(segments):
    pdf = segments.toPandas()
    points = pdf[list(tastes.SLOT_SHARES)]
    if len(points.drop_duplicates()) >= 20:
        assert set(pdf.segment) == {0, 1, 2, 3}
        centroids = points.groupby(pdf.segment).mean().to_numpy()
        distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
        assigned_distances = distances[pdf.index, pdf.segment]
        assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.98
        assert (
            assigned_distances.sum()
            <= ((points - points.mean()) ** 2).to_numpy().sum() / 2
        )


def test_masked_allergen_tags_are_recovered(spark, sample_dir):
    tables = dict(load_tables(spark, sample_dir))
    holdout = set(
        collect_sorted_rows(
            allergen_tags.extract_dish_tags(tables["menus"].where("menu_id % 4 = 0"))
        )
    )
    masked = tables["menus"].withColumn(
        "allergen_category", F.expr("if(menu_id % 4 = 0, null, allergen_category)")
    )
    suggested = collect_sorted_rows(
        allergen_tags.suggest_tags(tables | {"menus": masked}),
        "menu_id",
        "suggested_category",
    )
    suggested = {pair for pair in suggested if pair[0] in dict(holdout)}
    assert len(suggested & holdout) >= 0.8 * len(holdout)
    # Only a dish's main allergen is tagged, so a category that appears as a word in its ingredients is also correct.
    tokens = {
        key: re.findall(r"\w+", text.lower())
        for key, text in collect_sorted_rows(tables["menus"], "menu_id", "ingredients")
    }
    correct = {
        (dish, tag)
        for dish, tag in suggested
        if (dish, tag) in holdout or tag in tokens[dish]
    }
    assert len(correct) >= 0.95 * len(suggested)


@pytest.fixture(scope="module")
def avoiders(spark, tmp_path_factory):
    """Return synthetic tables where users allergic to "soy" or "kedelai" avoid soy dishes and untagged dish 20."""
    rng = random.Random(2)
    allergies = (
        ["soy"] * 40
        + ["kedelai"] * 40
        + ["Fish"] * 20
        + ["milk"] * 6
        + ["pollen"] * 30
        + ["fish (mild)"] * 5
    )
    allergies += [
        " SOY",
        "soyy",
        "reacts to fjsh",
        "soy and fish",
        "Crème",
        "crème",
        "Tuna",
        "tuna",
        "tuna ",
        "?",
    ]
    dishes = (
        [("soy", "tofu, rice")] * 4
        + [("fish", "tuna, rice")] * 4
        + [("dairy", "paneer, rice")] * 4
    )
    menus = dict(enumerate(dishes)) | {
        20: (None, "house sauce, rice"),
        21: (None, "rice"),
        22: ("", "tuna, kale"),
    }
    avoided = dict.fromkeys(("soy", "kedelai"), {0, 1, 2, 3, 20}) | {
        "Fish": {4, 5, 6, 7, 22}
    }
    orders = [
        (user_id, menu_id)
        for user_id, allergy_text in enumerate(allergies + [None] * 150)
        for menu_id in rng.sample(
            sorted(menus.keys() - avoided.get(allergy_text, set())), 5
        )
    ]
    tables = {
        "menus": rows(
            "menus",
            *((menu_id, "dish", 1, 1, *dish) for menu_id, dish in menus.items()),
        ),
        "allergies": rows(
            "allergies",
            *((user_id, user_id, text) for user_id, text in enumerate(allergies)),
        ),
        "meal_orders": rows(
            "meal_orders",
            *(
                (n, *pair, "pagi", 1, make_timestamp("05:00"), 1)
                for n, pair in enumerate(orders)
            ),
        ),
    }
    return load_tables(spark, write_tables(tmp_path_factory.mktemp("avoiders"), tables))


def test_tags_are_suggested_from_avoidance_and_from_ingredients(avoiders):
    assert collect_sorted_rows(
        allergen_tags.suggest_tags(avoiders), "menu_id", "suggested_category"
    ) == [(20, "soy"), (22, "fish")]


def test_allergy_synonyms_are_grouped_by_allergen(avoiders):
    actual = collect_sorted_rows(
        synonyms.learn_synonyms(avoiders),
        "allergen",
        "allergy_text",
        "evidence",
        "missed_dishes",
    )
    groups = defaultdict(set)
    for allergen, allergy_text, *_ in actual:
        groups[allergen].add(allergy_text)
    assert groups == {
        "soy": {"soy", " soy", "soyy", "kedelai", "soy and fish"},
        "fish": {
            "fish",
            "fish (mild)",
            "reacts to fjsh",
            "soy and fish",
            "tuna",
            "tuna ",
        },
        "dairy": {"milk"},
        "pollen": {"pollen"},
        "creme": {"crème", "crème"},
        "": {"?"},
    }
    assert {
        ("soy", "kedelai", "AVOIDANCE", 4),
        ("fish", "tuna", "INGREDIENT", 0),
    } <= set(actual)


def test_allergen_family_maps_to_each_category_and_blocked_dishes_are_not_evidence(
    spark, tmp_path
):
    dishes = (
        [("peanut", "peanut")] * 3
        + [("tree nut", "cashew")] * 2
        + [("tree nut", "walnut")]
    )
    dishes += [("soy", "edamame")] * 3 + [("dairy", "paneer")] * 3
    allergies = ["nut"] * 40 + ["dama"] * 40 + ["milk"] * 5 + ["pollen"] * 80
    orders = [
        (user, dish)
        for user, text in enumerate(allergies)
        for dish in range(12)
        if text not in dishes[dish][1]
    ]
    tables = {
        "menus": rows(
            "menus",
            *((menu_id, "dish", 1, 1, *dish) for menu_id, dish in enumerate(dishes)),
        ),
        "allergies": rows(
            "allergies",
            *((user_id, user_id, text) for user_id, text in enumerate(allergies)),
        ),
        "meal_orders": rows(
            "meal_orders",
            *(
                (n, *pair, "pagi", 1, make_timestamp("05:00"), 1)
                for n, pair in enumerate(orders)
            ),
        ),
    }
    result = synonyms.learn_synonyms(
        load_tables(spark, write_tables(tmp_path, tables)), glossary={}
    )
    matched = collect_sorted_rows(
        result.where("evidence != 'NONE'"), "allergy_text", "allergen", "missed_dishes"
    )
    assert matched == [("nut", "peanut", 0), ("nut", "tree nut", 2)]


@pytest.mark.job("learn_allergy_synonyms")
def test_every_allergy_text_has_a_synonym_group(run):
    allergy_texts = run_duckdb_query(
        run.input_dir, "select distinct lower(allergy) from allergies"
    ).fetchall()
    assert set(collect_sorted_rows(run.result, "allergy_text")) == set(allergy_texts)
    assert run.result.where("allergen is null or missed_dishes < 0").isEmpty()


@pytest.mark.job("suggest_allergen_tags")
def test_only_untagged_dishes_get_suggestions(run):
    assert run.result.join(
        run.before["menus"].where("allergen_category != ''"), "menu_id"
    ).isEmpty()
    assert run.result.where("confidence not between 0.5 and 1").isEmpty()
