"""Boundary tests for the business rules, with hand-calculated expected results."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.canteen import (
    TODAY,
    TOMORROW,
    YESTERDAY,
    make_timestamp,
    make_base_tables,
    order,
    make_requests,
    rows,
    target,
    make_user,
)
from tests.support import collect_sorted_rows, write_tables
from tiffin.jobs.catalog import JOBS
from tiffin.model import IN_TRANSIT
from tiffin.operators.removals import delete_rows, rekey_rows
from tiffin.operators.updates import update_rows
from tiffin.sources.releases import load_tables


@pytest.fixture
def job(spark, tmp_path_factory):
    """Return a function that runs a job on the base test tables, with optional table overrides."""

    def run_job(name, *output_dir, **overrides):
        input_dir = write_tables(
            tmp_path_factory.mktemp("canteen"), make_base_tables(**overrides)
        )
        return JOBS[name](spark, input_dir, *map(str, output_dir))

    return run_job


def collect_ordered_values(df, *columns):
    """Collect `columns` sorted by the first column of `df`, as scalars if only one column is requested."""
    records = [row[1:] for row in collect_sorted_rows(df, df.columns[0], *columns)]
    return records if len(columns) > 1 else [value for (value,) in records]


def make_edits(*changes):
    return [
        {"edit_id": edit_id, "edited_at": make_timestamp("09:00")} | change
        for edit_id, change in enumerate(changes, 1)
    ]


def test_targets_round_half_up_and_reject_out_of_range_values(job):
    extra_users = [
        make_user(3, "l", "70", "170", 31),
        make_user(4, "l", "600", "200", 20),
        make_user(5, "p", "60", "160", -(2**63)),
    ]
    requests = (
        {"kind": "target", "user_id": user_id, "nutritionist_id": 3}
        for user_id in (1, 2, 3, 4, 5, 99)
    )
    result_df = job(
        "nutrition_targets",
        users=make_base_tables()["users"] + extra_users,
        requests=make_requests(*requests),
    )
    assert collect_ordered_values(
        result_df, "target_kcal", "protein_g", "fat_g", "carb_g"
    )[:3] == [
        (1699, Decimal("63.71"), Decimal("47.19"), Decimal("254.85")),
        (1229, Decimal("46.09"), Decimal("34.14"), Decimal("184.35")),
        (1613, Decimal("60.49"), Decimal("44.81"), Decimal("241.95")),
    ]
    assert collect_ordered_values(result_df, "reject_code")[3:] == [
        "OUT_OF_RANGE",
        "OUT_OF_RANGE",
        "INCOMPLETE_PROFILE",
    ]


@pytest.mark.parametrize(
    ("kcal", "expected"),
    [
        (601, ("DEFICIT", "151 kcal below target")),
        (600, ("ON_TARGET", "on target")),
        (300, ("ON_TARGET", "on target")),
        (299, ("SURPLUS", "151 kcal above target")),
    ],
)
def test_daily_intake_is_on_target_within_150_kcal(job, kcal, expected):
    requests = (
        {"kind": "fulfilment", "user_id": 1, "for_date": day}
        for day in (YESTERDAY, TODAY)
    )
    result_df = job(
        "daily_fulfilment", targets=[target(1, kcal)], requests=make_requests(*requests)
    )
    assert collect_ordered_values(result_df, "status", "analysis") == [
        expected,
        ("NO_INTAKE", "no meals scheduled for 2024-01-15"),
    ]


def test_conflict_when_allergy_contains_category_or_ingredients_contain_allergy(job):
    expected = {
        "No Seafood!": [2, 3],
        "sea": [],
        "almon": [2, 3, 4],
        "ch_cken": [1, 4],
        "": [1, 2, 3, 4],
    }
    allergies = rows(
        "allergies",
        *((user_id, user_id, allergy) for user_id, allergy in enumerate(expected))
    )
    expected_pairs = [
        (user_id, menu_id)
        for user_id, menu_ids in enumerate(expected.values())
        for menu_id in menu_ids
    ]
    assert (
        collect_sorted_rows(
            job("allergen_conflicts", allergies=allergies), "user_id", "menu_id"
        )
        == expected_pairs
    )


@pytest.mark.parametrize(("kcal", "dishes"), [(1699, [1, 4]), (450, [1]), (449, [])])
def test_recommendation_calorie_limit_is_inclusive(job, kcal, dishes):
    result_df = job(
        "safe_menus",
        targets=[target(1, kcal)],
        requests=make_requests({"kind": "recommend", "user_id": 1}),
    )
    assert collect_ordered_values(result_df, "menu_id") == dishes


def test_order_cutoff_is_inclusive_at_second_precision(job):
    requests = [
        order(slot="PAGI", requested_at=make_timestamp(time_str))
        for time_str in ("06:00:00", "06:00:00.900", "06:00:01")
    ]
    result_df = job(
        "quote_orders",
        requests=make_requests(
            *requests, order(slot="sore"), order(slot=None), order(2**62)
        ),
    )
    assert collect_ordered_values(result_df, "delivery_date")[:3] == [
        TODAY,
        TODAY,
        TOMORROW,
    ]
    assert collect_ordered_values(result_df, "reject_code")[3:] == [
        "INVALID_SLOT",
        "INVALID_SLOT",
        "OUT_OF_RANGE",
    ]


@pytest.mark.parametrize(("grams", "code"), [(200, None), (199, "OUT_OF_STOCK")])
def test_stock_check_accepts_exact_stock_and_dishes_without_recipes(job, grams, code):
    stock = rows("stock", (1, 4, "chicken", "kg", 0, grams))
    result_df = job(
        "check_stock", stock=stock, requests=make_requests(order(), order(menu_id=2))
    )
    assert collect_ordered_values(result_df, "reject_code") == [code, None]


def test_calorie_cap_takes_precedence_over_subscription_and_allergies(job):
    requests = make_requests(
        order(1, 2), order(5, 2), order(1, 3, user_id=2), order(3, 3, user_id=2)
    )
    expected = ["ALLERGEN", "CALORIE_CAP", "NOT_SUBSCRIBED", "CALORIE_CAP"]
    assert (
        collect_ordered_values(job("screen_orders", requests=requests), "reject_code")
        == expected
    )


def test_rejected_order_reserves_no_calories_stock_or_courier(job, spark, tmp_path):
    next_day_orders = [order(requested_at=make_timestamp("11:00"))] * 3
    result_df = job(
        "place_orders",
        tmp_path,
        requests=make_requests(order(2), order(2), order(1), *next_day_orders),
    )
    assert collect_ordered_values(result_df, "reject_code") == [
        None,
        "CALORIE_CAP",
        None,
        None,
        None,
        "NO_COURIER",
    ]
    assert collect_ordered_values(result_df, "courier_id") == [1, None, 2, 1, 2, None]
    assert collect_ordered_values(result_df, "order_id") == [2, None, 3, 4, 5, None]
    assert collect_ordered_values(
        load_tables(spark, str(tmp_path))["stock"], "quantity", "loose_grams"
    ) == [(149, 0), (995, 0)]


@pytest.mark.parametrize("name", ["screen_orders", "place_orders"])
def test_business_rules_take_precedence_over_total_price_overflow(job, name):
    menus = make_base_tables()["menus"] + rows("menus", (5, "water", 9, 0, None, ""))
    result_df = job(
        name,
        menus=menus,
        requests=make_requests(order(2**50), order(2**62), order(2**62, 5), order()),
    )
    assert collect_ordered_values(result_df, "reject_code") == [
        "CALORIE_CAP",
        "CALORIE_CAP",
        "OUT_OF_RANGE",
        None,
    ]


def test_edit_applies_to_orders_at_or_after_its_timestamp(job):
    def make_edit(time_str, table, kind, **values):
        ids = {"user_id": 1, "menu_id": 1}
        return ids | {
            "edited_at": make_timestamp(time_str),
            "table_name": table,
            "kind": kind,
            "payload": json.dumps(values),
        }

    edits = make_edits(
        make_edit("02:00", "menus", "update", kcal=1300, price=1),
        make_edit("03:00", "menus", "update", kcal=100),
        make_edit("04:00", "allergies", "insert", allergy="Almond"),
        make_edit("06:00", "users", "update", status="melihat-lihat"),
    )
    order_params = [
        ("01:59:59", 1),
        ("02:00", 4),
        ("04:00", 4),
        ("05:00", 1),
        ("06:00", 1),
    ]
    requests = make_requests(
        *(
            order(menu_id=menu_id, requested_at=make_timestamp(time_str))
            for time_str, menu_id in order_params
        )
    )
    result_df = job("admit_orders_with_edits", requests=requests, edits=edits)
    assert collect_ordered_values(result_df, "reject_code") == [
        None,
        "CALORIE_CAP",
        "ALLERGEN",
        None,
        "NOT_SUBSCRIBED",
    ]
    assert collect_ordered_values(result_df, "total_price") == [
        35000,
        None,
        None,
        1,
        None,
    ]


def test_subscription_expiry_uses_order_user_id_and_ignores_unrelated_violations(job):
    def make_order_row(user_id, days_ago):
        return (
            user_id,
            user_id,
            1,
            "pagi",
            1,
            make_timestamp("05:00", TODAY - dt.timedelta(days_ago)),
            1,
        )

    result_df = job(
        "expire_subscriptions",
        users=[
            make_user(user_id, "l", "70", "170", 30) | {"address": "a" * 300}
            for user_id in range(1, 6)
        ],
        meal_orders=rows(
            "meal_orders",
            make_order_row(1, 60),
            make_order_row(2, 29),
            make_order_row(3, 28),
            make_order_row(4, -400),
        ),
        schedules=rows("schedules", (1, 1, 2, 1, None, TOMORROW)),
    )
    assert collect_sorted_rows(result_df, "user_id", "reject_code") == [
        (2, None),
        (5, None),
    ]


def test_extra_key_columns_in_edit_log_enable_edits_to_more_tables(spark, tmp_path):
    rekey = {"table_name": "staff", "kind": "rekey", "staff_id": 2}
    edits = make_edits(rekey, {"table_name": "allergies", "kind": "delete"})
    tables = load_tables(spark, write_tables(tmp_path, make_base_tables(edits=edits)))
    edits_df = tables["edits"].selectExpr(
        "*", "20L as new_staff_id", "1L as allergy_id"
    )
    assert collect_sorted_rows(
        rekey_rows(tables, edits_df).replace["deliveries"], "courier_id"
    ) == [(20,)]
    assert delete_rows(tables, edits_df).replace["allergies"].isEmpty()


def test_import_skips_calorie_cap_but_enforces_other_rules(job):
    def make_order_insert(user_id, portions):
        payload = json.dumps({"slot": "siang", "portions": portions})
        return {
            "table_name": "meal_orders",
            "kind": "insert",
            "user_id": user_id,
            "menu_id": 1,
            "payload": payload,
        }

    result_df = job(
        "import_orders",
        edits=make_edits(
            make_order_insert(1, 5),
            make_order_insert(99, 1),
            make_order_insert(2, 1),
            make_order_insert(1, 2**63 - 1),
        ),
    )
    assert collect_ordered_values(result_df, "reject_code") == [
        None,
        "NO_TARGET",
        "NOT_SUBSCRIBED",
        "OUT_OF_STOCK",
    ]
    assert collect_ordered_values(result_df, "total_price")[0] == 175000


def test_recount_normalizes_only_negative_loose_grams(job):
    loose_grams = [-1, -1000, -1001, 1500, -(2**63)]
    stock = rows(
        "stock",
        *((i, 4, "rice", "kg", 5, grams) for i, grams in enumerate(loose_grams))
    )
    actual = collect_ordered_values(
        job("recount_stock", stock=stock), "quantity", "loose_grams"
    )
    assert actual == [(4, 999), (4, 0), (3, 999), (5, 1500), divmod(5000 - 2**63, 1000)]


def test_registration_with_max_key_does_not_fail_batch(job):
    payload = json.dumps(
        {
            "user_name": "x",
            "age": 30,
            "address": "",
            "weight_kg": 60,
            "height_cm": 170,
            "sex": "P",
        }
    )
    registration = {"table_name": "users", "kind": "insert", "payload": payload}
    result_df = job(
        "register_users",
        edits=make_edits(
            *(registration | {"user_id": key} for key in (2**63 - 1, None, 7, 7))
        ),
    )
    assert collect_ordered_values(result_df, "reject_code") == [
        None,
        "OUT_OF_RANGE",
        None,
        "DUPLICATE_KEY",
    ]


def test_rejects_early_and_duplicate_delivery_confirmations(job):
    days = (YESTERDAY, TODAY, TODAY)
    result_df = job(
        "confirm_deliveries",
        schedules=rows("schedules", (1, 1, 1, 1, None, TODAY)),
        deliveries=rows("deliveries", (1, 1, 2, IN_TRANSIT)),
        requests=make_requests(
            *(
                {
                    "kind": "confirm",
                    "schedule_id": 1,
                    "requested_at": make_timestamp("12:00", day),
                }
                for day in days
            )
        ),
    )
    assert collect_ordered_values(result_df, "reject_code") == [
        "FUTURE_DELIVERY",
        None,
        "ALREADY_CONFIRMED",
    ]


def test_receipts_and_recaps(job):
    requests = make_requests(
        *(
            {"kind": kind, "user_id": i, "menu_id": i}
            for kind in ("receipt", "recap")
            for i in (1, 2, 9)
        )
    )
    assert collect_ordered_values(
        job("receipt_status", requests=requests), "reject_code"
    ) == [None, "NOT_SUBSCRIBED", "USER_NOT_FOUND"]
    assert collect_ordered_values(
        job("receipts", requests=requests), "menu_name", "total_price"
    ) == [("grilled chicken", 35000)]
    recaps = collect_ordered_values(
        job("menu_recap_status", requests=requests), "above_average", "reject_code"
    )
    assert recaps == [(False, None), (True, "NO_ORDERS"), (None, "NO_ORDERS")]


def test_delete_applies_restrict_cascade_and_set_null(job, spark, tmp_path):
    delete_keys = [
        ("users", "user_id", 1),
        ("users", "user_id", 2),
        ("meal_orders", "order_id", 1),
    ]
    deletes = make_edits(
        *(
            {"kind": "delete", "table_name": table, key: value}
            for table, key, value in delete_keys
        )
    )
    assert collect_ordered_values(
        job("delete_rows", tmp_path, edits=deletes), "reject_code"
    ) == ["RESTRICTED", None, None]
    tables = load_tables(spark, str(tmp_path))
    assert (
        collect_sorted_rows(tables["users"], "user_id")
        == collect_sorted_rows(tables["targets"], "user_id")
        == [(1,)]
    )
    assert collect_sorted_rows(tables["schedules"], "schedule_id", "order_id") == [
        (1, None)
    ]


def test_update_by_expression_upserts_only_valid_rows(spark, tmp_path):
    tables = load_tables(spark, write_tables(tmp_path, make_base_tables()))
    assignments = {
        "amount": F.expr("array('7', '-1', 'lots', '9')[int(recipe_id) - 1]"),
        "stock_id": F.expr("if(recipe_id = 4, 99, stock_id)"),
    }
    outcomes_df, changes = update_rows(
        tables, "recipes", tables["recipes"], assignments
    )
    expected_violations = [
        (None, None),
        ("amount", "OUT_OF_RANGE"),
        ("amount", "OUT_OF_RANGE"),
        ("stock_id", "MISSING_PARENT"),
    ]
    assert (
        collect_ordered_values(outcomes_df, "column_name", "reject_code")
        == expected_violations
    )
    assert collect_sorted_rows(changes.upsert["recipes"]) == [(1, 1, 1, 7)]
    with pytest.raises(ValueError, match="rekey"):
        update_rows(tables, "recipes", tables["recipes"], {"recipe_id": F.lit(5)})
