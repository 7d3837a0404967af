"""Large inputs are never collected to the driver, and rows are not shuffled or materialized unnecessarily."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.canteen import (
    TODAY,
    YESTERDAY,
    make_timestamp,
    make_base_tables,
    order,
    make_requests,
    rows,
)
from tests.support import assert_rows, write_tables
from tiffin.model import DELIVERED, IN_TRANSIT
from tiffin.operators import amendments, answers, booking, conversions
from tiffin.operators.logs import get_requests
from tiffin.operators.rows import BOOKING_TABLES, prune_below_known_keys, last_keys
from tiffin.plans import admission, joins, matching
from tiffin.sources import scratch
from tiffin.sources.releases import Publisher, load_tables


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def stored(spark, monkeypatch):
    """Return a function that reads the intermediate tables materialized under a given label."""
    paths = []
    original_scratch_path = scratch.scratch_path

    def record_scratch_path(session, label):
        paths.append((label, original_scratch_path(session, label)))
        return paths[-1][1]

    monkeypatch.setattr(scratch, "scratch_path", record_scratch_path)
    return lambda target_label: [
        spark.read.parquet(path) for label, path in paths if label == target_label
    ]


@pytest.fixture
def readers(monkeypatch):
    """Return a function that counts, per input table, the Parquet writes so far that scanned it directly."""
    scanned_tables = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, *args, **kwargs):
        scanned_tables.extend({Path(file).stem for file in writer._df.inputFiles()})
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return lambda: Counter(scanned_tables)


def make_dirty_tables(**overrides):
    """Build the base tables with courier 1 in transit today, plus synthetic nulls, orphans and a duplicate delivery.

    The maximum keys (70, 80 and 90) belong to rows unrelated to today.
    """
    tables = make_base_tables(**overrides)
    tables["allergies"] += rows("allergies", (2, 1, None), (3, None, "chicken"))
    tables["meal_orders"] += rows(
        "meal_orders",
        (2, 1, 1, "malam", 1, make_timestamp("00:00"), 35000),
        (70,),
        (None, 2),
    )
    tables["schedules"] += rows(
        "schedules",
        (2, 2, 1, 1, None, TODAY),
        (3, 999, 1, 1, None, TODAY),
        (80,),
        (None,),
    )
    trips = (
        (2, 2, 1, IN_TRANSIT),
        (2, 2, 1, IN_TRANSIT),
        (90, 999, 2, IN_TRANSIT),
        (None, None, None, IN_TRANSIT),
    )
    tables["deliveries"] += rows("deliveries", *trips)
    return tables


def make_long_history_tables(**overrides):
    """Build the base tables plus 500 meals delivered to user 2 yesterday."""
    tables = make_base_tables(**overrides)
    keys = range(2, 502)
    tables["meal_orders"] += rows(
        "meal_orders",
        *(
            (key, 2, 2, "malam", 1, make_timestamp("09:00", YESTERDAY), 9)
            for key in keys
        ),
    )
    tables["schedules"] += rows(
        "schedules", *((key, key, 2, 2, None, YESTERDAY) for key in keys)
    )
    tables["deliveries"] += rows(
        "deliveries", *((key, key, 1, DELIVERED) for key in keys)
    )
    return tables


def test_conversion_batch_does_not_broadcast_based_on_size_estimates(
    spark, tmp_path, monkeypatch, plan_of
):
    requests = make_requests(
        {"kind": "recommend", "user_id": 1}, order(requested_at=make_timestamp("05:30"))
    )
    publisher = Publisher(
        spark, write_tables(tmp_path, make_base_tables(requests=requests))
    )
    request_log = publisher.tables["requests"]
    captured = []
    original_match = conversions.match_conversions
    tables = publisher.apply(
        "first", conversions.update_conversions, request_log.filter("request_id = 1")
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(
        conversions,
        "match_conversions",
        lambda df: captured.append(df) or original_match(df),
    )
    matches = conversions.update_conversions(tables, request_log).upsert[
        conversions.CONVERSIONS
    ]
    assert "Broadcast" not in plan_of(captured[0]) + plan_of(matches)
    assert_rows(matches, [(1, 1, 2, 1, 1800)])


@pytest.mark.parametrize(("words", "most"), [(1, 10_000), (1 << 12, 1_010)])
def test_bloom_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    filtered = joins.bloom_prefilter(
        spark.range(-5_000, 5_000), spark.range(-5_000, 5_000, 10), "id"
    )
    assert_rows(
        filtered.filter("id % 10 = 0"), [(key,) for key in range(-5_000, 5_000, 10)]
    )
    assert filtered.count() <= most


def test_receipt_does_not_materialize_other_users_history(spark, tmp_path, stored):
    requests = make_requests({"kind": "receipt", "user_id": 1})
    tables = load_tables(
        spark, write_tables(tmp_path, make_long_history_tables(requests=requests))
    )
    lines = answers.answer_requests(tables, tables["requests"]).append[
        answers.RECEIPT_LINES
    ]
    assert_rows(lines, [(1, 1, 1, "grilled chicken", 35000, "user 1", 1)])
    assert [meals.count() for meals in stored("meals")] == [1]


def test_large_claim_sets_are_not_grouped_while_iterations_make_progress(
    spark, monkeypatch
):
    pool_sql = "stack(2, 0, 0L, 11300L, 1, id div 1000, 600L) as (rule, pool, capacity)"
    claims = spark.range(20_000).selectExpr(
        "id as position", pool_sql, "0 period", "1L demand", "int(null) refused_by"
    )
    uncontended = spark.range(20_000, 150_000).selectExpr(
        "id", "2", "0L", "1000000L", "0", "1L", "int(null)"
    )
    row_counts, original = [], admission._grouped
    monkeypatch.setattr(
        admission,
        "_grouped",
        lambda df, known: row_counts.append(df.count()) or original(df, known),
    )
    rejected = [
        (position,)
        for position in range(20_000)
        if position % 1000 >= 600 or position >= 18_500
    ]
    assert_rows(
        admission.find_rejections(claims.union(uncontended)).select("position"),
        rejected,
    )
    assert max(row_counts, default=0) <= admission.SMALL_GROUP


def test_initially_available_offers_are_bisected_as_one_row_per_page(
    spark, monkeypatch, stored
):
    monkeypatch.setattr(matching, "RANKS_PER_PAGE", 50)
    offers = spark.range(1, 201).selectExpr(
        "1L as lane", "-id as position", "id as rank"
    )
    requests = spark.range(160).selectExpr("1L as lane", "id as position")
    assert_rows(
        matching.match_lowest_rank(requests, offers, "lane", 200),
        [(i, i + 1) for i in range(160)],
    )
    assert [events.count() for events in stored("matching")] == [164, 164]


def test_only_days_split_by_calorie_edit_are_recomputed(spark, tmp_path, stored):
    requests = make_requests(
        order(requested_at=make_timestamp("01:00")), order(), *[order(user_id=2)] * 50
    )
    edit = {
        "edit_id": 1,
        "edited_at": make_timestamp("02:00"),
        "table_name": "menus",
        "kind": "update",
        "menu_id": 1,
    }
    edits = [edit | {"payload": '{"kcal": 900}'}]
    tables = load_tables(
        spark, write_tables(tmp_path, make_base_tables(requests=requests, edits=edits))
    )
    changes = amendments.admit_orders_with_edits(
        tables, get_requests(tables["requests"], "order"), tables["edits"]
    )
    decisions = changes.append[booking.ORDER_OUTCOMES].select(
        "request_id", "reject_code"
    )
    assert_rows(
        decisions, enumerate([None, "CALORIE_CAP", *["NOT_SUBSCRIBED"] * 50], 1)
    )
    assert [orders.count() for orders in stored("recounted_orders")] == [2]


def test_answer_requests_shares_lookups_and_materializes_recommendations_once(
    spark, tmp_path, readers, stored
):
    requests = make_requests(
        order(),
        {"kind": "confirm", "schedule_id": 1},
        {"kind": "recommend", "user_id": 1},
    )
    publisher = Publisher(
        spark, write_tables(tmp_path, make_base_tables(requests=requests))
    )
    publisher.commit(
        "answers",
        answers.answer_requests(publisher.tables, publisher.tables["requests"]),
    )
    assert [readers()[table] for table in ("requests", "allergies", "deliveries")] == [
        4,
        1,
        4,
    ]
    assert not any("request_id" in dishes.columns for dishes in stored("dishes"))


def test_answer_requests_handles_dirty_history_and_log(spark, tmp_path):
    queries = [
        {"kind": kind, "user_id": user_id}
        for user_id in (1, None)
        for kind in ("recommend", "receipt")
    ]
    requests = make_requests(
        {"kind": "confirm", "schedule_id": 2},
        order(),
        *queries,
        {"kind": "confirm"},
        {"kind": None},
    )
    tables = load_tables(
        spark, write_tables(tmp_path, make_dirty_tables(requests=requests * 2))
    )
    appended = answers.answer_requests(tables, tables["requests"]).append
    expected = [
        (1, "confirm", None, None, 2, None, None),
        (2, "order", None, None, 35000, 81, 1),
        (3, "recommend", None, 2, 799, None, None),
        (4, "receipt", None, 3, 105000, None, None),
        (5, "recommend", "NO_TARGET", None, None, None, None),
        (6, "receipt", "USER_NOT_FOUND", None, None, None, None),
        (7, "confirm", "SCHEDULE_NOT_FOUND", None, None, None, None),
    ]
    assert_rows(appended[answers.REQUEST_OUTCOMES], expected)
    assert_rows(
        appended[answers.RECOMMENDED_DISHES].select("request_id", "menu_id"),
        [(3, 1), (3, 4)],
    )
    assert_rows(
        appended[booking.ORDER_OUTCOMES].select(
            "order_id", "schedule_id", "delivery_id"
        ),
        [(71, 81, 91)],
    )


@pytest.mark.parametrize(
    ("known", "left"),
    [([(7, 501, None), (500, 1, None)], [2, 1, 501]), ([], [501] * 3)],
)
def test_max_key_lookup_prunes_rows_below_known_keys(spark, tmp_path, known, left):
    tables = load_tables(spark, write_tables(tmp_path, make_long_history_tables()))
    pruned = prune_below_known_keys(
        tables,
        spark.createDataFrame(
            known, "order_id long, schedule_id long, delivery_id long"
        ),
    )
    assert [pruned[table].count() for table in BOOKING_TABLES] == left
    assert_rows(last_keys(pruned), [(501, 501, 501)])


def make_calorie_edit(time_of_day):
    edit = {
        "edit_id": 1,
        "edited_at": make_timestamp(time_of_day),
        "table_name": "menus",
        "kind": "update",
        "menu_id": 1,
    }
    return edit | {"payload": '{"kcal": 600}'}


def test_admit_orders_with_edits_scans_order_history_once_and_edits_separately(
    spark, tmp_path, readers, stored
):
    input_tables = make_base_tables(
        requests=make_requests(order(), order()), edits=[make_calorie_edit("02:00")]
    )
    tables = load_tables(spark, write_tables(tmp_path, input_tables))
    amendments.admit_orders_with_edits(
        tables, get_requests(tables["requests"], "order"), tables["edits"]
    )
    # The second scan looks up the maximum key.
    assert readers()["meal_orders"] == 2
    assert stored("daily_calories") == []
    assert [edits.count() for edits in stored("edits_in_force")] == [1]


def test_admit_orders_with_edits_handles_dirty_history_and_log(spark, tmp_path):
    requests = make_requests(
        order(requested_at=make_timestamp("01:00")),
        order(),
        order(user_id=None),
        order(menu_id=None),
    )
    invalid_fields = [{"edit_id": 2, "menu_id": None}, {"edit_id": 3, "payload": None}]
    edits = [
        make_calorie_edit("02:00"),
        *(make_calorie_edit("00:30") | fields for fields in invalid_fields),
    ]
    tables = load_tables(
        spark,
        write_tables(
            tmp_path, make_dirty_tables(requests=requests * 2, edits=edits * 2)
        ),
    )
    changes = amendments.admit_orders_with_edits(
        tables, get_requests(tables["requests"], "order"), tables["edits"]
    )
    outcomes = changes.append[booking.ORDER_OUTCOMES]
    expected_codes = [None, "CALORIE_CAP", "NO_TARGET", "MENU_NOT_FOUND"]
    assert_rows(
        outcomes.select("request_id", "reject_code"), enumerate(expected_codes, 1)
    )
    assert_rows(
        outcomes.select(
            "order_id", "schedule_id", "delivery_id", "courier_id"
        ).dropna(),
        [(71, 81, 91, 2)],
    )
