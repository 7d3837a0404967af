"""Test that the decisions and published tables of order admission jobs match the sequential reference."""

from collections import Counter, defaultdict

import pytest

from tests.one_at_a_time import ReferenceService
from tests.support import assert_rows, collect_sorted_rows
from tiffin.functions.stock import balance
from tiffin.operators.integrity import duplicate_keys


def assert_decisions(df, outcomes):
    assert_rows(
        df, [tuple(outcome[column] for column in df.columns) for outcome in outcomes]
    )


def assert_stock(tables, reference):
    assert_rows(
        tables["stock"].select("stock_id", balance()), reference.balances.items()
    )


def get_inserted_rows(tables, reference, table):
    key = tables[table].columns[0]
    return tables[table].filter(
        f"{key} > {max((row[key] for row in reference.rows[table]), default=0)}"
    )


def assert_booked(tables, reference, outcomes):
    """Assert that each accepted order has one order, schedule and delivery row, and that its stock was deducted."""
    accepted = [outcome for outcome in outcomes if outcome["order_id"] is not None]
    assert duplicate_keys(tables).isEmpty()
    for table in ("meal_orders", "schedules", "deliveries"):
        assert tables[table].count() == len(reference.rows[table]) + len(accepted)
    booked_df = (
        get_inserted_rows(tables, reference, "meal_orders")
        .join(
            get_inserted_rows(tables, reference, "schedules").drop("courier_id"),
            ["order_id", "user_id", "menu_id"],
        )
        .join(get_inserted_rows(tables, reference, "deliveries"), "schedule_id")
    )
    passthrough_columns = [
        "order_id",
        "user_id",
        "menu_id",
        "portions",
        "total_price",
        "delivery_date",
        "courier_id",
    ]

    def get_expected_status(order):
        return (
            reference.trips[order["schedule_id"]][0]["status"]
            if reference.confirms_new
            else "sedang diantar"
        )

    expected = [
        (
            *map(order.get, passthrough_columns),
            order["slot"].lower(),
            order["requested_at"].replace(microsecond=0),
            get_expected_status(order),
        )
        for order in accepted
    ]
    assert_rows(
        booked_df.select(*passthrough_columns, "slot", "ordered_at", "status"), expected
    )
    assert_stock(tables, reference)


def assert_confirmed(tables, reference):
    statuses = dict(collect_sorted_rows(tables["deliveries"], "delivery_id", "status"))
    assert all(
        statuses[delivery["delivery_id"]] == delivery["status"]
        for delivery in reference.rows["deliveries"]
    )


@pytest.mark.job("place_orders")
def test_place_orders(run):
    reference = ReferenceService(run.input_dir)
    outcomes = reference.run("order")
    assert_decisions(run.result, outcomes)
    assert_booked(run.published, reference, outcomes)


@pytest.mark.job("process_request_log")
def test_process_request_log(run):
    reference = ReferenceService(run.input_dir)
    outcomes = reference.run("target", "order", "confirm")
    assert_decisions(run.result, outcomes)
    tables = run.published
    assert_booked(tables, reference, outcomes)
    assert_confirmed(tables, reference)
    assert_rows(
        tables["targets"].select("user_id", "target_kcal"), reference.targets.items()
    )


@pytest.mark.job("stream_orders")
def test_stream_orders(run):
    reference = ReferenceService(run.input_dir)
    outcomes = reference.run("order", by_arrival=True)
    assert_decisions(run.result, outcomes)
    assert_booked(run.published, reference, outcomes)


@pytest.mark.job("stream_orders_with_confirmations")
def test_stream_orders_with_confirmations(run):
    reference = ReferenceService(run.input_dir, confirms_new=True)
    outcomes = reference.run("order", "confirm", by_arrival=True)
    assert_decisions(run.result.drop("schedule_id"), outcomes)
    tables = run.published
    assert_booked(tables, reference, outcomes)
    assert_confirmed(tables, reference)


@pytest.mark.job("admit_orders_with_edits")
def test_admit_orders_with_edits(run):
    reference = ReferenceService(run.input_dir, confirms_new=True)
    outcomes = reference.orders_among_edits()
    assert_decisions(run.result, outcomes)
    tables = run.published
    assert_booked(tables, reference, outcomes)
    assert_rows(
        tables["menus"].select("menu_id", "kcal"),
        [(menu_id, dish["kcal"]) for menu_id, dish in reference.menus.items()],
    )
    assert tables["allergies"].count() == sum(map(len, reference.allergies.values()))


@pytest.mark.job("answer_requests")
def test_answer_requests(run):
    reference = ReferenceService(run.input_dir, confirms_new=True)
    outcomes = reference.run(
        "target", "order", "confirm", "receipt", "recap", "recommend", "fulfilment"
    )
    amount_field_by_kind = {
        "target": "target_kcal",
        "order": "total_price",
        "confirm": "rows_updated",
    }

    def build_expected_row(outcome):
        kind = outcome["kind"]
        reject_code = outcome["reject_code"]
        booking = (
            outcome["schedule_id"] if kind == "order" else None,
            outcome["courier_id"],
        )
        values = (
            [None] * 4
            if reject_code
            else (
                outcome["line_count"],
                outcome[amount_field_by_kind.get(kind, "amount")],
                *booking,
            )
        )
        return outcome["request_id"], kind, reject_code, *values

    assert_rows(run.result, map(build_expected_row, outcomes))
    tables = run.published
    assert_booked(tables, reference, outcomes)
    assert_confirmed(tables, reference)
    assert_rows(
        tables["receipt_lines"].select("delivery_id", "request_id"),
        reference.shown["receipt"].items(),
    )
    assert_rows(
        tables["recap_lines"].select("order_id", "request_id"),
        reference.shown["recap"].items(),
    )
    expected_dishes = [
        (outcome["request_id"], menu_id)
        for outcome in outcomes
        for menu_id in outcome["dishes"] or ()
    ]
    assert_rows(
        tables["recommended_dishes"].select("request_id", "menu_id"), expected_dishes
    )
    expected_gaps = [
        (outcome["request_id"], outcome["amount"])
        for outcome in outcomes
        if outcome["kind"] == "fulfilment"
    ]
    assert_rows(
        tables["fulfilment_answers"].select("request_id", "gap_kcal"), expected_gaps
    )


@pytest.mark.job("import_orders")
def test_import_orders(run):
    reference = ReferenceService(run.input_dir)
    outcomes = reference.import_orders()
    assert_rows(run.result, outcomes)
    tables = run.published
    imported_df = (
        get_inserted_rows(tables, reference, "meal_orders")
        .join(get_inserted_rows(tables, reference, "schedules"), "order_id", "full")
        .join(get_inserted_rows(tables, reference, "deliveries"), "schedule_id", "full")
        .select("order_id", "ordered_at", "total_price", "delivery_date", "status")
    )
    assert_rows(
        imported_df, [outcome[2:] for outcome in outcomes if outcome[1] is None]
    )
    assert_stock(tables, reference)


@pytest.mark.job("run_business_flow")
def test_run_business_flow(run):
    reference = ReferenceService(run.input_dir)
    reference.run("target")
    order_prices = defaultdict(list)
    for outcome in reference.run("order"):
        order_prices[outcome["user_id"]].append(outcome["total_price"])
    reference.run("confirm")
    receipt_prices = reference.receipt_prices()
    days_on_target = Counter(
        user_id
        for (user_id, _), kcal in reference.daily_calories().items()
        if kcal
        and user_id in reference.targets
        and abs(reference.targets[user_id] - kcal) <= 150
    )

    def build_expected_row(user_id):
        accepted_prices = [
            price for price in order_prices[user_id] if price is not None
        ]
        order_totals = (
            len(accepted_prices),
            len(order_prices[user_id]) - len(accepted_prices),
            sum(accepted_prices),
        )
        receipt_totals = (len(receipt_prices[user_id]), sum(receipt_prices[user_id]))
        return (
            user_id,
            reference.targets.get(user_id),
            *order_totals,
            *receipt_totals,
            days_on_target[user_id],
        )

    assert_rows(run.result, map(build_expected_row, reference.users))


@pytest.mark.job("lost_sales")
def test_lost_sales(run):
    groups = defaultdict(list)
    requests_per_day = Counter()
    for outcome in ReferenceService(run.input_dir).run("order"):
        groups[
            outcome["requested_at"].date(), outcome["reject_code"] or "ACCEPTED"
        ].append(outcome)
        requests_per_day[outcome["requested_at"].date()] += 1

    def build_expected_row(day, code, outcomes):
        user_ids = {outcome["user_id"] for outcome in outcomes} - {None}
        quoted_total = sum(outcome["quoted_price"] or 0 for outcome in outcomes)
        return (
            day,
            code,
            len(outcomes),
            len(user_ids),
            quoted_total,
            len(outcomes) / requests_per_day[day],
        )

    assert_rows(
        run.result,
        [
            build_expected_row(*group_key, outcomes)
            for group_key, outcomes in groups.items()
        ],
    )


@pytest.mark.job("courier_shortfall")
def test_courier_shortfall(run):
    reference = ReferenceService(run.input_dir, unlimited_couriers=True)
    outcomes = reference.run("order")

    def build_expected_row(day):
        prices = [
            outcome["total_price"]
            for outcome in outcomes
            if outcome["delivery_date"] == day
        ]
        num_free_couriers = len(list(reference.free_couriers(day)))
        return (
            day,
            len(prices),
            sum(prices),
            num_free_couriers,
            max(len(prices) - num_free_couriers, 0),
        )

    quoted_dates = {outcome["quoted_date"] for outcome in outcomes} - {None}
    assert_rows(run.result, map(build_expected_row, quoted_dates))


def test_adversarial_dataset_covers_every_rule(hostile_dir):
    code_counts = Counter(
        outcome["reject_code"] for outcome in ReferenceService(hostile_dir).run("order")
    )
    assert len(code_counts) == 11
    assert (
        min(
            code_counts[code]
            for code in (None, "CALORIE_CAP", "OUT_OF_STOCK", "NO_COURIER")
        )
        >= 20
    )
