"""Tests that streams process records exactly once, regardless of micro-batch boundaries and crashes."""

import random
from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter

import pytest
from pyspark.errors import StreamingQueryException

from tests.canteen import make_timestamp, make_base_tables, order, make_requests, rows
from tests.support import (
    run_duckdb_query,
    read_tables,
    collect_sorted_rows,
    write_table,
    write_tables,
)
from tiffin.cli import main
from tiffin.jobs.specs import read_sql_spec
from tiffin.model import DELIVERED, IN_TRANSIT, LOGS, Changes
from tiffin.session import map_concurrently
from tiffin.sources.releases import Publisher, load_tables
from tiffin.streaming import intake, monitors
from tiffin.streaming.runner import read_inbox, replay

# SQL spec name -> (streaming job, source log, output table).
STREAMS = {
    "stream_calorie_budget": (
        intake.track_calorie_budgets,
        "requests",
        "calorie_budgets",
    ),
    "stream_confirmations": (
        intake.take_confirmations,
        "requests",
        "confirmation_outcomes",
    ),
    "stream_targets": (intake.take_targets, "requests", "targets"),
    "stream_user_updates": (intake.take_user_updates, "edits", "users"),
    "stream_stock_levels": (monitors.track_stock_levels, "meal_orders", "stock_levels"),
    "stream_order_demand": (monitors.track_order_demand, "requests", "order_demand"),
    "stream_recommendation_conversions": (
        monitors.track_conversions,
        "requests",
        "recommendation_conversions",
    ),
}
ORDER_SENSITIVE_STREAMS = ("stream_calorie_budget", "stream_confirmations")


class CrashingPublisher(Publisher):
    """Publisher that fails on a given batch, before or after publishing it, but always before Spark commits it."""

    def __init__(self, *args, batch: int, after_publishing: bool):
        super().__init__(*args)
        self.batch = batch
        self.after_publishing = after_publishing

    def commit(self, step, changes):
        should_crash = step.endswith(f"batch {self.batch}")
        if self.after_publishing or not should_crash:
            super().commit(step, changes)
        if should_crash:
            raise OSError("crash made up for the test")


@pytest.fixture(scope="module")
def survivors(spark, hostile_dir, tmp_path_factory):
    output_root = tmp_path_factory.mktemp("streams")

    def run_with_restarts(name):
        stream, log, table = STREAMS[name]
        publisher_args = (spark, hostile_dir, str(output_root / name))
        for batch, after_publishing in ((1, True), (2, False)):
            with pytest.raises(StreamingQueryException, match="made up"):
                replay(
                    stream,
                    log,
                    CrashingPublisher(
                        *publisher_args, batch=batch, after_publishing=after_publishing
                    ),
                    4,
                )
        return replay(stream, log, Publisher(*publisher_args), 4)[table]

    with ThreadPoolExecutor() as pool:
        return {name: pool.submit(run_with_restarts, name) for name in STREAMS}


@pytest.fixture(scope="module")
def after_disorder(spark, hostile_dir, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("disorder")
    logs = read_tables(hostile_dir)

    def run_stream(name):
        stream, log, table = STREAMS[name]
        events = random.Random(4).sample(logs[log], len(logs[log]))
        if name in ORDER_SENSITIVE_STREAMS:
            events.sort(key=itemgetter("request_id"))
        publisher = Publisher(spark, hostile_dir, str(base_dir / name))
        inbox = base_dir / f"{name}-inbox"
        midpoint = len(events) // 2
        late_duplicates = events[:midpoint:3] if log in LOGS else []
        for i, batch_rows in enumerate(
            [events[:midpoint], late_duplicates + events[midpoint:], late_duplicates]
        ):
            write_table(inbox / f"{i}.parquet", log, batch_rows)
            stream(read_inbox(spark, log, str(inbox)), publisher).trigger(
                availableNow=True
            ).start().awaitTermination()
        return publisher.tables[table]

    with ThreadPoolExecutor() as pool:
        return {name: pool.submit(run_stream, name) for name in STREAMS}


def assert_final_table(df, name, input_dir):
    actual_df = df.drop("requested_at", "due_date")
    expected = run_duckdb_query(
        input_dir,
        f"select {', '.join(actual_df.columns)} from ({read_sql_spec(name)}) order by all",
    )
    assert collect_sorted_rows(actual_df) == expected.fetchall()


def test_retried_order_batch_is_applied_once(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        make_base_tables(requests=make_requests(order(2), order(2), order(1))),
    )
    publisher_args = (spark, input_dir, str(tmp_path / "out"))
    with pytest.raises(StreamingQueryException, match="made up"):
        replay(
            intake.take_orders,
            "requests",
            CrashingPublisher(*publisher_args, batch=0, after_publishing=True),
            2,
        )
    tables = replay(intake.take_orders, "requests", Publisher(*publisher_args), 2)
    assert collect_sorted_rows(tables["order_outcomes"], "request_id", "order_id") == [
        (1, 2),
        (2, None),
        (3, 3),
    ]
    assert collect_sorted_rows(tables["stock"], "quantity", "loose_grams") == [
        (149, 400),
        (997, 0),
    ]
    assert tables["deliveries"].count() == 3


def test_live_stream_frees_courier_it_assigned_and_ignores_late_duplicate(
    spark, tmp_path
):
    input_dir = write_tables(tmp_path / "in", make_base_tables())
    inbox = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    confirmation = {
        "kind": "confirm",
        "schedule_id": 3,
        "requested_at": make_timestamp("12:00"),
    }
    requests = make_requests(order(), order(), order(), confirmation, order())
    for name, batch_rows in (
        ("first", requests[:3]),
        ("second", [requests[2], *requests[3:]]),
    ):
        write_table(inbox / f"{name}.parquet", "requests", batch_rows)
        path_args = [
            f"--input={input_dir}",
            f"--inbox={inbox}",
            f"--output={output_dir}",
        ]
        main(["follow", "orders_and_confirmations", *path_args])
    outcomes = collect_sorted_rows(
        load_tables(spark, output_dir)["order_outcomes"],
        "request_id",
        "courier_id",
        "reject_code",
    )
    assert outcomes == [
        (1, 1, None),
        (2, 2, None),
        (3, None, "NO_COURIER"),
        (5, 2, None),
    ]


def test_confirmation_is_independent_of_batch_boundaries(spark, tmp_path):
    confirmation = {
        "kind": "confirm",
        "schedule_id": 2,
        "requested_at": make_timestamp("12:00"),
    }
    requests = make_requests(
        confirmation, order(), order(), confirmation, order(), confirmation
    )
    input_dir = write_tables(tmp_path / "in", make_base_tables(requests=requests))

    def replay_in_batches(num_batches):
        return replay(
            intake.take_orders_and_confirmations,
            "requests",
            Publisher(spark, input_dir),
            num_batches,
        )

    for tables in map_concurrently(replay_in_batches, (1, 2, 4)).values():
        assert collect_sorted_rows(
            tables["order_outcomes"], "request_id", "courier_id"
        ) == [(2, 1), (3, 2), (5, 1)]
        outcomes = collect_sorted_rows(
            tables["confirmation_outcomes"], "request_id", "reject_code"
        )
        assert outcomes == [
            (1, "SCHEDULE_NOT_FOUND"),
            (4, None),
            (6, "ALREADY_CONFIRMED"),
        ]
        statuses = collect_sorted_rows(tables["deliveries"], "schedule_id", "status")
        assert statuses == [
            (1, DELIVERED),
            (2, DELIVERED),
            (3, IN_TRANSIT),
            (4, IN_TRANSIT),
        ]


@pytest.mark.parametrize(
    "stream", [intake.take_orders, intake.take_orders_and_confirmations]
)
def test_orphaned_delivery_key_is_not_reused(spark, tmp_path, stream):
    deliveries = rows("deliveries", (1, 1, 2, DELIVERED), (2, 999, 2, DELIVERED))
    input_dir = write_tables(
        tmp_path,
        make_base_tables(deliveries=deliveries, requests=make_requests(order())),
    )
    tables = replay(stream, "requests", Publisher(spark, input_dir), 1)
    assert collect_sorted_rows(tables["deliveries"], "delivery_id", "schedule_id") == [
        (1, 1),
        (2, 999),
        (3, 2),
    ]


def test_replay_processes_new_log_records(spark, tmp_path):
    requests = make_requests(
        *(
            {"kind": "target", "user_id": user_id, "nutritionist_id": 3}
            for user_id in (1, 2)
        )
    )
    for num_requests in (1, 2):
        input_dir = write_tables(
            tmp_path / "in",
            make_base_tables(requests=requests[:num_requests], targets=[]),
        )
        tables = replay(
            intake.take_targets,
            "requests",
            Publisher(spark, input_dir, str(tmp_path / "out")),
        )
        assert (
            collect_sorted_rows(tables["targets"], "user_id", "target_kcal")
            == [(1, 1699), (2, 1229)][:num_requests]
        )


def test_resume_fails_if_another_job_published_latest_release(spark, tmp_path):
    publisher_args = (
        spark,
        write_tables(tmp_path / "in", make_base_tables()),
        str(tmp_path / "out"),
    )
    replay(intake.take_targets, "requests", Publisher(*publisher_args))
    Publisher(*publisher_args).commit("something else", Changes())
    with pytest.raises(RuntimeError, match="another job"):
        replay(intake.take_targets, "requests", Publisher(*publisher_args))
