"""Tests that tables published by maintenance jobs match the job results and satisfy the constraints."""

from collections import Counter

import pytest
from pyspark.sql import Row

from tests.support import collect_sorted_rows
from tiffin.model import (
    FOREIGN_KEYS,
    RESTRICT,
    SET_NULL,
    STORED_TABLES,
    get_columns,
    get_foreign_keys,
    key_of,
)
from tiffin.operators.integrity import (
    check_foreign_keys,
    column_violations,
    duplicate_keys,
)
from tiffin.plans.joins import union_all


def assert_no_new_violations(run):
    assert set(collect_sorted_rows(check_foreign_keys(run.published))) <= set(
        collect_sorted_rows(check_foreign_keys(run.before))
    )
    assert duplicate_keys(run.published).isEmpty()


def get_row_count_deltas(run):
    after, before = run.published, run.before
    return Counter(
        {table: after[table].count() - before[table].count() for table in STORED_TABLES}
    )


@pytest.mark.parametrize(
    "table",
    [
        pytest.param(table, id=job, marks=pytest.mark.job(job))
        for job, table in {
            "refresh_targets": "targets",
            "update_users": "users",
            "update_menus": "menus",
            "recount_stock": "stock",
            "deduct_stock": "stock",
            "maintain_recipes": "recipes",
        }.items()
    ],
)
def test_published_table_matches_job_result(run, table):
    common_columns = [
        column for column in get_columns(table) if column in run.result.columns
    ]
    assert run.published[table].dtypes == run.before[table].dtypes
    assert collect_sorted_rows(
        run.published[table], *common_columns
    ) == collect_sorted_rows(run.result, *common_columns)


@pytest.mark.job("load_snapshot")
def test_snapshot_satisfies_constraints_and_quarantines_dropped_rows(run):
    tables = run.published
    assert check_foreign_keys(tables).isEmpty()
    assert union_all(
        column_violations(tables[table], table) for table in STORED_TABLES
    ).isEmpty()
    assert Counter(
        table for (table,) in collect_sorted_rows(tables["quarantine"], "table_name")
    ) == -get_row_count_deltas(run)


@pytest.mark.job("dump_and_reload")
def test_dump_round_trip_is_lossless(run):
    after, before = run.published, run.before
    for table in STORED_TABLES:
        assert after.files[table].folders != before.files[table].folders
        assert after[table].dtypes == before[table].dtypes
        assert Counter(after[table].collect()) == Counter(before[table].collect())


@pytest.mark.job("append_rows")
def test_append_adds_accepted_rows_without_new_violations(run):
    assert Counter(
        table
        for (table,) in collect_sorted_rows(
            run.result.filter("reject_code is null"), "table_name"
        )
    ) == get_row_count_deltas(run)
    assert_no_new_violations(run)


@pytest.mark.job("delete_rows")
def test_delete_removes_reported_rows_without_creating_orphans(run):
    deleted_keys = set(
        collect_sorted_rows(
            run.result.filter("reject_code is null"), "table_name", "row_id"
        )
    )
    after, before = run.published, run.before
    for table in STORED_TABLES:
        expected = Counter()
        for row in map(Row.asDict, before[table].collect()):
            affected_fks = [
                fk
                for fk in get_foreign_keys(table)
                if (fk.parent, row[fk.column]) in deleted_keys
            ]
            assert all(fk.on_delete != RESTRICT for fk in affected_fks)
            if (table, row[key_of(table)]) not in deleted_keys and all(
                fk.on_delete == SET_NULL for fk in affected_fks
            ):
                expected[
                    tuple((row | {fk.column: None for fk in affected_fks}).values())
                ] += 1
        assert Counter(map(tuple, after[table].collect())) == expected
    assert_no_new_violations(run)


@pytest.mark.job("rekey_rows")
def test_rekey_updates_only_keys_and_their_references(run):
    accepted = collect_sorted_rows(
        run.result.filter("reject_code is null"), "table_name", "old_key", "new_key"
    )
    key_mapping = {(table, old_key): new_key for table, old_key, new_key in accepted}
    parent_tables = {(fk.table, fk.column): fk.parent for fk in FOREIGN_KEYS}
    after, before = run.published, run.before
    for table in STORED_TABLES:
        key_tables = [
            parent_tables.get((table, name), table if name == key_of(table) else None)
            for name in get_columns(table)
        ]
        expected = (
            tuple(key_mapping.get(cell, cell[1]) for cell in zip(key_tables, row))
            for row in before[table].collect()
        )
        assert Counter(map(tuple, after[table].collect())) == Counter(expected)
    assert duplicate_keys(after).isEmpty()


@pytest.mark.job("create_deliveries")
def test_each_scheduled_order_gets_one_schedule_and_one_open_delivery(run):
    columns = ["order_id", "delivery_date", "courier_id", "schedule_id", "delivery_id"]
    schedules_df, deliveries_df = (
        run.published[name].exceptAll(run.before[name])
        for name in ("schedules", "deliveries")
    )
    created_df = (
        schedules_df.filter("courier_id is null")
        .drop("courier_id")
        .join(run.before["meal_orders"], ["order_id", "user_id", "menu_id"])
        .join(deliveries_df.filter("status = 'sedang diantar'"), "schedule_id", "full")
    )
    assert collect_sorted_rows(created_df, *columns) == collect_sorted_rows(
        run.result.filter("reject_code is null"), *columns
    )


@pytest.mark.job("expire_subscriptions")
def test_only_reported_subscriptions_expire(run):
    changed_df = run.published["users"].exceptAll(run.before["users"])
    expired = collect_sorted_rows(run.result.filter("reject_code is null"), "user_id")
    assert collect_sorted_rows(changed_df, "user_id", "status") == [
        (user_id, "melihat-lihat") for (user_id,) in expired
    ]


@pytest.mark.job("courier_manifests")
def test_manifests_are_partitioned_by_delivery_date(run):
    partitions = {
        path.split("/")[-2] for path in run.published["courier_manifests"].inputFiles()
    }
    assert partitions == {
        f"delivery_date={day}"
        for (day,) in collect_sorted_rows(run.result, "delivery_date")
    }
