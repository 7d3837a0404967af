"""Approximate aggregates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import run_duckdb_query, collect_sorted_rows
from tiffin.jobs.specs import read_sql_spec
from tiffin.operators.estimates import dish_customers, rolling_active_users


def assert_close(pairs):
    errors = [
        abs(estimate - exact) / exact
        for estimate, exact in pairs
        if abs(estimate - exact) > 2
    ]
    assert all(error <= 0.15 for error in errors)
    assert sum(error > 0.05 for error in errors) <= len(pairs) / 100


@pytest.mark.job("approx_dish_customers")
def test_dish_customers(run):
    exact = run_duckdb_query(
        run.input_dir,
        """select if(week is null, 'ALL', 'WEEK'), menu_id, week, count(*), count(distinct user_id)
           from (select *, date_trunc('week', ordered_at)::date as week from meal_orders)
           group by grouping sets ((menu_id, week), (menu_id)) order by all""",
    ).fetchall()
    approx = collect_sorted_rows(run.result)
    assert [row[:4] for row in approx] == [row[:4] for row in exact]
    assert_close(
        [(approx_row[4], exact_row[4]) for approx_row, exact_row in zip(approx, exact)]
    )


@pytest.mark.job("approx_rolling_active_users")
def test_rolling_active_users(run):
    exact = run_duckdb_query(
        run.input_dir,
        """select day, count(*) filter (age = 0), count(distinct user_id) filter (age < 1),
                  count(distinct user_id) filter (age < 7), count(distinct user_id) filter (age < 28)
           from (select *, day - ordered_at::date as age
                 from (select distinct ordered_at::date as day from meal_orders), meal_orders)
           where age >= 0 group by day order by day""",
    ).fetchall()
    approx = collect_sorted_rows(run.result)
    assert [row[:2] for row in approx] == [row[:2] for row in exact]
    assert_close(
        [
            pair
            for approx_row, exact_row in zip(approx, exact)
            for pair in zip(approx_row[2:], exact_row[2:])
        ]
    )


@pytest.mark.job("approx_intake_quantiles")
def test_intake_quantiles(run):
    calendar_sql = read_sql_spec("fulfilment_calendar")
    sql = f"select delivery_date, list(gap_kcal order by gap_kcal) from ({calendar_sql}) group by 1 order by 1"
    exact = run_duckdb_query(run.input_dir, sql).fetchall()
    approx = collect_sorted_rows(run.result)
    assert [row[:2] for row in approx] == [(day, len(gaps)) for day, gaps in exact]
    for (_, count, *quantiles), (_, gaps) in zip(approx, exact):
        for probability, gap in zip((0.1, 0.5, 0.9), quantiles):
            min_rank = bisect_left(gaps, gap) + 1
            max_rank = bisect_right(gaps, gap)
            tolerance = count / 100 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_distinct_estimates_are_accurate_at_high_cardinality_and_ignore_duplicates(
    spark,
):
    orders = spark.range(300_000).selectExpr(
        "id * 7919 as user_id",
        "1L as menu_id",
        "to_timestamp_ntz(date'2024-01-01' + int(id % 3)) as ordered_at",
    )
    baseline = collect_sorted_rows(dish_customers(orders), "grain", "customers")
    assert baseline == collect_sorted_rows(
        dish_customers(orders.union(orders.filter("user_id < 1e8"))),
        "grain",
        "customers",
    )
    weekly_users = [
        users
        for (users,) in collect_sorted_rows(rolling_active_users(orders), "users_7d")
    ]
    assert_close(
        [(baseline[0][1], 300_000), *zip(weekly_users, (100_000, 200_000, 300_000))]
    )
