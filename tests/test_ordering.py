"""Two-level prefix scans match a sequential loop over the rows."""

import random
from collections import Counter

import pytest

from tests.support import assert_rows
from tiffin.plans.ordering import (
    capped_total_before,
    latest_before,
    with_row_number,
    sequenced,
    totals_before,
)

rng = random.Random(7)
ROWS = [
    (
        position,
        rng.choice([0, 0, 0, 1, 2, position]),
        rng.randint(-5, 9),
        rng.choice([None, None, rng.randint(-3, 40)]),
    )
    for position in range(400)
]


@pytest.fixture
def queue(spark, as_on_a_cluster):
    shuffled = spark.createDataFrame(
        rng.sample(ROWS, len(ROWS)), "turn long, lane long, step long, cap long"
    )
    return sequenced(shuffled, ["turn"])


def test_global_row_numbers_are_consecutive(queue):
    assert_rows(
        with_row_number(queue, [], "n").select("turn", "n"),
        [(position, position + 1) for position, *_ in ROWS],
    )


def test_running_total_excludes_current_row(queue):
    totals, expected = Counter(), []
    for position, key, delta, _ in ROWS:
        expected.append((position, totals[key]))
        totals[key] += delta
    assert_rows(
        totals_before(queue, ["lane"], total="step").select("turn", "total"), expected
    )


def test_latest_value_skips_nulls(queue):
    latest, expected = {}, []
    for position, key, _, cap in ROWS:
        expected.append((position, latest.get(key)))
        latest |= {} if cap is None else {key: cap}
    assert_rows(
        latest_before(queue, ["lane"], seen="cap").select("turn", "seen"), expected
    )


def test_capped_running_total(queue):
    capped = Counter()
    uncapped = Counter()
    expected = []
    for position, key, delta, cap in ROWS:
        expected.append((position, capped[key], uncapped[key]))
        capped[key] = (
            capped[key] + delta if cap is None else min(capped[key] + delta, cap)
        )
        uncapped[key] += delta
    result = capped_total_before(queue, ["lane"], "capped", "step", "cap", plain="step")
    assert_rows(result.select("turn", "capped", "plain"), expected)
