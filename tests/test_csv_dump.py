"""CSV dumps round-trip losslessly. The edge-case strings used here are synthetic."""

import datetime as dt
import random
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from tests.canteen import make_base_tables
from tests.support import (
    assert_rows,
    collect_sorted_rows,
    session_settings,
    write_tables,
)
from tiffin.jobs import loading
from tiffin.model import STORED_TABLES, get_schema
from tiffin.sources.csv_dump import read_dump, write_dump
from tiffin.sources.releases import RELEASE_FOLDER, load_tables

CSV_FRAGMENTS = [
    *"\"\\,\n\r\t\0 #%'",
    '""',
    "\\N",
    "%0A",
    "%25",
    "null",
    "\x1a",
    "\x85",
    "\u2028",
    "\ufeff",
    "é",
    "😀",
]


def test_arbitrary_text_round_trips_across_input_splits(spark, tmp_path):
    rng = random.Random(9)
    texts = [
        None,
        "",
        "x" * 100_000,
        *(
            "".join(rng.choices(CSV_FRAGMENTS, k=rng.randint(1, 4)))
            for _ in range(5000)
        ),
    ]
    rows = [(staff_id, text, rng.choice(texts)) for staff_id, text in enumerate(texts)]
    write_dump(
        spark.createDataFrame(rows, get_schema("staff")).coalesce(1),
        str(tmp_path / "staff"),
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        reloaded = read_dump(spark, "staff", str(tmp_path / "staff"))
        assert reloaded.rdd.getNumPartitions() > 5
        assert_rows(reloaded, rows)


def test_timestamps_keep_microsecond_precision_for_extreme_dates_and_dst_gap(
    spark, tmp_path
):
    timestamps = [
        dt.datetime.min,
        dt.datetime(1582, 10, 10),
        dt.datetime(2024, 3, 10, 2, 30, 0, 1),
        dt.datetime.max,
    ]
    rows = [
        (order_id, -(2**63), 2**63 - 1, "pagi", 0, timestamp, -1)
        for order_id, timestamp in enumerate(timestamps)
    ]
    write_dump(
        spark.createDataFrame(rows, get_schema("meal_orders")), str(tmp_path / "orders")
    )
    assert_rows(read_dump(spark, "meal_orders", str(tmp_path / "orders")), rows)


@pytest.mark.parametrize(
    "text",
    [
        "allergy_id,user_id,allergy\n1,one,egg\n",
        "user_id,allergy_id,allergy\n1,2,egg\n",
    ],
)
def test_malformed_dump_is_rejected(spark, tmp_path, text):
    (tmp_path / "part.csv").write_text(text)
    with pytest.raises(Py4JJavaError):
        read_dump(spark, "allergies", str(tmp_path)).collect()


def test_dump_and_reload_runs_two_spark_jobs_per_table(spark, tmp_path):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", str(tmp_path))
    try:
        loading.dump_and_reload(spark, write_tables(tmp_path, make_base_tables()))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    assert len(sc.statusTracker().getJobIdsForGroup(str(tmp_path))) == 2 * len(
        STORED_TABLES
    )


def test_empty_tables_and_null_or_duplicate_rows_are_counted_and_reloaded(
    spark, tmp_path
):
    allergies = [{}, {"allergy_id": 1, "user_id": 1, "allergy": ""}] * 2
    input_dir = write_tables(
        tmp_path / "in", make_base_tables(allergies=allergies, recipes=[])
    )
    digest = loading.dump_and_reload(spark, input_dir, str(tmp_path / "out"))
    assert_rows(digest.select("user_id", "empty_allergies"), [(1, 2), (2, 0)])
    for table in ("allergies", "recipes"):
        assert_rows(
            load_tables(spark, str(tmp_path / "out"))[table],
            collect_sorted_rows(load_tables(spark, input_dir)[table]),
        )


@pytest.mark.parametrize("left", [0, 3])
def test_truncated_dump_is_not_published(spark, tmp_path, monkeypatch, left):
    def write_and_truncate(df, path):
        write_dump(df, path)
        if path.endswith("/menus"):
            (part_file,) = Path(path.removeprefix("file:")).glob("*.csv")
            truncated_file = part_file.rename(part_file.with_name("cut.csv"))
            truncated_file.write_text(
                "".join(
                    truncated_file.read_text().splitlines(keepends=True)[: 1 + left]
                )
            )

    monkeypatch.setattr(loading, "write_dump", write_and_truncate)
    with pytest.raises(
        RuntimeError, match=f"the dump of menus has {left} rows instead of 4"
    ):
        loading.dump_and_reload(
            spark,
            write_tables(tmp_path / "in", make_base_tables()),
            str(tmp_path / "out"),
        )
    assert not (tmp_path / "out" / RELEASE_FOLDER).exists()
