"""Tests that releases are atomic and job reruns are idempotent."""

import threading
from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.canteen import make_base_tables, order, make_requests
from tests.support import collect_sorted_rows, write_tables
from tiffin.cli import main
from tiffin.jobs.catalog import JOBS
from tiffin.jobs.kitchen import deduct_stock
from tiffin.jobs.loading import compact_tables
from tiffin.jobs.ordering import place_orders
from tiffin.jobs.service import run_business_flow
from tiffin.model import STORED_TABLES, Changes
from tiffin.operators import deliveries
from tiffin.session import map_concurrently
from tiffin.sources import releases
from tiffin.sources.releases import Publisher, load_tables
from tiffin.sources.scratch import materialize, scratch_scope, get_checkpoint_dir

DAILY_REQUESTS = make_requests(
    {"kind": "target", "user_id": 1, "nutritionist_id": 3}, order(), order(), order()
)


@pytest.fixture
def input_dir(tmp_path):
    return write_tables(tmp_path / "in", make_base_tables(requests=DAILY_REQUESTS))


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "out put")


def read_stored_rows(spark, data_dir):
    tables = load_tables(spark, data_dir)
    return {name: collect_sorted_rows(tables[name]) for name in STORED_TABLES}


def test_partially_failed_commit_publishes_nothing(spark, input_dir, output_dir):
    publisher = Publisher(spark, input_dir, output_dir)
    tables = publisher.commit("opening", Changes())
    failing_df = tables["menus"].withColumn("kcal", F.expr("kcal div 0"))
    with pytest.raises(PySparkException):
        publisher.commit(
            "broken",
            Changes(
                replace={"users": tables["users"].limit(0)},
                append={"menus": failing_df},
            ),
        )
    assert read_stored_rows(spark, output_dir) == read_stored_rows(spark, input_dir)


def test_input_and_output_dirs_must_differ(spark, input_dir):
    with pytest.raises(ValueError, match="must differ"):
        Publisher(spark, input_dir, f"file://{input_dir}/")


def test_layer_compaction_preserves_table_contents(
    spark, input_dir, output_dir, monkeypatch
):
    monkeypatch.setattr(releases, "LAYERS_PER_TIER", 2)
    publisher = Publisher(spark, input_dir, output_dir)
    for step in range(5):
        batch_df = spark.range(step, step + 2).withColumn("step", F.lit(step))
        tables = publisher.commit(
            "step", Changes(upsert={"latest": batch_df}, append={"history": batch_df})
        )
        assert (
            len(tables.files["latest"].folders) <= 2
            and len(tables.files["history"].folders) <= 2
        )
    assert collect_sorted_rows(tables["latest"]) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 4),
    ]
    assert tables["history"].count() == 10


def test_compaction_has_bounded_write_amplification():
    files = releases.TableFiles("id bigint", ["id"])
    sizes = {}
    for step in map(str, range(1000)):
        retained_layers, compacted_layers, files.tiers[step] = files.due_for_folding(
            files.appended
        )
        files.appended[:], sizes[step] = [*retained_layers, step], 1 + sum(
            map(sizes.get, compacted_layers)
        )
        assert len(files.appended) <= 15
    assert sum(sizes.values()) <= 5 * 1000 == 5 * sum(map(sizes.get, files.appended))


def test_compaction_merges_upsert_layers(spark, input_dir, output_dir, tmp_path):
    publisher = Publisher(spark, input_dir, output_dir)
    for _ in range(2):
        updated_df = (
            publisher.tables["users"]
            .filter("user_id = 1")
            .withColumn("age", F.col("age") + 3)
        )
        publisher.commit("birthdays", Changes(upsert={"users": updated_df}))
    compact_tables(spark, output_dir, str(tmp_path / "compact"))
    compacted = load_tables(spark, str(tmp_path / "compact"))
    assert collect_sorted_rows(compacted["users"], "user_id", "age") == [
        (1, 31),
        (2, 22),
    ]
    assert len(compacted.files["users"].folders) == 1


def test_job_cleans_up_intermediate_tables_after_publishing(
    spark, input_dir, output_dir
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.glob("*/*"))
    place_orders(spark, input_dir, output_dir)
    assert set(checkpoint_dir.glob("*/*")) == before


def test_deduct_stock_is_idempotent(spark, input_dir, output_dir):
    for _ in range(2):
        deduct_stock(spark, input_dir, output_dir)
        assert collect_sorted_rows(
            load_tables(spark, output_dir)["stock"], "quantity", "loose_grams"
        ) == [(149, 800), (999, 0)]


def test_place_orders_is_idempotent_on_own_output(
    spark, input_dir, output_dir, tmp_path
):
    outcomes = collect_sorted_rows(place_orders(spark, input_dir, output_dir))
    assert (
        collect_sorted_rows(place_orders(spark, output_dir, str(tmp_path / "again")))
        == outcomes
    )
    compact_tables(spark, str(tmp_path / "again"), str(tmp_path / "compact"))
    assert read_stored_rows(spark, str(tmp_path / "compact")) == read_stored_rows(
        spark, output_dir
    )
    compacted = load_tables(spark, str(tmp_path / "compact")).files.values()
    assert all(
        "/compact/" in path for table_files in compacted for path in table_files.folders
    )


@pytest.mark.parametrize(
    "name",
    [
        "recount_stock",
        "maintain_recipes",
        "delete_rows",
        "rekey_rows",
        "register_users",
    ],
)
def test_edit_jobs_are_idempotent_on_own_output(spark, hostile_dir, tmp_path, name):
    first_dir = str(tmp_path / "first")
    second_dir = str(tmp_path / "second")
    JOBS[name](spark, hostile_dir, first_dir)
    JOBS[name](spark, first_dir, second_dir)
    first_run = load_tables(spark, first_dir)
    second_run = load_tables(spark, second_dir)
    for table in (
        table
        for table in second_run
        if second_run.files[table] != first_run.files[table]
    ):
        assert Counter(map(str, second_run[table].collect())) == Counter(
            map(str, first_run[table].collect())
        )


def test_dump_can_be_restored_standalone(spark, input_dir, output_dir, tmp_path):
    JOBS["dump_and_reload"](spark, input_dir, output_dir)
    (dump_dir,) = Path(output_dir, "_dumps").iterdir()
    JOBS["restore_dump"](spark, str(dump_dir), str(tmp_path / "restored"))
    assert read_stored_rows(spark, str(tmp_path / "restored")) == read_stored_rows(
        spark, input_dir
    )


def test_business_flow_resumes_after_last_published_stage(
    spark, input_dir, output_dir, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(deliveries, "confirm_deliveries", lambda *_: 1 / 0)
        run_business_flow(spark, input_dir, output_dir)
    assert load_tables(spark, output_dir).step == "orders"
    summary = collect_sorted_rows(run_business_flow(spark, input_dir, output_dir))
    assert summary == [(1, 1699, 2, 1, 70000, 1, 35000, 0), (2, 1229, 0, 0, 0, 0, 0, 0)]
    assert len(list(Path(output_dir, releases.RELEASE_FOLDER).glob("*.json"))) == 4


def test_does_not_resume_when_input_changes(spark, input_dir, output_dir):
    def resume_and_commit():
        publisher = Publisher(spark, input_dir, output_dir)
        step = publisher.resume(publisher.opening.fingerprint())
        publisher.commit("first", Changes())
        return step

    assert [resume_and_commit(), resume_and_commit()] == [None, "first"]
    write_tables(Path(input_dir), make_base_tables())
    assert resume_and_commit() is None


def test_scratch_tables_persist_in_checkpoint_dir_until_scope_exits(spark):
    with scratch_scope(spark):
        scratch_file = Path(
            urlparse(materialize(spark.range(3), "numbers").inputFiles()[0]).path
        )
        assert (
            scratch_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and scratch_file.exists()
        )
    assert not scratch_file.exists()


def test_concurrent_actions_have_isolated_local_properties(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2)

    def set_and_get_property(value):
        sc.setLocalProperty("step", value)
        barrier.wait()
        return sc.getLocalProperty("step")

    assert map_concurrently(set_and_get_property, "ab") == {"a": "a", "b": "b"}


def test_cluster_requires_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=sc))


def test_cli_publishes_report(spark, input_dir, output_dir, capsys):
    main(["run", "quote_orders", "--input", input_dir, "--output", output_dir])
    assert "35000" in capsys.readouterr().out
    assert load_tables(spark, output_dir)["quote_orders"].count() == 3
