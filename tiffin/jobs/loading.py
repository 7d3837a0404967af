"""Jobs for bulk table import and export."""

from __future__ import annotations

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tiffin.model import LOGS, STORED_TABLES, Changes, Tables, get_schema
from tiffin.operators import integrity, migration, quarantine
from tiffin.plans.joins import union_all
from tiffin.session import map_concurrently
from tiffin.sources import indonesian
from tiffin.sources.csv_dump import read_dump, write_dump
from tiffin.sources.files import Location
from tiffin.sources.releases import CountingPublisher, Publisher, load_tables
from tiffin.sources.scratch import scratch_path, scratch_scope


def _count_table_rows(tables: Tables, names: Iterable[str]) -> DataFrame:
    return union_all(
        tables[name].selectExpr(f"'{name}' as table_name", "count(*) as row_count")
        for name in names
    )


def _empty_logs(spark: SparkSession) -> Changes:
    return Changes(
        replace={name: spark.createDataFrame([], get_schema(name)) for name in LOGS}
    )


def load_snapshot(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the stored tables, excluding rows that violate a constraint. Returns row counts per table.

    Invalid rows and their dependent rows are written to the `quarantine` table with a reason.
    """
    publisher = Publisher(spark, input_dir, output_dir)
    return quarantine.summary(publisher.apply("snapshot", quarantine.sift))


def dump_and_reload(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Dump the stored tables to CSV and republish them from those files alone to verify that the dump is restorable.

    The dump is kept under `_dumps` in the output directory. Returns the reloaded users with counts from other tables.
    Rows are counted on write and on reload, and nothing is published unless the counts match.
    """
    observations = {table: Observation() for table in STORED_TABLES}

    def check_row_count(table: str, actual: int) -> None:
        expected = observations[table].get["rows"]
        if actual != expected:
            raise RuntimeError(
                f"the dump of {table} has {actual} rows instead of {expected}"
            )

    publisher = CountingPublisher(spark, input_dir, output_dir, check_row_count)
    dump_dir = f"{publisher.folder}/_dumps/{uuid4().hex[:12]}"

    def round_trip_csv(table: str) -> DataFrame:
        write_dump(
            publisher.tables[table].observe(
                observations[table], F.count("*").alias("rows")
            ),
            f"{dump_dir}/{table}",
        )
        return read_dump(spark, table, f"{dump_dir}/{table}")

    reloaded = map_concurrently(round_trip_csv, STORED_TABLES)
    return integrity.user_digest(publisher.commit("reload", Changes(replace=reloaded)))


def restore_dump(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the tables of a CSV dump (e.g. from `dump_and_reload`) with empty logs. Returns row counts per table."""
    dump_tables = {
        table: read_dump(spark, table, f"{input_dir}/{table}")
        for table in STORED_TABLES
    }
    if duplicate := integrity.duplicate_keys(dump_tables).first():
        raise ValueError(
            f"{duplicate.table_name} holds the key {duplicate.key_value} more than once"
        )
    restored = Publisher(spark, input_dir, output_dir).commit(
        "import", Changes(replace=dump_tables) | _empty_logs(spark)
    )
    return _count_table_rows(restored, dump_tables)


def compact_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite every table in full so that the output directory is self-contained. Returns row counts per table."""
    publisher = Publisher(spark, input_dir, output_dir)
    keys = {name: files.key for name, files in publisher.tables.files.items()}
    return _count_table_rows(
        publisher.commit(
            "compaction", Changes(replace=dict(publisher.tables), keys=keys)
        ),
        keys,
    )


def export_indonesian(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the stored tables as the twelve `<name>.parquet` tables of the Indonesian schema. Returns row counts.

    Rows that a relational database would reject, and their dependent rows, go to `quarantine.parquet` with a reason.
    The output directory must not contain a previous export.
    """
    export_dir = Location(spark, output_dir or scratch_path(spark, "trial"))
    with scratch_scope(spark):
        exported = migration.export_tables(load_tables(spark, input_dir))
        indonesian.write_tables(exported, export_dir)
    return _count_table_rows(
        map_concurrently(
            lambda name: spark.read.parquet(f"{export_dir}/{name}.parquet"), exported
        ),
        exported,
    )


def import_indonesian(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a dump, or twelve tables, in the Indonesian schema as stored tables. Returns each row's outcome.

    Staff ids that collide across roles are remapped, along with their foreign keys. Rows that violate a constraint are
    written to the `quarantine` table. The logs start empty.
    """
    publisher = Publisher(spark, input_dir, output_dir)
    with scratch_scope(spark):
        changes = migration.import_dump(indonesian.read_dump(spark, input_dir))
        return publisher.commit("import", changes | _empty_logs(spark))[
            migration.DUMP_OUTCOMES
        ]
