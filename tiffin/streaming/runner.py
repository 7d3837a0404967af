"""Connecting a stream to published tables, and feeding a stored log through it."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tiffin.model import Changes, Tables, key_of, get_schema
from tiffin.sources.files import Location
from tiffin.sources.releases import Publisher, Release
from tiffin.sources.scratch import materialize, scratch_scope

StreamJob = Callable[[DataFrame, Publisher], DataStreamWriter]

REPLAY_BATCHES = 3


def read_inbox(
    spark: SparkSession, table: str, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files that appear under `folder` as rows of `table`, oldest first."""
    reader = spark.readStream.schema(get_schema(table)).option(
        "recursiveFileLookup", True
    )
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(folder)


def publish_each_batch(
    stream: DataFrame,
    publisher: Publisher,
    name: str,
    apply: Callable[[Tables, DataFrame], Changes],
) -> DataStreamWriter:
    """A writer that publishes, as one release per batch, the changes that `apply` derives from it.

    A restart goes on from the latest release. After a crash Spark may hand over the last batch once more; the release
    names its batch, so that one is read to bring Spark's state up to date, but not applied again.
    """
    progress = publisher.folder / f"_progress/{name}"
    if publisher.resume(origin=name) is None and (progress / "commits").names():
        raise RuntimeError(
            f"another job has published to {publisher.folder} since the stream {name!r} last did"
        )

    def publish(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(publisher.spark):
            # Reading the batch back in the publisher's session restores adaptive execution, which streams turn off.
            rows = materialize(batch, "batch", publisher.spark)
            step = f"{name}, batch {batch_id}"
            if publisher.tables is publisher.opening or publisher.tables.step != step:
                publisher.commit(step, apply(publisher.tables, rows))

    return stream.writeStream.foreachBatch(publish).option(
        "checkpointLocation", str(progress)
    )


def _write_replay_batches(
    log: DataFrame, key: str, batches: int, parent: Location
) -> Location:
    """Write `log` to a new folder under `parent` as consecutive ranges of `key`, one subfolder each."""
    cuts = log.agg(
        F.percentile_approx(key, [part / batches for part in range(1, batches + 1)])
    ).first()[0]
    draft = parent / f"draft-{uuid4().hex}"
    if cuts is None:
        log.write.parquet(f"{draft}/batch=0")
    else:
        number = " + ".join(["0", *(f"int({key} > {cut})" for cut in cuts[:-1])])
        log.withColumn("batch", F.expr(f"lpad({number}, 6, '0')")).write.parquet(
            str(draft), partitionBy="batch"
        )
    return draft


def replay(
    job: StreamJob, table: str, publisher: Publisher, batches: int = REPLAY_BATCHES
) -> Release:
    """Run a stream job over the stored `table`, delivered in `batches` parts by ascending id; return the tables then.

    Each part is complete in the inbox before the stream looks. A replay that was stopped goes on where it was, and
    one over a log that has grown since takes in the new rows.
    """
    spark = publisher.spark
    home = publisher.folder / f"_replay/{job.__name__}"
    key = key_of(table)
    inbox, cuts = home / "inbox", home / "waiting"
    inbox.make_folder()
    cuts.make_folder()
    writer = job(read_inbox(spark, table, str(inbox)), publisher).trigger(
        availableNow=True
    )

    def deliver(cut: str) -> None:
        for part in (cuts / cut).names():
            if part.startswith("batch="):
                (cuts / cut / part).move_to(inbox / f"{cut}-{part}")
                writer.start().awaitTermination()

    if inbox.names():
        writer.start().awaitTermination()
    for cut in cuts.names():
        deliver(cut)
    if (version := publisher.opening.fingerprint(table)) not in cuts.names():
        log = publisher.opening[table]
        if inbox.names():
            delivered = spark.read.schema(log.schema).parquet(
                str(inbox), recursiveFileLookup=True
            )
            log = log.join(delivered, key, "left_anti")
        _write_replay_batches(log, key, batches, home).move_to(cuts / version)
        deliver(version)
    return publisher.tables
