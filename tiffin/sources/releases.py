"""Load tables from a directory and publish multi-table changes atomically.

An unversioned directory contains one `<table>.parquet` per table. An output directory contains releases instead:

    <table>/<release number>-<token>/   immutable Parquet files
    _releases/<release number>.json     manifest listing the data directories of each table

Data is written first and the manifest is renamed into place last, so readers never see a partially committed step.
A release references existing files for unchanged data, so appending to a large table writes only the new rows.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator, Mapping
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.model import LOGS, STORED_TABLES, Changes, key_of, get_schema
from tiffin.plans.joins import union_all
from tiffin.session import map_concurrently
from tiffin.sources.files import Location
from tiffin.sources.scratch import scratch_path, scratch_scope

RELEASE_FOLDER = "_releases"

# Number of append or upsert layers in one tier that are compacted into a single layer of the next tier. Over n steps,
# each row is rewritten O(log n) times and each table has O(log n) directories.
LAYERS_PER_TIER = 4


@dataclass(frozen=True)
class TableFiles:
    """A merge-on-read table: `base` plus `appended`, with the `upserted` layers merged by key, oldest first."""

    schema: str
    key: list[str]
    base: list[str] = field(default_factory=list)
    appended: list[str] = field(default_factory=list)
    upserted: list[str] = field(default_factory=list)
    tiers: dict[str, int] = field(default_factory=dict)

    @property
    def folders(self) -> list[str]:
        return self.base + self.appended + self.upserted

    def scan(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        return spark.read.schema(self.schema).parquet(*folders)

    def due_for_folding(self, layers: list[str]) -> tuple[list[str], list[str], int]:
        """Return the layers to retain, the layers to compact with a new one, and the tier of the resulting layer."""
        split, tier, num_peers = len(layers), 0, LAYERS_PER_TIER - 1
        while split >= num_peers and all(
            self.tiers.get(path, 0) == tier
            for path in layers[split - num_peers : split]
        ):
            split, tier = split - num_peers, tier + 1
        return layers[:split], layers[split:], tier

    def newest_upserts(self, spark: SparkSession, *pending: DataFrame) -> DataFrame:
        layers = [*(self.scan(spark, [path]) for path in self.upserted), *pending]
        if len(layers) == 1:
            return layers[0]
        combined_df = union_all(
            df.withColumn("_layer", F.lit(index)) for index, df in enumerate(layers)
        )
        recency_rank = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("_layer"))
        )
        return (
            combined_df.withColumn("_age", recency_rank)
            .filter("_age = 1")
            .drop("_layer", "_age")
        )

    def read(self, spark: SparkSession) -> DataFrame:
        data_paths = self.base + self.appended
        if not self.upserted:
            return self.scan(spark, data_paths)
        upserts_df = self.newest_upserts(spark)
        if not data_paths:
            return upserts_df
        return upserts_df.unionByName(
            self.scan(spark, data_paths).join(
                self.scan(spark, self.upserted), self.key, "left_anti"
            )
        )


class Release(Mapping[str, DataFrame]):
    """A consistent snapshot of all tables, loaded lazily using their declared schemas."""

    def __init__(
        self,
        spark: SparkSession,
        files: dict[str, TableFiles],
        step: str = "",
        origin: str = "",
    ):
        self.spark = spark
        self.files = files
        self.step = step
        self.origin = origin
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._frames:
            self._frames[table] = self.files[table].read(self.spark)
        return self._frames[table]

    def __contains__(self, table: object) -> bool:
        return table in self.files

    def __iter__(self) -> Iterator[str]:
        return iter(self.files)

    def __len__(self) -> int:
        return len(self.files)

    def fingerprint(self, *tables: str) -> str:
        """Return a hash of the current file metadata for `tables`, or for all tables if none are given."""
        paths = sorted(
            path for table in tables or self.files for path in self.files[table].folders
        )
        signatures = "\n".join(Location(self.spark, path).stamp() for path in paths)
        return hashlib.sha256(signatures.encode()).hexdigest()


def _get_latest_release_number(releases: Location) -> int:
    return max(
        (
            int(name.removesuffix(".json"))
            for name in releases.names()
            if name.endswith(".json")
        ),
        default=0,
    )


def _read_release(spark: SparkSession, releases: Location, number: int) -> Release:
    manifest = json.loads((releases / f"{number:08d}.json").read_text())
    files = {table: TableFiles(**entry) for table, entry in manifest["tables"].items()}
    return Release(spark, files, manifest["step"], manifest["origin"])


def load_tables(spark: SparkSession, folder: str) -> Release:
    """Load the latest release in `folder`, falling back to its `<table>.parquet` entries if it has no releases."""
    releases = Location(spark, f"{folder}/{RELEASE_FOLDER}")
    if number := _get_latest_release_number(releases):
        return _read_release(spark, releases, number)
    root = str(releases).removesuffix(RELEASE_FOLDER)
    return Release(
        spark,
        {
            name: TableFiles(
                get_schema(name), [key_of(name)], [f"{root}{name}.parquet"]
            )
            for name in STORED_TABLES | LOGS
        },
    )


class Publisher:
    """Applies steps to the tables in `input_dir` and publishes each result as a release in `output_dir`.

    Each run starts from the input, so its releases supersede those of earlier runs and reruns are idempotent. Call
    `resume` to continue from the output instead. Omitting `output_dir` performs a dry run that publishes to scratch
    space. An output directory supports only one writer at a time.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, output_dir: str | None = None
    ):
        self.spark = spark
        self.folder = Location(spark, output_dir or scratch_path(spark, "trial"))
        if str(self.folder) == str(Location(spark, input_dir)):
            raise ValueError("the output folder must differ from the input folder")
        self.opening = load_tables(spark, input_dir)
        self.tables = self.opening
        self._releases = self.folder / RELEASE_FOLDER
        self._number = _get_latest_release_number(self._releases)
        self._origin = ""

    def resume(self, origin: str) -> str | None:
        """Resume from the latest output release and return its step if its `origin` matches; otherwise return None."""
        self._origin = origin
        if self._number:
            latest = _read_release(self.spark, self._releases, self._number)
            if latest.origin == origin:
                self.tables = latest
                return latest.step
        return None

    def apply(
        self, step: str, operator: Callable[..., Changes], *args: object
    ) -> Release:
        """Commit the result of `operator(tables, *args)`, then delete the intermediate tables it created."""
        with scratch_scope(self.spark):
            return self.commit(step, operator(self.tables, *args))

    def commit(self, step: str, changes: Changes) -> Release:
        """Write `changes` and publish them atomically as a new release."""
        changed_tables = changes.replace | changes.append | changes.upsert
        files = self.tables.files | map_concurrently(
            lambda table: self._change(table, changes), changed_tables
        )
        manifest = {
            "step": step,
            "origin": self._origin,
            "tables": {name: asdict(entry) for name, entry in files.items()},
        }
        staging_path = self._releases / f"{uuid4().hex}.draft"
        staging_path.write_text(json.dumps(manifest, indent=1))
        staging_path.move_to(self._releases / f"{self._number + 1:08d}.json")
        self._number += 1
        self.tables = Release(self.spark, files, step, self._origin)
        return self.tables

    def _change(self, table: str, changes: Changes) -> TableFiles:
        files = self.tables.files.get(table)
        if files is None or table in changes.replace:
            df = (changes.upsert | changes.append | changes.replace)[table]
            schema = ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
            files = TableFiles(schema, changes.keys.get(table, df.columns[:1]))
        if table in changes.replace:
            files = replace(
                files,
                base=[
                    self._write(
                        table, changes.replace[table], changes.partition_by.get(table)
                    )
                ],
            )
        tiers = dict(files.tiers)
        if table in changes.append:
            retained, to_compact, tier = files.due_for_folding(files.appended)
            df = changes.append[table]
            path = self._write(
                table,
                (
                    files.scan(self.spark, to_compact).unionByName(df)
                    if to_compact
                    else df
                ),
            )
            files, tiers[path] = replace(files, appended=[*retained, path]), tier
        if table in changes.upsert:
            retained, to_compact, tier = files.due_for_folding(files.upserted)
            df = replace(files, upserted=to_compact).newest_upserts(
                self.spark, changes.upsert[table]
            )
            path = self._write(table, df)
            files, tiers[path] = replace(files, upserted=[*retained, path]), tier
        return replace(
            files,
            tiers={path: tiers[path] for path in files.folders if tiers.get(path)},
        )

    def _write(self, table: str, df: DataFrame, partition_by: str | None = None) -> str:
        path = f"{self.folder}/{table}/{self._number + 1:08d}-{uuid4().hex[:12]}"
        df.write.parquet(path, partitionBy=partition_by)
        return path


class CountingPublisher(Publisher):
    """Counts rows during each write and calls `check(table, count)`. If the check raises, the commit is aborted."""

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None,
        check: Callable[[str, int], None],
    ):
        super().__init__(spark, input_dir, output_dir)
        self._check = check

    def _write(self, table: str, df: DataFrame, partition_by: str | None = None) -> str:
        observation = Observation()
        path = super()._write(
            table, df.observe(observation, F.count("*").alias("rows")), partition_by
        )
        self._check(table, observation.get["rows"])
        return path
