"""Import and export for the Indonesian schema used by relational hosts, as one dump or twelve Parquet tables.

This schema stores admins, nutritionists and couriers in three tables with independent ID sequences. A dump is the
union of all twelve tables: each row has a unique `dump_id`, its `source_table`, and the columns of every table.
"""

from __future__ import annotations

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.model import ADMIN, COURIER, NUTRITIONIST, Tables, get_columns, get_fields
from tiffin.plans.joins import union_all
from tiffin.session import map_concurrently
from tiffin.sources.files import Location
from tiffin.sources.scratch import materialize

DUMP_NAME = "indonesian_dump"

# Maps each stored table to its Indonesian table and column names. Column order must match `tiffin.model`.
TABLE_MAPPINGS = {
    "users": (
        "user_biasa",
        "id_user nama umur alamat berat_badan tinggi_badan jenis_kelamin status_user",
    ),
    "targets": (
        "target_gizi",
        "id_user id_ahli_gizi target_kalori protein lemak karbo",
    ),
    "allergies": ("user_alergi", "id_user_alergi id_user nama_alergi"),
    "menus": (
        "menu",
        "id_menu nama_menu harga_menu kalori_menu kategori_alergen bahan_isi_menu",
    ),
    "stock": ("stok_bahan", "id_stok id_admin nama_bahan satuan jumlah_stok sisa_gram"),
    "recipes": ("resep_menu", "id_resep id_menu id_stok kebutuhan_bahan"),
    "meal_orders": (
        "pemesanan",
        "id_pemesanan id_user id_menu kategori_waktu jumlah_porsi tanggal_pesan total_harga",
    ),
    "schedules": (
        "jadwal_pengiriman",
        "id_jadwal id_pemesanan id_user id_menu id_kurir tanggal_hari status_antar",
    ),
    "deliveries": (
        "detail_pengiriman",
        "id_detail_kirim id_jadwal id_kurir status_pengiriman status_pemesanan",
    ),
}

# Maps each staff role to its Indonesian table, ID column and optional name column.
STAFF_TABLE_MAPPINGS = {
    ADMIN: ("admin", "id_admin"),
    NUTRITIONIST: ("ahli_gizi", "id_ahli_gizi"),
    COURIER: ("kurir", "id_kurir nama_kurir"),
}

TABLE_COLUMNS = {
    name: columns.split()
    for name, columns in (STAFF_TABLE_MAPPINGS | TABLE_MAPPINGS).values()
}

_STAFF_COLUMNS = ("staff_id", "staff_name")
_COLUMN_TYPES = {"nama_kurir": "string"} | {
    column: field.type
    for table, (name, _) in TABLE_MAPPINGS.items()
    for column, field in zip(TABLE_COLUMNS[name], get_fields(table))
}


def _build_schema_ddl(columns: Iterable[str]) -> str:
    return ", ".join(f"{column} {_COLUMN_TYPES[column]}" for column in columns)


def read_dump(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the dump in `input_dir`, falling back to a union of the twelve `<name>.parquet` tables."""
    if Location(spark, f"{input_dir}/{DUMP_NAME}.parquet").exists():
        reader = spark.read.schema(
            f"dump_id bigint, source_table string, {_build_schema_ddl(_COLUMN_TYPES)}"
        )
        return reader.parquet(f"{input_dir}/{DUMP_NAME}.parquet")
    combined_df = union_all(
        spark.read.schema(_build_schema_ddl(columns))
        .parquet(f"{input_dir}/{name}.parquet")
        .withColumn("source_table", F.lit(name))
        for name, columns in TABLE_COLUMNS.items()
    )
    return materialize(
        combined_df.withColumn("dump_id", F.monotonically_increasing_id()), "dump"
    )


def from_indonesian(dump_df: DataFrame) -> dict[str, DataFrame]:
    """Split a dump into the ten stored tables, preserving `dump_id`. Staff IDs may collide across roles."""

    def extract_table(source_table: str, target_columns: Iterable[str]) -> DataFrame:
        columns = (
            F.col(source).alias(target)
            for source, target in zip(TABLE_COLUMNS[source_table], target_columns)
        )
        return dump_df.filter(F.col("source_table") == source_table).select(
            "dump_id", "source_table", *columns
        )

    staff_df = union_all(
        extract_table(name, _STAFF_COLUMNS).withColumn("staff_role", F.lit(role))
        for role, (name, _) in STAFF_TABLE_MAPPINGS.items()
    )
    return {"staff": staff_df} | {
        table: extract_table(name, get_columns(table))
        for table, (name, _) in TABLE_MAPPINGS.items()
    }


def to_indonesian(tables: Tables) -> dict[str, DataFrame]:
    """Return the twelve Indonesian tables by name, dropping staff with unmapped roles and the names of non-couriers."""
    exported = {}
    for role, (name, _) in STAFF_TABLE_MAPPINGS.items():
        columns = (
            F.col(source).alias(target)
            for source, target in zip(_STAFF_COLUMNS, TABLE_COLUMNS[name])
        )
        exported[name] = (
            tables["staff"].filter(F.col("staff_role") == role).select(*columns)
        )
    for table, (name, _) in TABLE_MAPPINGS.items():
        exported[name] = (
            tables[table].select(*get_columns(table)).toDF(*TABLE_COLUMNS[name])
        )
    return exported


def write_tables(tables: Tables, output_dir: Location) -> None:
    """Write each table to a new `<name>.parquet` in `output_dir`, staging all writes before renaming any into place."""
    if existing_names := set(output_dir.names()) & {
        f"{name}.parquet" for name in tables
    }:
        raise FileExistsError(
            f"{output_dir} already holds {', '.join(sorted(existing_names))}"
        )
    staging_prefix = f"_draft-{uuid4().hex}"
    map_concurrently(
        lambda name: tables[name].write.parquet(
            f"{output_dir}/{staging_prefix}-{name}"
        ),
        tables,
    )
    for name in tables:
        (output_dir / f"{staging_prefix}-{name}").move_to(
            output_dir / f"{name}.parquet"
        )
