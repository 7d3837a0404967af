"""Imports from the Indonesian schema match a row-by-row reference implementation, and exports round-trip."""

from collections import Counter, defaultdict
from itertools import count

import pyarrow.parquet as pq
import pytest

from tests.support import assert_rows, collect_sorted_rows
from tiffin.jobs.loading import export_indonesian, import_indonesian, load_snapshot
from tiffin.model import STORED_TABLES, get_columns, get_fields, get_foreign_keys
from tiffin.operators.integrity import check_foreign_keys, duplicate_keys
from tiffin.operators.migration import DUMP_OUTCOMES, import_dump
from tiffin.sources.indonesian import (
    TABLE_MAPPINGS,
    STAFF_TABLE_MAPPINGS,
    TABLE_COLUMNS,
    read_dump,
)
from tiffin.sources.releases import load_tables
from tiffin.sources.scratch import materialize


def is_valid(table, row):
    def satisfies_constraints(field, value):
        if value is None:
            return field.nullable
        allowed = not field.values or value.lower() in field.values
        return (
            allowed
            and not (field.length and len(value) > field.length)
            and not (field.non_negative and value < 0)
        )

    return all(
        satisfies_constraints(field, row.get(field.name)) for field in get_fields(table)
    )


def import_sequentially(dump):
    by_source = defaultdict(list)
    for row in sorted(dump, key=lambda row: row["dump_id"]):
        by_source[row["source_table"]].append(row)
    ids = {
        role: {row.get(f"id_{name}") for row in by_source[name]} - {None}
        for role, (name, _) in STAFF_TABLE_MAPPINGS.items()
    }
    collisions = [
        ("nutritionist", key) for key in sorted(ids["nutritionist"] & ids["courier"])
    ]
    collisions += [
        ("admin", key)
        for key in sorted(ids["admin"] & (ids["courier"] | ids["nutritionist"]))
    ]
    new_ids = dict(zip(collisions, count(max(set().union(*ids.values())) + 1)))
    imported_ids = defaultdict(dict)
    for kind, (name, _) in (STAFF_TABLE_MAPPINGS | TABLE_MAPPINGS).items():
        table, seen_keys = kind if kind in TABLE_MAPPINGS else "staff", set()
        for source_row in by_source.pop(name, []):
            key, *values = map(source_row.get, TABLE_COLUMNS[name])
            row = dict(
                zip(
                    get_columns(table),
                    [key, *values] if kind in TABLE_MAPPINGS else [key, kind, *values],
                )
            )
            foreign_keys = [
                fk for fk in get_foreign_keys(table) if row[fk.column] is not None
            ]
            if key in seen_keys or not is_valid(table, row):
                outcome = "INVALID", None, None
            elif any(
                row[fk.column] not in imported_ids[fk.role or fk.parent]
                for fk in foreign_keys
            ):
                outcome = "ORPHANED", None, None
            else:
                imported_ids[kind][key] = new_ids.get((kind, key), key)
                staff_refs = (
                    imported_ids[fk.role][row[fk.column]]
                    for fk in foreign_keys
                    if fk.role
                )
                outcome = "KEPT", imported_ids[kind][key], next(staff_refs, None)
            seen_keys.add(key)
            yield source_row["dump_id"], name, key, table, *outcome
    for name, unmapped_rows in by_source.items():
        yield from (
            (row["dump_id"], name, None, None, "INVALID", None, None)
            for row in unmapped_rows
        )


def test_sample_dump_import_matches_reference(spark, sample_dir, tmp_path):
    outcomes = import_indonesian(spark, sample_dir, str(tmp_path))
    expected = list(
        import_sequentially(
            pq.read_table(f"{sample_dir}/indonesian_dump.parquet").to_pylist()
        )
    )
    assert_rows(outcomes, expected)
    tables = load_tables(spark, str(tmp_path))
    assert check_foreign_keys(tables).isEmpty() and duplicate_keys(tables).isEmpty()
    row_counts = Counter(
        table if outcome == "KEPT" else "quarantine"
        for *_, table, outcome, _, _ in expected
    )
    assert {table: tables[table].count() for table in row_counts} == row_counts


def test_import_handles_duplicate_keys_nulls_and_unknown_tables(spark, sample_dir):
    stock = {
        "source_table": "stok_bahan",
        "nama_bahan": "rice",
        "satuan": "KG",
        "jumlah_stok": 1,
        "sisa_gram": 0,
    }
    dump = [
        {"source_table": "kurir", "id_kurir": 1, "nama_kurir": "n" * 101},
        {"source_table": "kurir", "id_kurir": 1, "nama_kurir": "second"},
        {"source_table": "kurir", "id_kurir": 2, "nama_kurir": "sound"},
        *(
            {"source_table": "ahli_gizi", "id_ahli_gizi": key}
            for key in (1, 1, 3, None)
        ),
        *({"source_table": "admin", "id_admin": key} for key in (3, 4)),
        *(
            stock | {"id_stok": key, "id_admin": admin}
            for key, admin in ((1, 3), (2, 6), (3, 2), (4, None), (1, 4))
        ),
        {"source_table": "Menu", "id_menu": 1},
    ]
    dump = [row | {"dump_id": dump_id} for dump_id, row in enumerate(dump)]
    unnamed_courier = {"dump_id": 99, "source_table": "kurir", "id_kurir": 0}
    dump_df = spark.createDataFrame(
        [*dump, unnamed_courier], read_dump(spark, sample_dir).schema
    )
    expected = [
        *import_sequentially(dump),
        (99, "kurir", 0, "staff", "INVALID", None, None),
    ]
    assert_rows(
        import_dump(materialize(dump_df, "dump")).replace[DUMP_OUTCOMES], expected
    )


def test_export_round_trips_valid_rows(spark, hostile_dir, tmp_path):
    export_dir, imported, valid = (
        str(tmp_path / name) for name in ("exported", "back", "sound")
    )
    row_counts = dict(
        collect_sorted_rows(export_indonesian(spark, hostile_dir, export_dir))
    )
    assert (
        sum(row_counts.values())
        == load_snapshot(spark, hostile_dir, valid)
        .selectExpr("sum(rows_read)")
        .first()[0]
    )
    assert (
        import_indonesian(spark, export_dir, imported)
        .filter("outcome != 'KEPT'")
        .isEmpty()
    )
    imported = load_tables(spark, imported)
    valid = dict(load_tables(spark, valid))
    mapped_staff = valid["staff"].filter(
        valid["staff"].staff_role.isin(*STAFF_TABLE_MAPPINGS)
    )
    expected_staff = mapped_staff.filter(
        "staff_role != 'courier' or staff_name is not null"
    )
    assert collect_sorted_rows(
        imported["staff"], "staff_id", "staff_role"
    ) == collect_sorted_rows(expected_staff, "staff_id", "staff_role")
    for table in list(STORED_TABLES)[1:-2]:
        assert Counter(imported[table].collect()) == Counter(valid[table].collect())
    assert (
        imported["deliveries"].exceptAll(valid["deliveries"]).isEmpty()
        and check_foreign_keys(imported).isEmpty()
    )
    with pytest.raises(FileExistsError):
        export_indonesian(spark, hostile_dir, export_dir)
