"""Apply inserts from the edit log, enforcing declared constraints. Invalid rows are rejected without failing the batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.labels import ACCEPTED, first_matching_label
from tiffin.model import Changes, Tables, get_foreign_keys, key_of
from tiffin.operators.edits import IS_INVALID, get_edits, read_payloads
from tiffin.operators.integrity import parent_keys
from tiffin.operators.logs import BY_EDIT_TIME, filter_unprocessed
from tiffin.operators.rows import conform_to_schema
from tiffin.plans.joins import skew_join, union_all
from tiffin.plans.ordering import with_row_number, sequenced
from tiffin.sources.scratch import materialize

INSERT_OUTCOMES = "insert_outcomes"

# Inserts into these tables may specify an explicit primary key.
SELF_KEYED_TABLES = ("users", "menus", "stock")

_EDIT_COLUMNS = [
    "edit_id",
    "edited_at",
    "table_name",
    "payload",
    "violations",
    "reject_code",
]


def _stored_keys(tables: Tables, table: str) -> DataFrame:
    return tables[table].selectExpr(
        f"'{table}' as table_name", f"{key_of(table)} as row_id"
    )


def _with_new_keys(inserts: DataFrame, used_keys: Sequence[DataFrame]) -> DataFrame:
    """Assign consecutive `row_id` values to sequenced inserts per `table_name`, starting after the maximum in `used_keys`."""
    max_keys = (
        union_all(used_keys).groupBy("table_name").agg(F.max("row_id").alias("largest"))
    )
    numbered_inserts = skew_join(
        with_row_number(inserts, ["table_name"], "number"), max_keys, "table_name"
    )
    return numbered_inserts.withColumn(
        "row_id", F.expr("try_add(coalesce(largest, 0), number)")
    ).drop("largest", "number")


def assign_ids(tables: Tables, log: DataFrame, names: Sequence[str]) -> DataFrame:
    """Assign a `row_id` in edit-time order to every insert, valid or not, into the tables in `names`."""
    inserts = sequenced(
        get_edits(log.select(*BY_EDIT_TIME, "table_name", "kind"), names, "insert"),
        BY_EDIT_TIME,
    )
    return _with_new_keys(inserts, [_stored_keys(tables, name) for name in names])


def key_collisions(tables: Tables, log: DataFrame) -> DataFrame:
    """Return primary keys that occur more than once across stored rows and inserts with explicit keys."""
    key_cases = " ".join(
        f"when '{name}' then {key_of(name)}" for name in SELF_KEYED_TABLES
    )
    keyed_edits = log.selectExpr(
        "edit_id", "table_name", "kind", f"case table_name {key_cases} end as row_id"
    )
    keyed_inserts = get_edits(
        keyed_edits.filter("row_id is not null"), SELF_KEYED_TABLES, "insert"
    )
    return (
        union_all(
            [keyed_inserts, *(_stored_keys(tables, name) for name in SELF_KEYED_TABLES)]
        )
        .groupBy("table_name", F.col("row_id").alias("key_value"))
        .agg(
            F.count("*").alias("holders"),
            F.expr("count_if(edit_id is null) as stored_rows"),
            F.min("edit_id").alias("first_edit_id"),
        )
        .filter("holders > 1")
    )


def _validate_inserts(tables: Tables, log: DataFrame, table: str) -> DataFrame:
    """Validate each insert into `table` independently. The new row, without its key, is in a struct named after the table."""
    edits = read_payloads(log, table, "insert")
    edits = edits.withColumn(
        "row_id",
        (
            F.col(key_of(table))
            if table in SELF_KEYED_TABLES
            else F.lit(None).cast("bigint")
        ),
    )
    reject_conditions = {"INVALID_ROW": IS_INVALID}
    foreign_keys = get_foreign_keys(table)
    for fk in foreign_keys:
        parents = parent_keys(tables, fk).withColumn(f"has_{fk.column}", F.lit(True))
        edits = skew_join(
            edits.withColumn(fk.column, F.col(key_of(fk.parent))), parents, fk.column
        )
    if foreign_keys:
        reject_conditions["MISSING_PARENT"] = " or ".join(
            f"has_{fk.column} is null" for fk in foreign_keys
        )
    if table in SELF_KEYED_TABLES:
        edits = skew_join(
            edits,
            _stored_keys(tables, table).selectExpr("row_id", "true as is_stored"),
            "row_id",
        )
        reject_conditions["DUPLICATE_KEY"] = "is_stored"
    row = F.struct(*(fk.column for fk in foreign_keys), "values.*")
    return edits.withColumn(
        "reject_code", first_matching_label(**reject_conditions)
    ).select(*_EDIT_COLUMNS, "row_id", row.alias(table))


def append_rows(tables: Tables, log: DataFrame, names: Sequence[str]) -> Changes:
    """Apply unprocessed inserts to the tables in `names`, accepting only the first valid insert for each explicit key."""
    log = filter_unprocessed(log, tables, INSERT_OUTCOMES)
    inserts = sequenced(
        union_all(_validate_inserts(tables, log, name) for name in names), BY_EDIT_TIME
    )
    key_columns = ["table_name", "row_id"]
    keyed_inserts = inserts.filter(f"{ACCEPTED} and row_id is not null")
    used_keys = [
        keyed_inserts.select(*key_columns),
        *(_stored_keys(tables, name) for name in names),
    ]
    with_first_position = skew_join(
        keyed_inserts,
        keyed_inserts.groupBy(*key_columns).agg(F.min("position").alias("first")),
        key_columns,
    )
    with_generated_keys = _with_new_keys(
        inserts.filter(f"{ACCEPTED} and row_id is null"), used_keys
    )
    outcomes = union_all(
        [
            inserts.filter(f"not {ACCEPTED}"),
            with_first_position.withColumn(
                "reject_code", first_matching_label(DUPLICATE_KEY="position > first")
            ),
            with_generated_keys.withColumn(
                "reject_code", first_matching_label(OUT_OF_RANGE="row_id is null")
            ),
        ]
    )
    outcomes = materialize(
        outcomes.selectExpr(
            *_EDIT_COLUMNS, f"if({ACCEPTED}, row_id, null) as row_id", *names
        ),
        "inserts",
    )

    def get_accepted_rows(name: str) -> DataFrame:
        accepted = outcomes.filter(f"{ACCEPTED} and table_name = '{name}'")
        return conform_to_schema(
            name, accepted.selectExpr(f"row_id as {key_of(name)}", f"{name}.*")
        )

    return Changes(
        append={
            INSERT_OUTCOMES: outcomes.drop(*names),
            **{name: get_accepted_rows(name) for name in names},
        }
    )
