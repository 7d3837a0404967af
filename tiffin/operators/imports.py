"""Import order history from the edit log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.labels import ACCEPTED, first_matching_label
from tiffin.model import IN_TRANSIT, Changes, Tables, key_of
from tiffin.operators.allergens import blocked_dishes, with_allergic_flag
from tiffin.operators.booking import record_orders
from tiffin.operators.couriers import couriers
from tiffin.operators.derived import with_precomputed
from tiffin.operators.edits import IS_INVALID, read_payloads
from tiffin.operators.logs import BY_EDIT_TIME, filter_unprocessed
from tiffin.operators.orders import standings
from tiffin.operators.rationing import admit_on_stock
from tiffin.operators.rows import conform_to_schema, last_keys, next_key
from tiffin.operators.stock import dish_needs
from tiffin.plans.joins import skew_join, union_all
from tiffin.plans.ordering import sequenced, totals_before
from tiffin.sources.scratch import materialize

IMPORT_OUTCOMES = "import_outcomes"

_EDIT_COLUMNS = ["edit_id", "edited_at", "payload", "violations"]

# The condition under which an accepted import adds a row to each table.
_INSERT_CONDITIONS = {
    "meal_orders": "true",
    "schedules": "delivery_date is not null",
    "deliveries": "delivery_status is not null",
}


def _validate_imports(tables: Tables, log: DataFrame) -> DataFrame:
    """Parse imported orders, fill in missing values, and run the validations that precede the stock check."""
    edits = read_payloads(log, "meal_orders", "insert")
    edits = edits.selectExpr(
        *_EDIT_COLUMNS, "user_id", "menu_id", "staff_id as courier_id", "values.*"
    )
    edits = with_allergic_flag(skew_join(edits, standings(tables), "user_id"), tables)
    edits = skew_join(edits, tables["menus"].select("menu_id", "price"), "menu_id")
    edits = skew_join(
        edits, couriers(tables).withColumn("is_courier", F.lit(True)), "courier_id"
    )
    reject_code = first_matching_label(
        INVALID_ROW=IS_INVALID,
        INVALID_PORTIONS="portions < 1",
        NOT_SUBSCRIBED="not subscribed",
        NO_TARGET="target_kcal is null",
        ALLERGEN="allergic",
    )
    unknown_courier = "courier_id is not null and is_courier is null"
    is_dispatched = "delivery_date is not null and courier_id is not null"
    return edits.withColumns(
        {
            "reject_code": reject_code,
            "total_price": F.expr(
                "coalesce(total_price, try_multiply(price, portions))"
            ),
            "delivery_status": F.expr(
                f"if({is_dispatched}, coalesce(delivery_status, '{IN_TRANSIT}'), null)"
            ),
            "is_orphan": F.expr(
                f"subscribed is null or price is null or ({unknown_courier})"
            ),
        }
    ).drop("subscribed", "target_kcal", "allergic", "price", "is_courier")


def import_orders(tables: Tables, log: DataFrame) -> Changes:
    """Import historical orders with subscription, allergy and stock checks, but no cut-off, cap or courier assignment.

    A schedule is created if the order has a delivery date, and a delivery if it also has a courier.
    """
    tables = with_precomputed(tables, blocked_dishes, standings, dish_needs, last_keys)
    sorted_imports = sequenced(
        _validate_imports(tables, filter_unprocessed(log, tables, IMPORT_OUTCOMES)),
        BY_EDIT_TIME,
    )
    decisions = admit_on_stock(
        tables,
        sorted_imports,
        MISSING_PARENT="is_orphan",
        OUT_OF_RANGE="total_price is null",
    )
    decisions = materialize(decisions.drop("is_orphan"), "decided")
    with_offsets = totals_before(
        decisions.filter(ACCEPTED),
        [],
        **{table: f"int({cond})" for table, cond in _INSERT_CONDITIONS.items()},
    )
    accepted = with_offsets.withColumns(
        {
            key_of(table): next_key(tables, table, f"if({cond}, {table} + 1, null)")
            for table, cond in _INSERT_CONDITIONS.items()
        }
    )
    rejected = decisions.filter(f"not {ACCEPTED}").select(*_EDIT_COLUMNS, "reject_code")
    outcomes = materialize(
        union_all([rejected, accepted.drop("position", *_INSERT_CONDITIONS)]),
        "imported",
    )
    schedules = outcomes.filter("schedule_id is not null").drop("courier_id")
    deliveries = outcomes.filter("delivery_id is not null").withColumnRenamed(
        "delivery_status", "status"
    )
    return record_orders(tables, outcomes.filter(ACCEPTED)) | Changes(
        append={
            "schedules": conform_to_schema("schedules", schedules),
            "deliveries": conform_to_schema("deliveries", deliveries),
            IMPORT_OUTCOMES: outcomes,
        }
    )
