"""Table schemas, constraints, foreign keys and enum values for the service."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

Tables = Mapping[str, DataFrame]

# Stored values, in the service's own language (Indonesian).
MALE, FEMALE = "l", "p"
BROWSING = "melihat-lihat"
SUBSCRIBED = "berlangganan"
IN_TRANSIT = "sedang diantar"
DELIVERED = "selesai / diterima"
MORNING = "pagi"
MIDDAY = "siang"
EVENING = "malam"
KILOGRAMS, PIECES = "kg", "pcs"
ADMIN = "admin"
NUTRITIONIST = "nutritionist"
COURIER = "courier"

# Inclusive cut-off time for same-day delivery in each meal slot.
SLOT_CUT_OFFS = {MORNING: "06:00:00", MIDDAY: "10:00:00", EVENING: "15:00:00"}

# Sentinel default for timestamp columns: use the time the row was inserted.
TIME_OF_ENTRY = "time of entry"

CASCADE = "cascade"
SET_NULL = "set null"
RESTRICT = "restrict"


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints. `length` counts code points; `default` is given as a string."""

    name: str
    type: str = "bigint"
    nullable: bool = False
    length: int | None = None
    values: tuple[str, ...] = ()
    non_negative: bool = False
    default: str | None = None


@dataclass(frozen=True)
class ForeignKey:
    """A reference from `table.column` to the primary key of `parent`, optionally limited to staff with `role`."""

    table: str
    column: str
    parent: str
    on_delete: str = RESTRICT
    role: str | None = None


def _nullable_id_fields(*names: str) -> tuple[Field, ...]:
    return tuple(Field(name, nullable=True) for name in names)


# Parent tables precede their children. The first column of each table is its primary key.
STORED_TABLES: dict[str, tuple[Field, ...]] = {
    "staff": (
        Field("staff_id"),
        Field("staff_role", "string", values=(ADMIN, NUTRITIONIST, COURIER)),
        Field("staff_name", "string", nullable=True, length=100),
    ),
    "users": (
        Field("user_id"),
        Field("user_name", "string", length=100),
        Field("age"),
        Field("address", "string", length=255),
        Field("weight_kg", "decimal(5,2)"),
        Field("height_cm", "decimal(5,2)"),
        Field("sex", "string", values=(MALE, FEMALE)),
        Field("status", "string", values=(BROWSING, SUBSCRIBED), default=BROWSING),
    ),
    "targets": (
        Field("user_id"),
        Field("nutritionist_id"),
        Field("target_kcal"),
        Field("protein_g", "decimal(5,2)"),
        Field("fat_g", "decimal(5,2)"),
        Field("carb_g", "decimal(5,2)"),
    ),
    "allergies": (
        Field("allergy_id"),
        Field("user_id"),
        Field("allergy", "string", length=100),
    ),
    "menus": (
        Field("menu_id"),
        Field("menu_name", "string", length=100),
        Field("price"),
        Field("kcal", non_negative=True, default="0"),
        Field("allergen_category", "string", nullable=True, length=100),
        Field("ingredients", "string"),
    ),
    "stock": (
        Field("stock_id"),
        Field("admin_id"),
        Field("ingredient", "string", length=100),
        Field("unit", "string", values=(KILOGRAMS, PIECES)),
        Field("quantity", default="0"),
        Field("loose_grams", default="0"),
    ),
    "recipes": (
        Field("recipe_id"),
        Field("menu_id"),
        Field("stock_id"),
        Field("amount", non_negative=True),
    ),
    "meal_orders": (
        Field("order_id"),
        Field("user_id"),
        Field("menu_id"),
        Field("slot", "string", values=tuple(SLOT_CUT_OFFS)),
        Field("portions"),
        Field("ordered_at", "timestamp_ntz", default=TIME_OF_ENTRY),
        Field("total_price"),
    ),
    "schedules": (
        Field("schedule_id"),
        Field("order_id", nullable=True),
        Field("user_id"),
        Field("menu_id"),
        Field("courier_id", nullable=True),
        Field("delivery_date", "date"),
        Field("dispatch_status", "string", nullable=True, length=100),
    ),
    "deliveries": (
        Field("delivery_id"),
        Field("schedule_id"),
        Field("courier_id"),
        Field("status", "string", length=50, default=IN_TRANSIT),
        Field("order_status", "string", nullable=True, length=50),
    ),
}

# Logs of pending requests and direct edits. Rows with the same id are exact duplicates.
LOGS: dict[str, tuple[Field, ...]] = {
    "requests": (
        Field("request_id"),
        Field("requested_at", "timestamp_ntz"),
        Field("kind", "string"),
        *_nullable_id_fields("user_id", "menu_id"),
        Field("slot", "string", nullable=True),
        Field("portions", nullable=True),
        *_nullable_id_fields("schedule_id", "nutritionist_id"),
        Field("for_date", "date", nullable=True),
    ),
    "edits": (
        Field("edit_id"),
        Field("edited_at", "timestamp_ntz"),
        Field("table_name", "string"),
        Field("kind", "string"),
        *_nullable_id_fields(
            "user_id",
            "menu_id",
            "stock_id",
            "recipe_id",
            "order_id",
            "schedule_id",
            "staff_id",
        ),
        *_nullable_id_fields("new_user_id", "new_menu_id"),
        Field("payload", "string", nullable=True),
    ),
}

FOREIGN_KEYS = (
    ForeignKey("targets", "user_id", "users", CASCADE),
    ForeignKey("targets", "nutritionist_id", "staff", role=NUTRITIONIST),
    ForeignKey("allergies", "user_id", "users", CASCADE),
    ForeignKey("stock", "admin_id", "staff", role=ADMIN),
    ForeignKey("recipes", "menu_id", "menus", CASCADE),
    ForeignKey("recipes", "stock_id", "stock", CASCADE),
    ForeignKey("meal_orders", "user_id", "users"),
    ForeignKey("meal_orders", "menu_id", "menus"),
    ForeignKey("schedules", "order_id", "meal_orders", SET_NULL),
    ForeignKey("schedules", "user_id", "users"),
    ForeignKey("schedules", "menu_id", "menus"),
    ForeignKey("schedules", "courier_id", "staff", role=COURIER),
    ForeignKey("deliveries", "schedule_id", "schedules", CASCADE),
    ForeignKey("deliveries", "courier_id", "staff", role=COURIER),
)


def get_fields(table: str) -> tuple[Field, ...]:
    return (STORED_TABLES | LOGS)[table]


def get_columns(table: str) -> list[str]:
    return [column.name for column in get_fields(table)]


def key_of(table: str) -> str:
    return get_fields(table)[0].name


def get_schema(table: str) -> str:
    return ", ".join(f"{column.name} {column.type}" for column in get_fields(table))


def get_foreign_keys(table: str) -> list[ForeignKey]:
    return [fk for fk in FOREIGN_KEYS if fk.table == table]


def _non_key_fields(table: str) -> tuple[Field, ...]:
    fk_columns = {fk.column for fk in get_foreign_keys(table)}
    return tuple(
        column for column in get_fields(table)[1:] if column.name not in fk_columns
    )


# Fields allowed in an edit's JSON payload; ids are stored in the edit's own columns. An imported order may omit its
# price and may include delivery details.
PAYLOAD_FIELDS: dict[str, tuple[Field, ...]] = {
    **{
        table: _non_key_fields(table)
        for table in ("users", "menus", "stock", "recipes", "allergies", "deliveries")
    },
    "meal_orders": (
        *(
            replace(column, nullable=column.name == "total_price")
            for column in _non_key_fields("meal_orders")
        ),
        Field("delivery_date", "date", nullable=True),
        Field("delivery_status", "string", nullable=True, length=50),
    ),
}


@dataclass(frozen=True)
class Changes:
    """The writes produced by one step, keyed by table name and published together.

    Upserts match on the first column unless `keys` specifies other merge keys. `partition_by` sets the partition
    column of a replaced table.
    """

    replace: dict[str, DataFrame] = field(default_factory=dict)
    append: dict[str, DataFrame] = field(default_factory=dict)
    upsert: dict[str, DataFrame] = field(default_factory=dict)
    keys: dict[str, list[str]] = field(default_factory=dict)
    partition_by: dict[str, str] = field(default_factory=dict)

    def __or__(self, other: Changes) -> Changes:
        """Merge the changes of two steps. Raise `ValueError` if both list the same table under the same field."""
        combined = {}
        for kind, entries in vars(self).items():
            other_entries = getattr(other, kind)
            if conflicts := entries.keys() & other_entries.keys():
                raise ValueError(
                    f"both steps have an entry under {kind} for {sorted(conflicts)}"
                )
            combined[kind] = entries | other_entries
        return Changes(**combined)
