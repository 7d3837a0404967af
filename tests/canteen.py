"""Synthetic canteen test data, small enough to verify by hand: two users, four menu items and two couriers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tiffin.model import BROWSING, DELIVERED, SUBSCRIBED, get_columns

TODAY = dt.date(2024, 1, 15)
YESTERDAY = TODAY - dt.timedelta(days=1)
TOMORROW = TODAY + dt.timedelta(days=1)


def make_timestamp(time_str: str, day: dt.date = TODAY) -> dt.datetime:
    return dt.datetime.combine(day, dt.time.fromisoformat(time_str))


def rows(table: str, *values: tuple) -> list[dict]:
    return [dict(zip(get_columns(table), row)) for row in values]


def make_user(
    user_id: int, sex: str, weight: str, height: str, age: int, status: str = SUBSCRIBED
) -> dict:
    return rows(
        "users",
        (
            user_id,
            f"user {user_id}",
            age,
            "",
            Decimal(weight),
            Decimal(height),
            sex,
            status,
        ),
    )[0]


def target(user_id: int, kcal: int) -> dict:
    return rows("targets", (user_id, 3, kcal, Decimal(1), Decimal(1), Decimal(1)))[0]


def make_requests(*requests: dict) -> list[dict]:
    """Build request rows with sequential IDs starting at 1 and a default `requested_at` of 05:00."""
    return [
        {"request_id": request_id, "requested_at": make_timestamp("05:00")} | request
        for request_id, request in enumerate(requests, 1)
    ]


def order(portions: int = 1, menu_id: int = 1, user_id: int = 1, **overrides) -> dict:
    return {
        "kind": "order",
        "user_id": user_id,
        "menu_id": menu_id,
        "slot": "siang",
        "portions": portions,
    } | overrides


def make_base_tables(**overrides: list[dict]) -> dict[str, list[dict]]:
    """Build the base test tables, replacing any passed in `overrides`.

    User 1 is subscribed, is allergic to seafood and had menu item 1 delivered yesterday. User 2 is only browsing.
    """
    tables = {
        "staff": rows(
            "staff", (1, "courier"), (2, "courier"), (3, "nutritionist"), (4, "admin")
        ),
        "users": [
            make_user(1, "l", "72.50", "175", 25),
            make_user(2, "p", "50", "160", 22, BROWSING),
        ],
        "targets": [target(1, 1699), target(2, 1229)],
        "allergies": rows("allergies", (1, 1, "seafood")),
        "menus": rows(
            "menus",
            (1, "grilled chicken", 35000, 450, None, "chicken, red rice"),
            (2, "baked salmon", 55000, 400, "seafood", "salmon"),
            (3, "salmon bowl", 60000, 480, "seafood", "red rice, salmon"),
            (4, "almond chicken", 40000, 470, "nut", "chicken, red rice, almond"),
        ),
        "stock": rows(
            "stock", (1, 4, "chicken", "kg", 150, 0), (2, 4, "box", "pcs", 1000, 0)
        ),
        "recipes": rows(
            "recipes", (1, 1, 1, 200), (2, 1, 2, 1), (3, 4, 1, 250), (4, 4, 2, 1)
        ),
        "meal_orders": rows(
            "meal_orders",
            (1, 1, 1, "malam", 1, make_timestamp("12:00", YESTERDAY), 35000),
        ),
        "schedules": rows("schedules", (1, 1, 1, 1, None, YESTERDAY)),
        "deliveries": rows("deliveries", (1, 1, 2, DELIVERED)),
    }
    return tables | overrides
