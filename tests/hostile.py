"""Small adversarial test tables. All names, addresses and malformed payloads are synthetic.

The low number of users, menu items, ingredients and couriers forces contention. Values are negative, empty, orphaned,
tied or in the wrong case wherever the schema allows, and the data is skewed so that one user has a third of all rows.
"""

from __future__ import annotations

import datetime as dt
import json
import random
from decimal import Decimal
from itertools import pairwise

START = dt.datetime(2024, 1, 15)
LARGE_INT = 2**40

NAMES = ["Ana Putri", " ana\tPUTRI ", "Budi", "budi", "", " "]
NAMES += ['Çelik "C", jr', "line\r\nbreak", "\\N", "100%0A", "名前😀", "n" * 101]
ALLERGIES = ["Egg", "egg", "nut", "no FISH please", "r_ce", "so%ce", "a\\b"]
ALLERGIES += ["crème", "cre\u0300me", "eggs", "ric", "(", "sôy", "z" * 101]
INGREDIENTS = [
    "egg, rice",
    "EGGPLANT",
    "soy\nsauce",
    "peanut",
    "a\\b (c)",
    "crème",
    "tofu",
    "r😀ce",
    "",
    "kale",
]
STATUSES = ["sedang diantar"] * 5 + [
    "SEDANG DIANTAR",
    "selesai / diterima",
    "Selesai / Diterima",
]
STATUSES += [" sedang diantar", "", "unreachable"]
SLOTS = ["pagi", "siang", "malam"] * 5 + ["PAGI", "sore", " pagi"]
SECONDS = [6 * 3600, 6 * 3600 + 0.9, 6 * 3600 + 1]
SECONDS += [10 * 3600, 10 * 3600 + 60, 10 * 3600 + 1800, 10 * 3600 + 1800.5, 15 * 3600]
ROLES = ["admin", "admin", "nutritionist", "nutritionist", "Courier", "cook"] + [
    "courier"
] * 32
SUBSCRIPTIONS = ["berlangganan"] * 8 + ["BERLANGGANAN", "Melihat-lihat", "paused"]
AMOUNTS = [-20, 0, 1, 5, 10, 25, 60]
REQUEST_KINDS = (
    ["order"] * 8
    + ["confirm"] * 6
    + ["fulfilment", "target", "recommend", "receipt", "recap", "Order"]
)

# Maps each payload key to (valid values, invalid values).
PAYLOAD_VALUES = {
    "users": {
        "user_name": (["Citra", " é😀 ", 12, ""], [None, "n" * 101]),
        "age": ([30, "41", -2], ["thirty", 30.5, " 30", 2**63]),
        "address": (["Jl. Contoh 1"], ["a" * 256]),
        "weight_kg": ([61.5, "64.125", 70, "-999.994"], ["71,5", "999.995", "1."]),
        "height_cm": ([170.25], [1680]),
        "sex": (["l", "P"], ["x", "l "]),
        "status": (["berlangganan", "MELIHAT-LIHAT"], [None, "active"]),
    },
    "menus": {
        "menu_name": (["soup"], [None]),
        "price": ([1000, "-5"], [True]),
        "kcal": ([0, "300"], [-1]),
        "allergen_category": ([None, "EGG", "nut"], ["c" * 101]),
        "ingredients": (INGREDIENTS, [None]),
    },
    "stock": {
        "ingredient": (["salt"], [None]),
        "unit": (["KG", "pcs"], ["g"]),
        "quantity": ([0, 7, -1], ["plenty"]),
        "loose_grams": ([-1001, -1000, 2500], [None]),
    },
    "recipes": {"amount": ([0, 25, "3"], [-1, None])},
    "allergies": {"allergy": (["egg", ""], [None, "z" * 101])},
    "deliveries": {
        "status": (STATUSES, [None]),
        "order_status": ([None, "late"], ["s" * 51]),
    },
    "meal_orders": {
        "slot": (["pagi", "Malam"], ["sore"]),
        "portions": ([1, 1, 1, 2, "3", 0, 10**6], [None]),
        "ordered_at": (
            ["2023-03-12 02:30:00"],
            ["2023-02-29 10:00:00", "2023-12-01T10:00:00", "2023-12-01 24:00:00"],
        ),
        "total_price": ([None, 0, 41000], ["1e3"]),
        "delivery_date": ([None, "2024-01-16", "2024-02-29"], ["soon", "2024-1-16"]),
        "delivery_status": ([None, "selesai / diterima", ""], ["s" * 51]),
    },
}


def generate_adversarial_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice
    user_ids = [-3, 0, *range(2, 38), LARGE_INT]
    menu_ids = [0, *range(2, 14)]
    stock_ids = list(range(1, 9))

    def random_user_id():
        return 2 if rng.random() < 1 / 3 else choice([*user_ids, 1, 99])

    def random_menu_id():
        return choice([*menu_ids, *menu_ids, 1])

    def maybe_null(value):
        return None if rng.random() < 0.04 else value

    def random_timestamp(first_day: int, last_day: int) -> dt.datetime:
        seconds = choice(SECONDS) if rng.random() < 0.4 else rng.randrange(86400)
        return START + dt.timedelta(
            days=rng.randint(first_day, last_day), seconds=seconds
        )

    def random_payload(table: str, kind: str) -> str | None:
        field_probability = 0.93 if kind == "insert" else 0.4
        options = PAYLOAD_VALUES.get(table, {})
        values = {
            name: choice(value_pools[rng.random() < 0.06])
            for name, value_pools in options.items()
            if rng.random() < field_probability
        }
        text = json.dumps(
            values | choice([{}, {"Status": 1}]), ensure_ascii=choice([True, False])
        )
        return (
            choice([None, "", "[]", "7", text[:-1], text + "x", f"[{text}]"])
            if rng.random() < 0.06
            else text
        )

    def add_duplicates_and_shuffle(rows: list[dict]) -> list[dict]:
        rows = rows + rng.sample(rows, len(rows) // 10)
        return rng.sample(rows, len(rows))

    edited_tables = [
        *PAYLOAD_VALUES,
        *["users", "meal_orders"] * 3,
        "staff",
        "schedules",
        "other",
    ]
    tables = {
        "staff": [
            {"staff_id": i, "staff_role": role, "staff_name": choice([None, *NAMES])}
            for i, role in enumerate(ROLES)
        ],
        "users": [
            {
                "user_id": user_id,
                "user_name": choice(NAMES),
                "age": choice([20, 31, 31, -1, 900]),
                "address": choice(
                    [
                        f"Road {rng.randrange(25)}",
                        f" ROAD\n {rng.randrange(25)}",
                        "",
                        "\t",
                    ]
                ),
                "weight_kg": Decimal(choice(["70.00", "58.35", "91.05", "765.00"])),
                "height_cm": Decimal(choice(["170.00", "1.65", "181.20"])),
                "sex": choice(["l", "p", "p", "L", "x"]),
                "status": "berlangganan" if user_id == 2 else choice(SUBSCRIPTIONS),
            }
            for user_id in user_ids
        ],
        "targets": [
            {"user_id": user_id, "nutritionist_id": choice([2, 2, 3, 0, 77])}
            | {
                "target_kcal": (
                    9000 if user_id == 2 else choice([-50, 900, 1400, 2100, 3000])
                )
            }
            | dict.fromkeys(("protein_g", "fat_g", "carb_g"), Decimal("1.50"))
            for user_id in sorted({1, 2, *rng.sample(user_ids, 34)})
        ],
        "allergies": [
            {
                "allergy_id": i,
                "user_id": choice(user_ids[:20]),
                "allergy": choice(ALLERGIES),
            }
            for i in range(24)
        ]
        + [
            {"allergy_id": 30, "user_id": 30, "allergy": ""},
            {"allergy_id": 31, "user_id": 99, "allergy": "%"},
        ],
        "menus": [
            {
                "menu_id": menu_id,
                "menu_name": choice(NAMES),
                "price": choice([0, -500, 20000, 30000, 30000, 40000, 2**33]),
                "kcal": choice([-100, 0, 200, 200, 350, 450, 450, 700]),
                "allergen_category": (
                    ""
                    if menu_id == 13
                    else choice([None, None, "egg", "FISH", "n_t", "soy"])
                ),
                "ingredients": choice(INGREDIENTS),
            }
            for menu_id in menu_ids
        ],
        "stock": [
            {
                "stock_id": stock_id,
                "admin_id": choice([0, 1, 1, 2]),
                "ingredient": choice(["Rice", "egg", "crème", "", "ab"]),
                "unit": unit,
                "quantity": choice([0, 1, 2, 3, 9] if unit == "kg" else [-1, 400, 900]),
                "loose_grams": choice([0, -30, -1001, 400, 1500]),
            }
            for stock_id, unit in zip(stock_ids, ["kg"] * 5 + ["pcs", "pcs", "KG"])
        ],
        "recipes": [
            {
                "recipe_id": i,
                "menu_id": random_menu_id(),
                "stock_id": choice([*stock_ids, 50]),
                "amount": choice(AMOUNTS),
            }
            for i in range(28)
        ],
        "meal_orders": [
            {
                "order_id": LARGE_INT + 2 * i,
                "user_id": random_user_id(),
                "menu_id": choice([2, random_menu_id()]),
                "slot": choice(SLOTS),
                "portions": (portions := choice([1, 1, 1, 1, 2, 0, -1])),
                "ordered_at": choice(
                    [random_timestamp(-40, -1), random_timestamp(-2, -1)]
                ).replace(microsecond=0),
                "total_price": choice([20000 * portions, 30000 * portions, 12345]),
            }
            for i in range(400)
        ],
    }
    for previous_order, order in pairwise(tables["meal_orders"][:60]):
        resubmitted_at = previous_order["ordered_at"] + dt.timedelta(
            seconds=choice([0, 1, 30, 59.5, 60, 60, 60.5, 61, -20])
        )
        order |= {
            "user_id": 2,
            "menu_id": 2,
            "slot": choice(["pagi", "Pagi"]),
            "portions": 1,
        }
        order["ordered_at"] = resubmitted_at
    tables["schedules"] = [
        {
            "schedule_id": i,
            "order_id": choice(
                [order["order_id"]] * 12
                + [None, LARGE_INT + 1, LARGE_INT + 799 + rng.randrange(9)]
            ),
            "user_id": choice([order["user_id"]] * 9 + [random_user_id()]),
            "menu_id": choice([order["menu_id"]] * 9 + [random_menu_id()]),
            "courier_id": choice([None] * 9 + [4, 7]),
            "delivery_date": choice(
                [random_timestamp(-18, 3), random_timestamp(-4, 3)]
            ).date(),
        }
        for i, order in enumerate(rng.choices(tables["meal_orders"], k=400))
    ]
    tables["deliveries"] = [
        {
            "delivery_id": i,
            "schedule_id": rng.randrange(410),
            "courier_id": rng.randrange(4, 40),
            "status": choice(STATUSES),
        }
        for i in range(480)
    ]
    tables["requests"] = add_duplicates_and_shuffle(
        [
            {
                "request_id": LARGE_INT + i,
                "requested_at": random_timestamp(0, 2),
                "kind": choice(REQUEST_KINDS),
                "user_id": maybe_null(random_user_id()),
                "menu_id": maybe_null(random_menu_id()),
                "slot": maybe_null(choice(SLOTS)),
                "portions": maybe_null(choice([1] * 12 + [2, 2, 3, 0, -1, 111111])),
                "schedule_id": maybe_null(rng.randrange(-5, 400)),
                "nutritionist_id": maybe_null(choice([2, 2, 3, 3, 0, 77])),
                "for_date": maybe_null(random_timestamp(-4, 3).date()),
            }
            for i in range(1500)
        ]
    )
    tables["edits"] = add_duplicates_and_shuffle(
        [
            {
                "edit_id": i,
                "edited_at": random_timestamp(0, 2),
                "table_name": (table := choice(edited_tables)),
                "kind": (
                    kind := choice(
                        ["insert"] * 5 + ["update"] * 3 + ["delete", "rekey"]
                    )
                ),
                "user_id": choice(
                    [random_user_id()] * 6 + [None, LARGE_INT + rng.randrange(4)]
                ),
                "menu_id": choice(
                    [random_menu_id()] * 6 + [None, rng.randrange(20, 24)]
                ),
                "stock_id": choice([None, *range(12)]),
                "recipe_id": maybe_null(rng.randrange(32)),
                "order_id": maybe_null(LARGE_INT + rng.randrange(60)),
                "schedule_id": maybe_null(rng.randrange(-3, 20)),
                "staff_id": choice([None, 0, 1, 4, 5, 7, 8, 9, 99]),
                "new_user_id": maybe_null(rng.randrange(34, 110)),
                "new_menu_id": maybe_null(rng.randrange(10, 40)),
                "payload": random_payload(table, kind),
            }
            for i in range(1400)
        ]
    )
    # Some confirmations reference schedules that are only created by other requests in the log.
    for request in tables["requests"]:
        if request["request_id"] % 16 == 0:
            request["schedule_id"] = 400 + request["request_id"] // 16 % 30
    return tables
