"""Sequential Python reference implementation of the service, used to verify jobs with interdependent decisions."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from itertools import count
from operator import itemgetter

from tests.support import run_duckdb_query, read_tables
from tiffin.jobs.specs import read_sql_spec

CUT_OFFS = {"pagi": dt.time(6), "siang": dt.time(10), "malam": dt.time(15)}
IN_TRANSIT = "sedang diantar"
DELIVERED = "selesai / diterima"


@cache
def holds(text: str, pattern: str) -> bool:
    regex = "".join(
        {"%": ".*", "_": "."}.get(char) or re.escape(char) for char in pattern.lower()
    )
    return re.search(regex, text.lower(), re.DOTALL) is not None


def has_allergen_conflict(allergy: str, dish: dict) -> bool:
    category = dish["allergen_category"]
    return (category is not None and holds(allergy, category)) or holds(
        dish["ingredients"], allergy
    )


def _index_by_key(rows: list[dict]) -> dict:
    return {next(iter(row.values())): row for row in rows}


def _grouped(rows: list[dict], column: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row[column]].append(row)
    return groups


class ReferenceService:
    def __init__(
        self,
        input_dir: str,
        unlimited_couriers: bool = False,
        confirms_new: bool = False,
    ):
        self.folder = input_dir
        self.unlimited_couriers = unlimited_couriers
        self.confirms_new = confirms_new
        self.rows = tables = read_tables(input_dir)
        self.users, self.menus, self.orders, self.schedules = (
            _index_by_key(tables[table])
            for table in ("users", "menus", "meal_orders", "schedules")
        )
        self.roles = {row["staff_id"]: row["staff_role"] for row in tables["staff"]}
        self.couriers = sorted(
            staff_id for staff_id, role in self.roles.items() if role == "courier"
        )
        self.targets = {row["user_id"]: row["target_kcal"] for row in tables["targets"]}
        self.allergies = _grouped(tables["allergies"], "user_id")
        self.recipes = _grouped(tables["recipes"], "menu_id")
        self.trips = _grouped(tables["deliveries"], "schedule_id")
        self.balances = {
            row["stock_id"]: (
                row["quantity"] * 1000 + row["loose_grams"]
                if row["unit"] == "kg"
                else row["quantity"]
            )
            for row in tables["stock"]
        }
        self.last_order_id = max(self.orders, default=0)
        self.new_schedule_ids = count(max(self.schedules, default=0) + 1)
        self.new_schedules = {}
        if confirms_new:
            for schedule in self.schedules.values():
                schedule["order_id"] = (
                    schedule["order_id"]
                    if schedule["order_id"] in self.orders
                    else None
                )
        self.new_delivery_ids = count(
            max(_index_by_key(tables["deliveries"]), default=0) + 1
        )
        self.shown = {"receipt": {}, "recap": {}}
        self.eaten = self.daily_calories()
        self.open_trips = Counter()
        for schedule_id, schedule in self.schedules.items():
            for delivery in self.trips[schedule_id]:
                self.open_trips[delivery["courier_id"], schedule["delivery_date"]] += (
                    delivery["status"].lower() == IN_TRANSIT
                )

    def _meals(self):
        for schedule_id, schedule in (self.schedules | self.new_schedules).items():
            order = self.orders.get(schedule["order_id"])
            if order and order["menu_id"] in self.menus:
                yield order, schedule["delivery_date"], self.trips[schedule_id]

    def daily_calories(self) -> Counter:
        kcal_by_user_day = Counter()
        for order, day, _ in self._meals():
            kcal_by_user_day[order["user_id"], day] += (
                self.menus[order["menu_id"]]["kcal"] * order["portions"]
            )
        return kcal_by_user_day

    def run(self, *kinds: str, by_arrival: bool = False) -> list[dict]:
        """Process deduplicated requests of the given kinds and return each request merged with its outcome."""
        requests = [
            row
            for row in _index_by_key(self.rows["requests"]).values()
            if row["kind"] in kinds
        ]
        requests.sort(
            key=lambda row: (
                row["request_id"]
                if by_arrival
                else (row["requested_at"], row["request_id"])
            )
        )
        return [
            defaultdict(lambda: None, request | getattr(self, request["kind"])(request))
            for request in requests
        ]

    def target(self, request: dict) -> dict:
        user = self.users.get(request["user_id"])
        if not user:
            return {"reject_code": "INCOMPLETE_PROFILE"}
        kcal = (
            10 * user["weight_kg"]
            + Decimal("6.25") * user["height_cm"]
            - 5 * user["age"]
        )
        kcal = int(
            (kcal + (5 if user["sex"] == "l" else -161)).quantize(1, ROUND_HALF_UP)
        )
        if abs(kcal) * 15 > 99999:
            return {"reject_code": "OUT_OF_RANGE"}
        if request["nutritionist_id"] is None:
            return {"reject_code": "NULL_VALUE"}
        if self.roles.get(request["nutritionist_id"]) != "nutritionist":
            return {"reject_code": "MISSING_PARENT"}
        self.targets[request["user_id"]] = kcal
        return {"target_kcal": kcal}

    def confirm(self, request: dict) -> dict:
        schedule = self.schedules.get(request["schedule_id"])
        deliveries = self.trips[request["schedule_id"]]
        if not schedule or not deliveries:
            return {"reject_code": "SCHEDULE_NOT_FOUND", "rows_updated": 0}
        if schedule["delivery_date"] > request["requested_at"].date():
            return {"reject_code": "FUTURE_DELIVERY", "rows_updated": 0}
        if max(delivery["status"].lower() for delivery in deliveries) == DELIVERED:
            return {"reject_code": "ALREADY_CONFIRMED", "rows_updated": 0}
        for delivery in deliveries:
            self.open_trips[delivery["courier_id"], schedule["delivery_date"]] -= (
                delivery["status"].lower() == IN_TRANSIT
            )
            delivery["status"] = DELIVERED
        return {"rows_updated": len(deliveries)}

    def _needs(self, menu_id: int, portions: int) -> Counter:
        required_stock = Counter()
        for row in self.recipes[menu_id]:
            if row["stock_id"] in self.balances:
                required_stock[row["stock_id"]] += row["amount"] * portions
        return required_stock

    def _refusal(self, user_id: int, menu_id: int, portions: int) -> str | None:
        user = self.users.get(user_id)
        dish = self.menus.get(menu_id)
        if user and user["status"].lower() != "berlangganan":
            return "NOT_SUBSCRIBED"
        if user_id not in self.targets:
            return "NO_TARGET"
        if dish and any(
            has_allergen_conflict(row["allergy"], dish)
            for row in self.allergies[user_id]
        ):
            return "ALLERGEN"
        if any(
            required > self.balances[stock_id]
            for stock_id, required in self._needs(menu_id, portions).items()
        ):
            return "OUT_OF_STOCK"
        return None if user and dish else "MISSING_PARENT"

    def _accept(self, menu_id: int, portions: int) -> int:
        for stock_id, required in self._needs(menu_id, portions).items():
            self.balances[stock_id] -= required
        self.last_order_id += 1
        return self.last_order_id

    def order(self, request: dict) -> dict:
        user_id = request["user_id"]
        menu_id = request["menu_id"]
        portions = request["portions"]
        dish = self.menus.get(menu_id)
        cut_off = CUT_OFFS.get((request["slot"] or "").lower())
        if portions is None or portions < 1:
            return {"reject_code": "INVALID_PORTIONS"}
        if not cut_off:
            return {"reject_code": "INVALID_SLOT"}
        if not dish:
            return {"reject_code": "MENU_NOT_FOUND"}
        requested_at = request["requested_at"].replace(microsecond=0)
        day = requested_at.date() + dt.timedelta(days=requested_at.time() > cut_off)
        quote = {"quoted_date": day, "quoted_price": dish["price"] * portions}
        if user_id not in self.targets:
            return quote | {"reject_code": "NO_TARGET"}
        if self.eaten[user_id, day] + dish["kcal"] * portions > self.targets[user_id]:
            return quote | {"reject_code": "CALORIE_CAP"}
        if reject_code := self._refusal(user_id, menu_id, portions):
            return quote | {"reject_code": reject_code}
        courier_id = next(self.free_couriers(day), None)
        if courier_id is None and not self.unlimited_couriers:
            return quote | {"reject_code": "NO_COURIER"}
        self.eaten[user_id, day] += dish["kcal"] * portions
        self.open_trips[courier_id, day] += not self.unlimited_couriers
        booking = {
            "order_id": self._accept(menu_id, portions),
            "courier_id": courier_id,
        }
        booking |= {"delivery_date": day, "total_price": quote["quoted_price"]}
        booking["schedule_id"] = next(self.new_schedule_ids)
        self.orders[booking["order_id"]] = self.new_schedules[
            booking["schedule_id"]
        ] = (request | booking)
        if self.confirms_new:
            self.schedules[booking["schedule_id"]] = request | booking
            delivery = {
                "delivery_id": next(self.new_delivery_ids),
                "courier_id": courier_id,
                "status": IN_TRANSIT,
            }
            self.trips[booking["schedule_id"]] = [delivery]
        return quote | booking

    def free_couriers(self, day: dt.date):
        return (
            courier_id
            for courier_id in self.couriers
            if not self.open_trips[courier_id, day]
        )

    def _lines(self, request: dict, prices: dict[int, int]) -> dict:
        self.shown[request["kind"]] = (
            dict.fromkeys(prices, request["request_id"]) | self.shown[request["kind"]]
        )
        return {"line_count": len(prices), "amount": sum(prices.values())}

    def receipt(self, request: dict) -> dict:
        user = self.users.get(request["user_id"])
        if not user or user["status"].lower() == "melihat-lihat":
            return {"reject_code": "NOT_SUBSCRIBED" if user else "USER_NOT_FOUND"}
        user_orders = {
            order_id: order
            for order_id, order in self.orders.items()
            if order["user_id"] == request["user_id"]
        }
        delivered = {
            delivery["delivery_id"]: user_orders[schedule["order_id"]]
            for schedule_id, schedule in self.schedules.items()
            if schedule["order_id"] in user_orders
            for delivery in self.trips[schedule_id]
            if delivery["status"].lower() == DELIVERED
        }
        prices = {
            key: order["total_price"]
            for key, order in delivered.items()
            if order["menu_id"] in self.menus
        }
        return (
            self._lines(request, prices)
            if delivered
            else {"reject_code": "NO_DELIVERED_ORDERS"}
        )

    def recap(self, request: dict) -> dict:
        dish, prices = self.menus.get(request["menu_id"]), [
            dish["price"] for dish in self.menus.values()
        ]
        sales = {
            key: row["total_price"]
            for key, row in self.orders.items()
            if row["menu_id"] == request["menu_id"]
        }
        is_above_avg_price = dish and dish["price"] * len(prices) > sum(prices)
        return (
            self._lines(request, sales if is_above_avg_price else {})
            if sales
            else {"reject_code": "NO_ORDERS"}
        )

    def fulfilment(self, request: dict) -> dict:
        if (user_id := request["user_id"]) not in self.targets:
            return {"reject_code": "NO_TARGET"}
        return {
            "line_count": 1,
            "amount": self.targets[user_id] - self.eaten[user_id, request["for_date"]],
        }

    def recommend(self, request: dict) -> dict:
        remaining_budget = self.fulfilment(
            request | {"for_date": request["requested_at"].date()}
        )
        if "reject_code" in remaining_budget:
            return remaining_budget
        allergies = [row["allergy"] for row in self.allergies[request["user_id"]]]
        candidates = [
            dish
            for dish in self.menus.values()
            if dish["kcal"] <= remaining_budget["amount"]
        ]
        safe_menu_ids = [
            dish["menu_id"]
            for dish in candidates
            if not any(has_allergen_conflict(allergy, dish) for allergy in allergies)
        ]
        menu_ids = safe_menu_ids if request["user_id"] in self.users else []
        return remaining_budget | {"line_count": len(menu_ids), "dishes": menu_ids}

    def orders_among_edits(self) -> list[dict]:
        """Process order requests interleaved with user updates, menu updates and allergy inserts in event-time order."""
        invalid_edit_ids = {
            row[0]
            for row in run_duckdb_query(
                self.folder, read_sql_spec("check_columns")
            ).fetchall()
        }
        edits = [
            (row["edited_at"], 0, key, row)
            for key, row in _index_by_key(self.rows["edits"]).items()
        ]
        edits = [edit for edit in edits if edit[2] not in invalid_edit_ids]
        requests = [
            (row["requested_at"], 1, key, row)
            for key, row in _index_by_key(self.rows["requests"]).items()
        ]
        outcomes = []
        for _, is_request, _, row in sorted(edits + requests):
            if not is_request:
                self._edit(row)
            elif row["kind"] == "order":
                outcomes.append(defaultdict(lambda: None, row | self.order(row)))
        return outcomes

    def _edit(self, edit: dict) -> None:
        operation = edit["table_name"], edit["kind"]
        user = self.users.get(edit["user_id"])
        dish = self.menus.get(edit["menu_id"])
        if operation == ("users", "update") and user:
            user["status"] = json.loads(edit["payload"]).get("status", user["status"])
        elif operation == ("allergies", "insert") and user:
            self.allergies[edit["user_id"]].append(
                {"allergy": str(json.loads(edit["payload"])["allergy"])}
            )
        elif operation == ("menus", "update") and dish:
            payload = json.loads(edit["payload"])
            dish |= {
                name: int(payload[name]) for name in payload.keys() & {"price", "kcal"}
            }
            dish |= {
                name: payload[name]
                for name in payload.keys() & {"allergen_category", "ingredients"}
            }
            self.eaten = self.daily_calories()

    def import_orders(self) -> list[tuple]:
        invalid_edit_ids = {
            row[0]
            for row in run_duckdb_query(
                self.folder, read_sql_spec("check_columns")
            ).fetchall()
        }
        edits = [
            row
            for row in _index_by_key(self.rows["edits"]).values()
            if row["table_name"] == "meal_orders"
        ]
        edits = sorted(
            (row for row in edits if row["kind"] == "insert"),
            key=itemgetter("edited_at", "edit_id"),
        )
        outcomes = [
            (
                ("INVALID_ROW",)
                if edit["edit_id"] in invalid_edit_ids
                else self._import(edit)
            )
            for edit in edits
        ]
        return [
            (edit["edit_id"], *outcome, *[None] * (6 - len(outcome)))
            for edit, outcome in zip(edits, outcomes)
        ]

    def _import(self, edit: dict) -> tuple:
        payload = {
            name: value
            for name, value in json.loads(edit["payload"]).items()
            if value is not None
        }
        portions = int(payload["portions"])
        if portions < 1:
            return ("INVALID_PORTIONS",)
        if reject_code := self._refusal(edit["user_id"], edit["menu_id"], portions):
            return (reject_code,)
        if (
            edit["staff_id"] is not None
            and self.roles.get(edit["staff_id"]) != "courier"
        ):
            return ("MISSING_PARENT",)
        ordered_at = dt.datetime.fromisoformat(
            payload.get("ordered_at", edit["edited_at"].isoformat(timespec="seconds"))
        )
        price = int(
            payload.get("total_price", self.menus[edit["menu_id"]]["price"] * portions)
        )
        day = (
            dt.date.fromisoformat(payload["delivery_date"])
            if "delivery_date" in payload
            else None
        )
        status = (
            payload.get("delivery_status", IN_TRANSIT)
            if day and edit["staff_id"] is not None
            else None
        )
        return (
            None,
            self._accept(edit["menu_id"], portions),
            ordered_at,
            price,
            day,
            status,
        )

    def receipt_prices(self) -> dict[int, list[int]]:
        prices_by_user = defaultdict(list)
        for order, _, deliveries in self._meals():
            user = self.users.get(order["user_id"])
            if user and user["status"].lower() != "melihat-lihat":
                delivered = [
                    delivery
                    for delivery in deliveries
                    if delivery["status"].lower() == DELIVERED
                ]
                prices_by_user[order["user_id"]] += [order["total_price"]] * len(
                    delivered
                )
        return prices_by_user
