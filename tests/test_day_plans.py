"""Day plans are valid and match the minimum price found by brute force over all three-dish combinations."""

from functools import cache
from itertools import combinations

import numpy as np
import pytest

from tests.one_at_a_time import ReferenceService, has_allergen_conflict
from tests.support import collect_sorted_rows


@pytest.mark.job("plan_safe_day")
def test_plans_match_brute_force_search(run):
    service = ReferenceService(run.input_dir)
    dishes = list(service.menus.values())
    triples = np.array(list(combinations(range(len(dishes)), 3)), dtype=int).reshape(
        -1, 3
    )
    kcal, price = (
        np.array([dish[name] for dish in dishes])[triples].sum(axis=1)
        for name in ("kcal", "price")
    )

    @cache
    def find_triples_in_calorie_range(target):
        return np.flatnonzero((target - 150 <= kcal) & (kcal <= target))

    actual = collect_sorted_rows(run.result)
    subscribers = {
        user_id
        for user_id, user in service.users.items()
        if user["status"].lower() == "berlangganan"
    }
    assert [row[:2] for row in actual] == sorted(
        item for item in service.targets.items() if item[0] in subscribers
    )
    for user_id, target, plan_price, plan_kcal, menu_ids in actual:
        allergies = [row["allergy"] for row in service.allergies[user_id]]
        is_safe = {
            dish["menu_id"]: not any(
                has_allergen_conflict(allergy, dish) for allergy in allergies
            )
            for dish in dishes
        }
        candidates = find_triples_in_calorie_range(target)
        if allergies:
            candidates = candidates[
                np.array(list(is_safe.values()))[triples[candidates]].all(axis=1)
            ]
        if not len(candidates):
            assert (plan_price, plan_kcal, menu_ids) == (None, None, None)
            continue
        plan = [service.menus[menu_id] for menu_id in menu_ids]
        assert (
            menu_ids == sorted(set(menu_ids))
            and len(plan) == 3
            and all(map(is_safe.get, menu_ids))
        )
        assert (
            plan_price == sum(dish["price"] for dish in plan) == price[candidates].min()
        )
        assert target - 150 <= plan_kcal == sum(dish["kcal"] for dish in plan) <= target
