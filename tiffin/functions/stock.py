"""Column expressions for stock rows, which hold either pieces or whole kilograms plus loose grams."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiffin.model import KILOGRAMS

GRAMS_PER_KG = 1000
IS_WEIGHED = f"unit = '{KILOGRAMS}'"


def balance() -> Column:
    """Return the available stock in recipe units: grams or pieces."""
    return F.expr(
        f"if({IS_WEIGHED}, quantity * {GRAMS_PER_KG} + loose_grams, quantity)"
    )


def kilograms_to_borrow() -> Column:
    """Return the minimum whole kilograms needed to make `loose_grams` non-negative."""
    return F.expr(
        f"if({IS_WEIGHED} and loose_grams < 0, 1 - (loose_grams + 1) div {GRAMS_PER_KG}, 0)"
    )


def max_feasible_portions(available: str = "balance") -> Column:
    """Return the maximum number of portions of size `amount` that `available` covers, or null if unbounded."""
    return F.expr(
        f"case when amount > 0 then {available} div amount when amount = 0 and {available} < 0 then 0 end"
    )


def min_feasible_portions() -> Column:
    """Return the minimum portions that `balance` covers. Exceeds 1 only if amount and balance are both negative."""
    return F.expr(
        "if(amount < 0 and balance < 0, (balance + amount + 1) div amount, 1)"
    )
