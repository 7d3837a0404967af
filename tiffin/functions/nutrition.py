"""Expressions for daily calorie targets, macronutrient breakdown and intake status."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiffin.functions.labels import first_matching_label
from tiffin.model import MALE

# Macronutrient column -> (share of daily energy, kcal per gram).
MACROS = {"protein_g": ("0.15", 4), "fat_g": ("0.25", 9), "carb_g": ("0.60", 4)}

# Maximum absolute deviation from the daily target that still counts as on target.
TOLERANCE_KCAL = 150


def resting_energy_kcal() -> Column:
    """Compute Mifflin-St Jeor resting energy in whole kcal from the columns of `users`.

    Uses decimal arithmetic and rounds half away from zero. Returns null if the result overflows bigint.
    """
    kcal_expr = (
        f"10 * weight_kg + 6.25 * height_cm - 5.0 * age + if(sex = '{MALE}', 5, -161)"
    )
    return F.expr(f"try_cast(round({kcal_expr}) as bigint)")


def macro_grams(kcal_col: str) -> dict[str, Column]:
    """Convert `kcal_col` to grams of each macronutrient, to two decimal places; null if outside +/-999.99."""
    return {
        name: F.expr(
            f"try_cast({kcal_col} * {share} / {kcal_per_gram} as decimal(5,2))"
        )
        for name, (share, kcal_per_gram) in MACROS.items()
    }


def intake_status() -> Column:
    """Classify daily intake by `scheduled_kcal` and `gap_kcal` (target minus scheduled)."""
    return first_matching_label(
        NO_INTAKE="scheduled_kcal = 0",
        DEFICIT=f"gap_kcal > {TOLERANCE_KCAL}",
        ON_TARGET=f"gap_kcal >= -{TOLERANCE_KCAL}",
        SURPLUS=f"gap_kcal < -{TOLERANCE_KCAL}",
    )
