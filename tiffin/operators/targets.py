"""Compute users' daily nutrition targets and upsert them into the targets table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.labels import ACCEPTED, nullify_if_rejected, first_matching_label
from tiffin.functions.nutrition import MACROS, resting_energy_kcal, macro_grams
from tiffin.model import NUTRITIONIST, Changes, Tables, get_columns
from tiffin.operators.logs import (
    BY_TIME,
    filter_unprocessed,
    with_later_outcomes,
    with_log_date,
)
from tiffin.plans.joins import skew_join
from tiffin.sources.scratch import materialize

TARGET_OUTCOMES = "target_outcomes"


def compute_targets(tables: Tables, requests: DataFrame) -> DataFrame:
    """Add calorie and macro targets to each request, or a `reject_code` if invalid. No subscription is required."""
    energy_needs = tables["users"].select(
        "user_id",
        resting_energy_kcal().alias("target_kcal"),
        F.lit(True).alias("known_user"),
    )
    staff = tables["staff"].filter(f"staff_role = '{NUTRITIONIST}'")
    nutritionists = staff.selectExpr(
        "staff_id as nutritionist_id", "true as known_nutritionist"
    )
    reject_code = first_matching_label(
        INCOMPLETE_PROFILE="known_user is null",
        OUT_OF_RANGE=" or ".join(f"{macro} is null" for macro in MACROS),
        NULL_VALUE="nutritionist_id is null",
        MISSING_PARENT="known_nutritionist is null",
    )
    return (
        skew_join(
            skew_join(requests, energy_needs, "user_id"),
            nutritionists,
            "nutritionist_id",
        )
        .withColumns(macro_grams("target_kcal"))
        .withColumn("reject_code", reject_code)
        .withColumns(nullify_if_rejected("target_kcal", *MACROS))
        .drop("known_user", "known_nutritionist")
    )


def latest_targets(outcomes: DataFrame) -> DataFrame:
    """Return each user's latest accepted target request by event time, regardless of arrival order."""
    request = F.struct(*BY_TIME, *get_columns("targets")[1:])
    return (
        outcomes.filter(ACCEPTED)
        .groupBy("user_id")
        .agg(F.max(request).alias("last"))
        .select("user_id", "last.*")
    )


def upsert_targets(tables: Tables, requests: DataFrame) -> Changes:
    """Process new requests and upsert each user's latest target. An older request never overwrites a newer one."""
    computed = compute_targets(
        tables, filter_unprocessed(requests, tables, TARGET_OUTCOMES)
    )
    outcomes = materialize(with_log_date(computed, "requested_at"), "targets")
    history = with_later_outcomes(outcomes, tables, TARGET_OUTCOMES, "user_id")
    return Changes(
        upsert={"targets": latest_targets(history).select(*get_columns("targets"))},
        append={TARGET_OUTCOMES: outcomes},
    )
