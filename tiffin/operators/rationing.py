"""Admit or reject orders that compete for calories, ingredients and couriers, exactly as if processed sequentially.

Each order is converted to claims on resource pools, which `tiffin.plans.admission` resolves: the user's calories on the
delivery date, each scarce ingredient in the dish, and the couriers available on that date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.labels import ACCEPTED, first_matching_label
from tiffin.functions.stock import max_feasible_portions
from tiffin.model import Tables
from tiffin.operators.orders import OVERFLOWS_INT64, OVER_TARGET
from tiffin.operators.stock import dish_needs
from tiffin.plans.admission import filter_oversubscribed, find_rejections
from tiffin.plans.joins import skew_join, union_all
from tiffin.plans.ordering import totals_as_of
from tiffin.sources.scratch import materialize

# In order of precedence: an order that violates several rules is rejected under the first.
RULES = (
    "CALORIE_CAP",
    "NOT_SUBSCRIBED",
    "ALLERGEN",
    "OUT_OF_STOCK",
    "MISSING_PARENT",
    "NO_COURIER",
    "OUT_OF_RANGE",
)

# SQL expressions for the (pool, period, demand, capacity) of each capacity-limited rule. A day has one calorie pool
# per `epoch`, an interval during which no dish's calories change.
_CLAIMS = {
    "CALORIE_CAP": (
        "user_id",
        "shiftleft(epoch, 32) + unix_date(delivery_date)",
        "order_kcal",
        "kcal_left",
    ),
    "OUT_OF_STOCK": ("stock_id", "0L", "amount * portions", "balance"),
    "NO_COURIER": ("0L", "bigint(unix_date(delivery_date))", "1L", "free_couriers"),
}
_UNLIMITED = 2**62


def _first_matching_rule(**conditions: str) -> Column:
    """Return the index in `RULES` of the first rule whose condition is true."""
    branches = (
        f"when {conditions[rule]} then {rank}"
        for rank, rule in enumerate(RULES)
        if rule in conditions
    )
    return F.expr(f"case {' '.join(branches)} end")


def _filter_pending_for_rule(queue: DataFrame, rule: str) -> DataFrame:
    """Filter to the orders whose outcome may still be determined by `rule`."""
    return queue.filter(
        f"{ACCEPTED} and (refused_by is null or refused_by > {RULES.index(rule)})"
    )


def _with_scarce_ingredients(queue: DataFrame, tables: Tables) -> DataFrame:
    """Add each order's ingredients that the queue's total demand could exhaust. Other ingredients need no claims.

    Orders that exceed even the best-case balance are rejected up front, so their demand does not loosen the bounds.
    """
    total_portions = F.expr("sum(cast(portions as decimal(19))) as portions")
    dish_demand = (
        _filter_pending_for_rule(queue, "OUT_OF_STOCK")
        .groupBy("menu_id")
        .agg(total_portions)
    )
    requirements = skew_join(
        dish_needs(tables), dish_demand, "menu_id", "inner"
    ).selectExpr(
        "*",
        "sum(greatest(amount, 0) * portions) over (partition by stock_id) > balance as scarce",
        "balance - sum(least(amount, 0) * portions) over (partition by stock_id) as best_balance",
    )
    dishes = requirements.groupBy("menu_id").agg(
        F.min(max_feasible_portions("best_balance")).alias("most_portions"),
        F.expr(
            "collect_list(struct(stock_id, amount, balance)) filter (where scarce) as scarce_needs"
        ),
    )
    refused_by = F.least(
        "refused_by", _first_matching_rule(OUT_OF_STOCK="portions > most_portions")
    )
    return skew_join(queue, materialize(dishes, "dishes"), "menu_id").withColumn(
        "refused_by", refused_by
    )


def _build_claims(queue: DataFrame, rule: str) -> DataFrame:
    orders = _filter_pending_for_rule(queue, rule)
    if rule == "OUT_OF_STOCK":
        orders = orders.selectExpr("*", "inline(scarce_needs)")
    claims = orders.selectExpr(
        "position", "refused_by", str(RULES.index(rule)), *_CLAIMS[rule]
    )
    return claims.toDF(
        "position", "refused_by", "rule", "pool", "period", "demand", "capacity"
    )


def _calorie_claims(queue: DataFrame) -> DataFrame:
    """Build calorie claims for oversubscribed days only; most days have enough capacity for all their orders.

    An order with `later_kcal` also consumes those amounts in the day's later epochs, where it is not checked again.
    """
    base_orders = queue.withColumn("kcal_left", F.expr("target_kcal - scheduled_kcal"))
    if "later_kcal" in queue.columns:
        carryover = queue.selectExpr(
            "* except (epoch, order_kcal)",
            "inline(later_kcal)",
            f"{_UNLIMITED} as kcal_left",
        )
        orders = base_orders.unionByName(carryover)
    else:
        orders = base_orders.withColumn("epoch", F.expr("0L"))
    return filter_oversubscribed(
        _build_claims(orders.filter("order_kcal is not null"), "CALORIE_CAP")
    )


def _courier_claims(queue: DataFrame, returns: DataFrame) -> DataFrame:
    """Build courier claims, increasing a date's capacity by one after each of its `returns`."""
    releases = returns.selectExpr("position", f"{_CLAIMS['NO_COURIER'][1]} as period")
    claims = totals_as_of(
        _build_claims(queue, "NO_COURIER"), releases, ["period"], returned="1"
    )
    return claims.withColumn("capacity", F.expr("capacity + returned")).drop("returned")


def _resolve_reject_codes(
    queue: DataFrame, *rules: str, returns: DataFrame | None = None
) -> DataFrame:
    """Fill null `reject_code` values from `refused_by` and from the capacity checks for `rules`."""

    def build_rule_claims(rule: str) -> DataFrame:
        if rule == "NO_COURIER" and returns is not None:
            return _courier_claims(queue, returns)
        return (
            _calorie_claims(queue)
            if rule == "CALORIE_CAP"
            else _build_claims(queue, rule)
        )

    claims = union_all(map(build_rule_claims, rules))
    refilled_rule = None if returns is None else RULES.index("NO_COURIER")
    rejections = find_rejections(
        claims, refilled_rule, one_claim_each=rules == ("CALORIE_CAP",)
    )
    reject_code = F.coalesce(
        "reject_code", F.get(F.lit(list(RULES)), F.least("refused_by", "rule"))
    )
    resolved = queue.join(rejections, "position", "left").withColumn(
        "reject_code", reject_code
    )
    return resolved.drop("refused_by", "rule", "scarce_needs", "most_portions")


def _always_over_cap_predicate(tables: Tables) -> str:
    """Build a SQL predicate for orders that exceed the calorie cap regardless of earlier orders.

    A negative-calorie dish could free up capacity for any order, so if one exists only positive overflows match.
    """
    return (
        OVER_TARGET
        if tables["menus"].filter("kcal < 0").isEmpty()
        else "order_kcal is null and kcal > 0"
    )


def admit_orders(
    tables: Tables,
    queue: DataFrame,
    limit_couriers: bool = True,
    returns: DataFrame | None = None,
) -> DataFrame:
    """Assign the final `reject_code` to each row of sequenced `order_facts`.

    A user's `target_kcal` may vary within the queue, and each of the sequenced `returns` frees a courier on its date.
    If dish calories change, rows must include their `epoch` and, as `later_kcal`, their calories in later epochs.
    """
    refused_by = _first_matching_rule(
        CALORIE_CAP=_always_over_cap_predicate(tables),
        NOT_SUBSCRIBED="not subscribed",
        ALLERGEN="allergic",
        MISSING_PARENT="subscribed is null",
        NO_COURIER=(
            "free_couriers = 0" if limit_couriers and returns is None else "false"
        ),
        OUT_OF_RANGE=OVERFLOWS_INT64,
    )
    reject_code = F.coalesce(
        "reject_code", first_matching_label(NO_TARGET="target_kcal is null")
    )
    queue = queue.withColumns({"reject_code": reject_code, "refused_by": refused_by})
    rules = [rule for rule in _CLAIMS if limit_couriers or rule != "NO_COURIER"]
    return _resolve_reject_codes(
        _with_scarce_ingredients(queue, tables), *rules, returns=returns
    )


def admit_on_stock(tables: Tables, queue: DataFrame, **extra_rules: str) -> DataFrame:
    """Admit or reject sequenced orders that compete only for stock. `extra_rules` maps reject codes to predicates."""
    queue = queue.withColumn("refused_by", _first_matching_rule(**extra_rules))
    return _resolve_reject_codes(
        _with_scarce_ingredients(queue, tables), "OUT_OF_STOCK"
    )


def admit_on_calories(tables: Tables, queue: DataFrame) -> DataFrame:
    """Admit or reject sequenced orders that compete only for their users' daily calories."""
    queue = queue.withColumn(
        "refused_by",
        _first_matching_rule(CALORIE_CAP=_always_over_cap_predicate(tables)),
    )
    return _resolve_reject_codes(queue, "CALORIE_CAP")
