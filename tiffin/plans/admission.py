"""Parallel first-come, first-served admission control across multiple capacity-limited pools.

A request is granted if all its claims fit, and then consumes capacity from each of their pools. A rejected request
consumes nothing, so neither a running sum nor a per-pool fold works: a rejection by one pool leaves room in the others.

Each pass computes bounds on a pool's usage by earlier requests. A claim that fits at the upper bound is guaranteed,
and one that does not fit at the lower bound fails. Resolved requests are removed, which tightens the bounds for the
rest; the idea comes from Blelloch, Fineman and Shun, "Greedy Sequential Maximal Independent Set and Matching are
Parallel on Average" (2012). The lower bound saturates at the pool's capacity, so a single pass can resolve claims past
every point where a pool is exhausted, and each pass typically cuts the unresolved claims severalfold.

Global passes repeat until one resolves few claims, or the unresolved claims amount to at most two tasks' share.
Finding groups costs more than a pass, so if they are not known, passes also continue until few claims are unresolved.
The remainder is split into groups that contend for no common pool. Each large group gets further passes for as long
as they shrink it, leaving only small groups and chains of dependent requests. These are processed in parallel, with
one sequential scan each. The result is identical to processing every request in order.

A claim has these columns:

    position           the request's position in the queue, from `sequenced`
    rule               the rank of the rule that the pool enforces; the lowest failing rank is reported
    pool, period       together with `rule`, the key of the pool
    demand             the amount consumed; a negative demand releases capacity
    capacity           the claim fits if prior usage plus its demand is at most this value
    refused_by         the rank of a rule known to reject the request, or null. Such a request consumes nothing, but
                       its lower-ranked claims are still checked, since one may be the rejection reason to report.
"""

from __future__ import annotations

import logging
from collections import Counter
from itertools import groupby, islice
from operator import attrgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.plans.components import connected_components
from tiffin.plans.joins import skew_join, bloom_prefilter, union_all
from tiffin.plans.ordering import capped_total_before, totals_before
from tiffin.session import get_target_parallelism
from tiffin.sources.scratch import materialize, materialize_and_count

log = logging.getLogger(__name__)

# A sequential scan of this many tasks' share of all claims, even as one group, costs about as much as the first pass.
LEFTOVER_SHARES = 2

# A pass that leaves more than this fraction of its claims unresolved has stalled on long dependency chains.
STALL_THRESHOLD = 0.75

# A group above SMALL_GROUP claims is scanned sequentially only if a pass leaves more than CHAIN_SHARE of it (a chain).
SMALL_GROUP, CHAIN_SHARE = 1_000, 0.9

POOL_KEYS = ["pool", "period", "rule"]
CLAIM_COLUMNS = ["position", *POOL_KEYS, "demand", "capacity", "refused_by"]

_IS_PENDING = "refused_by is null"
_IS_GRANTED = f"({_IS_PENDING} and doubts = 0)"
_GRANTED_DEMAND = f"if({_IS_GRANTED}, demand, 0)"


def find_rejections(
    claims: DataFrame, refilled_rule: int | None = None, one_claim_each: bool = False
) -> DataFrame:
    """Return `(position, rule)` for each request with a claim that exceeds capacity, using its lowest failing rule.

    `refilled_rule` saves passes when one rule's pools gain capacity along the queue. Their capacity must never decrease
    or start below zero. With `one_claim_each`, each pool is its own group, which skips the connected components search.
    """
    claims = materialize(
        claims.where(f"{_IS_PENDING} or rule < refused_by").select(*CLAIM_COLUMNS),
        "claims",
    )
    failures, claim_counts = [], []
    while True:
        marked, num_claims = _mark_guaranteed(claims, refilled_rule)
        claims, failed, num_unresolved = _reject_infeasible(marked)
        failures.append(failed)
        claim_counts.append(num_claims)
        log.info(
            "admission pass leaves %d of %d claims in doubt", num_unresolved, num_claims
        )
        cutoff = (
            LEFTOVER_SHARES
            * claim_counts[0]
            / get_target_parallelism(claims.sparkSession)
        )
        if (
            num_unresolved <= (cutoff if one_claim_each else min(cutoff, SMALL_GROUP))
            or num_unresolved > num_claims * STALL_THRESHOLD
        ):
            break
    if num_unresolved:
        grouped = _grouped(claims, one_claim_each)
        if num_unresolved > SMALL_GROUP:
            grouped, failed = _shrink_groups(grouped, refilled_rule, one_claim_each)
            failures.extend(failed)
        failures.append(_serve_groups(grouped))
    return union_all(failures).groupBy("position").agg(F.min("rule").alias("rule"))


def filter_oversubscribed(claims: DataFrame) -> DataFrame:
    """Keep the claims on pools whose total demand may exceed capacity. Dropping the rest does not affect rejections."""
    pools = claims.groupBy(*POOL_KEYS).agg(
        F.expr("try_sum(greatest(demand, 0)) <= min(capacity) as ample")
    )
    oversubscribed = materialize(
        pools.where("ample is not true").select(*POOL_KEYS), "short_pools"
    )
    return skew_join(
        bloom_prefilter(claims, oversubscribed, *POOL_KEYS),
        oversubscribed.hint("merge"),
        POOL_KEYS,
        "left_semi",
    )


def _mark_guaranteed(
    claims: DataFrame, refilled_rule: int | None
) -> tuple[DataFrame, int]:
    """Flag the claims that fit at the upper bound on prior usage, and count each request's unflagged claims."""
    step = f"if({_IS_PENDING}, greatest(demand, 0), 0)"
    if refilled_rule is None:
        bounded = totals_before(claims, POOL_KEYS, most=step)
    else:
        bounded = capped_total_before(
            claims,
            POOL_KEYS,
            "most",
            step,
            cap=f"if(rule = {refilled_rule}, capacity, null)",
        )
    marked = bounded.selectExpr(
        *CLAIM_COLUMNS, "most + demand <= capacity as sure"
    ).where(f"{_IS_PENDING} or not sure")
    marked = marked.selectExpr(
        "*", "count_if(not sure) over (partition by position) as doubts"
    )
    return materialize_and_count(marked, "claims")


def _reject_infeasible(marked: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Return the unresolved claims (with capacity net of granted demand), the failed claims and the unresolved count.

    A request's only non-guaranteed claim either consumes its demand or fails because the pool is too full. Either way
    it raises the lower bound.
    """
    is_decisive = f"({_IS_PENDING} and doubts = 1 and not sure and demand > 0)"
    min_demand = f"case when {_IS_GRANTED} then demand when {_IS_PENDING} then least(demand, 0) else 0 end"
    bounded = capped_total_before(
        marked,
        POOL_KEYS,
        "least_pressed",
        step=f"if({is_decisive}, demand, {min_demand})",
        cap=f"if({is_decisive}, capacity - demand + 1, null)",
        least_certain=min_demand,
        taken=_GRANTED_DEMAND,
    )
    checked = (
        bounded.where(f"not {_IS_GRANTED}")
        .selectExpr(
            "*", "greatest(least_certain, least_pressed) + demand > capacity as fails"
        )
        .withColumns(
            {
                "capacity": F.expr("capacity - taken"),
                "refused_by": F.expr(
                    "least(refused_by, min(if(fails, rule, null)) over (partition by position))"
                ),
            }
        )
        .where(f"fails or {_IS_PENDING} or (rule < refused_by and not sure)")
    )
    checked, num_unresolved = materialize_and_count(
        checked.select(*CLAIM_COLUMNS, "sure", "fails"), "claims", "not fails"
    )
    return (
        checked.where("not fails").drop("fails"),
        checked.where("fails").select("position", "rule"),
        num_unresolved,
    )


def _shrink_groups(
    grouped: DataFrame, refilled_rule: int | None, one_claim_each: bool
) -> tuple[DataFrame, list[DataFrame]]:
    """Run passes on large groups until each is small or a chain. Return the remaining grouped claims and failures."""
    is_shrinkable = f"size > {SMALL_GROUP} and (size_before is null or size <= size_before * {CHAIN_SHARE})"
    grouped = grouped.selectExpr("*", "bigint(null) as size_before")
    remaining = []
    failures = []
    while True:
        group_sizes = grouped.groupBy("group").agg(F.expr("count(*) as size"))
        sized, num_shrinkable = materialize_and_count(
            skew_join(grouped, group_sizes, "group", "inner"), "groups", is_shrinkable
        )
        remaining.append(
            sized.where(f"not ({is_shrinkable})").select("group", *CLAIM_COLUMNS)
        )
        if not num_shrinkable:
            return union_all(remaining), failures
        marked, num_claims = _mark_guaranteed(
            sized.where(is_shrinkable).select(*CLAIM_COLUMNS), refilled_rule
        )
        claims, failed, num_unresolved = _reject_infeasible(marked)
        failures.append(failed)
        log.info(
            "admission pass over large groups leaves %d of %d claims in doubt",
            num_unresolved,
            num_claims,
        )
        previous_sizes = (
            sized.where(is_shrinkable)
            .selectExpr("position", "size as size_before")
            .distinct()
        )
        grouped = _grouped(claims, one_claim_each).join(previous_sizes, "position")


def _grouped(claims: DataFrame, one_claim_each: bool) -> DataFrame:
    """Add a `group` key shared by requests that can affect one another.

    Claims after a pool's last non-guaranteed claim have no effect and are dropped, so uncontended pools do not link
    requests.
    """
    if one_claim_each:
        return claims.withColumn("group", F.xxhash64(*POOL_KEYS))
    spans = claims.groupBy(*POOL_KEYS).agg(
        F.min("position").alias("first"),
        F.expr("max(if(sure, null, position)) as last"),
    )
    claims = skew_join(claims, spans, POOL_KEYS, "inner").where("position <= last")
    components = connected_components(
        claims.selectExpr("position as a", "first as b")
    ).toDF("position", "group")
    return claims.join(components, "position", "left").withColumn(
        "group", F.coalesce("group", "position")
    )


def _serve_groups(claims: DataFrame) -> DataFrame:
    """Scan each group sequentially and return its failures. Tasks stream their groups and keep one total per pool."""

    def find_failures(group):
        usage = Counter()
        for position, request_claims in groupby(group, attrgetter("position")):
            by_pool = {
                (claim.pool, claim.period, claim.rule): claim
                for claim in request_claims
            }
            if failed_rules := [
                claim.rule
                for pool, claim in by_pool.items()
                if usage[pool] + claim.demand > claim.capacity
            ]:
                yield position, min(failed_rules)
            else:
                usage.update(
                    {
                        pool: claim.demand
                        for pool, claim in by_pool.items()
                        if claim.is_open
                    }
                )

    def process_partition(batches):
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        failures = (
            failure
            for _, group in groupby(rows, attrgetter("group"))
            for failure in find_failures(group)
        )
        while chunk := list(islice(failures, 10_000)):
            yield pd.DataFrame(chunk, columns=["position", "rule"])

    queues = claims.selectExpr(
        "group",
        "position",
        *POOL_KEYS,
        "demand",
        "capacity",
        f"{_IS_PENDING} as is_open",
    )
    sorted_claims = queues.repartition("group").sortWithinPartitions(
        "group", "position"
    )
    return sorted_claims.mapInPandas(process_partition, "position bigint, rule int")
