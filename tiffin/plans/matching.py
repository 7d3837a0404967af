"""Match each taker to the lowest-ranked offer available at its position, with offers arriving over time.

This is an offline replay of a priority queue. Whether a taker gets an offer from the lower half of the ranks depends
only on how many of those are available, which is a capped running total. Ranks and takers are therefore bisected until
each page of ranks is small enough for a heap in one task. A returned offer goes back to the same half as its taker.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.plans.joins import union_all
from tiffin.plans.ordering import capped_total_before
from tiffin.sources.scratch import materialize

# Maximum number of offers that one task handles, along with their takers.
RANKS_PER_PAGE = 100_000

# Sentinel ranks for taker and return events.
_TAKER, _GIVE_BACK = 0, -1


def match_lowest_rank(
    takers: DataFrame,
    offers: DataFrame,
    queue_col: str,
    highest_rank: int,
    returns: DataFrame | None = None,
) -> DataFrame:
    """Return each taker's `position` and the `rank` of its matched offer.

    `takers` has `(queue_col, position)` and `offers` has `(queue_col, position, rank)`, with ranks from 1 to
    `highest_rank` that are unique per queue. An offer is available from its position until taken, and every taker must
    have one available. `returns` has `(queue_col, position, taker)` and records when the taker at an earlier position
    makes its offer available again.
    """
    event_dfs = [
        offers.selectExpr(
            queue_col,
            "position",
            "rank",
            f"(rank - 1) div {RANKS_PER_PAGE} as page",
            "bigint(null) taker",
        ),
        takers.selectExpr(queue_col, "position", f"{_TAKER}L as rank", "0L as page"),
    ]
    if returns is not None:
        event_dfs.append(
            returns.selectExpr(
                queue_col, "position", f"{_GIVE_BACK}L as rank", "0L as page", "taker"
            )
        )
    events = union_all(event_dfs).fillna(0, ["taker"])
    if last_page := max(highest_rank - 1, 0) // RANKS_PER_PAGE:
        start = takers.agg(F.min("position")).first()[0] or 0
        events = _assign_pages(events, queue_col, last_page, start, returns is not None)

    def match_page(page: pd.DataFrame) -> pd.DataFrame:
        offer_heap, matches = [], {}
        for position, rank, taker in sorted(
            zip(*(page[name].tolist() for name in ("position", "rank", "taker")))
        ):
            if rank == _TAKER:
                matches[position] = heapq.heappop(offer_heap)
            else:
                heapq.heappush(
                    offer_heap, matches[taker] if rank == _GIVE_BACK else rank
                )
        return pd.DataFrame(
            matches.items(), columns=["position", "rank"], dtype="int64"
        )

    return events.groupBy(queue_col, "page").applyInPandas(
        match_page, "position bigint, rank bigint"
    )


def _assign_pages(
    events: DataFrame, queue_col: str, last_page: int, start: int, has_returns: bool
) -> DataFrame:
    """Assign each taker to its offer's page. While bisecting, offers before `start` collapse to one row per page."""
    is_initial_offer = f"rank > 0 and position < {start}"
    initial_offers = events.where(is_initial_offer)
    min_exprs = (F.min(name).alias(name) for name in ("position", "rank"))
    page_summaries = initial_offers.groupBy(queue_col, "page").agg(
        *min_exprs, F.count("*").alias("size")
    )
    bisected = union_all(
        [
            events.where(f"not ({is_initial_offer})").withColumn("size", F.lit(1)),
            page_summaries,
        ]
    )
    for bit in reversed(range(last_page.bit_length())):
        bisected = _bisect_pages(bisected, queue_col, 1 << bit)
        if has_returns:
            bisected = _propagate_returns(bisected, queue_col, 1 << bit)
    return (
        bisected.where(f"not ({is_initial_offer})")
        .drop("size")
        .unionByName(initial_offers)
    )


def _bisect_pages(events: DataFrame, queue_col: str, half_span: int) -> DataFrame:
    """Move each taker to the upper half of its current span of pages if no offer is available in the lower half."""
    step = f"case when rank = {_TAKER} then 1 when page & {half_span} = 0 then -size else 0 end"
    spans = events.selectExpr("*", f"page div {2 * half_span} as span")
    counted = capped_total_before(
        spans, [queue_col, "span"], "minus_waiting", step, cap="0"
    )
    page_expr = f"if(rank = {_TAKER}, span * {2 * half_span} + if(minus_waiting = 0, {half_span}, 0), page) as page"
    return materialize(
        counted.selectExpr(queue_col, "position", "rank", "taker", "size", page_expr),
        "matching",
    )


def _propagate_returns(
    bisected: DataFrame, queue_col: str, half_span: int
) -> DataFrame:
    """Move return events to their taker's half and bisect again until a fixed point is reached.

    Each iteration is correct up to the first return event that moves, so the loop converges to the exact result.
    """
    while True:
        taker_pages = bisected.where(f"rank = {_TAKER}").selectExpr(
            "position as taker", "page as taker_page"
        )
        returns = bisected.where(f"rank = {_GIVE_BACK}").join(taker_pages, "taker")
        if returns.where("page != taker_page").isEmpty():
            return bisected
        reassigned = returns.selectExpr(
            queue_col, "position", "rank", "taker", "size", "taker_page as page"
        )
        bisected = _bisect_pages(
            bisected.where(f"rank != {_GIVE_BACK}").unionByName(reassigned),
            queue_col,
            half_span,
        )
