"""Test that parallel admission and matching produce the same results as sequential processing."""

import heapq
import logging
import random
from collections import Counter, defaultdict, namedtuple
from itertools import groupby

import pytest

from tests.support import assert_rows
from tiffin.plans import admission
from tiffin.plans.admission import find_rejections
from tiffin.plans.matching import match_lowest_rank

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

Claim = namedtuple(
    "Claim", "position rule pool demand capacity refused_by period", defaults=(None, 0)
)
SCHEMA = "position long, rule int, pool long, demand long, capacity long, refused_by int, period int"


def admit_sequentially(claims):
    usage = Counter()
    for position, request_claims in groupby(claims, key=lambda claim: claim.position):
        request_claims = list(request_claims)
        prior_rejection = request_claims[0].refused_by
        violated_rules = [
            claim.rule
            for claim in request_claims
            if usage[claim.rule, claim.pool] + claim.demand > claim.capacity
        ]
        if violated_rules and (
            prior_rejection is None or min(violated_rules) < prior_rejection
        ):
            yield position, min(violated_rules)
        if not violated_rules and prior_rejection is None:
            usage.update(
                {(claim.rule, claim.pool): claim.demand for claim in request_claims}
            )


@pytest.fixture
def passes_needed(spark, caplog):
    """Provide a function that verifies the rejections for the given claims and returns the number of passes."""

    def verify_and_count_passes(claims, **options):
        with caplog.at_level(logging.INFO, "tiffin.plans.admission"):
            assert_rows(
                find_rejections(spark.createDataFrame(claims, SCHEMA), **options),
                admit_sequentially(claims),
            )
        return len(caplog.records)

    return verify_and_count_passes


def test_rejected_request_does_not_consume_capacity(spark):
    claims = [
        Claim(position, 0, 0, demand, 1699)
        for position, demand in enumerate([900, 900, 450])
    ]
    assert_rows(find_rejections(spark.createDataFrame(claims, SCHEMA)), [(1, 0)])


@pytest.mark.parametrize("seed", [1, 2])
def test_random_claims_with_negative_demand_and_varying_capacity(passes_needed, seed):
    rng, claims = random.Random(seed), []
    for position in range(120):
        prior_rejection = rng.choice([None] * 6 + [1, 3])
        for rule, num_pools, capacities in (
            (0, 9, [-1, 12, 20]),
            (2, 3, [60]),
            (4, 2, [90, 110]),
        ):
            demand = rng.choice([-3, 0, 1, 2, 4, 7, 500])
            claims.append(
                Claim(
                    position,
                    rule,
                    rng.randrange(num_pools),
                    demand,
                    rng.choice(capacities),
                    prior_rejection,
                )
            )
    passes_needed(claims)


def test_successively_exhausted_pools_converge_in_few_passes(passes_needed):
    claims = []
    for position in range(2000):
        claims += [
            Claim(position, 0, 0, 1, 1130),
            Claim(position, 1, position // 100, 1, 60),
        ]
    assert passes_needed(claims) <= 8


def test_incrementally_refilled_pool_converges_in_one_pass(passes_needed):
    claims = [Claim(position, 0, 0, 1, position // 3) for position in range(1500)]
    assert passes_needed(claims, refilled_rule=0) == 1


def test_dependency_chain_converges_in_few_passes(passes_needed):
    claims = [
        Claim(position, 0, pool, 1, 1)
        for position in range(60)
        for pool in (position, position + 1)
    ]
    assert passes_needed(claims) <= 6


def test_independent_chains_are_processed_in_parallel(spark, capsys):
    steps = [
        (step * 8 + chain, chain * 100 + step)
        for step in range(40)
        for chain in range(8)
    ]
    claims = [
        Claim(position, 0, pool + offset, 1, 1)
        for position, pool in steps
        for offset in (0, 1)
    ]
    uncontended_claims = [Claim(position, 1, 0, 1, 10_000) for position, _ in steps]
    rejections_df = find_rejections(
        spark.createDataFrame(claims + uncontended_claims, SCHEMA)
    )
    assert_rows(rejections_df, admit_sequentially(claims))
    rejections_df.explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning(group" in plan and "SinglePartition" not in plan


def test_stalled_chain_does_not_force_entire_hot_pool_into_sequential_fallback(
    passes_needed, monkeypatch
):
    hot_claims = [
        claim
        for i in range(2000)
        for claim in (Claim(i, 0, 0, 1, 1130), Claim(i, 1, i // 100, 1, 60))
    ]
    chain_claims = [
        Claim(i, 2, pool, 1, 1) for i in range(2000, 8000) for pool in (i, i + 1)
    ]
    fallback_inputs = []
    original_serve_groups = admission._serve_groups
    monkeypatch.setattr(
        admission,
        "_serve_groups",
        lambda groups: fallback_inputs.append(groups) or original_serve_groups(groups),
    )
    assert passes_needed(hot_claims + chain_claims) <= 5
    assert fallback_inputs[0].filter("position < 2000").count() <= 1000


def test_released_offers_are_reassigned(spark):
    rng = random.Random(4)
    available_ranks = list(range(1, 15))
    active_matches = []
    expected = []
    releases = []
    for position in range(70):
        if available_ranks and (not active_matches or rng.random() < 0.62):
            active_matches.append((position, heapq.heappop(available_ranks)))
            expected.append(active_matches[-1])
        else:
            request_position, rank = active_matches.pop(
                rng.randrange(len(active_matches))
            )
            releases.append((1, position, request_position))
            heapq.heappush(available_ranks, rank)
    requests = spark.createDataFrame(
        [(1, position) for position, _ in expected], "lane long, position long"
    )
    offers = spark.range(1, 15).selectExpr(
        "1L as lane", "-id as position", "id as rank"
    )
    releases = spark.createDataFrame(releases, "lane long, position long, taker long")
    assert_rows(match_lowest_rank(requests, offers, "lane", 14, releases), expected)


def test_requests_match_lowest_ranked_available_offer(spark):
    rng = random.Random(3)
    pending_ranks = {lane: rng.sample(range(1, 61), 50) for lane in (1, 2)}
    available_ranks = defaultdict(list)
    offers = []
    requests = []
    expected = []
    for position in range(-20, 200):
        lane = rng.choice([1, 2])
        if pending_ranks[lane] and (position < 0 or rng.random() < 0.45):
            offers.append((lane, position, pending_ranks[lane].pop()))
            heapq.heappush(available_ranks[lane], offers[-1][-1])
        elif available_ranks[lane]:
            requests.append((lane, position))
            expected.append((position, heapq.heappop(available_ranks[lane])))
    requests = spark.createDataFrame(requests, "lane long, position long")
    offers = spark.createDataFrame(offers, "lane long, position long, rank long")
    assert_rows(match_lowest_rank(requests, offers, "lane", highest_rank=60), expected)
