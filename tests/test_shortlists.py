"""Tests for optimal matching of strata whose distance matrix does not fit in memory."""

import numpy as np
import pytest

from panelspark.operators import assignment
from panelspark.operators.shortlists import run_auction
from tests import brute_force
from tests.test_search_and_matching import UNIT_SCHEMA


def make_bidders_and_lots(shape: str, n_bidders: int, n_lots: int) -> list[np.ndarray]:
    rng = np.random.default_rng(1)
    positions = rng.normal(size=(n_bidders + n_lots, 3))
    positions[:n_bidders] += 0.5
    if shape == "lattice":
        positions = positions.round()
    elif shape == "copies":
        positions[::3] = 0.25
    elif shape == "clusters":
        positions = positions[rng.integers(0, 6, len(positions))] + 1e-6 * positions
    elif shape == "twins":
        positions[:n_bidders] = positions[-n_bidders:]
    return np.split(positions, [n_bidders])


@pytest.mark.parametrize("n_bidders", [1, 260, 300])
@pytest.mark.parametrize("shape", ["cloud", "lattice", "copies", "clusters", "twins"])
def test_shortlist_auction_is_within_one_percent_of_optimum(
    monkeypatch, shape, n_bidders
):
    monkeypatch.setattr(assignment, "DISTRICT_ROWS", 1)
    bidders, lots = make_bidders_and_lots(shape, n_bidders, 300)
    owners, _ = assignment._run_auction(bidders, lots)

    cost = brute_force.distance_matrix(bidders, lots)
    assigned_lots = np.flatnonzero(owners >= 0)
    assert sorted(owners[assigned_lots]) == list(range(n_bidders))
    assert cost[
        owners[assigned_lots], assigned_lots
    ].sum() <= 1.01 * brute_force.min_assignment_cost(cost)


@pytest.mark.parametrize("shape", ["cloud", "copies"])
def test_auction_satisfies_epsilon_complementary_slackness_from_random_prices(shape):
    bidders, lots = make_bidders_and_lots(shape, 1_800, 2_500)
    owners, prices = run_auction(
        bidders, lots, np.random.default_rng(2).uniform(0, 3, len(lots)), step=0.02
    )

    cost = brute_force.distance_matrix(bidders, lots) + prices
    assigned_lots = np.flatnonzero(owners >= 0)
    assert sorted(owners[assigned_lots]) == list(range(len(bidders)))
    assert (
        cost[owners[assigned_lots], assigned_lots]
        <= cost[owners[assigned_lots]].min(axis=1) + 0.02 + 1e-6
    ).all()
    assert prices.min() >= 0 and not prices[owners < 0].any()


def test_large_stratum_is_matched_without_iterative_shuffles(spark, monkeypatch):
    monkeypatch.setattr(
        assignment, "_hold_sales", lambda *_: pytest.fail("The auction went in rounds")
    )
    # In one dimension, matching two equal-sized groups in sorted order is optimal.
    seekers, targets = np.sort(
        np.random.default_rng(3).normal([[0.5], [0.0]], size=(2, 3_200))
    )
    rows = [
        ("a", f"{i:04d}", i < 3_200, [x], [])
        for i, x in enumerate([*seekers.tolist(), *targets.tolist()])
    ]

    pairs_pdf = assignment.optimal_pairs(
        spark.createDataFrame(rows, UNIT_SCHEMA)
    ).toPandas()
    assert (
        len(pairs_pdf)
        == pairs_pdf.seeker_id.nunique()
        == pairs_pdf.target_id.nunique()
        == 3_200
    )
    assert pairs_pdf.distance.sum() <= 1.01 * np.abs(seekers - targets).sum()
