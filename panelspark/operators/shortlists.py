"""The auction algorithm used by ``assignment`` for blocks whose distance matrix does not fit in memory.

Each bidder caches a shortlist of its cheapest lots and a lower bound on the cost of all others. Prices only rise
during bidding, so a full search is needed only once every shortlisted lot exceeds that bound. No lot is ever
permanently excluded.
"""

import math

import numpy as np

from panelspark.operators.points import rowwise_distances

_SHORTLIST_SIZE = 96
_LOTS_PER_BUNDLE = 16
_BID_BATCH_SIZE = 1_024
_CELLS_PER_BATCH = 1 << 18
_UNREACHABLE_COST = 1e200


def run_auction(
    bidders: np.ndarray, lots: np.ndarray, prices: np.ndarray, step: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run the auction from arbitrary initial ``prices`` and return each lot's owner (-1 if unassigned) and final price.

    Each owner's cost is within one ``step`` of its cheapest option, and unassigned lots have price zero. To ensure
    this, overpriced lots bid for the bidders in a reverse auction (Bertsekas and Castañón, 1992).
    """
    owners, prices = _run_bidding(
        bidders,
        lots,
        np.full(len(lots), -1),
        prices,
        np.arange(len(bidders)),
        step,
        np.inf,
    )
    assigned_lots = _invert_assignment(owners, len(bidders))
    costs = rowwise_distances(bidders, lots[assigned_lots]) + prices[assigned_lots]
    assigned_lots, profits = _run_bidding(
        lots,
        bidders,
        assigned_lots,
        -costs,
        np.flatnonzero((owners < 0) & (prices > 0)),
        step,
        0.0,
    )
    prices = np.zeros(len(lots))
    prices[assigned_lots] = np.maximum(
        -profits - rowwise_distances(bidders, lots[assigned_lots]), 0
    )
    return _invert_assignment(assigned_lots, len(lots)), prices


def _run_bidding(
    bidders: np.ndarray,
    lots: np.ndarray,
    owners: np.ndarray,
    prices: np.ndarray,
    pending: np.ndarray,
    step: float,
    max_cost: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return owners and prices once every ``pending`` or outbid bidder owns a lot or finds none below ``max_cost``."""
    shortlists = _Shortlists(bidders, lots, prices)
    owners, prices = owners.copy(), shortlists.price
    # Without jitter, identical bidders would all pick the same one of many nearly tied lots, and only one would win.
    jitter = step / 4 * shortlists.random.random((_BID_BATCH_SIZE, _SHORTLIST_SIZE))
    while pending.size:
        batch = pending[:_BID_BATCH_SIZE]
        pending = pending[_BID_BATCH_SIZE:]
        costs = shortlists.costs(batch)
        is_stale = (
            np.minimum(costs.min(axis=1), max_cost)
            > shortlists.unlisted[batch] + step / 2
        )
        if is_stale.any():
            shortlists.renew(batch[is_stale], step / 4)
            costs[is_stale] = shortlists.costs(batch[is_stale])
        bids = np.flatnonzero(costs.min(axis=1) < max_cost - step / 2)
        chosen_idx = np.arange(len(batch)), (costs + jitter[: len(batch)]).argmin(
            axis=1
        )
        chosen_costs, costs[chosen_idx] = costs[chosen_idx], shortlists.unlisted[batch]
        chosen_lots = shortlists.lots[batch, chosen_idx[1]]
        increments = np.minimum(costs.min(axis=1) + step, max_cost) - chosen_costs

        bids = bids[np.lexsort((-increments[bids], chosen_lots[bids]))]
        is_highest = np.ones(len(bids), bool)
        is_highest[1:] = chosen_lots[bids[1:]] != chosen_lots[bids[:-1]]
        winning_bids = bids[is_highest]
        outbid = owners[chosen_lots[winning_bids]]
        owners[chosen_lots[winning_bids]] = batch[winning_bids]
        prices[chosen_lots[winning_bids]] += increments[winning_bids]
        pending = np.concatenate(
            [pending, batch[bids[~is_highest]], outbid[outbid >= 0]]
        )
    return owners, prices[: len(lots)]


class _Shortlists:
    """A per-bidder cache of the cheapest ``lots``, their ``distance`` and a cost lower bound for ``unlisted`` lots."""

    def __init__(self, bidders: np.ndarray, lots: np.ndarray, prices: np.ndarray):
        self.n_bundles = max(
            math.ceil(len(lots) / _LOTS_PER_BUNDLE), _SHORTLIST_SIZE + 1
        )
        padding = (0, self.n_bundles * _LOTS_PER_BUNDLE - len(lots))
        self.price = np.pad(prices, padding)
        # The matrix product here @ there gives the squared bidder-to-lot distances.
        self.here = np.column_stack(
            [-2 * bidders, np.square(bidders).sum(axis=1), np.ones(len(bidders))]
        )
        squared_norms = np.pad(
            np.square(lots).sum(axis=1), padding, constant_values=_UNREACHABLE_COST
        )
        self.there = np.vstack(
            [
                np.pad(lots.T, ((0, 0), padding)),
                np.ones(len(squared_norms)),
                squared_norms,
            ]
        ).copy(order="C")
        self.lots = np.zeros((len(bidders), _SHORTLIST_SIZE), np.int32)
        self.distance = np.zeros(self.lots.shape)
        self.unlisted = np.full(len(bidders), -np.inf)
        self.random = np.random.default_rng(0)

    def costs(self, bidder_indices: np.ndarray) -> np.ndarray:
        return self.distance[bidder_indices] + self.price.take(
            self.lots[bidder_indices]
        )

    def renew(self, bidder_indices: np.ndarray, max_jitter: float) -> None:
        """Rebuild the given bidders' shortlists by searching all lots.

        Costs within ``max_jitter`` of each other are ordered randomly so that identical bidders get different lists.
        """
        batch_size = max(2, _CELLS_PER_BATCH // len(self.price))
        offsets = self.n_bundles * np.arange(_LOTS_PER_BUNDLE)
        for start in range(0, len(bidder_indices), batch_size):
            batch = bidder_indices[start : start + batch_size]
            row_idx = np.arange(len(batch))[:, None]
            costs = self.here[batch] @ self.there
            np.sqrt(np.abs(costs, out=costs), out=costs)
            costs += self.price

            # The cheapest lots lie in the cheapest bundles, so only those need ranking.
            bundle_min = costs.reshape(len(batch), _LOTS_PER_BUNDLE, -1).min(axis=1)
            bundles = (
                bundle_min + max_jitter * self.random.random(bundle_min.shape)
            ).argpartition(_SHORTLIST_SIZE)[:, :_SHORTLIST_SIZE]
            bundle_min[row_idx, bundles] = np.inf
            lots = (bundles[:, :, None] + offsets).reshape(len(batch), -1)
            lots = lots[
                row_idx,
                costs[row_idx, lots].argpartition(_SHORTLIST_SIZE)[
                    :, : _SHORTLIST_SIZE + 1
                ],
            ]
            costs = costs[row_idx, lots]
            self.lots[batch], self.distance[batch] = (
                lots[:, :-1],
                (costs - self.price[lots])[:, :-1],
            )
            self.unlisted[batch] = np.minimum(costs[:, -1], bundle_min.min(axis=1))


def _invert_assignment(assignment: np.ndarray, size: int) -> np.ndarray:
    inverse = np.full(size, -1)
    assigned_idx = np.flatnonzero(assignment >= 0)
    inverse[assignment[assigned_idx]] = assigned_idx
    return inverse
