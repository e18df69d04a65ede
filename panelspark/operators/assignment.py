"""One-to-one matching with provably near-minimal total distance, using the auction algorithm (Bertsekas, 1988).

Units on the smaller side of a stratum (bidders) bid for those on the other side (lots), at a cost of distance plus
price. Prices start at zero and only rise, unassigned lots stay at zero, and each assigned bidder's cost is within
epsilon (``step``) of its minimum. By duality, the sum of the bidders' minimum costs minus the sum of prices is a lower
bound on the total distance of any matching. Epsilon is kept at ``TOLERANCE`` times that bound per bidder, so once every
bidder is assigned, the total distance is within that tolerance of the optimum.

Strata within the size limit are solved in parallel, each in a single task. If the distance matrix is too large for
memory, bidders use ``shortlists``, with prices warm-started from a quarter of the stratum. The same bound holds.

Above that limit, lots are partitioned into blocks (``district``), as are bidders (``lane``), and the auction runs in
rounds. Each round computes every bidder's minimum cost in every district and routes unassigned bidders to their
cheapest one. Districts then run local auctions in parallel, with bids capped by each bidder's minimum cost in any other
district (``outside``). Prices carry over between rounds.
"""

import logging
import math
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lead,
    least,
    lit,
    log2,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from panelspark.operators.points import (
    Edges,
    as_matrix,
    rowwise_distances,
    create_empty_pairs,
    pair_within_blocks,
    repartition_blocks,
    squared_distances,
    get_strata_columns,
    compute_strata_stats,
)
from panelspark.operators.ranking import rank_rows
from panelspark.operators.shortlists import run_auction
from panelspark.operators.tiling import plan_tiles, with_tile
from panelspark.sources.scratch import (
    Materializer,
    materialize,
    materialize_with_metrics,
    scratch_tables,
    successive_tables,
)

log = logging.getLogger(__name__)

# Shortlists use about 1.2 kB per unit, and a district's distance matrix uses 8 bytes per pair.
TASK_ROWS = 200_000
DISTRICT_ROWS = 3_000
# Maximum relative optimality gap of a stratum's total distance.
TOLERANCE = 0.0095

# Bids often tie. Round positions so that partitioning-dependent floating-point noise does not break the ties.
_BIDDING_DECIMALS = 6
_MIN_EPSILON = 1e-7
_AUCTION_PASSES_PER_ROUND = 8
_SUBSAMPLE_FACTOR = 4
_EPSILON_SCALING_FACTOR = 5


def optimal_pairs(units: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """Match every unit on the smaller side of each stratum. See ``points`` for the ``units`` schema; gauges are unused.

    Returns the strata columns, ``seeker_id``, ``target_id`` and ``distance``. Each task handles at most ``task_rows``
    lots. The result is deterministic.
    """
    strata = get_strata_columns(units)
    stats = compute_strata_stats(units)
    if not stats.most_pairs:
        return create_empty_pairs(units)
    if stats.largest_side <= task_rows:
        # With one auction per stratum, tasks exchange no costs, so no shuffle is needed between rounds.
        return pair_within_blocks(units, strata, [], _match_stratum, stats.n_units)

    task_rows = min(task_rows, DISTRICT_ROWS)
    with scratch_tables(units.sparkSession) as keep, successive_tables(
        units.sparkSession
    ) as materialize_latest:
        state = keep(_initialize_auction(units, stats.n_units, task_rows, keep))
        is_unassigned = ~col("is_lot") & col("lot_id").isNull()
        for round_number in count(1):
            next_state = _hold_sales(state, strata, task_rows, stats.n_units)
            state, metrics = materialize_with_metrics(
                next_state, materialize_latest, n_waiting=count_if(is_unassigned)
            )
            log.info(
                "After auction round %d, %d bidders have no lot",
                round_number,
                metrics["n_waiting"],
            )
            if not metrics["n_waiting"]:
                return materialize(_extract_matched_pairs(state, strata))
            # The lower bound rises quickly and then plateaus, so update epsilon only on power-of-two rounds.
            if round_number.bit_count() == 1:
                state = materialize_latest(_increase_epsilon(state, strata))


def _initialize_auction(
    units: DataFrame, n_units: int, task_rows: int, keep: Materializer
) -> DataFrame:
    """Label units as unassigned bidders or zero-priced lots. Lots from neighbouring tiles form a ``district``."""
    strata = get_strata_columns(units)
    n_seekers = count_if("seeker")
    n_targets = count_if(~col("seeker"))
    stats = units.groupBy(*strata).agg(
        (n_seekers > n_targets).alias("seekers_are_lots"),
        ceil(greatest(n_seekers, n_targets) / task_rows).alias("n_districts"),
        ceil(least(n_seekers, n_targets) / task_rows).alias("n_lanes"),
    )
    labelled = units.join(stats.filter("n_lanes > 0"), strata).withColumn(
        "is_lot", expr("seeker = seekers_are_lots")
    )
    rounded = transform("position", lambda value: F.round(value, _BIDDING_DECIMALS))
    labelled = keep(
        labelled.withColumns({"exact": col("position"), "position": rounded})
    )
    tiled = with_tile(
        labelled,
        strata,
        plan_tiles(
            labelled.filter("is_lot"), strata, n_units, math.ceil(task_rows / 2)
        ),
    )
    ranked = rank_rows(
        keep(tiled), ["is_lot", *strata, "tile", "id"], "number", keep
    ).rows
    min_ranks = ranked.groupBy("is_lot", *strata).agg(F.min("number").alias("first"))
    return ranked.join(min_ranks, ["is_lot", *strata]).select(
        *strata,
        *("id", "seeker", "is_lot", "n_districts", "n_lanes"),
        col("exact").alias("position"),
        floor((col("number") - col("first")) / task_rows).alias("block"),
        col("block").alias("district"),
        lit(None).cast(units.schema["id"].dataType).alias("lot_id"),
        *(
            lit(value).alias(name)
            for name, value in (("price", 0.0), ("bound", 0.0), ("step", _MIN_EPSILON))
        ),
    )


def _hold_sales(
    state: DataFrame, strata: list[str], task_rows: int, n_units: int
) -> DataFrame:
    """Run one auction round. ``bound`` is each unit's contribution to the lower bound at the round's initial prices."""
    is_lot, columns = col("is_lot"), state.columns
    other_block = explode(
        sequence(lit(0), when(is_lot, col("n_lanes")).otherwise(col("n_districts")) - 1)
    )
    replicated = state.withColumn("other", other_block).withColumns(
        {
            "at_home": col("lot_id").isNotNull() & (col("district") == col("other")),
            "district": when(is_lot, col("block")).otherwise(col("other")),
            "lane": when(is_lot, col("other")).otherwise(col("block")),
        }
    )
    district_keys = [*strata, "district"]
    blocks = repartition_blocks(replicated, [*district_keys, "lane"], n_units).groupBy(
        *district_keys, "lane"
    )
    costs = blocks.applyInArrow(_compute_cost_bounds, replicated.schema.toNullable())

    bidder_window = Window.partitionBy(*strata, "id").orderBy(
        desc("at_home"), "bound", xxhash64("id", "district")
    )
    bidders = costs.withColumns(
        {
            "outside": lead("bound").over(bidder_window),
            "place": row_number().over(bidder_window),
        }
    )
    bidders = (
        bidders.filter("place = 1")
        .withColumn("bound", least("bound", "outside"))
        .select(*columns, "outside")
    )
    combined = bidders.unionByName(
        state.filter(is_lot).withColumn("bound", -col("price")),
        allowMissingColumns=True,
    )

    # Lots and assigned bidders sort first. Overflow bidders land in groups without lots and retry in the next round.
    district_window = Window.partitionBy(*district_keys).orderBy(
        desc("is_lot"), col("lot_id").isNull(), "id"
    )
    group_id = ceil(row_number().over(district_window) / (3 * task_rows))
    groups = (
        repartition_blocks(combined, district_keys, n_units)
        .withColumn("room", group_id)
        .groupBy(*district_keys, "room")
    )
    return groups.applyInArrow(
        lambda group: _run_partition_auction(group).select(columns),
        state.schema.toNullable(),
    )


def _increase_epsilon(state: DataFrame, strata: list[str]) -> DataFrame:
    """Raise each stratum's epsilon as far as its lower bound allows, rounded down so summation order has no effect."""
    max_step = greatest(
        TOLERANCE * F.sum("bound") / count_if(~col("is_lot")), lit(_MIN_EPSILON)
    )
    steps = state.groupBy(*strata).agg(
        F.pow(lit(2), floor(16 * log2(max_step)) / 16).alias("allowed")
    )
    return (
        state.join(steps, strata)
        .withColumn("step", greatest("step", "allowed"))
        .select(state.columns)
    )


def _extract_matched_pairs(state: DataFrame, strata: list[str]) -> DataFrame:
    lots = state.filter("is_lot").selectExpr(
        *strata, "id AS lot_id", "position AS lot_position"
    )
    return state.join(lots, [*strata, "lot_id"]).selectExpr(
        *strata,
        "if(seeker, id, lot_id) AS seeker_id",
        "if(seeker, lot_id, id) AS target_id",
        "sqrt(aggregate(zip_with(position, lot_position, (a, b) -> pow(a - b, 2)), 0D, (a, b) -> a + b)) AS distance",
    )


def _compute_cost_bounds(block: pa.Table) -> pa.Table:
    """Return the block's bidders, with ``bound`` set to each one's minimum cost over the block's lots."""
    bidders, lots = _split_bidders_and_lots(block)
    min_cost = (_bidder_lot_distances(bidders, lots) + lots["price"].to_numpy()).min(
        axis=1
    )
    return _replace_column(bidders, "bound", pa.array(min_cost))


def _run_partition_auction(group: pa.Table) -> pa.Table:
    bidders, lots = _split_bidders_and_lots(group)
    if not len(bidders) or not len(lots):
        return group
    owner = (
        pc.index_in(lots["id"], bidders["lot_id"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    outside = bidders["outside"].fill_null(math.inf).to_numpy()
    auction = _Auction(
        _bidder_lot_distances(bidders, lots),
        outside,
        lots["price"].to_numpy().copy(),
        owner.copy(),
    )
    step = lots["step"][0].as_py()
    auction.lift_prices(step)
    for _ in range(_AUCTION_PASSES_PER_ROUND):
        if auction.waiting:
            auction.take_bids(step)
            auction.lift_prices(step)
    lot_ids = lots["id"].take(
        pc.index_in(np.arange(len(bidders)), pa.array(auction.owner))
    )
    updated_lots = _replace_column(lots, "price", pa.array(auction.price))
    return pa.concat_tables([_replace_column(bidders, "lot_id", lot_ids), updated_lots])


def _match_stratum(seekers: pa.Table, targets: pa.Table) -> Edges:
    bidders, lots = sorted([seekers, targets], key=len)
    owner, _ = _run_auction(_rounded_positions(bidders), _rounded_positions(lots))
    assigned = np.flatnonzero(owner >= 0)
    seeker_idx, target_idx = (
        (owner[assigned], assigned)
        if bidders is seekers
        else (assigned, owner[assigned])
    )
    seeker_pos = as_matrix(seekers["position"])[seeker_idx]
    target_pos = as_matrix(targets["position"])[target_idx]
    return seeker_idx, target_idx, rowwise_distances(seeker_pos, target_pos)


def _run_auction(
    bidders: np.ndarray, lots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the auction until every bidder is assigned. Return each lot's owner (-1 if unassigned) and price."""
    if len(bidders) * len(lots) > DISTRICT_ROWS**2:
        return _run_epsilon_scaling(bidders, lots)
    auction = _Auction(
        _distance_matrix(bidders, lots),
        np.full(len(bidders), np.inf),
        np.zeros(len(lots)),
        np.full(len(lots), -1),
    )
    step = _MIN_EPSILON
    while auction.waiting:
        lower_bound = (auction.distance + auction.price).min(
            axis=1
        ).sum() - auction.price.sum()
        step = max(step, TOLERANCE * lower_bound / len(bidders))
        auction.take_bids(step)
        auction.lift_prices(step)
    return auction.owner, auction.price


def _run_epsilon_scaling(
    bidders: np.ndarray, lots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run auctions with decreasing epsilon. The mean distance minus epsilon is a lower bound on the optimal mean."""
    spread = max(np.linalg.norm(np.vstack([bidders, lots]).std(axis=0)), _MIN_EPSILON)
    price = _compute_initial_prices(bidders, lots, spread)
    step = max(TOLERANCE * spread, _MIN_EPSILON)
    lower_bound = 0.0
    while True:
        owner, price = run_auction(bidders, lots, price, step)
        is_assigned = owner >= 0
        lower_bound = max(
            lower_bound,
            rowwise_distances(bidders[owner[is_assigned]], lots[is_assigned]).mean()
            - step,
        )
        max_step = max(TOLERANCE * lower_bound, _MIN_EPSILON)
        if step <= max_step:
            return owner, price
        price = np.maximum(price - step, 0)
        step = (
            max_step
            if step < 2 * _EPSILON_SCALING_FACTOR * max_step
            else step / _EPSILON_SCALING_FACTOR
        )


def _compute_initial_prices(
    bidders: np.ndarray, lots: np.ndarray, spread: float
) -> np.ndarray:
    """Warm-start each lot's price from its nearest neighbour in an auction on a systematic subsample.

    This reduces the number of bids. The lower bound does not depend on the initial prices.
    """
    if len(bidders) < _SUBSAMPLE_FACTOR**4:
        return np.zeros(len(lots))
    sampled_bidders, sampled_lots = (
        side[np.lexsort((2 * side / spread).round().T)][::_SUBSAMPLE_FACTOR]
        for side in (bidders, lots)
    )
    _, price = _run_epsilon_scaling(sampled_bidders, sampled_lots)
    return np.concatenate(
        [
            price[squared.argmin(axis=1)]
            for _, squared in squared_distances(lots, sampled_lots)
        ]
    )


class _Auction:
    """Local auction state: bidder-to-lot distances, each bidder's minimum cost elsewhere, and lot prices and owners."""

    def __init__(
        self,
        distance: np.ndarray,
        outside: np.ndarray,
        price: np.ndarray,
        owner: np.ndarray,
    ):
        self.distance = distance
        self.outside = outside
        self.price = price
        self.owner = owner
        self.waiting = np.setdiff1d(np.arange(len(distance)), owner).tolist()

    def take_bids(self, step: float) -> None:
        """Process a bounded number of bids.

        Each unassigned bidder takes its cheapest lot, displacing any owner, or drops out for a cheaper outside option.
        """
        for _ in range(4 * len(self.distance)):
            if not self.waiting:
                return
            bidder = self.waiting.pop(0)
            cost = self.distance[bidder] + self.price
            lot = cost.argmin()
            best_cost, cost[lot] = cost[lot], self.outside[bidder]
            if best_cost <= self.outside[bidder] + step / 2:
                next_best_cost = cost.min()
                self.price[lot] += step + (
                    next_best_cost - best_cost if next_best_cost < np.inf else 0
                )
                if self.owner[lot] >= 0:
                    self.waiting.append(self.owner[lot])
                self.owner[lot] = bidder

    def lift_prices(self, step: float) -> None:
        """Raise the prices of assigned lots as far as epsilon-complementary slackness allows.

        This steers subsequent bids towards unassigned lots.
        """
        assigned = np.flatnonzero(self.owner >= 0)
        owners = self.owner[assigned]
        slack = step - self.distance[owners, assigned]
        lot_distances = np.ascontiguousarray(self.distance[owners].T)
        max_price = self.price.copy()
        max_price[assigned] = np.maximum(
            self.outside[owners] + slack, self.price[assigned]
        )
        changed = np.flatnonzero(np.isfinite(max_price))
        while changed.size:
            min_cost = (lot_distances[changed] + max_price[changed, None]).min(axis=0)
            price_cap = np.maximum(min_cost + slack, self.price[assigned])
            changed = assigned[price_cap < max_price[assigned] - 1e-12]
            max_price[assigned] = np.minimum(max_price[assigned], price_cap)
        if np.isfinite(max_price).all():
            self.price = max_price


def _split_bidders_and_lots(block: pa.Table) -> tuple[pa.Table, pa.Table]:
    block = block.sort_by("id")
    return block.filter(pc.invert(block["is_lot"])), block.filter(block["is_lot"])


def _rounded_positions(units: pa.Table) -> np.ndarray:
    return as_matrix(units["position"]).round(_BIDDING_DECIMALS)


def _bidder_lot_distances(bidders: pa.Table, lots: pa.Table) -> np.ndarray:
    return _distance_matrix(_rounded_positions(bidders), _rounded_positions(lots))


def _distance_matrix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.vstack(
        [
            np.sqrt(np.maximum(squared, 0))
            for _, squared in squared_distances(left, right)
        ]
    )


def _replace_column(
    table: pa.Table, name: str, values: pa.Array | pa.ChunkedArray
) -> pa.Table:
    return table.set_column(table.schema.get_field_index(name), name, values)
