"""Partition each stratum into compact tiles of similar size, a multidimensional analogue of range partitioning.

Splits are computed from a bounded sample, so the tiling sent to tasks stays around 20 MB regardless of the number of
units. The tiling only affects how rows are partitioned, never the result.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, concat, lit, posexplode, xxhash64

from panelspark.operators.points import Points, as_matrix

MAX_SAMPLE_ROWS = 500_000
SAMPLE_ROWS_PER_TILE = 16

# The tile id for strata that are too small to split.
_UNSPLIT_TILE = 0


@dataclass(frozen=True)
class Tiling:
    """One k-d tree per large stratum, stored as arrays indexed by node. A leaf's index is its tile id.

    A point greater than ``cut`` on ``axis`` goes to node ``child + 1``, any other to ``child``; leaves have child 0.
    Once computed, ``low`` and ``high`` bound the ``position`` and ``gauge`` values of the targets under each node.
    """

    roots: dict[int, int]
    axis: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    low: np.ndarray | None = None
    high: np.ndarray | None = None

    def locate(self, stratum_keys: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the id of the tile containing each point."""
        nodes = self._root_nodes(stratum_keys)
        while (active_rows := np.flatnonzero(self.child[nodes])).size:
            parents = nodes[active_rows]
            nodes[active_rows] = self.child[parents] + (
                positions[active_rows, self.axis[parents]] > self.cut[parents]
            )
        return nodes

    def in_reach(
        self, stratum_keys: np.ndarray, queries: Points, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each query's row index with every tile that may contain an eligible target within its search radius."""
        n_dims = queries.position.shape[1]
        coordinates = np.hstack(queries)
        rows = np.arange(queries.size)
        nodes = self._root_nodes(stratum_keys)
        matched_rows = [rows[:0]]
        matched_tiles = [nodes[:0]]
        while rows.size:
            gap = np.maximum(
                np.maximum(
                    self.low[nodes] - coordinates[rows],
                    coordinates[rows] - self.high[nodes],
                ),
                0,
            )
            in_range = (np.linalg.norm(gap[:, :n_dims], axis=1) < radii[rows]) & (
                gap[:, n_dims:] < 1 + 1e-9
            ).all(axis=1)
            is_leaf = self.child[nodes] == 0
            matched_rows.append(rows[in_range & is_leaf])
            matched_tiles.append(nodes[in_range & is_leaf])
            rows = rows[in_range & ~is_leaf]
            left_children = self.child[nodes[in_range & ~is_leaf]]
            rows = np.concatenate([rows, rows])
            nodes = np.concatenate([left_children, left_children + 1])
        return np.concatenate(matched_rows), np.concatenate(matched_tiles)

    def _root_nodes(self, stratum_keys: np.ndarray) -> np.ndarray:
        keys, inverse_idx = np.unique(stratum_keys, return_inverse=True)
        return np.array(
            [self.roots.get(key, _UNSPLIT_TILE) for key in keys.tolist()],
            dtype=np.int64,
        )[inverse_idx]


def stratum_key(strata: list[str]) -> Column:
    """Hash the ``strata`` columns into one key. Collisions are harmless: the strata just share their splits."""
    return xxhash64(lit(0), *strata).alias("stratum_key")


def plan_tiles(
    units: DataFrame, strata: list[str], n_units: int, rows_per_tile: int
) -> Tiling:
    """Split at medians until each tile holds about ``rows_per_tile`` units or its sample cannot be split further."""
    sample_fraction = min(
        SAMPLE_ROWS_PER_TILE / rows_per_tile, MAX_SAMPLE_ROWS / n_units, 1
    )
    hashed_units = units.select(
        stratum_key(strata),
        "position",
        (xxhash64("id", *strata) / 2.0**64 + 0.5).alias("draw"),
    )
    sample = (
        hashed_units.filter(col("draw") <= sample_fraction)
        .orderBy("draw")
        .limit(MAX_SAMPLE_ROWS)
        .toArrow()
    )
    sample = sample.sort_by("stratum_key")
    positions = as_matrix(sample["position"])

    leaf_size = min(SAMPLE_ROWS_PER_TILE, rows_per_tile)
    keys, starts = np.unique(sample["stratum_key"].to_numpy(), return_index=True)
    large_strata = {
        key: rows
        for key, rows in zip(keys.tolist(), np.split(positions, starts[1:]))
        if len(rows) > leaf_size
    }
    node_points = [positions[:0], *large_strata.values()]
    nodes = []
    while len(nodes) < len(node_points):
        points, node_points[len(nodes)] = node_points[len(nodes)], None
        if len(points) <= leaf_size or not np.ptp(points, axis=0).any():
            nodes.append((0, 0.0, 0))
            continue
        axis = (points - points[0]).var(axis=0).argmax()
        values = points[:, axis]
        split_value = min(np.median(values), values[values < values.max()].max())
        nodes.append((axis, split_value, len(node_points)))
        node_points += [points[values <= split_value], points[values > split_value]]
    roots = {key: node for node, key in enumerate(large_strata, start=1)}
    return Tiling(roots, *(np.array(field) for field in zip(*nodes)))


def with_tile(units: DataFrame, strata: list[str], tiling: Tiling) -> DataFrame:
    """Add a ``tile`` column identifying the tile that contains each unit's position."""

    @arrow_udf("bigint")
    def locate(stratum_keys: pa.Array, positions: pa.Array) -> pa.Array:
        return pa.array(tiling.locate(stratum_keys.to_numpy(), as_matrix(positions)))

    return units.withColumn("tile", locate(stratum_key(strata), "position"))


def compute_tile_bounds(tiling: Tiling, targets: DataFrame) -> Tiling:
    """Return a copy of ``tiling`` with the bounding boxes of ``targets``, which must have a ``tile`` column.

    Collects one row per tile and axis to the driver.
    """
    values = targets.select(
        "tile", posexplode(concat("position", "gauge")).alias("axis", "value")
    )
    bounds = (
        values.groupBy("tile", "axis")
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
        .toArrow()
    )
    tile = bounds["tile"].to_numpy()
    axis = bounds["axis"].to_numpy()

    low = np.full((len(tiling.child), axis.max() + 1), np.inf)
    high = -low
    low[tile, axis], high[tile, axis] = (
        bounds["low"].to_numpy(),
        bounds["high"].to_numpy(),
    )
    for node in np.flatnonzero(tiling.child)[::-1]:
        children = slice(tiling.child[node], tiling.child[node] + 2)
        low[node], high[node] = low[children].min(axis=0), high[children].max(axis=0)
    return replace(tiling, low=low, high=high)
