"""Input schema and per-block distance computations shared by neighbour search and matching.

A ``units`` DataFrame has these columns:

* ``id``: unique within its stratum. Distance ties are broken by smallest id.
* ``seeker``: true for query points (seekers), false for their candidate matches (targets).
* ``position``: coordinates used for Euclidean distance.
* ``gauge``: caliper-scaled coordinates, possibly empty. A pair is eligible if no coordinate differs by more than 1.

All other columns define the strata: units are only compared if they match on all of them. Nulls are not allowed.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

UNIT_COLUMNS = ("id", "seeker", "position", "gauge")

# Distances are compared at this precision so that floating-point error cannot break a tie.
DISTANCE_DECIMALS = 12

_MAX_MATRIX_CELLS = 1 << 19
_MIN_CELLS_FOR_PRUNING = 1 << 13
_MIN_TASKS = 4
_MIN_ROWS_PER_TASK = 2_000

# Parallel arrays of seeker row indices, target row indices and distances.
Edges = tuple[np.ndarray, np.ndarray, np.ndarray]


class Points(NamedTuple):
    """Position and caliper coordinate matrices with one row per unit."""

    position: np.ndarray
    gauge: np.ndarray

    @classmethod
    def of(cls, units: pa.Table | pa.RecordBatch) -> "Points":
        return cls(as_matrix(units["position"]), as_matrix(units["gauge"]))

    @property
    def size(self) -> int:
        return len(self.position)

    def take(self, rows: np.ndarray | slice) -> "Points":
        return Points(self.position[rows], self.gauge[rows])

    def number_copies(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's location id and its 0-based index among the rows with identical coordinates."""
        location = np.unique(np.hstack(self), axis=0, return_inverse=True)[1].ravel()
        order = np.argsort(location, kind="stable")
        duplicate_idx = np.empty_like(location)
        duplicate_idx[order] = _index_within_runs(location[order])
        return location, duplicate_idx


class StrataStats(NamedTuple):
    """Total unit count, largest seeker or target count in any stratum, and maximum number of one-to-one pairs."""

    n_units: int
    largest_side: int
    most_pairs: int


def get_strata_columns(units: DataFrame) -> list[str]:
    """Return the names of the stratum columns in ``units``."""
    return [column for column in units.columns if column not in UNIT_COLUMNS]


def compute_strata_stats(units: DataFrame) -> StrataStats:
    """Compute the size statistics used to decide whether every stratum fits in one task."""
    counts = units.groupBy(*get_strata_columns(units)).agg(
        expr("count_if(seeker) AS a"), expr("count_if(NOT seeker) AS b")
    )
    (sizes,) = counts.selectExpr(
        "sum(a + b)", "max(greatest(a, b))", "sum(least(a, b))"
    ).collect()
    return StrataStats(*(size or 0 for size in sizes))


def create_empty_pairs(units: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the output schema of ``pair_within_blocks``."""
    return units.limit(0).selectExpr(
        *get_strata_columns(units),
        "id AS seeker_id",
        "id AS target_id",
        "0D AS distance",
    )


def pair_within_blocks(
    units: DataFrame,
    strata: Sequence[str],
    block_keys: Sequence[str],
    match_fn: Callable[[pa.Table, pa.Table], Edges],
    n_units: int,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Apply ``match_fn`` to the seekers and targets, both sorted by id, in each block of each stratum.

    The caller must bound the block size. Returns the strata, the seeker's ``carried`` columns, ``seeker_id``,
    ``target_id`` and ``distance``.
    """
    passthrough_cols = [*strata, *carried]

    def pair_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        seekers = block.filter(block["seeker"])
        targets = block.filter(pc.invert(block["seeker"]))
        seeker_idx = target_idx = np.empty(0, int)
        distances = np.empty(0)
        if len(seekers) and len(targets):
            seeker_idx, target_idx, distances = match_fn(seekers, targets)
        pairs = {
            "seeker_id": seekers["id"].take(seeker_idx),
            "target_id": targets["id"].take(target_idx),
            "distance": distances,
        }
        return pa.table(
            {name: seekers[name].take(seeker_idx) for name in passthrough_cols} | pairs
        )

    dtypes = dict(units.dtypes)
    fields = [f"{name} {dtypes[name]}" for name in passthrough_cols]
    schema = ", ".join(
        [
            *fields,
            f"seeker_id {dtypes['id']}",
            f"target_id {dtypes['id']}",
            "distance double",
        ]
    )
    keys = [*strata, *block_keys]
    return (
        repartition_blocks(units, keys, n_units)
        .groupBy(*keys)
        .applyInArrow(pair_block, schema)
    )


def repartition_blocks(
    units: DataFrame, keys: Sequence[str], n_units: int
) -> DataFrame:
    """Repartition by ``keys`` with an explicit count, so AQE does not coalesce small but compute-heavy blocks."""
    max_partitions = int(units.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return units.repartition(
        min(_MIN_TASKS + n_units // _MIN_ROWS_PER_TASK, max_partitions), *keys
    )


def as_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a 2D NumPy array."""
    values = pc.list_flatten(arrays).to_numpy(zero_copy_only=False)
    return values.reshape(len(arrays), len(values) // max(len(arrays), 1))


def rowwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Euclidean distances between corresponding rows, rounded to ``DISTANCE_DECIMALS``."""
    return np.linalg.norm(left - right, axis=1).round(DISTANCE_DECIMALS)


def squared_distances(
    seekers: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield pairwise squared distances for batches of seekers.

    Uses matrix multiplication, which is fast but only precise enough to prefilter candidates.
    """
    target_norms = np.square(targets).sum(axis=1)
    batch_size = max(1, _MAX_MATRIX_CELLS // len(targets))
    for start in range(0, len(seekers), batch_size):
        rows = slice(start, start + batch_size)
        sq_dist = (seekers[rows] * -2) @ targets.T
        sq_dist += target_norms
        sq_dist += np.square(seekers[rows]).sum(axis=1, keepdims=True)
        yield rows, sq_dist


def find_nearest_targets(
    seekers: Points,
    targets: Points,
    k: int | np.ndarray,
    radius: float | np.ndarray = np.inf,
) -> Edges:
    """Return each seeker's ``k`` nearest eligible targets, ordered by seeker, distance and target.

    Targets clearly outside a seeker's caliper or search ``radius`` are pruned before any distance is computed.
    """
    k, radius = (np.broadcast_to(value, seekers.size) for value in (k, radius))
    edge_batches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    k_bucket = np.log2(k).astype(int)
    for bucket_rows in (
        np.flatnonzero(k_bucket == value) for value in np.unique(k_bucket)
    ):
        for rows, target_rows in _split_neighbourhoods(
            seekers, targets, radius, bucket_rows
        ):
            for seeker_idx, target_idx, distance in _iter_nearest_edges(
                seekers.take(rows), targets.take(target_rows), k[rows], radius[rows]
            ):
                edge_batches.append(
                    (rows[seeker_idx], target_rows[target_idx], distance)
                )
    edges = [np.concatenate(parts) for parts in zip(*edge_batches)]
    order = np.argsort(edges[0], kind="stable")
    return tuple(part[order] for part in edges)


def _split_neighbourhoods(
    seekers: Points, targets: Points, radius: np.ndarray, rows: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bisect the seekers at ``rows`` into compact groups, yielding each with the targets in its search bounding box."""
    seeker_coords = np.hstack(seekers)
    target_coords = np.hstack(targets)
    half_width = np.hstack(
        [
            np.broadcast_to(radius[:, None], seekers.position.shape),
            np.ones_like(seekers.gauge),
        ]
    )
    half_width = half_width + 1e-9 * (1 + np.abs(seeker_coords))
    low = seeker_coords - half_width
    high = seeker_coords + half_width
    stack = [(rows, np.arange(targets.size))]
    while stack:
        rows, target_rows = stack.pop()
        candidates = target_coords[target_rows]
        target_rows = target_rows[
            (
                (candidates >= low[rows].min(axis=0))
                & (candidates <= high[rows].max(axis=0))
            ).all(axis=1)
        ]
        spread = np.ptp(seeker_coords[rows], axis=0) * (1 / half_width[rows]).mean(
            axis=0
        )
        if rows.size * target_rows.size > _MIN_CELLS_FOR_PRUNING and spread.max() > 1:
            halves = np.array_split(
                rows[np.argsort(seeker_coords[rows, spread.argmax()], kind="stable")], 2
            )
            stack += [(half, target_rows) for half in halves]
        elif target_rows.size:
            yield rows, target_rows


def _iter_nearest_edges(
    seekers: Points, targets: Points, k: np.ndarray, radius: np.ndarray
) -> Iterator[Edges]:
    target_caliper_coords = np.ascontiguousarray(targets.gauge.T)
    kth_idx = min(k.max(), targets.size) - 1
    for rows, sq_dist in squared_distances(seekers.position, targets.position):
        if target_caliper_coords.size:
            eligible = np.ones(sq_dist.shape, bool)
            for seeker_coord, target_coord in zip(
                seekers.gauge[rows].T[:, :, None], target_caliper_coords
            ):
                eligible &= (seeker_coord - 1 <= target_coord) & (
                    target_coord <= seeker_coord + 1
                )
            sq_dist = np.where(eligible, sq_dist, np.inf)
        threshold = (
            np.partition(sq_dist, kth_idx, axis=1)[:, kth_idx]
            if kth_idx
            else sq_dist.min(axis=1)
        )
        threshold = np.minimum(threshold, np.square(radius[rows]))
        epsilon = 1e-10 * (
            1 + threshold + np.square(seekers.position[rows]).sum(axis=1)
        )
        seeker_idx, target_idx = np.divmod(
            np.flatnonzero(sq_dist < (threshold + epsilon)[:, None]), targets.size
        )
        seeker_idx += rows.start

        distance = rowwise_distances(
            seekers.position[seeker_idx], targets.position[target_idx]
        )
        top_k = np.lexsort((distance, seeker_idx))[
            _index_within_runs(seeker_idx) < k[seeker_idx]
        ]
        yield seeker_idx[top_k], target_idx[top_k], distance[top_k]


def _index_within_runs(sorted_values: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)
