"""Exact nearest-neighbour search within strata of any size.

Targets are spatially partitioned into tiles and searched in two passes. Each seeker first searches its own tile to get
an upper bound on its neighbours' distance, then searches only the other tiles within that bound. No group holds more
than one block of seekers or targets, and no candidate is missed. If the search is exact and every stratum fits in a
block, a single pass gives the same result: seekers are hashed into buckets (``lane``) and the targets are replicated
to every bucket.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
)

from panelspark.operators.panel import union_by_name
from panelspark.operators.points import (
    DISTANCE_DECIMALS,
    Edges,
    Points,
    find_nearest_targets,
    create_empty_pairs,
    pair_within_blocks,
    get_strata_columns,
    compute_strata_stats,
)
from panelspark.operators.skew import BLOCK_COLUMNS, split_hot_keys
from panelspark.operators.tiling import (
    Tiling,
    compute_tile_bounds,
    plan_tiles,
    stratum_key,
    with_tile,
)
from panelspark.sources.scratch import (
    Materializer,
    materialize_with_count,
    materialize,
    scratch_tables,
)

BLOCK_ROWS = 32_768
_QUERIES_PER_BUCKET = 2_048
_TILE_ROWS = 2_048
_ROUTING_ROWS = 1_024


def nearest(
    units: DataFrame,
    k: int | str = 1,
    within: float = math.inf,
    tolerance: float = 0.0,
    block_rows: int = BLOCK_ROWS,
    tile_rows: int | None = None,
    keep: Materializer = materialize,
) -> DataFrame:
    """Find each seeker's ``k`` nearest eligible targets that are strictly closer than ``within``.

    See ``points`` for the schema of ``units``. Returns the strata, ``seeker_id``, ``target_id``, ``distance`` and the
    1-based rank ``place``. ``k`` may name a column of per-seeker neighbour counts, which is then included in the
    output. A nonzero ``tolerance`` skips tiles that could improve a distance by at most that fraction, so each distance
    is at most ``1 + tolerance`` times the exact one. Approximate searches always use tiles, regardless of input size.
    """
    units = (
        units.withColumnRenamed(k, "quota")
        if isinstance(k, str)
        else units.withColumn("quota", lit(k))
    )
    strata = get_strata_columns(units.drop("quota"))
    stats = compute_strata_stats(units.drop("quota"))
    search = _NeighbourSearch(strata, k, stats.n_units)
    if not stats.most_pairs:
        edges = search.best(create_empty_pairs(units))
    elif tolerance or stats.largest_side > block_rows:
        tile_rows = tile_rows or math.ceil(
            min(_TILE_ROWS, block_rows / 4, math.sqrt(stats.n_units))
        )
        with scratch_tables(units.sparkSession) as scratch_materializer:
            edges = keep(
                search.in_tiles(
                    units,
                    within,
                    tolerance,
                    block_rows,
                    tile_rows,
                    scratch_materializer,
                )
            )
    else:
        edges = search.in_lanes(
            units, within, 2 + stats.largest_side // _QUERIES_PER_BUCKET
        )
    return (
        edges.withColumnRenamed("quota", k)
        if isinstance(k, str)
        else edges.drop("quota")
    )


class _NeighbourSearch(NamedTuple):
    """Stages of a k-NN search. The ``quota`` column is each seeker's neighbour count, or ``k`` if ``k`` is an int."""

    strata: list[str]
    k: int | str
    n_units: int

    def in_lanes(self, units: DataFrame, within: float, n_buckets: int) -> DataFrame:
        seeker_bucket = array(pmod(F.hash("id"), lit(n_buckets)))
        buckets = when(col("seeker"), seeker_bucket).otherwise(
            sequence(lit(0), lit(n_buckets - 1))
        )
        edges = self.in_blocks(
            units.select(
                "*", lit(within).alias("reach"), explode(buckets).alias("lane")
            ),
            "lane",
        )
        return edges.withColumn("place", lit(1)) if self.k == 1 else self.best(edges)

    def in_tiles(
        self,
        units: DataFrame,
        within: float,
        tolerance: float,
        block_rows: int,
        tile_rows: int,
        keep: Materializer,
    ) -> DataFrame:
        strata = self.strata
        distinct_targets, n_targets = materialize_with_count(
            self.first_copies(units.filter("NOT seeker")), keep
        )
        tiling = plan_tiles(distinct_targets, strata, n_targets, tile_rows)
        tiled = keep(
            with_tile(
                units.filter("seeker").unionByName(distinct_targets), strata, tiling
            )
        )
        seekers = tiled.filter("seeker")
        targets = tiled.filter("NOT seeker")

        def search_tiles(queries: DataFrame) -> DataFrame:
            blocks = union_by_name(
                split_hot_keys(queries, targets, [*strata, "tile"], block_rows, keep)
            )
            return self.in_blocks(blocks, "tile", *BLOCK_COLUMNS)

        local_edges = keep(
            self.best(search_tiles(seekers.withColumn("reach", lit(within))))
        )
        bounds = local_edges.filter("place = quota").select(
            *strata, col("seeker_id").alias("id"), "distance"
        )
        # Extend the search radius just past the bound, because an equidistant target may win the tie-break on id.
        radius = least(
            col("distance") / (1 + tolerance) + 10.0 ** (1 - DISTANCE_DECIMALS),
            lit(within),
        )
        bounded = seekers.join(bounds, [*strata, "id"], "left").select(
            *seekers.columns, radius.alias("reach")
        )
        replicated_seekers = keep(
            _replicate_to_nearby_tiles(
                bounded, strata, compute_tile_bounds(tiling, targets)
            )
        )
        return self.best(
            local_edges.drop("place").unionByName(search_tiles(replicated_seekers))
        )

    def in_blocks(self, units: DataFrame, *block_keys: str) -> DataFrame:
        return pair_within_blocks(
            units,
            self.strata,
            block_keys,
            _search_block,
            self.n_units,
            carried=["quota"],
        )

    def first_copies(self, targets: DataFrame) -> DataFrame:
        """Keep the ``k`` smallest ids among targets with identical coordinates, as no others can be in the top ``k``.

        This is a no-op if ``k`` is a column name.
        """
        if isinstance(self.k, str):
            return targets
        window = Window.partitionBy(*self.strata, "position", "gauge").orderBy("id")
        return (
            targets.withColumn("copy", row_number().over(window))
            .filter(col("copy") <= self.k)
            .drop("copy")
        )

    def best(self, edges: DataFrame) -> DataFrame:
        window = Window.partitionBy(*self.strata, "seeker_id").orderBy(
            "distance", "target_id"
        )
        limit = col("quota") if isinstance(self.k, str) else self.k
        return edges.withColumn("place", row_number().over(window)).filter(
            col("place") <= limit
        )


def _search_block(seekers: pa.Table, targets: pa.Table) -> Edges:
    """Find each seeker's ``quota`` nearest targets strictly within its search radius (``reach``)."""
    quota = seekers["quota"].to_numpy()
    radius = seekers["reach"].to_numpy()
    candidates = Points.of(targets)
    candidate_idx = np.flatnonzero(candidates.number_copies()[1] < quota.max())
    seeker_idx, target_idx, distance = find_nearest_targets(
        Points.of(seekers), candidates.take(candidate_idx), quota, radius
    )
    in_radius = distance < radius[seeker_idx]
    return (
        seeker_idx[in_radius],
        candidate_idx[target_idx[in_radius]],
        distance[in_radius],
    )


def _replicate_to_nearby_tiles(
    seekers: DataFrame, strata: list[str], tiling: Tiling
) -> DataFrame:
    """Replicate each seeker to every tile within its search radius (``reach``), excluding its own tile."""
    columns = seekers.columns

    def replicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROUTING_ROWS):
                chunk = batch.slice(start, _ROUTING_ROWS)
                keys, radius, source_tiles = (
                    chunk[name].to_numpy() for name in ("stratum_key", "reach", "tile")
                )
                rows, tiles = tiling.in_reach(keys, Points.of(chunk), radius)
                is_other_tile = tiles != source_tiles[rows]
                replicas = chunk.select(columns).take(rows[is_other_tile])
                yield replicas.set_column(
                    columns.index("tile"), "tile", pa.array(tiles[is_other_tile])
                )

    return seekers.select("*", stratum_key(strata)).mapInArrow(
        replicate_batches, seekers.schema.toNullable()
    )
