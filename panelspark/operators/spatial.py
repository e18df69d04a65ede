"""Geospatial distance joins. A table of places has the columns ``id``, ``longitude`` and ``latitude``.

Places are projected onto the unit sphere and assigned to cubic grid cells small enough that any two places in a cell
are within the radius. Each place is first joined to aggregates of nearby cells, which are few regardless of density.
It is compared with a cell's individual members, in blocks of bounded size, only when those aggregates are not enough.
"""

import math
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
)

from panelspark.errors import InvalidInputError
from panelspark.functions.geo import (
    km_to_chord,
    great_circle_km,
    chord_to_km,
    unit_vector,
    vector_length,
)
from panelspark.operators.components import MAX_EDGES_PER_TASK, connected_components
from panelspark.operators.neighbours import BLOCK_ROWS, nearest
from panelspark.operators.panel import union_by_name
from panelspark.operators.skew import BLOCK_COLUMNS, split_hot_keys
from panelspark.sources.scratch import materialize

# When joining to cell members, a cell with more rows than this on either side is split across tasks.
CELL_ROWS = 4_096

_DENSE_CELL_THRESHOLD = 128
_AXES = ("x", "y", "z")
# An area is this many cells wide, which exceeds twice the radius: a circle intersects at most two areas per axis.
_AREA_WIDTH = 4


def find_nearest_place(
    places: DataFrame,
    is_query: Column,
    strata: Sequence[str] = (),
    within_km: float = math.inf,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """For each place matching ``is_query``, find the nearest non-query place in its stratum strictly ``within_km``.

    Returns the strata, ``id``, ``nearest_id`` and ``km`` for places with a match. Ties go to the smallest id.
    """
    units = places.select(
        *strata,
        "id",
        is_query.alias("seeker"),
        array(*unit_vector(col("longitude"), col("latitude"))).alias("position"),
        array().cast("array<double>").alias("gauge"),
    )
    max_chord = km_to_chord(within_km) if math.isfinite(within_km) else math.inf
    return nearest(units, within=max_chord, block_rows=block_rows).select(
        *strata,
        col("seeker_id").alias("id"),
        col("target_id").alias("nearest_id"),
        chord_to_km(col("distance")).alias("km"),
    )


def find_pairs_within_radius(
    places: DataFrame, targets: DataFrame, radius_km: float, block_rows: int = CELL_ROWS
) -> DataFrame:
    """Return ``id``, ``other_id`` and ``km`` for every place-target pair strictly less than ``radius_km`` apart."""
    members = _assign_grid_cells(targets, radius_km).withColumnRenamed("id", "other_id")
    candidates = materialize(
        _find_candidate_cells(
            _assign_grid_cells(places, radius_km).select("id", *_AXES),
            members,
            radius_km,
        )
    )
    distance = great_circle_km(
        [col(axis) for axis in _AXES], [col(f"other_{axis}") for axis in _AXES]
    )
    return _join_cell_members(candidates, members, radius_km, block_rows).select(
        "id", "other_id", distance.alias("km")
    )


def count_within_radius(
    places: DataFrame, targets: DataFrame, radius_km: float, block_rows: int = CELL_ROWS
) -> DataFrame:
    """Count the ``targets`` strictly within ``radius_km`` of each ``id`` as ``n_close``, omitting ids with none.

    A cell fully inside the radius contributes its total count. Dense cells on the boundary are subdivided
    repeatedly, so even in a dense city only a narrow band of places needs pairwise distance checks.
    """
    members = (
        _assign_grid_cells(targets, radius_km)
        .groupBy(*_AXES, "cell")
        .agg(F.count("*").alias("weight"))
    )
    agg_exprs = F.sum("weight").alias("weight"), (
        F.count("*") > min(_DENSE_CELL_THRESHOLD, block_rows)
    ).alias("crowded")
    candidates = materialize(
        _find_candidate_cells(
            _assign_grid_cells(places, radius_km).select("id", *_AXES),
            members,
            radius_km,
            *agg_exprs,
        )
    )
    matches = []
    for depth in count(1):
        sparse_candidates = candidates.filter("NOT whole AND NOT crowded").drop(
            "weight"
        )
        matches += [
            candidates.filter("whole"),
            _join_cell_members(sparse_candidates, members, radius_km, block_rows),
        ]
        probes = candidates.filter("NOT whole AND crowded").select(
            "id", *_AXES, col("cell").alias("area")
        )
        if probes.isEmpty():
            break
        members = members.withColumns(
            {
                "area": col("cell"),
                "cell": _grid_key(_cell_side(radius_km) / _AREA_WIDTH**depth),
            }
        )
        probes, cells = split_hot_keys(
            probes, _compute_cell_bounds(members, *agg_exprs), ["area"], block_rows
        )
        candidates = materialize(
            _filter_cells_within_radius(
                probes.join(cells, ["area", *BLOCK_COLUMNS]), radius_km
            ).drop(*BLOCK_COLUMNS)
        )
    return (
        union_by_name(df.select("id", "weight") for df in matches)
        .groupBy("id")
        .agg(F.sum("weight").alias("n_close"))
    )


def cluster_places(
    places: DataFrame,
    radius_km: float,
    block_rows: int = CELL_ROWS,
    max_edges_per_task: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Add a connected ``component`` id, linking places that are strictly less than ``radius_km`` apart.

    All places in a cell are connected, so the graph needs only one node per cell rather than one per place.
    """
    indexed_places = _assign_grid_cells(places, radius_km)
    members = indexed_places.select(*_AXES, "cell").distinct()
    candidates = _find_candidate_cells(
        members.withColumnRenamed("cell", "home"), members, radius_km
    )
    candidates = materialize(candidates.filter(col("home") < col("cell")))
    boundary_matches = _join_cell_members(
        candidates.filter(~col("whole")), members, radius_km, block_rows, "left_semi"
    )
    edges = (
        candidates.filter("whole")
        .select("home", "cell")
        .unionByName(boundary_matches.select("home", "cell"))
        .toDF("a", "b")
    )

    components = connected_components(edges, max_edges_per_task).withColumnRenamed(
        "node", "cell"
    )
    return indexed_places.join(components, "cell", "left").select(
        *places.columns, coalesce("component", "cell").alias("component")
    )


def _cell_side(radius_km: float) -> float:
    if radius_km <= 0:
        raise InvalidInputError(f"The radius must be positive, but is {radius_km} km")
    return 0.999 * km_to_chord(radius_km) / math.sqrt(len(_AXES))


def _grid_key(side_length: float) -> Column:
    return concat_ws(":", *(floor(col(axis) / side_length) for axis in _AXES))


def _assign_grid_cells(places: DataFrame, radius_km: float) -> DataFrame:
    coordinates = dict(zip(_AXES, unit_vector(col("longitude"), col("latitude"))))
    return places.withColumns(coordinates).withColumn(
        "cell", _grid_key(_cell_side(radius_km))
    )


def _compute_cell_bounds(members: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Compute the members' bounding box and any ``agg_exprs`` per ``cell`` and ``area``."""
    lower_bounds = [F.min(axis).alias(f"low_{axis}") for axis in _AXES]
    upper_bounds = [F.max(axis).alias(f"high_{axis}") for axis in _AXES]
    return members.groupBy("cell", "area").agg(*lower_bounds, *upper_bounds, *agg_exprs)


def _filter_cells_within_radius(candidates: DataFrame, radius_km: float) -> DataFrame:
    """Keep place-cell pairs whose bounding box overlaps the radius, flagging fully contained boxes as ``whole``."""
    offsets = [
        (col(f"low_{axis}") - col(axis), col(axis) - col(f"high_{axis}"))
        for axis in _AXES
    ]
    min_distance = vector_length(greatest(*offset, lit(0)) for offset in offsets)
    max_distance = vector_length(least(*offset) for offset in offsets)
    overlapping = candidates.filter(min_distance < km_to_chord(radius_km)).withColumn(
        "whole", max_distance < km_to_chord(radius_km)
    )
    return overlapping.drop(
        "area", *(f"{bound}_{axis}" for bound in ("low", "high") for axis in _AXES)
    )


def _find_candidate_cells(
    places: DataFrame, members: DataFrame, radius_km: float, *agg_exprs: Column
) -> DataFrame:
    """Pair each place with every ``cell`` that may have members within ``radius_km`` by joining on nearby areas."""
    chord = km_to_chord(radius_km)
    area_side = _AREA_WIDTH * _cell_side(radius_km)
    probes = places
    for axis in _AXES:
        area_bounds = (
            floor((col(axis) + offset) / area_side) for offset in (-chord, chord)
        )
        probes = probes.withColumn(f"area_{axis}", explode(sequence(*area_bounds)))
    probes = probes.select(
        *places.columns,
        concat_ws(":", *(f"area_{axis}" for axis in _AXES)).alias("area"),
    )
    return _filter_cells_within_radius(
        probes.join(
            _compute_cell_bounds(
                members.withColumn("area", _grid_key(area_side)), *agg_exprs
            ),
            "area",
        ),
        radius_km,
    )


def _join_cell_members(
    candidates: DataFrame,
    members: DataFrame,
    radius_km: float,
    block_rows: int,
    how: str = "inner",
) -> DataFrame:
    """Join each candidate place-cell pair to the cell's members that are strictly within ``radius_km``."""
    candidates, members = split_hot_keys(candidates, members, ["cell"], block_rows)
    join_keys = ["cell", *BLOCK_COLUMNS]
    members = members.withColumnsRenamed(
        {column: f"other_{column}" for column in (*join_keys, *_AXES)}
    )
    is_within_radius = vector_length(
        col(axis) - col(f"other_{axis}") for axis in _AXES
    ) < km_to_chord(radius_km)
    return candidates.join(
        members,
        [*(col(key) == col(f"other_{key}") for key in join_keys), is_within_radius],
        how,
    )
