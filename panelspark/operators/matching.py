"""Greedy one-to-one matching without replacement.

Seekers are processed in ascending id order, and each is matched to its nearest eligible unmatched target. Since all
targets rank seekers identically, deferred acceptance (Gale and Shapley, 1962) gives the same result in parallel:

1. Build a list of the nearest candidate targets for every seeker with the distributed search in ``neighbours``.
2. Propose matches from those lists, one task per group of seekers. Targets are only reassigned to earlier seekers.
3. Refill only the exhausted or nearly exhausted lists, excluding targets that are assigned to earlier seekers.

Later seekers would mostly get candidates that end up unavailable, so each iteration matches and removes half of a
stratum until the remainder fits in a block. Units with identical coordinates are deduplicated into one location
(``spot``): its seekers share one longer list, and its targets form a single entry and are assigned in rank order.
"""

import logging
from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    nvl,
    sequence,
    when,
)

from panelspark.operators.neighbours import nearest
from panelspark.operators.panel import union_by_name
from panelspark.operators.points import (
    UNIT_COLUMNS,
    StrataStats,
    Edges,
    Points,
    find_nearest_targets,
    create_empty_pairs,
    pair_within_blocks,
    get_strata_columns,
    compute_strata_stats,
)
from panelspark.operators.ranking import rank_rows
from panelspark.sources.scratch import (
    Materializer,
    materialize_with_count,
    materialize,
    materialize_with_metrics,
    scratch_tables,
)

log = logging.getLogger(__name__)

TASK_ROWS = 16_384

_MATCH_BATCH_SIZE = 64
_EXTRA_CANDIDATES = 14
_MIN_EXTRA_CANDIDATES = 4
# Proposing matches needs no distance computation, so one task can handle several blocks of seekers.
_BLOCKS_PER_GROUP = 4
_EXTRA_CANDIDATES_PER_GROUP = 2_000_000
# A power of two larger than any rank, so ranks scale to caliper coordinates without rounding error.
_NUMBER_SPAN = 2.0**48


def greedy_pairs(
    units: DataFrame, task_rows: int = TASK_ROWS, n_units: int | None = None
) -> DataFrame:
    """Return the strata, ``seeker_id``, ``target_id`` and ``distance`` of each matched pair.

    See ``points`` for the schema of ``units``. Distances are computed in blocks of about ``task_rows`` units per side;
    the block size does not affect the result. If ``n_units`` is given and fits in a block, the strata are not counted.
    """
    strata = get_strata_columns(units)
    stats = (
        StrataStats(n_units, n_units, n_units)
        if n_units is not None and n_units <= task_rows
        else compute_strata_stats(units)
    )
    if not stats.most_pairs:
        return create_empty_pairs(units)
    if stats.largest_side <= task_rows:
        return pair_within_blocks(units, strata, [], _match_block, stats.n_units)

    is_seeker, rank = col("seeker"), col("number")
    with scratch_tables(units.sparkSession) as materializer:
        # Rank seekers in matching order, and targets so that those at the same location get consecutive ranks.
        with_location = units.withColumn(
            "spot", when(~is_seeker, concat("position", "gauge"))
        )
        remaining = rank_rows(
            with_location, ["seeker", *strata, "spot", "id"], "number", materializer
        ).rows.drop("spot")
        matches = []
        while True:
            cutoffs, metrics = materialize_with_metrics(
                _select_next_batch(remaining, strata, task_rows),
                materializer,
                n_large=F.count("end"),
            )
            remaining = remaining.join(cutoffs, strata)
            if not metrics["n_large"]:
                final_pairs = pair_within_blocks(
                    remaining.drop("number", "end"),
                    strata,
                    [],
                    _match_block,
                    stats.n_units,
                )
                return materialize(
                    union_by_name([final_pairs, *matches]).select(final_pairs.columns)
                )
            is_batch_seeker = is_seeker & (rank < col("end")).eqNullSafe(True)
            batch = remaining.filter(
                is_batch_seeker | (~is_seeker & col("end").isNotNull())
            ).drop("end")
            with scratch_tables(units.sparkSession) as batch_materializer:
                matches.append(
                    materializer(
                        _resolve_matches(batch, strata, task_rows, batch_materializer)
                    )
                )
            matched_targets = matches[-1].select(col("target").alias("number"))
            remaining = materializer(
                remaining.filter(~is_batch_seeker)
                .drop("end")
                .join(matched_targets, "number", "left_anti")
            )


def _match_block(*sides: pa.Table) -> Edges:
    """Greedily match one block in batches of seekers. A batch ends early if a candidate list is exhausted."""
    seekers, targets = map(Points.of, sides)
    location, duplicate_idx = targets.number_copies()
    n_matched = np.zeros_like(location)
    pairs = []
    offset = 0
    batch_size = _MATCH_BATCH_SIZE
    while offset < seekers.size:
        # Targets at the same location are matched in id order, so only the next few need to be considered.
        queue_position = duplicate_idx - n_matched[location]
        available = np.flatnonzero(
            (queue_position >= 0) & (queue_position < _MATCH_BATCH_SIZE)
        )
        if not available.size:
            break
        batch = seekers.take(slice(offset, offset + batch_size))
        seeker_idx, target_idx, distance = find_nearest_targets(
            batch, targets.take(available), _MATCH_BATCH_SIZE
        )
        selected, n_processed = _assign_greedily(
            np.searchsorted(seeker_idx, np.arange(batch.size + 1)).tolist(),
            target_idx.tolist(),
        )
        pairs.append(
            (
                offset + seeker_idx[selected],
                available[target_idx[selected]],
                distance[selected],
            )
        )
        np.add.at(n_matched, location[available[target_idx[selected]]], 1)
        offset = offset + n_processed
        batch_size = 2 * batch_size if n_processed == batch_size else n_processed
    return tuple(np.concatenate(parts) for parts in zip(*pairs))


def _assign_greedily(offsets: list[int], targets: list[int]) -> tuple[list[int], int]:
    """Assign each seeker the first unassigned target in its candidate list, delimited by ``offsets``.

    Stops at the first exhausted list that may have been truncated. Returns the selected indices into ``targets`` and
    the number of seekers processed.
    """
    assigned = {}
    for seeker_idx, entries in enumerate(map(range, offsets, offsets[1:])):
        entry = next(
            (entry for entry in entries if targets[entry] not in assigned), None
        )
        if entry is not None:
            assigned[targets[entry]] = entry
        elif len(entries) == _MATCH_BATCH_SIZE:
            return list(assigned.values()), seeker_idx
    return list(assigned.values()), len(offsets) - 1


def _select_next_batch(
    remaining: DataFrame, strata: list[str], task_rows: int
) -> DataFrame:
    """Return the strata that still have both seekers and targets, with the rank cutoff for the next batch.

    The cutoff ``end`` is exclusive, and is null for strata that fit in a block.
    """
    n_seekers = count_if("seeker")
    n_targets = count_if(~col("seeker"))
    min_rank = F.min(when(col("seeker"), col("number")))
    max_count = greatest(n_seekers, n_targets)
    end = when(max_count > task_rows, min_rank + ceil(max_count / 2))
    cutoffs = remaining.groupBy(*strata).agg(
        end.alias("end"), least(n_seekers, n_targets).alias("smaller")
    )
    return cutoffs.filter("smaller > 0").drop("smaller")


def _resolve_matches(
    batch: DataFrame, strata: list[str], task_rows: int, materializer: Materializer
) -> DataFrame:
    """Run deferred acceptance on a batch until it converges. A location's id (``spot``) is its lowest unit rank."""
    group_size = _BLOCKS_PER_GROUP * task_rows
    batch = batch.withColumn(
        "group", when(col("seeker"), floor(col("number") / group_size)).otherwise(-1)
    )
    location_keys = [*strata, "seeker", "group", "position", "gauge"]
    locations = materializer(
        batch.groupBy(*location_keys).agg(
            F.min("number").alias("spot"), F.count("*").alias("copies")
        )
    )
    members = materializer(
        batch.join(locations, location_keys).select(
            *strata, "id", "seeker", "group", "number", "spot"
        )
    )
    targets = locations.filter("NOT seeker")

    pending = locations.filter("seeker").select(
        "spot", (2 * col("copies") + _EXTRA_CANDIDATES).alias("quota")
    )
    candidates = proposals = None
    for iteration in count(1):
        if pending is not None:
            new_candidates = _build_candidate_lists(
                locations.join(pending, "spot"),
                targets,
                proposals,
                strata,
                task_rows,
                materializer,
            )
            candidates = materializer(
                new_candidates
                if candidates is None
                else candidates.join(pending, "spot", "left_anti").unionByName(
                    new_candidates
                )
            )
        entries = candidates.withColumn("group", floor(col("spot") / group_size))
        group_targets = _expand_candidate_targets(
            entries, targets, proposals, group_size
        ).join(members.drop("group"), "number")
        proposals, metrics = materialize_with_metrics(
            _propose_matches(
                members.filter("seeker").unionByName(group_targets), entries
            ),
            materializer,
            n_ran_out=count_if("ran_out"),
        )
        log.info(
            "In matching pass %d, the lists of %d seekers ran out",
            iteration,
            metrics["n_ran_out"],
        )
        pending = (
            proposals.select("spot", "quota").dropna().distinct()
            if metrics["n_ran_out"]
            else None
        )
        proposals = proposals.filter(col("target").isNotNull())
        if (
            pending is None
            and not materialize_with_count(
                proposals.groupBy("target").count().filter("count > 1"), materializer
            )[1]
        ):
            return proposals


def _build_candidate_lists(
    seekers: DataFrame,
    targets: DataFrame,
    proposals: DataFrame | None,
    strata: list[str],
    task_rows: int,
    materializer: Materializer,
) -> DataFrame:
    """Find the ``quota`` nearest target locations (``listed``) for each seeker location (``spot``).

    Locations exhausted by earlier seekers are excluded through an extra caliper dimension, in which the difference is
    at most 1 if and only if the seeker's rank does not exceed that of the seeker assigned the location's last target.
    """
    if proposals is not None:
        proposer_ranks = proposals.groupBy("target").agg(F.min("number").alias("until"))
        targets = targets.join(
            proposer_ranks, col("target") == col("spot") + col("copies") - 1, "left"
        )
        targets = targets.withColumn(
            "gauge", array_append("gauge", nvl(col("until") / _NUMBER_SPAN, lit(1.0)))
        )
        seekers = seekers.withColumn(
            "gauge", array_append("gauge", 1 + col("spot") / _NUMBER_SPAN)
        )
    units = (
        union_by_name([seekers, targets])
        .withColumnRenamed("spot", "id")
        .select(*strata, *UNIT_COLUMNS, "quota")
    )
    edges = nearest(
        materializer(units),
        "quota",
        block_rows=2 * task_rows,
        tile_rows=task_rows,
        keep=materializer,
    )
    return edges.selectExpr(
        "seeker_id AS spot", "target_id AS listed", "distance", "quota"
    )


def _expand_candidate_targets(
    entries: DataFrame, targets: DataFrame, proposals: DataFrame | None, group_size: int
) -> DataFrame:
    """Expand candidate locations into the ranks (``number``) of the next available targets each ``group`` may need."""
    demands = entries.select(
        "group", "listed", "quota", lit(None).cast("bigint").alias("target")
    )
    if proposals is not None:
        demands = union_by_name(
            [demands, proposals.select("group", "listed", "target")]
        )
    demands = demands.groupBy("group", col("listed").alias("spot")).agg(
        least(F.sum("quota"), lit(group_size)).alias("demand"),
        F.max("target").alias("last_claimed"),
    )
    preceding_window = (
        Window.partitionBy("spot")
        .orderBy("group")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start = coalesce(F.max("last_claimed").over(preceding_window) + 1, "spot")
    end = least(col("first") + col("demand"), col("spot") + col("copies"))
    ranges = demands.withColumn("first", start).join(
        targets.select("spot", "copies"), "spot"
    )
    return ranges.filter(col("first") < end).select(
        "group", explode(sequence("first", end - 1)).alias("number")
    )


def _propose_matches(members: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each seeker with its proposed match, if any.

    ``ran_out`` flags an exhausted candidate list, and ``quota`` is the new list size if a refill is needed.
    """
    seekers = members.drop("seeker").withColumnRenamed("id", "seeker_id")
    proposal_ddl = f"target_id {dict(members.dtypes)['id']}, target bigint, listed bigint, distance double"
    schema = f"{seekers.schema.toNullable().toDDL()}, {proposal_ddl}, ran_out boolean, quota bigint"
    return (
        members.groupBy("group")
        .cogroup(entries.groupBy("group"))
        .applyInArrow(_propose_group_matches, schema)
    )


def _propose_group_matches(members: pa.Table, entries: pa.Table) -> pa.Table:
    members = members.sort_by("number")
    seekers = members.filter(members["seeker"])
    targets = members.filter(pc.invert(members["seeker"]))
    entries = entries.sort_by([("spot", "ascending"), ("distance", "ascending")])
    locations, list_indices, counts = np.unique(
        seekers["spot"].to_numpy(), return_inverse=True, return_counts=True
    )
    starts, ends = (
        np.searchsorted(entries["spot"].to_numpy(), locations, side)
        for side in ("left", "right")
    )
    is_truncated = ends - starts == np.append(entries["quota"].to_numpy(), -1)[starts]
    columns = entries["listed"], entries["distance"], targets["id"], targets["spot"]
    entry_locations, distance, ids, target_locations = (
        column.to_numpy().tolist() for column in columns
    )

    available = defaultdict(list)
    for target_idx, location in reversed(list(enumerate(target_locations))):
        available[location].append(target_idx)
    cursors = starts.tolist()
    stops = ends.tolist()
    n_remaining = np.zeros(len(locations), int)
    for i in np.flatnonzero(is_truncated).tolist():
        # Drop entries at a truncated list's maximum distance: an omitted location may tie and have a smaller id.
        stops[i] = distance.index(distance[stops[i] - 1], cursors[i])
    selected_entries, selected_targets = [], []
    for list_idx in list_indices.tolist():
        candidates = []
        for entry in range(cursors[list_idx], stops[list_idx]):
            if (
                len(candidates) > _MIN_EXTRA_CANDIDATES
                and distance[entry] > distance[candidates[0]]
            ):
                break
            if available[entry_locations[entry]]:
                candidates.append(entry)
        cursors[list_idx], n_remaining[list_idx] = (
            min(candidates, default=stops[list_idx]),
            len(candidates) - 1,
        )
        best = min(
            candidates,
            key=lambda entry: (
                distance[entry],
                ids[available[entry_locations[entry]][-1]],
            ),
            default=None,
        )
        selected_entries.append(best)
        selected_targets.append(
            None if best is None else available[entry_locations[best]].pop()
        )

    # Grow the exhausted candidate lists, earliest first, until the group's candidate budget is used up.
    new_sizes = np.where(n_remaining < 0, 4 * (ends - starts), 0) * is_truncated
    quotas = np.maximum(
        new_sizes * (np.cumsum(new_sizes) - new_sizes < _EXTRA_CANDIDATES_PER_GROUP),
        2 * counts + _EXTRA_CANDIDATES,
    )
    assigned = targets.take(pa.array(selected_targets, pa.int64()))
    proposals = {
        "target_id": assigned["id"],
        "target": assigned["number"],
        "listed": assigned["spot"],
        "distance": entries["distance"].take(pa.array(selected_entries, pa.int64())),
        "ran_out": is_truncated[list_indices] & assigned["id"].is_null().to_numpy(),
        "quota": pa.array(
            quotas[list_indices],
            mask=~(is_truncated & (n_remaining < _MIN_EXTRA_CANDIDATES))[list_indices],
        ),
    }
    seekers = seekers.drop_columns("seeker").rename_columns({"id": "seeker_id"})
    return pa.table(dict(zip(seekers.column_names, seekers.columns)) | proposals)
