"""Find near-duplicate embeddings by cosine similarity, using one HNSW graph per shard.

Vectors are hash-partitioned into shards by id, so large duplicate groups cannot cause skew. Each shard's graph is built
once and written to shared storage, and then every vector queries every shard. A task loads two shards, queries each
against the other, and verifies the candidates in double precision. It emits an edge count and a local root per vector
rather than the pairs themselves, and those roots are merged into connected components across the cluster.

Search cost scales with vectors times shards, so shards are as large as a task can hold.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    forall,
    greatest,
    lit,
    size,
    xxhash64,
)

from panelspark.errors import InvalidInputError
from panelspark.llm.groups import assign_component_ids
from panelspark.llm.hnsw import MAX_BEAM_WIDTH, Graph
from panelspark.llm.storage import create_file, open_file, qualify_path
from panelspark.operators.bounded import broadcast_if_small
from panelspark.operators.components import union_edges
from panelspark.sources.scratch import (
    materialize_with_count,
    materialize,
    materialize_with_metrics,
    scratch_folder,
    scratch_tables,
)

log = logging.getLogger(__name__)

SHARD_BYTES = 48 << 20
MIN_SHARDS = 4
INITIAL_BEAM_WIDTH = 16
AUDIT_QUERIES = 200

_GRAPH_BYTES_PER_ROW = 160
_MAX_TASKS = 100_000
_VERIFIED_AT_ONCE = 1024
# Well above the rounding error of angles computed from double-precision cosines.
_ANGLE_TOLERANCE = 1e-5
_SEARCH_RESULT_SCHEMA = (
    "node bigint, root bigint, n_links bigint, beam int, recall double"
)


@dataclass
class Shard:
    """A shard's ``ids`` and original ``vectors``, in the same row order as its ``graph``."""

    ids: np.ndarray
    vectors: np.ndarray
    graph: Graph

    def save(self, path: str) -> None:
        """Write the shard to one file."""
        with create_file(path) as file:
            for array in (
                self.ids,
                self.vectors,
                self.graph.hosts,
                self.graph.reach,
                *self.graph.layers,
            ):
                np.save(file, array)

    @classmethod
    def load(cls, path: str) -> "Shard":
        """Load a shard written by ``save``."""
        arrays = []
        with open_file(path) as file:
            while file.tell() < file.size():
                arrays.append(np.load(file))
        ids, vectors, hosts, reach, *layers = arrays
        return cls(
            ids, vectors, Graph(_normalize_vectors(vectors), hosts, reach, layers)
        )


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.98,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each integer id with ``n_links``, ``component_id`` (the component's minimum id) and a ``kept`` flag.

    Vectors are linked only if their cosine similarity is at least ``threshold``, so there are no false positives.
    Before two shards are searched, the beam width is doubled until an audit against brute force reaches ``recall``.
    Each pair is searched in both directions, so far fewer pairs are missed than that target implies.

    Vectors that are null, empty or zero, contain a null or non-finite value, or have a null id are never linked, nor
    are vectors of different dimensions. Rows are deduplicated by id, keeping the lexicographically greatest vector.
    Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1 or not 0 <= recall <= 1:
        raise InvalidInputError(
            "The threshold must be above 0 and at most 1, and the recall from 0 to 1"
        )
    spark = vectors.sparkSession
    embeddings = vectors.select(
        col(id_column).cast("bigint").alias("node"), col(vector_column).alias("vector")
    )
    with scratch_folder(spark) as folder:
        shards = _build_shards(
            embeddings, threshold, shard_bytes, qualify_path(spark, folder)
        )
        results, metrics = materialize_with_metrics(
            _search_shards(*shards, threshold, recall),
            beam=F.max("beam"),
            recall=F.min("recall"),
        )
    log.info(
        "Widest beam: %s. Lowest audited recall: %s.",
        metrics["beam"],
        metrics["recall"],
    )

    results = results.filter(col("node").isNotNull())
    counts = embeddings.select("node", lit(0).alias("n_links")).union(
        results.select("node", "n_links")
    )
    nodes = materialize(counts.groupBy("node").agg(F.sum("n_links").alias("n_links")))
    labelled = assign_component_ids(
        nodes.withColumn("first_id", col("node")),
        results.select("node", "root").toDF("a", "b"),
    )
    is_kept = col("node").eqNullSafe(col("component_id")).alias("kept")
    return labelled.select(
        col("node").alias(id_column), "n_links", "component_id", is_kept
    )


def tune_beam_width(
    graph: Graph, queries: np.ndarray, threshold: float, wanted: float
) -> tuple[int, float]:
    """Return the smallest beam width that reaches the ``wanted`` recall, and its measured recall.

    Few real queries have a match, so the audit adds worst-case queries that do: indexed vectors rotated in a random
    direction until they are only just within the threshold.
    """
    rng = np.random.default_rng(0)
    samples = graph.vectors[rng.integers(len(graph.vectors), size=AUDIT_QUERIES)]
    tangents = rng.standard_normal(samples.shape)
    tangents -= (tangents * samples).sum(axis=1, keepdims=True) * samples
    tangents /= np.maximum(np.linalg.norm(tangents, axis=1, keepdims=True), 1e-6)
    angle = 0.99 * math.acos(threshold)
    probes = np.vstack(
        [
            queries[-AUDIT_QUERIES:],
            _normalize_vectors(math.cos(angle) * samples + math.sin(angle) * tangents),
        ]
    )
    beam_width = INITIAL_BEAM_WIDTH
    while (
        recall := graph.recall(probes, beam_width, threshold)
    ) < wanted and beam_width <= MAX_BEAM_WIDTH:
        beam_width *= 2
    return beam_width, recall


def _build_shards(
    embeddings: DataFrame, threshold: float, shard_bytes: int, folder: str
) -> tuple[DataFrame, int]:
    """Build and save a graph per shard. Return the shard pairs with equal vector dimensions, and the pair count."""

    def build_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by([("order", "ascending"), ("node", "ascending")])
        vectors = (
            table["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
        )
        path_prefix = f"{folder}/{vectors.shape[1]}"
        shard = Shard(
            table["node"].to_numpy(),
            vectors,
            Graph.build(_normalize_vectors(vectors), threshold),
        )
        shard.save(f"{path_prefix}-{table['shard'][0]}")
        return table.select(["shard"])[:1].append_column("stem", [[path_prefix]])

    vector = col("vector")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    valid = embeddings.dropna().groupBy("node").agg(F.max(vector).alias("vector"))
    valid = valid.filter(
        is_finite & exists(vector, lambda value: value != 0)
    ).withColumn("length", size(vector))
    with scratch_tables(embeddings.sparkSession) as materializer:
        valid = materializer(valid)
        n_bytes = count("*") * (4 * col("length") + _GRAPH_BYTES_PER_ROW)
        n_shards = greatest(ceil(n_bytes / shard_bytes), lit(MIN_SHARDS))
        plan = valid.groupBy("length").agg(n_shards.alias("n_shards"))
        plan, metrics = materialize_with_metrics(
            plan, materializer, n_rows=count("*"), n_shards=F.sum("n_shards")
        )
        sharded = valid.join(broadcast_if_small(plan, metrics["n_rows"]), "length")
        sharded = sharded.withColumn("order", xxhash64("node")).withColumn(
            "shard", expr("int(pmod(order, n_shards))")
        )
        grouped = sharded.repartitionById(metrics["n_shards"] or 1, "shard").groupBy(
            "shard", "length"
        )
        shards = grouped.applyInArrow(build_shard, "shard int, stem string")
        # Pair only the shard ids. The vectors stay in their files until a task loads them.
        shard_ids = shards.groupBy("stem").agg(collect_list("shard").alias("numbers"))
        pairs = shard_ids.withColumn("left", explode("numbers")).withColumn(
            "right", explode("numbers")
        )
        return materialize_with_count(
            pairs.filter("left <= right").select("stem", "left", "right")
        )


def _search_shards(
    pairs: DataFrame, n_pairs: int, threshold: float, recall: float
) -> DataFrame:
    """Return each linked vector's edge count and local root per shard pair, plus a null-``node`` row per audit."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                shards = [
                    Shard.load(f"{pair['stem']}-{shard_id}")
                    for shard_id in sorted({pair["left"], pair["right"]})
                ]
                yield from _find_similarity_edges(shards, threshold, recall)

    return pairs.repartition(int(np.clip(n_pairs, 1, _MAX_TASKS))).mapInArrow(
        search_partition, _SEARCH_RESULT_SCHEMA
    )


def _find_similarity_edges(
    shards: list[Shard], threshold: float, recall: float
) -> list[pa.RecordBatch]:
    """Find the edges within one shard or between two. A second shard's row indices follow those of the first."""
    left, right = shards[0], shards[-1]
    offsets = [0, len(left.ids)][: len(shards)]
    ids = np.concatenate([shard.ids for shard in shards])
    clusters = np.concatenate(
        [shard.graph.hosts + offset for shard, offset in zip(shards, offsets)]
    )
    audits = []
    for query_shard, query_offset, index_shard, index_offset in zip(
        shards, offsets, shards[::-1], offsets[::-1]
    ):
        audits.append(
            tune_beam_width(
                index_shard.graph, query_shard.graph.vectors, threshold, recall
            )
        )
        for queries, nodes in index_shard.graph.candidates(
            query_shard.graph.vectors, audits[-1][0]
        ):
            clusters = union_edges(
                clusters, queries + query_offset, nodes + index_offset
            )

    roots = np.arange(len(ids))
    n_links = np.zeros(len(ids), np.int64)
    order = np.flatnonzero(np.bincount(clusters)[clusters] > 1)
    order = order[np.argsort(clusters[order], kind="stable")]
    for members in np.split(order, np.flatnonzero(np.diff(clusters[order])) + 1):
        left_rows = members[members < len(left.ids)]
        right_rows = members[members >= offsets[-1]] - offsets[-1]
        if len(left_rows) and len(right_rows):
            n_links[members], local_roots = _verify_candidates(
                left.vectors[left_rows],
                right.vectors[right_rows],
                len(members),
                threshold,
            )
            roots[members] = members[local_roots]
    link_table = pa.table({"node": ids, "root": ids[roots], "n_links": n_links}).filter(
        n_links > 0
    )
    beam_widths, recalls = zip(*audits)
    audit_table = pa.table(
        {"beam": pa.array(beam_widths, pa.int32()), "recall": pa.array(recalls)}
    )
    return pa.concat_tables(
        [link_table, audit_table], promote_options="default"
    ).to_batches()


def _verify_candidates(
    first: np.ndarray, last: np.ndarray, n_members: int, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return edge counts and roots for a candidate cluster by comparing its ``first`` and ``last`` members by cosine.

    Within a single shard, both arrays hold all members. Vectors are compared in tiles, sorted by angle to the cluster
    centroid. If two tiles' maximum angles sum to less than the threshold angle, all their pairs match by the triangle
    inequality, so large groups of exact or near duplicates are counted without computing pairwise cosines.
    """
    n_links = np.zeros(n_members, np.int64)
    roots = np.arange(n_members)
    offset = n_members - len(last)
    centroid = _normalize_vectors(first[:_VERIFIED_AT_ONCE]).sum(axis=0, keepdims=True)
    centroid = centroid if centroid.any() else first[:1]
    tiles = _tile_by_angle(first, centroid)
    for (rows, row_angle), (other_rows, other_angle) in product(
        tiles, _tile_by_angle(last, centroid) if offset else tiles
    ):
        columns = offset + other_rows
        if row_angle + other_angle + _ANGLE_TOLERANCE < math.acos(threshold):
            links_per_row = len(columns) - (rows[0] == columns[0])
            links_per_column = len(rows)
            edges = np.append(rows, columns), np.full(len(rows) + len(columns), rows[0])
        else:
            is_linked = (_cosines(first[rows], last[other_rows]) >= threshold) & (
                rows[:, None] != columns
            )
            links_per_row = is_linked.sum(axis=1)
            links_per_column = is_linked.sum(axis=0)
            unmerged = np.nonzero(is_linked & (roots[rows, None] != roots[columns]))
            edges = rows[unmerged[0]], columns[unmerged[1]]
        n_links[rows] += links_per_row
        if offset:
            n_links[columns] += links_per_column
        roots = union_edges(roots, *edges)
    return n_links, roots


def _tile_by_angle(
    vectors: np.ndarray, centroid: np.ndarray
) -> list[tuple[np.ndarray, float]]:
    """Split rows into tiles by ascending angle to ``centroid``. Return each tile's row indices and maximum angle."""
    starts = range(0, len(vectors), _VERIFIED_AT_ONCE)
    cosines = np.vstack(
        [
            _cosines(vectors[start : start + _VERIFIED_AT_ONCE], centroid)
            for start in starts
        ]
    )
    angles = np.arccos(np.clip(cosines.ravel(), -1, 1))
    return [
        (rows, angles[rows[-1]])
        for rows in np.split(np.argsort(angles, kind="stable"), starts[1:])
    ]


def _cosines(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    a = _rescale_vectors(first)
    b = _rescale_vectors(last)
    return a @ b.T / np.sqrt(np.outer((a * a).sum(axis=1), (b * b).sum(axis=1)))


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two, which is exact, to avoid overflow and underflow when squaring."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    normalized = np.empty(vectors.shape, np.float32)
    for start in range(0, len(vectors), _VERIFIED_AT_ONCE):
        block = _rescale_vectors(vectors[start : start + _VERIFIED_AT_ONCE])
        normalized[start : start + len(block)] = block / np.linalg.norm(
            block, axis=1, keepdims=True
        )
    return normalized
