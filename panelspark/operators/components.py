"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from panelspark.sources.scratch import (
    materialize_with_count,
    materialize,
    scratch_tables,
)

MAX_EDGES_PER_TASK = 1_000_000


def connected_components(
    links: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return a ``component`` label for each ``node`` in the undirected edge list ``links`` (``a``, ``b``).

    Self-loops are ignored. Each iteration rehashes the nodes and maps each one to the node with the smallest hash
    in its neighbourhood. This removes a constant fraction of the nodes regardless of graph diameter. Once at most
    ``max_edges_per_task`` edges remain, a single task labels them. Each label is the id of a node in the component.
    """
    with scratch_tables(links.sparkSession) as materializer:
        mappings = []
        for iteration in count():
            endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
            links, n_edges = materialize_with_count(
                links.filter(F.col("a") != F.col("b")).select(*endpoints).distinct(),
                materializer,
            )
            if n_edges <= max_edges_per_task:
                break
            min_endpoint = least(
                *(
                    struct(xxhash64(col, lit(iteration)), F.col(col).alias("node"))
                    for col in "ab"
                )
            )
            candidates = links.select(
                explode(array("a", "b")).alias("node"), min_endpoint.alias("first")
            )
            mappings.append(
                materializer(
                    candidates.groupBy("node").agg(F.min("first")["node"].alias("into"))
                )
            )
            for col in "ab":
                joined = links.join(mappings[-1].withColumnRenamed("node", col), col)
                links = joined.withColumn(col, F.col("into")).drop("into")

        node_type = links.dtypes[0][1]
        labels = links.groupBy().applyInArrow(
            _label_components, f"node {node_type}, component {node_type}"
        )
        for mapping in reversed(mappings):
            propagated = mapping.join(
                materializer(labels).withColumnRenamed("node", "into"), "into", "left"
            )
            labels = propagated.select(
                "node", coalesce("component", "into").alias("component")
            )
        return materialize(labels)


def union_edges(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add edges to a copy of a path-compressed union-find forest in which each root is its set's smallest node."""
    roots = roots.copy()
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def local_components(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an in-memory edge list and the smallest node in each one's component."""
    nodes, node_idx = np.unique(np.concatenate([a, b]), return_inverse=True)
    return (
        nodes,
        nodes[
            union_edges(np.arange(len(nodes)), node_idx[: len(a)], node_idx[len(a) :])
        ],
    )


def _label_components(links: pa.Table) -> pa.Table:
    labels = local_components(links["a"].to_numpy(), links["b"].to_numpy())
    return pa.table(
        [pa.array(column, links["a"].type) for column in labels], ["node", "component"]
    )
