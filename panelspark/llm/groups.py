"""Group duplicates into connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, xxhash64

from panelspark.operators.components import connected_components
from panelspark.operators.skew import SaltPlan, salted_join
from panelspark.sources.scratch import materialize

# Distributed graph contraction runs until at most this many edges remain.
MAX_LOCAL_EDGES = 10_000


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``: the minimum ``first_id`` reachable from each ``node`` via ``edges`` (``a``, ``b``)."""
    components = connected_components(edges, MAX_LOCAL_EDGES)
    members = components.join(nodes.select("node", "first_id"), "node")
    groups = materialize(
        members.groupBy("component").agg(
            F.min("first_id").alias("leader"), count("*").alias("n")
        )
    )
    representatives = salted_join(
        components, groups, SaltPlan(groups, ["component"], col("n")), xxhash64("node")
    )
    labelled = nodes.join(representatives.select("node", "leader"), "node", "left")
    return labelled.select(
        *nodes.columns, coalesce("leader", "first_id").alias("component_id")
    )
