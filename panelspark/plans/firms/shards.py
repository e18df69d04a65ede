"""Build the flow table incrementally by establishment shard, for releases whose shards arrive separately."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from panelspark.operators.bounded import collect_distinct_values
from panelspark.operators.skew import sum_measures
from panelspark.plans.firms.flows import FLOWS, count_flows, resident_events
from panelspark.plans.workspace import Workspace
from panelspark.sources.scratch import scratch_scope
from panelspark.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

SCHEMA = (
    "mun bigint, setor string, ano int, entradas bigint, saidas bigint, n_shards bigint"
)


def merge_shards(
    registry: DataFrame, shards: Mapping[int, DataFrame], table_dir: str
) -> DataFrame:
    """Merge each shard's entry and exit counts into the table in ``table_dir`` and return the updated table.

    A shard's counts and completion marker are committed atomically. To resume after an interruption, pass all shards
    again: each is counted exactly once, and committed shards are skipped without being read. ``n_shards`` is the
    number of shards that contributed to a row.
    """
    spark = registry.sparkSession
    table = VersionedTable(
        spark, table_dir, SCHEMA, fold=lambda df: sum_measures(df, [*FLOWS, "n_shards"])
    )
    with resident_events(registry) as events:
        for shard_no, sites in shards.items():
            if table.holds(f"shard-{shard_no}"):
                log.info("Shard %s is already finished", shard_no)
                continue
            with scratch_scope(spark):
                table.append(
                    count_flows(events, sites).withColumn("n_shards", lit(1)),
                    f"shard-{shard_no}",
                )
    return table.read()


def firm_flows_shard_merge(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the flow table in two passes: merge half of the shards, then resume with all uncommitted shards."""
    workspace = Workspace(spark, source_dir, output_dir)
    registry = workspace.raw("firm_registry")
    sites = workspace.raw("firm_sites")
    shards = [
        (shard_no, sites.filter(col("shard_no") == shard_no))
        for shard_no in collect_distinct_values(sites, "shard_no")
    ]
    table_dir = workspace.path("firm_flows_by_shard")
    merge_shards(registry, dict(shards[: len(shards) // 2]), table_dir)
    return merge_shards(registry, dict(shards), table_dir)
