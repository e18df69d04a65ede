"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql.functions import col, monotonically_increasing_id, when

from panelspark.plans.effects.counties import group_time_effects
from panelspark.plans.employment.extracts import sum_by_sector
from panelspark.plans.firms.flows import (
    FLOWS,
    count_flows,
    filter_members,
    resident_events,
    explode_spell_events,
    join_site_counts,
    build_yearly_flows,
)
from panelspark.plans.workspace import Workspace
from panelspark.session import overridden
from panelspark.sources.scratch import materialize
from tests.support import data_dir

# Make Spark treat kilobyte-sized tables as too large to broadcast or process in a single task.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def workspace(spark):
    return Workspace(spark, data_dir("sf0.01"))


def executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def with_hot_key(df, column, value):
    """Simulate skew by setting `column` to `value` in about a third of the rows."""
    skewed_key = when(monotonically_increasing_id() % 3 == 0, value).otherwise(
        col(column)
    )
    return materialize(df.withColumn(column, skewed_key).repartition(8))


def test_job_records_scan_uses_column_pruning_and_predicate_pushdown(spark, workspace):
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = executed_plan(sum_by_sector(workspace.raw("job_records")))
    assert "GreaterThanOrEqual(ano,2016), LessThanOrEqual(ano,2024)" in plan
    assert (
        "ReadSchema: struct<ano:int,id_municipio:string,cnae_2:string,quantidade_vinculos_ativos:bigint>"
        in plan
    )


def test_hot_firm_key_is_aggregated_before_join(workspace):
    registry_df, sites_df = (
        with_hot_key(workspace.raw(name), "cnpj_basico", 1)
        for name in ("firm_registry", "firm_sites")
    )
    hot_firm_df = join_site_counts(
        explode_spell_events(filter_members(registry_df)), FLOWS, sites_df, ["setor"]
    ).where("cnpj_basico = 1")
    rows_per_sector = [
        row["count"] for row in hot_firm_df.groupBy("setor").count().collect()
    ]
    assert len(rows_per_sector) == 4 and max(rows_per_sector) < 30


def test_each_firm_table_is_shuffled_once(spark, workspace):
    with overridden(spark, LARGE_TABLE_SETTINGS):
        plan = executed_plan(build_yearly_flows(workspace))
    assert plan[plan.index("SortMergeJoin") :].count("Exchange") == 2


def test_site_batch_does_not_reshuffle_cached_registry(spark, workspace):
    with overridden(spark, LARGE_TABLE_SETTINGS), resident_events(
        workspace.raw("firm_registry")
    ) as events_df:
        plan = executed_plan(count_flows(events_df, workspace.raw("firm_sites")))
    plan_between_scans = plan[plan.index("FileScan") : plan.index("InMemoryTableScan")]
    assert "SortMergeJoin" in plan and "Exchange" not in plan_between_scans


def test_group_time_effects_plan_has_no_joins_or_python_udfs(spark):
    plan = executed_plan(group_time_effects(spark, data_dir("sf0.01")))
    assert plan.count("Exchange") == 2
    assert not re.search("Join|Cartesian|Python|Pandas", plan)
