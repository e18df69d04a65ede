"""Incremental updates to the flow table from tax-regime registry releases, which may also revise earlier years.

Update cost scales with the size of the diff. Inserted rows increment the counts and deleted rows decrement them, so
only firms that changed between releases are joined to their sites.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, lit, when

from panelspark.errors import InvalidInputError
from panelspark.operators.bounded import prefilter
from panelspark.operators.partitioning import estimate_task_count
from panelspark.operators.skew import plan_salts, sum_measures
from panelspark.plans.firms.flows import (
    FLOW_KEYS,
    FLOWS,
    count_flows,
    count_member_flows,
    filter_members,
    explode_spell_events,
    with_stock,
)
from panelspark.sources.scratch import materialize, scratch_scope
from panelspark.sources.sinks import overwrite_table
from panelspark.sources.tables import read_stored
from panelspark.sources.versioned import VersionedTable, merge_by_sum

SCHEMA = "mun bigint, setor string, ano int, entradas bigint, saidas bigint, estoque_mei bigint"
_FEED = "registry"


def get_stored_release(spark: SparkSession, table_dir: str) -> int | None:
    """Return the last release number committed to the flow table in ``table_dir``, or None if there is no table."""
    return VersionedTable(spark, table_dir, SCHEMA).last_batches().get(_FEED)


def load_release(
    registry: DataFrame, sites: DataFrame, table_dir: str, release: int = 1
) -> DataFrame:
    """Run a full load and return the flow table. The load is skipped if this or a later release is committed."""
    table = VersionedTable(registry.sparkSession, table_dir, SCHEMA)
    if not table.holds(_FEED, release):
        with scratch_scope(registry.sparkSession):
            table.merge(
                count_member_flows(registry, sites),
                lambda _, flows: with_stock(flows),
                _FEED,
                release,
            )
    return table.read()


def update_release(
    previous: DataFrame,
    registry: DataFrame,
    sites: DataFrame,
    table_dir: str,
    release: int,
) -> DataFrame:
    """Incrementally update the table from the ``previous`` release to the next and return a before/after comparison.

    Changed firms are written to ``changed_firms/release=<release>``. The flows and release number are committed
    atomically, so a failed update leaves the table unchanged and retries are idempotent.
    """
    spark = registry.sparkSession
    table = VersionedTable(spark, table_dir, SCHEMA)
    before = table.read()
    if table.holds(_FEED, release):
        return _compare_flows(before, before)
    if (stored_release := get_stored_release(spark, table_dir)) != release - 1:
        raise InvalidInputError(
            f"Release {release} follows {release - 1}, but {table_dir} holds release {stored_release}"
        )

    with scratch_scope(spark):
        changes = materialize(diff_releases(previous, registry))
        changed_firms_path = f"{table_dir}/changed_firms/release={release}"
        n_firms = overwrite_table(_summarize_firm_changes(changes), changed_firms_path)[
            "n_rows"
        ]

        events = explode_spell_events(filter_members(changes), by=["gained"])
        event_deltas = events.withColumns(
            {flow: col(flow) * col("gained") for flow in FLOWS}
        ).drop("gained")
        affected_sites = prefilter(
            sites, read_stored(spark, changed_firms_path).select("cnpj_basico"), n_firms
        )
        table.merge(
            count_flows(event_deltas, affected_sites, registry=changes),
            _apply_flow_changes,
            _FEED,
            release,
        )
    return _compare_flows(before, table.read())


def diff_releases(previous: DataFrame, registry: DataFrame) -> DataFrame:
    """Return rows whose occurrence count differs between releases, with the delta in ``gained`` (negative if deleted).

    Nearly all rows within a release are distinct, so map-side aggregation would use memory without reducing the
    shuffle. Only hot keys are pre-aggregated.
    """
    combined = registry.withColumn("gained", lit(1)).unionByName(
        previous.withColumn("gained", lit(-1))
    )
    n_partitions = estimate_task_count(combined.sparkSession, combined.count())
    if salts := plan_salts(combined, ["cnpj_basico"]):
        combined = salts.presummed(combined, ["gained"])
    return sum_measures(
        combined.repartition(n_partitions, *registry.columns), ["gained"]
    ).filter("gained != 0")


def _summarize_firm_changes(changes: DataFrame) -> DataFrame:
    n_added, n_dropped = (
        F.sum(greatest(sign * col("gained"), lit(0))) for sign in (1, -1)
    )
    return changes.groupBy("cnpj_basico").agg(
        n_added.alias("n_added"), n_dropped.alias("n_dropped")
    )


def _apply_flow_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    return with_stock(
        merge_by_sum(*FLOW_KEYS)(stored.drop("estoque_mei"), changes).filter(
            "entradas + saidas > 0"
        )
    )


def _compare_flows(before: DataFrame, after: DataFrame) -> DataFrame:
    old_cols = ("entradas_old", "saidas_old", "estoque_old")
    new_cols = (*FLOWS, "estoque_mei")
    change_type = (
        when(col(old_cols[0]).isNull(), "added")
        .when(col(new_cols[0]).isNull(), "removed")
        .when(array(*old_cols) != array(*new_cols), "revised")
        .otherwise("same")
    )
    return (
        before.toDF(*FLOW_KEYS, *old_cols)
        .join(after, list(FLOW_KEYS), "full")
        .withColumn("revision", change_type)
    )
