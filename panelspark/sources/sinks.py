"""Parquet table writers."""

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count, lit

from panelspark.sources.scratch import scratch_tables
from panelspark.sources.tables import is_complete

log = logging.getLogger(__name__)


def overwrite_table(df: DataFrame, path: str, **metrics: Column) -> dict:
    """Overwrite the Snappy-compressed Parquet table at ``path``, creating its directory if needed.

    Logs and returns ``n_rows`` and any additional aggregate ``metrics``, collected during the write.
    """
    observation = Observation()
    metrics = {"n_rows": count(lit(1)), **metrics}
    observed_df = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    observed_df.write.parquet(path, mode="overwrite", compression="snappy")
    metric_values = observation.get
    log.info(
        "Wrote %s: %s",
        path,
        ", ".join(f"{name}={value}" for name, value in metric_values.items()),
    )
    return metric_values


def overwrite_table_unless_empty(
    df: DataFrame, path: str, **metrics: Column
) -> dict | None:
    """Like ``overwrite_table``, but skip the write and return None if ``df`` is empty and a complete table exists."""
    if not is_complete(df.sparkSession, path):
        return overwrite_table(df, path, **metrics)
    with scratch_tables(df.sparkSession) as materializer:
        staged_df = materializer(df)
        if staged_df.isEmpty():
            log.warning("The result is empty: %s stays as it was", path)
            return None
        return overwrite_table(staged_df, path, **metrics)


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite only the partitions present in ``df``, using dynamic partition overwrite."""
    writer = df.hint("rebalance", partition_col).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(
        path, mode="overwrite", partitionBy=partition_col, compression="snappy"
    )
