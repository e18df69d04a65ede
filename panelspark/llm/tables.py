"""Corpus table access and DataFrame utilities shared by all operators."""

import pickle
from itertools import count

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession


def table_path(source_dir: str, table_name: str) -> str:
    """Return the Parquet path of ``table_name`` under ``source_dir``."""
    return f"{source_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from ``source_dir``."""
    return spark.read.parquet(table_path(source_dir, table_name))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{base_name}_{suffix}") not in existing_names
    )


def quote_columns(df: DataFrame) -> list[str]:
    """Return the column names quoted with backticks, so that names with special characters can be selected."""
    return ["`{}`".format(name.replace("`", "``")) for name in df.columns]


def estimate_num_partitions(
    spark: SparkSession, total_size: float, size_per_task: float
) -> int:
    """Return the number of partitions needed for ``total_size``, with the default parallelism as a minimum."""
    return max(
        spark.sparkContext.defaultParallelism, int(-(-total_size // size_per_task))
    )


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object and its code using cloudpickle, so that executors do not need this package installed."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())
