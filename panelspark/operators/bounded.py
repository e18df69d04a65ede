"""Helpers to create small DataFrames, and to collect or broadcast them subject to size limits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, inline
from pyspark.sql.types import StructType

from panelspark.errors import InvalidInputError
from panelspark.functions.numeric import constant

MAX_AXIS_LENGTH = 20_000
MAX_BROADCAST_KEYS = 1_000_000


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows of ``df``, raising an error if there are more than ``limit``. The result is never truncated."""
    collected = df.limit(limit + 1).collect()
    if len(collected) > limit:
        raise InvalidInputError(
            f"Expected at most {limit} {description}, but found more"
        )
    return collected


def collect_distinct_values(
    df: DataFrame, column: str, limit: int = MAX_AXIS_LENGTH
) -> list:
    """Return the sorted distinct non-null values of a low-cardinality column, such as year, sector or cohort."""
    return collect_axis_values(df, column, limit=limit)[column]


def collect_axis_values(
    df: DataFrame, *columns: str, limit: int = MAX_AXIS_LENGTH
) -> dict[str, list]:
    """Return the sorted distinct non-null values of each column, using a single scan."""
    distinct_rows = collect_bounded(
        df.select(*columns).distinct(), limit, f"values of {', '.join(columns)}"
    )
    return {
        column: sorted({row[column] for row in distinct_rows} - {None})
        for column in columns
    }


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows. Unlike ``createDataFrame``, this starts no Python workers."""
    columns = StructType.fromDDL(schema).names
    records = constant(
        [dict(zip(columns, row)) for row in rows], f"array<struct<{schema}>>"
    )
    return spark.range(1, numPartitions=1).select(inline(records))


def broadcast_if_small(
    df: DataFrame, size: int, limit: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Add a broadcast hint if the measured ``size`` is at most ``limit``. Otherwise leave ``df`` for a shuffle join."""
    return broadcast(df) if size <= limit else df


def prefilter(
    df: DataFrame, keys: DataFrame, n_keys: int, limit: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Use a broadcast semi-join to drop, at scan time, rows that a later inner join to ``keys`` would discard.

    If ``n_keys`` exceeds ``limit``, skip the broadcast and return ``df`` unchanged for that join to filter.
    """
    return (
        df.join(broadcast(keys), keys.columns, "left_semi") if n_keys <= limit else df
    )
