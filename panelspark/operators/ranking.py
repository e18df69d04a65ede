"""Exact ranks and quantile groups over a whole table, without a single-partition window."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    call_function,
    col,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from panelspark.functions.numeric import constant
from panelspark.sources.scratch import Materializer, materialize


class Ranking(NamedTuple):
    """A ranked DataFrame and its number of non-null ranks."""

    rows: DataFrame
    size: int


def rank_rows(
    df: DataFrame,
    order_cols: Sequence[str],
    rank_col: str,
    materializer: Materializer = materialize,
) -> Ranking:
    """Rank rows from 1 in ascending order of ``order_cols``, which must form a unique key.

    Rows with a null in the first sort column get a null rank.

    Spark's range partitioning distributes the sort, even across a long run of ties in the first column. Rows are
    numbered within each partition, then shifted to global ranks using offsets derived from the partition counts.
    """
    sorted_df = df.orderBy(*(asc_nulls_last(column) for column in order_cols))
    indexed_df = materializer(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )

    has_rank = col(order_cols[0]).isNotNull()
    partition_stats = sorted(
        indexed_df.filter(has_rank)
        .groupBy("_slice")
        .agg(F.count("*"), F.min("_serial"))
        .collect()
    )
    first_ranks = list(
        accumulate((count for _, count, _ in partition_stats), initial=1)
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    for (partition_id, _, first_row_id), first_rank in zip(
        partition_stats, first_ranks
    ):
        offsets[partition_id] = first_rank - first_row_id

    global_rank = col("_serial") + get(
        constant(offsets, "array<bigint>"), col("_slice")
    )
    return Ranking(
        indexed_df.withColumn(rank_col, when(has_rank, global_rank)).drop(
            "_slice", "_serial"
        ),
        first_ranks[-1] - 1,
    )


def quantile_bin(rank: Column, n_ranked: int, n_bins: int) -> Column:
    """Return the 1-based bin of ``rank`` among ``n_ranked`` ranks, using interpolated quantiles as boundaries.

    Computes ``max(1, ceil((rank - 1) * n_bins / (n_ranked - 1)))`` in integer arithmetic. Unlike ``ntile``, this
    always fills the top bin. Returns null if the rank is null or there are fewer than two ranks.
    """
    if n_ranked < 2:
        return lit(None).cast("int")
    ceiling = call_function(
        "div", (rank - 1) * n_bins + (n_ranked - 2), lit(n_ranked - 1)
    )
    return when(rank == 1, 1).otherwise(ceiling).cast("int")


def outer_bin_label(bin_number: Column, n_bins: int) -> Column:
    """Return 0 for the lowest bin, 1 for the highest and null otherwise."""
    return when(bin_number == 1, 0).when(bin_number == n_bins, 1)


def exact_median(df: DataFrame, value_col: str, key_col: str) -> float | None:
    """Return the exact median of ``value_col``, averaging the middle two values for an even count.

    ``key_col`` must uniquely identify each row.
    """
    ranked_df, n_ranked = rank_rows(
        df.select(value_col, key_col), [value_col, key_col], "_rank"
    )
    return (
        ranked_df.filter(col("_rank").isin((n_ranked + 1) // 2, n_ranked // 2 + 1))
        .agg(avg(value_col))
        .first()[0]
    )
