"""Skew mitigation for operations where Spark neither pre-aggregates nor splits hot keys automatically."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from panelspark.operators.bounded import broadcast_if_small
from panelspark.operators.partitioning import estimate_task_count
from panelspark.sources.scratch import Materializer, materialize_with_count, materialize

BLOCK_COLUMNS = ("left_part", "right_part")

ROWS_PER_SALT = 50_000
_SAMPLE_ROWS_PER_SALT = 50
_SMALL_KEY_COUNT = 10_000


class SaltPlan:
    """A table of all hot keys and the number of salt buckets for each.

    Salting only redistributes work and never changes a result. Adaptive query execution is no substitute: it
    detects skew by byte size, so it misses hot keys whose rows compress well or fan out in a join.
    """

    def __init__(
        self,
        key_counts: DataFrame,
        keys: Sequence[str],
        n_rows: Column,
        rows_per_salt: int = ROWS_PER_SALT,
    ):
        """Build the plan from ``key_counts`` (at most one row per key), where ``n_rows`` gives each key's row count."""
        self.keys = list(keys)
        salt_counts = key_counts.select(
            *keys, ceil(n_rows / rows_per_salt).alias("_salts")
        )
        hot_keys = salt_counts.filter("_salts > 1").dropna()
        # There are usually few or no hot keys, so collecting them avoids writing a table.
        collected_keys = hot_keys.limit(_SMALL_KEY_COUNT + 1).toArrow()
        if len(collected_keys) <= _SMALL_KEY_COUNT:
            self.table = hot_keys.sparkSession.createDataFrame(
                collected_keys, hot_keys.schema
            )
            self.n_hot = len(collected_keys)
        else:
            self.table, self.n_hot = materialize_with_count(hot_keys)

    def __bool__(self) -> bool:
        return self.n_hot > 0

    def deal(self, df: DataFrame, salt_expr: Column) -> DataFrame:
        """Add a ``_salt`` column equal to ``salt_expr`` modulo the key's salt count."""
        return (
            self._marked(df)
            .withColumn("_salt", pmod(salt_expr, col("_salts")))
            .drop("_salts")
        )

    def repeat(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per ``_salt`` value of its key."""
        salt_values = explode(sequence(lit(0), col("_salts") - 1))
        return self._marked(df).withColumn("_salt", salt_values).drop("_salts")

    def presummed(self, df: DataFrame, measures: Sequence[str]) -> DataFrame:
        """Pre-aggregate hot keys, summing ``measures`` grouped by all other columns. Other rows skip the shuffle."""
        with_salt_counts = self._marked(df)
        skewed_df, unskewed_df = (
            with_salt_counts.filter(condition).drop("_salts")
            for condition in ("_salts > 1", "_salts = 1")
        )
        return unskewed_df.unionByName(sum_measures(skewed_df, measures))

    def _marked(self, df: DataFrame) -> DataFrame:
        return df.join(
            broadcast_if_small(self.table, self.n_hot), self.keys, "left"
        ).fillna({"_salts": 1})


def plan_salts(
    df: DataFrame, keys: Sequence[str], rows_per_salt: int = ROWS_PER_SALT
) -> SaltPlan:
    """Build a salt plan by estimating key frequencies from a sample of ``df``."""
    sample_fraction = min(1.0, _SAMPLE_ROWS_PER_SALT / rows_per_salt)
    key_counts = (
        df.select(*keys)
        .sample(sample_fraction, seed=0)
        .groupBy(*keys)
        .agg(count("*").alias("_sampled"))
    )
    return SaltPlan(key_counts, keys, col("_sampled") / sample_fraction, rows_per_salt)


def sum_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum ``measures``, grouping by all other columns."""
    group_cols = [name for name in df.columns if name not in measures]
    return df.groupBy(*group_cols).agg(*(F.sum(name).alias(name) for name in measures))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    salt_plan: SaltPlan,
    salt_expr: Column,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join on the keys of ``salt_plan``, salting hot keys by ``salt_expr``.

    Lookup rows for hot keys are replicated once per salt, so ``lookup`` must have few rows per key.
    """
    if not salt_plan:
        return df.join(lookup, salt_plan.keys, how)
    return (
        salt_plan.deal(df, salt_expr)
        .join(salt_plan.repeat(lookup), [*salt_plan.keys, "_salt"], how)
        .drop("_salt")
    )


def aggregate_and_join(
    df: DataFrame,
    lookup: DataFrame,
    measures: Sequence[str],
    salt_plan: SaltPlan,
    salt_expr: Column,
    n_rows: int | None = None,
) -> DataFrame:
    """Aggregate two large tables with ``sum_measures``, each on its own ``measures``, then run a salted join.

    When most keys have only a row or two, pre-aggregating would save nothing and cost a second shuffle. Each side
    is therefore shuffled once by the join keys and aggregated afterwards. Only hot keys are also pre-aggregated.

    A task holds the aggregates of both sides, so their combined row count, ``n_rows``, sets the partition count.
    If omitted, the session default is used, and a lookup already cached with that partitioning is not reshuffled.
    """
    left_measures, right_measures = (
        [name for name in measures if name in side.columns] for side in (df, lookup)
    )
    join_keys = salt_plan.keys
    if salt_plan:
        df, lookup = salt_plan.deal(
            salt_plan.presummed(df, left_measures), salt_expr
        ), salt_plan.repeat(salt_plan.presummed(lookup, right_measures))
        join_keys = [*join_keys, "_salt"]
    partition_args = (
        join_keys
        if n_rows is None
        else [estimate_task_count(df.sparkSession, n_rows), *join_keys]
    )
    return (
        sum_measures(df.repartition(*partition_args), left_measures)
        .join(
            sum_measures(lookup.repartition(*partition_args), right_measures), join_keys
        )
        .drop("_salt")
    )


def split_hot_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    block_rows: int,
    materializer: Materializer = materialize,
) -> tuple[DataFrame, DataFrame]:
    """Add ``BLOCK_COLUMNS`` to split each join key into blocks of about ``block_rows`` rows per side.

    A side that exceeds this size for a key is hash-partitioned, and the other side is replicated for each part.
    Every pair of left and right rows with equal keys then shares exactly one block. Other keys stay in one block.
    """
    tagged_keys = left.select(*keys, lit(True).alias("is_left")).unionByName(
        right.select(*keys, lit(False).alias("is_left"))
    )
    part_counts = tagged_keys.groupBy(*keys).agg(
        ceil(count_if("is_left") / block_rows).cast("int").alias("left_parts"),
        ceil(count_if(~col("is_left")) / block_rows).cast("int").alias("right_parts"),
    )
    hot_keys = materializer(
        part_counts.filter(greatest("left_parts", "right_parts") > 1)
    )

    def assign_blocks(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        n_parts, n_other_parts = (
            coalesce(f"{side}_parts", lit(1)) for side in (this_side, other_side)
        )
        joinable_df = df.join(hot_keys, list(keys), "left").filter(n_other_parts > 0)
        return joinable_df.select(
            *df.columns,
            pmod(xxhash64(*df.columns), n_parts).cast("int").alias(f"{this_side}_part"),
            explode(sequence(lit(0), n_other_parts - 1)).alias(f"{other_side}_part"),
        )

    return assign_blocks(left, "left", "right"), assign_blocks(right, "right", "left")


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Remove duplicate rows from a batch or streaming DataFrame.

    Streaming would shuffle all copies of a row to one task, so each Arrow batch is first deduplicated locally.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return (
        df.mapInArrow(deduplicate_batches, df.schema.toNullable())
        if df.isStreaming
        else df
    ).dropDuplicates()
