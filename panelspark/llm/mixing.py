"""Resample sources to target mixture weights using Poisson replication.

A source is upsampled if its target share exceeds its share of the corpus, and downsampled if it is lower. One step
handles both: each document's copy count is drawn from a Poisson distribution whose mean is its source's repetition
rate. The draw uses inverse transform sampling on a hash of the document, so it needs no coordination between tasks
and is deterministic across task retries.
"""

import math
import operator
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    broadcast,
    ceil,
    coalesce,
    col,
    element_at,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from panelspark.errors import InvalidInputError
from panelspark.llm.tables import quote_columns, estimate_num_partitions
from panelspark.operators.bounded import create_literal_df
from panelspark.operators.skew import SaltPlan, salted_join
from panelspark.sources.scratch import materialize_with_metrics

PARTITION_BYTES = 32 << 20
BROADCAST_BYTES = 16 << 20
COPIES_PER_BATCH = 256


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Replicate documents at the rates from ``compute_repetition_rates`` and shuffle them globally.

    Adds the source's ``repetition_rate``, a zero-based ``copy`` index and ``shuffle_key``, which is sorted ascending
    across all partitions. Existing columns with those names are replaced. Rows with the same id and text, including
    nulls, get the same random draw. Null and empty texts are replicated at their source's rate, and empty input
    returns an empty DataFrame.

    The rates table is broadcast if its estimated size is at most ``broadcast_bytes``. Otherwise a salted join is
    used to handle skewed sources.
    """
    rates = compute_repetition_rates(
        docs, weights, exponent, epochs, text_column, source_column
    )
    rates, metrics = materialize_with_metrics(
        rates.select(
            struct("source").alias("key"),
            "n_docs",
            "size",
            "rate",
            *build_poisson_cdf(col("rate")),
        ),
        table_bytes=F.sum(
            64 + coalesce(octet_length("key.source"), lit(0)) + 8 * F.size("cdf")
        ),
        mixed_bytes=F.sum(col("size") * col("rate")),
        most_copies=F.max(col("least") + F.size("cdf")),
    )
    keyed_docs = docs.select(
        struct(col(source_column).cast("string").alias("source")).alias("key"),
        xxhash64(lit(seed), id_column, text_column).alias("draw"),
        *(col(name).alias(f"own{i}") for i, name in enumerate(quote_columns(docs))),
    )
    if (metrics["table_bytes"] or 0) <= broadcast_bytes:
        keyed_docs = keyed_docs.join(broadcast(rates), "key")
    else:
        keyed_docs = salted_join(
            keyed_docs, rates, SaltPlan(rates, ["key"], col("n_docs")), col("draw")
        )

    uniform = (shiftrightunsigned("draw", 12) + 0.5) / 2.0**52
    n_copies = col("least") + F.size(
        F.filter("cdf", lambda probability: probability < uniform)
    )
    copies = _replicate(
        keyed_docs.withColumn("n_copies", n_copies), metrics["most_copies"] or 0
    )
    n_partitions = estimate_num_partitions(
        docs.sparkSession, metrics["mixed_bytes"] or 0, PARTITION_BYTES
    )
    added_cols = {
        "repetition_rate": "rate",
        "copy": "copy",
        "shuffle_key": "shuffle_key",
    }
    doc_cols = [
        col(f"own{i}").alias(name)
        for i, name in enumerate(docs.columns)
        if name.lower() not in added_cols
    ]
    return _shuffle_by_hash(copies, n_partitions).select(
        *doc_cols, *(col(old).alias(new) for new, old in added_cols.items())
    )


def compute_repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return each ``source`` with its ``n_docs``, ``size``, ``target_share`` and the ``rate`` to reach that share.

    Size is measured in text bytes, plus one end-of-document byte per document. The target mixture size is ``epochs``
    times the corpus size. ``weights`` are normalized to sum to one over the sources present, and a source missing
    from ``weights`` gets a rate of 0. If ``weights`` is None, each source is weighted by its size raised to
    ``exponent``. Null is treated as its own source.
    """
    if not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values())):
        raise InvalidInputError("Weights and epochs must be finite and not negative")
    size = F.sum(coalesce(octet_length(text_column), lit(0)) + 1).alias("size")
    sources = docs.groupBy(col(source_column).cast("string").alias("source")).agg(
        F.count("*").alias("n_docs"), size
    )
    if weights is None:
        sources = sources.withColumn("weight", F.pow("size", lit(exponent)))
    else:
        weights_df = create_literal_df(
            docs.sparkSession, list(weights.items()), "name string, weight double"
        )
        sources = sources.join(
            weights_df, col("source").eqNullSafe(col("name")), "left"
        ).fillna({"weight": 0.0})
    sources, totals = materialize_with_metrics(
        sources, size=F.sum("size"), weight=F.sum("weight")
    )
    # Round the total weight to remove floating-point differences caused by summation order.
    share = col("weight") / float(f"{totals['weight'] or 1:.12g}")
    rate = share * (epochs * (totals["size"] or 0)) / col("size")
    return sources.select(
        "source", "n_docs", "size", share.alias("target_share"), rate.alias("rate")
    )


def build_poisson_cdf(rate: Column) -> tuple[Column, Column]:
    """Build a truncated Poisson CDF: the minimum count ``least`` and the array ``cdf`` starting at that count.

    The range covers ten standard deviations on each side of the mean, so the omitted tails are below the resolution
    of a 52-bit draw. Probabilities are computed relative to that of ``least`` to avoid underflow at any rate.
    """
    half_width = 10 * sqrt(rate) + 10
    min_count = greatest(floor(rate - half_width), lit(0))
    ratios = transform(
        sequence(min_count + 1, ceil(rate + half_width)), lambda count: rate / count
    )
    relative_pmf = _prefix_scan(array_prepend(ratios, 1.0), operator.mul)
    cdf = _prefix_scan(
        relative_pmf,
        operator.add,
        lambda sums: transform(sums, lambda x: x / element_at(sums, -1)),
    )
    return min_count.alias("least"), cdf.alias("cdf")


def _prefix_scan(
    values: Column,
    merge: Callable[[Column, Column], Column],
    finish: Callable[[Column], Column] | None = None,
) -> Column:
    """Compute an array's cumulative sums or products with an inclusive scan that doubles its stride on each pass."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(acc, lambda x, i: coalesce(merge(get(acc, i - stride), x), x))

    powers = sequence(lit(0), floor(log2(F.size(values))))
    return aggregate(
        transform(powers, lambda power: F.pow(lit(2), power).cast("int")),
        values,
        scan_step,
        finish,
    )


def _replicate(df: DataFrame, max_copies: int) -> DataFrame:
    """Explode each row into ``n_copies`` rows, splitting large copy counts into batches spread across tasks."""
    batches = df.filter(col("n_copies").between(1, COPIES_PER_BATCH)).withColumn(
        "first", lit(0)
    )
    if max_copies > COPIES_PER_BATCH:
        batch_start = explode(
            sequence(lit(0), col("n_copies") - 1, lit(COPIES_PER_BATCH))
        )
        skewed_batches = df.filter(col("n_copies") > COPIES_PER_BATCH).withColumn(
            "first", batch_start
        )
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        batches = batches.union(
            skewed_batches.repartition(n_partitions, "draw", "first")
        )
    batch_end = least(col("first") + COPIES_PER_BATCH, col("n_copies")) - 1
    return batches.withColumn("copy", explode(sequence("first", batch_end)))


def _shuffle_by_hash(copies: DataFrame, n_partitions: int) -> DataFrame:
    """Sort globally by a uniform hash, so equal-width ranges give balanced partitions without a sampling pass."""
    keyed = copies.withColumn(
        "shuffle_key", shiftrightunsigned(xxhash64("draw", "copy"), 1)
    )
    partition_id = shiftright(shiftright("shuffle_key", 32) * n_partitions, 31).cast(
        "int"
    )
    return keyed.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )
