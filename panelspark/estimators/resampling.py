"""Sign-flip resampling. Signs are hashed from the unit id, so they are stable across retries and repartitioning."""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, xxhash64

from panelspark.sources.scratch import materialize

_SIGNS_PER_WORD = 64
_SIGNS_PER_BATCH = 1 << 21


def compute_rademacher_sums(
    df: DataFrame,
    unit_col: str,
    keys: Sequence[str],
    value_col: str,
    n_draws: int,
    seed: int,
) -> DataFrame:
    """Sum ``value_col`` into a ``total`` per key and ``draw``, applying one Rademacher sign per unit and draw.

    Rows are not replicated per draw: each task multiplies its values by a sign matrix, and only one
    partial sum per key and draw is shuffled. The keys must be low-cardinality and non-null.
    """
    keys = list(keys)

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = defaultdict(lambda: np.zeros(n_draws))
        chunk_size = max(1, _SIGNS_PER_BATCH // n_draws)
        for batch in batches:
            unit_sums = (
                batch.groupby([*keys, "token"])["value"]
                .sum()
                .unstack("token", fill_value=0.0)
            )
            groups = list(unit_sums.index.to_frame().itertuples(index=False, name=None))
            for start in range(0, unit_sums.shape[1], chunk_size):
                chunk = unit_sums.iloc[:, start : start + chunk_size]
                for group, sums in zip(
                    groups,
                    chunk.to_numpy()
                    @ _generate_signs(chunk.columns.to_numpy(), n_draws),
                ):
                    totals[group] += sums
        for group, sums in totals.items():
            yield pd.DataFrame(
                {**dict(zip(keys, group)), "draw": np.arange(n_draws), "total": sums}
            )

    hashed = df.select(
        *keys,
        xxhash64(unit_col, lit(seed)).alias("token"),
        col(value_col).alias("value"),
    )
    schema = ", ".join(
        [
            *(f"{name} {dtype}" for name, dtype in hashed.dtypes if name in keys),
            "draw int, total double",
        ]
    )
    return (
        hashed.mapInPandas(compute_partial_sums, schema)
        .groupBy(*keys, "draw")
        .agg(F.sum("total").alias("total"))
    )


def sign_flip_test(
    pair_diffs: DataFrame,
    pair_col: str,
    keys: Sequence[str],
    diff_col: str,
    n_draws: int = 8_192,
    seed: int = 0,
) -> DataFrame:
    """Run a sign-flip test per key, returning ``n_pairs``, the mean difference ``att`` and a two-sided ``p_value``."""
    pair_diffs = materialize(pair_diffs.select(pair_col, *keys, diff_col))
    observed = pair_diffs.groupBy(*keys).agg(
        count("*").alias("n_pairs"), avg(diff_col).alias("att")
    )
    is_as_extreme = F.abs(col("total") / col("n_pairs")) >= F.abs("att") - 1e-12
    return (
        compute_rademacher_sums(pair_diffs, pair_col, keys, diff_col, n_draws, seed)
        .join(observed, list(keys))
        .groupBy(*observed.columns)
        .agg(avg(is_as_extreme.cast("int")).alias("p_value"))
    )


def _generate_signs(seeds: np.ndarray, n_draws: int) -> np.ndarray:
    """Generate one row of ``n_draws`` signs per seed from the bits of its SplitMix64 stream."""
    steps = np.arange(1, -(-n_draws // _SIGNS_PER_WORD) + 1, dtype=np.uint64)
    words = seeds.astype(np.uint64)[:, None] + steps * np.uint64(0x9E3779B97F4A7C15)
    words = (words ^ (words >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    words = (words ^ (words >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    words ^= words >> np.uint64(31)
    return (
        np.unpackbits(words.astype("<u8").view(np.uint8), axis=1, count=n_draws) * 2.0
        - 1.0
    )
