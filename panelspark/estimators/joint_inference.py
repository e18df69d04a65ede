"""Joint inference on multiple cohort-by-period effects.

The cells share their controls and base periods, so their errors are correlated. All methods here are based on each
unit's influence on each cell. They scan the ``changes`` from ``group_time.compute_cell_changes`` twice.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    percentile,
    sqrt,
    stddev_samp,
    struct,
    var_pop,
    zeroifnull,
)

from panelspark.estimators.contrasts import group_means, influence, difference_in_means
from panelspark.estimators.group_time import (
    CELL_KEYS,
    compute_cohort_sizes,
    explode_summary_keys,
)
from panelspark.estimators.resampling import compute_rademacher_sums
from panelspark.operators.bounded import (
    broadcast_if_small,
    collect_bounded,
    create_literal_df,
)
from panelspark.operators.ranking import rank_rows
from panelspark.sources.scratch import materialize_with_count, materialize

MAX_TESTED_CELLS = 1_000
ALL_COHORTS = 0


def compute_simultaneous_bands(
    changes: DataFrame, alpha: float = 0.05, n_draws: int = 2_048, seed: int = 0
) -> DataFrame:
    """Compute simultaneous confidence bands for all cell effects using a multiplier bootstrap over units.

    Cells without a positive standard error are excluded.
    """
    effects = materialize(_estimate_effects(changes).filter(col("se") > 0))
    scores = _add_influence(changes, effects).withColumn(
        "score", col("influence") / col("se")
    )
    deviations = materialize(
        compute_rademacher_sums(scores, "unit", CELL_KEYS, "score", n_draws, seed)
    )

    max_deviations = deviations.groupBy("draw").agg(
        F.max(F.abs("total")).alias("greatest")
    )
    critical_value = max_deviations.agg(percentile("greatest", 1 - alpha)).first()[0]
    bootstrap_stddevs = deviations.groupBy(*CELL_KEYS).agg(
        stddev_samp("total").alias("spread")
    )
    margin = col("crit") * col("se_boot")
    return (
        effects.join(bootstrap_stddevs, list(CELL_KEYS))
        .select(*CELL_KEYS, "att", "se", (col("spread") * col("se")).alias("se_boot"))
        .withColumn("crit", lit(critical_value).cast("double"))
        .withColumns(
            {"band_low": col("att") - margin, "band_high": col("att") + margin}
        )
    )


def summarize_with_standard_errors(
    changes: DataFrame,
    cohort_sizes: DataFrame,
    by: Sequence[str] = (),
    units: DataFrame | None = None,
) -> DataFrame:
    """Return the means of ``group_time.summarize_effects`` with their ``se``, optionally grouped by ``by``.

    ``cohort_sizes`` are treated as fixed unless the underlying ``units`` are given, each with its ``own_cohort``.
    In that case, the standard errors also account for each unit's influence on the weight of its cohort.

    If ``changes`` derives from ``group_time.repartition_histories``, each unit's terms are summed within one
    partition, and only a few moments per cohort and summary are shuffled.
    """
    summary_keys = [*by, "kind", "at_value"]
    cohort_keys = [*by, "cohort"]
    moment_keys = ["summary_no", "own_cohort"]
    summary_window = Window.partitionBy(*summary_keys)
    summary_cells, n_summary_cells = materialize_with_count(
        _estimate_effects(changes, by)
        .join(cohort_sizes, cohort_keys)
        .select("*", explode_summary_keys())
        .withColumn("member_no", monotonically_increasing_id())
        .withColumn("summary_no", F.min("member_no").over(summary_window))
        .withColumn("share", col("weight") / F.sum("weight").over(summary_window))
        .withColumn("mean", F.sum(col("share") * col("att")).over(summary_window))
    )
    moments = (
        _add_influence(changes, broadcast_if_small(summary_cells, n_summary_cells), by)
        .groupBy("unit", *moment_keys)
        .agg(F.sum(col("share") * col("influence")).alias("influence"))
        .groupBy(*moment_keys)
        .agg(
            count("*").alias("n"),
            avg("influence").alias("centre"),
            var_pop("influence").alias("spread"),
        )
    )
    n, mean, variance = map(zeroifnull, ("n", "centre", "spread"))
    weight_term, n_units = lit(0.0), n
    if units is not None:
        weight_terms = summary_cells.groupBy("summary_no", *cohort_keys).agg(
            expr("sum((att - mean) * share / weight) AS pull")
        )
        weight_terms = weight_terms.join(
            compute_cohort_sizes(units, by), cohort_keys
        ).withColumnRenamed("cohort", "own_cohort")
        moments = moments.join(weight_terms, moment_keys, "full")
        weight_term = zeroifnull("pull")
        n_units = coalesce("weight", n)
    # All units in a cohort share the same weight term, including those with no row in any of the summary's cells.
    sum_of_squares = n * (variance + F.pow(mean + weight_term, 2)) + (
        n_units - n
    ) * F.pow(weight_term, 2)
    standard_errors = moments.groupBy("summary_no").agg(
        sqrt(F.sum(sum_of_squares)).alias("se")
    )
    mean_effects = summary_cells.groupBy("summary_no", *summary_keys).agg(
        F.max("mean").alias("att")
    )
    return mean_effects.join(standard_errors, "summary_no").drop("summary_no")


def pretrend_wald_test(changes: DataFrame) -> DataFrame:
    """Test that all pre-treatment effects are zero, per cohort and jointly for ``ALL_COHORTS``.

    ``degrees`` is the rank of the cells' covariance matrix. Cells without a positive standard error are excluded.
    """
    pre_treatment = changes.filter(col("period") < col("cohort"))
    effects = rank_rows(
        _estimate_effects(pre_treatment).filter(col("se") > 0), CELL_KEYS, "cell_no"
    ).rows
    cells = sorted(
        collect_bounded(
            effects.selectExpr("cell_no", "cohort", "att / se"),
            MAX_TESTED_CELLS,
            "cells",
        )
    )
    scores = _add_influence(pre_treatment, effects).withColumn(
        "score", col("influence") / col("se")
    )
    correlation = _sum_of_outer_products(scores, len(cells))

    cohorts, t_values = (np.array([cell[field] for cell in cells]) for field in (1, 2))
    results = []
    for cohort in [ALL_COHORTS, *np.unique(cohorts).tolist()] if cells else []:
        mask = (cohorts == cohort) | (cohort == ALL_COHORTS)
        solution, _, dof, _ = np.linalg.lstsq(
            correlation[np.ix_(mask, mask)], t_values[mask], rcond=1e-10
        )
        wald = float(t_values[mask] @ solution)
        results.append(
            (
                cohort,
                int(mask.sum()),
                int(dof),
                wald,
                chi_squared_survival(wald, int(dof)),
            )
        )
    return create_literal_df(
        changes.sparkSession,
        results,
        "cohort int, n_cells int, degrees int, wald double, p_value double",
    )


def chi_squared_survival(statistic: float, dof: int) -> float:
    """Return the chi-squared upper-tail probability, using the finite series for integer degrees of freedom."""
    half_stat = statistic / 2
    if half_stat <= 0:
        return 1.0
    powers = np.arange(dof % 2 / 2, dof / 2)
    series = sum(
        math.exp(power * math.log(half_stat) - half_stat - math.lgamma(power + 1))
        for power in powers
    )
    return min(1.0, series + dof % 2 * math.erfc(math.sqrt(half_stat)))


def _estimate_effects(changes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return difference_in_means(changes, [*by, *CELL_KEYS], *group_means("change"))


def _add_influence(
    changes: DataFrame, effects: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join changes to their cell effects and add ``influence``, each row's contribution to the estimation error."""
    return changes.join(effects, [*by, *CELL_KEYS]).withColumn("influence", influence())


def _sum_of_outer_products(scores: DataFrame, n_cells: int) -> np.ndarray:
    """Sum the outer product of each unit's ``score`` vector, indexed by ``cell_no``, with itself."""

    def sum_partition_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros((n_cells, n_cells))
        for batch in batches:
            cell_no, score = (
                field.to_numpy() for field in batch["scores"].flatten().flatten()
            )
            vectors = np.zeros((len(batch), n_cells))
            vectors[pc.list_parent_indices(batch["scores"]).to_numpy(), cell_no - 1] = (
                score
            )
            products += vectors.T @ vectors
        yield pa.record_batch(
            {"entry": np.arange(products.size), "product": products.ravel()}
        )

    unit_scores = (
        scores.groupBy("unit")
        .agg(collect_list(struct("cell_no", "score")).alias("scores"))
        .drop("unit")
    )
    sums = (
        unit_scores.mapInArrow(sum_partition_products, "entry bigint, product double")
        .groupBy("entry")
        .sum("product")
    )
    entries = sorted(collect_bounded(sums, n_cells**2, "covariances"))
    return np.reshape([product for _, product in entries], (n_cells, n_cells))
