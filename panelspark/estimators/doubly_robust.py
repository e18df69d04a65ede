"""Doubly robust group-time effects with covariates, standard errors and confidence bands (Sant'Anna and Zhao, 2020).

Each cell has a least-squares outcome model for the controls' changes and a logistic propensity model for cohort
membership. A unit's influence is the derivative of the effect with respect to its weight in both fits and both means.
It is linear in the unit's covariates, change and odds, with coefficients derived from a few sums per cell. Only those
sums are collected to the driver; the influence values are computed on the executors.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    exp,
    expr,
    lit,
    percentile,
    posexplode,
    sqrt,
    stddev_pop,
    when,
)

from panelspark.estimators.group_time import CELL_KEYS
from panelspark.estimators.regression import (
    MAX_MODELS,
    cross_products,
    fit_logistic,
    to_square_matrix,
    with_intercept,
)
from panelspark.estimators.resampling import compute_rademacher_sums
from panelspark.operators.bounded import collect_bounded, create_literal_df
from panelspark.sources.scratch import materialize, materialize_with_metrics

_VARIANCE_TOLERANCE = 1e-11
_STANDARD_ERROR_TOLERANCE = 1e-9
_FIT_SCHEMA = (
    "n_treated bigint, n_control bigint, att double, treated_mean double, control_mean double, total_odds double, "
    "outcome_model array<double>, via_outcome array<double>, via_odds array<double>"
)


def estimate_doubly_robust_bands(
    changes: DataFrame,
    covariates: Sequence[str],
    by: str,
    alpha: float = 0.05,
    n_draws: int = 2_048,
    seed: int = 0,
) -> DataFrame:
    """Return each cell's group sizes, ``att`` and ``se``, with a simultaneous confidence band per ``by`` group.

    ``changes`` is the output of ``group_time.compute_cell_changes`` on a balanced panel, with finite ``covariates``
    for each unit. Estimates are null where either model has no unique finite solution.
    """
    keys = [by, *CELL_KEYS]
    spark = changes.sparkSession
    df, features, cohorts = _standardize_covariates(
        changes.select(*keys, "unit", "treated", "change", *covariates), covariates
    )
    # All cells in a cohort contain the same units, so they share one propensity model.
    model_id = (
        array_position(lit(cohorts).cast("array<int>"), col("cohort")) - 1
    ).cast("int")
    units = materialize(df.select("cohort", "unit", "treated", *features).distinct())
    log_odds = fit_logistic(
        units, col("treated"), features, model_id, may_separate=True
    )
    df = df.withColumns({"odds": exp(log_odds), "chance": 1 / (1 + exp(-log_odds))})

    weights = (
        "int(treated)",
        "int(NOT treated)",
        "if(treated, 0D, odds)",
        "chance * (1 - chance)",
    )
    sums = df.select(
        "*", posexplode(array(*map(expr, weights))).alias("kind", "weight")
    )
    sums = sums.groupBy(*keys, "kind").agg(
        cross_products("weight", with_intercept([*features, "change"]))
    )
    collected = sorted(
        collect_bounded(sums, len(weights) * MAX_MODELS, "sums of cells"),
        key=lambda row: row[:-1],
    )
    cells = [
        collected[start : start + len(weights)]
        for start in range(0, len(collected), len(weights))
    ]
    fits = [
        (
            *cell[0][: len(keys)],
            *_fit_cell(*(to_square_matrix(row[-1]).astype(float) for row in cell)),
        )
        for cell in cells
    ]
    fits = create_literal_df(
        spark, fits, f"{df.select(keys).schema.toNullable().toDDL()}, {_FIT_SCHEMA}"
    )

    fitted = df.join(broadcast(fits.filter("att IS NOT NULL")), keys)
    influences = materialize(
        fitted.select(*keys, "unit", _influence_function(features).alias("influence"))
    )
    std_errors = materialize(
        influences.groupBy(*keys).agg(sqrt(F.sum(F.pow("influence", 2))).alias("se"))
    )
    critical_values = (
        compute_rademacher_sums(influences, "unit", keys, "influence", n_draws, seed)
        .join(std_errors.filter(col("se") > _STANDARD_ERROR_TOLERANCE), keys)
        .groupBy(by, "draw")
        .agg(F.max(F.abs("total") / col("se")).alias("greatest"))
        .groupBy(by)
        .agg(percentile("greatest", 1 - alpha).alias("crit"))
    )
    att = col("att")
    margin = col("crit") * col("se")
    return (
        fits.select(*keys, "n_treated", "n_control", "att")
        .join(std_errors, keys, "left")
        .join(critical_values, by, "left")
        .withColumn("crit", when(att.isNotNull(), coalesce("crit", lit(0.0))))
        .withColumns({"band_low": att - margin, "band_high": att + margin})
    )


def _standardize_covariates(
    changes: DataFrame, covariates: Sequence[str]
) -> tuple[DataFrame, list[str], list[int]]:
    """Return the standardized DataFrame, feature names and sorted cohorts. Scaling does not affect the estimates."""
    features = {f"z{i}": name for i, name in enumerate(covariates)}
    moments = {
        feature: array(avg(name), stddev_pop(name))
        for feature, name in features.items()
    }
    df, metrics = materialize_with_metrics(
        changes, cohorts=collect_set("cohort"), **moments
    )
    scaled = {
        z: (col(name) - (metrics[z][0] or 0.0)) / (metrics[z][1] or 1.0)
        for z, name in features.items()
    }
    return df.withColumns(scaled), list(features), sorted(metrics["cohorts"])


def _fit_cell(
    treated: np.ndarray,
    control: np.ndarray,
    reweighted: np.ndarray,
    information: np.ndarray,
) -> tuple:
    """Compute a cell's ``_FIT_SCHEMA`` values from four weighted cross-product matrices of (1, features, change)."""
    sizes = round(treated[0, 0]), round(control[0, 0])
    gram = control[:-1, :-1]
    if (
        np.isnan(information).any()
        or np.linalg.eigvalsh(gram / gram[0, 0]).min() < _VARIANCE_TOLERANCE
    ):
        return sizes
    outcome_coefs = np.linalg.solve(gram, control[:-1, -1])
    residual_coefs = np.append(-outcome_coefs, 1)
    total_odds = reweighted[0, 0]
    treated = treated / treated[0, 0]
    reweighted = reweighted / total_odds
    treated_mean = treated[0] @ residual_coefs
    control_mean = reweighted[0] @ residual_coefs
    outcome_correction = np.linalg.solve(gram, (treated[0] - reweighted[0])[:-1])
    odds_correction = np.linalg.solve(
        information[:-1, :-1],
        (reweighted @ residual_coefs - reweighted[0] * control_mean)[:-1],
    )
    vectors = (
        vector.tolist()
        for vector in (outcome_coefs, outcome_correction, odds_correction)
    )
    return (
        *sizes,
        treated_mean - control_mean,
        treated_mean,
        control_mean,
        total_odds,
        *vectors,
    )


def _influence_function(features: Sequence[str]) -> Column:
    """Return a unit's influence: its contribution to its group mean, minus the estimation effect of each model."""

    def linear_predictor(coef_col: str) -> Column:
        return sum(
            col(coef_col)[i] * expr(term)
            for i, term in enumerate(with_intercept(features))
        )

    residual = col("change") - linear_predictor("outcome_model")
    treated_term = (residual - col("treated_mean")) / col("n_treated")
    control_term = (col("control_mean") - residual) * col("odds") / col("total_odds")
    group_term = when(col("treated"), treated_term).otherwise(
        control_term - residual * linear_predictor("via_outcome")
    )
    return group_term - (col("treated").cast("int") - col("chance")) * linear_predictor(
        "via_odds"
    )
