"""Check influence-function standard errors against numerical gradients of NumPy estimates in the unit weights."""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pytest

from panelspark.estimators.doubly_robust import estimate_doubly_robust_bands
from panelspark.plans.effects.staggered import doubly_robust_inference, study_models
from tests.support import collect_sorted_rows


def numerical_gradient(
    estimator: Callable[[np.ndarray], float], n_units: int
) -> np.ndarray:
    return np.array(
        [
            (estimator(1 + step) - estimator(1 - step)) / 2e-5
            for step in 1e-5 * np.eye(n_units)
        ]
    )


def weighted_doubly_robust(
    x: np.ndarray, treated: np.ndarray, change: np.ndarray, weights: np.ndarray
) -> float:
    design = np.column_stack([np.ones(len(x)), x])
    coefs = np.zeros(x.shape[1] + 1)
    for _ in range(12):
        p = 1 / (1 + np.exp(-design @ coefs))
        coefs += np.linalg.solve(
            design.T * (weights * p * (1 - p)) @ design,
            design.T @ (weights * (treated - p)),
        )
    weighted_controls = design.T * weights * ~treated
    residual = change - design @ np.linalg.solve(
        weighted_controls @ design, weighted_controls @ change
    )
    odds = ~treated * p / (1 - p)
    return np.average(residual, weights=weights * treated) - np.average(
        residual, weights=weights * odds
    )


def cell(
    x: np.ndarray,
    treated: np.ndarray,
    change: np.ndarray,
    cohort: int = 1,
    period: int = 1,
) -> pd.DataFrame:
    key_columns = {
        "series": "s",
        "cohort": cohort,
        "period": period,
        "unit": range(len(x)),
    }
    return pd.DataFrame(x, columns=list("abc")).assign(
        treated=treated, change=change, **key_columns
    )


def test_doubly_robust_standard_errors_and_bands_match_numpy_reference(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(120, 3)) * [1, 50, 0.01] + [0, 300, 0]
    treated = rng.random(120) < 1 / (1 + np.exp(-x[:, 0]))
    changes = [x[:, 0] ** power + treated + rng.normal(size=120) for power in (1, 2, 3)]
    cells_pdf = pd.concat(
        cell(x, treated, change, period=period) for period, change in enumerate(changes)
    )
    actual = (
        estimate_doubly_robust_bands(
            spark.createDataFrame(cells_pdf), list("abc"), "series"
        )
        .orderBy("period")
        .toPandas()
    )

    estimators = [
        lambda weights, change=change: weighted_doubly_robust(
            x, treated, change, weights
        )
        for change in changes
    ]
    influences = np.array(
        [numerical_gradient(estimator, 120) for estimator in estimators]
    )
    std_errors = np.linalg.norm(influences, axis=1)
    np.testing.assert_allclose(
        actual.att, [estimator(np.ones(120)) for estimator in estimators], rtol=1e-8
    )
    np.testing.assert_allclose(actual.se, std_errors, rtol=1e-6)
    max_t_stats = np.abs(
        rng.choice([-1, 1], (20_000, 120)) @ influences.T / std_errors
    ).max(axis=1)
    assert (
        actual.crit.nunique() == 1
        and 0.93 < (max_t_stats < actual.crit[0]).mean() < 0.97
    )
    np.testing.assert_allclose(actual.band_high, actual.att + actual.crit * actual.se)


def test_failed_fits_are_null_and_zero_variance_cell_has_zero_width_band(spark):
    rng = np.random.default_rng(1)
    treated = np.arange(40) < 15
    x = rng.normal(size=(40, 3))
    separated = (
        x
        + np.outer(np.where(treated, 1, -1) - x[:, 0] - x[:, 1], [0, 1, 0])
        + rng.normal(0, 0.1, (40, 3))
    )
    quasi_separated = np.column_stack(
        [x[:, :2], np.where(treated, 1, -1) * (np.arange(40) % 2)]
    )
    constant_in_controls = np.column_stack([x[:, :2], x[:, 2] * treated])
    designs = [x, separated, quasi_separated, constant_in_controls]
    cases = (
        cell(design, treated, treated * 2.0, cohort)
        for cohort, design in enumerate(designs)
    )

    actual = estimate_doubly_robust_bands(
        spark.createDataFrame(pd.concat(cases)), list("abc"), "series"
    ).drop("series", "period")
    assert collect_sorted_rows(actual) == [
        pytest.approx((0, 15, 25, 2, 0, 0, 2, 2)),
        *((n, 15, 25, *[None] * 5) for n in (1, 2, 3)),
    ]
