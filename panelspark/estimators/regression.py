"""Linear and logistic regressions that fit many small models in the same pass over the data."""

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    exp,
    expr,
    get,
    lit,
    pmod,
    when,
    xxhash64,
)

from panelspark.errors import ConvergenceError
from panelspark.functions.numeric import clip, constant, null_to_zero
from panelspark.operators.bounded import collect_bounded

MAX_MODELS = 20_000
FOLDS = 10

_MAX_NEWTON_STEPS = 100
_CONVERGENCE_TOLERANCE = 1e-6
_SINGULARITY_TOLERANCE = 1e-11


def linear_predictor(
    coefficients: Mapping[int, np.ndarray], model: Column, features: Sequence[str]
) -> Column:
    """Return intercept plus slopes times ``features`` for each row's ``model``, or null if it has no coefficients."""
    lookup = [None] * (max(coefficients, default=-1) + 1)
    for model_id, values in coefficients.items():
        lookup[model_id] = values.tolist()
    row_coefs = get(constant(lookup, "array<array<double>>"), model)
    return sum(
        (
            row_coefs[i] * null_to_zero(feature)
            for i, feature in enumerate(features, start=1)
        ),
        start=row_coefs[0],
    )


def fit_logistic(
    df: DataFrame,
    label: Column,
    features: Sequence[str],
    model: Column | None = None,
    ridge: float = 0.0,
    may_separate: bool = False,
) -> Column:
    """Fit logistic models by Newton's method and return each row's log odds as an expression.

    ``model`` is a zero-based id for separate fits. Each minimises its summed log loss plus ``ridge`` times half its
    squared slopes, and must have a unique finite optimum. Each iteration scans ``df`` once, so materialize it first.

    With ``may_separate``, a model on standardized features that has no such optimum yields null. This is detected
    by perfect classification or a singular Hessian.
    """
    model = lit(0) if model is None else model
    terms = with_intercept(features)
    penalty = np.diag([0.0] + [ridge] * len(features))
    aggregations = [
        expr("sum(greatest(_odds, 0D) + log1p(exp(-abs(_odds))) - _label * _odds)"),
        _weighted_sums("(_chance - _label)", terms),
        cross_products("_chance * (1 - _chance)", terms),
    ]
    labelled = df.select(
        model.alias("_model"), label.cast("int").alias("_label"), *features
    )

    trial_coefs: dict[int, np.ndarray] = {}
    best_fits: dict[int, tuple[float, np.ndarray]] = {}
    degenerate_models: set[int] = set()
    for _ in range(_MAX_NEWTON_STEPS):
        scored = labelled.withColumn(
            "_odds",
            null_to_zero(linear_predictor(trial_coefs, col("_model"), features)),
        )
        summary = (
            scored.withColumn("_chance", expr("1 / (1 + exp(-_odds))"))
            .groupBy("_model")
            .agg(*aggregations)
        )
        max_step = 0.0
        for model_id, loss, gradient, hessian in collect_bounded(
            summary, MAX_MODELS, "models"
        ):
            if may_separate and (
                loss < math.log(2) or _is_singular(to_square_matrix(hessian))
            ):
                degenerate_models.add(model_id)
            if model_id in degenerate_models:
                trial_coefs.pop(model_id, None)
                continue
            coefs = trial_coefs.get(model_id, np.zeros(len(terms)))
            loss += coefs @ penalty @ coefs / 2
            if model_id in best_fits and loss > best_fits[model_id][0] * (1 + 1e-9):
                trial_coefs[model_id] = (coefs + best_fits[model_id][1]) / 2
            else:
                best_fits[model_id] = loss, coefs
                trial_coefs[model_id] = (
                    coefs
                    - np.linalg.lstsq(
                        to_square_matrix(hessian) + penalty, gradient + penalty @ coefs
                    )[0]
                )
            max_step = max(
                max_step,
                np.abs(trial_coefs[model_id] - coefs).max()
                / max(1, np.abs(coefs).max()),
            )
        if max_step < _CONVERGENCE_TOLERANCE:
            return linear_predictor(trial_coefs, model, features)
    raise ConvergenceError(
        f"The logistic fit did not settle in {_MAX_NEWTON_STEPS} steps"
    )


def sigmoid(log_odds: Column) -> Column:
    """Apply the logistic function, keeping the result strictly between 0 and 1."""
    return 1 / (1 + exp(-clip(log_odds, -700, 36)))


def assign_fold(unit_col: str, n_folds: int = FOLDS) -> Column:
    """Hash each unit to a zero-based fold index."""
    return pmod(xxhash64(unit_col), lit(n_folds)).cast("int")


def cross_fit(
    df: DataFrame,
    unit_col: str,
    target_col: str,
    features: Sequence[str],
    weight: Column | None = None,
    ridge: float = 0.0,
    n_folds: int = FOLDS,
) -> Column:
    """Return out-of-fold least-squares predictions of ``target_col`` as an expression.

    Units are hashed into ``n_folds`` folds, each predicted from the others. A row with null features uses a model
    fitted on only its non-null features. ``ridge`` shrinks the slopes like that many rows with no signal. The
    prediction is null only if the other folds have no target values. All models are fitted in one pass over ``df``.
    """
    fold = assign_fold(unit_col, n_folds)
    feature_mask = sum(
        (col(name).isNotNull().cast("int") * 2**i for i, name in enumerate(features)),
        start=lit(0),
    )
    has_target = col(target_col).isNotNull()
    filled = df.select(
        fold.alias("_fold"),
        feature_mask.alias("_present"),
        when(has_target, lit(1.0) if weight is None else weight)
        .otherwise(0.0)
        .alias("_weight"),
        *(null_to_zero(name).alias(name) for name in (*features, target_col)),
    )
    summary = filled.groupBy("_fold", "_present").agg(
        count_if(col("_weight") > 0),
        cross_products("_weight", with_intercept([*features, target_col])),
    )
    groups = sorted(
        collect_bounded(summary, MAX_MODELS, "folds and patterns of missing features")
    )

    coefficients = {}
    for holdout_fold, holdout_mask, _, _ in groups:
        for mask in (holdout_mask, 0):
            train_stats = [
                (n, to_square_matrix(sums))
                for f, m, n, sums in groups
                if n and f != holdout_fold and m & mask == mask
            ]
            if train_stats:
                feature_indices = [i + 1 for i in range(len(features)) if mask >> i & 1]
                n_rows, products = (sum(values) for values in zip(*train_stats))
                coefficients[holdout_mask * n_folds + holdout_fold] = (
                    _solve_least_squares(products, feature_indices, ridge / n_rows)
                )
                break
    return linear_predictor(coefficients, feature_mask * n_folds + fold, features)


def _is_singular(hessian: np.ndarray) -> bool:
    eigenvalues = np.linalg.eigvalsh(hessian)
    return eigenvalues.min() < _SINGULARITY_TOLERANCE * max(eigenvalues.max(), 1)


def _solve_least_squares(
    products: np.ndarray, indices: Sequence[int], shrinkage: float
) -> np.ndarray:
    """Solve for the coefficients given the cross products of (1, features, target).

    Features that are constant or not in ``indices`` get a coefficient of 0.
    """
    means = products[0] / products[0, 0]
    covariance = products / products[0, 0] - np.outer(means, means)
    indices = [i for i in indices if covariance[i, i] > 1e-12 * means[i] ** 2]
    scale = np.sqrt(covariance.diagonal()[indices])
    correlation = covariance[np.ix_(indices, indices)] / np.outer(
        scale, scale
    ) + shrinkage * np.eye(len(indices))

    coefficients = np.zeros(len(means) - 1)
    coefficients[indices] = (
        np.linalg.lstsq(correlation, covariance[indices, -1] / scale, rcond=1e-9)[0]
        / scale
    )
    coefficients[0] = means[-1] - coefficients @ means[:-1]
    return coefficients


def with_intercept(features: Sequence[str]) -> list[str]:
    """Return SQL terms for the intercept and the features."""
    return ["1D", *(f"`{name}`" for name in features)]


def _weighted_sums(weight: str, terms: Sequence[str]) -> Column:
    return expr(f"array({', '.join(f'sum({weight} * {term})' for term in terms)})")


def cross_products(weight: str, terms: Sequence[str]) -> Column:
    """Return weighted sums of all pairwise products of ``terms``, in row-major order.

    Symmetric entries share one expression, so they are computed once.
    """
    return _weighted_sums(
        weight, [" * ".join(sorted((a, b))) for a in terms for b in terms]
    )


def to_square_matrix(values: Sequence[float]) -> np.ndarray:
    """Reshape collected ``cross_products`` into a square matrix."""
    return np.reshape(values, (math.isqrt(len(values)), -1))
