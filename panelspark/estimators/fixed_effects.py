"""Regressions with unit and period fixed effects.

There are too many units to solve for directly but few periods, so the unit effects are absorbed exactly, leaving a
system of equations in the period effects only. No iterative passes over the panel are needed.
"""

from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    array_repeat,
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from panelspark.errors import ConvergenceError
from panelspark.functions.numeric import constant, total
from panelspark.operators.bounded import collect_bounded
from panelspark.sources.scratch import materialize

MAX_PERIODS = 1_000

_MEASURES = ("n", "d", "y", "dd", "dy")
_VARIANCE_TOLERANCE = 1e-11
_MAX_NEWTON_STEPS = 200


def fit_two_way_fixed_effects(
    panel: DataFrame,
    unit: str,
    time: str,
    outcome: str,
    treatment: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the OLS coefficient ``beta`` on ``treatment``, ``se``, ``n_units`` and ``n_obs``, per ``by`` if given.

    The panel may be unbalanced, but must have at most one row per unit and period and no null outcomes. The standard
    error is clustered by unit, without a small-sample correction. ``beta`` and ``se`` are null if the fixed effects
    absorb all variation in treatment.
    """
    observation = struct(
        col(time).alias("t"),
        treatment.cast("double").alias("d"),
        col(outcome).alias("y"),
    )
    grouped = panel.groupBy(unit, *by).agg(
        sort_array(collect_list(observation)).alias("rows")
    )
    series_key = xxhash64(lit(0), *by).cast("string").alias("series")
    units = materialize(
        _demean_arrays(
            grouped.select(*by, series_key, "rows.t", "rows.d", "rows.y"), "d", "y"
        )
    )
    fit_type = f"struct<beta: double, t: {dict(units.dtypes)['t']}, d: array<double>, y: array<double>>"
    fits = {
        key: _solve_period_effects(sums)
        for key, sums in _compute_period_sums(units).groupby("series")
    }
    fit = constant(fits, f"map<string, {fit_type}>")[col("series")]

    def remove_period_effects(name: str) -> Column:
        return zip_with(
            name,
            "t",
            lambda value, period: value
            - fit[name][array_position(fit["t"], period) - 1],
        )

    residuals = _demean_arrays(
        units.withColumns({name: remove_period_effects(name) for name in ("d", "y")}),
        "d",
        "y",
    )
    score = _array_sum(zip_with("d", "y", lambda d, y: d * (y - fit["beta"] * d)))
    sum_squares = _array_sum(transform("d", lambda d: d * d))
    return residuals.groupBy(*by).agg(
        F.max(fit["beta"]).alias("beta"),
        try_divide(sqrt(F.sum(F.pow(score, 2))), F.sum(sum_squares)).alias("se"),
        count("*").alias("n_units"),
        total(size("t")).alias("n_obs"),
    )


def goodman_bacon_decomposition(
    panel: DataFrame, time: str, outcome: str, cohort: str
) -> DataFrame:
    """Decompose the two-way estimate on a balanced, staggered panel into 2x2 comparisons (Goodman-Bacon, 2021).

    Each comparison pairs a cohort that becomes treated with one whose status is constant over the same window. The
    weights sum to 1 and the weighted estimates sum to the coefficient. Only cohort-period means are needed.
    """

    def compare_cohorts(cells: pd.DataFrame) -> pd.DataFrame:
        means = cells.pivot(index=time, columns=cohort, values="mean")
        sizes = cells.groupby(cohort)["n_units"].max().astype(float)
        status = {
            first_treated: (first_treated > 0) & (means.index >= first_treated)
            for first_treated in means.columns
        }
        rows = []
        for treated, control in permutations(status, 2):
            is_earlier = 0 < control < treated
            in_window = status[control] == is_earlier
            mean_diff = means[treated] - means[control]
            pre = mean_diff[in_window & ~status[treated]]
            post = mean_diff[in_window & status[treated]]
            kind = (
                "already_treated"
                if is_earlier
                else "not_yet_treated" if status[control].any() else "never_treated"
            )
            if weight := sizes[treated] * sizes[control] * len(pre) * len(post):
                rows.append((treated, control, kind, post.mean() - pre.mean(), weight))
        comparisons = pd.DataFrame(
            rows,
            columns=["cohort", "control_cohort", "control_kind", "estimate", "weight"],
        )
        return comparisons.assign(
            weight=comparisons["weight"] / comparisons["weight"].sum()
        )

    cells = panel.groupBy(cohort, time).agg(
        avg(outcome).alias("mean"), count("*").alias("n_units")
    )
    return cells.groupBy().applyInPandas(
        compare_cohorts,
        "cohort int, control_cohort int, control_kind string, estimate double, weight double",
    )


def fit_poisson_fixed_effects(
    panel: DataFrame, by: str, unit: str, time: str, cohort: str, count_col: str
) -> DataFrame:
    """Return the Poisson treatment coefficient ``beta``, ``n_units`` and ``n_obs`` for each ``by`` group.

    The panel must be balanced. A unit with a positive ``cohort`` is treated from that period onward. Units and
    periods with all-zero counts are uninformative and dropped. ``beta`` is null unless a unique finite MLE exists.

    Conditional on its total, a unit's counts are multinomial with probabilities that depend only on its cohort. The
    cohort-period sums are therefore sufficient statistics, and the model is fitted on them alone.
    """
    active = panel.withColumn(
        "active", F.sum(count_col).over(Window.partitionBy(unit, by)) > 0
    ).where("active")
    sums = active.groupBy(by, cohort, time).agg(
        F.sum(count_col).alias("events"), count("*").alias("n_units")
    )

    def fit_group(cells: pd.DataFrame) -> pd.DataFrame:
        counts = cells.pivot(index=cohort, columns=time, values="events")
        counts = counts.loc[:, counts.sum() > 0]
        first_treated = counts.index.to_numpy()[:, None]
        treated = (
            (first_treated > 0) & (first_treated <= counts.columns.to_numpy())
        ).astype(float)
        events = counts.to_numpy(float)
        has_finite_mle = _has_improving_cycle(events, treated) and _has_improving_cycle(
            events, -treated
        )
        n_units = cells.groupby(cohort)["n_units"].max().sum()
        beta = _fit_poisson_coefficient(events, treated) if has_finite_mle else None
        return pd.DataFrame(
            [(cells[by].iloc[0], n_units, n_units * events.shape[1], beta)]
        )

    schema = f"{by} {dict(panel.dtypes)[by]}, n_units bigint, n_obs bigint, beta double"
    return sums.groupBy(by).applyInPandas(fit_group, schema)


def _array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _demean_arrays(units: DataFrame, *array_cols: str) -> DataFrame:
    """Subtract each array's mean from its elements."""

    def demean(name: str) -> Column:
        return zip_with(
            name,
            array_repeat(_array_sum(name) / size(name), size(name)),
            lambda a, b: a - b,
        )

    return units.withColumns({name: demean(name) for name in array_cols})


def _compute_period_sums(units: DataFrame) -> pd.DataFrame:
    """Collect the unit ``overlap`` per series and period pair, with the sums of ``_MEASURES`` on the diagonal."""
    # Pre-aggregate units observed in the same set of periods before exploding into period pairs.
    by_pattern = (
        units.select(
            "series", col("t").alias("pattern"), inline(arrays_zip("t", "d", "y"))
        )
        .selectExpr("*", "1D AS n", "d * d AS dd", "d * y AS dy")
        .groupBy("series", "pattern", "t")
        .agg(*(F.sum(name).alias(name) for name in _MEASURES))
    )
    on_diagonal = col("t") == col("other")
    period_pairs = (
        by_pattern.withColumn("other", explode("pattern"))
        .groupBy("series", "t", "other")
        .agg(
            F.sum(col("n") / size("pattern")),
            *(total(when(on_diagonal, col(name))) for name in _MEASURES),
        )
    )
    collected = collect_bounded(period_pairs, MAX_PERIODS**2, "pairs of periods")
    return pd.DataFrame(
        collected, columns=["series", "t", "other", "overlap", *_MEASURES]
    )


def _solve_period_effects(period_pairs: pd.DataFrame) -> dict:
    """Return the periods ``t``, their effects on demeaned ``d`` and ``y``, and ``beta`` after partialling them out."""
    sums = period_pairs.groupby("t")[list(_MEASURES)].sum()
    gram = (
        np.diag(sums["n"])
        - period_pairs.pivot(index="t", columns="other", values="overlap")
        .fillna(0)
        .to_numpy()
    )
    d_effects, y_effects = np.linalg.lstsq(
        gram, sums[["d", "y"]].to_numpy(), rcond=1e-12
    )[0].T
    sum_squares = sums["dd"].sum() - d_effects @ sums["d"]
    has_variation = sum_squares > _VARIANCE_TOLERANCE * sums["dd"].sum()
    beta = (
        float((sums["dy"].sum() - d_effects @ sums["y"]) / sum_squares)
        if has_variation
        else None
    )
    return {
        "beta": beta,
        "t": sums.index.tolist(),
        "d": d_effects.tolist(),
        "y": y_effects.tolist(),
    }


def _has_improving_cycle(events: np.ndarray, gain: np.ndarray) -> bool:
    """Check whether moving events between cells, with row and column sums fixed, can increase total ``gain``.

    If not, the observed table lies on the boundary and the coefficient's MLE is infinite. A move transfers an event
    from a non-empty cell to another period in the same cohort, and the moves must form a cycle.
    """
    path_gains = np.where(
        events[:, :, None] > 0, gain[:, None, :] - gain[:, :, None], -np.inf
    ).max(axis=0)
    for k in range(len(path_gains)):
        path_gains = np.maximum(path_gains, path_gains[:, [k]] + path_gains[[k], :])
        if path_gains.diagonal().max() > 0:
            return True
    return False


def _fit_poisson_coefficient(events: np.ndarray, treated: np.ndarray) -> float:
    """Maximize the multinomial likelihood with Newton's method, damping the steps to avoid overshooting."""
    n_cohorts, n_periods = events.shape
    design = np.dstack(
        [
            treated,
            np.broadcast_to(
                np.eye(n_periods)[:, 1:], (n_cohorts, n_periods, n_periods - 1)
            ),
        ]
    )
    period_totals = events.sum(axis=0)
    coefs = np.concatenate([[0.0], np.log(period_totals[1:] / period_totals[0])])
    for _ in range(_MAX_NEWTON_STEPS):
        probs = np.exp(design @ coefs)
        probs /= probs.sum(axis=1, keepdims=True)
        expected = probs * events.sum(axis=1, keepdims=True)
        centred = design - np.einsum("ct,ctk->ck", probs, design)[:, None, :]
        information = np.einsum(
            "ct,ctk,ctl->kl", expected, centred, centred, optimize=True
        )
        step = np.linalg.solve(
            information, np.einsum("ct,ctk->k", events - expected, centred)
        )
        coefs += step / max(1.0, 2 * np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            return float(coefs[0])
    raise ConvergenceError(
        f"The Poisson fit did not settle in {_MAX_NEWTON_STEPS} steps"
    )
