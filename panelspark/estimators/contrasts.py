"""Difference-in-differences: the treated group's mean change minus the control group's mean change."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    least,
    sqrt,
    try_divide,
    var_pop,
    when,
)


def compute_pre_post_changes(
    panel: DataFrame, keys: Sequence[str], outcome: str, is_post: Column
) -> DataFrame:
    """Compute ``change`` per ``keys`` as the post-period mean outcome minus the pre-period mean."""
    post_mean, pre_mean = (
        avg(when(in_period, col(outcome))) for in_period in (is_post, ~is_post)
    )
    return panel.groupBy(*keys).agg((post_mean - pre_mean).alias("change"))


def group_means(value_col: str, prefix: str = "mean") -> list[Column]:
    """Return aggregate expressions for the mean of ``value_col`` in the treated and control groups."""
    treated, control = _split_by_treatment(value_col)
    return [
        avg(treated).alias(f"{prefix}_treated"),
        avg(control).alias(f"{prefix}_control"),
    ]


def difference_in_means(
    changes: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Estimate ``att`` and its standard error ``se`` per ``keys`` from one ``change`` and ``treated`` flag per unit.

    Uses population variances. Keys missing either group are dropped. ``extra_aggs`` columns follow the key columns.
    """
    treated, control = _split_by_treatment("change")
    variance = sum(
        try_divide(var_pop(group), count(group)) for group in (treated, control)
    )
    effects = changes.groupBy(*keys).agg(
        *extra_aggs,
        count(treated).alias("n_treated"),
        count(control).alias("n_control"),
        (avg(treated) - avg(control)).alias("att"),
        sqrt(variance).alias("se"),
    )
    return effects.filter(least("n_treated", "n_control") > 0)


def influence() -> Column:
    """Return a unit's influence on ``difference_in_means``. Rows must be joined to that result and ``group_means``."""
    treated_term = (col("change") - col("mean_treated")) / col("n_treated")
    control_term = (col("mean_control") - col("change")) / col("n_control")
    return when(col("treated"), treated_term).otherwise(control_term)


def add_confidence_interval(
    effects: DataFrame, alpha: float = 0.05, error: str = "se"
) -> DataFrame:
    """Add pointwise normal confidence bounds ``ci_low`` and ``ci_high``. The quantile is rounded to six decimals."""
    margin = col(error) * round(NormalDist().inv_cdf(1 - alpha / 2), 6)
    return effects.withColumns(
        {"ci_low": col("att") - margin, "ci_high": col("att") + margin}
    )


def _split_by_treatment(value_col: str) -> tuple[Column, Column]:
    return when(col("treated"), col(value_col)), when(~col("treated"), col(value_col))
