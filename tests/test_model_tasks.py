"""Tests for the modelling stage, where per-task work must not grow with panel size. All data is synthetic."""

import re

import numpy as np
import pytest

from panelspark.estimators.group_time import (
    compute_cell_changes,
    compute_cohort_sizes,
    build_unit_histories,
)
from panelspark.estimators.joint_inference import summarize_with_standard_errors
from panelspark.sources.scratch import materialize

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_unit_with_missing_outcome_changes_counts_toward_cohort_weight(spark):
    cohorts = np.repeat([0, 1, 2], [4, 3, 5])
    y = np.random.default_rng(0).normal(size=(len(cohorts), 3))
    y[[0, 4, 7], 1] = np.nan
    rows = [
        (unit, t, float(value), int(cohorts[unit]))
        for (unit, t), value in np.ndenumerate(y)
    ]
    panel_df = spark.createDataFrame(rows, "u int, t int, y double, first int")
    histories_df = materialize(build_unit_histories(panel_df, "u", "t", "y", "first"))
    summary_df = summarize_with_standard_errors(
        compute_cell_changes(histories_df, [1, 2]),
        compute_cohort_sizes(histories_df),
        units=histories_df,
    )

    def estimate_effect_at_adoption(weights: np.ndarray) -> float:
        def compute_mean_change(cohort: int, t: int) -> float:
            return np.ma.average(
                np.ma.masked_invalid(y[:, t] - y[:, t - 1]),
                weights=weights * (cohorts == cohort),
            )

        effects = [
            compute_mean_change(cohort, cohort) - compute_mean_change(0, cohort)
            for cohort in (1, 2)
        ]
        return np.average(
            effects, weights=[weights[cohorts == cohort].sum() for cohort in (1, 2)]
        )

    gradient = [
        (estimate_effect_at_adoption(1 + step) - estimate_effect_at_adoption(1 - step))
        / 2e-6
        for step in np.eye(len(y)) * 1e-6
    ]
    assert summary_df.filter(
        "kind = 'event' AND at_value = 0"
    ).first().se == pytest.approx(np.linalg.norm(gradient))
