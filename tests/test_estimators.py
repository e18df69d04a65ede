"""Test the estimators against hand calculations, dense regressions and simulated data with known effects."""

import math
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from panelspark.estimators.fixed_effects import (
    fit_poisson_fixed_effects,
    fit_two_way_fixed_effects,
)
from panelspark.estimators.group_time import (
    compute_cell_changes,
    estimate_cell_effects,
    estimate_doubly_robust_effects,
    build_unit_histories,
)
from panelspark.estimators.heterogeneity import estimate_heterogeneous_effects
from panelspark.estimators.joint_inference import chi_squared_survival
from panelspark.estimators.regression import fit_logistic, sigmoid
from panelspark.estimators.resampling import sign_flip_test
from panelspark.plans.effects import counties
from panelspark.plans.statements import load_statement
from tests import brute_force
from tests.support import data_dir, collect_sorted_rows, run_duckdb


def run_reference_sql(name: str, study: str) -> pd.DataFrame:
    return run_duckdb(load_statement(name), study).to_pandas()


def make_changes(spark, units):
    """Compute outcome changes for units given as (cohort, covariate, outcomes from 2019 on), duplicating each input row."""
    rows = [
        (i, cohort, x, 2019 + t, y)
        for i, (cohort, x, outcomes) in enumerate(units)
        for t, y in enumerate(outcomes)
    ] * 2
    panel_df = spark.createDataFrame(rows, "id int, g int, x double, t int, y double")
    return compute_cell_changes(
        build_unit_histories(panel_df, "id", "t", "y", "g", covariate="x"),
        sorted({unit[0] for unit in units}),
    )


@pytest.fixture(scope="module")
def county_changes(study) -> pd.DataFrame:
    changes = run_reference_sql("county_changes", study).query(
        "own_cohort == 0 or own_cohort == cohort"
    )
    grouped_changes = changes.groupby(["cohort", "ano", "arm"]).change
    scaled_residuals = (
        changes.change - grouped_changes.transform("mean")
    ) / grouped_changes.transform("size")
    return changes.assign(
        influence=(2 * changes.arm - 1) * scaled_residuals,
        treated=changes.arm == 1,
        x=changes.lpop,
    )


def influence_matrix(changes: pd.DataFrame) -> pd.DataFrame:
    return changes.pivot_table(
        "influence", "countyreal", ["cohort", "ano"], fill_value=0
    )


def test_group_time_effects_match_hand_calculation(spark):
    treated = [(2021, 0.0, [1.0, 2.0, 6.0]), (2021, 0.0, [1e6 + 2, 1e6 + 3, 1e6 + 9])]
    controls = [(0, 0.0, [1.0, 2.0, 3.0]), (0, 0.0, [3.0, 4.0, 7.0])]
    excluded = [
        (0, 0.0, [1.0, math.nan, 3.0]),
        (2021, 0.0, [math.inf, 1.0, None]),
        (2019, 0.0, [1.0, 5.0, 9.0]),
    ]
    assert collect_sorted_rows(
        estimate_cell_effects(make_changes(spark, treated + controls + excluded))
    ) == [
        (2021, 2020, 0, 2, 2, 0.0, 0.0),
        (2021, 2021, 1, 2, 2, 3.0, 1.0),
    ]


def test_doubly_robust_effects_match_reference(spark, study, county_changes):
    cells = county_changes.dropna(subset="x").groupby(["cohort", "ano"])
    actual = collect_sorted_rows(counties.doubly_robust_effects(spark, study))
    assert actual == [
        (
            *key,
            cell.treated.sum(),
            (~cell.treated).sum(),
            pytest.approx(brute_force.doubly_robust(cell), abs=1e-9),
        )
        for key, cell in cells
    ]


@pytest.mark.parametrize(
    ("treated_x", "control_x", "has_fit"),
    [
        ([3, 4], [1, 2], False),
        ([2, 4], [1, 2], False),
        ([1, 3], [2, 2], False),
        ([2, 2], [1, 4], True),
        ([1.999, 9], [-7, 1, 2], True),
    ],
)
def test_doubly_robust_effects_are_null_without_finite_fit(
    spark, treated_x, control_x, has_fit
):
    cell = pd.DataFrame(
        {
            "x": treated_x + control_x,
            "treated": [True] * len(treated_x) + [False] * len(control_x),
        }
    )
    cell["change"] = np.sin(cell.index) + cell.treated
    units = [
        (2020 * row.treated, float(row.x), [0.0, row.change])
        for row in cell.itertuples()
    ]
    ((att,),) = collect_sorted_rows(
        estimate_doubly_robust_effects(
            make_changes(spark, [*units, (0, None, [0.0, 50.0])])
        ),
        "att",
    )
    assert att == (pytest.approx(brute_force.doubly_robust(cell)) if has_fit else None)


def test_bootstrap_bands_match_reference_bootstrap(spark, study, county_changes):
    influence = influence_matrix(county_changes).to_numpy()
    draws = (
        np.random.default_rng(0).choice([-1.0, 1.0], (20_000, len(influence)))
        @ influence
    )
    low, high = np.percentile(
        np.abs(draws / np.linalg.norm(influence, axis=0)).max(axis=1), [92, 98]
    )

    bands = counties.effect_bootstrap_bands(spark, study).toPandas()
    assert len(bands) == influence.shape[1] and bands.crit.nunique() == 1
    assert low < bands.crit[0] < high
    np.testing.assert_allclose(bands.se_boot, bands.se, rtol=0.15)
    np.testing.assert_allclose(bands.band_high - bands.att, bands.crit * bands.se_boot)


@pytest.mark.parametrize(
    ("degrees", "critical"),
    [(1, 3.841459), (2, 5.991465), (5, 11.070498), (100, 124.342113)],
)
def test_chi_squared_survival_matches_tabulated_values(degrees, critical):
    assert chi_squared_survival(critical, degrees) == pytest.approx(0.05, abs=1e-6)


def test_unbalanced_fixed_effects_match_dummy_variable_regression(spark):
    panel = run_duckdb(
        load_statement("county_outcomes"), data_dir("sf0.001")
    ).to_pandas()
    panel = panel.rename(columns={"countyreal": "unit", "ano": "period", "lemp": "y"})
    panel["d"] = panel.own_cohort.between(1, panel.period)
    expected = (
        *brute_force.two_way_regression(panel),
        panel.unit.nunique(),
        len(panel),
    )
    assert collect_sorted_rows(
        counties.twfe_unbalanced(spark, data_dir("sf0.001"))
    ) == [pytest.approx(expected, abs=1e-10)]


def test_fixed_effects_handle_disconnected_periods_and_singletons(spark):
    rng = np.random.default_rng(2)
    cells = [
        (unit, period + 10 * (unit % 2))
        for unit, period in product(range(30), range(4))
        if rng.random() < 0.6
    ]
    panel = pd.DataFrame(cells, columns=["unit", "period"])
    panel = panel.assign(
        d=panel.period % 10 >= panel.unit % 5, y=rng.normal(size=len(panel))
    )
    shifted = panel.assign(y=panel.y + 1e5 * panel.unit - 1e3 * panel.period)

    result_df = fit_two_way_fixed_effects(
        spark.createDataFrame(shifted), "unit", "period", "y", col("d")
    )
    assert collect_sorted_rows(result_df, "beta", "se") == [
        pytest.approx(brute_force.two_way_regression(panel), abs=1e-8)
    ]


@pytest.mark.parametrize("treatment", ["false", "unit > 2", "period > 1"])
def test_estimate_is_null_when_fixed_effects_absorb_treatment(spark, treatment):
    panel_df = spark.range(17).selectExpr(
        "id div 3 AS unit", "id % 3 AS period", "sin(id) AS y"
    )
    assert collect_sorted_rows(
        fit_two_way_fixed_effects(panel_df, "unit", "period", "y", expr(treatment))
    ) == [(None, None, 6, 17)]


def test_decomposition_weighted_average_equals_twfe_estimate(spark, study):
    comparisons = counties.twfe_decomposition(spark, study).toPandas()
    assert set(comparisons.control_kind) == {
        "never_treated",
        "not_yet_treated",
        "already_treated",
    }
    assert comparisons.weight.sum() == pytest.approx(1)
    assert comparisons.weight @ comparisons.estimate == pytest.approx(
        run_reference_sql("twfe_effect", study).beta[0], abs=1e-10
    )


def test_poisson_effects_are_null_without_finite_mle(spark):
    designs = {
        "doubles": [(0, [4, 0, 6]), (2, [1, 0, 3]), (2, [0, 0, 0])],
        "no events once treated": [(0, [4, 5, 6]), (2, [1, 2, 0])],
        "no events until treated": [(0, [4, 5, 6]), (2, [0, 0, 3])],
        "no control events later": [(0, [4, 5, 0]), (2, [1, 2, 3])],
        "one cohort": [(2, [4, 5, 6]), (2, [1, 2, 3])],
    }
    rows = [
        (name, unit, period, cohort, count)
        for name, units in designs.items()
        for unit, (cohort, counts) in enumerate(units)
        for period, count in enumerate(counts)
    ]
    panel_df = spark.createDataFrame(
        rows, "design string, unit int, period int, cohort int, n bigint"
    )
    fits = collect_sorted_rows(
        fit_poisson_fixed_effects(panel_df, "design", "unit", "period", "cohort", "n")
    )
    assert fits[0] == ("doubles", 2, 4, pytest.approx(math.log(2)))
    assert [fit[1:] for fit in fits[1:]] == [(2, 6, None)] * 4


def test_ridge_penalty_keeps_logistic_fit_finite_under_perfect_separation(spark):
    x = np.array([-30.0, -2, -1, 1, 2, 50])
    df = spark.createDataFrame(pd.DataFrame({"x": x}))
    scores_df = df.select(
        "x", sigmoid(fit_logistic(df, col("x") > 0, ["x"], ridge=1.0))
    )
    actual = np.array([score for _, score in collect_sorted_rows(scores_df)])
    np.testing.assert_allclose(
        actual, brute_force.logistic_probabilities(x, x > 0, ridge=1), atol=1e-9
    )
    assert 0 < actual.min() and actual.max() < 1


def test_sign_flip_approximates_exact_test_regardless_of_partitioning(spark):
    pair_diffs = {
        "mixed": [0.9, -0.2, 0.4, 0.1, 0.7, -0.3, 0.5, 0.0],
        "equal": [0.1] * 3,
        "none": [0.0] * 4,
        "single": [2.0],
    }
    rows = [
        (name, pair, diff)
        for name, values in pair_diffs.items()
        for pair, diff in enumerate(values)
    ]
    df = spark.createDataFrame(rows, "name string, pair int, gap double")
    results = (
        sign_flip_test(df.repartition(n), "pair", ["name"], "gap") for n in (1, 5)
    )
    single_partition_rows, multi_partition_rows = (
        collect_sorted_rows(result, "name", "p_value") for result in results
    )

    assert single_partition_rows == multi_partition_rows and len(
        single_partition_rows
    ) == len(pair_diffs)
    for name, p_value in single_partition_rows:
        totals = (
            np.array(list(product([-1, 1], repeat=len(pair_diffs[name]))))
            @ pair_diffs[name]
        )
        assert p_value == pytest.approx(
            np.mean(np.abs(totals) >= abs(sum(pair_diffs[name])) - 1e-9), abs=0.03
        )


def test_recovers_heterogeneous_effects_for_held_out_units_despite_confounding(spark):
    rng = np.random.default_rng(3)
    units = pd.DataFrame(
        rng.normal(size=(4_000, 3)), columns=["wealth", "jobs", "noise"]
    )
    units = units.assign(id=units.index, same=1.0)
    treated = rng.random(len(units)) < 1 / (1 + np.exp(-units.wealth))
    units["truth"] = 0.2 - 0.3 * units.jobs
    units["change"] = (
        units.wealth + treated * units.truth + rng.normal(0, 0.2, len(units))
    )
    units["arm"] = treated.astype("Int64").mask(units.id >= 3_000)
    units.loc[::7, "noise"] = None
    units_df = spark.createDataFrame(pa.Table.from_pandas(units))

    predictions_df = estimate_heterogeneous_effects(
        units_df, "id", "arm", "change", ["wealth", "jobs", "noise", "same"]
    )
    held_out = predictions_df.where("arm IS NULL").toPandas()
    assert len(held_out) == 1_000
    assert np.sqrt(np.mean((held_out.predicted_effect - held_out.truth) ** 2)) < 0.04
    assert np.sqrt(np.mean((held_out.predicted_change - held_out.wealth) ** 2)) < 0.1
    assert (
        estimate_heterogeneous_effects(
            units_df.where("arm = 1"), "id", "arm", "change", ["jobs"]
        )
        .dropna()
        .isEmpty()
    )
