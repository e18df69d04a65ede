"""Check nearest-neighbour search and matching against brute force, in a single task and across many small blocks."""

import numpy as np
import pandas as pd
import pytest

from panelspark.errors import InvalidInputError
from panelspark.operators.assignment import optimal_pairs
from panelspark.operators.mahalanobis import compute_sample_moments
from panelspark.operators.matching import greedy_pairs
from panelspark.operators.neighbours import nearest
from panelspark.operators.points import Points, find_nearest_targets, squared_distances
from panelspark.session import overridden
from tests import brute_force
from tests.support import collect_sorted_rows

UNIT_SCHEMA = "stratum string, id string, seeker boolean, position array<double>, gauge array<double>"
SINGLE_TASK_ROWS = 10_000
FAST_ITERATION_SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.adaptive.enabled": "false",
}


def make_units(
    n: int, seed: int, caliper: float | None = None, shift: float = 0.5
) -> pd.DataFrame:
    """Generate four strata: skewed (a third at one point), a lattice with many ties, seekers only and targets only."""
    rng = np.random.default_rng(seed)
    stratum = rng.choice(
        ["hot", "lattice", "seekers only", "targets only"], n, p=[0.7, 0.24, 0.03, 0.03]
    )
    is_seeker = (stratum == "seekers only") | (
        (stratum != "targets only") & (rng.random(n) < 0.47)
    )
    positions = rng.normal(size=(n, 3)) + shift * is_seeker[:, None]
    positions[stratum == "lattice"] = positions[stratum == "lattice"].round()
    positions[(stratum == "hot") & (rng.random(n) < 1 / 3)] = 0.25
    caliper_coords = positions / caliper if caliper else positions[:, :0]
    ids = [f"{i:07d}" for i in rng.permutation(n)]
    return pd.DataFrame(
        {
            "stratum": stratum,
            "id": ids,
            "seeker": is_seeker,
            "position": positions.tolist(),
            "gauge": caliper_coords.tolist(),
        }
    )


def make_collinear_units(spark, *units):
    """Build 1-D units from (stratum, id, position) tuples. The ID prefix is "t" for seekers and "u" for targets."""
    return spark.createDataFrame(
        [(stratum, unit_id, unit_id < "u", [x], []) for stratum, unit_id, x in units],
        UNIT_SCHEMA,
    )


@pytest.mark.parametrize("block_rows", [SINGLE_TASK_ROWS, 40])
@pytest.mark.parametrize(
    ("k", "caliper", "within"),
    [(1, None, np.inf), (5, None, np.inf), (3, 0.4, np.inf), (2, None, 0.5)],
)
def test_nearest_matches_brute_force(spark, block_rows, k, caliper, within):
    units_pdf = make_units(500, seed=k, caliper=caliper)
    edges_pdf = brute_force.all_edges(units_pdf)
    expected = edges_pdf[edges_pdf.distance < within].groupby("seeker_id").head(k)

    actual = nearest(
        spark.createDataFrame(units_pdf, UNIT_SCHEMA), k, within, block_rows=block_rows
    ).toPandas()
    actual = actual.sort_values(["seeker_id", "place"])
    assert list(zip(actual.seeker_id, actual.target_id)) == list(
        zip(expected.seeker_id, expected.target_id)
    )
    np.testing.assert_allclose(actual.distance, expected.distance, atol=1e-11)


def test_approximate_nearest_is_within_tolerance_for_every_row(spark):
    units_pdf = make_units(600, seed=7)
    edges_pdf = brute_force.all_edges(units_pdf)
    actual = nearest(
        spark.createDataFrame(units_pdf, UNIT_SCHEMA), tolerance=0.5, block_rows=20
    ).toPandas()

    min_distances = edges_pdf.groupby("seeker_id").distance.min()
    actual = actual.merge(
        edges_pdf, on=["seeker_id", "target_id"], suffixes=("", "_true")
    ).set_index("seeker_id")
    assert sorted(actual.index) == sorted(min_distances.index)
    np.testing.assert_allclose(actual.distance, actual.distance_true, atol=1e-11)
    assert (actual.distance[min_distances.index] <= 1.5 * min_distances + 1e-9).all()


def test_greedy_pairs_are_assigned_in_id_order_within_strata(spark):
    seekers = [("a", "t1", 1.0), ("a", "t2", 1.4), ("a", "t3", 9.0)]
    units_df = make_collinear_units(
        spark, *seekers, ("a", "u1", 1.5), ("a", "u2", 0.0), ("b", "u3", 9.0)
    )
    assert collect_sorted_rows(greedy_pairs(units_df)) == [
        ("a", "t1", "u1", 0.5),
        ("a", "t2", "u2", 1.4),
    ]


def test_tie_breaking_ignores_floating_point_error(spark):
    units_df = make_collinear_units(
        spark, ("a", "t1", 0.2), ("a", "u1", 0.1), ("a", "u2", 0.3)
    )
    assert collect_sorted_rows(greedy_pairs(units_df), "target_id") == [("u1",)]


@pytest.mark.parametrize("task_rows", [SINGLE_TASK_ROWS, 40])
@pytest.mark.parametrize("caliper", [None, 0.6])
def test_greedy_pairs_match_brute_force(spark, task_rows, caliper):
    units_pdf = make_units(420, seed=11, caliper=caliper, shift=1.0)
    pairs_df = greedy_pairs(spark.createDataFrame(units_pdf, UNIT_SCHEMA), task_rows)
    assert collect_sorted_rows(
        pairs_df, "seeker_id", "target_id"
    ) == brute_force.greedy_match(brute_force.all_edges(units_pdf))


@pytest.mark.parametrize("task_rows", [SINGLE_TASK_ROWS, 120])
def test_optimal_pairs_are_within_one_percent_of_optimum(spark, task_rows):
    units_pdf = make_units(900, seed=3)
    with overridden(spark, FAST_ITERATION_SETTINGS):
        pairs_pdf = optimal_pairs(
            spark.createDataFrame(units_pdf, UNIT_SCHEMA), task_rows
        ).toPandas()

    assert pairs_pdf.seeker_id.is_unique and pairs_pdf.target_id.is_unique
    assert set(pairs_pdf.stratum) == {"hot", "lattice"}
    for stratum, stratum_pairs in pairs_pdf.groupby("stratum"):
        stratum_units = units_pdf[units_pdf.stratum == stratum]
        side_positions = (
            np.array(stratum_units[stratum_units.seeker == is_seeker].position.tolist())
            for is_seeker in (True, False)
        )
        cost = brute_force.distance_matrix(*side_positions)
        assert len(stratum_pairs) == min(cost.shape)
        assert stratum_pairs.distance.sum() <= 1.01 * brute_force.min_assignment_cost(
            cost
        )


def test_optimal_pairs_meet_cost_bound_across_sixteen_partitions(spark):
    positions = np.random.default_rng(0).normal(size=(1_600, 5))
    rows = [
        ("a", f"{i:04d}", i < 800, point, [])
        for i, point in enumerate(positions.tolist())
    ]

    with overridden(spark, FAST_ITERATION_SETTINGS):
        pairs_pdf = optimal_pairs(
            spark.createDataFrame(rows, UNIT_SCHEMA), task_rows=50
        ).toPandas()
    cost = brute_force.distance_matrix(positions[:800], positions[800:])
    assert pairs_pdf.seeker_id.nunique() == pairs_pdf.target_id.nunique() == 800
    np.testing.assert_allclose(
        pairs_pdf.distance,
        cost[pairs_pdf.seeker_id.astype(int), pairs_pdf.target_id.astype(int) - 800],
    )
    assert pairs_pdf.distance.sum() <= 1.01 * brute_force.min_assignment_cost(cost)


def test_caliper_prunes_most_distance_computations(monkeypatch):
    positions = np.random.default_rng(0).normal(size=(8_000, 5))
    distance_counts = []

    def squared_distances_spy(seekers, targets):
        distance_counts.append(len(seekers) * len(targets))
        return squared_distances(seekers, targets)

    monkeypatch.setattr(
        "panelspark.operators.points.squared_distances", squared_distances_spy
    )
    find_nearest_targets(
        *(Points(coords, coords / 0.25) for coords in np.split(positions, 2)), k=16
    )
    assert 0 < sum(distance_counts) < 0.1 * 4_000**2


def test_optimal_pairs_between_tight_clusters_of_unequal_size(spark):
    rng = np.random.default_rng(4)
    positions = rng.normal(size=(6, 3))[rng.integers(0, 6, 400)] + rng.normal(
        0, 1e-6, (400, 3)
    )
    rows = [
        ("a", str(i), i < 200, point, []) for i, point in enumerate(positions.tolist())
    ]

    pairs_pdf = optimal_pairs(spark.createDataFrame(rows, UNIT_SCHEMA)).toPandas()
    cost = brute_force.distance_matrix(positions[:200], positions[200:])
    assert len(
        pairs_pdf
    ) == 200 and pairs_pdf.distance.sum() <= 1.01 * brute_force.min_assignment_cost(
        cost
    )


def test_optimal_pairs_ignore_row_order_and_floating_point_error(spark):
    units_pdf = make_units(900, seed=5)
    noise = np.random.default_rng(0).normal(0, 1e-15, (len(units_pdf), 3))
    noisy_pdf = units_pdf.assign(
        position=(units_pdf.position.tolist() + noise).tolist()
    ).iloc[::-1]
    pairs_df, noisy_pairs_df = (
        optimal_pairs(spark.createDataFrame(pdf, UNIT_SCHEMA))
        for pdf in (units_pdf, noisy_pdf)
    )
    assert collect_sorted_rows(
        pairs_df, "seeker_id", "target_id"
    ) == collect_sorted_rows(noisy_pairs_df, "seeker_id", "target_id")


def test_optimal_pairs_find_zero_cost_assignment(spark):
    exact_matches = [
        ("a", f"{prefix}{i}", float(i % 3)) for prefix in "tu" for i in range(9)
    ]
    units_df = make_collinear_units(spark, *exact_matches, ("a", "u9", 0.001))
    assert collect_sorted_rows(optimal_pairs(units_df), "distance") == [(0.0,)] * 9


@pytest.mark.parametrize("pair_up", [nearest, greedy_pairs, optimal_pairs])
@pytest.mark.parametrize("names", [[], ["t1", "t2", "t3"], ["u1", "u2", "u3"]])
def test_empty_side_yields_no_pairs_even_if_other_side_exceeds_row_limit(
    spark, pair_up, names
):
    limit_kwargs = {"block_rows" if pair_up is nearest else "task_rows": 2}
    assert pair_up(
        make_collinear_units(spark, *[("a", name, 1.0) for name in names]),
        **limit_kwargs,
    ).isEmpty()


@pytest.mark.parametrize(
    "degenerate",
    ["no", "constant", "collinear", "constant within groups", "tiny scale"],
)
def test_whitened_positions_yield_mahalanobis_distances(spark, degenerate):
    rng = np.random.default_rng(5)
    treated = np.arange(30) < 12
    x = rng.normal(size=(30, 3)) @ rng.normal(size=(3, 3)) + treated[:, None]
    degenerate_columns = {
        "constant": 0.7,
        "collinear": x[:, 0] - 2 * x[:, 1],
        "constant within groups": treated * 1.0,
    }
    x[:, 2] = degenerate_columns.get(degenerate, x[:, 2])
    expected = brute_force.whiten_covariates(x, treated)
    if degenerate == "tiny scale":
        x[:, 2] *= 1e-9

    sample_df = spark.createDataFrame(
        pd.DataFrame(x, columns=list("abc")).assign(
            treated=treated, sample=0, id=range(30)
        )
    )
    moments = compute_sample_moments(sample_df, "sample", "treated", list("abc"))[0]
    positions = np.array(
        [row[0] for row in sample_df.orderBy("id").select(moments.position()).collect()]
    )
    np.testing.assert_allclose(
        brute_force.distance_matrix(positions, positions),
        brute_force.distance_matrix(expected, expected),
        atol=1e-6,
    )
    np.testing.assert_allclose(moments.deviation, x.std(axis=0, ddof=1), atol=1e-12)


def test_calipers_apply_to_all_or_named_covariates(spark):
    rows = [(0, 1, 0.0, 5.0), (0, 0, 2.0, 7.0), (0, 0, 4.0, 9.0)]
    sample_df = spark.createDataFrame(rows, "s int, g int, a double, b double")
    moments = compute_sample_moments(sample_df, "s", "g", ["a", "b"])[0]

    assert collect_sorted_rows(sample_df.select(moments.gauge(0.5))) == [
        ([-2, -2],),
        ([0, 0],),
        ([2, 2],),
    ]
    assert collect_sorted_rows(sample_df.select(moments.gauge({"b": 0.25}))) == [
        ([0, -4],),
        ([0, 0],),
        ([0, 4],),
    ]
    with pytest.raises(InvalidInputError, match="'c'"):
        moments.gauge({"c": 1})
