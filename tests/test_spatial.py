"""Test spatial joins and connected components against brute-force reference implementations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from panelspark.operators.components import connected_components
from panelspark.operators.spatial import (
    count_within_radius,
    cluster_places,
    find_nearest_place,
    find_pairs_within_radius,
)
from tests import brute_force
from tests.support import collect_sorted_rows

BLOCK_SIZES = [10_000, 12]


@pytest.fixture(scope="module")
def places() -> pd.DataFrame:
    """Generate clusters at mid-latitude, the antimeridian and the pole, with a third of all places co-located."""
    rng = np.random.default_rng(1)
    longitude = [
        *rng.normal(-46, 0.5, 120),
        *(rng.normal(0, 0.4, 60) % 360 - 180),
        *rng.uniform(-180, 180, 40),
    ]
    latitude = [
        *rng.normal(-22, 0.5, 120),
        *rng.normal(60, 0.3, 60),
        *rng.uniform(89.5, 90, 40),
    ]
    coords_pdf = pd.DataFrame(
        {
            "longitude": [*longitude, *[-46.1] * 110],
            "latitude": [*latitude, *[-22.2] * 110],
        }
    )
    return coords_pdf.assign(
        id=rng.permutation(len(coords_pdf)), treated=rng.random(len(coords_pdf)) < 0.4
    ).sort_values("id")


def split_by_treatment(spark, places):
    return [
        spark.createDataFrame(
            places[places.treated == is_treated].drop(columns="treated")
        )
        for is_treated in (False, True)
    ]


@pytest.mark.parametrize("block_rows", BLOCK_SIZES)
def test_pairs_within_radius_match_brute_force(spark, places, block_rows):
    untreated_pdf = places[~places.treated]
    treated_pdf = places[places.treated]
    distances_km = brute_force.haversine_km(untreated_pdf, treated_pdf)
    row_idx, col_idx = np.nonzero(distances_km < 30)

    actual = (
        find_pairs_within_radius(*split_by_treatment(spark, places), 30, block_rows)
        .toPandas()
        .sort_values(["id", "other_id"])
    )
    assert list(zip(actual.id, actual.other_id)) == list(
        zip(untreated_pdf.id.iloc[row_idx], treated_pdf.id.iloc[col_idx])
    )
    np.testing.assert_allclose(actual.km, distances_km[row_idx, col_idx], atol=1e-8)
    assert actual.km.min() == 0


@pytest.mark.parametrize(
    ("radius", "block_rows"), [(30, 10_000), (30, 12), (25_000, 10_000)]
)
def test_count_within_radius_matches_brute_force(spark, places, radius, block_rows):
    untreated_pdf = places[~places.treated]
    counts = (
        brute_force.haversine_km(untreated_pdf, places[places.treated]) < radius
    ).sum(axis=1)
    expected = [
        (place_id, count) for place_id, count in zip(untreated_pdf.id, counts) if count
    ]
    assert (
        collect_sorted_rows(
            count_within_radius(*split_by_treatment(spark, places), radius, block_rows)
        )
        == expected
    )


@pytest.mark.parametrize("block_rows", BLOCK_SIZES)
def test_nearest_place_matches_brute_force(spark, places, block_rows):
    treated_pdf = places[places.treated]
    distances_km = brute_force.haversine_km(places[~places.treated], treated_pdf)

    actual = find_nearest_place(
        spark.createDataFrame(places), ~col("treated"), block_rows=block_rows
    )
    actual = actual.toPandas().sort_values("id")
    assert list(actual.nearest_id) == list(
        treated_pdf.id.iloc[distances_km.argmin(axis=1)]
    )
    np.testing.assert_allclose(actual.km, distances_km.min(axis=1), atol=1e-8)


def test_search_radius_is_exclusive_and_uses_equatorial_earth_radius(spark):
    rows = [
        ("treated", 0.0, 0.0),
        ("inside", 0.0, 0.26),
        ("just outside", 0.0, 0.2696),
        ("far", 0.0, 1.0),
    ]
    places_df = spark.createDataFrame(
        rows, "id string, longitude double, latitude double"
    )
    assert collect_sorted_rows(
        find_nearest_place(places_df, col("id") != "treated", within_km=30)
    ) == [("inside", "treated", pytest.approx(28.944, abs=1e-3))]


@pytest.mark.parametrize("limit", BLOCK_SIZES)
def test_cluster_places_matches_brute_force(spark, places, limit):
    row_idx, col_idx = np.nonzero(
        np.triu(brute_force.haversine_km(places, places) < 15)
    )
    clusters_pdf = cluster_places(
        spark.createDataFrame(places), 15, limit, limit
    ).toPandas()
    actual = {frozenset(members) for _, members in clusters_pdf.groupby("component").id}
    assert len(clusters_pdf) == len(places)
    assert actual == brute_force.components(
        list(zip(places.id.iloc[row_idx], places.id.iloc[col_idx]))
    )


@pytest.mark.parametrize("task_links", [10_000, 20, 0])
def test_connected_components_handles_long_chain_star_and_duplicate_edges(
    spark, task_links
):
    edges = (
        [(i, i + 1) for i in range(150)]
        + [(500, 500 + i) for i in range(1, 80)]
        + [(900, 901), (901, 900)] * 2
    )
    labels_pdf = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), task_links
    ).toPandas()
    assert labels_pdf.node.is_unique
    assert {
        frozenset(members) for _, members in labels_pdf.groupby("component").node
    } == brute_force.components(edges)
