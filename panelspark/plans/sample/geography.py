"""Distances and spatial buffers between control and treated municipalities, to account for treatment spillover."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    substring_index,
    try_divide,
)

from panelspark.errors import InvalidInputError
from panelspark.functions.numeric import constant, to_indicator
from panelspark.functions.parsing import extract_region
from panelspark.operators.panel import build_label_grid
from panelspark.operators.spatial import (
    count_within_radius,
    cluster_places,
    find_nearest_place,
    find_pairs_within_radius,
)
from panelspark.plans.design import BUFFER_KM, QUANTILE_BINS, MAIN_TREATMENT
from panelspark.plans.sample.master import build_master
from panelspark.plans.workspace import Workspace
from panelspark.sources.scratch import cleans_up, materialize

_PLACE_COLUMNS = ("id", "longitude", "latitude")


def has_location() -> Column:
    """Return a predicate that is false at (0, 0), the master table's placeholder for missing coordinates."""
    return (col("longitude") != 0) | (col("latitude") != 0)


def with_treated_neighbour(
    master: DataFrame, treatment_cols: Sequence[str], radius_km: float
) -> DataFrame:
    """Unpivot to one row per ``treatment`` and labelled municipality, with the label as ``arm``.

    ``neighbour_km`` is a control's distance to the nearest treated municipality in any region, if strictly less than
    ``radius_km``. It is null for all other rows, which are the rows that a buffer of that radius retains.
    """
    if missing_cols := sorted(set(treatment_cols) - set(master.columns)):
        raise InvalidInputError(
            f"The master file has no treatment column {', '.join(missing_cols)}"
        )
    labels = [
        struct(lit(column).alias("treatment"), col(column).alias("arm"))
        for column in treatment_cols
    ]
    labelled = master.select("*", inline(array(*labels))).filter(col("arm").isNotNull())
    nearest_treated = find_nearest_place(
        _to_places(labelled), col("arm") == 0, ["treatment"], radius_km
    )
    distances = nearest_treated.select(
        "treatment", col("id").alias("id_municipio"), col("km").alias("neighbour_km")
    )
    return labelled.join(distances, ["treatment", "id_municipio"], "left")


@cleans_up
def spatial_buffer(
    spark: SparkSession,
    source_dir: str,
    treatment: str = MAIN_TREATMENT,
    radius_km: float = BUFFER_KM,
) -> DataFrame:
    """Return all treated municipalities and the controls that are at least ``radius_km`` from every one of them."""
    labelled = with_treated_neighbour(
        build_master(Workspace(spark, source_dir)), [treatment], radius_km
    )
    eligible = labelled.filter(col("neighbour_km").isNull())
    return eligible.select(
        "id_municipio", treatment, "cod_regiao", "longitude", "latitude"
    )


@cleans_up
def buffer_sensitivity(
    spark: SparkSession,
    source_dir: str,
    radii_km: Sequence[int] = (10, 20, 30, 50, 100),
) -> DataFrame:
    """Count the controls that the buffer removes per treatment cut and radius, using one nearest-neighbour search."""
    treatment_cols = [f"treat_{cut}" for cut in QUANTILE_BINS]
    labelled = with_treated_neighbour(
        build_master(Workspace(spark, source_dir)), treatment_cols, max(radii_km)
    )
    counts = (
        labelled.withColumn(
            "radius_km", explode(constant(list(radii_km), "array<int>"))
        )
        .groupBy(substring_index("treatment", "_", -1).alias("cut"), "radius_km")
        .agg(
            count_if(col("arm") == 1).alias("n_treated"),
            count_if(col("arm") == 0).alias("n_control"),
            count_if(col("neighbour_km") < col("radius_km")).alias("n_removed"),
        )
    )
    report = (
        build_label_grid(spark, cut=list(QUANTILE_BINS), radius_km=radii_km)
        .join(counts, ["cut", "radius_km"], "left")
        .fillna(0)
    )
    return report.withColumn("share_removed", try_divide("n_removed", "n_control"))


@cleans_up
def treated_control_close_pairs(
    spark: SparkSession,
    source_dir: str,
    treatment: str = MAIN_TREATMENT,
    radius_km: float = BUFFER_KM,
) -> DataFrame:
    """Return all treated-control pairs with known coordinates that are less than ``radius_km`` apart."""
    geocoded = _to_places(
        build_master(Workspace(spark, source_dir)).filter(has_location())
    )
    treated, controls = (
        geocoded.filter(col(treatment) == arm).select(*_PLACE_COLUMNS) for arm in (1, 0)
    )
    pairs = find_pairs_within_radius(treated, controls, radius_km).toDF(
        "treated_id", "control_id", "km"
    )
    return pairs.withColumn(
        "same_region",
        to_indicator(extract_region("treated_id") == extract_region("control_id")),
    )


@cleans_up
def nearest_treated_distance(
    spark: SparkSession,
    source_dir: str,
    treatment: str = MAIN_TREATMENT,
    radius_km: float = BUFFER_KM,
) -> DataFrame:
    """Measure each untreated municipality's exposure to treatment.

    Returns the nearest treated municipality at any distance and the number of treated ones within ``radius_km``.
    """
    geocoded = _to_places(
        build_master(Workspace(spark, source_dir)).filter(has_location())
    )
    is_treated = col(treatment).eqNullSafe(1)
    untreated = geocoded.filter(~is_treated)
    counts = count_within_radius(
        untreated.select(*_PLACE_COLUMNS),
        geocoded.filter(is_treated).select(*_PLACE_COLUMNS),
        radius_km,
    )
    return (
        untreated.select("id", treatment)
        .join(find_nearest_place(geocoded, ~is_treated), "id", "left")
        .join(counts, "id", "left")
        .fillna(0, ["n_close"])
        .withColumnsRenamed(
            {
                "id": "id_municipio",
                "nearest_id": "treated_id",
                "n_close": "n_treated_close",
            }
        )
    )


@cleans_up
def treated_spatial_clusters(
    spark: SparkSession,
    source_dir: str,
    treatment: str = MAIN_TREATMENT,
    radius_km: float = BUFFER_KM,
) -> DataFrame:
    """Cluster treated municipalities into contiguous areas to show how many independent areas there are.

    ``cluster_id`` is the minimum municipality ID in the cluster. A municipality without coordinates forms a singleton.
    """
    master = build_master(Workspace(spark, source_dir))
    treated = _to_places(master.filter(col(treatment) == 1)).select(
        *_PLACE_COLUMNS, "populacao"
    )
    singletons = treated.filter(~has_location()).withColumn("component", col("id"))
    members = materialize(
        cluster_places(treated.filter(has_location()), radius_km).unionByName(
            singletons
        )
    )
    cluster_stats = members.groupBy("component").agg(
        F.min("id").alias("cluster_id"),
        count("*").alias("cluster_size"),
        F.sum("populacao").alias("cluster_populacao"),
    )
    # Materialize the aggregates so that Spark can broadcast them or split a very large cluster's skewed partition.
    clustered = members.join(materialize(cluster_stats), "component")
    return clustered.select(
        col("id").alias("id_municipio"),
        "cluster_id",
        "cluster_size",
        "cluster_populacao",
    )


def _to_places(master: DataFrame) -> DataFrame:
    return master.withColumnRenamed("id_municipio", "id")
