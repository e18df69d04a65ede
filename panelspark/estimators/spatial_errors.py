"""Standard errors for a difference in means that are robust to spatial correlation (Conley, 1999)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    sort_array,
    sqrt,
    struct,
    when,
)

from panelspark.estimators.contrasts import group_means, influence, difference_in_means
from panelspark.functions.numeric import constant, null_to_zero
from panelspark.operators.spatial import find_pairs_within_radius
from panelspark.sources.scratch import materialize


def compute_spatial_standard_errors(
    changes: DataFrame,
    keys: Sequence[str],
    coordinates: DataFrame,
    cutoffs_km: Sequence[int],
) -> DataFrame:
    """Return ``n_close_pairs`` and ``se_spatial`` per ``cutoff_km``, with ``att`` and ``se`` from ``difference_in_means``.

    Every ``id`` must have one change per value of the low-cardinality ``keys``. Each pair of units closer than the
    cutoff adds the product of their influences to the variance, with a weight that decays linearly from 1 to 0 with
    distance (Bartlett kernel). Units missing from ``coordinates`` have no neighbours. ``se_spatial`` is null if the
    variance is negative. Units at the same location are pre-aggregated.
    """
    keys = list(keys)
    changes = materialize(changes)
    effects = materialize(difference_in_means(changes, keys, *group_means("change")))
    geocoded = (
        changes.join(effects, keys)
        .select("id", *keys, influence().alias("influence"))
        .join(coordinates, "id")
    )
    location_sums = materialize(
        geocoded.groupBy("longitude", "latitude", *keys).agg(
            F.min("id").alias("id"),
            count("*").alias("n"),
            F.sum("influence").alias("total"),
            F.sum(col("influence") * col("influence")).alias("squares"),
        )
    )
    totals = sort_array(collect_list(struct(*keys, "n", "total"))).alias("totals")
    locations = materialize(
        location_sums.groupBy("id", "longitude", "latitude").agg(totals)
    )
    cross_location_pairs = (
        find_pairs_within_radius(
            locations.drop("totals"), locations.drop("totals"), max(cutoffs_km)
        )
        .filter("id < other_id")
        .join(locations.select("id", "totals"), "id")
        .join(locations.selectExpr("id AS other_id", "totals AS others"), "other_id")
        .select("km", inline(arrays_zip("totals", "others")))
        .select(
            *(f"totals.{key}" for key in keys),
            "km",
            *(expr(f"totals.{x} * others.{x}") for x in ("n", "total")),
        )
    )
    same_location_pairs = location_sums.selectExpr(
        *keys,
        "0D km",
        "n * (n - 1) div 2 n_pairs",
        "(total * total - squares) / 2 product",
    )

    cutoff = explode(constant(list(cutoffs_km), "array<int>"))
    close_pairs = (
        same_location_pairs.union(cross_location_pairs)
        .withColumn("cutoff_km", cutoff)
        .filter("km < cutoff_km")
    )
    covariances = close_pairs.groupBy(*keys, "cutoff_km").agg(
        F.sum("n_pairs").alias("n_pairs"),
        expr("2 * sum((1 - km / cutoff_km) * product)").alias("covariance"),
    )
    variance = col("se") * col("se") + null_to_zero("covariance")
    spatial_cols = null_to_zero("n_pairs").alias("n_close_pairs"), when(
        variance >= 0, sqrt(variance)
    ).alias("se_spatial")
    result = effects.withColumn("cutoff_km", cutoff).join(
        covariances, [*keys, "cutoff_km"], "left"
    )
    return result.select(*keys, "cutoff_km", "att", "se", *spatial_cols)
