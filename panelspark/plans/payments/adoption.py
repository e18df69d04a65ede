"""Treatment assignment for municipalities, by early instant payment intensity or by adoption date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    inline,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from panelspark.functions.numeric import clip, null_to_zero
from panelspark.functions.parsing import id_from_text
from panelspark.functions.periods import extract_year
from panelspark.operators.ranking import outer_bin_label, quantile_bin, rank_rows
from panelspark.plans.design import QUANTILE_BINS, EARLY_MONTHS, POPULATION_YEAR
from panelspark.plans.payments.months import (
    aggregate_earliest_months,
    filter_identified_fetches,
    get_latest_versions,
)
from panelspark.plans.workspace import Workspace
from panelspark.sources.scratch import cleans_up, stores_result

# Minimum payments per capita in a single month for a municipality to count as an adopter.
ADOPTION_THRESHOLD = 10

NAME_COLUMNS = ("municipio", "estado")


def get_population_for_year(
    population: DataFrame, year: int = POPULATION_YEAR
) -> DataFrame:
    """Return the population per normalized ID for ``year``, taking the maximum if several codes map to one ID."""
    return (
        population.filter(col("ano") == year)
        .groupBy(id_from_text(col("id_municipio")).alias("id_municipio"))
        .agg(F.max("populacao").cast("double").alias("populacao"))
    )


def compute_intensity(
    fetches: DataFrame, population: DataFrame, n_months: int = EARLY_MONTHS
) -> DataFrame:
    """Compute mean monthly payments, absolute and per capita, over each municipality's first reported months.

    The per capita ratio is capped at 1, and is also 1 if there are payments but the population is zero. Any
    ``NAME_COLUMNS`` present in ``fetches`` are aggregated with ``min``.
    """
    name_aggs = [
        F.min(name).alias(name) for name in NAME_COLUMNS if name in fetches.columns
    ]
    early_payments = aggregate_earliest_months(
        get_latest_versions(filter_identified_fetches(fetches), *name_aggs),
        n_months,
        *name_aggs,
    ).drop("months")
    payments = col("intensidade_bruta")
    residents = col("populacao")
    ratio = when((residents == 0) & (payments > 0), 1.0).otherwise(
        clip(try_divide(payments, residents), upper=1.0)
    )
    return early_payments.join(
        get_population_for_year(population), "id_municipio"
    ).withColumn("intensidade_relativa", ratio)


def rank_intensity(intensity: DataFrame) -> DataFrame:
    """Add the exact ``rank_no`` and a bin per quantile cut. Ties, common at the cap, are broken by ascending ID."""
    ranked, n_rows = rank_rows(
        intensity, ["intensidade_relativa", "id_municipio"], "rank_no"
    )
    return ranked.withColumns(
        {
            cut: quantile_bin(col("rank_no"), n_rows, n_bins)
            for cut, n_bins in QUANTILE_BINS.items()
        }
    )


def assign_treatment(fetches: DataFrame, population: DataFrame) -> DataFrame:
    """Return each municipality's intensity and a label per quantile cut: 0 in the bottom bin and 1 in the top bin."""
    labels = {
        f"treat_{cut}": outer_bin_label(col(cut), n_bins)
        for cut, n_bins in QUANTILE_BINS.items()
    }
    return (
        rank_intensity(compute_intensity(fetches, population))
        .withColumns(labels)
        .drop("rank_no", *QUANTILE_BINS)
    )


def build_cohorts(
    workspace: Workspace, threshold: float = ADOPTION_THRESHOLD
) -> DataFrame:
    """Return the adoption month and year of each populated municipality. The year is 0 if it never adopts."""
    population = get_population_for_year(workspace.raw("municipal_population")).filter(
        col("populacao") > 0
    )
    meets_threshold = col("qt_pagadorpf") >= col("populacao") * threshold
    return (
        get_latest_versions(filter_identified_fetches(workspace.raw("payment_months")))
        .join(population, "id_municipio")
        .groupBy("id_municipio")
        .agg(F.min(when(meets_threshold, col("anomes"))).alias("mes_adocao"))
        .withColumn("ano_tratamento", null_to_zero(extract_year(col("mes_adocao"))))
    )


def store_adoption_treatment(
    workspace: Workspace, population: DataFrame | None = None
) -> DataFrame:
    """Pipeline stage: write the treatment labels. ``population`` defaults to the stored population table."""
    population = (
        workspace.stored("population_table") if population is None else population
    )
    labelled = assign_treatment(workspace.raw("payment_months"), population)
    return workspace.store(
        "adoption_treatment", labelled, max_intensity=F.max("intensidade_relativa")
    )


@stores_result
def adoption_treatment(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label the bottom and top terciles, quartiles and quintiles of early payments per capita as control and treated."""
    workspace = Workspace(spark, source_dir, output_dir)
    return store_adoption_treatment(workspace, workspace.raw("municipal_population"))


@cleans_up
def intensity_ranks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each municipality's exact adoption intensity rank, tercile, quartile and quintile."""
    ranked = rank_intensity(_build_raw_intensity(Workspace(spark, source_dir)))
    return ranked.select(
        "id_municipio", "intensidade_relativa", "rank_no", *QUANTILE_BINS
    )


def approx_treatment_cutoffs(
    spark: SparkSession, source_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Estimate each cut's control and treated intensity cutoffs with a quantile sketch instead of a full ranking.

    The relative rank error of each cutoff is at most ``1 / accuracy``.
    """
    targets = [
        (k, side, quantile)
        for k in QUANTILE_BINS.values()
        for side, quantile in (("control", 1 / k), ("treated", 1 - 1 / k))
    ]
    sketch = _build_raw_intensity(Workspace(spark, source_dir)).agg(
        count("intensidade_relativa").alias("n_municipios"),
        percentile_approx(
            "intensidade_relativa", [quantile for _, _, quantile in targets], accuracy
        ).alias("cutoffs"),
    )
    cutoff_structs = [
        struct(
            lit(k).alias("k"),
            lit(side).alias("side"),
            "n_municipios",
            get("cutoffs", i).alias("cutoff"),
        )
        for i, (k, side, _) in enumerate(targets)
    ]
    return sketch.filter(col("n_municipios") > 0).select(inline(array(*cutoff_structs)))


def adoption_cohorts(
    spark: SparkSession, source_dir: str, threshold: float = ADOPTION_THRESHOLD
) -> DataFrame:
    """Return the month and year in which each municipality first reached ``threshold`` monthly payments per capita."""
    return build_cohorts(Workspace(spark, source_dir), threshold)


def _build_raw_intensity(workspace: Workspace) -> DataFrame:
    return compute_intensity(
        workspace.raw("payment_months").drop(*NAME_COLUMNS),
        workspace.raw("municipal_population"),
    )
