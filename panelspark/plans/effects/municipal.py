"""Treatment effects on micro-firms across all municipalities, including unmatched ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count,
    explode,
    expm1,
    lit,
    log,
    log1p,
    nullifzero,
    sequence,
    sqrt,
    var_pop,
    when,
)

from panelspark.estimators.contrasts import difference_in_means
from panelspark.estimators.fixed_effects import fit_poisson_fixed_effects
from panelspark.estimators.group_time import (
    compute_cell_changes,
    estimate_cell_effects,
    build_unit_histories,
)
from panelspark.estimators.heterogeneity import estimate_heterogeneous_effects
from panelspark.functions.numeric import (
    constant,
    null_to_zero,
    divide_if_positive,
    total,
)
from panelspark.functions.sectors import SECTORS_AND_TOTAL, TOTAL
from panelspark.operators.bounded import collect_distinct_values
from panelspark.operators.panel import build_label_grid
from panelspark.operators.spatial import find_nearest_place
from panelspark.plans.design import COVARIATE_YEAR, QUANTILE_BINS, MAIN_TREATMENT
from panelspark.plans.effects.analysis import build_outcome_panel, compute_stock_changes
from panelspark.plans.employment.extracts import JOBS, sum_by_sector
from panelspark.plans.municipalities.homicides import clean_homicide_rates
from panelspark.plans.payments.adoption import build_cohorts, intensity_ranks
from panelspark.plans.sample.geography import has_location
from panelspark.plans.sample.master import build_master
from panelspark.plans.workspace import Workspace
from panelspark.sources.scratch import cleans_up, materialize, stores_result


@stores_result
def staggered_firm_effects(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the effect on log firm stock by sector, adoption cohort and year, using never-treated controls."""
    workspace = Workspace(spark, source_dir, output_dir)
    cohorts = materialize(
        build_cohorts(workspace).select("id_municipio", "ano_tratamento")
    )
    panel = build_outcome_panel(
        workspace, cohorts, with_jobs=False, only_with_firms=True
    )
    histories = build_unit_histories(
        panel, "id_municipio", "ano", "log_estoque", "ano_tratamento", by=["setor"]
    )
    effects = estimate_cell_effects(
        compute_cell_changes(
            histories, collect_distinct_values(cohorts, "ano_tratamento")
        ),
        by=["setor"],
    )
    return workspace.store(
        "staggered_firm_effects", effects.withColumnRenamed("period", "ano")
    )


@cleans_up
def poisson_entry_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate adoption's proportional effect on firm entries by sector, using Poisson to retain zero counts."""
    workspace = Workspace(spark, source_dir)
    cohorts = build_cohorts(workspace).select("id_municipio", "ano_tratamento")
    panel = build_outcome_panel(
        workspace, cohorts, with_jobs=False, only_with_firms=True
    )
    estimates = fit_poisson_fixed_effects(
        panel, "setor", "id_municipio", "ano", "ano_tratamento", "entradas"
    )
    report = (
        build_label_grid(spark, setor=SECTORS_AND_TOTAL)
        .join(estimates, "setor", "left")
        .fillna(0, ["n_units", "n_obs"])
    )
    return report.withColumn("pct_change", expm1("beta") * 100)


@cleans_up
def adoption_dose_response(
    spark: SparkSession, source_dir: str, cut: str = "quintil"
) -> DataFrame:
    """Compare pre- to post-launch firm growth in each higher early-adoption bin with the lowest bin.

    The main estimate uses only the top and bottom bins. If the effect is causal, it should increase across the
    intermediate bins.
    """
    workspace = Workspace(spark, source_dir)
    units = (
        intensity_ranks(spark, source_dir)
        .select("id_municipio", col(cut).alias("own_bin"))
        .dropna()
    )
    is_treated = col("own_bin") > 1
    comparison_bins = when(is_treated, array("own_bin")).otherwise(
        sequence(lit(2), lit(QUANTILE_BINS[cut]))
    )
    changes = compute_stock_changes(workspace, units).withColumn("treated", is_treated)
    return difference_in_means(
        changes.withColumn("bin", explode(comparison_bins)), ["setor", "bin"]
    )


@cleans_up
def spillover_rings(
    spark: SparkSession, source_dir: str, rings_km: Sequence[int] = (0, 15, 30, 60)
) -> DataFrame:
    """Summarize firm growth in control municipalities by distance to the nearest treated municipality.

    ``excess`` is a ring's growth minus that of the outermost ring. Spillovers would appear as excess in inner rings.
    """
    workspace = Workspace(spark, source_dir)
    labelled = build_master(workspace).filter(
        has_location() & col(MAIN_TREATMENT).isNotNull()
    )
    distances = find_nearest_place(
        labelled.withColumnRenamed("id_municipio", "id"), col(MAIN_TREATMENT) == 0
    )
    ring = array_max(
        F.filter(
            constant(list(rings_km), "array<int>"), lambda radius: radius <= col("km")
        )
    )
    controls = distances.select(col("id").alias("id_municipio"), ring.alias("ring_km"))

    ring_stats = (
        compute_stock_changes(workspace, controls, only_with_firms=True)
        .groupBy("setor", "ring_km")
        .agg(
            count("*").alias("n_municipios"),
            avg("change").alias("mean_change"),
            sqrt(var_pop("change") / count("*")).alias("se"),
        )
    )
    baseline = F.max(when(col("ring_km") == max(rings_km), col("mean_change"))).over(
        Window.partitionBy("setor")
    )
    return ring_stats.withColumn("excess", col("mean_change") - baseline)


def build_effect_features(
    master: DataFrame, job_records: DataFrame, homicide_rates: DataFrame
) -> DataFrame:
    """Build pre-launch covariates and employment features per municipality, treating zero-filled values as missing.

    Zero is a valid homicide rate, so that feature is read from its source table, where missing values are still null.
    """
    rates = (
        clean_homicide_rates(homicide_rates)
        .groupBy("id_municipio")
        .agg(F.max("taxa_homicidio").alias("rate"))
    )
    share_sectors = {
        "share_farming": "Agro",
        "share_industry": "Industria",
        "share_public": "Setor Publico",
    }
    employment = (
        sum_by_sector(job_records, COVARIATE_YEAR, COVARIATE_YEAR)
        .groupBy("id_municipio")
        .agg(
            F.sum(JOBS).alias("jobs"),
            *(
                divide_if_positive(
                    total(when(col("setor") == sector, col(JOBS))), F.sum(JOBS)
                ).alias(name)
                for name, sector in share_sectors.items()
            ),
        )
    )
    joined = master.join(employment, "id_municipio", "left").join(
        rates, "id_municipio", "left"
    )
    return joined.select(
        "id_municipio",
        nullifzero("idhm_e").alias("idhm_e"),
        nullifzero("densidade_tel").alias("densidade_tel"),
        log("populacao").alias("log_populacao"),
        log("pib_per_capita").alias("log_pib_per_capita"),
        log1p("rate").alias("log_homicidio"),
        log1p(divide_if_positive(null_to_zero("jobs") * 1000, col("populacao"))).alias(
            "log_jobs_per_thousand"
        ),
        *share_sectors,
    )


@cleans_up
def municipal_effect_model(
    spark: SparkSession, source_dir: str, treatment: str = MAIN_TREATMENT
) -> DataFrame:
    """Predict the effect of high adoption on each municipality's log micro-firm stock, for all sectors combined.

    The model is fitted on treated and control units using ``build_effect_features``, then scores every municipality
    in the master table. ``observed_change`` is null for municipalities missing from the municipality directory.
    """
    workspace = Workspace(spark, source_dir)
    master = build_master(workspace)
    features = build_effect_features(
        master, workspace.raw("job_records"), workspace.raw("homicide_rates")
    )
    changes = compute_stock_changes(workspace, master.select("id_municipio")).filter(
        col("setor") == TOTAL
    )
    units = materialize(
        master.select("id_municipio", "cod_regiao", treatment)
        .join(
            changes.select("id_municipio", col("change").alias("observed_change")),
            "id_municipio",
            "left",
        )
        .join(features, "id_municipio")
    )
    feature_cols = features.columns[1:]
    return estimate_heterogeneous_effects(
        units, "id_municipio", treatment, "observed_change", feature_cols
    ).drop(*feature_cols)
