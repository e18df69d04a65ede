"""Sample selection diagnostics: covariate balance and attrition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, sqrt, try_divide, var_samp, when

from panelspark.operators.matching import greedy_pairs
from panelspark.operators.panel import build_label_grid, union_by_name
from panelspark.plans.design import BUFFER_KM, MAIN_TREATMENT
from panelspark.plans.sample.geography import with_treated_neighbour
from panelspark.plans.sample.master import build_master
from panelspark.plans.sample.selection import (
    COVARIATES,
    MatchingSample,
    has_covariates,
    explode_pairs,
)
from panelspark.plans.workspace import Workspace
from panelspark.sources.scratch import cleans_up, materialize


@cleans_up
def covariate_balance(
    spark: SparkSession,
    source_dir: str,
    calipers: Sequence[float | None] = (0.25, 0.5, 1, None),
) -> DataFrame:
    """Compare the treated and control groups on each covariate, before matching and after matching with each caliper.

    ``smd`` is the standardized mean difference. It uses the treated group's pre-matching standard deviation so that
    stages are comparable. Undefined statistics are null.
    """
    sample = MatchingSample.select(build_master(Workspace(spark, source_dir)))
    stages = {
        "no_caliper" if caliper is None else f"caliper_{caliper:g}": caliper
        for caliper in calipers
    }
    units = union_by_name(
        sample.units(caliper).withColumn("stage", lit(stage))
        for stage, caliper in stages.items()
    )
    matched = (
        explode_pairs(greedy_pairs(units))
        .drop("pair_id")
        .join(sample.rows, ["treatment", "id_municipio"])
    )
    stage_samples = sample.rows.withColumn("stage", lit("before")).unionByName(matched)

    treated_value, control_value = (
        when(col("arm") == arm, col("value")) for arm in (1, 0)
    )
    moments = (
        stage_samples.unpivot(["stage", "arm"], list(COVARIATES), "covariate", "value")
        .groupBy("stage", "covariate")
        .agg(
            count(treated_value).alias("n_treated"),
            count(control_value).alias("n_control"),
            avg(treated_value).alias("mean_treated"),
            avg(control_value).alias("mean_control"),
            var_samp(treated_value).alias("variance_treated"),
            var_samp(control_value).alias("variance_control"),
        )
    )
    baseline_variance = F.max(when(col("stage") == "before", col("variance_treated")))
    baseline_stddev = sqrt(baseline_variance.over(Window.partitionBy("covariate")))
    return (
        build_label_grid(spark, stage=["before", *stages], covariate=COVARIATES)
        .join(moments, ["stage", "covariate"], "left")
        .fillna(0, ["n_treated", "n_control"])
        .withColumn(
            "smd",
            try_divide(col("mean_treated") - col("mean_control"), baseline_stddev),
        )
        .withColumn(
            "variance_ratio", try_divide("variance_treated", "variance_control")
        )
        .drop("variance_treated", "variance_control")
    )


@cleans_up
def sample_attrition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report municipality count and population by region, arm and first reason for exclusion from the matched sample."""
    master = build_master(Workspace(spark, source_dir))
    labelled = materialize(with_treated_neighbour(master, [MAIN_TREATMENT], BUFFER_KM))
    matched = explode_pairs(MatchingSample.outside_buffer(labelled).pairs())

    label = col(MAIN_TREATMENT)
    arm = when(label == 1, "treated").when(label == 0, "control").otherwise("none")
    selection_status = (
        when(col("intensidade_relativa").isNull(), "no_intensity")
        .when(label.isNull(), "unlabelled")
        .when(col("neighbour_km").isNotNull(), "buffered")
        .when(~has_covariates(), "no_covariates")
        .when(col("pair_id").isNull(), "unmatched")
        .otherwise("matched")
    )
    return (
        master.join(
            labelled.select("id_municipio", "neighbour_km"), "id_municipio", "left"
        )
        .join(matched, "id_municipio", "left")
        .groupBy("cod_regiao", arm.alias("arm"), selection_status.alias("fate"))
        .agg(count("*").alias("n_municipios"), F.sum("populacao").alias("populacao"))
    )
