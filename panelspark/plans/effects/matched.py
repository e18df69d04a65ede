"""Matched-sample difference-in-differences (DiD) estimates of the effect of high adoption, with robustness checks.

Each estimate compares treated and control municipalities on the change in a log outcome. Because the panel is
balanced, this equals the two-way fixed-effects coefficient.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    map_from_arrays,
    struct,
    when,
)

from panelspark.estimators.contrasts import (
    compute_pre_post_changes,
    group_means,
    difference_in_means,
    add_confidence_interval,
)
from panelspark.estimators.resampling import sign_flip_test
from panelspark.estimators.spatial_errors import compute_spatial_standard_errors
from panelspark.functions.numeric import constant, null_to_zero
from panelspark.operators.ranking import exact_median
from panelspark.plans.design import (
    COVARIATE_YEAR,
    QUANTILE_BINS,
    FIRST_POST_YEAR,
    LAUNCH_MONTH,
)
from panelspark.plans.effects.analysis import (
    is_after_launch,
    build_outcome_panel,
    compute_stock_changes,
)
from panelspark.plans.employment.extracts import JOBS, sum_by_sector
from panelspark.plans.sample.geography import has_location
from panelspark.plans.sample.master import build_master
from panelspark.plans.sample.selection import (
    MatchingSample,
    flag_matches,
    explode_pairs,
)
from panelspark.plans.workspace import Workspace
from panelspark.sources.scratch import cleans_up, materialize, stores_result

OUTCOMES = {"firms": "log_estoque", "jobs": "log_vinculos"}


def get_matched_units(master: DataFrame) -> DataFrame:
    """Return the matched municipalities with their ``pair_id`` and ``treated`` flag."""
    members = explode_pairs(MatchingSample.select(master).pairs())
    return members.select(
        "id_municipio",
        "pair_id",
        (col("id_municipio") == col("pair_id")).alias("treated"),
    )


@stores_result
def matched_did_by_sector(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the main effects on micro-firm stock and formal jobs by sector, with 95% confidence intervals."""
    workspace = Workspace(spark, source_dir, output_dir)
    changes = _compute_launch_changes(workspace, build_master(workspace))
    return workspace.store(
        "matched_did_by_sector",
        add_confidence_interval(difference_in_means(changes, ["outcome", "setor"])),
    )


@cleans_up
def matched_did_spatial_errors(
    spark: SparkSession, source_dir: str, cutoffs_km: Sequence[int] = (30, 100, 200)
) -> DataFrame:
    """Estimate the main effects with standard errors and 95% confidence intervals robust to spatial correlation."""
    workspace = Workspace(spark, source_dir)
    master = build_master(workspace)
    changes = _compute_launch_changes(workspace, master).withColumnRenamed(
        "id_municipio", "id"
    )
    locations = master.filter(has_location()).select(
        col("id_municipio").alias("id"), "longitude", "latitude"
    )
    return add_confidence_interval(
        compute_spatial_standard_errors(
            changes, ["outcome", "setor"], locations, cutoffs_km
        ),
        error="se_spatial",
    )


@stores_result
def matched_event_study(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute yearly treated and control means and their difference relative to the last pre-treatment year.

    Pre-treatment differences near zero support parallel trends; later differences show the effect over time.
    """
    workspace = Workspace(spark, source_dir, output_dir)
    base_year_value = when(col("ano") == FIRST_POST_YEAR - 1, col("value"))
    baseline = F.max(base_year_value).over(
        Window.partitionBy("id_municipio", "setor", "outcome")
    )
    changes = _build_long_outcome_panel(workspace, build_master(workspace)).withColumn(
        "change", col("value") - baseline
    )
    event_time = (col("ano") - FIRST_POST_YEAR).alias("event_time")
    estimates = difference_in_means(
        changes, ["outcome", "setor", "ano"], event_time, *group_means("value")
    )
    return workspace.store("matched_event_study", estimates)


@cleans_up
def placebo_launch_years(
    spark: SparkSession,
    source_dir: str,
    placebo_years: Sequence[int] = (2017, 2018, 2019),
) -> DataFrame:
    """Estimate placebo launch effects on firm stock, using only years before the actual launch year."""
    workspace = Workspace(spark, source_dir)
    panel = (
        build_outcome_panel(
            workspace,
            get_matched_units(build_master(workspace)).drop("pair_id"),
            with_jobs=False,
        )
        .filter(col("ano") < LAUNCH_MONTH // 100)
        .withColumn(
            "placebo_year", explode(constant(list(placebo_years), "array<int>"))
        )
    )
    series_keys = ["id_municipio", "treated", "placebo_year", "setor"]
    changes = compute_pre_post_changes(
        panel, series_keys, "log_estoque", col("ano") >= col("placebo_year")
    )
    return difference_in_means(changes, ["placebo_year", "setor"])


@cleans_up
def did_by_formal_employment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the effect on firm stock, stratified by a median split of formal jobs per resident."""
    workspace = Workspace(spark, source_dir)
    master = build_master(workspace)
    jobs = sum_by_sector(workspace.raw("job_records"), COVARIATE_YEAR, COVARIATE_YEAR)
    units = materialize(
        get_matched_units(master)
        .join(workspace.raw("municipalities"), "id_municipio", "left_semi")
        .join(master, "id_municipio")
        .join(
            jobs.groupBy("id_municipio").agg(F.sum(JOBS).alias("jobs")),
            "id_municipio",
            "left",
        )
        .select(
            "id_municipio",
            "treated",
            (null_to_zero("jobs") / col("populacao")).alias("job_rate"),
        )
    )
    is_above_median = col("job_rate") > lit(
        exact_median(units, "job_rate", "id_municipio")
    )
    strata = units.select(
        "id_municipio",
        "treated",
        when(is_above_median, "high").otherwise("low").alias("stratum"),
    )
    return difference_in_means(
        compute_stock_changes(workspace, strata), ["stratum", "setor"]
    )


@cleans_up
def treatment_cut_sensitivity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the effect on firm stock for each treatment cutoff, in its matched and full labelled samples."""
    workspace = Workspace(spark, source_dir)
    treatment_cols = [f"treat_{cut}" for cut in QUANTILE_BINS]
    labelled = flag_matches(build_master(workspace), treatment_cols).dropna(
        "all", subset=treatment_cols
    )
    units = labelled.select(
        "id_municipio", *treatment_cols, *(f"keep_match_{cut}" for cut in QUANTILE_BINS)
    )

    sample_structs = [
        struct(
            lit(cut).alias("cut"),
            lit(design).alias("design"),
            when(in_sample, col(f"treat_{cut}") == 1).alias("treated"),
        )
        for cut in QUANTILE_BINS
        for design, in_sample in (
            ("unmatched", lit(True)),
            ("matched", col(f"keep_match_{cut}") == 1),
        )
    ]
    changes = compute_stock_changes(workspace, units).select(
        "setor", "change", inline(array(*sample_structs))
    )
    return difference_in_means(changes, ["cut", "design", "setor"])


@cleans_up
def matched_permutation_test(
    spark: SparkSession, source_dir: str, draws: int = 8_192, seed: int = 0
) -> DataFrame:
    """Compute each sector's mean within-pair difference and its p-value from permuting treatment within pairs."""
    workspace = Workspace(spark, source_dir)
    treated, control = (
        F.max(when(col("treated") == arm, col("change"))) for arm in (True, False)
    )
    changes = compute_stock_changes(
        workspace, get_matched_units(build_master(workspace))
    )
    pair_diffs = (
        changes.groupBy("pair_id", "setor")
        .agg((treated - control).alias("gap"))
        .dropna()
    )
    return sign_flip_test(pair_diffs, "pair_id", ["setor"], "gap", draws, seed)


def _compute_launch_changes(workspace: Workspace, master: DataFrame) -> DataFrame:
    series_keys = ["id_municipio", "treated", "outcome", "setor"]
    return compute_pre_post_changes(
        _build_long_outcome_panel(workspace, master),
        series_keys,
        "value",
        is_after_launch(),
    )


def _build_long_outcome_panel(workspace: Workspace, master: DataFrame) -> DataFrame:
    """Build the matched panel in long format, with one row per ``outcome`` and the log outcome in ``value``."""
    panel = build_outcome_panel(workspace, get_matched_units(master).drop("pair_id"))
    outcome_map = map_from_arrays(lit(list(OUTCOMES)), array(*OUTCOMES.values()))
    return panel.select(
        "id_municipio",
        "treated",
        "setor",
        "ano",
        explode(outcome_map).alias("outcome", "value"),
    )
