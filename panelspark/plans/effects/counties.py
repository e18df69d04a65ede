"""Estimation jobs for the county panel, a staggered adoption design with log employment as the outcome."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, size, when

from panelspark.estimators.contrasts import add_confidence_interval
from panelspark.estimators.fixed_effects import (
    goodman_bacon_decomposition,
    fit_two_way_fixed_effects,
)
from panelspark.estimators.group_time import (
    compute_cell_changes,
    estimate_cell_effects,
    compute_cohort_sizes,
    estimate_doubly_robust_effects,
    repartition_histories,
    summarize_effects,
    build_unit_histories,
)
from panelspark.estimators.joint_inference import (
    pretrend_wald_test,
    compute_simultaneous_bands,
    summarize_with_standard_errors,
)
from panelspark.functions.numeric import finite, to_indicator
from panelspark.operators.bounded import collect_distinct_values
from panelspark.operators.panel import require_balanced
from panelspark.plans.workspace import Workspace
from panelspark.sources.delimited import read_with_header
from panelspark.sources.scratch import cleans_up, materialize_with_count, materialize


def read_county_csv(spark: SparkSession, path: str) -> DataFrame:
    """The county panel from CSV files with the header ``year,countyreal,lpop,lemp,first.treat``, in any order."""
    raw_df = read_with_header(
        spark, path, {"year": "ano", "first.treat": "first_treat"}
    )
    return raw_df.select(
        col("countyreal").cast("bigint"),
        col("ano").cast("int"),
        *(
            finite(col(measure).cast("double")).alias(measure)
            for measure in ("lpop", "lemp")
        ),
        col("first_treat").cast("int"),
    )


def group_time_effects(
    spark: SparkSession, source_dir: str, alpha: float = 0.05
) -> DataFrame:
    """Estimate cohort-year effects against never-treated controls, with standard errors and confidence intervals."""
    return _rename_period_to_year(
        add_confidence_interval(
            estimate_cell_effects(_compute_changes(_read_panel(spark, source_dir))),
            alpha,
        )
    )


def effects_not_yet_treated(
    spark: SparkSession, source_dir: str, alpha: float = 0.05
) -> DataFrame:
    """Estimate ``group_time_effects`` with not-yet-treated cohorts as additional controls."""
    return _rename_period_to_year(
        add_confidence_interval(
            estimate_cell_effects(
                _compute_changes(_read_panel(spark, source_dir), not_yet_treated=True)
            ),
            alpha,
        )
    )


def event_time_series(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the event-study plot data: each cohort's effects and confidence intervals by years since treatment."""
    series = group_time_effects(spark, source_dir).select(
        "cohort",
        (col("ano") - col("cohort")).alias("event_time"),
        when(col("post") == 1, "post").otherwise("pre").alias("phase"),
        "att",
        "ci_low",
        "ci_high",
        to_indicator((col("ci_low") > 0) | (col("ci_high") < 0)).alias("excludes_zero"),
    )
    return Workspace(spark, source_dir, output_dir).store("event_time_series", series)


def effect_aggregates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average ``group_time_effects`` overall, by cohort, by calendar year and by event time."""
    panel = _read_panel(spark, source_dir)
    return summarize_effects(
        estimate_cell_effects(_compute_changes(panel)),
        compute_cohort_sizes(_build_histories(panel)),
    )


@cleans_up
def effect_aggregate_intervals(
    spark: SparkSession, source_dir: str, alpha: float = 0.05
) -> DataFrame:
    """Compute ``effect_aggregates`` with standard errors and confidence intervals.

    Both account for counties shared across cohort-year cells.
    """
    histories = materialize(_build_histories(_read_panel(spark, source_dir)))
    changes = compute_cell_changes(
        repartition_histories(histories),
        collect_distinct_values(histories, "own_cohort"),
    )
    return add_confidence_interval(
        summarize_with_standard_errors(changes, compute_cohort_sizes(histories)), alpha
    )


@cleans_up
def pretrend_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run a joint Wald test of parallel pre-trends for each cohort and across all cohorts (reported as cohort 0)."""
    return pretrend_wald_test(_compute_reusable_changes(_read_panel(spark, source_dir)))


@cleans_up
def effect_bootstrap_bands(
    spark: SparkSession,
    source_dir: str,
    alpha: float = 0.05,
    draws: int = 2_048,
    seed: int = 0,
) -> DataFrame:
    """Bootstrap simultaneous confidence bands over all cohorts and years for joint inference on event-study plots."""
    return _rename_period_to_year(
        compute_simultaneous_bands(
            _compute_reusable_changes(_read_panel(spark, source_dir)),
            alpha,
            draws,
            seed,
        )
    )


@cleans_up
def doubly_robust_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate ``group_time_effects`` adjusted for county population using propensity score and outcome models."""
    return _rename_period_to_year(
        estimate_doubly_robust_effects(
            _compute_reusable_changes(_read_panel(spark, source_dir), covariate="lpop")
        )
    )


@cleans_up
def twfe_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit a two-way fixed-effects model on counties observed in every year; ``n_dropped`` counts the rest."""
    histories, n_counties = materialize_with_count(
        _build_histories(_read_panel(spark, source_dir))
    )
    return _fit_twfe(_filter_complete_counties(histories)).withColumn(
        "n_dropped", n_counties - col("n_units")
    )


@cleans_up
def twfe_decomposition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the Goodman-Bacon decomposition of ``twfe_effect`` into weighted two-by-two cohort comparisons.

    A large weight on already-treated controls signals that the estimate is biased if effects grow over time.
    """
    histories = materialize(_build_histories(_read_panel(spark, source_dir)))
    return goodman_bacon_decomposition(
        _filter_complete_counties(histories), "period", "y", "own_cohort"
    )


@cleans_up
def twfe_unbalanced(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit a two-way fixed-effects model on all observations, including counties with missing years."""
    return _fit_twfe(
        _explode_histories(_build_histories(_read_panel(spark, source_dir)))
    )


def _read_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    return Workspace(spark, source_dir).raw("county_panel")


def _build_histories(panel: DataFrame, covariate: str | None = None) -> DataFrame:
    return build_unit_histories(
        panel, "countyreal", "ano", "lemp", "first_treat", covariate=covariate
    )


def _compute_changes(panel: DataFrame, not_yet_treated: bool = False) -> DataFrame:
    return compute_cell_changes(
        _build_histories(panel),
        collect_distinct_values(panel, "first_treat"),
        not_yet_treated,
    )


def _compute_reusable_changes(
    panel: DataFrame, covariate: str | None = None
) -> DataFrame:
    """Compute outcome changes from materialized histories so that repeated reads do not reshuffle the panel."""
    histories = materialize(_build_histories(panel, covariate))
    return compute_cell_changes(
        histories, collect_distinct_values(histories, "own_cohort")
    )


def _explode_histories(histories: DataFrame) -> DataFrame:
    return histories.select("unit", "own_cohort", inline("history"))


def _filter_complete_counties(histories: DataFrame) -> DataFrame:
    """Return the observations of counties that are present in every year of the panel."""
    years = collect_distinct_values(_explode_histories(histories), "period")
    panel = _explode_histories(histories.filter(size("history") == len(years)))
    require_balanced(panel, "unit", {"period": years}, "county_panel")
    return panel


def _fit_twfe(observations: DataFrame) -> DataFrame:
    is_treated = col("own_cohort").between(1, col("period"))
    return fit_two_way_fixed_effects(observations, "unit", "period", "y", is_treated)


def _rename_period_to_year(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("period", "ano")
