"""Modelling stage: treatment effects under staggered adoption, with never-treated municipalities included."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit

from panelspark.errors import InvalidInputError
from panelspark.estimators.contrasts import add_confidence_interval
from panelspark.estimators.doubly_robust import estimate_doubly_robust_bands
from panelspark.estimators.fixed_effects import fit_two_way_fixed_effects
from panelspark.estimators.group_time import (
    compute_cell_changes,
    estimate_cell_effects,
    compute_cohort_sizes,
    repartition_histories,
    build_unit_histories,
)
from panelspark.estimators.joint_inference import summarize_with_standard_errors
from panelspark.functions.sectors import SECTORS_AND_TOTAL
from panelspark.operators.bounded import collect_distinct_values
from panelspark.operators.panel import build_label_grid, union_by_name
from panelspark.operators.partitioning import estimate_task_count
from panelspark.plans.effects.analysis import build_outcome_panel, read_tax_codes
from panelspark.plans.employment.panels import jobs_panel
from panelspark.plans.firms.panels import firm_stock_panel
from panelspark.plans.payments.adoption import build_cohorts
from panelspark.plans.sample.master import build_master
from panelspark.plans.sample.selection import (
    COVARIATES,
    has_covariates,
    with_log_covariates,
)
from panelspark.plans.workspace import Workspace
from panelspark.sources.scratch import materialize, stores_result
from panelspark.sources.tables import is_complete

_SERIES_KEYS = ("outcome", "setor")


def build_outcome_histories(workspace: Workspace, cohorts: DataFrame) -> DataFrame:
    """Build unit histories from both stored panels for the municipalities in ``cohorts`` (one row per municipality).

    The panels' row count determines the partition count. Rows are aggregated into histories first to shrink the join.
    """
    firms = workspace.stored("firm_stock_panel")
    jobs = workspace.stored("jobs_panel")
    n_partitions = estimate_task_count(firms.sparkSession, firms.count() + jobs.count())
    outcome_panels = {
        "firms": firms.join(read_tax_codes(workspace), "mun"),
        "jobs": jobs,
    }
    panel = union_by_name(
        df.withColumn("outcome", lit(name)) for name, df in outcome_panels.items()
    )
    panel = panel.repartition(n_partitions, "id_municipio")
    histories = build_unit_histories(
        panel, "id_municipio", "ano", "log_estoque", cohort=None, by=_SERIES_KEYS
    )
    # Materializing discards the cohorts' partitioning, so Spark does not reshuffle the histories to match it.
    unit_cohorts = materialize(
        cohorts.selectExpr("id_municipio AS unit", "ano_tratamento AS own_cohort")
    )
    return histories.join(unit_cohorts, "unit")


@stores_result
def study_models(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    alpha: float = 0.05,
) -> DataFrame:
    """Fit two-way fixed-effects and staggered adoption models for micro-firm stock and formal jobs by sector.

    ``kind`` is ``twfe``, ``cell`` (one cohort-year), or an average of cells: ``overall``, by ``cohort``, by
    ``calendar`` year or by ``event`` time. Standard errors are clustered by municipality and account for estimated
    cohort sizes. Event-time estimates are also written separately to ``study_event_series``. Both input panels are
    read from ``output_dir`` and are built there first if missing or incomplete.
    """
    workspace = Workspace(spark, source_dir, output_dir)
    for build_panel in (firm_stock_panel, jobs_panel):
        if not is_complete(spark, workspace.path(build_panel.__name__)):
            build_panel(spark, source_dir, workspace.output_dir)
    histories = materialize(
        build_outcome_histories(workspace, build_cohorts(workspace))
    )

    estimates = workspace.store(
        "study_models", add_confidence_interval(_estimate_effects(histories), alpha)
    )
    event_series = (
        estimates.filter("kind = 'event'")
        .drop("kind", "cohort")
        .withColumnRenamed("at_value", "event_time")
    )
    workspace.store("study_event_series", event_series)
    return estimates


@stores_result
def doubly_robust_inference(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    covariates: Sequence[str] = COVARIATES,
    seed: int = 0,
) -> DataFrame:
    """Estimate cohort-year effects on micro-firm stock, with standard errors and a 95% confidence band per sector.

    Estimates adjust for ``covariates`` and are consistent if either the propensity score model or the control
    outcome model is correctly specified.
    """
    workspace = Workspace(spark, source_dir, output_dir)
    features = with_log_covariates(build_master(workspace).filter(has_covariates()))
    if missing_cols := sorted(set(covariates) - set(features.columns)):
        raise InvalidInputError(
            f"The master file has no covariate {', '.join(missing_cols)}"
        )
    features = features.select("id_municipio", *covariates).dropna()
    cohorts = materialize(
        build_cohorts(workspace)
        .join(features, "id_municipio")
        .select("id_municipio", "ano_tratamento")
    )

    panel = build_outcome_panel(
        workspace, cohorts, with_jobs=False, only_with_firms=True
    )
    histories = build_unit_histories(
        panel, "id_municipio", "ano", "log_estoque", "ano_tratamento", by=["setor"]
    )
    histories = histories.join(
        features.withColumnRenamed("id_municipio", "unit"), "unit"
    )
    changes = compute_cell_changes(
        histories, collect_distinct_values(cohorts, "ano_tratamento")
    )
    bands = estimate_doubly_robust_bands(changes, covariates, "setor", seed=seed)
    return workspace.store(
        "doubly_robust_inference", bands.withColumnRenamed("period", "ano")
    )


def _estimate_effects(histories: DataFrame) -> DataFrame:
    observations = histories.select(
        *_SERIES_KEYS, "unit", "own_cohort", inline("history")
    )
    is_treated = col("own_cohort").between(1, col("period"))
    twfe = fit_two_way_fixed_effects(
        observations, "unit", "period", "y", is_treated, by=_SERIES_KEYS
    )
    series_grid = build_label_grid(
        histories.sparkSession, outcome=["firms", "jobs"], setor=SECTORS_AND_TOTAL
    )
    cohorts = collect_distinct_values(histories, "own_cohort")
    changes, changes_by_unit = (
        compute_cell_changes(df, cohorts)
        for df in (histories, repartition_histories(histories))
    )
    estimates = [
        series_grid.join(twfe, list(_SERIES_KEYS), "left").selectExpr(
            "*", "'twfe' AS kind", "beta AS att"
        ),
        estimate_cell_effects(changes, _SERIES_KEYS).selectExpr(
            "*", "'cell' AS kind", "period AS at_value"
        ),
        summarize_with_standard_errors(
            changes_by_unit,
            compute_cohort_sizes(histories, _SERIES_KEYS),
            _SERIES_KEYS,
            units=histories,
        ),
    ]
    index_cols = ["cohort", "at_value"]
    return (
        union_by_name(estimates)
        .select(*_SERIES_KEYS, "kind", *index_cols, "att", "se")
        .fillna(0, index_cols)
    )
