"""Data quality checks for the panels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from panelspark.operators.panel import (
    union_by_name,
    summarize_panel,
    find_unbalanced_cells,
)
from panelspark.plans.employment.extracts import JOBS, sum_by_sector
from panelspark.plans.employment.panels import balance_jobs, panel_facts
from panelspark.plans.firms.flows import with_stock, build_yearly_flows
from panelspark.plans.firms.panels import stock_panel
from panelspark.plans.workspace import Workspace
from panelspark.sources.scratch import cleans_up, materialize


@cleans_up
def panel_balance_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report missing and duplicate cells in the jobs table, the jobs panel and the county panel."""
    workspace = Workspace(spark, source_dir)
    jobs = materialize(panel_facts(sum_by_sector(workspace.raw("job_records"))))
    panels = {
        "jobs_by_sector": (jobs, "id_municipio"),
        "jobs_panel": (balance_jobs(jobs), "id_municipio"),
        "county_panel": (
            workspace.raw("county_panel").withColumn("setor", lit("")),
            "countyreal",
        ),
    }
    unbalanced_cells = union_by_name(
        find_unbalanced_cells(panel, unit_col, ["setor", "ano"]).select(
            lit(name).alias("panel"),
            col(unit_col).cast("string").alias("unit_id"),
            "setor",
            "ano",
            "n_rows",
        )
        for name, (panel, unit_col) in panels.items()
    )
    return unbalanced_cells.withColumn(
        "problem", when(col("n_rows") == 0, "missing").otherwise("repeated")
    )


@cleans_up
def panel_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the row count, dimension sizes and maximum value of the sparse and balanced jobs and firm panels."""
    workspace = Workspace(spark, source_dir)
    jobs = materialize(sum_by_sector(workspace.raw("job_records")))
    flows = materialize(build_yearly_flows(workspace))
    panels = {
        "jobs_by_sector": (jobs, "id_municipio", JOBS),
        "jobs_panel": (balance_jobs(panel_facts(jobs)), "id_municipio", JOBS),
        "firm_flows": (with_stock(flows), "mun", "estoque_mei"),
        "firm_stock_panel": (stock_panel(flows), "mun", "estoque_mei"),
    }
    summaries = union_by_name(
        summarize_panel(panel, unit_col, "setor", "ano", value_col).select(
            lit(name).alias("panel"), "*"
        )
        for name, (panel, unit_col, value_col) in panels.items()
    )
    return summaries.withColumnsRenamed(
        {
            "n_groups": "n_sectors",
            "n_periods": "n_years",
            "first_period": "first_year",
            "last_period": "last_year",
        }
    )
