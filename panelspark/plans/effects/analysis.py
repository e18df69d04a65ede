"""The analysis panel, which joins the firm panel, the jobs panel and the matched sample.

The firm panel is keyed by municipality tax code, while all other tables use the statistical id. The municipality
directory is the crosswalk between the two.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, log1p

from panelspark.estimators.contrasts import compute_pre_post_changes
from panelspark.functions.numeric import (
    to_indicator,
    log_stock,
    null_to_zero,
    divide_if_positive,
    total,
)
from panelspark.functions.sectors import SECTORS, SECTORS_AND_TOTAL, TOTAL
from panelspark.operators.bounded import broadcast_if_small, prefilter
from panelspark.operators.panel import (
    add_total,
    balance_panel,
    require_balanced,
    repartition_by_unit,
    union_by_name,
)
from panelspark.operators.skew import sum_measures
from panelspark.plans.design import QUANTILE_BINS, FIRST_POST_YEAR, STUDY_YEARS
from panelspark.plans.employment.extracts import JOBS, sum_by_sector
from panelspark.plans.firms.flows import FLOWS, count_member_flows, with_stock
from panelspark.plans.sample.master import build_master
from panelspark.plans.sample.selection import flag_matches
from panelspark.plans.workspace import Workspace
from panelspark.sources.scratch import materialize_with_count, stores_result

PANEL_KEYS = ("id_municipio", "setor", "ano")
UNIT_LABELS = (
    "cod_regiao",
    "populacao",
    *(f"treat_{quantile}" for quantile in QUANTILE_BINS),
    "keep_match_quintil",
)
_AXES = {"setor": SECTORS_AND_TOTAL, "ano": STUDY_YEARS}
_N_CELLS = len(SECTORS_AND_TOTAL) * len(STUDY_YEARS)
_OUTCOMES = ("entradas", "estoque_mei", "log_estoque", "vinculos", "log_vinculos")


def is_after_launch() -> Column:
    """Return a predicate that is true for full post-launch years."""
    return col("ano") >= FIRST_POST_YEAR


def read_tax_codes(workspace: Workspace) -> DataFrame:
    """Read the mapping from ``id_municipio`` to the tax code ``mun``, which several municipalities may share."""
    return workspace.raw("municipalities").select(
        "id_municipio", col("id_municipio_rf").alias("mun")
    )


def build_outcome_panel(
    workspace: Workspace,
    units: DataFrame,
    with_jobs: bool = True,
    only_with_firms: bool = False,
) -> DataFrame:
    """Build a sector-by-year panel of firm and, optionally, employment outcomes for the ``units`` in the directory.

    ``units`` has one row per ``id_municipio``; its other columns are copied to all of that municipality's rows.
    Missing outcomes are filled with 0, but ``only_with_firms`` drops municipalities with no firm entries or exits.
    The sources are filtered to the units and joined while sparse; the panel is densified once, at the end.
    """
    units_with_codes, n_units = materialize_with_count(
        units.join(read_tax_codes(workspace), "id_municipio")
    )

    sites = prefilter(
        workspace.raw("firm_sites"), units_with_codes.select("mun"), n_units
    )
    flows = count_member_flows(workspace.raw("firm_registry"), sites)
    facts = units_with_codes.join(
        flows, "mun", "inner" if only_with_firms else "left"
    ).drop("mun")
    label_cols = [column for column in units.columns if column != "id_municipio"]
    measures = list(FLOWS)
    if with_jobs:
        measures.append("vinculos")
        job_records = prefilter(
            workspace.raw("job_records"),
            units_with_codes.select("id_municipio"),
            n_units,
        )
        jobs = sum_by_sector(job_records).select(
            *PANEL_KEYS, col(JOBS).alias("vinculos")
        )
        facts = union_by_name(
            [facts, units_with_codes.drop("mun").join(jobs, "id_municipio")]
        )
    facts = repartition_by_unit(facts, "id_municipio", _N_CELLS, n_units)
    if with_jobs:
        facts = facts.groupBy(*PANEL_KEYS, *label_cols).agg(
            *(total(measure).alias(measure) for measure in measures)
        )

    sector_panel = balance_panel(
        facts,
        "id_municipio",
        {"setor": SECTORS, "ano": STUDY_YEARS},
        measures,
        label_cols,
    )
    panel = with_stock(
        add_total(sector_panel, "setor", measures, TOTAL), ["id_municipio", "setor"]
    )
    panel = panel.withColumn("log_estoque", log_stock(col("estoque_mei")))
    return (
        panel.withColumn("log_vinculos", null_to_zero(log1p("vinculos")))
        if with_jobs
        else panel
    )


def compute_stock_changes(
    workspace: Workspace, units: DataFrame, only_with_firms: bool = False
) -> DataFrame:
    """Return ``units`` with the pre- to post-launch ``change`` in log firm stock, per sector and in total."""
    panel = build_outcome_panel(
        workspace, units, with_jobs=False, only_with_firms=only_with_firms
    )
    return compute_pre_post_changes(
        panel, [*units.columns, "setor"], "log_estoque", is_after_launch()
    )


@stores_result
def analysis_panel(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the estimation panel of outcomes, treatment labels and the sample flag, and check that it is balanced."""
    workspace = Workspace(spark, source_dir, output_dir)
    units = flag_matches(build_master(workspace)).select("id_municipio", *UNIT_LABELS)
    return _store_analysis_panel(workspace, build_outcome_panel(workspace, units))


def join_stored_panels(workspace: Workspace) -> DataFrame:
    """Write the ``analysis_panel`` from the stored firm panel, jobs panel and flagged sample.

    The panels are combined in a single shuffle by municipality, and the municipality labels are joined afterwards.
    """
    units, n_units = materialize_with_count(
        workspace.stored("matched_flags").join(
            read_tax_codes(workspace), "id_municipio"
        )
    )
    grid = repartition_by_unit(
        units.select("id_municipio"), "id_municipio", _N_CELLS, n_units
    )
    for axis, domain in _AXES.items():
        grid = grid.withColumn(axis, explode(lit(list(domain))))
    tax_codes = broadcast_if_small(units.select("id_municipio", "mun"), n_units)
    jobs = workspace.stored("jobs_panel").withColumnsRenamed(
        {JOBS: "vinculos", "log_estoque": "log_vinculos"}
    )
    facts = union_by_name(
        [grid, workspace.stored("firm_stock_panel").join(tax_codes, "mun"), jobs]
    ).select(*PANEL_KEYS, *_OUTCOMES)
    outcomes = sum_measures(
        repartition_by_unit(facts, "id_municipio", _N_CELLS, n_units), _OUTCOMES
    ).fillna(0, list(_OUTCOMES))
    return _store_analysis_panel(
        workspace, outcomes.join(units.hint("shuffle_hash"), "id_municipio")
    )


def _store_analysis_panel(workspace: Workspace, outcomes: DataFrame) -> DataFrame:
    firms_per_thousand = divide_if_positive(
        col("estoque_mei") * 1000, col("populacao")
    ).alias("mei_por_mil")
    panel = outcomes.select(
        *PANEL_KEYS,
        *UNIT_LABELS,
        *_OUTCOMES,
        firms_per_thousand,
        to_indicator(is_after_launch()).alias("post"),
    )
    stored_panel = workspace.store("analysis_panel", panel)
    require_balanced(stored_panel, "id_municipio", _AXES, "analysis_panel")
    return stored_panel
