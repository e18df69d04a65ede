"""Group-time treatment effects under staggered adoption (Callaway and Sant'Anna, 2021).

A cohort is the set of units first treated in the same period; cohort 0 is never treated. A cell is a (cohort, period)
pair. Its base period is the cohort's last pre-treatment period or, for pre-treatment cells, the previous period.

The panel is shuffled once into one row per unit containing that unit's short history. All changes are computed from
that row, avoiding a self-join, and aggregated before the next shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    exp,
    explode,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    regr_slope,
    size,
    stddev_pop,
    struct,
    try_divide,
    try_element_at,
    when,
)

from panelspark.estimators.contrasts import difference_in_means
from panelspark.estimators.regression import fit_logistic
from panelspark.functions.numeric import constant, finite, to_indicator, total
from panelspark.operators.partitioning import estimate_task_count
from panelspark.operators.ranking import rank_rows
from panelspark.sources.scratch import materialize

NEVER_TREATED = 0
CELL_KEYS = ("cohort", "period")

# Approximate number of summaries a unit contributes to per observed period.
_SUMMARIES_PER_PERIOD = 2


def build_unit_histories(
    panel: DataFrame,
    unit: str,
    time: str,
    outcome: str,
    cohort: str | None,
    by: Sequence[str] = (),
    covariate: str | None = None,
) -> DataFrame:
    """Return one row per ``unit`` and ``by``, with its ``own_cohort`` and a ``history`` array of finite outcomes.

    ``own_cohort`` is the unit's maximum cohort value. Rows are deduplicated, so a history has one entry per period.
    If ``cohort`` is None, the caller must join ``own_cohort``.
    """
    y = finite(col(outcome))
    x = [finite(col(covariate)).alias("x")] if covariate else []
    observation = when(
        y.isNotNull(), struct(col(time).alias("period"), y.alias("y"), *x)
    )
    cohort_aggs = [F.max(cohort).alias("own_cohort")] if cohort else []
    return panel.groupBy(*by, col(unit).alias("unit")).agg(
        *cohort_aggs, collect_set(observation).alias("history")
    )


def repartition_histories(histories: DataFrame) -> DataFrame:
    """Repartition materialized ``histories`` by unit so each task can hold one sum per unit and summary."""
    n_observations = histories.agg(total(size("history.period"))).first()[0]
    return histories.repartition(
        estimate_task_count(
            histories.sparkSession, n_observations * _SUMMARIES_PER_PERIOD
        ),
        "unit",
    )


def compute_cell_changes(
    histories: DataFrame, cohorts: Sequence[int], not_yet_treated: bool = False
) -> DataFrame:
    """Compute each unit's ``change`` from its ``base`` observation in every cell where it is treated or a control.

    Controls are never-treated units and, if ``not_yet_treated`` is set, cohorts treated after the cell's period.
    """
    own_cohort = col("own_cohort")
    cohort = col("cohort")
    period = col("period")
    is_control = (
        (own_cohort == NEVER_TREATED) | (own_cohort > period)
        if not_yet_treated
        else own_cohort == NEVER_TREATED
    )
    treated_cohorts = constant(
        [cohort for cohort in cohorts if cohort > NEVER_TREATED], "array<int>"
    )
    return (
        histories.withColumn("by_period", map_from_arrays("history.period", "history"))
        .select("*", inline("history"))
        .withColumn(
            "cohort",
            explode(
                when(is_control, treated_cohorts).when(
                    own_cohort > NEVER_TREATED, array(own_cohort)
                )
            ),
        )
        .withColumn("base", try_element_at("by_period", least(cohort, period) - 1))
        .withColumns(
            {"treated": own_cohort == cohort, "change": col("y") - col("base.y")}
        )
        .filter(col("change").isNotNull())
        .drop("history", "by_period", "y", "x")
    )


def is_post() -> Column:
    """Return the ``post`` indicator: 1 from the cohort's first treated period onward, otherwise 0."""
    return to_indicator(col("period") >= col("cohort")).alias("post")


def estimate_cell_effects(changes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Estimate the ATT and its analytic standard error for each cell with both treated and control changes."""
    return difference_in_means(changes, [*by, *CELL_KEYS], is_post())


def compute_cohort_sizes(histories: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each cohort's unit count as ``weight``, including units with no outcomes."""
    return histories.groupBy(*by, col("own_cohort").alias("cohort")).agg(
        count("*").alias("weight")
    )


def explode_summary_keys() -> Column:
    """Explode a cell into one (``kind``, ``at_value``) row for each summary it contributes to."""

    def summary_key(kind: str, at_value: Column) -> Column:
        return struct(lit(kind).alias("kind"), at_value.alias("at_value"))

    cohort, period = col("cohort"), col("period")
    event_key = summary_key("event", period - cohort)
    post_keys = [
        summary_key("overall", lit(0)),
        summary_key("cohort", cohort),
        summary_key("calendar", period),
    ]
    return inline(
        when(period >= cohort, array(event_key, *post_keys)).otherwise(array(event_key))
    )


def summarize_effects(effects: DataFrame, cohort_sizes: DataFrame) -> DataFrame:
    """Average the cell effects, weighted by cohort size: overall, by cohort, by period and by event time."""
    weighted_mean = F.sum(col("att") * col("weight")) / F.sum("weight")
    clipped_mean = least(greatest(weighted_mean, F.min("att")), F.max("att"))
    return (
        effects.join(cohort_sizes, "cohort")
        .select("att", "weight", explode_summary_keys())
        .groupBy("kind", "at_value")
        .agg(clipped_mean.alias("att"), count("*").alias("n_cells"))
    )


def estimate_doubly_robust_effects(changes: DataFrame) -> DataFrame:
    """Estimate cell effects adjusted for the base-period covariate (Sant'Anna and Zhao, 2020).

    Each cell has a linear outcome model for the controls' changes and a logistic propensity model for cohort
    membership. The estimate is consistent if either model is correctly specified, and null if either has no unique
    finite solution.
    """
    df = changes.withColumn("x", col("base.x")).filter(col("x").isNotNull())
    x = col("x")
    treated = col("treated")
    change = col("change")
    treated_x = when(treated, x)
    control_x = when(~treated, x)
    groups_overlap = (F.max(control_x) > F.min(treated_x)) & (
        F.max(treated_x) > F.min(control_x)
    )
    cells = df.groupBy(*CELL_KEYS).agg(
        count(treated_x).alias("n_treated"),
        count(control_x).alias("n_control"),
        (groups_overlap & (F.max(control_x) > F.min(control_x))).alias("has_fit"),
        regr_slope(change, control_x).alias("slope"),
        avg(x).alias("centre"),
        stddev_pop(x).alias("scale"),
    )
    cells = rank_rows(
        cells.filter(least("n_treated", "n_control") > 0), CELL_KEYS, "model"
    ).rows

    centred = x - col("centre")
    fitted = materialize(
        df.join(cells.filter("has_fit"), list(CELL_KEYS)).select(
            col("model").cast("int"),
            treated,
            (centred / col("scale")).alias("z"),
            # The outcome model's intercept is common to both groups, so it cancels in their difference.
            (change - col("slope") * centred).alias("residual"),
        )
    )
    odds = when(~treated, exp(fit_logistic(fitted, treated, ["z"], col("model"))))
    residual = col("residual")
    effects = fitted.groupBy("model").agg(
        (
            avg(when(treated, residual))
            - try_divide(F.sum(odds * residual), F.sum(odds))
        ).alias("att")
    )
    return cells.join(effects, "model", "left").select(
        *CELL_KEYS, "n_treated", "n_control", "att"
    )
