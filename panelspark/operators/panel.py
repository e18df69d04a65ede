"""Operators for panel data: one row per unit and cell, a combination of axis values such as sector and year.

The number of units grows with the data, while the axes have low cardinality. A panel is therefore shuffled once, by
unit and while still sparse. Filling missing cells and computing totals and running sums all reuse that partitioning.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_position,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    map_from_entries,
    nullifzero,
    posexplode,
    size,
    struct,
    try_element_at,
    when,
)

from panelspark.errors import InvalidInputError
from panelspark.functions.numeric import constant, to_indicator, total
from panelspark.operators.bounded import collect_axis_values
from panelspark.operators.partitioning import estimate_task_count
from panelspark.sources.scratch import materialize

Axes = Mapping[str, Sequence]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def build_label_grid(spark: SparkSession, **axes: Sequence) -> DataFrame:
    """Build the Cartesian product of small, fixed label sets, so reports can include rows that have no data."""
    grid = spark.range(1, numPartitions=1)
    for axis, domain in axes.items():
        grid = grid.withColumn(axis, explode(lit(list(domain))))
    return grid.select(*axes)


def require_unique(
    df: DataFrame, keys: Sequence[str], table_name: str, **metrics: Column
) -> dict:
    """Raise if ``keys`` are not unique, reporting one duplicate key.

    Returns any aggregate ``metrics`` over the keys, computed in the same pass.
    """
    metrics = {"_repeated": F.max(when(F.col("count") > 1, struct(*keys))), **metrics}
    counts = df.groupBy(*keys).count()
    results = (
        counts.agg(*(metric.alias(name) for name, metric in metrics.items()))
        .first()
        .asDict()
    )
    if duplicate_key := results.pop("_repeated"):
        raise InvalidInputError(
            f"{table_name} has more than one row for {duplicate_key.asDict()}"
        )
    return results


def repartition_by_unit(
    facts: DataFrame,
    unit_col: str,
    n_cells: int,
    n_units: int | None = None,
    ordered: bool = False,
) -> DataFrame:
    """Repartition sparse ``facts`` by unit for a panel with ``n_cells`` rows per unit, by range if ``ordered``.

    Totals and running sums hold a partition of the dense panel, so the dense size determines the partition count. If
    ``n_units`` is omitted, estimating it takes an extra scan, so ``facts`` should be materialized.
    """
    if n_units is None:
        n_units = facts.agg(approx_count_distinct(unit_col)).first()[0]
    repartition = facts.repartitionByRange if ordered else facts.repartition
    return repartition(
        estimate_task_count(facts.sparkSession, n_units * n_cells), unit_col
    )


def balance_panel(
    facts: DataFrame,
    unit_col: str,
    axes: Axes,
    value_cols: Sequence[str],
    label_cols: Sequence[str] = (),
    marker: str | None = None,
) -> DataFrame:
    """Densify ``facts`` so that every unit has one row for every cell of ``axes``.

    ``value_cols`` are 0 on inserted rows and unchanged otherwise. Facts outside the axes are dropped, but their
    units are retained. ``label_cols`` are unit attributes, set to their minimum non-null value on all of a unit's
    rows. ``marker`` names an indicator column that is 1 on inserted rows.

    The facts must be unique per unit and cell, which also bounds the size of the list collected per unit.
    """
    cell_idx = _cell_index(facts, axes)
    facts_by_cell = map_from_entries(
        collect_list(when(cell_idx.isNotNull(), struct(cell_idx, struct(*value_cols))))
    )
    units = facts.groupBy(unit_col).agg(
        facts_by_cell.alias("_known"), *(F.min(col).alias(col) for col in label_cols)
    )

    cells = [dict(zip(axes, cell)) for cell in product(*axes.values())]
    cell_type = facts.select(*axes).schema.simpleString()
    grid = units.select(
        "*",
        posexplode(constant(cells, f"array<{cell_type}>")).alias("_cell_no", "_cell"),
    )

    fact = F.col("_fact")
    filled_cols = [
        when(fact.isNull(), 0).otherwise(fact[value_col]).alias(value_col)
        for value_col in value_cols
    ]
    if marker:
        filled_cols.append(to_indicator(fact.isNull()).alias(marker))
    return grid.withColumn("_fact", try_element_at("_known", "_cell_no")).select(
        unit_col, "_cell.*", *label_cols, *filled_cols
    )


def balance_observed_panel(
    df: DataFrame, unit_col: str, group_col: str, time_col: str, value_col: str
) -> DataFrame:
    """Sum ``value_col`` for every combination of observed unit, group and period, flagging ``inserted`` rows."""
    sums = materialize(
        df.groupBy(unit_col, group_col, time_col).agg(total(value_col).alias(value_col))
    )
    return balance_panel(
        sums,
        unit_col,
        collect_axis_values(sums, group_col, time_col),
        [value_col],
        marker="inserted",
    )


def add_total(
    panel: DataFrame, group_col: str, value_cols: Sequence[str], label: str
) -> DataFrame:
    """Add total rows named ``label`` that sum ``value_cols`` over ``group_col``, replacing any existing ones.

    All other columns are grouping keys. A panel that is already partitioned by unit is not shuffled again.
    """
    keys = [column for column in panel.columns if column not in value_cols]
    detail_rows = panel.filter(~F.col(group_col).eqNullSafe(label))
    exploded = detail_rows.withColumn(group_col, explode(array(group_col, lit(label))))
    return exploded.groupBy(*keys).agg(
        *(F.sum(value_col).alias(value_col) for value_col in value_cols)
    )


def running_sum(value: Column, partition_cols: Sequence[str], time_col: str) -> Column:
    """Return the cumulative sum of ``value`` per ``partition_cols``, up to and including the current period."""
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value).over(window)


def find_unbalanced_cells(
    panel: DataFrame, unit_col: str, axes: Sequence[str]
) -> DataFrame:
    """Return the missing or duplicated cells over the observed values of ``axes``, with their ``n_rows``."""
    counts = panel.groupBy(unit_col, *axes).agg(count("*").alias("n_rows"))
    return balance_panel(
        counts, unit_col, collect_axis_values(panel, *axes), ["n_rows"]
    ).filter(F.col("n_rows") != 1)


def require_balanced(
    panel: DataFrame, unit_col: str, axes: Axes, table_name: str
) -> None:
    """Raise unless every unit has exactly one row per cell of ``axes``, reporting one unbalanced unit."""
    n_cells = math.prod(len(domain) for domain in axes.values())
    counts = panel.groupBy(unit_col).agg(
        count("*").alias("n_rows"),
        size(collect_set(_cell_index(panel, axes))).alias("n_cells"),
    )
    invalid = counts.filter(
        (F.col("n_rows") != n_cells) | (F.col("n_cells") != n_cells)
    ).first()
    if invalid:
        raise InvalidInputError(
            f"{table_name} is not balanced: {unit_col} {invalid[unit_col]} has {invalid.n_rows} rows in {invalid.n_cells} of {n_cells} cells"
        )


def summarize_panel(
    panel: DataFrame, unit_col: str, group_col: str, time_col: str, value_col: str
) -> DataFrame:
    """Return one row with the panel's row count, distinct key counts, time range and maximum value."""
    return panel.agg(
        count("*").alias("n_rows"),
        count_distinct(unit_col).alias("n_units"),
        count_distinct(group_col).alias("n_groups"),
        count_distinct(time_col).alias("n_periods"),
        F.min(time_col).alias("first_period"),
        F.max(time_col).alias("last_period"),
        F.max(value_col).cast("double").alias("max_value"),
    )


def _cell_index(panel: DataFrame, axes: Axes) -> Column:
    """Return the 0-based index of a row's cell in the Cartesian product of the axes, or null if it is outside them."""
    dtypes = dict(panel.dtypes)
    index = lit(0)
    for axis, domain in axes.items():
        position = array_position(
            constant(list(domain), f"array<{dtypes[axis]}>"), F.col(axis)
        )
        index = index * len(domain) + nullifzero(position) - 1
    return index.cast("int")
