"""Tests for panel balancing, totals and ranking."""

import math
from fractions import Fraction
from itertools import product

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from panelspark.errors import InvalidInputError
from panelspark.operators.bounded import collect_bounded, prefilter
from panelspark.operators.panel import (
    add_total,
    balance_panel,
    balance_observed_panel,
    require_balanced,
    find_unbalanced_cells,
)
from panelspark.operators.ranking import exact_median, quantile_bin, rank_rows
from panelspark.session import overridden
from tests.support import collect_sorted_rows

SCHEMA = "unit int, kind string, year int, n bigint"
AXES = {"kind": ["a", "b"], "year": [1, 2, 3]}

cells = st.tuples(st.integers(0, 3), st.sampled_from("abz"), st.integers(0, 4))


@hypothesis_settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(facts=st.dictionaries(cells, st.integers(-5, 5), max_size=25))
def test_balanced_panel_has_all_cells_and_correct_totals(spark, facts):
    sparse_df = spark.createDataFrame([(*cell, n) for cell, n in facts.items()], SCHEMA)
    units = {unit for unit, _, _ in facts}
    expected = {cell: facts.get(cell, 0) for cell in product(units, *AXES.values())}
    for unit, year in product(units, AXES["year"]):
        expected[unit, "all", year] = (
            expected[unit, "a", year] + expected[unit, "b", year]
        )

    balanced_df = add_total(
        balance_panel(sparse_df, "unit", AXES, ["n"]), "kind", ["n"], "all"
    )
    rebalanced_df = add_total(
        add_total(
            balance_panel(balanced_df, "unit", AXES, ["n"]), "kind", ["n"], "all"
        ),
        "kind",
        ["n"],
        "all",
    )
    assert (
        collect_sorted_rows(balanced_df)
        == collect_sorted_rows(rebalanced_df)
        == sorted((*cell, n) for cell, n in expected.items())
    )


def test_balance_panel_preserves_existing_nulls_and_propagates_labels(spark):
    rows = [(1, "a", 1, None, None), (1, "a", 9, 5, "Z"), (1, None, 2, 5, "Y")]
    sparse_df = spark.createDataFrame(rows, f"{SCHEMA}, name string")
    panel_df = balance_panel(
        sparse_df, "unit", {"kind": ["a"], "year": [1, 2]}, ["n"], ["name"], "inserted"
    )
    assert collect_sorted_rows(panel_df) == [
        (1, "a", 1, "Y", None, 0),
        (1, "a", 2, "Y", 0, 1),
    ]


def test_balance_observed_panel_only_fills_observed_years(spark):
    sparse_df = spark.createDataFrame(
        [(1, "a", 1, 2), (1, "a", 1, 2), (2, "a", 7, None)], SCHEMA
    )
    assert collect_sorted_rows(
        balance_observed_panel(sparse_df, "unit", "kind", "year", "n")
    ) == [
        (1, "a", 1, 4, 0),
        (1, "a", 7, 0, 1),
        (2, "a", 1, 0, 1),
        (2, "a", 7, 0, 0),
    ]


def test_duplicate_cell_does_not_mask_missing_cell(spark):
    panel_df = spark.createDataFrame(
        [(1, "a", 1, 0), (1, "a", 2, 0), (2, "a", 1, 0), (2, "a", 1, 0)], SCHEMA
    )
    assert collect_sorted_rows(
        find_unbalanced_cells(panel_df, "unit", ["kind", "year"])
    ) == [(2, "a", 1, 2), (2, "a", 2, 0)]
    require_balanced(panel_df.filter("unit = 1"), "unit", {"year": [1, 2]}, "panel")
    with pytest.raises(InvalidInputError, match="unit 2 has 2 rows in 1 of 2 cells"):
        require_balanced(panel_df, "unit", {"year": [1, 2]}, "panel")


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_ranks_are_exact_under_any_partitioning(spark, partitions):
    rows = [
        (None if i % 11 == 0 else min(1.0, i * 37 % 101 / 60), i) for i in range(300)
    ]
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, shuffle_conf):
        ranked_df, n_ranked = rank_rows(
            spark.createDataFrame(rows, "value double, id int"), ["value", "id"], "rank"
        )

    expected = {
        i: rank
        for rank, (_, i) in enumerate(
            sorted(row for row in rows if row[0] is not None), start=1
        )
    }
    assert n_ranked == len(expected)
    assert collect_sorted_rows(ranked_df, "id", "rank") == [
        (i, expected.get(i)) for i in range(300)
    ]


def test_quantile_bins_match_exact_arithmetic(spark):
    cases = list(product([2, 3, 7, 8, 10, 31], [3, 4, 5]))
    ranks_df = spark.range(1, 32, numPartitions=1)
    bins = ranks_df.select(
        [quantile_bin(col("id"), n_rows, n_bins) for n_rows, n_bins in cases]
    ).collect()
    for col_index, (n_rows, n_bins) in enumerate(cases):
        expected = [
            max(1, math.ceil(Fraction(rank * n_bins, n_rows - 1)))
            for rank in range(n_rows)
        ]
        assert [row[col_index] for row in bins[:n_rows]] == expected
    single_row_bin = quantile_bin(lit(1), 1, 3)
    null_rank_bin = quantile_bin(lit(None).cast("int"), 8, 3)
    assert ranks_df.select(single_row_bin, null_rank_bin).first() == (None, None)


@pytest.mark.parametrize(
    ("values", "median"),
    [([], None), ([4.0], 4), ([9.0, 1.0, 2.0], 2), ([9.0, 1.0, 2.0, 3.0], 2.5)],
)
def test_exact_median(spark, values, median):
    assert (
        exact_median(
            spark.createDataFrame(list(enumerate(values)), "id int, x double"),
            "x",
            "id",
        )
        == median
    )


def test_size_limits_do_not_truncate_results(spark):
    with pytest.raises(InvalidInputError, match="at most 3 numbers"):
        collect_bounded(spark.range(4), 3, "numbers")
    assert prefilter(spark.range(10), spark.range(4), n_keys=4, limit=4).count() == 4
    assert prefilter(spark.range(10), spark.range(4), n_keys=4, limit=3).count() == 10
