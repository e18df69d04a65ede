"""Tests for the row-level diff between two registry releases."""

from panelspark.operators.skew import ROWS_PER_SALT
from panelspark.plans.firms.releases import diff_releases
from tests.support import collect_sorted_rows


def test_diff_counts_all_duplicate_rows_of_hot_key(spark):
    n_rows = 3 * ROWS_PER_SALT
    columns = ("least(id, 5) cnpj_basico", "string(null) opcao_mei")
    previous_df = spark.range(n_rows).selectExpr(*columns)
    current_df = spark.range(1, n_rows + 7).selectExpr(*columns)
    assert collect_sorted_rows(diff_releases(previous_df, current_df)) == [
        (0, None, -1),
        (5, None, 7),
    ]
