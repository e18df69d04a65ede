"""Check that salting hot keys redistributes rows without changing results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, xxhash64

from panelspark.operators.skew import (
    BLOCK_COLUMNS,
    ROWS_PER_SALT,
    plan_salts,
    salted_join,
    split_hot_keys,
)
from panelspark.plans.firms.flows import count_flows, explode_spell_events
from panelspark.plans.quality.sources import find_invalid_firm_rows
from tests.support import make_raw_table, collect_sorted_rows


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which 400 of 600 rows have key 0."""
    return spark.range(600).selectExpr("id", "if(id < 400, 0, id) AS key")


def test_split_hot_keys_bounds_block_size_and_joins_each_pair_once(rows):
    left_df, right_df = split_hot_keys(
        rows, rows.withColumnRenamed("id", "other"), ["key"], block_rows=50
    )
    join_keys = ["key", *BLOCK_COLUMNS]

    assert left_df.groupBy(*join_keys).count().agg(F.max("count")).first()[0] <= 75
    joined_df = left_df.join(right_df, join_keys).select("id", "other")
    assert joined_df.count() == joined_df.distinct().count() == 400 * 400 + 200


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (450, "c"), (None, "d")], "key int, label string"
    )
    salt_plan = plan_salts(rows, ["key"], rows_per_salt=50)

    assert collect_sorted_rows(salt_plan.table) == [(0, 8)]
    joined_df = salted_join(rows, lookup_df, salt_plan, xxhash64("id"), how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        rows.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("n_keys", [300, 12_000])
def test_all_hot_keys_are_salted_regardless_of_key_count(spark, n_keys):
    df = spark.range(10 * n_keys).selectExpr(f"id % {n_keys} AS key")
    assert collect_sorted_rows(plan_salts(df, ["key"], rows_per_salt=5).table) == [
        (key, 2) for key in range(n_keys)
    ]


def test_flows_and_validation_handle_hot_key_in_both_firm_tables(spark):
    n = 3 * ROWS_PER_SALT
    hot_firm_df = spark.range(n, numPartitions=4).withColumn(
        "cnpj_basico", lit(1).cast("bigint")
    )
    sites_df = hot_firm_df.selectExpr(
        "cnpj_basico", "'0001' cnpj_ordem", "'0111301' cnae", "id % 3 mun"
    )
    registry_df = hot_firm_df.selectExpr(
        "cnpj_basico", "'S' opcao_mei", "'20200101' data_ini", "'00000000' data_fim"
    )
    municipalities_df = make_raw_table(
        spark, "municipalities", "id_municipio_rf", [(0,), (1,)]
    )

    assert plan_salts(sites_df, ["cnpj_basico"])
    assert collect_sorted_rows(
        count_flows(explode_spell_events(registry_df), sites_df)
    ) == [(m, "Agro", 2020, n * n // 3, 0) for m in range(3)]
    failure_counts_df = (
        find_invalid_firm_rows(registry_df, sites_df, municipalities_df)
        .select(explode("failed_checks"))
        .groupBy("col")
        .count()
    )
    assert collect_sorted_rows(failure_counts_df) == [
        ("repeated_firm", n),
        ("repeated_site", n),
        ("unknown_mun", n // 3),
    ]
