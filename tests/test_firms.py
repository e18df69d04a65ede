"""Test the firm jobs on a registry small enough to verify by hand."""

import math

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from panelspark.errors import InvalidInputError
from panelspark.plans.firms.flows import firm_flows, firm_spells
from panelspark.plans.firms.releases import (
    load_release,
    get_stored_release,
    update_release,
)
from panelspark.plans.firms.shards import merge_shards
from panelspark.plans.quality.sources import firm_source_checks
from panelspark.plans.workspace import Workspace
from tests.support import (
    get_file_mtimes,
    make_raw_table,
    collect_sorted_rows,
    write_raw,
)

SPELLS = [
    (1, "S", "20140310", "20170501"),
    (2, "S", "20160101", "00000000"),
    (3, "N", "20160101", "00000000"),
    (4, "S", "20180615", None),
    (5, "S", "00000000", "20190101"),
]
SITES = [
    (1, "4711302", 7107, 0),
    (2, "4711302", 7107, 0),
    (2, "4711302", 7107, 1),
    (3, "4711302", 7107, 1),
    (4, "0111301", 7107, 2),
    (4, "0111301", None, 2),
    (5, "1091101", 7107, 2),
]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return write_raw(
        tmp_path_factory.mktemp("firms"),
        firm_registry=make_raw_table(
            spark, "firm_registry", "cnpj_basico opcao_mei data_ini data_fim", SPELLS
        ),
        firm_sites=make_raw_table(
            spark, "firm_sites", "cnpj_basico cnae mun shard_no", SITES
        ),
        municipalities=make_raw_table(
            spark,
            "municipalities",
            "id_municipio id_municipio_rf sigla_uf",
            [("35", 7107, "SP"), ("41", 7107, "PR")],
        ),
    )


def collect_stocks(panel_df, sector):
    return [
        stock
        for _, stock in collect_sorted_rows(
            panel_df.filter(panel_df.setor == sector), "ano", "estoque_mei"
        )
    ]


def test_flows_count_every_site_and_exits_without_entries(spark, source):
    assert collect_sorted_rows(firm_flows(spark, source).drop("mun")) == [
        ("Agro", 2018, 1, 0, 1),
        ("Industria", 2019, 0, 1, -1),
        ("Servicos", 2014, 1, 0, 1),
        ("Servicos", 2016, 2, 0, 3),
        ("Servicos", 2017, 0, 1, 2),
    ]


def test_firm_spells_filters_by_custom_flags(spark, source):
    assert collect_sorted_rows(firm_spells(spark, source, flags=["N"])) == [
        (3, 2016, 0)
    ]


def test_merges_each_shard_once_regardless_of_order(spark, source, tmp_path):
    workspace = Workspace(spark, source)
    sites_df = workspace.raw("firm_sites")
    for shard_ids in ([1], [2, 1, 0]):
        shards = {
            shard_id: sites_df.filter(sites_df.shard_no == shard_id)
            for shard_id in shard_ids
        }
        merged_df = merge_shards(workspace.raw("firm_registry"), shards, str(tmp_path))
    assert collect_sorted_rows(merged_df.drop("n_shards")) == collect_sorted_rows(
        firm_flows(spark, source).drop("estoque_mei")
    )
    assert collect_sorted_rows(merged_df.filter("n_shards > 1"), "ano", "n_shards") == [
        (2016, 2)
    ]


def test_merge_skips_already_processed_shards(spark, source, tmp_path):
    registry_df, sites_df = map(
        Workspace(spark, source).raw, ("firm_registry", "firm_sites")
    )
    merged_rows = collect_sorted_rows(
        merge_shards(registry_df, {0: sites_df}, str(tmp_path))
    )
    unreadable_df = sites_df.filter("assert_true(cnpj_basico < 0) IS NULL")
    assert (
        collect_sorted_rows(
            merge_shards(registry_df, {0: unreadable_df}, str(tmp_path))
        )
        == merged_rows
    )


def test_release_applies_inserts_updates_and_deletes_exactly_once(spark, tmp_path):
    def make_release(*spells):
        return make_raw_table(
            spark,
            "firm_registry",
            "cnpj_basico opcao_mei data_ini data_fim",
            list(spells),
        )

    unchanged_spell = (1, "S", "20150101", None)
    duplicate_spell = (2, "S", "20180101", None)
    old_df = make_release(
        unchanged_spell, duplicate_spell, duplicate_spell, (3, "S", "20170101", None)
    )
    new_df = make_release(
        unchanged_spell,
        duplicate_spell,
        (3, "N", "20170101", "20240101"),
        (4, "S", "20240101", None),
    )
    sites_df = make_raw_table(
        spark,
        "firm_sites",
        "cnpj_basico mun",
        [(firm_id, 7) for firm_id in range(1, 5)],
    )
    output_dir = str(tmp_path)
    initial_rows = collect_sorted_rows(load_release(old_df, sites_df, output_dir))

    with pytest.raises(InvalidInputError, match="holds release 1"):
        update_release(old_df, new_df, sites_df, output_dir, release=3)
    with pytest.raises(PySparkException):
        update_release(
            old_df,
            new_df,
            sites_df.filter("assert_true(mun < 0) IS NULL"),
            output_dir,
            release=2,
        )
    assert (
        collect_sorted_rows(load_release(old_df, sites_df, output_dir)) == initial_rows
        and get_stored_release(spark, output_dir) == 1
    )

    assert collect_sorted_rows(
        update_release(old_df, new_df, sites_df, output_dir, release=2).drop(
            "mun", "setor"
        )
    ) == [
        (2015, 1, 0, 1, 1, 0, 1, "same"),
        (2017, 1, 0, 2, None, None, None, "removed"),
        (2018, 2, 0, 4, 1, 0, 2, "revised"),
        (2024, None, None, None, 1, 0, 3, "added"),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{output_dir}/changed_firms")) == [
        (2, 0, 1, 2),
        (3, 1, 1, 2),
        (4, 1, 0, 2),
    ]
    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        collect_sorted_rows(
            update_release(old_df, new_df, sites_df, output_dir, release=2), "revision"
        )
        == [("same",)] * 3
    )
    assert (
        get_file_mtimes(tmp_path) == mtimes_before
        and get_stored_release(spark, output_dir) == 2
    )


def test_quarantines_invalid_rows_with_failed_check_names(spark, source, tmp_path):
    failure_counts = dict(
        collect_sorted_rows(firm_source_checks(spark, source, str(tmp_path)))
    )
    assert len(failure_counts) == 10
    assert {name: n for name, n in failure_counts.items() if n} == {
        "no_start": 1,
        "repeated_site": 4,
        "null_mun": 1,
    }
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/firm_quarantine"),
        "cnpj_basico",
        "failed_checks",
    ) == [
        (2, ["repeated_site"]),
        (2, ["repeated_site"]),
        (4, ["repeated_site"]),
        (4, ["repeated_site", "null_mun"]),
        (5, ["no_start"]),
    ]
