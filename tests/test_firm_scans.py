"""Test how many times the firm jobs scan their inputs. All records, including malformed ones, are synthetic."""

import pytest
from pyspark import StorageLevel
from pyspark.sql.functions import count

from panelspark.errors import InvalidInputError
from panelspark.operators.panel import require_unique
from panelspark.plans.firms.flows import resident_events, sharing_events
from panelspark.sources.scratch import materialize
from panelspark.sources.tables import read_stored
from panelspark.streaming.feed import Feed
from panelspark.streaming.registries import track_firm_flows
from tests.support import make_raw_table, collect_sorted_rows, count_rows_read
from tests.test_sources import make_site_line
from tests.test_streaming import run_with_crash_and_restart

SPELL = "cnpj_basico opcao_mei data_ini data_fim"
SITE = "cnpj_basico cnae mun"
EDGE_CASE_SPELLS = [
    *[(1, "S", "20160101", "20180101")] * 2,
    (1, "N", "20170101", None),
    (2, None, "20170101", None),
    (3, "s", "20170101", None),
    (4, "S", None, "20190101"),
    (5, "S", None, None),
]
EDGE_CASE_SITES = [
    (1, "01", 7),
    (1, "01", 7),
    (1, "01", None),
    (2, "10", 8),
    (3, "10", 8),
    (4, None, 9),
    (5, "84", 10),
]
SOUND = make_site_line("7", "", "", "")
BAD_KEY = make_site_line("", "a\r\nb", "01", "7")
SHORT = '"7";"short"'


def landed(directory, spells, sites) -> tuple[str, list[str]]:
    """Write ``spells`` to a registry file and ``sites`` to a single shard, and return their paths."""
    (directory / "registry").write_text(
        "".join("{};;;;{};{};{}\n".format(*(x or "" for x in row)) for row in spells)
    )
    (directory / "sites").write_text(
        "".join(
            make_site_line(firm_id, "", cnae or "", mun or "")
            for firm_id, cnae, mun in sites
        )
    )
    return f"{directory}/registry", [f"{directory}/sites"]


def test_require_unique_allows_null_keys_unless_duplicated(spark):
    df = spark.createDataFrame([(None, None), (1, None)], "mun int, ano int")
    assert require_unique(df, df.columns, "flows", n_units=count("mun")) == {
        "n_units": 1
    }
    assert require_unique(df.limit(0), df.columns, "flows") == {}
    with pytest.raises(InvalidInputError, match="'mun': None, 'ano': None"):
        require_unique(df.union(df.filter("mun IS NULL")), df.columns, "flows")


def test_stream_with_shared_events_scans_each_registry_once(spark, tmp_path):
    feed = Feed(spark, f"{tmp_path}/landing", f"{tmp_path}/tables")
    old_df, new_df = (
        materialize(
            make_raw_table(
                spark,
                "firm_registry",
                SPELL,
                [(firm_id, "S", start, None) for firm_id in range(1_000)],
            )
        )
        for start in ("20200101", "20210101")
    )

    def count_scans(registry_df) -> int:
        make_raw_table(spark, "firm_sites", SITE, [(1, "01", 7)]).write.parquet(
            feed.landing_dir, mode="append"
        )
        return (
            count_rows_read(spark, lambda: track_firm_flows(feed, registry_df)) // 1_000
        )

    with sharing_events():
        assert [count_scans(old_df), count_scans(old_df), count_scans(new_df)] == [
            1,
            0,
            1,
        ]
    assert count_scans(new_df) == 1
    assert collect_sorted_rows(track_firm_flows(feed, new_df)) == [
        (7, "Agro", 2020, 2, 0),
        (7, "Agro", 2021, 2, 0),
    ]


def test_shared_events_count_edge_case_rows_exactly_once_after_restart(spark, tmp_path):
    registry_df = make_raw_table(
        spark,
        "firm_registry",
        SPELL,
        [*EDGE_CASE_SPELLS, (None, "S", "20200101", None)],
    )
    sites = [*EDGE_CASE_SITES, (None, "01", 7)]
    with sharing_events():
        actual = run_with_crash_and_restart(
            spark,
            tmp_path,
            track_firm_flows,
            "firm_sites",
            SITE,
            sites,
            sites,
            registry_df,
        )
    assert actual == [
        (7, "Agro", 2016, 8, 0),
        (7, "Agro", 2018, 0, 8),
        (9, "Servicos", 2019, 0, 2),
    ]


def test_shared_events_are_unpersisted_even_on_failure(spark):
    registry_df = make_raw_table(spark, "firm_registry", SPELL, EDGE_CASE_SPELLS)
    with pytest.raises(
        RuntimeError, match="power cut"
    ), sharing_events(), resident_events(registry_df) as events_df:
        raise RuntimeError("power cut")
    assert events_df.storageLevel == StorageLevel.NONE
    with resident_events(registry_df):
        assert events_df.storageLevel.useDisk
    assert events_df.storageLevel == StorageLevel.NONE


def write_shards(directory, **shards: list[str]) -> list[str]:
    for shard, lines in shards.items():
        (directory / shard).mkdir()
        (directory / shard / "part.csv").write_bytes("".join(lines).encode("latin-1"))
    return [f"{directory}/{shard}" for shard in shards]


def ingested(spark, table: str) -> list[tuple]:
    """Return the schema and sorted rows of an ingested table and of its quarantine and counts tables."""
    dfs = [
        read_stored(spark, table + suffix) for suffix in ("", "_quarantine", "_counts")
    ]
    return [(df.dtypes, collect_sorted_rows(df)) for df in dfs]
