"""Test streaming jobs with late, duplicate and updated records, and recovery from a mid-batch failure."""

from dataclasses import dataclass
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from panelspark.streaming.feed import Feed
from panelspark.streaming.payments import (
    track_annual_payments,
    track_early_intensity,
    track_regional_payments,
)
from panelspark.streaming.registries import track_firm_flows, track_jobs_by_sector
from tests.support import make_raw_table, collect_sorted_rows

EARLY = datetime(2021, 1, 1)
LATE = datetime(2021, 2, 1)
FETCH_COLUMNS = "municipio_ibge anomes qt_pagadorpf fetched_at"


@dataclass(frozen=True)
class CrashingFeed(Feed):
    """A feed that fails after writing a micro-batch to the table but before committing it to the checkpoint."""

    def run(self, stream_df, process_batch):
        def process_batch_and_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("power cut")

        super().run(stream_df, process_batch_and_crash)


def run_with_crash_and_restart(
    spark, base_dir, job, source_table, columns, first_rows, second_rows, *static_dfs
):
    """Process two input batches, crash on the second, restart, and return the final table's sorted rows."""
    feed_args = (spark, f"{base_dir}/landing", f"{base_dir}/tables")
    make_raw_table(spark, source_table, columns, first_rows).coalesce(1).write.parquet(
        f"{base_dir}/landing/1"
    )
    job(Feed(*feed_args), *static_dfs)
    make_raw_table(spark, source_table, columns, second_rows).write.parquet(
        f"{base_dir}/landing/2"
    )
    with pytest.raises(StreamingQueryException, match="power cut"):
        job(CrashingFeed(*feed_args, files_per_batch=1), *static_dfs)
    return collect_sorted_rows(job(Feed(*feed_args), *static_dfs))


def test_firm_flows(spark, tmp_path):
    spells = [
        (1, "S", "20160101", "20180101"),
        (1, "S", "20160101", "00000000"),
        (2, "N", "20160101", None),
    ]
    registry_df = make_raw_table(
        spark, "firm_registry", "cnpj_basico opcao_mei data_ini data_fim", spells
    )
    first_rows = [(1, "01", 7), (2, "01", 7)]
    second_rows = [(1, "01", 7), (1, None, None), (1, None, 8)]
    actual = run_with_crash_and_restart(
        spark,
        tmp_path,
        track_firm_flows,
        "firm_sites",
        "cnpj_basico cnae mun",
        first_rows,
        second_rows,
        registry_df,
    )
    assert actual == [
        (7, "Agro", 2016, 4, 0),
        (7, "Agro", 2018, 0, 2),
        (8, "Servicos", 2016, 2, 0),
        (8, "Servicos", 2018, 0, 1),
    ]


def test_jobs_by_sector(spark, tmp_path):
    municipalities_df = make_raw_table(
        spark, "municipalities", "id_municipio nome", [("1", "Alfa")]
    )
    columns = "ano id_municipio cnae_2 quantidade_vinculos_ativos"
    first_rows = [(2024, "1", "47", 2), (2016, None, "01", 1)]
    second_rows = [(2016, None, "01", 1), (2016, None, "01", None)]
    assert run_with_crash_and_restart(
        spark,
        tmp_path,
        track_jobs_by_sector,
        "job_records",
        columns,
        first_rows,
        second_rows,
        municipalities_df,
    ) == [
        (2016, None, None, "Agro", 2.0, 3),
        (2024, "1", "Alfa", "Servicos", 2.0, 1),
    ]


def test_annual_payments(spark, tmp_path):
    # Synthetic responses, including one truncated payload.
    payload_template = '{"value":[{"MunicipioIBGE":1,"SiglaUF":"SP","Quantidade":%d}]}'
    columns = "data_base http_status payload"
    first_rows = [(202101, 200, payload_template % 2)]
    second_rows = [
        *first_rows,
        (202101, 200, payload_template[:20]),
        (202102, 200, payload_template % 3),
    ]
    actual = run_with_crash_and_restart(
        spark,
        tmp_path,
        track_annual_payments,
        "payment_responses",
        columns,
        first_rows,
        second_rows,
    )
    assert actual == [(1, "SP", 2021, 5, 0.0)]
    assert "RocksDB" in (tmp_path / "tables/checkpoint/offsets/0").read_text()


def test_regional_payments(spark, tmp_path):
    first_rows = [
        (1e6, 202101, 9, EARLY),
        (1.1e6, 202101, 5, LATE),
        (2e6, 202102, 7, EARLY),
    ]
    second_rows = [
        (1e6, 202101, None, LATE),
        (1.1e6, 202101, 50, EARLY),
        (None, 202101, 1, LATE),
    ]
    actual = run_with_crash_and_restart(
        spark,
        tmp_path,
        track_regional_payments,
        "payment_months",
        FETCH_COLUMNS,
        first_rows,
        second_rows,
    )
    assert actual == [("1", 202101, 2, 1, 5), ("2", 202102, 1, 0, 7)]


def test_early_intensity(spark, tmp_path):
    first_rows = [(1.0, 202100 + month, month, EARLY) for month in range(1, 9)]
    second_rows = [
        (1.0, 202011, 11, EARLY),
        (1.0, 202101, None, LATE),
        (1.0, 202106, 600, LATE),
        (2.0, 202201, None, LATE),
    ]
    actual = run_with_crash_and_restart(
        spark,
        tmp_path,
        track_early_intensity,
        "payment_months",
        FETCH_COLUMNS,
        first_rows,
        second_rows,
    )
    assert actual == [
        ("0000001", 6, 202011, 202105, 5.0),
        ("0000002", 1, 202201, 202201, None),
    ]
