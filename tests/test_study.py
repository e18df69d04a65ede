"""Tests for running the study's ingestion, batch and streaming jobs through the CLI."""

import pytest

from panelspark.cli import main
from panelspark.sources.versioned import VersionedTable
from panelspark.streaming.registries import FLOW_SCHEMA
from tests.support import data_dir, collect_sorted_rows


def test_cli_runs_job_with_parameters(spark, tmp_path, capsys):
    path_args = ["--source", data_dir("sf0.001"), "--output", str(tmp_path)]
    assert main(["run", "early_payment_months", "--set", "n_months=2", *path_args]) == 0
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/early_payment_months")
        .select("month_no")
        .distinct()
    ) == [(1,), (2,)]

    assert main(["run", "firm_spells", "--set", "colour=red", *path_args]) == 1
    assert "no parameter colour" in capsys.readouterr().err
    assert main(["list"]) == 0
    assert "firm_stock_panel: The balanced" in capsys.readouterr().out


def test_batch_and_streaming_jobs_read_ingested_files(spark, tmp_path):
    (tmp_path / "registry.csv").write_text('"1";"";"";"";"S";"20200101";"00000000"\n')
    (tmp_path / "sites.csv").write_text(
        ";".join({0: "1", 11: "0111301", 20: "7"}.get(i, "") for i in range(30))
    )
    raw_dir = f"{tmp_path}/raw"
    output_dir = f"{tmp_path}/out"

    assert (
        main(["ingest", "registry", f"{tmp_path}/registry.csv", "--output", raw_dir])
        == 0
    )
    assert main(["ingest", "sites", f"{tmp_path}/sites.csv", "--output", raw_dir]) == 0
    assert main(["run", "firm_flows", "--source", raw_dir, "--output", output_dir]) == 0
    assert collect_sorted_rows(spark.read.parquet(f"{output_dir}/firm_flows")) == [
        (7, "Agro", 2020, 1, 0, 1)
    ]

    landing_args = ["--landing", f"{raw_dir}/firm_sites"]
    assert (
        main(
            [
                "stream",
                "firm_flows",
                *landing_args,
                "--source",
                raw_dir,
                "--output",
                f"{output_dir}/stream",
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        VersionedTable(spark, f"{output_dir}/stream/firm_flows", FLOW_SCHEMA).read()
    ) == [(7, "Agro", 2020, 1, 0)]
