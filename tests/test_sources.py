"""Tests for readers and writers. All file contents here, including the malformed ones, are synthetic."""

import csv
import os
from datetime import datetime
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from panelspark.errors import InvalidInputError, MissingInputError, PanelsparkError
from panelspark.operators.bounded import create_literal_df
from panelspark.operators.skew import sum_measures
from panelspark.plans.effects.counties import read_county_csv, twfe_effect
from panelspark.plans.effects.matched import matched_did_by_sector
from panelspark.plans.municipalities.homicides import read_homicide_export
from panelspark.plans.payments.months import ingest_month_folders
from panelspark.session import overridden
from panelspark.sources.scratch import (
    discard_materialized,
    materialize,
    scratch_tables,
    get_shared_folder,
)
from panelspark.sources.sinks import overwrite_table, overwrite_table_unless_empty
from panelspark.sources.tables import is_complete, read_stored
from panelspark.sources.versioned import VersionedTable, merge_by_sum, merge_by_upsert
from tests.support import data_dir, get_file_mtimes, collect_sorted_rows


def make_csv_edge_cases(separator: str) -> list[str]:
    """Return all strings of length 1 to 3 built from a letter and CSV special characters."""
    return [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(f'a{separator}"\\ ', repeat=length)
    ]


def make_site_line(firm_id: str, name: str, cnae: str, mun: str) -> str:
    fields = {0: firm_id, 4: name.replace('"', '""'), 11: cnae, 20: mun}
    return ";".join(f'"{fields.get(position, "")}"' for position in range(30)) + "\n"


def test_homicide_export_resolves_header_per_file(spark, tmp_path):
    header = "Sigla,Código,Município,2018,2019\n"
    (tmp_path / "a.csv").write_text(
        f'A "title, with commas\n{header}SP,3550308.0,"Vila ""X"", Sul ",1,2.5\n{header}'
    )
    (tmp_path / "b.csv").write_text(
        '\ufeffTitle\r\n"2019","Município","Código",\r\n"12,5",B\\,n/d,\r\n,,,\r\n'
    )
    assert collect_sorted_rows(read_homicide_export(spark, str(tmp_path))) == [
        ("0000000", None, None),
        ("0000000", "B\\", None),
        ("0000000", "Município", 2019.0),
        ("3550308", 'Vila "X", Sul ', 2.5),
    ]
    (tmp_path / "c.csv").write_text("Title\nCódigo,Município,2018\n1,A,2\n")
    with pytest.raises(InvalidInputError, match="no column '2019'"):
        read_homicide_export(spark, str(tmp_path))


def test_homicide_export_raises_on_too_few_fields(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Title\nCódigo,Município,2019\n1,A\n")
    with pytest.raises(PySparkException, match="a.csv has a damaged line"):
        read_homicide_export(spark, str(tmp_path)).collect()


def test_homicide_export_round_trips_special_characters(spark, tmp_path):
    names = sorted([*make_csv_edge_cases(","), "\uffff", "\u2028"])
    with open(tmp_path / "rates.csv", "w", encoding="utf-8", newline="") as file:
        rows = [
            [],
            ["Sigla", "Município", "Código", "2019"],
            *(["", name, 1, 2] for name in names),
        ]
        csv.writer(file, quoting=csv.QUOTE_ALL).writerows(rows)
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert collect_sorted_rows(read_homicide_export(spark, str(tmp_path))) == [
            ("0000001", name, 2.0) for name in names
        ]


def test_county_csv_handles_dotted_column_name(spark, tmp_path):
    lines = [
        "first.treat,year,countyreal,lpop,lemp",
        "0,2017,8001,,NaN",
        "2019,2018,8001,,0.1",
        "0,2019,1,,Infinity",
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    counties_df = read_county_csv(spark, str(tmp_path))
    assert dict(counties_df.dtypes)["lpop"] == "double"
    assert collect_sorted_rows(counties_df) == [
        (1, 2019, None, None, 0),
        (8001, 2017, None, None, 0),
        (8001, 2018, None, 0.1, 2019),
    ]


def test_ingest_reads_only_requested_months(spark, tmp_path, caplog):
    payloads = {
        "202011/a.json": '{"value": [\n{"AnoMes": 202011, "Municipio_Ibge": 12, "Municipio": "SÃO", "Other": 1}\n]}',
        "202011/empty.json": '{"value": []}',
        "202011/absent.json": "{}",
        "202011/cut.json": '{"value": [{"AnoMes": 202011}, {"Ano',
        "202102/later.json": '{"value": [{"AnoMes": 202102}]}',
    }
    for name, payload in payloads.items():
        path = tmp_path / f"anomes={name}"
        path.parent.mkdir(exist_ok=True)
        path.write_text(payload, encoding="utf-8")
        os.utime(path, (1e9, 1e9))

    expected = [(202011, 2020, 12.0, "SÃO", None, None, datetime.fromtimestamp(1e9))]
    assert (
        collect_sorted_rows(
            ingest_month_folders(
                spark, str(tmp_path), f"{tmp_path}/out", 202011, 202101
            )
        )
        == expected
    )
    assert (
        read_stored(spark, f"{tmp_path}/out/payment_months_quarantine")
        .first()
        .file.endswith("cut.json")
    )
    assert "Skipped 1 broken response files" in caplog.text
    assert (
        collect_sorted_rows(
            ingest_month_folders(
                spark, str(tmp_path), f"{tmp_path}/out", 202012, 202101
            )
        )
        == expected
    )


def test_empty_result_does_not_overwrite_existing_table(spark, tmp_path):
    path = f"{tmp_path}/new/folder"
    assert overwrite_table(spark.range(3), path, top=F.max("id")) == {
        "n_rows": 3,
        "top": 2,
    }
    mtimes_before = get_file_mtimes(tmp_path)
    assert any(file.name.endswith(".snappy.parquet") for file in mtimes_before)

    assert overwrite_table_unless_empty(spark.range(0), path) is None
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert overwrite_table_unless_empty(spark.range(1), path) == {"n_rows": 1}
    assert collect_sorted_rows(read_stored(spark, path)) == [(0,)]


def test_read_stored_rejects_table_without_success_marker(spark, tmp_path):
    spark.range(3).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{tmp_path}/t")
    with pytest.raises(MissingInputError, match="half-written"):
        read_stored(spark, f"{tmp_path}/t")


def test_intermediate_tables_are_written_to_shared_folder(spark):
    shared_folder = get_shared_folder(spark).removeprefix("file:")
    with scratch_tables(spark) as materialize_scratch:
        (scratch_file,) = materialize_scratch(
            spark.range(1, numPartitions=1)
        ).inputFiles()
        (materialized_file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert shared_folder in scratch_file and shared_folder in materialized_file
    assert is_complete(spark, materialized_file) and not is_complete(
        spark, scratch_file
    )


def test_jobs_clean_up_intermediate_tables(spark, tmp_path):
    def list_success_markers() -> set:
        return set(Path(get_shared_folder(spark)).rglob("_SUCCESS"))

    markers_before = list_success_markers()
    assert (
        matched_did_by_sector(spark, data_dir("sf0.01"), str(tmp_path)).count() == 10
        and list_success_markers() == markers_before
    )
    assert (
        twfe_effect(spark, data_dir("sf0.001")).count() == 1
        and len(list_success_markers() - markers_before) == 1
    )
    discard_materialized(spark)
    assert list_success_markers() <= markers_before


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(PanelsparkError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_merge_is_atomic_and_rewrites_only_affected_partitions(spark, tmp_path):
    schema = "year int, key string, n bigint"
    table = VersionedTable(spark, str(tmp_path), schema, partition_by="year")
    assert table.read().isEmpty()
    table.merge(
        spark.createDataFrame([(1, "a", 1), (2, None, 1), (2, "b", 1)], schema),
        merge_by_upsert("year", "key"),
    )
    first_year_files = table.read([1]).inputFiles()

    assert table.merge(
        spark.createDataFrame([(2, None, 5)], schema), merge_by_upsert("year", "key")
    ) == ["2"]
    with pytest.raises(PySparkException, match="disk full"):
        table.merge(
            table.read(),
            lambda existing_df, _: existing_df.withColumn(
                "n", raise_error("disk full").cast("bigint")
            ),
        )

    assert collect_sorted_rows(table.read()) == [(1, "a", 1), (2, None, 5), (2, "b", 1)]
    assert table.read([1]).inputFiles() == first_year_files


def test_merge_is_idempotent_for_replayed_batches(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "key string, n bigint")
    for batch_id in (0, 0, 1, 0, 1):
        table.merge(
            spark.createDataFrame([("a", 10**batch_id)], table.schema),
            merge_by_sum("key"),
            "feed",
            batch_id,
        )
    assert collect_sorted_rows(table.read()) == [("a", 11)]
    assert table.last_batches() == {"feed": 1}
    assert len(table.obsolete_folders()) == 1


def test_append_preserves_existing_files_until_compaction_and_cleanup(spark, tmp_path):
    table = VersionedTable(
        spark,
        str(tmp_path),
        "key string, n bigint",
        fold=lambda df: sum_measures(df, ["n"]),
    )
    (tmp_path / "data" / "from-another-run").mkdir(parents=True)

    def append_batches(*batch_ids: int) -> None:
        for batch_id in batch_ids:
            table.append(
                create_literal_df(spark, [("a", 1), (str(batch_id), 1)], table.schema),
                "feed",
                batch_id,
            )

    append_batches(0)
    first_delta_mtimes = get_file_mtimes(tmp_path / "data")
    append_batches(0, *range(1, 7))
    assert first_delta_mtimes.items() < get_file_mtimes(tmp_path / "data").items()
    append_batches(*range(7, 11))
    assert dict(collect_sorted_rows(table.read())) == {
        "a": 11,
        **{str(batch_id): 1 for batch_id in range(11)},
    }
    assert len(list((tmp_path / "data").iterdir())) == 5
    assert table.obsolete_folders() == [f"{tmp_path}/data/from-another-run"]
