"""Test the employment tables on a small set of job records."""

import pytest

from panelspark.errors import MissingInputError
from panelspark.plans.employment.extracts import (
    JOBS,
    jobs_by_sector,
    overwrite_year_partitions,
)
from tests.support import (
    get_file_mtimes,
    make_raw_table,
    collect_sorted_rows,
    write_raw,
)

FILINGS = [
    (2016, "1", "01113", 3),
    (2016, "1", "01113", 3),
    (2016, "1", "84116", None),
    (2018, "2", "47113", 5),
    (2018, None, "47113", 7),
    (2019, "3", "N/D", 9),
    (2015, "1", "47113", 1),
]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return write_raw(
        tmp_path_factory.mktemp("filings"),
        job_records=make_raw_table(
            spark, "job_records", f"ano id_municipio cnae_2 {JOBS}", FILINGS
        ),
        municipalities=make_raw_table(
            spark, "municipalities", "id_municipio nome", [("1", "Alfa")]
        ),
    )


def test_jobs_by_sector_keeps_unknown_and_null_municipalities(
    spark, source, tmp_path, caplog
):
    expected = [
        (2016, "1", "Alfa", "Agro", 6.0),
        (2016, "1", "Alfa", "Setor Publico", 0.0),
        (2018, None, None, "Servicos", 7.0),
        (2018, "2", None, "Servicos", 5.0),
    ]
    with caplog.at_level("INFO", "panelspark"):
        assert (
            collect_sorted_rows(jobs_by_sector(spark, source, str(tmp_path)))
            == expected
        )
    assert "n_rows=4" in caplog.text
    assert (
        collect_sorted_rows(
            jobs_by_sector(
                spark, source, str(tmp_path), first_year=2030, last_year=2031
            )
        )
        == expected
    )


def test_reads_sources_from_catalog(spark, source):
    session = spark.newSession()
    with pytest.raises(
        MissingInputError, match="job_records is missing from the catalog"
    ):
        jobs_by_sector(session, None)
    for name in ("job_records", "municipalities"):
        session.read.parquet(f"{source}/{name}.parquet").createTempView(name)
    assert jobs_by_sector(session, None).count() == 4


def test_refresh_overwrites_only_affected_year_partitions(spark, tmp_path):
    schema = "ano int, id_municipio string"
    overwrite_year_partitions(
        spark.createDataFrame([(2022, "1"), (2023, "1"), (2023, "2")], schema),
        str(tmp_path),
        1,
    )
    mtimes_before = get_file_mtimes(tmp_path / "ano=2022")
    for _ in range(2):
        result_df = overwrite_year_partitions(
            spark.createDataFrame([(2023, None), (2024, "1")], schema), str(tmp_path), 2
        )
        assert collect_sorted_rows(result_df) == [
            (2022, "1", 1),
            (2023, None, 2),
            (2024, "1", 2),
        ]
    assert (
        overwrite_year_partitions(
            spark.createDataFrame([], schema), str(tmp_path), 3
        ).count()
        == 3
    )
    assert get_file_mtimes(tmp_path / "ano=2022") == mtimes_before
