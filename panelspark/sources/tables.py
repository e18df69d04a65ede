"""Parquet readers for the study's raw tables and the outputs of its pipeline stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import raise_error

from panelspark.errors import MissingInputError
from panelspark.sources import filesystem

RAW_SCHEMAS = {
    "firm_sites": (
        "cnpj_basico bigint, cnpj_ordem string, nome_fantasia string, cnae string, cnae_secundaria string, "
        "uf string, mun bigint, shard_no int"
    ),
    "firm_registry": (
        "cnpj_basico bigint, opcao_simples string, data_opcao_simples string, data_exclusao_simples string, "
        "opcao_mei string, data_ini string, data_fim string"
    ),
    "job_records": (
        "ano int, sigla_uf string, id_municipio string, cnae_2 string, quantidade_vinculos_ativos bigint, "
        "grau_instrucao_1985_2005 string, grau_instrucao_apos_2005 string"
    ),
    "payment_months": (
        "anomes int, municipio_ibge double, municipio string, estado string, qt_pagadorpf bigint, fetched_at timestamp"
    ),
    "payment_responses": "response_id bigint, data_base int, fetched_at timestamp, http_status int, payload string",
    "municipalities": (
        "id_municipio string, id_municipio_rf bigint, nome string, sigla_uf string, nome_uf string, centroide string"
    ),
    "municipal_population": "ano int, sigla_uf string, id_municipio string, populacao bigint",
    "municipal_gdp": "id_municipio string, ano int, pib double",
    "phone_density": "id_municipio string, ano int, mes int, densidade double",
    "human_development": "id_municipio string, ano int, idhm_e double",
    "homicide_rates": "sigla string, codigo string, municipio string, taxa_2018 string, taxa_2019 string",
    "county_panel": "countyreal bigint, ano int, lpop double, lemp double, first_treat int",
}


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema from ``<name>.parquet``, falling back to the ingested ``<name>``.

    A column missing from the files is not read as null: a job that uses it fails with an error naming the column.
    """
    path = f"{source_dir}/{name}.parquet"
    if not filesystem.exists(spark, path):
        path = f"{source_dir}/{name}"
        if not is_complete(spark, path):
            raise MissingInputError(f"Input table {name} is missing from {source_dir}")
    df = spark.read.schema(RAW_SCHEMAS[name]).parquet(path)
    if set(df.columns) <= filesystem.read_parquet_columns(spark, path):
        return df
    file_columns = {column.lower() for column in spark.read.parquet(path).columns}
    missing = [
        (column, dtype) for column, dtype in df.dtypes if column not in file_columns
    ]
    return df.withColumns(
        {
            name: raise_error(f"{path} has no column {name}").cast(dtype)
            for name, dtype in missing
        }
    )


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file or a directory with a ``_SUCCESS`` marker."""
    return filesystem.is_file(spark, path) or filesystem.exists(
        spark, f"{path}/_SUCCESS"
    )


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read a table that an earlier job wrote, refusing one that is absent or half-written."""
    if not is_complete(spark, path):
        reason = (
            "was left half-written" if filesystem.exists(spark, path) else "is missing"
        )
        raise MissingInputError(
            f"Input table {path} {reason}: run the job that writes it first"
        )
    return spark.read.parquet(path)
