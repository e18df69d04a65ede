"""Employer filing extracts. Municipality names are joined after aggregation to keep the join small."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from panelspark.functions.numeric import total
from panelspark.functions.sectors import STRICT, UNCLASSIFIED, leading_division
from panelspark.plans.design import STUDY_YEARS
from panelspark.plans.workspace import Workspace
from panelspark.sources.catalog import run_sql_file
from panelspark.sources.sinks import overwrite_partitions

JOBS = "quantidade_vinculos_ativos"
SECTOR_KEYS = ("ano", "id_municipio", "setor")
EXTRACT_QUERY = Path(__file__).with_name("named_filings.spark.sql")


def sum_by_sector(
    records: DataFrame,
    first_year: int = STUDY_YEARS[0],
    last_year: int = STUDY_YEARS[-1],
) -> DataFrame:
    """Aggregate jobs and ``n_filings`` by year, municipality and sector, excluding unclassified employers.

    Filings with a null municipality form a separate group. ``records`` may be a streaming DataFrame.
    """
    return (
        records.filter(col("ano").between(first_year, last_year))
        .withColumn("setor", STRICT.classify(leading_division(col("cnae_2"))))
        .filter(col("setor") != UNCLASSIFIED)
        .groupBy(*SECTOR_KEYS)
        .agg(total(JOBS).cast("double").alias(JOBS), count("*").alias("n_filings"))
    )


def with_municipality_name(totals: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Add ``nome_municipio`` to the output of ``sum_by_sector``; unmatched municipality IDs get a null name."""
    names = municipalities.select("id_municipio", col("nome").alias("nome_municipio"))
    measures = [column for column in totals.columns if column not in SECTOR_KEYS]
    return totals.join(names, "id_municipio", "left").select(
        "ano", "id_municipio", "nome_municipio", "setor", *measures
    )


def extract_jobs_by_sector(
    workspace: Workspace,
    first_year: int = STUDY_YEARS[0],
    last_year: int = STUDY_YEARS[-1],
) -> DataFrame:
    """Aggregate jobs from the catalog tables by year, municipality and sector, and add municipality names."""
    records, municipalities = workspace.named("job_records", "municipalities")
    return with_municipality_name(
        sum_by_sector(records, first_year, last_year).drop("n_filings"), municipalities
    )


def store_jobs_by_sector(
    workspace: Workspace,
    first_year: int = STUDY_YEARS[0],
    last_year: int = STUDY_YEARS[-1],
) -> DataFrame:
    """Pipeline stage: write the ``jobs_by_sector`` table unless the extract is empty."""
    return workspace.store_unless_empty(
        "jobs_by_sector", extract_jobs_by_sector(workspace, first_year, last_year)
    )


def overwrite_year_partitions(
    extract: DataFrame, table_dir: str, load_no: int
) -> DataFrame:
    """Load a release into the year-partitioned jobs table in ``table_dir`` and return the updated table.

    Each year partition present in ``extract`` is overwritten with rows tagged with ``load_no``. All other
    partitions are left untouched.
    """
    batch = extract.withColumn("load_no", lit(load_no))
    overwrite_partitions(batch, table_dir, "ano")
    return (
        extract.sparkSession.read.schema(batch.schema)
        .parquet(table_dir)
        .select(*batch.columns)
    )


def jobs_by_sector(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    first_year: int = STUDY_YEARS[0],
    last_year: int = STUDY_YEARS[-1],
) -> DataFrame:
    """Compute formal job totals for each year, municipality and broad sector with filings."""
    return store_jobs_by_sector(
        Workspace(spark, source_dir, output_dir), first_year, last_year
    )


def jobs_extract(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    first_year: int = STUDY_YEARS[0],
    sql_file: str | Path = EXTRACT_QUERY,
) -> DataFrame:
    """Extract all filings from ``first_year`` onward, with municipality names."""
    workspace = Workspace(spark, source_dir, output_dir)
    workspace.named("job_records", "municipalities")
    return workspace.store(
        "jobs_extract", run_sql_file(spark, sql_file, first_year=first_year)
    )


def jobs_by_education(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate jobs by year, municipality and education level, coalescing the pre- and post-2005 education codes.

    The older code takes precedence when both are present. Filings without a state, an education code or a known
    municipality are dropped.
    """
    workspace = Workspace(spark, source_dir)
    group_keys = ["ano", "sigla_uf", "id_municipio", "escolaridade"]
    names = (
        workspace.raw("municipalities")
        .select("id_municipio", col("nome").alias("municipio_nome"))
        .dropna()
    )
    return (
        workspace.raw("job_records")
        .withColumn(
            "escolaridade",
            coalesce("grau_instrucao_1985_2005", "grau_instrucao_apos_2005"),
        )
        .dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(total(JOBS).alias("total_vinculos"))
        .join(names, "id_municipio")
        .select(
            "ano",
            "sigla_uf",
            "id_municipio",
            "municipio_nome",
            "escolaridade",
            "total_vinculos",
        )
    )
