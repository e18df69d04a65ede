"""Ingestion and cleaning of homicide rates from a spreadsheet export in which every field is a string."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelspark.functions.parsing import clean_id, parse_decimal
from panelspark.plans.workspace import Workspace
from panelspark.sources.delimited import read_below_title
from panelspark.sources.scratch import stores_result

# Maps the export's headers to the raw table's column names.
EXPORT_COLUMNS = {
    "Sigla": "sigla",
    "Código": "codigo",
    "Município": "municipio",
    "2018": "taxa_2018",
    "2019": "taxa_2019",
}


def clean_homicide_rates(rates: DataFrame) -> DataFrame:
    """Normalize the ID and parse the 2019 rate of every raw row. Unparseable rates become null."""
    return rates.select(
        clean_id(col("codigo")).alias("id_municipio"),
        "municipio",
        parse_decimal(col("taxa_2019")).alias("taxa_homicidio"),
    )


def read_homicide_export(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV exports that have a title line above the header and apply ``clean_homicide_rates``."""
    required_columns = {
        header: EXPORT_COLUMNS[header] for header in ("Código", "Município", "2019")
    }
    return clean_homicide_rates(read_below_title(spark, path, required_columns))


@stores_result
def ingest_homicides(
    spark: SparkSession, path: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the CSV exports into the raw table ``homicide_rates``, keeping all ``EXPORT_COLUMNS``."""
    return Workspace(spark, None, output_dir).store(
        "homicide_rates", read_below_title(spark, path, EXPORT_COLUMNS)
    )
