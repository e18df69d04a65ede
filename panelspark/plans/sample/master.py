"""The master table: one row per municipality with all the columns needed for sample selection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from panelspark.functions.parsing import clean_id, extract_region
from panelspark.plans.municipalities.covariates import (
    build_covariates,
    store_covariate_table,
)
from panelspark.plans.municipalities.homicides import (
    clean_homicide_rates,
    read_homicide_export,
)
from panelspark.plans.payments.adoption import (
    NAME_COLUMNS,
    assign_treatment,
    store_adoption_treatment,
)
from panelspark.plans.workspace import Workspace
from panelspark.sources.scratch import materialize, stores_result

ADDED_COLUMNS = (
    "longitude",
    "latitude",
    "densidade_tel",
    "idhm_e",
    "pib_per_capita",
    "taxa_homicidio",
)


def assemble_master(
    treatment: DataFrame, covariates: DataFrame, homicides: DataFrame
) -> DataFrame:
    """Add covariates, homicide rate and region to the treatment labels, filling missing covariates and rates with 0.

    Rows that share a normalized ID are deduplicated by taking the maximum of each column.
    """
    sources = covariates.withColumn(
        "id_municipio", clean_id(col("id_municipio"))
    ).unionByName(homicides, allowMissingColumns=True)
    attributes = sources.groupBy("id_municipio").agg(
        *(F.max(column).alias(column) for column in ADDED_COLUMNS)
    )
    return (
        treatment.join(attributes, "id_municipio", "left")
        .fillna(0, ["populacao", *ADDED_COLUMNS])
        .withColumn("cod_regiao", extract_region("id_municipio"))
    )


def build_master(workspace: Workspace) -> DataFrame:
    """Build the master table from the raw tables and materialize it for reuse.

    ``NAME_COLUMNS`` are dropped because no downstream step needs them.
    """
    treatment = assign_treatment(
        workspace.raw("payment_months").drop(*NAME_COLUMNS),
        workspace.raw("municipal_population"),
    )
    homicides = clean_homicide_rates(workspace.raw("homicide_rates"))
    return materialize(
        assemble_master(treatment, build_covariates(workspace), homicides)
    )


def store_matching_master(
    workspace: Workspace, homicide_csv: str | None = None
) -> DataFrame:
    """Pipeline stage: write the master table from the stored labels and covariates, plus the homicide table or CSV."""
    treatment = workspace.stored("adoption_treatment")
    covariates = workspace.stored("covariate_table")
    if homicide_csv is None:
        homicides = clean_homicide_rates(workspace.raw("homicide_rates"))
    else:
        homicides = read_homicide_export(workspace.spark, homicide_csv)
    return workspace.store(
        "matching_master", assemble_master(treatment, covariates, homicides)
    )


@stores_result
def matching_master(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    homicide_csv: str | None = None,
) -> DataFrame:
    """Return each municipality's treatment labels, covariates, homicide rate and region, joined on normalized IDs."""
    workspace = Workspace(spark, source_dir, output_dir)
    store_adoption_treatment(workspace, workspace.raw("municipal_population"))
    store_covariate_table(workspace)
    return store_matching_master(workspace, homicide_csv)
