"""Municipality covariates and coordinates, joined from five source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, log

from panelspark.estimators.regression import cross_fit
from panelspark.functions.geo import parse_wkt_point
from panelspark.functions.numeric import clip, finite, to_indicator, per_capita
from panelspark.plans.design import CENSUS_YEAR, COVARIATE_YEAR
from panelspark.plans.workspace import Workspace
from panelspark.sources.scratch import cleans_up, materialize

SOURCES = (
    "municipalities",
    "municipal_gdp",
    "municipal_population",
    "phone_density",
    "human_development",
)


def join_covariates(
    municipalities: DataFrame,
    gdp: DataFrame,
    population: DataFrame,
    phone_density: DataFrame,
    human_development: DataFrame,
    year: int = COVARIATE_YEAR,
    census_year: int = CENSUS_YEAR,
) -> DataFrame:
    """Join the sources into one row per municipality that has GDP and population rows for ``year``.

    December phone density and the census education index are left-joined, so they are null where missing.
    """

    def select_for_year(df: DataFrame, target_year: int, value_col: str) -> DataFrame:
        return df.filter(col("ano") == target_year).select("id_municipio", value_col)

    longitude, latitude = parse_wkt_point(col("centroide"))
    return (
        municipalities.join(select_for_year(gdp, year, "pib"), "id_municipio")
        .join(select_for_year(population, year, "populacao"), "id_municipio")
        .join(
            select_for_year(phone_density.filter(col("mes") == 12), year, "densidade"),
            "id_municipio",
            "left",
        )
        .join(
            select_for_year(human_development, census_year, "idhm_e"),
            "id_municipio",
            "left",
        )
        .select(
            "id_municipio",
            "nome",
            "sigla_uf",
            longitude.alias("longitude"),
            latitude.alias("latitude"),
            "populacao",
            finite(col("densidade")).alias("densidade_tel"),
            finite(col("idhm_e")).alias("idhm_e"),
            per_capita(col("pib"), col("populacao")).alias("pib_per_capita"),
        )
    )


def impute_education(covariates: DataFrame) -> DataFrame:
    """Impute missing education index values from population, GDP per capita and phone density.

    The regression is cross-fitted, so a municipality's own index never leaks into its prediction. Without training
    data, the prediction falls back to 0.5, the midpoint of the scale.
    """
    features = {
        "log_populacao": log("populacao"),
        "log_pib_per_capita": log("pib_per_capita"),
        "densidade_tel": col("densidade_tel"),
    }
    features_df = materialize(
        covariates.withColumns(features).select("id_municipio", "idhm_e", *features)
    )
    estimate = cross_fit(features_df, "id_municipio", "idhm_e", list(features))
    return (
        features_df.withColumn("estimate", estimate)
        .withColumn("predicted", coalesce(clip(col("estimate"), 0.0, 1.0), lit(0.5)))
        .select(
            "id_municipio",
            "idhm_e",
            to_indicator(col("idhm_e").isNull()).alias("imputed"),
            "predicted",
            coalesce("idhm_e", "predicted").alias("idhm_e_filled"),
        )
    )


def build_covariates(workspace: Workspace) -> DataFrame:
    """Build the covariates by applying ``join_covariates`` to the raw tables."""
    return join_covariates(*(workspace.raw(source) for source in SOURCES))


def store_covariate_table(workspace: Workspace) -> DataFrame:
    """Pipeline stage: join the named source tables and write the covariate table."""
    return workspace.store_unless_empty(
        "covariate_table", join_covariates(*workspace.named(*SOURCES))
    )


def covariate_table(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each municipality's coordinates and pre-launch population, GDP per capita, phone density and education."""
    return store_covariate_table(Workspace(spark, source_dir, output_dir))


@cleans_up
def covariate_imputation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impute the missing education index values that the master table would fill with zero."""
    return impute_education(build_covariates(Workspace(spark, source_dir)))
