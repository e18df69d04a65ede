"""Data quality checks for the raw tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    nullif,
    spark_partition_id,
    split,
    struct,
    when,
)

from panelspark.functions.numeric import to_indicator, null_to_zero, total
from panelspark.functions.parsing import INVALID_ID, id_from_number, id_from_text
from panelspark.functions.periods import event_date
from panelspark.functions.sectors import (
    DEFAULT_TO_SERVICES,
    MERGED_SERVICES,
    STRICT,
    leading_division,
)
from panelspark.operators.panel import union_by_name
from panelspark.operators.skew import ROWS_PER_SALT, SaltPlan, salted_join
from panelspark.plans.employment.extracts import JOBS
from panelspark.plans.firms.flows import MEMBER_FLAGS
from panelspark.plans.workspace import Workspace
from panelspark.sources.scratch import materialize, stores_result

# Maps each source table to the column that holds the municipality's statistical code.
ID_COLUMNS = {
    "job_records": "id_municipio",
    "municipal_population": "id_municipio",
    "municipal_gdp": "id_municipio",
    "phone_density": "id_municipio",
    "human_development": "id_municipio",
    "payment_months": "municipio_ibge",
    "homicide_rates": "codigo",
}


def registry_checks() -> dict[str, Column]:
    """Return the failure conditions for registry rows, keyed by check name.

    Requires the ``n_registered`` and ``n_sites`` columns, which only need to be populated for anomalous firms.
    """
    is_member = col("opcao_mei").isin(*MEMBER_FLAGS)
    start = event_date(col("data_ini"))
    end = event_date(col("data_fim"))
    return {
        "repeated_firm": col("n_registered") > 1,
        "unknown_flag": col("opcao_mei").isNull() | ~col("opcao_mei").isin("S", "N"),
        "no_start": is_member & start.isNull(),
        "end_before_start": is_member & (end < start),
        "no_site": is_member & (col("n_sites") == 0),
    }


def site_checks() -> dict[str, Column]:
    """Return the failure conditions for establishment rows, keyed by check name.

    Requires the count and flag columns joined by ``find_invalid_firm_rows``.
    """
    return {
        "repeated_site": col("n_copies") > 1,
        "not_registered": col("n_registered") == 0,
        "null_mun": col("mun").isNull(),
        "unknown_mun": col("is_unknown"),
        "bad_cnae": col("cnae").isNull() | ~col("cnae").rlike(r"\A[0-9]{7}\z"),
    }


def find_invalid_firm_rows(
    registry: DataFrame, sites: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Return the registry and establishment rows that fail a check, with ``source_table`` and ``failed_checks``.

    Cross-row checks are pre-aggregated into tables of only the invalid keys and hot keys. These are materialized so
    that Spark can broadcast them if they are small, and their row counts determine the number of salts per hot key.
    """
    is_hot_key = col("n_sites") > ROWS_PER_SALT
    firm_keys = union_by_name(
        [
            registry.selectExpr("cnpj_basico", "true AS is_registry"),
            sites.select("cnpj_basico"),
        ]
    )
    firm_stats = materialize(
        firm_keys.groupBy("cnpj_basico")
        .agg(
            count("is_registry").alias("n_registered"),
            count_if(col("is_registry").isNull()).alias("n_sites"),
        )
        .filter((col("n_registered") != 1) | (col("n_sites") == 0) | is_hot_key)
    )
    # Use a struct as the join key so that null site numbers compare equal.
    keyed_sites = sites.withColumn("site", struct("cnpj_basico", "cnpj_ordem"))
    duplicate_sites = materialize(
        keyed_sites.groupBy("site")
        .agg(count("*").alias("n_copies"))
        .filter("n_copies > 1")
    )
    known_municipalities = municipalities.select(
        col("id_municipio_rf").alias("mun"), lit(True).alias("is_known")
    )
    municipality_stats = materialize(
        sites.groupBy("mun")
        .agg(count("*").alias("n_sites"))
        .join(known_municipalities.distinct(), "mun", "left")
        .filter(col("is_known").isNull() | is_hot_key)
        .select(
            "mun",
            col("n_sites").alias("n_in_place"),
            col("is_known").isNull().alias("is_unknown"),
        )
    )

    enriched_registry = _marked(registry, firm_stats, "cnpj_basico", "n_registered")
    enriched_sites = _marked(keyed_sites, firm_stats, "cnpj_basico", "n_sites")
    enriched_sites = _marked(enriched_sites, duplicate_sites, "site", "n_copies")
    enriched_sites = _marked(enriched_sites, municipality_stats, "mun", "n_in_place")
    return union_by_name(
        [
            _filter_failed_rows(
                enriched_registry, "firm_registry", registry_checks(), registry.columns
            ),
            _filter_failed_rows(
                enriched_sites, "firm_sites", site_checks(), sites.columns
            ),
        ]
    )


@stores_result
def firm_source_checks(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write invalid firm rows to ``firm_quarantine`` and return the number of rows that fail each check."""
    workspace = Workspace(spark, source_dir, output_dir)
    invalid_rows = find_invalid_firm_rows(
        *(
            workspace.raw(name)
            for name in ("firm_registry", "firm_sites", "municipalities")
        )
    )
    check_names = [*registry_checks(), *site_checks()]
    counts = workspace.store("firm_quarantine", invalid_rows).agg(
        *(
            count_if(array_contains("failed_checks", name)).alias(name)
            for name in check_names
        )
    )
    return counts.unpivot([], check_names, "check_name", "n_rows")


def municipality_id_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each source's IDs with ``municipalities``, counting unparseable rows, unknown IDs and missing IDs."""
    workspace = Workspace(spark, source_dir)

    def count_source_ids(source: str, id_col: str) -> DataFrame:
        # Aggregate by raw code first so that each code is parsed once rather than once per row.
        code_counts = workspace.raw(source).groupBy(id_col).count()
        parse_id = (
            id_from_text
            if dict(code_counts.dtypes)[id_col] == "string"
            else id_from_number
        )
        parsed_id = nullif(parse_id(col(id_col)), lit(INVALID_ID))
        return code_counts.select(parsed_id.alias("id"), col("count").alias(source))

    id_cols = {"municipalities": "id_municipio", **ID_COLUMNS}
    source_counts = union_by_name(
        count_source_ids(source, id_col) for source, id_col in id_cols.items()
    )
    counts_by_id = source_counts.groupBy("id").agg(
        *(total(source).alias(source) for source in id_cols)
    )

    is_valid = col("id").isNotNull()
    is_known = col("municipalities") > 0
    audits = [
        struct(
            lit(source).alias("source_table"),
            total(source).alias("n_rows"),
            total(when(~is_valid, col(source))).alias("n_unreadable"),
            count_if(is_valid & (col(source) > 0)).alias("n_ids"),
            count_if(is_valid & ~is_known & (col(source) > 0)).alias("n_unknown"),
            count_if(is_valid & is_known & (col(source) == 0)).alias("n_uncovered"),
        )
        for source in ID_COLUMNS
    ]
    return counts_by_id.agg(array(*audits).alias("audits")).select(inline("audits"))


def sector_rule_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each industry division's sector under the three classification rules, with establishment and job counts."""
    workspace = Workspace(spark, source_dir)
    sites = workspace.raw("firm_sites").select(
        col("cnae").alias("code"), lit(1).alias("sites")
    )
    job_records = workspace.raw("job_records").select(col("cnae_2").alias("code"), JOBS)
    division_totals = (
        union_by_name([sites, job_records])
        .groupBy(null_to_zero(leading_division(col("code"))).alias("division"))
        .agg(total("sites").alias("n_sites"), total(JOBS).alias("n_jobs"))
    )
    rules = (STRICT, DEFAULT_TO_SERVICES, MERGED_SERVICES)
    strict, default, merged = (rule.classify(col("division")) for rule in rules)
    return division_totals.select(
        "division",
        strict.alias("setor_strict"),
        default.alias("setor_default"),
        merged.alias("setor_last_wins"),
        to_indicator((strict == default) & (strict == merged)).alias("rules_agree"),
        "n_sites",
        "n_jobs",
    )


def _marked(
    df: DataFrame, key_stats: DataFrame, join_key: str, count_col: str
) -> DataFrame:
    """Left-join ``key_stats`` to ``df``, salting hot keys based on the per-key row count in ``count_col``.

    The salt comes from the partition ID because a hot key's rows may be exact duplicates, which would hash identically.
    """
    df = df if "split" in df.columns else df.withColumn("split", spark_partition_id())
    return salted_join(
        df,
        key_stats,
        SaltPlan(key_stats, [join_key], col(count_col)),
        col("split"),
        "left",
    )


def _filter_failed_rows(
    df: DataFrame, source: str, checks: Mapping[str, Column], columns: list[str]
) -> DataFrame:
    failed_checks = concat_ws(
        ",", *(when(condition, name) for name, condition in checks.items())
    )
    return df.filter(failed_checks != "").select(
        lit(source).alias("source_table"),
        split(failed_checks, ",").alias("failed_checks"),
        *columns
    )
