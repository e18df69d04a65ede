"""The main payment feed: one count per municipality and month, which later fetches may duplicate or update."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    get,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
)

from panelspark.functions.numeric import constant
from panelspark.functions.parsing import id_from_number
from panelspark.functions.periods import month_range, extract_year
from panelspark.plans.design import EARLY_MONTHS, LAST_MONTH, LAUNCH_MONTH
from panelspark.plans.workspace import Workspace
from panelspark.sources.envelopes import read_envelope_folders
from panelspark.sources.scratch import materialize, stores_result
from panelspark.sources.sinks import overwrite_table
from panelspark.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

MONTH_SCHEMA = (
    "id_municipio string, anomes int, qt_pagadorpf bigint, fetched_at timestamp"
)
# Schema of a single record in a response file.
RECORD_SCHEMA = "AnoMes int, Municipio_Ibge double, Municipio string, Estado string, QT_PagadorPF bigint, FetchedAt timestamp"


def municipality_id() -> Column:
    """Return a fetched row's normalized municipality ID, or null if its code is missing or not finite."""
    return id_from_number(col("municipio_ibge"))


def filter_identified_fetches(fetches: DataFrame) -> DataFrame:
    """Keep the fetched rows that have a municipality code and add ``id_municipio``."""
    has_code = col("municipio_ibge").try_cast("bigint").isNotNull()
    return fetches.filter(has_code).withColumn("id_municipio", municipality_id())


def get_latest_versions(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Deduplicate to the latest count per municipality and month, also computing any ``extra_aggs``.

    Ties on ``fetched_at`` are broken by the highest count, with nulls ranked lowest. Because this is a ``max``
    aggregation, the result does not depend on batching, row order or duplicates.
    """
    latest = F.max(struct("fetched_at", "qt_pagadorpf"))
    return df.groupBy("id_municipio", "anomes").agg(
        latest["qt_pagadorpf"].alias("qt_pagadorpf"),
        latest["fetched_at"].alias("fetched_at"),
        *extra_aggs,
    )


def keep_latest(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge two outputs of ``get_latest_versions``, keeping the latest row per municipality and month."""
    return get_latest_versions(stored.unionByName(changes))


def aggregate_earliest_months(
    versions: DataFrame, n_months: int = EARLY_MONTHS, *extra_aggs: Column
) -> DataFrame:
    """Collect each municipality's first ``n_months`` rows into the array ``months`` and compute their mean count.

    Missing months do not count towards ``n_months``. Months with a null count do, but are excluded from the mean.
    ``versions`` is the output of ``get_latest_versions``, so each collected list has at most one entry per month.
    """
    months = F.slice(
        sort_array(collect_list(struct("anomes", "qt_pagadorpf", "fetched_at"))),
        1,
        n_months,
    )
    counts = array_compact("months.qt_pagadorpf")
    mean = try_divide(
        aggregate(counts, lit(0.0), lambda acc, count: acc + count), size(counts)
    )
    return (
        versions.groupBy("id_municipio")
        .agg(months.alias("months"), *extra_aggs)
        .withColumn("intensidade_bruta", mean)
    )


def upsert_fetch(batch: DataFrame, table_dir: str, fetch_name: str) -> DataFrame:
    """Upsert one fetched batch into the table of latest counts in ``table_dir`` and return the updated table.

    Only the month partitions present in the batch are rewritten, and a failed merge leaves the table unchanged. Rows
    without a municipality ID are quarantined in the ``unidentified`` table, in the partition for ``fetch_name``.
    """
    unidentified = batch.filter(municipality_id().isNull())
    overwrite_table(unidentified, f"{table_dir}/unidentified/fetch={fetch_name}")
    table = VersionedTable(
        batch.sparkSession, table_dir, MONTH_SCHEMA, partition_by="anomes"
    )
    table.merge(get_latest_versions(filter_identified_fetches(batch)), keep_latest)
    return table.read()


def ingest_month_folders(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    first_month: int = LAUNCH_MONTH,
    last_month: int = LAST_MONTH,
) -> DataFrame:
    """Run ``ingest_responses`` on the ``<folder>/anomes=YYYYMM`` partitions in a month range, skipping missing ones."""
    folders = [
        f"{folder}/anomes={month}" for month in month_range(first_month, last_month)
    ]
    return ingest_responses(spark, folders, output_dir)


@stores_result
def ingest_responses(
    spark: SparkSession, folders: list[str], output_dir: str | None = None
) -> DataFrame:
    """Ingest folders of response files into the raw table ``payment_months``, adding the year column ``ano``.

    A missing ``FetchedAt`` defaults to the file's modification time. Corrupt files are listed in
    ``payment_months_quarantine`` and their count is logged.
    """
    workspace = Workspace(spark, None, output_dir)
    files = materialize(read_envelope_folders(spark, folders, RECORD_SCHEMA))
    quarantine_path = workspace.path("payment_months_quarantine")
    if n_corrupt := overwrite_table(
        files.filter("is_broken").select("file", "modified_at"), quarantine_path
    )["n_rows"]:
        log.warning(
            "Skipped %d broken response files, which %s lists",
            n_corrupt,
            quarantine_path,
        )
    records = files.select("modified_at", inline("value")).select(
        col("AnoMes").alias("anomes"),
        extract_year(col("AnoMes")).alias("ano"),
        *(
            col(field).alias(field.lower())
            for field in ("Municipio_Ibge", "Municipio", "Estado", "QT_PagadorPF")
        ),
        coalesce("FetchedAt", "modified_at").alias("fetched_at"),
    )
    return workspace.store_unless_empty("payment_months", records)


def early_payment_months(
    spark: SparkSession, source_dir: str, n_months: int = EARLY_MONTHS
) -> DataFrame:
    """Return each municipality's first reported months and the mean count that defines its adoption intensity."""
    fetches = Workspace(spark, source_dir).raw("payment_months")
    early_payments = aggregate_earliest_months(
        get_latest_versions(filter_identified_fetches(fetches)), n_months
    )
    return early_payments.select(
        "*", posexplode("months").alias("place", "month")
    ).select(
        "id_municipio",
        (col("place") + 1).alias("month_no"),
        "month.anomes",
        "month.qt_pagadorpf",
        "intensidade_bruta",
    )


def payment_month_gaps(
    spark: SparkSession,
    source_dir: str,
    first_month: int = LAUNCH_MONTH,
    last_month: int = LAST_MONTH,
) -> DataFrame:
    """Return each municipality's runs of consecutive missing months, including leading and trailing gaps."""
    months = month_range(first_month, last_month)
    calendar = constant(months, "array<int>")
    # Positions are 1-based, with 0 and len(months) + 1 as sentinel bounds. Out-of-range months also map to 0.
    position = array_position(calendar, col("anomes")).cast("int")
    bounds = sort_array(
        array_union(collect_set(position), array(lit(0), lit(len(months) + 1)))
    )
    by_municipality = filter_identified_fetches(
        Workspace(spark, source_dir).raw("payment_months")
    ).groupBy("id_municipio")

    prev_position = col("before")
    next_position = get("bounds", col("index") + 1)
    return (
        by_municipality.agg(bounds.alias("bounds"))
        .select("*", posexplode("bounds").alias("index", "before"))
        .filter(next_position - prev_position > 1)
        .select(
            "id_municipio",
            element_at(calendar, prev_position + 1).alias("first_missing"),
            element_at(calendar, next_position - 1).alias("last_missing"),
            (next_position - prev_position - 1).alias("n_months"),
        )
    )
