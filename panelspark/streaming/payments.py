"""Streaming payment totals and adoption intensity, handling late, duplicate and revised records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    count,
    count_if,
    inline,
    size,
)

from panelspark.functions.numeric import total
from panelspark.functions.parsing import extract_region
from panelspark.plans.design import EARLY_MONTHS
from panelspark.plans.payments.months import (
    MONTH_SCHEMA,
    aggregate_earliest_months,
    filter_identified_fetches,
    keep_latest,
    get_latest_versions,
)
from panelspark.plans.payments.responses import ANNUAL_KEYS, annual_totals
from panelspark.sources.versioned import merge_by_upsert
from panelspark.streaming.feed import Feed

ANNUAL_SCHEMA = (
    "municipio_ibge bigint, sigla_uf string, ano int, quantidade bigint, valor double"
)
REGIONAL_SCHEMA = "cod_regiao string, anomes int, n_municipios bigint, n_missing bigint, qt_pagadorpf bigint"
EARLY_SCHEMA = (
    "id_municipio string, months array<struct<anomes int, qt_pagadorpf bigint, fetched_at timestamp>>, "
    "intensidade_bruta double"
)


def track_annual_payments(feed: Feed) -> DataFrame:
    """Maintain annual payment totals per municipality from deduplicated response records.

    A page can be redelivered after any delay, so the state store keeps every distinct record on executor disks.
    """
    table = feed.table("payments_annual", ANNUAL_SCHEMA, partition_by="ano")

    def upsert_totals(totals_df: DataFrame, _batch_id: int) -> None:
        table.merge(totals_df, merge_by_upsert(*ANNUAL_KEYS))

    feed.run(annual_totals(feed.read("payment_responses")), upsert_totals)
    return table.read()


def compute_regional_totals(latest_df: DataFrame) -> DataFrame:
    """Aggregate the output of ``get_latest_versions`` by region and month.

    Returns the number of municipalities, the number with a null payment count, and total payments.
    """
    return latest_df.groupBy(
        extract_region("id_municipio").alias("cod_regiao"), "anomes"
    ).agg(
        count("*").alias("n_municipios"),
        count_if(col("qt_pagadorpf").isNull()).alias("n_missing"),
        total("qt_pagadorpf").alias("qt_pagadorpf"),
    )


def track_regional_payments(feed: Feed) -> DataFrame:
    """Maintain monthly totals per region from each municipality's latest count.

    A revision can lower a total, so the latest counts are stored in a separate table, from which the months
    affected by each batch are recomputed. Both steps are idempotent.
    """
    latest_table = feed.table("newest_counts", MONTH_SCHEMA, partition_by="anomes")
    totals_table = feed.table("regional_payments", REGIONAL_SCHEMA)

    def update_totals(batch_df: DataFrame, _batch_id: int) -> None:
        affected_months = latest_table.merge(
            get_latest_versions(filter_identified_fetches(batch_df)), keep_latest
        )
        totals_table.merge(
            compute_regional_totals(latest_table.read(affected_months)),
            merge_by_upsert("cod_regiao", "anomes"),
        )

    feed.run(feed.read("payment_months"), update_totals)
    return totals_table.read()


def track_early_intensity(feed: Feed, n_months: int = EARLY_MONTHS) -> DataFrame:
    """Maintain each municipality's mean payment count over its first ``n_months`` reported months.

    Only those months need to be stored, because a month displaced by an earlier one can never re-enter the window.
    Each batch writes rows only for the municipalities it contains.
    """

    def aggregate_fetches(fetches_df: DataFrame) -> DataFrame:
        return aggregate_earliest_months(get_latest_versions(fetches_df), n_months)

    def merge_deltas(deltas_df: DataFrame) -> DataFrame:
        return aggregate_fetches(deltas_df.select("id_municipio", inline("months")))

    table = feed.table("early_intensity", EARLY_SCHEMA, fold=merge_deltas)
    stream_df = filter_identified_fetches(feed.read("payment_months"))
    feed.run(
        stream_df,
        lambda batch_df, batch_id: table.append(
            aggregate_fetches(batch_df), "fetches", batch_id
        ),
    )
    return table.read().select(
        "id_municipio",
        size("months").alias("n_months"),
        array_min("months.anomes").alias("first_month"),
        array_max("months.anomes").alias("last_month"),
        "intensidade_bruta",
    )
