"""Streaming aggregates of firm flows and formal employment from establishment files and employer filings."""

from pyspark.sql import DataFrame

from panelspark.plans.employment.extracts import (
    SECTOR_KEYS,
    sum_by_sector,
    with_municipality_name,
)
from panelspark.plans.firms.flows import count_flows, resident_events, sum_flows
from panelspark.sources.versioned import merge_by_upsert
from panelspark.streaming.feed import Feed

FLOW_SCHEMA = "mun bigint, setor string, ano int, entradas bigint, saidas bigint"
JOBS_SCHEMA = (
    "ano int, id_municipio string, nome_municipio string, setor string, quantidade_vinculos_ativos double, "
    "n_filings bigint"
)


def track_firm_flows(feed: Feed, registry: DataFrame) -> DataFrame:
    """Maintain firm entries and exits by municipality, sector and year from streamed sites and a static registry.

    Each batch is pre-aggregated by firm before joining the registry, which a streaming join could not do for a large
    chain. The counts are appended as a delta and committed with the batch id to prevent double counting.

    The registry is re-aggregated on every run, unless the runs share a ``sharing_events`` context.
    """
    table = feed.table("firm_flows", FLOW_SCHEMA, fold=sum_flows)
    with resident_events(registry) as events:

        def append_batch(sites_df: DataFrame, batch_id: int) -> None:
            table.append(count_flows(events, sites_df), "sites", batch_id)

        feed.run(feed.read("firm_sites"), append_batch)
    return table.read()


def track_jobs_by_sector(feed: Feed, municipalities: DataFrame) -> DataFrame:
    """Maintain job and filing totals by year, municipality and sector, enriched with municipality names.

    Running totals are held in the state store. Each batch upserts the totals that changed, which is idempotent
    and rewrites only the affected year partitions.
    """
    table = feed.table("jobs_by_sector", JOBS_SCHEMA, partition_by="ano")

    def upsert_totals(totals_df: DataFrame, _batch_id: int) -> None:
        table.merge(
            with_municipality_name(totals_df, municipalities),
            merge_by_upsert(*SECTOR_KEYS),
        )

    feed.run(sum_by_sector(feed.read("job_records")), upsert_totals)
    return table.read()
