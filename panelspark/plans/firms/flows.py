"""Micro-firm entry and exit counts.

Each registry row holds the dates of a firm's micro-entrepreneur spell, and the firm's establishments (sites) provide
its municipality and sector. Every (registry row, site) pair is counted. To avoid a many-to-many join explosion, both
sides are pre-aggregated by firm and their counts multiplied, so firms with many sites or duplicate registry rows add
little extra cost.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from panelspark.functions.numeric import to_indicator, null_to_zero, total
from panelspark.functions.periods import parse_date_number, event_date, year_of_date
from panelspark.functions.sectors import DEFAULT_TO_SERVICES, leading_division
from panelspark.operators.panel import running_sum, union_by_name
from panelspark.operators.skew import plan_salts, aggregate_and_join, sum_measures
from panelspark.plans.design import STUDY_YEARS
from panelspark.plans.workspace import Workspace
from panelspark.sources.scratch import cleans_up, stores_result

MEMBER_FLAGS = ("S",)
FLOW_KEYS = ("mun", "setor", "ano")
FLOWS = ("entradas", "saidas")

_shared_events_scope: ContextVar[ExitStack | None] = ContextVar(
    "sharing_events", default=None
)


def filter_members(
    registry: DataFrame, flags: Sequence[str] = MEMBER_FLAGS
) -> DataFrame:
    """Return registry rows whose micro-entrepreneur flag exactly matches one of ``flags``."""
    return registry.filter(col("opcao_mei").isin(*flags))


def site_sector() -> Column:
    """Return an expression that maps an establishment's ``cnae`` code to its sector."""
    return DEFAULT_TO_SERVICES.classify(leading_division(col("cnae")))


def explode_spell_events(
    spells: DataFrame,
    period_col: str = "ano",
    to_period: Callable[[Column], Column] = year_of_date,
    by: Sequence[str] = (),
) -> DataFrame:
    """Explode spells into one row per entry or exit, with its firm and period. Each event counts independently."""
    start, end = (
        to_period(event_date(col(date_col))).alias(period_col)
        for date_col in ("data_ini", "data_fim")
    )
    events = spells.select(
        "cnpj_basico", *by, posexplode(array(start, end)).alias("saidas", period_col)
    )
    return events.filter(col(period_col).isNotNull()).withColumn(
        "entradas", 1 - col("saidas")
    )


def join_site_counts(
    facts: DataFrame,
    measures: Sequence[str],
    sites: DataFrame,
    by: Sequence[str],
    registry: DataFrame | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Join each firm's aggregated ``facts`` to its ``n_sites`` grouped by ``by``, which may include ``setor``.

    Each side is shuffled once. Hot keys are detected in ``sites`` and in ``registry``, the source of the facts, which
    can be omitted if they are pre-aggregated. A chain still has one row per municipality after aggregation, so hot
    keys are salted on ``by``. Sites with a null municipality are excluded.

    ``n_rows`` is the combined row count of ``sites`` and ``registry``, used to size the join. If ``registry`` is
    passed without it, computing the count takes an extra scan of both tables.
    """
    valid_sites = sites.filter(col("mun").isNotNull()).withColumn(
        "setor", site_sector()
    )
    valid_sites = valid_sites.select("cnpj_basico", *by, lit(1).alias("n_sites"))
    firm_keys = union_by_name(
        df.select("cnpj_basico") for df in (sites, registry) if df is not None
    )
    salts = plan_salts(firm_keys, ["cnpj_basico"])
    if n_rows is None and registry is not None:
        n_rows = firm_keys.count()
    return aggregate_and_join(
        valid_sites, facts, [*measures, "n_sites"], salts, xxhash64(*by), n_rows
    )


def count_flows(
    events: DataFrame,
    sites: DataFrame,
    keys: Sequence[str] = FLOW_KEYS,
    registry: DataFrame | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Count entries and exits by ``keys``, which must include ``mun``. Each firm's events count once per site."""
    firms = join_site_counts(
        events,
        FLOWS,
        sites,
        [key for key in keys if key not in events.columns],
        registry,
        n_rows,
    )
    return firms.groupBy(*keys).agg(
        *(F.sum(col(flow) * col("n_sites")).alias(flow) for flow in FLOWS)
    )


def count_member_flows(
    registry: DataFrame, sites: DataFrame, n_rows: int | None = None
) -> DataFrame:
    """Count member entries and exits by municipality, sector and year. See ``join_site_counts`` for ``n_rows``."""
    return count_flows(
        explode_spell_events(filter_members(registry)),
        sites,
        registry=registry,
        n_rows=n_rows,
    )


def sum_flows(flows: DataFrame) -> DataFrame:
    """Sum entries and exits, grouping by all other columns."""
    return sum_measures(flows, FLOWS)


@contextmanager
def resident_events(registry: DataFrame) -> Iterator[DataFrame]:
    """Cache aggregated member events, partitioned by firm, to avoid reshuffling them for each batch of sites.

    The events are unpersisted when this context exits, or when the enclosing ``sharing_events`` exits if there is one.
    """
    events = (
        sum_flows(explode_spell_events(filter_members(registry)))
        .repartition("cnpj_basico")
        .persist()
    )
    with ExitStack() as stack:
        (_shared_events_scope.get() or stack).callback(events.unpersist)
        yield events


@contextmanager
def sharing_events() -> Iterator[None]:
    """Keep ``resident_events`` cached until this context exits, so per-batch job runs aggregate the registry once.

    Spark looks up cached data by query plan, so the registry files must not change while the context is active.
    """
    with ExitStack() as stack:
        token = _shared_events_scope.set(stack)
        stack.callback(_shared_events_scope.reset, token)
        yield


def build_yearly_flows(workspace: Workspace) -> DataFrame:
    """Run ``count_member_flows`` on the raw tables."""
    return count_member_flows(
        workspace.raw("firm_registry"), workspace.raw("firm_sites")
    )


def with_stock(
    flows: DataFrame,
    series_keys: Sequence[str] = ("mun", "setor"),
    time_col: str = "ano",
) -> DataFrame:
    """Add ``estoque_mei``, the running total of entries minus exits within each series. It may be negative."""
    return flows.withColumn(
        "estoque_mei",
        running_sum(col("entradas") - col("saidas"), series_keys, time_col),
    )


def store_firm_flows(workspace: Workspace, flows: DataFrame | None = None) -> DataFrame:
    """Pipeline stage: write the sparse flow table with its running stock, sorted by key."""
    flows = build_yearly_flows(workspace) if flows is None else flows
    # Range-partition so that the running sum and the output sort share a single shuffle.
    sorted_flows = with_stock(flows.repartitionByRange("mun")).sortWithinPartitions(
        *FLOW_KEYS
    )
    return workspace.store("firm_flows", sorted_flows)


@stores_result
def firm_flows(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute micro-firm entries, exits and running stock for each municipality, sector and year with an event."""
    return store_firm_flows(Workspace(spark, source_dir, output_dir))


def firm_spells(
    spark: SparkSession, source_dir: str, flags: Sequence[str] = MEMBER_FLAGS
) -> DataFrame:
    """Return the start and end year of each micro-entrepreneur spell, using 0 for missing years."""
    spells = filter_members(Workspace(spark, source_dir).raw("firm_registry"), flags)
    start, end = (
        null_to_zero(year_of_date(parse_date_number(col(date_col))))
        for date_col in ("data_ini", "data_fim")
    )
    return spells.select("cnpj_basico", start.alias("ano_ini"), end.alias("ano_fim"))


@cleans_up
def firm_flows_counting_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute national entries and exits by sector and year under three counting rules.

    ``per_site`` is the rule used in the study. ``with_former_members`` uses only the dates and ignores the membership
    flag. ``per_firm`` counts each member once per sector and year, regardless of its number of establishments.
    """
    workspace = Workspace(spark, source_dir)
    registry = workspace.raw("firm_registry").withColumn(
        "is_member", to_indicator(col("opcao_mei").isin(*MEMBER_FLAGS))
    )
    events = explode_spell_events(registry, by=["is_member"])
    firms = join_site_counts(
        events, FLOWS, workspace.raw("firm_sites"), ["setor"], registry
    )

    is_member = col("is_member")
    n_sites = col("n_sites")
    rules = {
        "per_site": lambda count: count * n_sites * is_member,
        "with_former_members": lambda count: count * n_sites,
        "per_firm": lambda count: least(count, is_member),
    }
    rule_structs = [
        struct(
            lit(name).alias("counting_rule"),
            *(rule(col(flow)).alias(flow) for flow in FLOWS)
        )
        for name, rule in rules.items()
    ]
    return (
        firms.select("setor", "ano", inline(array(*rule_structs)))
        .filter(col("entradas") + col("saidas") > 0)
        .groupBy("counting_rule", "setor", "ano")
        .agg(*(F.sum(flow).alias(flow) for flow in FLOWS))
    )


@cleans_up
def firm_cohort_survival(
    spark: SparkSession, source_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Compute survival counts and rates by sector, entry cohort and age.

    This shows whether firms registered after the launch survive as long as earlier ones. Spells whose end year
    precedes their start year are excluded.
    """
    workspace = Workspace(spark, source_dir)
    start_year = col("ano_ini")
    end_year = col("ano_fim")
    registry = workspace.raw("firm_registry")
    spells = (
        filter_members(registry)
        .withColumn("ano_ini", year_of_date(event_date(col("data_ini"))))
        .withColumn("ano_fim", year_of_date(event_date(col("data_fim"))))
        .filter(
            start_year.between(years[0], years[-1])
            & coalesce(end_year >= start_year, lit(True))
        )
        .select("cnpj_basico", "ano_ini", "ano_fim", lit(1).alias("n_spells"))
    )
    spell_counts = (
        join_site_counts(
            spells, ["n_spells"], workspace.raw("firm_sites"), ["setor"], registry
        )
        .groupBy("setor", "ano_ini", "ano_fim")
        .agg(F.sum(col("n_spells") * col("n_sites")).alias("n"))
    )
    year = start_year + col("idade")
    return (
        spell_counts.withColumn(
            "idade", explode(sequence(lit(0), years[-1] - start_year))
        )
        .groupBy("setor", "ano_ini", "idade")
        .agg(
            F.sum("n").alias("n_entered"),
            total(when(end_year == year, col("n"))).alias("n_exits"),
            total(when(end_year.isNull() | (end_year > year), col("n"))).alias(
                "n_active"
            ),
        )
        .withColumn("survival", col("n_active") / col("n_entered"))
    )
