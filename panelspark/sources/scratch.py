"""Materialization of intermediate tables in the cluster's shared storage.

A result that is read several times, or that feeds the next iteration, is written under ``spark.checkpoint.dir``
and read back. Unlike a cache it survives executor loss, and unlike a plain checkpoint it has accurate size
statistics, which Spark uses to decide whether to broadcast.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from itertools import count

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from panelspark.errors import PanelsparkError
from panelspark.session import overridden, shuffle_cleanup
from panelspark.sources import filesystem

Materializer = Callable[[DataFrame], DataFrame]

# Per-process subdirectory of the shared directory.
_RUN_FOLDER = f"panelspark-{uuid.uuid4().hex}"
_active_materializer: ContextVar[Materializer | None] = ContextVar(
    "scratch_scope", default=None
)

# One open writer per output partition avoids a sort. Past this limit, a task sorts only its remaining rows.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "128"}
# Spark can count rows from Parquet footers, but only with its V2 reader.
_AGGREGATE_PUSHDOWN_SETTINGS = {"spark.sql.parquet.aggregatePushdown": "true"}
_V2_READER_SETTINGS = {"spark.sql.sources.useV1SourceList": ""}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Local sessions default to a temp directory deleted at exit."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise PanelsparkError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_temp_dir().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{_RUN_FOLDER}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate its lineage. The result is valid until the active ``scratch_scope`` exits."""
    materializer = _active_materializer.get()
    return (
        materializer(rows)
        if materializer
        else _write_and_read(
            rows, new_scratch_path(rows.sparkSession, "materialized/table")
        )
    )


def materialize_with_metrics(
    rows: DataFrame, keep: Materializer = materialize, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and collect aggregate ``metrics`` during the write."""
    observation = Observation()
    materialized_df = keep(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized_df, observation.get


def materialize_with_count(
    rows: DataFrame, keep: Materializer = materialize
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and collect the row count during the write."""
    materialized_df, metrics = materialize_with_metrics(rows, keep, n_rows=F.count("*"))
    return materialized_df, metrics["n_rows"]


def discard_materialized(spark: SparkSession) -> None:
    """Delete the tables this process materialized outside any scope, such as job results. Call after saving them."""
    _remove_folder(spark, f"{get_shared_folder(spark)}/{_RUN_FOLDER}/materialized")


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer whose tables are deleted when the context exits."""
    with scratch_folder(spark) as scratch_dir:
        yield lambda rows: _write_and_read(rows, f"{scratch_dir}/{uuid.uuid4().hex}")


@contextmanager
def successive_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Like ``scratch_tables``, but for iterative algorithms: each table is deleted once the next is written."""
    with scratch_folder(spark) as scratch_dir:
        counter = count()

        def materialize_iteration(rows: DataFrame) -> DataFrame:
            iteration = next(counter)
            materialized_df = _write_and_read(rows, f"{scratch_dir}/{iteration}")
            _remove_folder(spark, f"{scratch_dir}/{iteration - 1}")
            return materialized_df

        yield materialize_iteration


@contextmanager
def partitioned_table(rows: DataFrame, by: Sequence[str]) -> Iterator[DataFrame]:
    """Materialize ``rows`` as a temporary table partitioned by the low-cardinality columns in ``by``.

    Filters on those columns use partition pruning, and counts grouped by them read only Parquet metadata.
    """
    spark = rows.sparkSession
    with scratch_folder(spark) as scratch_dir, overridden(
        spark, _AGGREGATE_PUSHDOWN_SETTINGS
    ):
        with overridden(spark, _CONCURRENT_WRITER_SETTINGS | _V2_READER_SETTINGS):
            rows.write.parquet(scratch_dir, mode="errorifexists", partitionBy=list(by))
            partitioned_df = spark.read.schema(rows.schema).parquet(scratch_dir)
        yield partitioned_df.select(*rows.columns)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique scratch path and delete it recursively on exit."""
    scratch_dir = new_scratch_path(spark, "scratch")
    try:
        yield scratch_dir
    finally:
        _remove_folder(spark, scratch_dir)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all tables materialized in this context on exit. Save or collect results before leaving it."""
    with scratch_tables(spark) as materializer, _use_materializer(materializer):
        yield


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate tables."""
    with scratch_tables(spark) as materializer:
        with _use_materializer(materializer):
            result_df = build()
        return materialize(result_df)


def cleans_up(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to materialize its result so that its intermediate tables can be deleted on return."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        return materialize_result(spark, lambda: job(spark, *args, **kwargs))

    return wrapper


def stores_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Like ``cleans_up``, but skip the redundant write for a job that saves its own result."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


@contextmanager
def _use_materializer(keep: Materializer) -> Iterator[None]:
    token = _active_materializer.set(keep)
    try:
        yield
    finally:
        _active_materializer.reset(token)


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="panelspark-", ignore_cleanup_errors=True)


def _remove_folder(spark: SparkSession, owned_dir: str) -> None:
    fs, hadoop_path = filesystem.resolve_path(spark, owned_dir)
    fs.delete(hadoop_path, True)


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    with shuffle_cleanup(rows.sparkSession):
        rows.write.parquet(path, mode="errorifexists")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
