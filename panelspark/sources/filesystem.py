"""Path utilities and marker files for any Hadoop-compatible file system."""

import json
import logging
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession

from panelspark.errors import MissingInputError

log = logging.getLogger(__name__)


def resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def filter_existing_paths(
    spark: SparkSession, paths: Sequence[str], allow_missing: bool = False
) -> list[str]:
    """Return the paths that exist. Raise on a missing path, or log and skip it if ``allow_missing`` is set."""
    existing_paths = []
    for path in paths:
        if exists(spark, path):
            existing_paths.append(str(path))
        elif allow_missing:
            log.warning("Skipping absent input %s", path)
        else:
            raise MissingInputError(f"Input {path} is missing")
    return existing_paths


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_parquet_columns(spark: SparkSession, path: str) -> set[str]:
    """Read column names from the first data file's footer, if any. Unlike schema inference, this runs no Spark job."""
    fs, hadoop_path = resolve_path(spark, path)
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        status = statuses.next()
        if status.isFile() and not status.getPath().getName().startswith(("_", ".")):
            reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
            schema = (
                reader.readFooter(spark._jsc.hadoopConfiguration(), status)
                .getFileMetaData()
                .getSchema()
            )
            return {schema.getFieldName(i) for i in range(schema.getFieldCount())}
    return set()


def read_marker(spark: SparkSession, path: str) -> dict:
    """Read a JSON marker file written by ``publish_marker``."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def publish_marker(spark: SparkSession, path: str, content: dict) -> None:
    """Atomically create a small JSON marker file, failing if it already exists."""
    fs, hadoop_path = resolve_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was published by another writer")
