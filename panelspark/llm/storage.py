"""Streaming file I/O for Spark tasks on shared storage: a mounted directory, HDFS or an object store."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from panelspark.sources.filesystem import resolve_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified with its scheme, so that every executor resolves it the same way as Spark."""
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def open_file(path: str) -> pa.NativeFile:
    """Open a path returned by ``qualify_path`` for random-access reads."""
    filesystem, resolved_path = _resolve_filesystem(path)
    return filesystem.open_input_file(resolved_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that failed or retried task attempts never expose partial output."""
    filesystem, resolved_path = _resolve_filesystem(path)
    parent_dir, _, filename = resolved_path.rpartition("/")
    temp_path = f"{parent_dir}/.{filename}.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(parent_dir)
    try:
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            yield stream
        filesystem.move(temp_path, resolved_path)
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"\Afile:(//)?", "", path)
    return fs.FileSystem.from_uri(quote(re.sub(r"\As3[an]:", "s3:", path), safe="/:@"))
