"""A versioned Parquet table with atomic, exactly-once batch updates."""

import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from panelspark.operators.bounded import collect_distinct_values, create_literal_df
from panelspark.sources import filesystem
from panelspark.sources.scratch import scratch_tables

MergeStrategy = Callable[[DataFrame, DataFrame], DataFrame]

RETAINED_VERSIONS = 3
DELTAS_PER_COMPACTION = 8

_DEFAULT_PARTITION = "all"
# Manifests and data directories written by this process. Only these are eligible for deletion.
_owned_paths: set[str] = set()


@dataclass(frozen=True)
class VersionedTable:
    """A table whose updates never modify the files visible to readers.

    An update writes the changed partitions to a new directory under ``data/``, then commits a numbered manifest
    under ``versions/``. The manifest records the current directory of each partition and the last batch id from
    each feed, so data and progress are committed atomically. A failed update commits nothing. Concurrent writers
    are not supported. ``partition_by`` must be a non-null integer column.

    If ``fold`` is set, the table is merge-on-read: ``append`` writes deltas and ``fold`` reduces them to one row per
    key. Files written by this process are deleted once none of the last ``RETAINED_VERSIONS`` references them.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: str | None = None
    fold: Callable[[DataFrame], DataFrame] | None = None

    def read(self, partitions: Iterable[int | str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to the given partitions."""
        data_dirs = self._current()["folders"]
        selected_partitions = (
            data_dirs if partitions is None else {str(value) for value in partitions}
        )
        paths = [
            f"{self.path}/data/{data_dir}"
            for value, data_dir in data_dirs.items()
            if value in selected_partitions
        ]
        if not paths:
            return create_literal_df(self.spark, [], self.schema).limit(0)
        df = self.spark.read.schema(self.schema).parquet(*paths)
        return self.fold(df) if self.fold and len(paths) > 1 else df

    def last_batches(self) -> dict[str, int]:
        """Return the last committed batch id for each feed."""
        return self._current()["feeds"]

    def holds(self, feed: str | None, batch_id: int = 0) -> bool:
        """Return whether ``batch_id`` or a later batch from ``feed`` has been committed."""
        return batch_id <= self.last_batches().get(feed, -1)

    def merge(
        self,
        changes_df: DataFrame,
        strategy: MergeStrategy,
        feed: str | None = None,
        batch_id: int = 0,
    ) -> list[str]:
        """Rewrite the affected partitions with ``strategy(existing_df, changes_df)`` and return their values.

        Already committed batches are skipped, which makes retries idempotent even for additive merges.
        """
        if self.holds(feed, batch_id):
            return []
        manifest = self._current()
        with scratch_tables(self.spark) as materializer:
            affected_partitions = None
            if self.partition_by:
                changes_df = materializer(changes_df)
                affected_partitions = collect_distinct_values(
                    changes_df, self.partition_by
                )
            written_dirs = self._write(
                strategy(self.read(affected_partitions), changes_df), manifest
            )
        self._publish(manifest, manifest["folders"] | written_dirs, feed, batch_id)
        return list(written_dirs)

    def append(
        self, changes_df: DataFrame, feed: str | None = None, batch_id: int = 0
    ) -> None:
        """Append ``changes_df``, already reduced to one row per key, as a delta.

        The cost scales with the size of the changes rather than the table. Compaction is tiered: every
        ``DELTAS_PER_COMPACTION`` deltas at one level are merged into a single delta at the next, so each row is
        rewritten once per level and readers scan few directories.
        """
        if self.holds(feed, batch_id):
            return
        manifest, to_compact = self._current(), []
        for level in count():
            level_deltas = [
                name for name in manifest["folders"] if name.startswith(f"{level}:")
            ]
            if len(level_deltas) + 1 < DELTAS_PER_COMPACTION:
                break
            to_compact += level_deltas
        df = self.read(to_compact).unionByName(changes_df)
        (delta_dir,) = self._write(
            self.fold(df) if to_compact else df, manifest
        ).values()
        unchanged_dirs = {
            name: data_dir
            for name, data_dir in manifest["folders"].items()
            if name not in to_compact
        }
        self._publish(
            manifest,
            unchanged_dirs | {f"{level}:{manifest['version']}": delta_dir},
            feed,
            batch_id,
        )

    def obsolete_folders(self, n_versions: int = 1) -> list[str]:
        """List data directories not referenced by any of the last ``n_versions`` versions.

        Those written by earlier runs must be cleaned up by a separate retention job.
        """
        manifests = [
            filesystem.read_marker(self.spark, path)
            for path in self._markers()[-n_versions:]
        ]
        referenced_dirs = {
            data_dir.split("/")[0]
            for manifest in manifests
            for data_dir in manifest["folders"].values()
        }
        names = filesystem.list_names(self.spark, f"{self.path}/data")
        return [
            f"{self.path}/data/{name}" for name in names if name not in referenced_dirs
        ]

    def _publish(
        self, manifest: dict, data_dirs: dict[str, str], feed: str | None, batch_id: int
    ) -> None:
        version = manifest["version"] + 1
        feeds = manifest["feeds"] | ({feed: batch_id} if feed else {})
        manifest_path = f"{self.path}/versions/{version:012d}.json"
        filesystem.publish_marker(
            self.spark,
            manifest_path,
            {"version": version, "folders": data_dirs, "feeds": feeds},
        )
        _owned_paths.add(manifest_path)
        expired_paths = [
            *self._markers()[:-RETAINED_VERSIONS],
            *self.obsolete_folders(RETAINED_VERSIONS),
        ]
        for path in _owned_paths.intersection(expired_paths):
            fs, hadoop_path = filesystem.resolve_path(self.spark, path)
            fs.delete(hadoop_path, True)
            _owned_paths.remove(path)

    def _write(self, df: DataFrame, manifest: dict) -> dict[str, str]:
        data_dir = f"{manifest['version'] + 1}-{uuid.uuid4().hex}"
        target_path = f"{self.path}/data/{data_dir}"
        _owned_paths.add(target_path)
        if self.partition_by is None:
            df.write.parquet(target_path, compression="snappy")
            return {_DEFAULT_PARTITION: data_dir}
        # Partition by a copy to keep the column in the files, so directories from several versions read as one table.
        partitioned_df = df.withColumn("part", col(self.partition_by)).hint(
            "rebalance", "part"
        )
        partitioned_df.write.parquet(
            target_path, partitionBy="part", compression="snappy"
        )
        names = filesystem.list_names(self.spark, target_path)
        return {
            name.removeprefix("part="): f"{data_dir}/{name}"
            for name in names
            if name.startswith("part=")
        }

    def _markers(self) -> list[str]:
        names = filesystem.list_names(self.spark, f"{self.path}/versions")
        return [
            f"{self.path}/versions/{name}" for name in names if name.endswith(".json")
        ]

    def _current(self) -> dict:
        if manifest_paths := self._markers():
            return filesystem.read_marker(self.spark, manifest_paths[-1])
        return {"version": 0, "folders": {}, "feeds": {}}


def merge_by_upsert(*keys: str) -> MergeStrategy:
    """Return a merge strategy that upserts rows on ``keys`` using null-safe equality."""

    def upsert(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        join_condition = [existing_df[key].eqNullSafe(changes_df[key]) for key in keys]
        return existing_df.join(changes_df, join_condition, "left_anti").unionByName(
            changes_df
        )

    return upsert


def merge_by_sum(*keys: str) -> MergeStrategy:
    """Return a merge strategy that groups existing and incoming rows by ``keys`` and sums all other columns."""

    def sum_by_key(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name) for name in existing_df.columns if name not in keys
        ]
        return existing_df.unionByName(changes_df).groupBy(*keys).agg(*sums)

    return sum_by_key
