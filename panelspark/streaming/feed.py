"""Streaming ingestion from a landing directory into versioned tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelspark.session import overridden
from panelspark.sources.filesystem import filter_existing_paths
from panelspark.sources.scratch import scratch_scope
from panelspark.sources.tables import RAW_SCHEMAS
from panelspark.sources.versioned import VersionedTable

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Feed:
    """A file stream that reads ``landing_dir`` and stores its tables and checkpoint in a dedicated ``table_dir``.

    ``files_per_batch`` limits the micro-batch size. Without a ``poll_interval``, such as ``"5 minutes"``, a job
    processes the available files and returns; with one it runs until stopped. ``state_partitions`` sets the number
    of state store partitions, which adaptive query execution cannot tune. It is fixed on the first run and defaults
    to the session's shuffle partition count.
    """

    spark: SparkSession
    landing_dir: str
    table_dir: str
    files_per_batch: int | None = None
    poll_interval: str | None = None
    state_partitions: int | None = None

    def read(self, table_name: str) -> DataFrame:
        """Read the landing directory as a stream, using the schema of the raw table ``table_name``."""
        reader = self.spark.readStream.schema(RAW_SCHEMAS[table_name]).option(
            "recursiveFileLookup", True
        )
        # By default Spark ignores files more than a week older than the newest file it has seen.
        reader = reader.option("maxFileAge", "36500d")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(*filter_existing_paths(self.spark, [self.landing_dir]))

    def table(self, name: str, schema: str, **table_options) -> VersionedTable:
        """Return the versioned table ``name`` under this feed's ``table_dir``."""
        return VersionedTable(
            self.spark, f"{self.table_dir}/{name}", schema, **table_options
        )

    def run(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], object]
    ) -> None:
        """Run the stream, calling ``process_batch`` with each micro-batch's new or updated rows and its batch id.

        After a restart, the last batch may be replayed with the same id. Any state is stored off-heap in RocksDB,
        with changelog checkpointing so that each batch persists only its own state changes.
        """

        def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                process_batch(batch_df, batch_id)

        trigger = (
            {"processingTime": self.poll_interval}
            if self.poll_interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch_with_cleanup)
            .trigger(**trigger)
        )
        shuffle_settings = (
            {"spark.sql.shuffle.partitions": str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        # A streaming query copies the session settings on start, so they can be restored immediately.
        with overridden(self.spark, _ROCKSDB_STATE_SETTINGS | shuffle_settings):
            query = writer.start(checkpointLocation=f"{self.table_dir}/checkpoint")
        try:
            query.awaitTermination()
        finally:
            query.stop()
