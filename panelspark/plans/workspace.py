"""Input and output table locations for a job."""

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from panelspark.errors import MissingInputError
from panelspark.sources.scratch import new_scratch_path
from panelspark.sources.sinks import overwrite_table, overwrite_table_unless_empty
from panelspark.sources.tables import read_raw, read_stored


class Workspace:
    """Access to a job's raw tables and output directory.

    Without ``source_dir``, raw tables are read from the session catalog. Without ``output_dir``, outputs go to a new
    directory under ``spark.checkpoint.dir``. Raw tables listed in ``ingested`` are read from the output directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str | None,
        output_dir: str | None = None,
        ingested: Collection[str] = (),
    ):
        self.spark = spark
        self.ingested = ingested
        self.source_dir = source_dir
        self._output_dir = output_dir

    @cached_property
    def output_dir(self) -> str:
        """The output directory, defaulting to a new scratch path."""
        return self._output_dir or new_scratch_path(self.spark, "output")

    def raw(self, name: str) -> DataFrame:
        """Read a raw table by name."""
        if name in self.ingested:
            return read_raw(self.spark, self.output_dir, name)
        if self.source_dir is not None:
            return read_raw(self.spark, self.source_dir, name)
        if not self.spark.catalog.tableExists(name):
            raise MissingInputError(f"Input table {name} is missing from the catalog")
        return self.spark.table(name)

    def named(self, *names: str) -> list[DataFrame]:
        """Return raw tables from the catalog, first registering them as temp views if ``source_dir`` is set."""
        for name in names:
            df = self.raw(name)
            if self.source_dir is not None:
                df.createOrReplaceTempView(name)
        return [self.spark.table(name) for name in names]

    def path(self, name: str) -> str:
        """Return the path of the output table ``name``."""
        return f"{self.output_dir}/{name}"

    def stored(self, name: str) -> DataFrame:
        """Read a previously written output table."""
        return read_stored(self.spark, self.path(name))

    def store(self, name: str, df: DataFrame, **metrics: Column) -> DataFrame:
        """Overwrite an output table, log its row count and any additional ``metrics``, and read it back."""
        overwrite_table(df, self.path(name), **metrics)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def store_unless_empty(self, name: str, df: DataFrame) -> DataFrame:
        """Like ``store``, but preserve the existing output if ``df`` is empty."""
        if overwrite_table_unless_empty(df, self.path(name)) is None:
            return self.stored(name)
        return self.spark.read.schema(df.schema).parquet(self.path(name))
