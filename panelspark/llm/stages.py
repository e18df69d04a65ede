"""Run corpus pipeline stages with checkpoints so that a new Spark application can resume after a failure.

Each stage writes its documents to a uniquely named directory and then publishes a commit marker that points to it.
Partially written tables are therefore never read, and no output is overwritten or deleted.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, lit, octet_length, xxhash64

from panelspark.errors import InvalidInputError
from panelspark.llm.tables import read_table, table_path
from panelspark.operators.bounded import create_literal_df
from panelspark.session import shuffle_cleanup
from panelspark.sources import filesystem
from panelspark.sources.scratch import scratch_scope
from panelspark.sources.sinks import overwrite_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

REPORT_SCHEMA = "stage_no int, stage string, n_docs bigint, text_bytes bigint, reused boolean, path string"


def materialize_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    source_dir: str,
    output_dir: str,
    other_inputs: Sequence[str] = (),
) -> DataFrame:
    """Run ``stages`` in order on the ``documents`` table in ``source_dir``, writing each result under ``output_dir``.

    Returns one row per stage with its output document count, text bytes and ``path``. Stages completed by an earlier
    run are skipped and marked ``reused``. To avoid mixing results from different corpora, raises
    ``InvalidInputError`` if the files of ``documents`` or the ``other_inputs`` tables, or any upstream stages, have
    changed since that run.
    """
    docs = read_table(spark, source_dir, "documents")
    input_version = _fingerprint_inputs(spark, source_dir, ["documents", *other_inputs])
    report = []
    for stage_no, (name, stage) in enumerate(stages, start=1):
        marker_path = f"{output_dir}/{stage_no}-{name}.json"
        reused = filesystem.exists(spark, marker_path)
        if not reused:
            table = f"{stage_no}-{name}-{uuid.uuid4().hex}"
            with scratch_scope(spark), shuffle_cleanup(spark):
                text_bytes = coalesce(F.sum(octet_length("text")), lit(0))
                metrics = overwrite_table(
                    stage(spark, docs, source_dir),
                    f"{output_dir}/{table}",
                    text_bytes=text_bytes,
                )
            filesystem.publish_marker(
                spark, marker_path, {"origin": input_version, "table": table, **metrics}
            )

        marker = filesystem.read_marker(spark, marker_path)
        if marker["origin"] != input_version:
            raise InvalidInputError(
                f"Stage {name} in {output_dir} was made from other input; choose a new folder"
            )
        input_version = marker["table"]
        path = f"{output_dir}/{marker['table']}"
        docs = spark.read.parquet(path)
        report.append(
            (stage_no, name, marker["n_rows"], marker["text_bytes"], reused, path)
        )
    return create_literal_df(spark, report, REPORT_SCHEMA)


def _fingerprint_inputs(
    spark: SparkSession, source_dir: str, tables: Sequence[str]
) -> str:
    """Hash the paths, sizes and modification times of the tables' files without reading their contents."""
    paths = [table_path(source_dir, name) for name in tables]
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return str(
        files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
    )
