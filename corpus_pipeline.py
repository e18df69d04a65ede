"""Five-stage pipeline that turns raw documents into a shuffled training mix.

Each stage takes a SparkSession, the previous stage's documents and the corpus directory. Its output is written to
Parquet and read back, so no stage depends on the executors that ran the previous one. Running
``corpus_pipeline.py --source CORPUS --output OUT`` persists every stage's output and resumes on a rerun.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from panelspark.llm.decontamination import decontaminate
from panelspark.llm.jobs import build_quality_model
from panelspark.llm.mixing import mix_sources
from panelspark.llm.quality import filter_quality_documents
from panelspark.llm.simhash import drop_near_duplicates
from panelspark.llm.stages import materialize_stages
from panelspark.llm.substrings import deduplicate_substrings
from panelspark.llm.tables import read_table
from panelspark.session import build_session
from panelspark.sources.scratch import materialize_result


def filter_by_quality(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Train a quality classifier on the labels and drop the documents it rejects. Null text is treated as empty."""
    return filter_quality_documents(docs, build_quality_model(spark, docs, source_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. All texts with no words form a single cluster."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Deduplicate passages and recompute ``n_chars`` if present. Documents left with no words are dropped."""
    deduped = deduplicate_substrings(docs)
    return (
        deduped.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Drop documents that contain text from a benchmark item. Null and empty texts are kept."""
    return decontaminate(docs, read_table(spark, source_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Upsample or downsample each source (including null) by the square root of its size, then shuffle."""
    return mix_sources(docs)


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("benchmark_leaks", remove_benchmark_leaks),
    ("mix", mix),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, deleting each intermediate table once the next is written."""

    def run_stages(n_stages: int) -> DataFrame:
        if n_stages == 0:
            return read_table(spark, source_dir, "documents")
        _, stage = STAGES[n_stages - 1]
        return materialize_result(
            spark, lambda: stage(spark, run_stages(n_stages - 1), source_dir)
        )

    return run_stages(len(STAGES))


def store(spark: SparkSession, source_dir: str, output_dir: str) -> DataFrame:
    """Like ``run``, but persist every stage and skip completed ones. Return a report of outputs and their paths."""
    return materialize_stages(
        spark, STAGES, source_dir, output_dir, other_inputs=("labels", "benchmark")
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline with ``store`` and print the report."""
    parser = argparse.ArgumentParser(
        description="From raw documents to a shuffled training mix."
    )
    parser.add_argument(
        "--source",
        required=True,
        help="folder of the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the stages' tables; name it again to resume",
    )
    arguments = parser.parse_args(argv)
    store(build_session(), arguments.source, arguments.output).show(truncate=False)


if __name__ == "__main__":
    main()
