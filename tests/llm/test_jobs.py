"""End-to-end tests for the jobs and the corpus pipeline."""

import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length

import corpus_pipeline
from panelspark.llm import jobs
from panelspark.llm.tables import read_table
from panelspark.plans.statements import load_statement
from panelspark.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import assert_same_table, data_dir


@pytest.fixture
def folder() -> str:
    return data_dir("sf0.01")


def run_reference_sql(name: str, source_dir: str):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{source_dir}/{table}.parquet'"
            )
        return connection.sql(load_statement(name)).to_arrow_table()


@pytest.mark.parametrize(
    "job", [jobs.url_verdicts, jobs.repeated_passages, jobs.benchmark_overlap]
)
def test_job_matches_reference_sql(spark, folder, job):
    assert_same_table(
        job(spark, folder).toArrow(), run_reference_sql(job.__name__, folder)
    )


@pytest.mark.parametrize(
    ("job", "label", "n_folds", "fold"),
    [(jobs.toxicity_scores, "toxic", 3, 1), (jobs.quality_scores, "quality", 5, 0)],
)
def test_predicts_held_out_labels_without_leakage(
    spark, folder, tmp_path, job, label, n_folds, fold
):
    scores = job(spark, folder).toArrow()
    labels = pq.read_table(f"{folder}/labels.parquet").to_pandas()
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_folds == fold
    )
    predictions = labels[held_out].merge(scores.to_pandas())
    assert (
        predictions.held_out.all()
        and (predictions.predicted == predictions[label]).mean() > 0.94
    )

    labels.loc[held_out, label] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    read_table(spark, folder, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_table(job(spark, str(tmp_path)).toArrow(), scores)


def test_every_pipeline_stage_modifies_the_corpus(spark, folder):
    docs = read_table(spark, folder, "documents")
    columns = docs.columns
    sizes = [docs.agg(count("*"), F.sum("n_chars")).first()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
        sizes.append(docs.agg(count("*"), F.sum("n_chars")).first())
        assert (
            docs.columns == columns
            and 0.75 * sizes[-2][0] < sizes[-1][0]
            and sizes[-1][1] < sizes[-2][1]
        )

    clean_rows = {tuple(row) for row in docs.collect()}
    copy_counts = Counter(
        tuple(row)[: len(columns)]
        for row in corpus_pipeline.run(spark, folder).collect()
    )
    assert set(copy_counts) < clean_rows and max(copy_counts.values()) > 1
    assert docs.where(length("text") != col("n_chars")).isEmpty()


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_and_empty_input(spark, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    source_dir = data_dir("sf0.001")
    edge_cases = documents(
        spark, EDGE_CASE_TEXTS * 2, [None, *range(-len(EDGE_CASE_TEXTS) + 1, 0)] * 2
    )
    docs = with_conflicting_columns(
        read_table(spark, source_dir, "documents").unionByName(
            edge_cases, allowMissingColumns=True
        )
    )

    result = stage(spark, docs, source_dir)
    assert result.columns[
        : len(docs.columns)
    ] == docs.columns and preserves_conflicting_columns(result)
    assert stage(spark, docs.limit(0), source_dir).isEmpty()
