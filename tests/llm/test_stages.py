"""Tests for materialized stages: resuming after a failure and rejecting a resume when the input has changed."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, upper, when

import corpus_pipeline
from panelspark.errors import InvalidInputError
from panelspark.llm import jobs
from panelspark.llm.__main__ import main
from panelspark.llm.stages import materialize_stages
from tests.llm.corpus import documents
from tests.support import data_dir, collect_sorted_rows


def drop_empty(spark, docs, source_dir):
    return docs.filter("text != ''")


def shout(spark, docs, source_dir):
    return docs.withColumn("text", upper("text"))


def crash(spark, docs, source_dir):
    return docs.withColumn(
        "text", when(col("doc_id") == 3, raise_error("lost")).otherwise(col("text"))
    )


@pytest.fixture
def folders(spark, tmp_path) -> tuple[str, str]:
    documents(spark, ["one", None, "", "café"]).write.parquet(
        f"{tmp_path}/corpus/documents.parquet"
    )
    return f"{tmp_path}/corpus", f"{tmp_path}/output"


def test_rerun_resumes_after_last_completed_stage(spark, folders):
    with pytest.raises(PySparkException, match="lost"):
        materialize_stages(spark, [("filter", drop_empty), ("edit", crash)], *folders)

    report = materialize_stages(spark, [("filter", crash), ("edit", shout)], *folders)
    assert collect_sorted_rows(report.drop("path")) == [
        (1, "filter", 2, 8, True),
        (2, "edit", 2, 8, False),
    ]
    assert collect_sorted_rows(spark.read.parquet(report.collect()[-1].path)) == [
        (0, "ONE"),
        (3, "CAFÉ"),
    ]


def test_resume_fails_when_upstream_stages_or_input_change(spark, folders):
    stages = [("filter", drop_empty), ("edit", shout)]
    materialize_stages(spark, stages, *folders)
    with pytest.raises(InvalidInputError, match="Stage edit"):
        materialize_stages(spark, [("another", shout), stages[1]], *folders)

    documents(spark, ["more"], [9]).write.parquet(
        f"{folders[0]}/documents.parquet", mode="append"
    )
    with pytest.raises(InvalidInputError, match="Stage filter"):
        materialize_stages(spark, stages, *folders)


def test_handles_empty_stage_output(spark, folders):
    report = materialize_stages(
        spark,
        [("filter", lambda _, docs, __: docs.limit(0)), ("edit", shout)],
        *folders,
    )
    assert collect_sorted_rows(report, "n_docs", "text_bytes") == [(0, 0), (0, 0)]


def test_materialized_pipeline_matches_direct_run(spark, tmp_path):
    source_dir = data_dir("sf0.001")
    corpus_pipeline.main(["--source", source_dir, "--output", str(tmp_path)])
    report = corpus_pipeline.store(spark, source_dir, str(tmp_path)).collect()

    assert [row.reused for row in report] == [True] * len(corpus_pipeline.STAGES)
    assert collect_sorted_rows(
        spark.read.parquet(report[-1].path)
    ) == collect_sorted_rows(corpus_pipeline.run(spark, source_dir))


def test_cli_writes_job_output(spark, tmp_path):
    source_dir = data_dir("sf0.001")
    main(["url_verdicts", "--source", source_dir, "--output", f"{tmp_path}/verdicts"])
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/verdicts")
    ) == collect_sorted_rows(jobs.url_verdicts(spark, source_dir))
