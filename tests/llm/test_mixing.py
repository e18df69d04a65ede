"""Tests for source mixing: target shares, Poisson sampling and global shuffle order."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from panelspark.errors import InvalidInputError
from panelspark.llm.mixing import (
    mix_sources,
    build_poisson_cdf,
    compute_repetition_rates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


@pytest.fixture
def docs(spark):
    """Return equal-length documents: 8,100 from the web, 900 from books and 100 with a null source."""
    source_expr = (
        "CASE WHEN id < 8100 THEN 'web' WHEN id < 9000 THEN 'books' END AS source"
    )
    return spark.range(9_100, numPartitions=3).selectExpr(
        "id AS doc_id", "'nine byte' AS text", source_expr
    )


@pytest.mark.parametrize("rate", [0.0, 0.3, 7.5, 2_000.0])
def test_cdf_matches_poisson_distribution(spark, rate):
    min_count, cdf = spark.range(1).select(*build_poisson_cdf(lit(rate))).first()
    counts = range(min_count + len(cdf))
    pmf = [
        math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) if rate else k == 0
        for k in counts
    ]
    np.testing.assert_allclose(cdf, np.cumsum(pmf)[min_count:], atol=1e-10)


def test_cdf_has_poisson_moments_at_very_large_rate(spark):
    rate = 1e7
    min_count, cdf = spark.range(1).select(*build_poisson_cdf(col("id") + rate)).first()
    pmf = np.diff(cdf, prepend=0)
    deviations = min_count - rate + np.arange(len(cdf))
    assert pmf @ deviations == pytest.approx(0, abs=1e-5)
    assert pmf @ deviations**2 == pytest.approx(rate, rel=1e-7)


def test_default_weight_is_square_root_of_source_size(docs):
    shares = dict(
        collect_sorted_rows(compute_repetition_rates(docs), "source", "target_share")
    )
    assert shares == pytest.approx({"web": 9 / 13, "books": 3 / 13, None: 1 / 13})


def test_mix_matches_target_weights_with_poisson_counts(docs):
    mixed = mix_sources(
        docs, {"web": 2, "books": 1, None: 1, "absent": 9}, epochs=2
    ).collect()
    source_counts = Counter(row.source for row in mixed)
    for source, expected in {"web": 9_100, "books": 4_550, None: 4_550}.items():
        assert abs(source_counts[source] - expected) < 4 * math.sqrt(expected)

    copy_counts = np.bincount(
        [row.doc_id for row in mixed if row.source == "web"], minlength=8_100
    )
    assert copy_counts.var() == pytest.approx(9_100 / 8_100, rel=0.08)
    assert (copy_counts == 0).mean() == pytest.approx(
        math.exp(-9_100 / 8_100), abs=0.02
    )


def test_shuffle_order_is_global_and_depends_only_on_seed(docs):
    mixed = mix_sources(docs).collect()
    assert [row.shuffle_key for row in mixed] == sorted(
        row.shuffle_key for row in mixed
    )
    assert (
        abs(np.corrcoef([row.doc_id for row in mixed], range(len(mixed)))[0, 1]) < 0.05
    )
    assert mix_sources(docs.repartition(7), broadcast_bytes=0).collect() == mixed
    assert mix_sources(docs, seed=1).collect() != mixed


def test_single_document_can_be_upsampled_to_half_of_the_mix(docs):
    skewed = docs.withColumn(
        "source", when(col("doc_id") == 0, "rare").otherwise("web")
    )
    copies = [
        copy
        for (copy,) in collect_sorted_rows(
            mix_sources(skewed, {"rare": 1, "web": 1}).filter("doc_id = 0"), "copy"
        )
    ]
    assert copies == list(range(len(copies))) and abs(len(copies) - 4_550) < 300


def test_excludes_unweighted_sources_and_rejects_negative_weights(docs):
    assert collect_sorted_rows(
        mix_sources(docs, {"books": 1}, epochs=0.1).select("source").distinct()
    ) == [("books",)]
    assert mix_sources(docs, {"absent": 1}).isEmpty()
    with pytest.raises(InvalidInputError):
        mix_sources(docs, {"web": -1})


def test_handles_edge_case_rows(spark):
    ids = [None, 1, 1, *range(3, len(EDGE_CASE_TEXTS))]
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS, ids).withColumn("source", lit(None)), "copy"
    )
    mixed = mix_sources(docs, epochs=20)

    assert {row.text for row in mixed.collect()} == set(
        EDGE_CASE_TEXTS
    ) and preserves_conflicting_columns(mixed)
    assert mixed.columns == [
        *docs.columns[:-1],
        "repetition_rate",
        "copy",
        "shuffle_key",
    ]
    assert mix_sources(docs.limit(0)).isEmpty()
