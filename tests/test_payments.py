"""Tests for payment feeds and adoption metrics. All responses, including malformed ones, are synthetic."""

import math
from datetime import datetime

import numpy as np
import pytest

from panelspark.plans.payments.adoption import (
    adoption_cohorts,
    approx_treatment_cutoffs,
    assign_treatment,
)
from panelspark.plans.payments.months import payment_month_gaps, upsert_fetch
from panelspark.streaming.payments import track_annual_payments
from tests.support import make_raw_table, collect_sorted_rows, write_raw

EARLY = datetime(2021, 1, 1)
LATE = datetime(2021, 2, 1)


def make_responses(spark, payloads, month=202011, status=200):
    rows = [
        (response_id, month, status, payload)
        for response_id, payload in enumerate(payloads)
    ]
    return make_raw_table(
        spark, "payment_responses", "response_id data_base http_status payload", rows
    )


def fetches(spark, rows):
    return make_raw_table(
        spark, "payment_months", "municipio_ibge anomes qt_pagadorpf fetched_at", rows
    )


def make_population(spark, population_by_id: dict):
    rows = [
        (2020, municipality_id, population)
        for municipality_id, population in population_by_id.items()
    ]
    return make_raw_table(
        spark, "municipal_population", "ano id_municipio populacao", rows
    )


def test_intensity_is_six_month_mean_per_capita(spark):
    counts = [10, 20, None, 40, 50, 60, 1000]
    rows = [
        (float(municipality_id), 202101 + month, count, EARLY)
        for municipality_id in range(1, 5)
        for month, count in enumerate(counts)
    ]
    rows += [
        (5.0, 202101, 9, EARLY),
        (5.9, 202101, 3, LATE),
        (5.0, 202112, 5, LATE),
        (5.0, 202112, None, LATE),
    ]
    rows += [
        (6.0, 202101, 0, EARLY),
        (7.0, 202101, 1, EARLY),
        (math.nan, 202101, 1, EARLY),
        (None, 202101, 1, EARLY),
    ]
    population_df = make_population(
        spark,
        {"1": 72, "2": 18, "3": 0, "4": None, "5": 10, "5.0": 16, "6": 0, "n/d": 1},
    )

    treatment_df = assign_treatment(fetches(spark, rows), population_df)
    assert collect_sorted_rows(
        treatment_df,
        "id_municipio",
        "intensidade_bruta",
        "intensidade_relativa",
        "treat_quintil",
    ) == [
        ("0000001", 36.0, 0.5, None),
        ("0000002", 36.0, 1.0, None),
        ("0000003", 36.0, 1.0, 1),
        ("0000004", 36.0, None, None),
        ("0000005", 4.0, 0.25, 0),
        ("0000006", 0.0, None, None),
    ]


def test_adoption_cohorts_and_gaps_use_latest_counts(spark, tmp_path):
    rows = [
        (1.0, 202012, 100, EARLY),
        (1.0, 202012, 99, LATE),
        (1.0, 202203, 100, EARLY),
        (1.0, 202204, None, EARLY),
    ]
    months_df = fetches(spark, [*rows, (2.0, 202501, 1, EARLY)])
    source = write_raw(
        tmp_path,
        payment_months=months_df,
        municipal_population=make_population(spark, {"1": 10, "2": 10}),
    )

    assert collect_sorted_rows(adoption_cohorts(spark, source)) == [
        ("0000001", 202203, 2022),
        ("0000002", None, 0),
    ]
    assert collect_sorted_rows(adoption_cohorts(spark, source, threshold=5))[0] == (
        "0000001",
        202012,
        2020,
    )
    assert collect_sorted_rows(payment_month_gaps(spark, source)) == [
        ("0000001", 202011, 202011, 1),
        ("0000001", 202101, 202202, 14),
        ("0000001", 202205, 202412, 32),
        ("0000002", 202011, 202412, 50),
    ]


@pytest.mark.parametrize("order", ["aba", "ba"])
def test_upsert_keeps_latest_fetch_regardless_of_batch_order(spark, tmp_path, order):
    batches = {
        "a": [
            (1.0, 202101, 9, EARLY),
            (1.0, 202102, 4, EARLY),
            (None, 202101, 1, EARLY),
        ],
        "b": [(1.0, 202101, None, LATE)],
    }
    for batch_id in order:
        upserted_df = upsert_fetch(
            fetches(spark, batches[batch_id]), str(tmp_path), batch_id
        )
    assert collect_sorted_rows(upserted_df) == [
        ("0000001", 202101, None, LATE),
        ("0000001", 202102, 4, EARLY),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/unidentified"), "fetch", "qt_pagadorpf"
    ) == [("a", 1)]
