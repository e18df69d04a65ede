"""Tests for the matching master table and matched sample selection."""

import numpy as np
import pandas as pd
import pytest

from panelspark.errors import MissingInputError
from panelspark.plans.municipalities.covariates import (
    covariate_imputation,
    impute_education,
)
from panelspark.plans.sample.master import store_matching_master
from panelspark.plans.sample.selection import COVARIATES, MatchingSample, flag_matches
from panelspark.plans.statements import load_statement
from panelspark.plans.workspace import Workspace
from tests import brute_force
from tests.support import collect_sorted_rows, run_duckdb


def make_master(spark, municipalities):
    """Build a master table from (id, treatment, latitude, population, education) rows, with other inputs constant."""
    schema = "id_municipio string, treat_x int, latitude double, populacao double, idhm_e double"
    df = spark.createDataFrame(municipalities, schema)
    constants = [
        "0D AS longitude",
        "80D AS densidade_tel",
        "9D AS pib_per_capita",
        "0D AS taxa_homicidio",
    ]
    return df.selectExpr("*", "left(id_municipio, 1) AS cod_regiao", *constants)


def get_matched_ids(master_df, **options):
    flagged_df = flag_matches(master_df, ["treat_x"], **options)
    assert flagged_df.count() == master_df.count()
    return [
        municipality_id
        for (municipality_id,) in collect_sorted_rows(
            flagged_df.where("keep_match_x = 1"), "id_municipio"
        )
    ]


@pytest.fixture(scope="module")
def sample(study) -> pd.DataFrame:
    """Return the test data's matching sample with one row per unit, including propensity scores."""
    sample_pdf = (
        run_duckdb(load_statement("matching_samples"), study)
        .to_pandas()
        .query("cut == 'quintil'")
    )
    x = sample_pdf[list(COVARIATES)].to_numpy()
    treated = sample_pdf.arm.to_numpy() == 1
    scores = brute_force.logistic_probabilities(
        (x - x.mean(0)) / x.std(0, ddof=1), treated, ridge=1
    )
    positions = brute_force.whiten_covariates(x, treated).tolist()
    unit_columns = {
        "stratum": sample_pdf.cod_regiao,
        "id": sample_pdf.id_municipio,
        "seeker": treated,
        "position": positions,
    }
    return pd.DataFrame(
        {**unit_columns, "gauge": [[]] * len(sample_pdf), "score": scores}
    ).sort_values("id")


def test_matching_respects_buffer_radius_and_caliper(spark):
    master_df = make_master(
        spark,
        [
            ("11", 1, 10.0, 100.0, 0.50),
            ("12", 0, 20.1, 100.0, 0.50),
            ("13", 0, 30.0, 100.0, 0.51),
            ("14", 0, 40.0, 100.0, 0.90),
            ("15", 1, 50.0, 100.0, 0.10),
            ("16", None, 30.1, 100.0, 0.50),
            ("21", 1, 20.0, 0.0, 0.50),
        ],
    )
    assert get_matched_ids(master_df) == ["11", "13"]
    assert get_matched_ids(master_df, buffer_km=5) == ["11", "12"]
    assert get_matched_ids(master_df, caliper={"densidade_tel": 0.25}) == [
        "11",
        "13",
        "14",
        "15",
    ]


@pytest.mark.parametrize("labels", [[], [1, 0], [1, 1, 1], [0, 0, 0]])
def test_undersized_or_single_arm_sample_has_no_matches(spark, labels):
    master_df = make_master(
        spark,
        [(f"1{i}", label, 10.0 * i, 100.0, 0.5) for i, label in enumerate(labels)],
    )
    assert get_matched_ids(master_df) == []
    scores = collect_sorted_rows(
        MatchingSample.select(master_df, ["treat_x"]).with_scores().rows, "score"
    )
    assert scores == ([(0.5,)] * 2 if labels == [1, 0] else [])


def test_identical_municipalities_are_matched_in_id_order(spark):
    master_df = make_master(
        spark, [(f"1{i}", i % 2, 10.0 * i, 100.0, 0.5) for i in range(5)]
    )
    pairs_df = MatchingSample.select(master_df, ["treat_x"]).pairs()
    assert collect_sorted_rows(pairs_df, "seeker_id", "target_id", "distance") == [
        ("11", "10", 0.0),
        ("13", "12", 0.0),
    ]


def test_master_table_joins_homicide_rates_from_csv(spark, tmp_path):
    workspace = Workspace(spark, None, str(tmp_path))
    with pytest.raises(MissingInputError, match="adoption_treatment"):
        store_matching_master(workspace)

    treatment_df = spark.createDataFrame(
        [("0000012", None), ("3000000", 5.0)], "id_municipio string, populacao double"
    )
    workspace.store("adoption_treatment", treatment_df)
    covariates_sql = "1D longitude, 2D latitude, double(NULL) densidade_tel, 0.5D idhm_e, 9D pib_per_capita, 99L populacao"
    workspace.store(
        "covariate_table", spark.sql(f"SELECT '12.0' id_municipio, {covariates_sql}")
    )
    csv_text = 'Title\nCódigo,Município,2019\n12,A,3.5\n 12 ,A,4.5\n12,A,"9,5"\n'
    (tmp_path / "rates.csv").write_text(csv_text, encoding="utf-8")
    assert collect_sorted_rows(
        store_matching_master(workspace, f"{tmp_path}/rates.csv")
    ) == [
        ("0000012", 0, 1, 2, 0, 0.5, 9, 4.5, "0"),
        ("3000000", 5, 0, 0, 0, 0, 0, 0, "3"),
    ]


def test_education_imputation_has_no_target_leakage(spark):
    rng = np.random.default_rng(0)
    municipalities = [
        (
            str(i),
            i * 7 % 5 * 100,
            rng.random(),
            rng.random() if i % 3 else None,
            rng.random(),
        )
        for i in range(60)
    ]

    def predict_first(rows):
        schema = "id_municipio string, populacao bigint, pib_per_capita double, densidade_tel double, idhm_e double"
        return (
            impute_education(spark.createDataFrame(rows, schema))
            .where("id_municipio = '0'")
            .first()
            .predicted
        )

    assert predict_first(
        [(*municipalities[0][:4], None), *municipalities[1:]]
    ) == pytest.approx(predict_first(municipalities), abs=1e-12)
    assert predict_first(municipalities[:1]) == 0.5
