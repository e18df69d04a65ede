"""Test jobs on synthetic tables simple enough to calculate the expected results by hand.

The ``planted`` fixture has forty municipalities ranked by adoption, where n and 39 - n form a matched pair. Every stock
is one less than a power of two, so every log outcome is an integer multiple of log(2).
"""

import math
from itertools import count

import numpy as np
import pytest
from pytest import approx

from panelspark.plans.effects import counties, matched, municipal, staggered
from panelspark.plans.effects.analysis import analysis_panel
from panelspark.plans.employment.extracts import jobs_by_education
from panelspark.plans.firms.flows import firm_cohort_survival, firm_flows_counting_rules
from panelspark.plans.sample.diagnostics import covariate_balance
from panelspark.plans.sample.master import build_master
from panelspark.plans.workspace import Workspace
from tests.support import collect_sorted_rows
from tests.toy_study import FETCHED_AT, write_tables

LOG_2 = math.log(2)
TOWNS = np.arange(40)
TREATED = TOWNS >= 32
# Doublings of agricultural firms in 2021: one per quintile above the first, plus one in odd-numbered treated municipalities.
DOSE = TOWNS // 8 + TREATED * (TOWNS % 2)


@pytest.fixture(scope="module")
def planted(tmp_path_factory) -> str:
    table_names = "municipalities municipal_population municipal_gdp phone_density human_development homicide_rates"
    tables = {
        name: []
        for name in [
            *table_names.split(),
            "payment_months",
            "job_records",
            "firm_registry",
            "firm_sites",
        ]
    }
    firm_ids = count()
    for rank, is_treated, dose in zip(TOWNS.tolist(), TREATED.tolist(), DOSE.tolist()):
        municipality_id, pair_id = f"1{rank:06d}", min(rank, 39 - rank)
        population = 1_000 + 10 * pair_id
        # The only close pair is municipality 0 and treated municipality 39, about 45 km apart.
        tables["municipalities"].append(
            (
                municipality_id,
                500 + rank,
                "Vila",
                "AA",
                "A",
                f"POINT({3 * rank or 117.4} 0)",
            )
        )
        tables["municipal_population"] += [
            (year, "AA", municipality_id, population) for year in (2019, 2020)
        ]
        tables["municipal_gdp"].append((municipality_id, 2019, 2.0 * population))
        tables["phone_density"].append(
            (municipality_id, 2019, 12, 10.0 * (3 * pair_id % 8) + is_treated)
        )
        tables["human_development"].append((municipality_id, 2010, 0.5))
        tables["homicide_rates"].append(
            ("AA", municipality_id, "Vila", None, "0" if rank % 2 else "...")
        )
        tables["payment_months"] += [
            (202011, float(municipality_id), None, None, rank * 20, FETCHED_AT)
        ]
        tables["payment_months"] += [
            (202101 + month, float(municipality_id), None, None, None, FETCHED_AT)
            for month in range(5)
        ]
        if rank >= 24:
            tables["payment_months"].append(
                (
                    202112 if is_treated else 202301,
                    float(municipality_id),
                    None,
                    None,
                    10**6,
                    FETCHED_AT,
                )
            )
        for year in range(2016, 2025):
            n_jobs = 2 ** (2 + pair_id % 2 + 2 * (is_treated and year >= 2021)) - 1
            tables["job_records"].append(
                (year, "AA", municipality_id, "01113", n_jobs, None, None)
            )
        # One agricultural firm opens in 2016 and more in 2021. Treated municipalities add an industrial firm in 2018, well before launch.
        for cnae, year in [
            ("01", 2016),
            *[("01", 2021)] * (2 ** (dose + 1) - 2),
            *[("10", 2018)] * is_treated,
        ]:
            tables["firm_registry"].append(
                (firm_id := next(firm_ids), None, None, None, "S", f"{year}0601", None)
            )
            tables["firm_sites"].append(
                (firm_id, "0001", None, cnae, None, "AA", 500 + rank, 0)
            )
    return write_tables(tmp_path_factory.mktemp("planted"), **tables)


def collect_log2_values(df, *keys: str, value: str = "att") -> dict:
    return {
        row[0] if len(keys) == 1 else row[:-1]: row[-1] / LOG_2
        for row in df.select(*keys, value).collect()
    }


def test_matched_did_recovers_sector_effects(spark, planted):
    effects_df = matched.matched_did_by_sector(spark, planted).filter(
        "setor != 'Total'"
    )
    nonzero_effects = {
        key: att
        for key, att in collect_log2_values(effects_df, "outcome", "setor").items()
        if abs(att) > 1e-9
    }
    assert nonzero_effects == approx(
        {("firms", "Agro"): 4.5, ("firms", "Industria"): 1 - 3 / 5, ("jobs", "Agro"): 2}
    )
    assert collect_log2_values(effects_df, "outcome", "setor", value="se")[
        "firms", "Agro"
    ] == approx(math.sqrt(0.25 / 8))
    assert set(collect_sorted_rows(effects_df, "n_treated", "n_control")) == {(8, 8)}


def test_spatial_standard_errors_include_pairs_within_cutoff(spark, planted):
    errors_df = matched.matched_did_spatial_errors(
        spark, planted, (30, 100, 400)
    ).filter("outcome = 'firms'")
    # Adjacent treated municipalities are 334 km apart, and their influence values (1/16 in log2 units) alternate in sign.
    variance = 0.25 / 8 - 2 * 7 * (1 - math.radians(3) * 6378.388 / 400) / 16**2
    agro_df = errors_df.filter("setor = 'Agro'")
    assert collect_sorted_rows(agro_df, "cutoff_km", "n_close_pairs") == [
        (30, 0),
        (100, 1),
        (400, 7 + 6 + 2),
    ]
    assert collect_log2_values(agro_df, "cutoff_km", value="se_spatial")[400] == approx(
        math.sqrt(variance)
    )


def test_analysis_panel_values_and_row_counts(spark, planted):
    panel_df = analysis_panel(spark, planted)
    (row,) = collect_sorted_rows(
        panel_df.filter("id_municipio = '1000039' AND setor = 'Total' AND ano = 2021")
    )
    assert row[3:] == (
        "1",
        1000,
        1,
        1,
        1,
        1,
        62,
        64,
        approx(math.log(65)),
        15,
        approx(4 * LOG_2),
        64,
        1,
    )
    assert (
        panel_df.count() == 40 * 45
        and panel_df.filter("keep_match_quintil = 1").count() == 16 * 45
    )


def test_event_study_and_placebos_detect_industry_pretrend(spark, planted):
    series = collect_log2_values(
        matched.matched_event_study(spark, planted).filter("outcome = 'firms'"),
        "setor",
        "ano",
    )
    assert [series["Agro", year] for year in range(2016, 2025)] == approx(
        [0] * 5 + [4.5] * 4
    )
    assert [series["Industria", year] for year in range(2016, 2025)] == approx(
        [-1] * 2 + [0] * 7
    )

    placebos = collect_log2_values(
        matched.placebo_launch_years(spark, planted), "setor", "placebo_year"
    )
    assert [placebos["Industria", year] for year in (2017, 2018, 2019)] == approx(
        [2 / 3, 1, 2 / 3]
    )
    assert [placebos["Agro", year] for year in (2017, 2018, 2019)] == approx([0, 0, 0])


def test_effects_by_formal_employment_and_adoption_dose(spark, planted):
    by_employment_df = matched.did_by_formal_employment(spark, planted).filter(
        "setor = 'Agro'"
    )
    assert collect_log2_values(by_employment_df, "stratum") == approx(
        {"high": 4, "low": 5}
    )
    by_dose_df = municipal.adoption_dose_response(spark, planted).filter(
        "setor = 'Agro'"
    )
    assert collect_log2_values(by_dose_df, "bin") == approx({2: 1, 3: 2, 4: 3, 5: 4.5})


def test_effects_by_treatment_cutoff(spark, planted):
    effects = collect_log2_values(
        matched.treatment_cut_sensitivity(spark, planted).filter("setor = 'Agro'"),
        "cut",
        "design",
    )
    for cut, (n_controls, n_treated) in {
        "tercil": (14, 13),
        "quartil": (10, 10),
        "quintil": (8, 8),
    }.items():
        assert effects[cut, "unmatched"] == approx(
            DOSE[-n_treated:].mean() - DOSE[:n_controls].mean()
        )
        assert effects[cut, "matched"] == approx(
            DOSE[-n_treated:].mean() - DOSE[:n_treated].mean()
        )


def test_inner_spillover_ring_contains_one_control(spark, planted):
    rings_df = municipal.spillover_rings(spark, planted).filter("setor = 'Agro'")
    assert collect_sorted_rows(rings_df, "ring_km", "n_municipios", "excess") == [
        (30, 1, approx(0)),
        (60, 7, 0),
    ]


def test_covariate_balance_reports_known_mean_difference(spark, planted):
    phone_balance_df = (
        covariate_balance(spark, planted)
        .filter("covariate = 'densidade_tel'")
        .drop("stage", "covariate")
    )
    assert (
        collect_sorted_rows(phone_balance_df)
        == [approx((8, 8, 36, 35, 1 / math.sqrt(600), 1))] * 5
    )


def test_missing_homicide_rate_is_null_not_zero(spark, planted):
    workspace = Workspace(spark, planted)
    sources = map(workspace.raw, ("job_records", "homicide_rates"))
    features_df = municipal.build_effect_features(build_master(workspace), *sources)
    assert [
        rate
        for _, rate in collect_sorted_rows(features_df, "id_municipio", "log_homicidio")
    ] == [None, 0] * 20


def test_staggered_effects_use_never_treated_controls(spark, planted):
    cells = collect_log2_values(
        municipal.staggered_firm_effects(spark, planted).filter("setor = 'Agro'"),
        "cohort",
        "ano",
    )
    assert [cells[2021, year] for year in range(2017, 2025)] == approx(
        [0] * 4 + [4.5 - 1] * 4
    )
    assert [cells[2023, year] for year in range(2017, 2025)] == approx(
        [0] * 4 + [3 - 1] + [0] * 3
    )


def test_study_models_recover_first_cohort_employment_effect(spark, planted, tmp_path):
    agro_jobs_filter = "outcome = 'jobs' AND setor = 'Agro'"
    estimates_df = staggered.study_models(spark, planted, str(tmp_path))
    actual = collect_log2_values(
        estimates_df.filter(agro_jobs_filter), "kind", "cohort", "at_value"
    )
    expected = {
        ("cell", 2021, 2022): 2,
        ("cohort", 0, 2023): 0,
        ("calendar", 0, 2024): 1,
        ("overall", 0, 0): 2 * 4 / 6,
    }
    assert {key: actual[key] for key in expected} == approx(expected)
    event_effects = collect_log2_values(
        spark.read.parquet(f"{tmp_path}/study_event_series").filter(agro_jobs_filter),
        "event_time",
    )
    assert [event_effects[event_time] for event_time in range(-1, 4)] == approx(
        [0, 1, 1, 2, 2]
    )


def test_county_effects_and_aggregates(spark, tmp_path):
    units = [
        (0, [0, 0, 0]),
        (0, [0, 2, 2]),
        (2, [0, 4, 6]),
        (2, [0, 6, 8]),
        (3, [0, 4, 13]),
    ]
    rows = [
        (county, year, 0.0, y, cohort)
        for county, (cohort, outcomes) in enumerate(units)
        for year, y in enumerate(outcomes, 1)
    ]
    source = write_tables(tmp_path, county_panel=rows)

    cells = collect_sorted_rows(
        counties.effects_not_yet_treated(spark, source),
        "cohort",
        "ano",
        "n_control",
        "att",
    )
    assert cells == [(2, 2, 3, 5 - 2), (2, 3, 2, 7 - 1), (3, 2, 2, 4 - 1), (3, 3, 2, 9)]
    aggregates = {
        (kind, at_value): att
        for kind, at_value, att, _ in collect_sorted_rows(
            counties.effect_aggregates(spark, source)
        )
    }
    assert (
        aggregates["overall", 0],
        aggregates["cohort", 2],
        aggregates["event", 0],
    ) == approx((29 / 5, 5, 17 / 3))
    cohort_df = counties.effect_aggregate_intervals(spark, source).filter(
        "kind = 'cohort' AND at_value = 2"
    )
    assert collect_sorted_rows(cohort_df, "att", "se", "ci_low") == [
        approx((5, 1, 5 - 1.959964))
    ]


def test_legacy_education_code_takes_precedence(spark, tmp_path):
    filings = [("1", 1, "3", "9"), ("1", 2, None, "3"), ("1", None, None, "9")]
    filings += [("1", 8, None, None), ("2", 16, "3", None)]
    source = write_tables(
        tmp_path,
        job_records=[
            (2005, "AA", municipality_id, None, *rest)
            for municipality_id, *rest in filings
        ],
        municipalities=[("1", 1, "Vila", "AA", "A", None)],
    )
    assert collect_sorted_rows(
        jobs_by_education(spark, source), "escolaridade", "total_vinculos"
    ) == [("3", 3), ("9", 0)]
