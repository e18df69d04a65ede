"""Generate a small, fully synthetic set of raw tables that includes null, malformed and duplicate records."""

import math
from datetime import datetime, timezone
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from panelspark.sources.tables import RAW_SCHEMAS

N_TOWNS = 120
FETCHED_AT = datetime(2025, 1, 1, tzinfo=timezone.utc)
ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_toy_study(output_dir: Path) -> str:
    rng = np.random.default_rng(0)
    tables = {name: [] for name in RAW_SCHEMAS}
    for town_idx in range(N_TOWNS):
        _add_town(tables, town_idx, rng)
        _add_firms(tables, town_idx, rng)
    _add_counties(tables, rng)

    tables["payment_months"] += [
        (202011, town_id, None, None, 5, FETCHED_AT)
        for town_id in (None, math.nan, math.inf)
    ]
    tables["homicide_rates"] += [(None,) * 5, ("AA", "n/d", "", "-", "12,5")]
    tables["firm_sites"] += [
        (1, None, None, None, None, None, None, 0),
        (2**40, "0001", "", "XX", None, "AA", -1, 9),
    ]
    tables["job_records"] += [(2019, None, None, None, None, None, None)]
    for name in (
        "payment_months",
        "homicide_rates",
        "firm_sites",
        "firm_registry",
        "job_records",
        "county_panel",
    ):
        tables[name] += tables[name][::9]
    return write_tables(output_dir, **tables)


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        fields = [field.split() for field in RAW_SCHEMAS[name].split(", ")]
        schema = pa.schema(
            (column, ARROW_TYPES[data_type]) for column, data_type in fields
        )
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _add_town(tables: dict, town_idx: int, rng: np.random.Generator) -> None:
    """Append the rows for one town, with payment adoption increasing with `town_idx`.

    Towns `i` and `N_TOWNS - 1 - i` share a seed, so their covariates are nearly identical.
    """
    pair_seed = min(town_idx, N_TOWNS - 1 - town_idx)
    size, wealth, phone_density, education, crime = np.random.default_rng(
        pair_seed
    ).random(5) + rng.normal(0, 0.015, 5)
    town_id = f"{1 + pair_seed % 2}{town_idx:06d}"
    population = int(2_000 + 9_000 * size)

    centroid = {3: None, 5: "POINT EMPTY"}.get(
        town_idx, f"POINT({town_idx * 3 - 179.9} {town_idx % 7})"
    )
    tables["municipalities"].append(
        (town_id, town_idx, "Vila", "AA", "Estado", centroid)
    )
    tables["municipal_population"].append((2019, "AA", town_id, population))
    tables["municipal_population"].append(
        (2020, "AA", town_id, {50: None, 51: 0}.get(town_idx, population))
    )
    tables["municipal_gdp"].append(
        (town_id, 2019, None if town_idx == 7 else population * (1 + wealth))
    )
    tables["phone_density"].append(
        (town_id, 2019, 12, math.nan if town_idx == 9 else 100 * phone_density)
    )
    tables["human_development"].append(
        (town_id, 2010, None if town_idx % 37 == 0 else 0.2 + education / 2)
    )
    tables["homicide_rates"].append(
        (
            "AA",
            f"{town_id}.0",
            "Vila",
            None,
            "..." if town_idx == 11 else f"{40 * crime:.2f}",
        )
    )

    for month in (202011, 202012, 202101, 202102, 202103, 202104):
        payment_count = (
            None if (town_idx + month) % 17 == 0 else population * town_idx // 110
        )
        tables["payment_months"].append(
            (month, float(town_id), "VILA", "ESTADO", payment_count, FETCHED_AT)
        )
    if town_idx % 3:
        tables["payment_months"].append(
            (
                202106 + town_idx % 3 * 100,
                float(town_id),
                None,
                None,
                10 * population,
                FETCHED_AT,
            )
        )
    for year, cnae in product((2019, 2022), ("01113", "47113", "N/D")):
        tables["job_records"].append(
            (year, "AA", town_id, cnae, int(rng.poisson(9)), None, "7")
        )


def _add_firms(tables: dict, town_idx: int, rng: np.random.Generator) -> None:
    for firm_id in range(100 * town_idx, 100 * town_idx + town_idx % 5 * 6):
        start_year = int(rng.integers(2014, 2025))
        end_date = ["00000000", None, f"{start_year + 2}0231"][firm_id % 3]
        tables["firm_registry"].append(
            (
                firm_id,
                None,
                None,
                None,
                "s" if firm_id % 13 == 0 else "S",
                f"{start_year}0101",
                end_date,
            )
        )
        cnae = ["0111301", "1091101", "8411600", None][firm_id % 4]
        tables["firm_sites"].append(
            (firm_id, "0001", None, cnae, None, "AA", town_idx, firm_id % 10)
        )


def _add_counties(tables: dict, rng: np.random.Generator) -> None:
    for county_id in range(60):
        cohort = [0, 0, 2017, 2020, 2022][county_id % 5]
        log_population = None if county_id == 3 else rng.normal()
        for year in range(2017, 2024):
            outcome = county_id + rng.normal() + (0 < cohort <= year)
            anomaly_bucket = (county_id * 7 + year) % 41
            if anomaly_bucket:
                observed_outcome = {1: None, 2: math.nan, 3: math.inf}.get(
                    anomaly_bucket, outcome
                )
                tables["county_panel"].append(
                    (county_id, year, log_population, observed_outcome, cohort)
                )
