"""Edge case tests for column functions."""

import math

import pytest
from pyspark.sql.functions import array, col, explode, lit

from panelspark.functions import geo, numeric, parsing, periods, sectors


def assert_function_outputs(spark, function, expected: dict, data_type="string"):
    input_df = spark.range(1).select(
        explode(lit(list(expected)).cast(f"array<{data_type}>")).alias("value")
    )
    results = [
        result for (result,) in input_df.select(function(col("value"))).collect()
    ]
    assert dict(zip(expected, results)) == expected


def test_clean_id(spark):
    valid = {
        "3550308.0": "3550308",
        " 123 ": "0000123",
        "12.9": "0000012",
        "+7.": "0000007",
        "12345678": "12345678",
    }
    invalid = dict.fromkeys(
        ["abc", "", "NaN", "1e3", "12,5", "12\n", "\t12", "١٢", ".", ".5", None],
        "0000000",
    )
    assert_function_outputs(
        spark,
        parsing.clean_id,
        valid | invalid | {"12345678901234567": "12345678901234567"},
    )


def test_id_from_number(spark):
    expected = {
        3550308.9: "3550308",
        12.0: "0000012",
        0.0: "0000000",
        math.nan: None,
        math.inf: None,
        None: None,
    }
    assert_function_outputs(spark, parsing.id_from_number, expected, "double")


def test_parse_decimal(spark):
    invalid = dict.fromkeys(
        ["12,5", "-", "...", "", "NaN", "Infinity", "1d", "0x10", None]
    )
    assert_function_outputs(
        spark, parsing.parse_decimal, {" -1.50 ": -1.5, ".5": 0.5, "5.": 5.0} | invalid
    )


def test_date_parsing_skips_calendar_validation(spark):
    null_dates = dict.fromkeys(
        [
            "00000000",
            "19001231",
            "2018-05-07",
            "201805",
            "201805071",
            "+2018050",
            "",
            None,
        ]
    )
    assert_function_outputs(
        spark,
        periods.event_date,
        {"20190231": 20190231, " 19010000 ": 19010000} | null_dates,
    )
    assert_function_outputs(
        spark,
        periods.month_of_date,
        {20190231: 201902, 20191301: None, 20190001: None},
        "int",
    )
    assert periods.month_range(202011, 202102) == [202011, 202012, 202101, 202102]


@pytest.mark.parametrize(
    ("rule", "unknown", "public"),
    [
        (sectors.STRICT, "Outros", "Setor Publico"),
        (sectors.DEFAULT_TO_SERVICES, "Servicos", "Setor Publico"),
        (sectors.MERGED_SERVICES, "Outros", "Servicos"),
    ],
)
def test_sector_rules(spark, rule, unknown, public):
    common = {1: "Agro", 3: "Agro", 5: "Industria", 33: "Industria"} | dict.fromkeys(
        [35, 83, 85, 99], "Servicos"
    )
    assert_function_outputs(
        spark,
        rule.classify,
        common | dict.fromkeys([None, -1, 0, 4, 34, 100], unknown) | {84: public},
        "int",
    )


def test_extracts_division_from_sector_code(spark):
    assert_function_outputs(
        spark, sectors.leading_division, {"0111301": 1, "111301": 11, "47X": 47}
    )
    assert_function_outputs(
        spark, sectors.leading_division, dict.fromkeys([" 4711", "4", "+4"])
    )
    assert_function_outputs(
        spark, sectors.numeric_division, {"01113": 1, " 1113 ": 1, "999": 0, "-5": -1}
    )
    assert_function_outputs(
        spark, sectors.numeric_division, dict.fromkeys(["1113.0", "9" * 30])
    )
    assert_function_outputs(
        spark,
        lambda code: sectors.numeric_division(code, digits=7),
        {"111301": 1, "8411600": 84},
    )


def test_parse_wkt_point(spark):
    valid = {"POINT(-46.5 -23)": [-46.5, -23], " point ( 1e1  +.5 ) ": [10, 0.5]}
    invalid = {
        wkt: [None, None]
        for wkt in (
            "POINT EMPTY",
            "POINT(1)",
            "POINT(1 2 3)",
            "POINT(1,2)",
            "POINT(NaN 1)",
        )
    }
    invalid[None] = [None, None]
    assert_function_outputs(
        spark, lambda wkt: array(*geo.parse_wkt_point(wkt)), valid | invalid
    )


def test_numeric_functions_propagate_nulls(spark):
    assert_function_outputs(
        spark,
        lambda x: numeric.clip(x, upper=1.0),
        {2.0: 1.0, -3.0: -3.0, None: None},
        "double",
    )
    assert_function_outputs(
        spark, numeric.finite, {1.5: 1.5, math.nan: None, -math.inf: None}, "double"
    )
    assert_function_outputs(
        spark,
        numeric.log_stock,
        {-4: 0.0, 0: 0.0, 1: math.log(2), None: None},
        "bigint",
    )
    assert_function_outputs(
        spark,
        lambda n: numeric.per_capita(lit(6.0), n),
        {3: 2.0, 0: None, None: None},
        "bigint",
    )
