"""Trimming and strict type conversions, with ANSI mode on and off."""

import math
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from chartstats.functions import text, values
from chartstats.operators.cleaning import cast_measures, validate_numeric
from chartstats.workspace import create_local_df
from tests.helpers import session_settings, collect_sorted_tuples

NUMBER_CASES = {
    **dict.fromkeys(
        ["1.5", " 1.5\t", "\x001.5\r\n", "1.5d", "1.5F", "15E-1", "0x1.8p0"], 1.5
    ),
    **{"1e3": 1000, "+.5": 0.5, "5.": 5, "0X1P3": 8, "-0x.8p1f": -1, "1e-400": 0},
    **{
        "-Infinity": -math.inf,
        "+Infinity": math.inf,
        "1e400": math.inf,
        "-NaN": math.nan,
    },
    **dict.fromkeys(
        ["nan", "inf", "infinity", "NaNd", "0x10", "1_000", "1,000", "abc", "", " "]
    ),
    **dict.fromkeys(
        ["-inf", "-infinity", "+inf", "-nan", "-", "/1", "1 ms", "2024-01-01"]
    ),
    **dict.fromkeys([None, ".", "1e", "- 1", "−1", "١", "1.5\xa0", '"1.5"', "1\n2"]),
}


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(spark, request):
    def evaluate_expression(expression, inputs):
        df = create_local_df(spark, zip(inputs), "x STRING").repartition(1)
        return dict(df.selectExpr("x", expression).collect())

    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield evaluate_expression


def test_to_number(evaluate):
    assert evaluate(values.to_number("x"), NUMBER_CASES) == pytest.approx(
        NUMBER_CASES, nan_ok=True
    )


@pytest.mark.parametrize(
    ("sql_type", "expected"),
    [
        (
            "INT",
            {
                " +7\t": 7,
                "-2147483648": -(2**31),
                "2147483648": None,
                "1.0": None,
                "": None,
            },
        ),
        ("BIGINT", {"0" * 30 + "1": 1, "9" * 19: None, "1e3": None, None: None}),
        ("BOOLEAN", {"TRUE ": True, "false": False, "yes": None, "1": None, "t": None}),
        ("STRING", {"": None, " ": " "}),
        (
            "DATE",
            {"2024-02-29\r": date(2024, 2, 29)}
            | dict.fromkeys(
                ["2023-02-29", "2024-1-5", "2024", "0000-01-01", "2024-01-01T"]
            ),
        ),
    ],
)
def test_to_type(evaluate, sql_type, expected):
    assert evaluate(values.to_type("x", sql_type), expected) == expected


def test_trim_strips_control_characters_but_not_unicode_spaces(evaluate):
    trim_cases = {
        "\x00\t a b\r\x1f": "a b",
        "\xa0a ": "\xa0a",
        "a\x7f": "a\x7f",
        "é ": "é",
        "\t ": "",
    }
    trim_cases |= {"": "", "!": "!", " 🎶": "🎶", None: None}
    assert evaluate(text.trim("x"), trim_cases) == trim_cases
    expected_blank = {
        key: None if key is None else value == "" for key, value in trim_cases.items()
    }
    assert evaluate(text.is_blank("x"), trim_cases) == expected_blank


def test_quotes_fail_numeric_validation_unless_removed(spark):
    df = create_local_df(spark, zip(['1"5', "15", None]), "x STRING")
    flagged_df = validate_numeric(validate_numeric(df, ["x"]), ["x"], unquote=True)
    assert set(collect_sorted_tuples(flagged_df)) == {
        ('1"5', False, True),
        ("15", True, True),
        (None, False, False),
    }


def test_strict_cast_error_includes_invalid_value(spark):
    df = create_local_df(spark, zip(["1", "fast"]), "tempo STRING")
    assert collect_sorted_tuples(cast_measures(df, ["tempo"])) == [(1.0,), (None,)]
    with pytest.raises(SparkRuntimeException, match="tempo is not a number: fast"):
        cast_measures(df, ["tempo"], strict=True).collect()
