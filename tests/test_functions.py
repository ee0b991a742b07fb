import math
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shiplag.functions import numbers
from shiplag.functions.constants import constant
from shiplag.functions.dates import to_year_month, parse_timestamp
from shiplag.functions.text import all_non_empty, leading_integer, leading_real

# Maps each input string to its expected (integer, float) values.
NUMBER_PARSING_CASES = {
    None: (None, None),
    "": (0, 0.0),
    " ": (0, 0.0),
    "007": (7, 7.0),
    "3.7": (3, 3.7),
    "-3.": (-3, -3.0),
    "+4": (4, 4.0),
    "- 4": (0, 0.0),
    ".25": (0, 0.25),
    "-.5e1x": (0, -5.0),
    "1e3": (1, 1000.0),
    "1e": (1, 1.0),
    "5e-2": (5, 0.05),
    "1e999": (1, math.inf),
    " \t\n12x\n3": (12, 12.0),
    "1,204.50": (1, 1.0),
    "$9": (0, 0.0),
    "NaN": (0, 0.0),
    "-Infinity": (0, 0.0),
    "0x1p3": (0, 0.0),
    "\x0112": (0, 0.0),
    " 12": (0, 0.0),
    "٣": (0, 0.0),
    "0" * 30 + "5": (5, 5.0),
    "9223372036854775807": (2**63 - 1, 2.0**63),
    "9" * 21: (2**63 - 1, 1e21),
    " -" + "9" * 21: (-(2**63), -1e21),
}

TIMESTAMP_PARSING_CASES = {
    "1/5/2015 9:00": datetime(2015, 1, 5, 9, 0),
    "01/05/2015 09:07": datetime(2015, 1, 5, 9, 7),
    "12/31/2023 23:59": datetime(2023, 12, 31, 23, 59),
    "2/29/2024 0:00": datetime(2024, 2, 29),
    # This time falls in the daylight saving gap of the test session's time zone.
    "3/10/2024 2:30": datetime(2024, 3, 10, 2, 30),
    "1/1/0001 0:00": datetime(1, 1, 1),
}
INVALID_TIMESTAMPS = [
    None,
    "",
    "2/29/2023 1:00",
    "13/1/2023 1:00",
    "0/1/2023 1:00",
    "1/1/0000 1:00",
    "1/2/2022",
    "1/2/22 1:00",
    "1/2/2022 24:00",
    "1/2/2022 1:60",
    "1/2/2022 1:5",
    "1/2/2022 1:00:00",
    "1/2/2022 1:00\n",
    " 1/2/2022 1:00",
    "2022-01-02 09:00",
]


def evaluate(spark, values, *expressions):
    rows = (
        spark.createDataFrame(pa.table({"x": list(values)}))
        .select("x", *expressions)
        .collect()
    )
    return {row[0]: row[1:] for row in rows}


def test_parses_numeric_prefix(spark):
    assert (
        evaluate(spark, NUMBER_PARSING_CASES, leading_integer("x"), leading_real("x"))
        == NUMBER_PARSING_CASES
    )


def test_all_non_empty_rejects_only_null_and_empty_strings(spark):
    actual = evaluate(spark, [None, "", " ", "0"], all_non_empty("x"))
    assert actual == {None: (False,), "": (False,), " ": (True,), "0": (True,)}


def test_valid_dates_parse_to_timestamp_and_year_month(spark):
    expected = {
        text: (timestamp, timestamp.isoformat()[:7])
        for text, timestamp in TIMESTAMP_PARSING_CASES.items()
    }
    assert (
        evaluate(
            spark, TIMESTAMP_PARSING_CASES, parse_timestamp("x"), to_year_month("x")
        )
        == expected
    )


def test_invalid_dates_parse_to_null(spark):
    actual = evaluate(
        spark, INVALID_TIMESTAMPS, parse_timestamp("x"), to_year_month("x")
    )
    assert actual == dict.fromkeys(INVALID_TIMESTAMPS, (None, None))


def test_rounding_modes_differ_only_on_ties(spark):
    half_away = numbers.round_half_away(F.col("x"), 2)
    half_even = numbers.round_half_even(F.col("x"), 2)
    assert evaluate(
        spark, [0.125, -0.125, 0.375, 0.126, None], half_away, half_even
    ) == {
        0.125: (0.13, 0.12),
        -0.125: (-0.13, -0.12),
        0.375: (0.38, 0.38),
        0.126: (0.13, 0.13),
        None: (None, None),
    }
    assert str(evaluate(spark, [-0.001], half_away, half_even)[-0.001]) == "(0.0, 0.0)"


def test_aggregates_handle_zero_divisors_and_nulls(spark):
    df = spark.createDataFrame(
        pa.table({"a": [2.0, 1.0, None, 9.0], "b": [1.0, 0.0, 4.0, 3.0]})
    )
    a, b = F.col("a"), F.col("b")
    actual = df.agg(
        numbers.mean_of_ratios(a, b),
        numbers.ratio_of_sums(a, b),
        numbers.ratio_of_sums(a, b * 0),
        numbers.weighted_mean(a, b),
        numbers.sum_if(a > 100, a),
        numbers.percent_where(a > 1),
    ).first()
    assert tuple(actual) == (2.5, 1.5, None, 7.25, 0.0, 50.0)


def test_draws_are_uniform_and_uncorrelated_across_seeds(spark):
    first_draw = numbers.uniform_draw("id", 1)
    second_draw = numbers.uniform_draw("id", 2)
    minimum, maximum, mean, correlation = (
        spark.range(50_000)
        .agg(
            F.min(first_draw),
            F.max(first_draw),
            F.avg(first_draw),
            F.corr(first_draw, second_draw),
        )
        .first()
    )
    assert 0 <= minimum < maximum < 1
    assert mean == pytest.approx(0.5, abs=0.01)
    assert correlation == pytest.approx(0, abs=0.02)


def test_constant_preserves_special_characters_and_precision(spark):
    value = {'a "b"\n\\': 0.1 + 0.2, "\U0001f69a": -1e-300, "": 0.0}
    assert (
        spark.range(1).select(constant(value, "map<string, double>")).first()[0]
        == value
    )
