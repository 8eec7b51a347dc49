"""Test column functions with synthetic edge-case values."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from siftline.functions import arrays, numeric, parsing, probability, text


@pytest.fixture
def apply(table):
    """Return a helper that evaluates a column function and maps each input value to its result."""

    def evaluate(column_fn, values, data_type="string"):
        results = (
            table(f"cell {data_type}", *[(value,) for value in values])
            .select(column_fn("cell"))
            .collect()
        )
        return {value: row[0] for value, row in zip(values, results)}

    return evaluate


def test_parse_number_accepts_only_finite_decimal_strings(apply):
    valid = {"1": 1.0, " -2.50 ": -2.5, "+.5": 0.5, "3.": 3.0, "1E-2": 0.01}
    invalid = [
        "",
        " ",
        ".",
        "1d",
        "1f",
        "0x1p3",
        "NaN",
        "inf",
        "1e999",
        "1,000",
        "\t1",
        "1\n",
        "1 2",
        "١",
        None,
    ]
    expected = valid | dict.fromkeys(invalid)
    assert apply(parsing.parse_number, expected) == expected


def test_parse_whole_number_is_exact_within_int64_range(apply):
    int64_max = 2**63 - 1
    valid = {
        "41": 41,
        " +41.0 ": 41,
        "4.1e1": 41,
        "-0.0": 0,
        "0e-999999999": 0,
        f"{int64_max}.0": int64_max,
    }
    valid[str(-int64_max - 1)] = -int64_max - 1
    invalid = [
        "1.5",
        "1e-30",
        "1e-999999999",
        "1e999999999",
        str(int64_max + 1),
        "9007199254740993.5",
        "true",
        "",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert apply(parsing.parse_whole_number, expected) == expected


def test_parse_date_accepts_only_valid_iso_dates(apply):
    invalid = [
        "2023-02-29",
        "2024-2-9",
        "2024",
        " 2024-02-29",
        "2024-02-29 09:30",
        "2024-02-29\n",
        "0000-01-01",
    ]
    expected = {"2024-02-29": datetime.date(2024, 2, 29)} | dict.fromkeys(invalid)
    assert apply(parsing.parse_date, expected) == expected


def test_parse_hour_start_ignores_daylight_saving(spark, apply):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        expected = {
            "2026-03-08T02:30:00": datetime.datetime(2026, 3, 8, 2),
            "2026-03-08T02:60:00": None,
        }
        assert apply(parsing.parse_hour_start, expected) == expected
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def test_parse_boolean_accepts_common_literals(apply):
    expected = {
        "YES": True,
        "on": True,
        "1": True,
        "F": False,
        "Off": False,
        " yes": None,
        "2": None,
    }
    assert apply(parsing.parse_boolean, expected) == expected


def test_strip_handles_unicode_whitespace(apply):
    expected = {
        " FOOD ": "food",
        "\t\N{IDEOGRAPHIC SPACE}CAFÉ  Gear\N{NO-BREAK SPACE}\n": "café  gear",
        " \t": "",
    }
    assert apply(text.strip_and_lower, expected) == expected
    assert apply(text.blank_to_null, [" \t", " a"]) == {" \t": None, " a": " a"}


def test_rounds_half_to_even(apply):
    assert apply(numeric.round_half_even, [14.5, 15.5], "double") == {
        14.5: 14,
        15.5: 16,
    }
    assert apply(
        lambda col: numeric.round_half_even(col, 2), [0.125, 0.375], "double"
    ) == {0.125: 0.12, 0.375: 0.38}
    assert apply(text.format_percent, [0.125, 0.1, -0.0], "double") == {
        0.125: "12%",
        0.1: "10%",
        -0.0: "0%",
    }


def test_clip_preserves_nulls(apply):
    expected = {-1.0: 0.0, 0.5: 0.5, 7.0: 1.0, None: None}
    assert (
        apply(lambda col: numeric.clip(col, 0.0, 1.0), expected, "double") == expected
    )


def test_truncate_sum_tolerates_floating_point_error(apply):
    expected = {0.9999999999999999: 1.0, -2.5: -2.0, 2.999: 2.0}
    assert apply(numeric.truncate_sum, expected, "double") == expected


def test_percent_change_from_zero_is_null(apply):
    assert apply(
        lambda col: numeric.percent_change(F.lit(120), col), [100, 0], "int"
    ) == {100: 20.0, 0: None}


def test_chi_square_p_values_match_closed_forms(apply):
    statistics = [0.0, 3.0, 321.8, 1300.0]
    p_values_dof2 = apply(
        lambda col: probability.chi_square_p_value(col, F.lit(2)),
        [*statistics, 1400.0],
        "double",
    )
    p_values_dof1 = apply(
        lambda col: probability.chi_square_p_value(col, F.lit(1)), statistics, "double"
    )
    for statistic in statistics:
        assert math.isclose(
            p_values_dof2[statistic], math.exp(-statistic / 2), rel_tol=1e-10
        )
        assert math.isclose(
            p_values_dof1[statistic], math.erfc(math.sqrt(statistic / 2)), rel_tol=1e-10
        )
    assert p_values_dof2[1400.0] == 0


def test_student_t_p_values_match_closed_forms(apply):
    def get_p_values(dof):
        return apply(
            lambda col: probability.student_t_two_sided_p_value(col, F.lit(dof)),
            [-30.0, 0.0, 2.0],
            "double",
        )

    cauchy = get_p_values(1.0)
    normal = get_p_values(1e15)
    at_cutoff = get_p_values(1e7)
    above_cutoff = get_p_values(1e7 + 1)
    for statistic in cauchy:
        assert math.isclose(
            cauchy[statistic],
            1 - 2 * math.atan(abs(statistic)) / math.pi,
            rel_tol=1e-10,
        )
        assert math.isclose(
            normal[statistic], math.erfc(abs(statistic) / math.sqrt(2)), rel_tol=1e-8
        )
        assert math.isclose(at_cutoff[statistic], above_cutoff[statistic], rel_tol=1e-6)


def test_cumulative_sums_across_block_boundaries(table):
    input_arrays = [[], [4], list(range(512)), list(range(1_300))]
    sums_df = table("numbers array<int>", *zip(input_arrays)).select(
        arrays.cumulative_sums(F.col("numbers"))
    )
    assert [row[0] for row in sums_df.collect()] == [
        [sum(row[: n + 1]) for n in range(len(row))] for row in input_arrays
    ]
