"""Test column expressions on boundary values and edge cases."""

import math
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import Column
from pyspark.sql import functions as F

from tests.comparing import collect_rows
from tests.made_up import create_df
from tillroll.functions import amounts, dates, p_values, tokens
from tillroll.rules import WHOLE_DAY_CALENDAR


def evaluate_expression(spark, expression: Column, schema: str, inputs) -> list:
    rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
    return [
        value
        for (value,) in collect_rows(create_df(spark, rows, schema).select(expression))
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("zone", ["UTC", "Europe/London", "Pacific/Apia"])
def test_date_parsing_is_independent_of_time_zone_and_ansi_mode(
    spark, configure, zone, ansi
):
    configure("spark.sql.session.timeZone", zone)
    configure("spark.sql.ansi.enabled", ansi)
    monday = ("ok", datetime(2011, 3, 7, 9, 5), "Monday", "March")
    expected = {
        **dict.fromkeys(
            [
                "3/7/11 9:05",
                " 03/07/2011 09:05 ",
                "2011-03-07 09:05:00",
                "2011-03-07T09:05:00",
            ],
            monday,
        ),
        "3/27/11 1:30": ("ok", datetime(2011, 3, 27, 1, 30), "Sunday", "March"),
        "12/30/11 0:00": ("ok", datetime(2011, 12, 30), "Friday", "December"),
        "2/29/96 23:59": ("ok", datetime(2096, 2, 29, 23, 59), "Wednesday", "February"),
        **dict.fromkeys([None, "", "   "], ("missing", None, None, None)),
    }
    malformed = [
        "\t",
        "31/12/10 9:15",
        "2/29/11 1:00",
        "3/7/11 24:00",
        "3/7/011 9:05",
        "3/7/11 9:5",
        "3/7/11",
    ]
    malformed += [
        "3/7/11 9:05:00",
        "2011-03-07 09:05",
        "2011-03-07 09:05:60",
        "2011-03-07t09:05:00",
        "٣/7/11 9:05",
    ]
    expected |= dict.fromkeys(malformed, ("unreadable", None, None, None))

    timestamp = dates.parse_timestamp(F.col("text"))
    status = dates.date_status(F.col("text"), timestamp)
    date_fields = F.struct(
        status, timestamp, dates.weekday_name(timestamp), dates.month_name(timestamp)
    )
    actual = evaluate_expression(spark, date_fields, "text string", expected)
    assert {
        text: tuple(row.values()) for text, row in zip(expected, actual)
    } == expected


def test_strict_parsing_fails_only_on_malformed_dates(spark):
    strict_expr = dates.parse_timestamp(F.col("text"), strict=True)
    assert evaluate_expression(
        spark, strict_expr, "text string", [" ", "1/2/11 3:04"]
    ) == [None, datetime(2011, 1, 2, 3, 4)]
    with pytest.raises(PySparkException, match="unreadable date: pending"):
        create_df(spark, [("pending",)], "text string").select(strict_expr).collect()


def test_cyber_monday_and_boxing_day_under_both_calendars(spark):
    timestamps = [
        datetime(2011, 11, 28),
        datetime(2011, 11, 28, 0, 0, 1),
        datetime(2010, 12, 26),
        None,
    ]
    standard = dates.special_period(F.col("t"))
    whole_day = dates.special_period(F.col("t"), WHOLE_DAY_CALENDAR)
    assert evaluate_expression(
        spark, F.array(standard, whole_day), "t timestamp_ntz", timestamps
    ) == [
        ["CyberMonday", "CyberMonday"],
        ["NoSpecial", "CyberMonday"],
        ["NoSpecial", "BoxingDay"],
        ["NoSpecial", "NoSpecial"],
    ]


def test_line_total_is_exact_or_null(spark):
    lines = [
        (Decimal("0.001"), -3),
        (None, 1),
        (Decimal(1), 10**15 - 1),
        (Decimal(1), 10**15),
    ]
    totals = evaluate_expression(
        spark,
        amounts.line_total(F.col("p"), F.col("q")),
        "p decimal(12,3), q bigint",
        lines,
    )
    assert totals == [Decimal("-0.003"), None, 10**15 - 1, None]


def test_quotients_round_half_to_even_exactly(spark):
    quotients = [
        (Decimal(units) / 1000, n) for units in range(-60, 61, 5) for n in (1, 2, 3)
    ]
    quotients += [(Decimal("50000000.001"), 10**10), (Decimal("149999999.999"), 10**10)]
    rounded_quotient = amounts.round_half_even(F.col("x"), 2, F.col("n"))
    expected = [round(Fraction(x) / n, 2) for x, n in quotients]
    assert (
        evaluate_expression(
            spark, rounded_quotient, "x decimal(38,3), n bigint", quotients
        )
        == expected
    )
    rounded_value = amounts.round_half_even(F.col("x"))
    assert (
        evaluate_expression(
            spark, rounded_value, "x decimal(9,3)", [Decimal("1.015"), Decimal("1.025")]
        )
        == [Decimal("1.02")] * 2
    )


def test_tokenize(spark):
    expected = {
        "SET OF 3 Children'S mugs, 3D": ["Children", "mugs", "3D"],
        "CAFÉ o'clock' 'x_1 box's 80's": ["CAFÉ", "o'clock'", "x_1"],
        "a's's ٣ ½ BAKER’S": ["a's", "½", "BAKER", "S"],
        " - ": [],
    }
    assert evaluate_expression(
        spark, tokens.tokenize(F.col("text")), "text string", expected
    ) == list(expected.values())


@pytest.mark.parametrize(
    "statistic, dof, expected",
    [
        (34.787576409793004, 5, 1.6588893867412425e-06),
        (7.7132797360677765, 3, 0.05232433608802668),
        (75.60317848404597, 4, 1.4853469161258823e-15),
        (3.841458820694124, 1, 0.05),
        (1000.0, 2, math.exp(-500)),
        (0.0, 3, 1.0),
    ],
)
def test_chi_square_tail(statistic, dof, expected):
    assert p_values.chi_square_tail(statistic, dof) == pytest.approx(
        expected, rel=1e-11, abs=0
    )


def test_r_squared_tail_is_accurate_for_small_p_values():
    assert p_values.r_squared_tail(0.15752392211012, 303) == pytest.approx(
        5.982060050420171e-13, rel=1e-10, abs=0
    )


@given(st.floats(1e-12, 0.999999), st.integers(1, 400))
def test_r_squared_tail_matches_finite_sum_for_even_degrees_of_freedom(
    r_squared, half_dof
):
    terms = (math.comb(2 * j, j) / 4**j * (1 - r_squared) ** j for j in range(half_dof))
    expected = 1 - math.sqrt(r_squared) * math.fsum(terms)
    assert p_values.r_squared_tail(r_squared, 2 * half_dof) == pytest.approx(
        expected, abs=1e-11
    )
