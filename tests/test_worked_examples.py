"""Test the more complex queries on five synthetic trading days against hand-calculated results."""

import math
from decimal import Decimal

import pytest

from tests.comparing import QUERIES, assert_same_rows
from tests.made_up import line, write_tables


def make_raw_line(
    row_id: int, invoice_no: str, quantity: int, invoice_date: str, **overrides
) -> dict:
    """Build a raw line, defaulting to product A1, customer 1, France and a unit price of 1 (total equals quantity)."""
    defaults = {"unit_price": Decimal(1), "description": None}
    return line(
        row_id,
        invoice_no=invoice_no,
        quantity=quantity,
        invoice_date=invoice_date,
        **defaults | overrides
    )


# A1 sells 1, 2, 3, 4 and 10 in France; B2 sells 4 in Spain on the first day. The last day is in the summer sale.
HISTORY_LINES = [
    make_raw_line(
        0,
        "f",
        4,
        "3/7/11 13:00",
        stock_code="B2",
        customer_id=2,
        country="Spain",
        description="MUG",
    ),
    make_raw_line(1, "a", 1, "3/7/11 9:05", description="RED HEART"),
    make_raw_line(2, "b", 2, "3/8/11 9:05"),
    make_raw_line(3, "c", 3, "3/9/11 9:05"),
    make_raw_line(4, "d", 4, "3/14/11 9:05"),
    make_raw_line(5, "e", 10, "7/4/11 9:05", description="BLUE HEARTS"),
    make_raw_line(7, "g", -1, "3/9/11 19:00"),
    make_raw_line(8, "h", -1, "3/10/11 19:00"),
    make_raw_line(9, "h", -2, "3/10/11 19:00"),
    make_raw_line(
        10, "i", -9, "3/8/11 5:00", stock_code="B2", customer_id=3, country="Spain"
    ),
    make_raw_line(11, "a", 1, "3/7/11 9:05", unit_price=Decimal(7)),
    make_raw_line(12, "b", 2, "3/8/11 9:05", customer_id=2),
    make_raw_line(13, "j", 20, "soon"),
    make_raw_line(14, "k", 30, "3/7/11 9:05", customer_id=None),
    make_raw_line(15, "l", 40, "3/7/11 9:05", stock_code="POST"),
]

# Invoice z spans multiple batches. The feed changes daily revenue from 5, 2, 3, 4, 10 to 5, 4, 3, 6, 10.
FEED_LINES = [
    make_raw_line(1, "z", 2, "3/8/11 10:00", customer_id=2),
    make_raw_line(2, "y", 2, "3/14/11 10:00", customer_id=4),
    make_raw_line(3, "z", -5, "3/8/11 10:00", customer_id=2),
    make_raw_line(4, "z", 2, "3/8/11 10:00", customer_id=2, unit_price=Decimal(50)),
    make_raw_line(5, "e", 10, "7/4/11 9:05", unit_price=Decimal(3)),
    make_raw_line(6, "z", 8, "3/8/11 10:00", customer_id=2, unit_price=None),
]


def expected_rankings(
    first: tuple, second: tuple, swapped_by_count: bool
) -> list[tuple]:
    by_count = (second, first) if swapped_by_count else (first, second)
    return [
        ("amount", 1, *first),
        ("amount", 2, *second),
        ("count", 1, *by_count[0]),
        ("count", 2, *by_count[1]),
    ]


EXPECTED = {
    "cleaning_audit": [
        ("unreadable_date", 1, 20),
        ("no_customer", 1, 30),
        ("duplicate", 2, 9),
        ("excluded_code", 1, 40),
        ("kept", 10, 11),
    ],
    "duplicate_lines": [(11, 1, True, False), (12, 2, False, True)],
    "forecast_by_product": [
        ("A1", 5, 1, 1, 5, 5 / 4, 5),
        ("B2", 1, -1.2, 2.8, 2, 2 / 0.8, 2),
    ],
    "trend_by_country": [
        ("France", 5, 2.0, 0.0, 0.8, 1 - 2 / math.pi * (math.atan(2) + 0.4)),
        ("Spain", 1, -0.8, 2.4, 0.5, 0.5 - 1 / math.pi),
    ],
    "top_words_by_period": [
        ("NoSpecial", 1, "heart", 1, 1.0, 5 / 6),
        ("NoSpecial", 2, "mug", 1, 1.0, 5 / 3),
        ("NoSpecial", 3, "red", 1, 1.0, 5 / 3),
        ("Verano", 1, "blue", 1, 1.0, 5 / 2),
        ("Verano", 2, "heart", 1, 1.0, 5 / 4),
    ],
    "segment_country_profile": [
        (1, "France", 1, 7, 20, -4, 0.2),
        (0, "Spain", 1, 1, 4, 0, 0.0),
        (-1, "Spain", 1, 1, 0, -9, None),
    ],
    # The centroids converge to customers 2 and 1, at (-1, 0, 1) and (1, 0, 5); spend is standardized as (x - 12) / 8.
    "segment_migration": [
        (1, 1, 1, 0.0, "stayed"),
        (2, 0, 0, math.hypot(0.25, 1, 1), "stayed"),
        (4, None, 0, math.hypot(0.25, 2), "new"),
    ],
    "mean_daily_invoices": [
        ("weekday", "Monday", 3, 4 / 3, 1),
        ("weekday", "Tuesday", 1, 1.0, 1),
        ("weekday", "Wednesday", 1, 1.0, 1),
        ("month", "March", 4, 1.25, 1),
        ("month", "July", 1, 1.0, 1),
    ],
    "weekday_daypart_pivot": [
        ("Monday", None, 3, 1, None),
        ("Tuesday", 1, 1, None, None),
        ("Wednesday", None, 1, None, 1),
        ("Thursday", None, None, None, 1),
    ],
    "top_return_customers": expected_rankings((3, -9, 1), (1, -3, 2), True),
    "top_return_countries": expected_rankings(
        ("Spain", -9, 1), ("France", -3, 2), True
    ),
    "top_return_customers_by_position": expected_rankings(
        (1, -10, 2), (2, -2, 1), False
    ),
    "top_return_countries_by_position": expected_rankings(
        ("France", -10, 2), ("Spain", -2, 1), False
    ),
    "match_returns_to_sales": [
        (7, 1, "A1", -1, 3, 3, 0, -1),
        (8, 1, "A1", -1, 3, 3, 1, -1),
        (9, 1, "A1", -2, 3, 3, 1, -1),
        (10, 3, "B2", -9, None, None, None, None),
    ],
}


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("five days"),
        invoice_lines=HISTORY_LINES,
        invoice_feed=FEED_LINES,
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, shop_dir, name):
    assert_same_rows(QUERIES[name](spark, shop_dir), EXPECTED[name])


def test_stream_invoice_totals_aggregate_across_batches(spark, shop_dir):
    totals = QUERIES["stream_invoice_totals"](spark, shop_dir).select(
        "invoice_no", "weekday", "n_lines", "total"
    )
    assert_same_rows(
        totals, [("z", "Tuesday", 3, -3), ("y", "Monday", 1, 2), ("e", "Monday", 1, 30)]
    )


def test_stream_revenue_trend_includes_late_lines_and_ignores_duplicates(
    spark, shop_dir
):
    model = QUERIES["stream_revenue_trend"](spark, shop_dir).drop(
        "f_statistic", "p_value"
    )
    assert_same_rows(model, [(5, 1.2, 3.2, 14.4 / 29.2, 3.2, 8.0)])


def test_rank_tests_exclude_saturday_home_market_and_sixth_country(spark, tmp_path):
    """E and F tie for fifth place and E is selected. Totals differ only between countries, so H is n - 1."""
    totals = zip("ABCDEEF", [6, 5, 4, 3, 1, 1, 2])
    lines = [
        make_raw_line(n, str(n), total, "3/7/11 9:05", country=name)
        for n, (name, total) in enumerate(totals)
    ]
    lines.append(make_raw_line(9, "9", 99, "3/12/11 9:05", country="United Kingdom"))
    data_dir = write_tables(tmp_path, invoice_lines=lines)
    report = QUERIES["kruskal_report"](spark, data_dir).select(
        "factor", "n_groups", "n_invoices", "h"
    )
    assert_same_rows(
        report,
        [
            ("country", 5, 6, 5.0),
            ("weekday", 1, 7, None),
            ("special_period", 1, 8, None),
        ],
    )

    pairs = QUERIES["pairwise_rank_tests"](spark, data_dir)
    z = 4.5 / math.sqrt(17 / 5 * 1.5)
    p_value = math.erfc(z / math.sqrt(2))
    assert pairs.count() == 10
    max_rank_diff_pair = pairs.filter("group_a = 'A' AND group_b = 'E'")
    assert_same_rows(
        max_rank_diff_pair,
        [("country", "A", "E", 1, 2, 6.0, 1.5, z, p_value, 10 * p_value, False)],
    )
