"""Test the analyses on a 13-line sample export against hand-calculated results."""

from decimal import Decimal

import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import SAMPLE_EXPORT_CSV, create_df, line
from tillroll.analyses import cleaning, countries, customers, returns, vocabulary
from tillroll.rules import WHOLE_DAY_CALENDAR
from tillroll.schemas import CLEAN_LINES, MissingColumnsError
from tillroll.session import materialize
from tillroll.sources.exports import read_transactions_csv


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("shop") / "shop.csv"
    path.write_bytes(SAMPLE_EXPORT_CSV.encode("latin-1"))
    return materialize(read_transactions_csv(spark, str(path)))


@pytest.fixture(scope="module")
def clean(raw):
    return materialize(cleaning.clean_transactions(raw))


def test_cleaning(clean):
    assert clean.dtypes == [
        (field.name, field.dataType.simpleString()) for field in CLEAN_LINES
    ]
    assert_same_rows(
        clean.select("row_id", "total", "time_of_day", "special_period"),
        [
            (0, 5, "EarlyMorn", "NoSpecial"),
            (3, 5, "EarlyMorn", "NoSpecial"),
            (5, 4, "Morning", "Invierno"),
            (6, 12, "EarlyMorn", "NoSpecial"),
            (7, 0, "Afternoon", "Verano"),
            (8, 25, "Afternoon", "CyberWeekend"),
            (9, Decimal("2.5"), "Evening", "NoSpecial"),
            (10, 7, "EarlyMorn", "CyberMonday"),
            (11, -5, "Morning", "NoSpecial"),
            (12, -5, "Evening", "NoSpecial"),
        ],
    )


def test_cleaning_drops_later_duplicates_regardless_of_row_order(raw, clean):
    duplicated = raw.withColumn("row_id", raw.row_id + 100).union(raw).repartition(5)
    assert_same_rows(cleaning.clean_transactions(duplicated), clean)


def test_custom_cleaning_rules(raw):
    rules = cleaning.CleaningRules(
        {"France": "Germany", "Germany": "DE"}, ["A1"], WHOLE_DAY_CALENDAR
    )
    lines = cleaning.clean_transactions(raw, rules).filter("row_id IN (0, 2, 3, 5, 7)")
    assert_same_rows(
        lines.select("row_id", "country", "special_period"),
        [
            (2, "United Kingdom", "NoSpecial"),
            (3, "EIRE", "BoxingDay"),
            (5, "Germany", "Invierno"),
            (7, "DE", "Verano"),
        ],
    )


def test_missing_date_is_not_deduplicated_against_unparseable_date(spark):
    rows = [
        line(n, invoice_no="1", invoice_date=raw_date)
        for n, raw_date in enumerate(["soon", "", None])
    ]
    assert collect_rows(
        cleaning.clean_transactions(create_df(spark, rows)).select("row_id")
    ) == [(1,)]


def test_error_lists_missing_columns(raw):
    with pytest.raises(MissingColumnsError, match="quantity, country"):
        cleaning.clean_transactions(raw.drop("quantity", "country"))


def test_top_customers(clean):
    top_customers = customers.top_customers(cleaning.filter_sales_lines(clean))
    assert_same_rows(
        top_customers, [(1, 2, 30), (2, 3, Decimal("18.5")), (3, 1, 12), (4, 4, 0)]
    )


def test_top_countries_by_revenue(clean):
    top_countries = countries.top_countries(
        cleaning.filter_sales_lines(clean), rankings=["revenue"]
    ).drop("ranking")
    assert_same_rows(
        top_countries, [(1, "Ireland", 30.0), (2, "France", 16.0), (3, "Germany", 2.5)]
    )


def test_country_share_counts_customer_once_per_country(clean):
    assert_same_rows(
        countries.country_share(clean, n=1),
        [(1, "Germany", 2, 40.0), (2, "Others", 3, 60.0)],
    )


def test_identical_returns_count_as_one_group_and_two_lines(clean):
    summary = returns.return_summary(clean).select(
        "grain", "n", "amount", "return_ratio"
    )
    assert_same_rows(summary, [("group", 1, -5, 0.1), ("line", 2, -10, 0.2)])


def test_description_word_counts(raw):
    single_occurrences = [(word, 1) for word in ("CAFÉ", "GLASS", "Manual", "POSTAGE")]
    word_counts = vocabulary.description_words(raw).select("word", "n")
    assert_same_rows(
        word_counts,
        [("HEART", 7), ("RED", 6), ("CHILDREN", 2), ("MUG", 2), *single_occurrences],
    )
