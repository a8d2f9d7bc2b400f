"""Test that every query with reference SQL returns the same rows as DuckDB."""

from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from tests.comparing import QUERIES, assert_same_rows, run_sql, get_query_sql


@pytest.fixture(scope="module")
def results(request, spark, data_dir) -> dict[str, Future]:
    """Return a future per selected query. Queries run concurrently because they mostly wait on such small tables."""
    cases = [
        item
        for item in request.session.items
        if item.function is test_query_matches_sql
    ]
    names = sorted({case.callspec.params["name"] for case in cases})
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in names
        }


def spark_schema_string(table: pa.Table) -> str:
    return from_arrow_schema(table.schema, prefer_timestamp_ntz=True).simpleString()


def assert_matches_sql(actual: pa.Table, name: str, data_dir: str) -> None:
    expected = run_sql(get_query_sql(name), data_dir)
    assert spark_schema_string(actual) == spark_schema_string(expected)
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_query_sql(name)])
def test_query_matches_sql(results, name, data_dir):
    assert_matches_sql(results[name].result(), name, data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "align_returns_by_position",
        "clean_with_rule_tables",
        "describe_numeric",
        "duplicate_lines",
        "invoice_mid_ranks",
        "kruskal_by_product",
        "lines_in_time_order",
        "match_returns_to_sales",
        "promo_period_sales",
        "segment_country_profile",
        "trend_by_country",
        "upsert_customer_features",
    ],
)
def test_query_matches_sql_when_tables_exceed_broadcast_limit(
    spark, name, odd_dir, as_if_large
):
    assert_matches_sql(QUERIES[name](spark, odd_dir).toArrow(), name, odd_dir)
