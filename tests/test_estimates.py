"""Test that approximate results stay within their documented error bounds."""

from collections import defaultdict

import numpy as np
import pytest

from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.made_up import create_df
from tillroll.operators.bootstrap import mean_bootstrap_ci
from tillroll.operators.words import frequent_tokens
from tillroll.queries import invoices, profile, words
from tillroll.queries.cleaning import CLEAN_TRANSACTIONS_SQL


def assert_bootstrap_interval(
    values: list[float], n: int, mean: float, low: float, high: float
) -> None:
    """Assert that the bounds are near the 2.5th and 97.5th percentiles of a much larger local bootstrap."""
    unique_values, counts = np.unique(values, return_counts=True)
    means = (
        np.random.default_rng(0).multinomial(n, counts / len(values), 8000)
        @ unique_values
        / n
    )
    limits = np.quantile(means, [0.005, 0.07, 0.93, 0.995])
    tolerance = 1e-9 * (1 + abs(mean))
    assert (n, mean) == pytest.approx((len(values), np.mean(values)))
    assert limits[0] - tolerance <= low <= limits[1] + tolerance
    assert limits[2] - tolerance <= high <= limits[3] + tolerance


def assert_frequency_estimates(
    actual: list[tuple], exact_counts: dict[str, int], support: float = 0.001
) -> None:
    total = sum(exact_counts.values())
    assert {token for token, n in exact_counts.items() if n >= support * total} <= {
        token for token, *_ in actual
    }
    for token, estimate, n_tokens in actual:
        assert n_tokens == total
        assert (
            exact_counts[token]
            >= support / 2 * total
            >= abs(estimate - exact_counts[token])
        )


@pytest.mark.parametrize(
    "query, groups_sql",
    [
        (
            invoices.timeline_bootstrap_ci,
            "SELECT invoice_ts, total FROM invoices WHERE total >= 0",
        ),
        (
            invoices.period_bootstrap_ci,
            "SELECT special_period, total FROM invoices WHERE total >= 0",
        ),
        (
            invoices.special_period_yearly_ci,
            "SELECT special_period, count(DISTINCT invoice_no) FROM invoices GROUP BY special_period, year",
        ),
    ],
    ids=["timeline", "periods", "yearly counts"],
)
def test_bootstrap_queries(spark, data_dir, query, groups_sql):
    groups = defaultdict(list)
    for key, value in collect_rows(
        run_sql(
            f"WITH invoices AS ({invoices.INVOICE_TOTALS_SQL}) {groups_sql}", data_dir
        )
    ):
        groups[key].append(float(value))
    actual = collect_rows(query(spark, data_dir))
    assert sorted(key for key, *_ in actual) == sorted(groups)
    for key, *interval in actual:
        assert_bootstrap_interval(groups[key], *interval)


def test_bootstrap_with_chunked_groups(spark, as_if_large):
    rng = np.random.default_rng(4)
    groups = {
        "far from zero": (1_000_000 + rng.integers(0, 500, 700)).tolist(),
        "few values": rng.integers(0, 40, 3000).tolist(),
        "one outlier": [*range(60), 90_000],
        None: [1, 2],
    }
    df = create_df(
        spark,
        [(key, x) for key, values in groups.items() for x in values],
        "key string, x bigint",
    )
    actual = collect_rows(mean_bootstrap_ci(df, ["key"], "x", chunk_values=16))
    assert len(actual) == len(groups)
    for key, *interval in actual:
        assert_bootstrap_interval(groups[key], *interval)
    assert_same_rows(
        mean_bootstrap_ci(df.repartition(3), ["key"], "x", chunk_values=16),
        actual,
        rel=1e-12,
    )


def test_quartile_rank_error_is_within_one_percent(spark, data_dir):
    columns = "quantity::DOUBLE AS quantity, unit_price::DOUBLE AS unit_price, total::DOUBLE AS total"
    sql = f"""
    SELECT country, name, list(value ORDER BY value)
    FROM (UNPIVOT (SELECT country, {columns} FROM ({CLEAN_TRANSACTIONS_SQL})) ON quantity, unit_price, total)
    WHERE country IS NOT NULL GROUP BY ALL
    """
    sorted_values = {
        (country, name): values
        for country, name, values in collect_rows(run_sql(sql, data_dir))
    }
    actual = collect_rows(profile.approx_quartiles(spark, data_dir))
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(values)) for key, values in sorted_values.items()
    )
    for country, name, n, *quartiles in actual:
        for q, estimate in zip([0.25, 0.5, 0.75], quartiles):
            low, high = np.clip(
                [np.floor((q - 0.01) * n), np.ceil((q + 0.01) * n) + 1], 1, n
            ).astype(int)
            assert (
                sorted_values[country, name][low - 1]
                <= estimate
                <= sorted_values[country, name][high - 1]
            )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    sql = f"""
    SELECT country, date_trunc('month', invoice_ts)::DATE, count(*), count(DISTINCT customer_id),
        count(DISTINCT invoice_no)
    FROM ({CLEAN_TRANSACTIONS_SQL}) WHERE country IS NOT NULL AND invoice_ts IS NOT NULL GROUP BY ALL
    """
    actual = [
        (*row[:3], *map(float, row[3:]))
        for row in collect_rows(profile.approx_distinct_counts(spark, data_dir))
    ]
    assert_same_rows(actual, run_sql(sql, data_dir), rel=0.05)


def test_frequent_description_words(spark, data_dir):
    tokens_sql = f"SELECT unnest(tokens) AS token FROM ({words.DESCRIPTION_TOKENS_SQL})"
    sql = f"SELECT lower(token), count(*) FROM ({tokens_sql}) GROUP BY 1"
    assert_frequency_estimates(
        collect_rows(words.approx_frequent_words(spark, data_dir)),
        dict(collect_rows(run_sql(sql, data_dir))),
    )


def test_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark, as_if_large):
    counts = {f"rare{n}": 1 for n in range(60_000)} | {
        f"common{n}": 100 * n for n in range(1, 20)
    }
    df = create_df(
        spark,
        [(f"{token.upper()} " * n,) for token, n in counts.items()],
        "text string",
    ).repartition(5)
    assert_frequency_estimates(
        collect_rows(frequent_tokens(df, "text", support=0.01)), counts, support=0.01
    )
