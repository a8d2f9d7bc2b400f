"""Test the generic operators against plain Python, using skewed data and the large-table execution paths."""

import hashlib
import random
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import create_df
from tillroll.operators import (
    distribution,
    features,
    joins,
    ordering,
    ranking,
    regression,
    rows,
    splits,
)
from tillroll.operators.correlation import correlation_matrix
from tillroll.operators.intervals import label_by_period
from tillroll.operators.kruskal import kruskal_wallis
from tillroll.schemas import INPUT_TABLES, MissingColumnsError

_rng = random.Random(3)
_KEYS = ["hot"] * 12 + [None, *"abcdefghijklmnopqrstuvw"]
SKEWED_ROWS = [
    (n, _rng.choice(_KEYS), _rng.choice([7, _rng.randrange(-99, 99)]))
    for n in _rng.sample(range(10_000), 900)
]


@pytest.fixture
def skewed(spark, as_if_large):
    return create_df(spark, SKEWED_ROWS, "id bigint, key string, x bigint").repartition(
        6
    )


def series(spark, values):
    return create_df(
        spark,
        list(enumerate(map(Decimal, values))),
        "day_index bigint, revenue decimal(38,3)",
    )


def test_ordinals_have_no_gaps(skewed):
    expected = [
        (*row, n)
        for n, row in enumerate(sorted(SKEWED_ROWS, key=lambda row: (-row[2], row[0])))
    ]
    assert_same_rows(ordering.with_ordinal(skewed, [F.desc("x"), "id"]), expected)


def test_running_totals_within_groups(skewed):
    expected = []
    for row_id, key, x in SKEWED_ROWS:
        group = [
            (other_x, other_id)
            for other_id, other_key, other_x in SKEWED_ROWS
            if other_key == key
        ]
        before, tied = (
            sum(weight for value, weight in group if matches(value))
            for matches in (x.__gt__, x.__eq__)
        )
        expected.append((row_id, before, tied, sum(weight for _, weight in group)))
    totals = ordering.with_running_totals(skewed, ["x"], ["id"], ["key"])
    assert_same_rows(totals.select("id", "id_before", "id_tied", "id_all"), expected)


def test_running_totals_of_decimals_are_exact(spark, as_if_large):
    amount = Decimal("123456789012345678.901")
    totals = ordering.with_running_totals(
        spark.range(500).withColumn("a", F.lit(amount)), ["id"], ["a"]
    )
    assert_same_rows(
        totals.select("id", "a_before", "a_all"),
        [(n, n * amount, 500 * amount) for n in range(500)],
    )


def test_align_by_position_pads_shorter_side_with_nulls(spark):
    left = create_df(spark, [(9,), (4,), (6,)], "a int")
    right = create_df(spark, [("y",), ("x",)], "b string")
    assert_same_rows(
        ordering.align_by_position(left, right, ["a"], ["b"]),
        [(0, 4, "x"), (1, 6, "y"), (2, 9, None)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_preserves_join_semantics(spark, skewed, how):
    code_by_key = {"hot": 1, None: 2, "a": 3, "absent": 4}
    expected = {
        "inner": [
            (*row, code_by_key[row[1]]) for row in SKEWED_ROWS if row[1] in code_by_key
        ],
        "left": [(*row, code_by_key.get(row[1])) for row in SKEWED_ROWS],
        "left_semi": [row for row in SKEWED_ROWS if row[1] in code_by_key],
        "left_anti": [row for row in SKEWED_ROWS if row[1] not in code_by_key],
    }[how]
    lookup = create_df(spark, list(code_by_key.items()), "key string, code int")
    assert_same_rows(joins.lookup_join(skewed, lookup, ["key"], how), expected)


def test_salted_lookup_distributes_hot_key_across_partitions(spark, skewed):
    joined = joins.lookup_join(skewed, skewed.select("key").distinct(), ["key"])
    key_partitions = joined.select("key", F.spark_partition_id()).collect()
    assert (
        len({partition_id for key, partition_id in key_partitions if key == "hot"}) > 1
    )


@pytest.mark.parametrize("limit", ["0", "1000000"])
def test_semi_and_anti_joins_are_null_safe(spark, configure, limit):
    configure(joins.BROADCAST_SETTING, limit)
    stored = create_df(spark, [("a", 1), (None, 2), ("b", 3)], "key string, n int")
    incoming = create_df(spark, [(None, 4), ("b", 5), ("", 6)], "key string, n int")
    assert_same_rows(
        joins.semi_join_stored(stored, incoming, ["key"]), [(None, 2), ("b", 3)]
    )
    assert_same_rows(joins.anti_join_stored(incoming, stored, ["key"]), [("", 6)])


def test_label_by_period_uses_first_match_when_periods_overlap(spark):
    rng = random.Random(5)
    starts = [
        datetime(2011, 3, 26) + timedelta(seconds=20 * rng.randrange(9000))
        for _ in range(700)
    ]
    periods = [
        (n, "c", f"p{n}", start, start + timedelta(seconds=20 * (n - 20)))
        for n, start in enumerate(starts)
    ]
    periods += [
        (1000, "c", "before", None, min(starts)),
        (1001, "open", "always", None, None),
    ]
    times = [
        None,
        datetime(1900, 1, 1),
        datetime(2200, 1, 1),
        *starts[::7],
        *(end for *_, end in periods[:700:7]),
    ]

    def find_first_period(calendar, time):
        for _, period_calendar, name, start, end in periods:
            if (
                time
                and period_calendar == calendar
                and (start or time) <= time < (end or datetime.max)
            ):
                return name
        return "none"

    lines = create_df(spark, [(time,) for time in times], "t timestamp_ntz")
    labelled = label_by_period(
        lines, "t", create_df(spark, periods, INPUT_TABLES["promo_periods"]), "none"
    )
    assert_same_rows(
        labelled,
        [
            (time, name, find_first_period(name, time))
            for time in times
            for name in ("c", "open")
        ],
    )


def test_broadcast_size_includes_nested_strings(spark, configure):
    configure(joins.BROADCAST_SETTING, "1000")
    schema = "words array<struct<word: string>>"
    assert joins.fits_broadcast(create_df(spark, [([("short",)],), (None,)], schema))
    assert not joins.fits_broadcast(create_df(spark, [([("long" * 300,)],)], schema))


@pytest.mark.parametrize("threshold", ["1000", "2"])
def test_top_k_per_group(skewed, configure, threshold):
    configure("spark.sql.optimizer.windowGroupLimitThreshold", threshold)
    sorted_rows = sorted(SKEWED_ROWS, key=lambda row: (row[2], row[0]))
    groups = [
        [row for row in sorted_rows if row[1] == key]
        for key in {row[1] for row in SKEWED_ROWS}
    ]
    expected = [
        (*row, rank) for group in groups for rank, row in enumerate(group[:5], 1)
    ]
    assert_same_rows(ranking.top_k(skewed, ["x", "id"], 5, ["key"]), expected)


def test_row_helpers_handle_nulls_as_documented(spark):
    df = create_df(spark, [(1, "M"), (None, "m"), (3, None)], "n int, code string")
    assert collect_rows(
        ranking.sort_rows(df, ["n"], ascending=False, limit=2).select("n")
    ) == [(3,), (1,)]
    assert_same_rows(rows.exclude_values(df, "code", ["M"]), [(None, "m"), (3, None)])
    assert collect_rows(rows.drop_columns(rows.drop_missing(df), ["code"])) == [(1,)]
    with pytest.raises(MissingColumnsError, match="cod"):
        rows.drop_columns(df, ["cod"])


def test_describe_matches_numpy(skewed):
    values = np.array([x for *_, x in SKEWED_ROWS])
    quartiles = np.quantile(values, [0.25, 0.5, 0.75])
    expected = (
        len(values),
        values.sum(),
        values.mean(),
        values.std(ddof=1),
        values.min(),
        *quartiles,
        values.max(),
    )
    assert_same_rows(distribution.describe(skewed, "x"), [expected])


def test_quartiles_are_interpolated(spark):
    summary = distribution.describe(
        create_df(spark, [(1,), (2,), (4,), (10,), (None,)], "x int"), "x"
    )
    assert collect_rows(summary.select("p25", "p50", "p75")) == [(1.75, 3.0, 5.5)]


@pytest.mark.parametrize(
    "values, expected",
    [
        (
            ["0.1", "0.2", "0.3", "0.4"],
            [(0, 0.1, 0.2, 1), (1, 0.2, 0.3, 1), (2, 0.3, 0.4, 2)],
        ),
        (
            ["2", "2"],
            [(0, 1.5, 11 / 6, 0), (1, 11 / 6, 13 / 6, 2), (2, 13 / 6, 2.5, 0)],
        ),
    ],
    ids=["values on the edges", "constant"],
)
def test_histogram(spark, values, expected):
    assert_same_rows(
        distribution.histogram(series(spark, values), "revenue", 3), expected
    )


@pytest.mark.parametrize(
    "fraction, n_test", [(0.2, 180), (0.07, 63), (0.0001, 1), (0, 0), (1, 900)]
)
def test_random_split_holds_out_highest_hashes(skewed, monkeypatch, fraction, n_test):
    monkeypatch.setattr(splits, "DIGITS_PER_PASS", 1)
    monkeypatch.setattr(splits, "STORED_DIGITS", 2)
    monkeypatch.setattr(splits, "MAX_SORTED_ROWS", 10)
    sorted_ids = sorted(
        (row[0] for row in SKEWED_ROWS),
        key=lambda key: hashlib.md5(f"42:{key}".encode()).hexdigest(),
    )
    expected = [
        (key, "train" if n < 900 - n_test else "test")
        for n, key in enumerate(sorted_ids)
    ]
    assert_same_rows(splits.random_split(skewed.select("id"), "id", fraction), expected)


def test_standardize_uses_population_stddev_of_training_rows(spark):
    df = create_df(
        spark,
        [(0, 0.1), (1, 0.1), (4, 0.1), (5, 0.1), (100, 1.1)],
        "x int, flat double",
    )
    scaled = features.standardize(
        df, {"x": "z", "flat": "flat"}, fit_on=df.filter("x < 10")
    )
    assert_same_rows(
        scaled, [(x, float(x == 100), (x - 2.5) / 4.25**0.5) for x in (0, 1, 4, 5, 100)]
    )


def test_one_hot_keeps_all_categories_in_code_point_order(spark):
    df = create_df(
        spark, [(1, "b", 7), (2, "Z", None), (3, None, None)], "id int, c string, a int"
    )
    categories = features.index_categories(df, ["c", "a"])
    assert_same_rows(
        categories, [(0, "c", "Z", "c_Z"), (1, "c", "b", "c_b"), (2, "a", "7", "a_7")]
    )
    encoded = features.one_hot(df, ["c", "a"], categories)
    assert_same_rows(
        encoded, [(1, [1, 2], [0, 1, 1]), (2, [0], [1, 0, 0]), (3, [], [0, 0, 0])]
    )


def test_one_hot_supports_high_cardinality(spark, as_if_large):
    encoded = features.one_hot(
        spark.range(1001).withColumn("c", F.format_string("%04d", "id")), ["c"]
    )
    assert_same_rows(
        encoded,
        [(n, [n], [int(index == n) for index in range(1001)]) for n in range(1001)],
    )


def test_kruskal_wallis_with_ties_is_invariant_to_increasing_transform(spark):
    df = create_df(
        spark, list(zip("aaabbbccc", [1, 2, 2, 2, 3, 4, 4, 5, 6])), "g string, x int"
    )
    for sample in (df, df.withColumn("x", F.exp("x"))):
        assert_same_rows(
            kruskal_wallis(sample, "g", "x"),
            [(9, 3, 6.330435, 2, 0.042205, True)],
            rel=1e-5,
        )


def test_correlation_drops_nulls_pairwise_and_is_null_for_constant_column(spark):
    df = create_df(
        spark,
        [(1, 0.1, 5), (2, 0.1, 3), (3, 0.1, 1), (None, 0.7, 2)],
        "a int, b double, c int",
    )
    matrix = (
        correlation_matrix(df.repartition(7), ["a", "b", "c"])
        .filter("row_name = 'a'")
        .drop("row_name")
    )
    assert_same_rows(matrix, [("a", 3, 1.0), ("b", 3, None), ("c", 3, -1.0)])


@pytest.mark.parametrize(
    "values, expected",
    [
        ([10, 20, 20, 40, 60, 50], (9.714286, 9.047619, 0.854187, 23.432432, 0.008396)),
        (
            ["1000000.001", "1000000.002", "1000000.003"],
            (0.001, 1000000.001, 1.0, None, None),
        ),
        (["0.1"] * 7, (0.0, 0.1, None, None, None)),
        ([1, 5, 1], (0.0, 7 / 3, 0.0, 0.0, 1.0)),
        ([3, 1], (-2.0, 3.0, 1.0, None, None)),
        ([3], (None,) * 5),
    ],
    ids=["ordinary", "perfect", "constant", "no trend", "two days", "one day"],
)
def test_linear_trend(spark, values, expected):
    model = regression.linear_trend(series(spark, values))
    assert_same_rows(
        model.select("slope", "intercept", "r_squared", "f_statistic", "p_value"),
        [expected],
        rel=1e-4,
    )


def test_predict_trend_uses_separate_model_per_series(spark):
    df = create_df(
        spark,
        [("a", 1, 1), ("a", 3, 5), ("b", 0, 4), ("b", 1, 3)],
        "key string, x int, y int",
    )
    predictions = regression.predict_trend(
        regression.linear_trend(df, "x", "y", ["key"]), df, "x", ["key"]
    )
    assert_same_rows(
        predictions.select("y", "predicted"), [(y, float(y)) for y in (1, 5, 4, 3)]
    )


def test_forecast_is_fitted_on_training_days_only(spark):
    forecast = regression.forecast_holdout(series(spark, [10, 20, 20, 40, 60, 50]))
    assert_same_rows(
        forecast.filter("split = 'test'").select("predicted"), [(45.0,), (54.0,)]
    )
    assert_same_rows(
        regression.forecast_errors(forecast), [(4, 2, 9.5, 0.285, 120.5, 120.5**0.5)]
    )
