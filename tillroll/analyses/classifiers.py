"""Prepare k-nearest-neighbour classifier inputs for predicting a sales line's time of day or a vector's label."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.features import Scaler, index_categories, one_hot, standardize
from tillroll.operators.neighbours import FeatureSpace, NeighbourSearch
from tillroll.operators.splits import random_split, train_and_test
from tillroll.session import materialize, materialize_columns, run_concurrently

NUMERIC_FEATURES = ("quantity", "unit_price")
CATEGORICAL_FEATURES = ("weekday", "month_name", "special_period")
LABEL_COLUMN = "time_of_day"
LINE_COLUMNS = ("row_id", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES, LABEL_COLUMN)


class ClassificationProblem(NamedTuple):
    """The training set, test set and neighbour search configuration for a classifier."""

    train: DataFrame
    test: DataFrame
    search: NeighbourSearch


@dataclass(frozen=True)
class LineEncoder:
    """Encodes a sales line as its scaled quantity, raw price and one-hot weekday, month and sale period."""

    scaler: Scaler
    categories: Mapping[str, Sequence[str]]

    @classmethod
    def fit(cls, train: DataFrame, category_source: DataFrame) -> "LineEncoder":
        """Fit the scaler on ``train`` only and collect the distinct calendar categories from ``category_source``."""
        combinations = category_source.select(*CATEGORICAL_FEATURES).distinct()
        categories = combinations.agg(
            *(F.sort_array(F.collect_set(name)) for name in CATEGORICAL_FEATURES)
        )
        scaler, values = run_concurrently(
            train.sparkSession,
            lambda: Scaler.fit(train, ["quantity"]),
            categories.first,
        )
        return cls(scaler, dict(zip(CATEGORICAL_FEATURES, values)))

    def search(self, k: int, min_recall: float = 1.0) -> NeighbourSearch:
        """Build a search for the ``k`` nearest neighbours in the encoded feature space."""
        column_values = [
            (name, value)
            for name in CATEGORICAL_FEATURES
            for value in self.categories[name]
        ]
        indicators = (
            F.col(name).eqNullSafe(value).cast("int") for name, value in column_values
        )
        vector = F.array(self.scaler.z_score("quantity"), "unit_price", *indicators)
        return NeighbourSearch(
            FeatureSpace([*NUMERIC_FEATURES, *CATEGORICAL_FEATURES], vector),
            "row_id",
            LABEL_COLUMN,
            k,
            min_recall,
        )


def build_line_features(
    sales: DataFrame, test_fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Return the ``split``, encoded features and ``label`` for each sales line."""
    lines = _train_test_split(sales, test_fraction, seed)
    scaled = standardize(
        lines, {"quantity": "quantity_z"}, fit_on=train_and_test(lines)[0]
    )
    price = F.col("unit_price").cast("double")
    label = F.col(LABEL_COLUMN).alias("label")
    return one_hot(scaled, CATEGORICAL_FEATURES).select(
        "row_id", "split", "quantity_z", price, "indicators", label
    )


def line_indicator_names(
    sales: DataFrame, test_fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Return the category and train/test line counts for each ``indicators`` index in :func:`build_line_features`."""
    count_exprs = {
        f"n_{split}": F.count_if(F.col("split") == split) for split in ("train", "test")
    }
    grouped = _train_test_split(sales, test_fraction, seed).groupBy(
        *CATEGORICAL_FEATURES
    )
    combinations = materialize(
        grouped.agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    unpivoted = combinations.unpivot(
        list(count_exprs), list(CATEGORICAL_FEATURES), "column_name", "category"
    )
    counts = unpivoted.groupBy("column_name", "category").agg(
        *(F.sum(name).alias(name) for name in count_exprs)
    )
    categories = index_categories(combinations, CATEGORICAL_FEATURES)
    return categories.join(counts, ["column_name", "category"]).select(
        *categories.columns, *count_exprs
    )


def build_holdout_problem(
    sales: DataFrame,
    k: int = 14,
    min_recall: float = 1.0,
    test_fraction: float = 0.2,
    seed: int = 42,
) -> ClassificationProblem:
    """Build a time-of-day classification problem from a random train/test split of the sales lines."""
    lines = _train_test_split(sales, test_fraction, seed)
    train, test = train_and_test(lines)
    return ClassificationProblem(
        train, test, LineEncoder.fit(train, lines).search(k, min_recall)
    )


def build_scoring_problem(
    sales: DataFrame, new_sales: DataFrame, k: int = 14
) -> ClassificationProblem:
    """Build a time-of-day classification problem for ``new_sales``, using all historical sales as training data.

    The encoder is fitted on the historical sales only.
    """
    train, test = run_concurrently(
        sales.sparkSession,
        lambda: materialize(sales.select(*LINE_COLUMNS)),
        lambda: materialize(new_sales.select(*LINE_COLUMNS)),
    )
    return ClassificationProblem(train, test, LineEncoder.fit(train, train).search(k))


def build_vector_problem(
    embeddings: DataFrame, dimensions: int = 64, k: int = 14, seed: int = 42
) -> ClassificationProblem:
    """Build a classification problem for ``label`` from a random 80/20 train/test split of the embeddings.

    Only labelled vectors of length ``dimensions`` whose values are all finite are used.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    valid_df = embeddings.filter(
        F.col("label").isNotNull() & (F.size("embedding") == dimensions) & is_finite
    )
    search = NeighbourSearch(FeatureSpace.of_array("embedding"), "vec_id", "label", k)
    return ClassificationProblem(
        *train_and_test(random_split(valid_df, "vec_id", seed=seed)), search
    )


def _train_test_split(sales: DataFrame, test_fraction: float, seed: int) -> DataFrame:
    return random_split(
        sales.select(*LINE_COLUMNS), "row_id", test_fraction, seed, materialize_columns
    )
