"""Feature scaling and one-hot encoding that can be fitted on one DataFrame and applied to another."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup_join
from tillroll.operators.ordering import with_ordinal


@dataclass(frozen=True)
class Scaler:
    """A standard scaler holding each column's mean and scale; both are None for an empty or all-null column."""

    moments: Mapping[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Compute each column's mean and scale: the population standard deviation, or 1 for a constant column.

        MLlib's ``StandardScaler`` uses the sample standard deviation instead.
        """
        moments = []
        for name in columns:
            value = F.col(name).cast("double")
            is_constant = F.min(value) == F.max(value)
            mean_and_std = F.array(F.avg(value), F.stddev_pop(value))
            moments.append(
                F.when(is_constant, F.array(F.min(value), F.lit(1.0))).otherwise(
                    mean_and_std
                )
            )
        return cls(
            {
                name: tuple(stats)
                for name, stats in zip(columns, df.agg(*moments).first())
            }
        )

    def z_score(self, column: str) -> Column:
        """Return ``column`` standardized with the fitted mean and scale."""
        mean, scale = (F.lit(moment).cast("double") for moment in self.moments[column])
        return (F.col(column).cast("double") - mean) / scale


def standardize(
    df: DataFrame, columns: Mapping[str, str], fit_on: DataFrame | None = None
) -> DataFrame:
    """Add z-score columns fitted on ``fit_on`` (default ``df``). ``columns`` maps input names to output names."""
    scaler = Scaler.fit(df if fit_on is None else fit_on, list(columns))
    return df.withColumns(
        {
            output_col: scaler.z_score(input_col)
            for input_col, output_col in columns.items()
        }
    )


def index_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a category lookup table with one row per distinct non-null value of each column.

    The result has ``ordinal``, ``column_name``, ``category`` and ``indicator_name``. Ordinals are 0-based,
    ordered by position in ``columns`` and then by string value in code-point order.
    """
    values = df.select(*(F.col(name).cast("string") for name in columns)).distinct()
    categories = (
        values.unpivot([], list(columns), "column_name", "category").dropna().distinct()
    )
    indexed = with_ordinal(
        categories,
        [F.array_position(F.lit(list(columns)), F.col("column_name")), "category"],
    )
    name = F.concat_ws("_", "column_name", "category").alias("indicator_name")
    return indexed.select(F.col("ordinal").cast("int"), "column_name", "category", name)


def one_hot(
    df: DataFrame, columns: Sequence[str], categories: DataFrame | None = None
) -> DataFrame:
    """Replace ``columns`` with the one-hot array ``indicators`` and its non-zero indices, ``positions``.

    Indices come from ``categories``, which defaults to :func:`index_categories` of ``df``. Null and unseen
    values set no indicator. For high-cardinality columns, select only ``positions`` to avoid building the dense array.
    """
    categories = index_categories(df, columns) if categories is None else categories
    for name in columns:
        ordinals = (
            categories.filter(F.col("column_name") == name)
            .select("category", "ordinal")
            .toDF(name, "_ordinal")
        )
        joined = lookup_join(
            df.withColumn(name, F.col(name).cast("string")), ordinals, [name], "left"
        )
        df = joined.withColumn(name, F.col("_ordinal")).drop("_ordinal")
    zeros = F.array_repeat(F.lit(0), categories.count())
    indicators = F.transform(
        zeros, lambda _, position: F.array_contains("positions", position).cast("int")
    )
    encoded = df.withColumn("positions", F.array_compact(F.array(*columns)))
    return encoded.withColumn("indicators", indicators).drop(*columns)
