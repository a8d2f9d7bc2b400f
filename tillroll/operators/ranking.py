"""Sorting and top-k ranking."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.ordering import Order
from tillroll.session import materialize, task_count


def sort_rows(
    df: DataFrame, by: Sequence[str], ascending: bool = True, limit: int | None = None
) -> DataFrame:
    """Sort with nulls last in either direction, optionally keeping only the first ``limit`` rows."""
    direction = F.asc_nulls_last if ascending else F.desc_nulls_last
    sorted_df = df.orderBy(*map(direction, by))
    return sorted_df if limit is None else sorted_df.limit(limit)


def top_k(df: DataFrame, order: Order, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``k`` rows in ``order``, overall or per ``by`` group, with a one-based rank in ``place``.

    Each task keeps only its local top ``k`` before the shuffle.
    """
    spark = df.sparkSession
    if not by:
        df = df.orderBy(*order).limit(k)
    elif k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        # Spark does not push a limit this large below the shuffle, so salt the groups and take a partial top k.
        salted_window = Window.partitionBy(
            *by, F.pmod(F.xxhash64(*df.columns), task_count(spark))
        ).orderBy(*order)
        df = df.withColumn("place", F.row_number().over(salted_window)).filter(
            F.col("place") <= k
        )
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def top_n_with_others(
    df: DataFrame, key: str, value: str, n: int = 5, label: str = "Others"
) -> DataFrame:
    """Return the top ``n`` keys by value, breaking ties by ascending key, plus a row that sums the rest.

    The remainder row is always present, with ``place`` set to ``n + 1``.
    """
    values_df = materialize(df.select(key, value))
    top_df = top_k(values_df, [F.desc(value), key], n).select("place", key, value)
    remainder_terms = values_df.select(value).union(top_df.select(-F.col(value)))
    others_df = remainder_terms.agg(
        F.lit(n + 1), F.lit(label), F.coalesce(F.sum(value), F.lit(0))
    )
    return top_df.union(others_df)
