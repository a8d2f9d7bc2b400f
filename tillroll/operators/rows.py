"""Projections, filters and deduplication."""

from collections.abc import Collection, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.schemas import require_columns


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, this raises an error if a column does not exist."""
    require_columns(df, columns)
    return df.drop(*columns)


def replace_values(df: DataFrame, column: str, mapping: Mapping) -> DataFrame:
    """Replace exact matches in ``column`` using ``mapping``. Replacements are not chained."""
    return df.replace(dict(mapping), subset=[column]) if mapping else df


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in ``subset`` (default: any column). Unlike ``dropna``, this allows predicate pushdown."""
    for column in df.columns if subset is None else subset:
        df = df.filter(F.col(column).isNotNull())
    return df


def exclude_values(df: DataFrame, column: str, values: Collection) -> DataFrame:
    """Drop rows whose ``column`` exactly matches one of ``values``. Unlike ``NOT IN``, this keeps nulls."""
    return df.filter(F.col(column).isNull() | ~F.col(column).isin(list(values)))


def dedupe_keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ("row_id",),
    sort_by_keys: bool = False,
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row in ``order``. Null keys are treated as equal.

    Spark also applies the limit before the shuffle, so each task emits only one row per key, even for
    heavily duplicated keys. With ``sort_by_keys``, the output is sorted by key within each partition.
    """
    # Sorting on a hash first resolves nearly all comparisons without reading the keys.
    hash_prefix = [] if sort_by_keys else [F.xxhash64(*keys)]
    key_window = Window.partitionBy(*hash_prefix, *keys).orderBy(*order)
    numbered_df = df.withColumn("_copy", F.row_number().over(key_window))
    return numbered_df.filter(F.col("_copy") == 1).drop("_copy")


def add_missing_labels(
    df: DataFrame, column: str, labels: Sequence[str], zeros: Sequence[str] = ()
) -> DataFrame:
    """Reindex a report to ``labels``. Missing labels get nulls, or 0 in the ``zeros`` columns."""
    labels_df = df.sparkSession.createDataFrame(pa.table({column: list(labels)}))
    zero_filled_cols = {
        name: F.coalesce(name, F.lit(0).cast(df.schema[name].dataType))
        for name in zeros
    }
    return labels_df.join(df, column, "left").withColumns(zero_filled_cols)
