"""Train/test splits with exact sizes. Each adds a ``split`` column set to ``train`` or ``test``."""

import math
from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ordering import with_ordinal
from tillroll.session import materialize

TRAIN = "train"
TEST = "test"

# The cutoff search extends the digest prefix by this many hex digits per pass, until few enough rows
# remain to sort in a single task.
DIGITS_PER_PASS = 3
MAX_SORTED_ROWS = 100_000

# Length of the digest prefix stored per row, which resolves all but one in four billion comparisons.
STORED_DIGITS = 8


def training_size(n: Column, test_fraction: float) -> Column:
    """Return the training set size for ``n`` rows, rounding the test set size up."""
    return n - F.ceil(n * F.lit(_to_decimal_fraction(test_fraction))).cast("bigint")


def split_label(position: Column, n: Column, test_fraction: float) -> Column:
    """Return the split label for a zero-based ``position``, holding out the last ``test_fraction`` of ``n`` rows."""
    return F.when(position < training_size(n, test_fraction), TRAIN).when(
        position < n, TEST
    )


def chronological_split(
    df: DataFrame,
    time_col: str,
    tiebreakers: Sequence[str] = (),
    test_fraction: float = 0.2,
) -> DataFrame:
    """Add an ``ordinal`` ordered by ``time_col``, then ``tiebreakers``, and hold out the latest rows.

    Rows with a null time sort last and belong to neither split.
    """
    numbered_df = with_ordinal(df, [F.asc_nulls_last(time_col), *tiebreakers])
    n_non_null = numbered_df.filter(F.col(time_col).isNotNull()).count()
    return numbered_df.withColumn(
        "split", split_label(F.col("ordinal"), F.lit(n_non_null), test_fraction)
    )


def random_split(
    df: DataFrame,
    key: str = "row_id",
    test_fraction: float = 0.2,
    seed: int = 42,
    persist: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Hold out the rows with the highest MD5 digests of ``<seed>:<key>``. ``key`` must be unique.

    Unlike ``randomSplit``, the sizes are exact and the result does not depend on partitioning. Searching for
    the cutoff digest avoids a full sort or shuffle. ``persist`` stores the hashed rows for later reads.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    hashed_df = persist(df.withColumn("_lead", F.substring(digest, 1, STORED_DIGITS)))
    cutoff = _find_test_cutoff(
        hashed_df, digest, key, _to_decimal_fraction(test_fraction)
    )
    is_test = F.lit(False)
    if cutoff is not None:
        cutoff_prefix = cutoff[0][:STORED_DIGITS]
        at_or_above_cutoff = (digest > cutoff[0]) | (
            (digest == cutoff[0]) & (F.col(key) >= cutoff[1])
        )
        is_test = (F.col("_lead") > cutoff_prefix) | (
            (F.col("_lead") == cutoff_prefix) & at_or_above_cutoff
        )
    return hashed_df.withColumn("split", F.when(is_test, TEST).otherwise(TRAIN)).drop(
        "_lead"
    )


def train_and_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test DataFrames based on the ``split`` column."""
    return df.filter(F.col("split") == TRAIN), df.filter(F.col("split") == TEST)


def _to_decimal_fraction(fraction: float) -> Decimal:
    if not 0 <= fraction <= 1:
        raise ValueError(f"test_fraction must lie between 0 and 1, not {fraction}")
    return Decimal(str(fraction))


def _find_test_cutoff(
    rows: DataFrame, digest: Column, key: str, test_fraction: Decimal
) -> tuple | None:
    """Find the lowest (digest, key) in the test set by radix selection. Return None if the test set is empty."""
    prefix, rank_from_top = "", None
    while True:
        next_prefix = F.substring("_lead", 1, len(prefix) + DIGITS_PER_PASS)
        buckets = sorted(rows.groupBy(next_prefix).count().collect(), reverse=True)
        if rank_from_top is None:
            rank_from_top = math.ceil(sum(size for _, size in buckets) * test_fraction)
        if rank_from_top == 0:
            return None
        for prefix, size in buckets:
            if rank_from_top <= size:
                break
            rank_from_top -= size
        rows = rows.filter(F.col("_lead").startswith(prefix))
        if size <= MAX_SORTED_ROWS:
            return (
                rows.select(digest, key)
                .orderBy(digest.desc(), F.desc(key))
                .offset(rank_from_top - 1)
                .first()
            )
        if len(prefix) == STORED_DIGITS:
            raise ValueError(
                f"{key} must be unique, but one value occurs about {size} times"
            )
