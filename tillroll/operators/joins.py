"""Size-aware joins that broadcast one side when it fits and otherwise fall back to a skew-safe shuffle.

All joins are null-safe: null keys match each other, as they do in a ``GROUP BY``.
"""

import math
from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tillroll.session import materialize, task_count

BROADCAST_SETTING = "spark.tillroll.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_SLOT_BYTES = 8

_size_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_bytes: float = math.inf,
) -> DataFrame:
    """Join ``df``, whose keys may be heavily skewed, to a lookup table with one or a few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. ``lookup_df`` is materialized eagerly. If it
    exceeds the broadcast limit or ``max_bytes``, ``df`` is scanned an extra time to find hot keys for salting.
    """
    lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df, max_bytes):
        return join_on(df, F.broadcast(lookup_df), keys, how)
    return _salted_join(df, lookup_df, keys, how)


def semi_join_stored(
    stored_df: DataFrame, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``stored_df`` whose key is in the much smaller ``df``. Assumes neither side is skewed."""
    lookup_keys = df.select(*keys)
    if fits_broadcast(lookup_keys):
        return join_on(stored_df, F.broadcast(lookup_keys), keys, "left_semi")
    return join_on(
        _prefilter_by_key_hash(stored_df, lookup_keys, keys),
        _disable_broadcast(lookup_keys),
        keys,
        "left_semi",
    )


def anti_join_stored(
    df: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key is not in the much larger ``stored_df``. Keys must be unique in ``df``.

    If the new keys can be broadcast, the stored keys are scanned without a shuffle; the matches are a subset
    of the new keys, so they can be broadcast too. If just the key hashes fit, only the matches are shuffled.
    ``df`` is read several times.
    """
    new_keys = df.select(*keys)
    stored_keys = stored_df.select(*keys)
    if fits_broadcast(new_keys):
        stored_keys = F.broadcast(
            join_on(stored_keys, F.broadcast(new_keys), keys, "left_semi").distinct()
        )
    else:
        stored_keys = _disable_broadcast(
            _prefilter_by_key_hash(stored_keys, new_keys, keys).distinct()
        )
    return join_on(df, stored_keys, keys, "left_anti")


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Apply a null-safe equi-join, keeping the left key columns and leaving the join strategy to Spark."""
    renamed = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in renamed.items()
    ]
    return left.join(right.withColumnsRenamed(renamed), condition, how).drop(
        *renamed.values()
    )


def fits_broadcast(df: DataFrame, max_bytes: float = math.inf) -> bool:
    """Check whether ``df`` fits within ``spark.tillroll.maxBroadcastBytes`` and ``max_bytes``, caching its size."""
    limit = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    if df not in _size_cache:
        _size_cache[df] = (
            df.agg(F.sum(_estimate_bytes(F.struct(*df.columns), df.schema))).first()[0]
            or 0
        )
    return _size_cache[df] <= min(limit, max_bytes)


def _prefilter_by_key_hash(
    stored_df: DataFrame, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``stored_df`` by the key hashes of ``df``, if the key types match and the hashes can be broadcast."""
    hashes = df.select(F.xxhash64(*keys).alias("_hash"))
    if stored_df.select(*keys).dtypes != df.select(*keys).dtypes or not fits_broadcast(
        hashes
    ):
        return stored_df
    return stored_df.join(
        F.broadcast(hashes), F.xxhash64(*keys) == F.col("_hash"), "left_semi"
    )


def _disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so Spark does not broadcast an oversized table whose size it underestimates."""
    return df.hint("merge")


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    slot_bytes = F.lit(_SLOT_BYTES).cast("bigint")
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            slot_bytes,
        )
    if isinstance(data_type, ArrayType):
        array_bytes = F.aggregate(
            value,
            slot_bytes,
            lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
        )
        return F.coalesce(array_bytes, slot_bytes)
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _estimate_bytes(F.map_entries(value), ArrayType(entry_type))
    if isinstance(data_type, (StringType, BinaryType)):
        return F.coalesce(slot_bytes + F.octet_length(value), slot_bytes)
    return slot_bytes


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Salt hot keys to spread their rows across tasks, replicating the matching lookup rows for each salt.

    The salt is a hash of the row's columns, so partitioning is deterministic across task retries.
    """
    lookup_df = lookup_df.withColumns(
        {key: F.col(key).cast(df.schema[key].dataType) for key in keys}
    )
    hot_keys = F.broadcast(_find_hot_keys(df, keys))
    n_salts = F.coalesce("_n_salts", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side.withColumn("_key", F.xxhash64(*keys)).join(
            hot_keys, "_key", "left"
        )
        return with_salt_counts.select(*side.columns, salt.alias("_salt"))

    hashable_cols = [name for name, data_type in df.dtypes if "map<" not in data_type]
    salted_df = add_salt(df, F.pmod(F.xxhash64(*hashable_cols), n_salts))
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return join_on(
        salted_df, _disable_broadcast(replicated_df), [*keys, "_salt"], how
    ).drop("_salt")


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return hashes and salt counts of keys with over a quarter of an average task's rows (at most four per task)."""
    counts = materialize(df.groupBy(F.xxhash64(*keys).alias("_key")).count())
    (n_rows,) = counts.agg(F.sum("count")).first()
    threshold = (n_rows or 0) // (4 * task_count(df.sparkSession)) + 1
    return counts.filter(F.col("count") > threshold).select(
        "_key", F.ceil(F.col("count") / threshold).alias("_n_salts")
    )
