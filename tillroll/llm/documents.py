"""Keys that identify documents across passes over a table, and helpers for joining per-document results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text_batches import clean_text
from tillroll.operators.joins import lookup_join
from tillroll.session import materialize

DOCUMENT_KEY = ["doc_id", "digest"]

SMALL_TABLE_BYTES = 1024 * 1024


def text_digest() -> Column:
    """Return the SHA-256 hash of the ``text`` column, aliased as ``digest``."""
    return F.unhex(F.sha2(clean_text(), 256)).alias("digest")


def checkpoint_and_coalesce(df: DataFrame, rows_per_partition: int) -> DataFrame:
    """Checkpoint a DataFrame that may be far smaller than the corpus, then coalesce it to avoid unnecessary tasks."""
    df = materialize(df)
    return df.coalesce(
        max(
            df.count() // rows_per_partition + 1,
            df.sparkSession.sparkContext.defaultParallelism,
        )
    )


def size_aware_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join narrow rows to a lookup table that grows with the corpus.

    Uses a salted shuffle join unless the table's measured size is below the small-table threshold.
    """
    return lookup_join(df, lookup_df, keys, how, SMALL_TABLE_BYTES)


def filter_by_document_keys(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Apply a ``left_semi`` or ``left_anti`` join on id and digest, returning the keys and the full ``row`` struct."""
    keyed_docs = docs.select("doc_id", text_digest(), F.struct("*").alias("row"))
    return lookup_join(keyed_docs, keys_df.select(*DOCUMENT_KEY), DOCUMENT_KEY, how)
