"""Word-cloud-style word counts: case-insensitive, with simple plurals merged into their singulars."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.tokens import (
    drop_last_chars,
    is_countable_token,
    raw_tokens,
    singularize,
    without_possessive,
)
from tillroll.operators.ranking import top_k
from tillroll.rules import STOP_WORDS

# Sketches are first merged into this many groups, so the final merge does not grow with the input.
SKETCH_GROUPS = 64


def remove_stopwords(
    tokens: DataFrame, stopwords: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Strip possessives from the ``token`` column, then drop whole numbers and stop words."""
    stripped_df = tokens.withColumn("token", without_possessive(F.col("token")))
    return stripped_df.filter(is_countable_token(F.col("token"), stopwords))


def token_counts(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    stopwords: Sequence[str] = STOP_WORDS,
    repeats: bool = False,
) -> DataFrame:
    """Return the count ``n`` of each case-sensitive ``token`` per ``by`` group.

    With ``repeats``, duplicate texts are aggregated first and tokenized once, which is faster for product
    names. Possessives and stop words are handled after aggregation rather than per occurrence, so a token
    that also occurs as a possessive has more than one row.
    """
    texts = (
        df.groupBy(*by, column).count() if repeats else df.withColumn("count", F.lit(1))
    )
    tokens = texts.select(
        *by, "count", F.explode(raw_tokens(F.col(column))).alias("token")
    )
    vocabulary = tokens.groupBy(*by, "token").agg(F.sum("count").alias("n"))
    return remove_stopwords(vocabulary, stopwords)


def with_word_key(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add a lower-case ``word_key`` and a case-preserving ``word`` to token counts.

    If a plural's singular occurs in the same ``by`` group, the plural takes the singular's key and its
    ``word`` drops the last letter.
    """
    key, stem = F.lower("token"), F.col("stem")
    has_singular = F.max(key == stem).over(Window.partitionBy(*by, "stem"))
    stemmed_df = counts.withColumn("stem", singularize(key)).withColumn(
        "folds", (key != stem) & has_singular
    )
    normalized_cols = {
        "word_key": F.when(F.col("folds"), stem).otherwise(key),
        "word": F.when(F.col("folds"), drop_last_chars(F.col("token"), 1)).otherwise(
            F.col("token")
        ),
    }
    return stemmed_df.withColumns(normalized_cols).drop("folds")


def merge_word_variants(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate token counts by ``word_key``, returning the most frequent spelling ``word`` and total count ``n``."""
    # Including the stem in the grouping keys lets both aggregations reuse the preceding window's partitioning.
    spellings = (
        with_word_key(counts, by)
        .groupBy(*by, "stem", "word_key", "word")
        .agg(F.sum("n").alias("n"))
    )
    top_word = F.min_by("word", F.struct(-F.col("n"), "word"))
    return (
        spellings.groupBy(*by, "stem", "word_key")
        .agg(top_word.alias("word"), F.sum("n").alias("n"))
        .drop("stem")
    )


def word_frequencies(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    stopwords: Sequence[str] = STOP_WORDS,
    repeats: bool = False,
) -> DataFrame:
    """Count the words in a text column using :func:`token_counts` followed by :func:`merge_word_variants`."""
    return merge_word_variants(token_counts(df, column, by, stopwords, repeats), by)


def top_word_weights(
    frequencies: DataFrame, max_words: int = 200, by: Sequence[str] = ()
) -> DataFrame:
    """Return the most frequent words with their rank (``place``) and ``weight`` (count / maximum count)."""
    top_words = top_k(frequencies, [F.desc("n"), "word_key"], max_words, by)
    return top_words.withColumn(
        "weight", F.col("n") / F.max("n").over(Window.partitionBy(*by))
    )


def frequent_tokens(
    df: DataFrame,
    column: str,
    support: float = 0.001,
    stopwords: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Find frequent lower-case tokens in a single pass with bounded memory.

    Returns ``token``, ``estimate`` and ``n_tokens``. Every token making up at least ``support`` of all
    ``n_tokens`` is reported, and none below half that fraction. The error of a frequent-items sketch with
    m slots is at most 3.5 / m of the total, which is kept below a quarter of ``support``.
    """
    tokens = df.select(F.explode(raw_tokens(F.col(column))).alias("token"))
    words = remove_stopwords(tokens, stopwords).select(
        F.lower("token").alias("token"),
        F.pmod(F.spark_partition_id(), SKETCH_GROUPS).alias("group"),
    )
    sketch_size = F.lit(math.ceil(14 / support))
    max_results = F.lit(math.ceil(2 / support))
    partial_sketches = words.groupBy("group").agg(
        F.call_function("approx_top_k_accumulate", F.col("token"), sketch_size).alias(
            "sketch"
        ),
        F.count("*").alias("n"),
    )
    # Without a grouping key Spark would also merge the empty partitions, on which this sketch fails.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), sketch_size).alias(
            "sketch"
        ),
        F.sum("n").alias("n_tokens"),
    )
    top_tokens = F.call_function("approx_top_k_estimate", F.col("sketch"), max_results)
    estimates = merged_sketch.select(
        F.inline(top_tokens).alias("token", "estimate"), "n_tokens"
    )
    return estimates.filter(F.col("estimate") >= 0.75 * support * F.col("n_tokens"))
