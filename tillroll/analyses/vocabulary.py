"""Word frequencies in product descriptions. Each raw line counts once, before cleaning and regardless of quantity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_timestamp, special_period
from tillroll.functions.tokens import tokenize
from tillroll.operators.rows import drop_missing
from tillroll.operators.words import (
    token_counts,
    top_word_weights,
    with_word_key,
    word_frequencies,
)
from tillroll.session import materialize


def description_tokens(raw: DataFrame) -> DataFrame:
    """Return the tokens and token count of each line that has a description."""
    tokens = drop_missing(raw, ["description"]).select(
        "row_id", tokenize(F.col("description")).alias("tokens")
    )
    return tokens.withColumn("n_tokens", F.size("tokens"))


def description_words(raw: DataFrame) -> DataFrame:
    """Compute word frequencies across all descriptions, normalizing case and simple plurals."""
    return word_frequencies(raw, "description", repeats=True)


def word_cloud_weights(raw: DataFrame, max_words: int = 200) -> DataFrame:
    """Return the most frequent description words with their word cloud weights."""
    return top_word_weights(description_words(raw), max_words).select(
        "place", "word_key", "word", "n", "weight"
    )


def top_words_by_period(raw: DataFrame, max_words: int = 200) -> DataFrame:
    """Compute word cloud weights per sale period. ``lift`` is a word's period share divided by its overall share.

    Plurals are normalized across the whole table, so a word has the same key in every period.
    """
    parsed = raw.withColumn("invoice_ts", parse_timestamp(F.col("invoice_date")))
    lines = parsed.withColumn("special_period", special_period(F.col("invoice_ts")))
    tokens = with_word_key(
        token_counts(lines, "description", ["special_period"], repeats=True)
    )
    counts = materialize(
        tokens.groupBy("special_period", "word_key").agg(F.sum("n").alias("n"))
    )

    period_totals = counts.groupBy("special_period").agg(F.sum("n").alias("n_period"))
    word_totals = counts.groupBy("word_key").agg(F.sum("n").alias("n_word"))
    lift = (F.col("n") / F.col("n_period")) / (
        F.col("n_word") / counts.agg(F.sum("n")).scalar()
    )
    return (
        top_word_weights(counts, max_words, ["special_period"])
        .join(period_totals, "special_period")
        .join(word_totals, "word_key")
        .select(
            "special_period", "place", "word_key", "n", "weight", lift.alias("lift")
        )
    )


def document_word_weights(documents: DataFrame, max_words: int = 200) -> DataFrame:
    """Compute word cloud weights per language from full texts, normalizing plurals within each language."""
    words = word_frequencies(
        drop_missing(documents, ["lang", "text"]), "text", ["lang"]
    )
    return top_word_weights(words, max_words, ["lang"]).select(
        "lang", "place", "word_key", "word", "n", "weight"
    )
