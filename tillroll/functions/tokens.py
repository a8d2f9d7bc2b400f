"""Text tokenization for word clouds."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.rules import STOP_WORDS

# A Unicode letter, number or underscore, followed by any number of those characters or apostrophes.
WORD_PATTERN = r"[\p{L}\p{N}_][\p{L}\p{N}_']*"
DIGITS_PATTERN = r"\A\p{Nd}+\z"


def raw_tokens(text: Column) -> Column:
    """Extract all tokens in order, without normalization or filtering."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def drop_last_chars(text: Column, n_chars: int) -> Column:
    """Remove the last ``n_chars`` characters from ``text``."""
    return F.left(text, F.length(text) - n_chars)


def without_possessive(token: Column) -> Column:
    """Strip one trailing ``'s`` from the token, ignoring case."""
    return F.when(
        token.endswith("'s") | token.endswith("'S"), drop_last_chars(token, 2)
    ).otherwise(token)


def is_countable_token(token: Column, stopwords: Sequence[str] = STOP_WORDS) -> Column:
    """Check that a token is neither all digits nor a stop word (case-insensitive)."""
    return ~token.rlike(DIGITS_PATTERN) & ~F.lower(token).isin(
        [word.lower() for word in stopwords]
    )


def tokenize(text: Column, stopwords: Sequence[str] = STOP_WORDS) -> Column:
    """Split ``text`` into tokens, removing possessive suffixes, all-digit tokens and stop words.

    Order, case and duplicates are preserved.
    """
    tokens = F.transform(raw_tokens(text), without_possessive)
    return F.filter(tokens, lambda token: is_countable_token(token, stopwords))


def singularize(word: Column) -> Column:
    """Strip a trailing ``s`` from a lowercase word unless it ends in ``ss``; other words are unchanged."""
    return F.when(
        word.endswith("s") & ~word.endswith("ss"), drop_last_chars(word, 1)
    ).otherwise(word)
