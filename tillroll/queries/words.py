"""Word frequency queries for word clouds."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.analyses import vocabulary
from tillroll.operators.words import frequent_tokens
from tillroll.plans.analysis import run_stage
from tillroll.queries import inputs
from tillroll.queries.cleaning import ENRICH_LINES_SQL
from tillroll.sources.tables import read_table


def tokens_sql(text_column: str) -> str:
    """Build a SQL expression that tokenizes ``text_column``, dropping numbers and stop words."""
    return rf"""[
        token FOR token IN [
            regexp_replace(found, '''[sS]$', '')
            FOR found IN regexp_extract_all({text_column}, '[\pL\pN_][\pL\pN_'']*')
        ] IF NOT regexp_full_match(token, '\p{{Nd}}+')
            AND lower(token) NOT IN ('set', 'box', 'pack', 'large', 'small', 'of')
    ]"""


def vocabulary_sql(source: str, text_column: str, scope: str = "''") -> str:
    """Build SQL for word counts (``word_key``, ``word``, ``n``), normalizing case and plurals per ``scope``."""
    occurrences_sql = f"SELECT {scope} AS scope, unnest({tokens_sql(text_column)}) AS token FROM {source}"
    return f"""
    SELECT scope, word_key, first(word ORDER BY uses DESC, word) AS word, sum(uses)::BIGINT AS n
    FROM (SELECT scope, word_key, word, count(*) AS uses FROM ({_normalized_words_sql(occurrences_sql)}) GROUP BY ALL)
    GROUP BY scope, word_key
    """


def _normalized_words_sql(occurrences_sql: str) -> str:
    return f"""
    WITH occurrences AS ({occurrences_sql}), known AS (SELECT DISTINCT scope, lower(token) AS single FROM occurrences)
    SELECT o.*, coalesce(single, lower(token)) AS word_key,
        CASE WHEN single IS NULL THEN token ELSE token[:-2] END AS word
    FROM occurrences o
    LEFT JOIN known ON known.scope = o.scope AND single || 's' = lower(token) AND single NOT LIKE '%s'
    """


def _ranked_words_sql(word_counts_sql: str, partition_key: str) -> str:
    return f"""
    SELECT *, (row_number() OVER (PARTITION BY {partition_key} ORDER BY n DESC, word_key))::INT AS place,
        n / max(n) OVER (PARTITION BY {partition_key}) AS weight
    FROM ({word_counts_sql}) QUALIFY place <= 200
    """


def description_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize raw product descriptions, dropping numbers and the shop's stop words."""
    return vocabulary.description_tokens(
        inputs.read_raw_lines(spark, data_dir, "row_id", "description")
    )


DESCRIPTION_TOKENS_SQL = f"""
SELECT row_id, {tokens_sql("description")} AS tokens, len(tokens)::INT AS n_tokens
FROM invoice_lines WHERE description IS NOT NULL
"""


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word frequencies over the raw descriptions, normalizing case and simple plurals."""
    return vocabulary.description_words(
        inputs.read_raw_lines(spark, data_dir, "description")
    )


WORD_FREQUENCIES_SQL = (
    f"SELECT word_key, word, n FROM ({vocabulary_sql('invoice_lines', 'description')})"
)


def word_cloud_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist and read back the 200 most frequent words in the raw descriptions, with their weights."""
    descriptions = inputs.read_raw_lines(spark, data_dir, "description")
    return run_stage("words", descriptions, inputs.new_store(spark))[
        "word_cloud_weights"
    ]


WORD_CLOUD_WEIGHTS_SQL = f"""
SELECT place, word_key, word, n, weight FROM ({_ranked_words_sql(WORD_FREQUENCIES_SQL, "NULL")})
"""


def top_words_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word cloud weights per sale period, with each word's lift over its overall frequency."""
    return vocabulary.top_words_by_period(
        inputs.read_raw_lines(spark, data_dir, "description", "invoice_date")
    )


_PERIOD_TOKENS_SQL = f"""
SELECT '' AS scope, special_period, unnest(tokens) AS token
FROM ({DESCRIPTION_TOKENS_SQL}) JOIN ({ENRICH_LINES_SQL}) USING (row_id)
"""

_PERIOD_WORDS_SQL = f"""
SELECT special_period, word_key, count(*) AS n,
    n / sum(n) OVER (PARTITION BY special_period) / (sum(n) OVER (PARTITION BY word_key) / sum(n) OVER ())
        AS lift
FROM ({_normalized_words_sql(_PERIOD_TOKENS_SQL)}) GROUP BY special_period, word_key
"""

TOP_WORDS_BY_PERIOD_SQL = f"""
SELECT special_period, place, word_key, n, weight, lift
FROM ({_ranked_words_sql(_PERIOD_WORDS_SQL, "special_period")})
"""


def document_word_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word cloud weights per language over long, mixed-case documents."""
    return vocabulary.document_word_weights(read_table(spark, data_dir, "documents"))


DOCUMENT_WORD_WEIGHTS_SQL = f"""
SELECT scope AS lang, place, word_key, word, n, weight
FROM ({_ranked_words_sql(vocabulary_sql("documents", "text", "lang"), "scope")}) WHERE scope IS NOT NULL
"""


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find description words that account for at least 0.1% of all occurrences, in bounded memory."""
    return frequent_tokens(
        inputs.read_raw_lines(spark, data_dir, "description"), "description"
    )
