"""Queries that run each operator on its full table in ``data_dir``, with large outputs reduced to checksums.

Each ``<QUERY>_SQL`` constant is the DuckDB equivalent of a query, or of its exactly specified columns.
"""

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontamination import WORD_PATTERN, find_contamination
from tillroll.llm.embedding_dedup import group_similar_embeddings
from tillroll.llm.html_extraction import with_main_text
from tillroll.llm.jaccard_join import group_near_duplicates
from tillroll.llm.language_id import fit_language_model, with_language
from tillroll.llm.license_rules import BASE_RULES, RULES
from tillroll.llm.license_scan import with_licenses
from tillroll.llm.packing import tokenize_and_split, pack_pieces
from tillroll.llm.quality import fit_quality_model, with_quality
from tillroll.llm.shingle_sets import SimilarityConfig
from tillroll.llm.token_files import read_token_files, write_token_files
from tillroll.llm.tokenizing import ID_TYPE
from tillroll.session import new_work_folder

_LOWERED_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = f"regexp_extract_all({_LOWERED_SQL}, '{WORD_PATTERN}')"

BASE_LICENSE_PHRASES_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
places AS (
    SELECT doc_id, unnest(range(len(words))) AS start, unnest(words) AS one, unnest(words[2:]) AS two,
           unnest(words[3:]) AS three
    FROM texts),
found AS (
    SELECT doc_id, start,
           CASE WHEN one = 'cc' AND two = 'by' THEN 'cc-by'
                WHEN one = 'general' AND two = 'public' AND three = 'license' THEN 'gpl'
                WHEN one = 'all' AND two = 'rights' AND three = 'reserved' THEN 'reserved' END AS label
    FROM places WHERE label IS NOT NULL)
SELECT doc_id, any_value(len(words)) AS n_words, count(start) AS n_base, min(start) AS first_word,
       max(start) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN found USING (doc_id) GROUP BY doc_id"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_WORDS_SQL} AS words, least(len(words), 10) AS size FROM benchmark),
item_windows AS (
    SELECT item, size,
           unnest([array_to_string(words[k + 1:k + size], ' ') FOR k IN range(len(words) - size + 1)]) AS phrase
    FROM items WHERE size > 0),
places AS (SELECT doc_id, unnest(range(len(words))) AS start, unnest(words) AS word FROM texts),
runs AS (
    SELECT doc_id, start,
           list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM places),
text_windows AS (
    SELECT doc_id, start, array_to_string(run[:size], ' ') AS phrase
    FROM runs, (SELECT DISTINCT size FROM item_windows)),
hits AS (
    SELECT doc_id, item, unnest(range(start, start + size)) AS word FROM text_windows JOIN item_windows USING (phrase))
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id"""

JACCARD_COMPONENTS_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERED_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents),
places AS (
    SELECT doc_id, len(words) AS n_words, unnest(range(len(words))) AS start,
           concat_ws(' ', unnest(words), unnest(words[2:]), unnest(words[3:])) AS shingle
    FROM texts),
shingles AS (SELECT DISTINCT doc_id, shingle FROM places WHERE start = 0 OR start + 3 <= n_words),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 90 * (a.n_shingles + b.n_shingles - n)),
reached(doc_id, one) AS (
    SELECT doc_id, doc_id FROM texts UNION SELECT doc_id, other FROM reached JOIN links USING (one))
SELECT doc_id, n_shingles, min(one) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's offset, length and CRC-32."""
    folder = new_work_folder(spark, "token-files")
    write_token_files(read_corpus_table(spark, data_dir, "documents"), folder)
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return read_token_files(spark, folder).mapInArrow(_ids_to_checksums, schema)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license labels and where the three base phrases match, even if suppressed."""
    scanned = with_licenses(read_corpus_table(spark, data_dir, "documents"))
    base_matches = F.filter(
        "detections",
        lambda match: match["rule"].isin([RULES.index(rule) for rule in BASE_RULES]),
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        _join_sorted_distinct(base_matches["label"]).alias("base_labels"),
        _join_sorted_distinct(F.concat(base_matches["label"], "licenses")).alias(
            "labels"
        ),
        "score",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that share a label and have a cosine similarity of at least 0.93."""
    return group_similar_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of at most 4,096 tokens and return each piece's position."""
    return build_packing_manifest(read_corpus_table(spark, data_dir, "documents"))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack ``docs``, replacing each piece's token ids with their CRC-32."""
    return pack_pieces(
        tokenize_and_split(docs)
        .withColumn("ids_crc32", F.crc32("tokens"))
        .drop("tokens")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(
            _join_sorted_distinct(F.col("item_ids").cast("array<string>")), 256
        ).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding a quarter of them out of training."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return with_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "mean_phrase"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return with_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard similarity of at least 90%."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = group_near_duplicates(
        docs, SimilarityConfig(shingle_words=3, min_percent=90)
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding a third of the labels out of training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(1, of=3)
    model = fit_quality_model(docs, labels.filter(~held_out))
    return with_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold


def _join_sorted_distinct(names: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(names)), ",")


def _ids_to_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, offsets = (
            batch["token_ids"].values.to_numpy().view(ID_TYPE),
            batch["token_ids"].offsets.to_pylist(),
        )
        checksums = [
            zlib.crc32(ids[start:stop]) for start, stop in zip(offsets, offsets[1:])
        ]
        yield batch.drop_columns("token_ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )
