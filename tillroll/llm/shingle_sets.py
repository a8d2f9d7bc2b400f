"""Build the shingle set of each distinct text, sorted in a global order with the rarest shingles first.

Texts are hash-partitioned into blocks. Each block sends its shingles and their local document frequencies
to the matching hash range, and receives one byte per shingle: its corpus-wide frequency class. Even a
shingle found in every text costs only one entry per block, and no frequency table is joined or broadcast.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.documents import text_digest
from tillroll.llm.text_batches import (
    clean_text,
    to_binary_array,
    to_list_array,
    concat_text_bytes,
    lengths_to_offsets,
    iter_text_slices,
)
from tillroll.llm.words import SPLIT_AT_SPACE, Words
from tillroll.operators.joins import lookup_join
from tillroll.operators.rows import dedupe_keep_first
from tillroll.session import materialize, task_count

BLOCK_BYTES = 4 * 1024 * 1024
SIGNATURE_WORDS = 32

_ROW_BYTES = 64
_HASH_BITS = np.uint64(57)
_QUESTIONS = "block int, range int, keys binary, counts binary"
_ANSWERS = "block int, range int, classes binary"
_SETS = "digest binary, first_id bigint, n_shingles bigint, shared array<bigint>, signature array<bigint>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their ``shingle_words``-word shingle sets reach ``min_percent`` Jaccard similarity."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingles need a word, and the percentage must be from 1 to 100"
            )


def estimate_row_sizes(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``digest`` and estimated size in a block, ``n_bytes``."""
    return docs.select(
        "doc_id",
        text_digest(),
        (F.octet_length(clean_text()) + _ROW_BYTES).alias("n_bytes"),
    )


def build_ordered_shingle_sets(
    docs: DataFrame, row_sizes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``digest``, ``first_id``, ``n_shingles``, ``shared`` and ``signature`` for each distinct text.

    ``first_id`` is the text's lowest ``doc_id``. ``shared`` lists the shingles that also occur in other texts,
    as ascending global sort keys. ``signature`` is a bitmap in which each of them flips one bit. Both are empty
    if the text shares too few shingles to match any other. Shingles are identified by 57 bits of their hash.
    """
    (n_bytes,) = row_sizes.agg(F.sum("n_bytes")).first()
    n_tasks = task_count(docs.sparkSession)
    n_blocks = n_tasks * ((n_bytes or 0) // (n_tasks * BLOCK_BYTES) + 1)
    block_id = F.pmod(F.xxhash64("digest"), F.lit(n_blocks)).cast("int")

    # Blocks are evenly sized, as are ranges, so round-robin assignment balances the load across tasks.
    texts = (
        _dedupe_hot_texts(docs, row_sizes)
        .withColumn("block", block_id)
        .repartitionById(n_tasks, "block")
    )
    requests = texts.groupBy("block").applyInArrow(
        lambda block: _build_frequency_requests(block, similarity, n_blocks), _QUESTIONS
    )
    responses = (
        requests.repartitionById(n_tasks, "range")
        .groupBy("range")
        .applyInArrow(_compute_frequency_classes, _ANSWERS)
    )
    cogrouped = texts.groupBy("block").cogroup(
        responses.repartitionById(n_tasks, "block").groupBy("block")
    )
    return cogrouped.applyInArrow(
        lambda block, block_responses: _order_shingles_by_frequency(
            block, block_responses, similarity
        ),
        _SETS,
    )


def _dedupe_hot_texts(docs: DataFrame, row_sizes: DataFrame) -> DataFrame:
    """Deduplicate texts with enough copies to skew their block, so that only the first copy is shuffled."""
    duplicate_bytes = (F.sum("n_bytes") - F.max("n_bytes")).alias("surplus")
    has_duplicate_ids = (F.count("*") > F.count_distinct("doc_id")).alias("ids_repeat")
    hot_digests = row_sizes.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), duplicate_bytes, has_duplicate_ids
    )
    hot_digests = materialize(hot_digests.filter(F.col("surplus") > BLOCK_BYTES // 32))

    texts = docs.select(
        F.col("doc_id").cast("bigint"), text_digest(), clean_text().alias("text")
    )
    is_rare = F.isnull("surplus")
    is_first = F.col("doc_id").eqNullSafe(F.col("first_id"))
    deduped = lookup_join(texts, hot_digests, ["digest"], "left").filter(
        is_rare | is_first
    )
    if not hot_digests.filter("ids_repeat").isEmpty():
        deduped = deduped.filter(is_rare).unionByName(
            dedupe_keep_first(deduped.filter(~is_rare), ["digest"], ["doc_id"])
        )
    return deduped.select(*texts.columns)


def _build_frequency_requests(
    block: pa.Table, similarity: SimilarityConfig, n_ranges: int
) -> pa.Table:
    """Return the block's shingle keys and document counts, one row per hash range.

    Keys are 32 bits within a range. A rare collision overestimates a frequency but never loses a match.
    """
    _, hashes, _ = _build_shingle_sets(block, similarity.shingle_words)
    unique_hashes, counts = np.unique(hashes, return_counts=True)
    range_ids = (
        (unique_hashes >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)
    ).astype(np.int32)
    range_starts = np.flatnonzero(np.diff(range_ids, prepend=-1))
    byte_offsets = 4 * np.append(range_starts, len(unique_hashes))
    keys, counts = (
        to_binary_array(values.astype("<u4"), byte_offsets).cast(pa.binary())
        for values in (unique_hashes, counts)
    )
    block_ids = pa.repeat(block["block"][0], len(range_starts))
    return pa.table(
        {
            "block": block_ids,
            "range": range_ids[range_starts],
            "keys": keys,
            "counts": counts,
        }
    )


def _compute_frequency_classes(questions: pa.Table) -> pa.Table:
    """Bucket shingles by document frequency on a log scale: class 0 for a single text, plus two per doubling."""
    (keys, byte_offsets), (counts, _) = (
        concat_text_bytes(questions[name].combine_chunks())
        for name in ("keys", "counts")
    )
    codes = pa.array(np.frombuffer(keys, "<u4")).dictionary_encode().indices.to_numpy()
    doc_frequencies = np.bincount(codes, np.frombuffer(counts, "<u4"))
    classes = np.minimum(2 * np.log2(doc_frequencies), 63).astype(np.uint8)[codes]
    packed_classes = to_binary_array(classes, byte_offsets // 4).cast(pa.binary())
    return questions.select(["block", "range"]).append_column("classes", packed_classes)


def _order_shingles_by_frequency(
    block: pa.Table, responses: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    texts, hashes, offsets = _build_shingle_sets(block, similarity.shingle_words)
    classes = np.frombuffer(
        b"".join(responses.sort_by("range")["classes"].to_pylist()), np.uint8
    )
    unique_hashes, _ = np.unique(hashes, return_counts=True)
    shared_hashes = unique_hashes[classes > 0]
    classes = classes[classes > 0].astype(np.uint64)
    sort_keys = (
        classes << _HASH_BITS | shared_hashes >> (np.uint64(64) - _HASH_BITS)
    ).view(np.int64)

    codes = pc.index_in(hashes, pa.array(shared_hashes)).fill_null(-1).to_numpy()
    n_shingles = np.diff(offsets)
    n_shared = np.diff(lengths_to_offsets(codes >= 0)[offsets])
    is_candidate = (n_shingles > 0) & (
        100 * n_shared >= similarity.min_percent * n_shingles
    )
    n_emitted = n_shared * is_candidate
    shared = sort_keys[codes[(codes >= 0) & np.repeat(is_candidate, n_shingles)]]
    _sort_segments(shared, lengths_to_offsets(n_emitted))

    signature_offsets = lengths_to_offsets(SIGNATURE_WORDS * is_candidate)
    signatures = np.zeros(signature_offsets[-1], np.int64)
    word_indices = (
        np.repeat(signature_offsets[:-1], n_emitted) + (shared >> 6) % SIGNATURE_WORDS
    )
    np.bitwise_xor.at(signatures, word_indices, 1 << (shared & 63))
    list_columns = {
        "shared": to_list_array(shared, lengths_to_offsets(n_emitted)),
        "signature": to_list_array(signatures, signature_offsets),
    }
    return pa.table(
        {
            "digest": texts["digest"],
            "first_id": texts["doc_id"],
            "n_shingles": n_shingles,
            **list_columns,
        }
    )


def _build_shingle_sets(
    block: pa.Table, width: int
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return the first row of each distinct text, their concatenated sets of shingle hashes, and the set offsets."""
    block = block.sort_by("doc_id")
    block = block.take(pc.index_in(block["digest"].unique(), block["digest"]))
    texts = block["text"].combine_chunks()
    sets = []
    sizes = []
    for row_slice in iter_text_slices(texts):
        hashes, offsets = Words.of(texts[row_slice], SPLIT_AT_SPACE).shingles(
            width, keep_short=True
        )
        _sort_segments(hashes, offsets)
        is_new = np.ones(len(hashes) + 1, bool)
        is_new[1:-1] = hashes[1:] != hashes[:-1]
        is_new[offsets] = True
        sets.append(hashes[is_new[:-1]])
        sizes.append(np.diff(lengths_to_offsets(is_new)[offsets]))
    return block, np.concatenate(sets), lengths_to_offsets(np.concatenate(sizes))


def _sort_segments(values: np.ndarray, offsets: np.ndarray) -> None:
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:stop].sort()
