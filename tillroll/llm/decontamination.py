"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of positional word shingles. A document that meets the overlap
threshold must contain one of the window's rarest shingles (its prefix), so only those are joined. Length
and positional filters prune most candidates, and the rest are verified word by word.

The corpus is scanned once. A fixed-size Bloom filter drops shingles absent from the benchmark before any
shuffle; the benchmark itself may be of any size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.documents import filter_by_document_keys, text_digest
from tillroll.llm.text_batches import (
    clean_text,
    to_list_array,
    map_text_batches,
    lengths_to_offsets,
    concat_ranges,
    iter_text_slices,
    to_struct_array,
)
from tillroll.llm.words import SPLIT_AT_SYMBOLS, Words
from tillroll.operators.joins import lookup_join
from tillroll.session import materialize

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# 32 MiB. A benchmark that saturates the Bloom filter only lets more false positives through to the join.
MAX_FILTER_SLOTS = 4 * 1024 * 1024

_SCAN_SCHEMA = """
    row bigint, doc_id bigint, digest binary, n_words bigint,
    posting struct<shingle: string, position: bigint, n_before: bigint, n_after: bigint,
                   context: string, context_start: bigint>"""


@dataclass(frozen=True)
class MatchConfig:
    """Matching settings. A window is ``window_words`` consecutive words of an item, or the whole item if shorter.

    A window matches a document span of equal length that has at least ``min_percent`` of its shingles at the same
    offsets. 100 requires an exact match; lower values allow some word substitutions.
    """

    window_words: int = 10
    shingle_words: int = 5
    min_percent: int = 100

    def __post_init__(self):
        if not (
            0 < self.shingle_words <= self.window_words and 0 < self.min_percent <= 100
        ):
            raise ValueError(
                "shingles must fit into windows, and the percentage must be from 1 to 100"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Match each document against ``benchmark`` (``item_id``, ``text``), ignoring symbols and ASCII case.

    Returns one row per input row, including duplicates and null ids: ``doc_id``, the text's ``digest``,
    ``n_words``, the merged word ``spans`` of matched windows (zero-based, end-exclusive), their total word
    count ``n_hit``, and the sorted, distinct ``item_ids``. Null text has no words, and an item without words
    has no windows. Items with a null id contribute to spans but not to ``item_ids``. Other columns are ignored.
    """
    item_windows = materialize(_item_windows(benchmark, matching))
    window_shingles = materialize(_window_shingles(item_windows, matching))
    scanned = materialize(_scan_documents(docs, window_shingles, matching))
    postings = scanned.filter(F.isnotnull("posting")).select(
        "row", "n_words", "posting.*"
    )
    matches = materialize(
        _verify_candidates(
            _candidates(postings, _select_prefix_shingles(window_shingles, postings))
        )
    )

    matched_items = lookup_join(matches, item_windows, ["phrase"]).groupBy("row")
    matched_items = matched_items.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    result = scanned.filter(F.isnull("posting")).join(
        _merge_spans(matches).join(matched_items, "row"), "row", "left"
    )
    defaults = {"n_hit": F.lit(0), "spans": F.array(), "item_ids": F.array()}
    match_columns = [
        F.coalesce(name, default).alias(name) for name, default in defaults.items()
    ]
    return result.select("doc_id", "digest", "n_words", *match_columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that match any benchmark window, leaving the remaining rows unchanged."""
    contaminated = find_contamination(docs, benchmark, matching).filter(
        F.col("n_hit") > 0
    )
    return filter_by_document_keys(docs, contaminated, "left_anti").select("row.*")


def _item_windows(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return the distinct sliding windows of each ``item_id``, each as a space-separated ``phrase``."""
    words = F.regexp_extract_all(
        F.translate(clean_text(), ascii_uppercase, ascii_lowercase),
        F.lit(WORD_PATTERN),
        0,
    )
    items = benchmark.select("item_id", words.alias("words")).filter(
        F.size("words") > 0
    )
    window_starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - matching.window_words + 1, F.lit(1))
    )
    phrase = F.array_join(F.slice("words", F.col("first"), matching.window_words), " ")
    return (
        items.withColumn("first", F.explode(window_starts))
        .select("item_id", phrase.alias("phrase"))
        .distinct()
    )


def _window_shingles(item_windows: DataFrame, matching: MatchConfig) -> DataFrame:
    """Explode each distinct window into ``shingle`` rows with their ``offset`` and the minimum overlap, ``needed``."""
    windows = (
        item_windows.select("phrase")
        .distinct()
        .withColumn("words", F.split("phrase", " "))
    )
    size = F.size("words")
    width = F.least(size, F.lit(matching.shingle_words))
    min_overlap = F.ceil((size - width + 1) * matching.min_percent / 100)
    windows = windows.withColumns({"size": size, "width": width, "needed": min_overlap})
    exploded = windows.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), size - width))
    )
    shingle = F.array_join(F.slice("words", F.col("offset") + 1, F.col("width")), " ")
    return exploded.withColumn("shingle", shingle).drop("words")


def _select_prefix_shingles(
    window_shingles: DataFrame, postings: DataFrame
) -> DataFrame:
    """Select each window's k + 1 rarest shingles by corpus frequency, where k is the number of mismatches allowed."""
    with_counts = lookup_join(
        window_shingles, postings.groupBy("shingle").count(), ["shingle"], "left"
    )
    rank = F.row_number().over(
        Window.partitionBy("phrase").orderBy(F.asc_nulls_first("count"), "offset")
    )
    max_mismatches = F.col("size") - F.col("width") + 1 - F.col("needed")
    in_prefix = (F.col("place") <= max_mismatches + 1) & F.isnotnull("count")
    return (
        with_counts.withColumn("place", rank)
        .filter(in_prefix)
        .select(*window_shingles.columns)
    )


def _candidates(postings: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Find alignments where a window fits in the document and its overlap upper bound meets the threshold."""
    start = F.col("position") - F.col("offset")
    offset = F.col("offset")
    in_bounds = (start >= 0) & (start + F.col("size") <= F.col("n_words"))
    max_overlap = (
        F.least("n_before", offset)
        + 1
        + F.least("n_after", F.col("size") - F.col("width") - offset)
    )
    joined = lookup_join(postings, prefixes, ["shingle"])
    return joined.filter(in_bounds & (max_overlap >= F.col("needed"))).withColumn(
        "start", start
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    size, width = F.col("size"), F.col("width")
    aligned = F.slice(
        F.split("context", " "),
        (F.col("start") - F.col("context_start") + 1).cast("int"),
        size,
    )
    compared = candidates.withColumn(
        "same", F.zip_with(aligned, F.split("phrase", " "), lambda a, b: a == b)
    )
    shingle_hits = F.filter(
        F.sequence(F.lit(1), size - width + 1),
        lambda i: F.array_min(F.slice("same", i, width)),
    )
    matches = compared.filter(F.size(shingle_hits) >= F.col("needed"))
    return matches.select(
        "row", "phrase", "start", (F.col("start") + size).alias("end")
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("row").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flag = matches.withColumn("after_gap", F.col("start") > prev_max_end)
    with_span_id = with_gap_flag.withColumn(
        "span", F.count_if("after_gap").over(window_spec)
    )
    spans = with_span_id.groupBy("row", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
    return spans.groupBy("row").agg(
        F.sum(F.col("end") - F.col("start")).alias("n_hit"), sorted_spans.alias("spans")
    )


def _scan_documents(
    docs: DataFrame, window_shingles: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Emit one row with a null posting per document, plus one posting row per shingle that passes the Bloom filter."""
    n_shingles, widths = window_shingles.agg(
        F.count("*"), F.collect_set("width")
    ).first()
    bloom = np.zeros(min(n_shingles + 1, MAX_FILTER_SLOTS), np.int64)
    compute_masks = partial(_shingle_bloom_masks, len(bloom), matching.shingle_words)
    mask_column = map_text_batches(
        lambda: compute_masks, "struct<slot: bigint, bits: bigint>"
    )
    masks = (
        window_shingles.select(F.col("shingle").alias("text"))
        .select(mask_column.alias("mark"))
        .select("mark.*")
    )
    slots = masks.groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    bloom[slots["slot"].to_numpy()] = slots["bits"].to_numpy()

    scan = partial(
        _scan_batches, docs.sparkSession.sparkContext.broadcast(bloom), widths, matching
    )
    key_columns = (
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("bigint"),
        text_digest(),
    )
    return docs.select(*key_columns, clean_text().alias("text")).mapInArrow(
        scan, _SCAN_SCHEMA
    )


def _shingle_bloom_masks(n_slots: int, width: int, shingles: pa.Array) -> pa.Array:
    hashes, _ = Words.of(shingles, SPLIT_AT_SYMBOLS).shingles(width, keep_short=True)
    slots, masks = _bloom_masks(hashes, n_slots)
    return to_struct_array(slot=slots, bits=masks)


def _bloom_masks(hashes: np.ndarray, n_slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Map each hash to one Bloom filter slot and a mask with up to four bits set."""
    slots = (hashes >> np.uint64(32)) * np.uint64(n_slots) >> np.uint64(32)
    masks = np.zeros_like(hashes)
    for shift in np.arange(0, 24, 6, dtype=np.uint64):
        masks |= np.uint64(1) << (hashes >> shift & np.uint64(63))
    return slots.view(np.int64), masks.view(np.int64)


def _scan_batches(
    bloom: Broadcast,
    widths: list[int],
    matching: MatchConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    ):
        words = Words.of(docs["text"], SPLIT_AT_SYMBOLS)
        docs = docs.drop_columns("text").append_column(
            "n_words", pa.array(words.counts)
        )
        for width in widths or [matching.shingle_words]:
            radius = (
                matching.window_words - width if width == matching.shingle_words else 0
            )
            doc_indices, postings = _build_postings(words, bloom.value, width, radius)
            yield docs.take(doc_indices).append_column("posting", postings)
        yield docs.append_column("posting", pa.nulls(len(docs), postings.type))


def _build_postings(
    words: Words, bloom: np.ndarray, width: int, radius: int
) -> tuple[np.ndarray, pa.Array]:
    """Return document indices and postings for the shingles that pass the Bloom filter.

    Each posting includes the context words and the counts of other filter hits within ``radius`` positions.
    """
    hashes, offsets = words.shingles(width)
    slots, masks = _bloom_masks(hashes, len(bloom))
    hits = np.flatnonzero(bloom[slots] & masks == masks)
    doc_indices = offsets.searchsorted(hits, "right") - 1
    position = hits - offsets[doc_indices]
    hit_index = np.arange(len(hits))
    context_start = np.maximum(position - radius, 0)

    def extract_phrases(start: np.ndarray, stop: np.ndarray) -> pa.Array:
        tokens = words.values.take(
            concat_ranges(words.offsets[doc_indices] + start, stop - start)
        ).cast(pa.string())
        return pc.binary_join(
            to_list_array(tokens, lengths_to_offsets(stop - start)), " "
        )

    return doc_indices, to_struct_array(
        shingle=extract_phrases(position, position + width),
        position=position,
        n_before=hit_index - hits.searchsorted(offsets[doc_indices] + context_start),
        n_after=hits.searchsorted(
            np.minimum(hits + radius + 1, offsets[doc_indices + 1])
        )
        - hit_index
        - 1,
        context=extract_phrases(
            context_start,
            np.minimum(position + width + radius, words.counts[doc_indices]),
        ),
        context_start=context_start,
    )
