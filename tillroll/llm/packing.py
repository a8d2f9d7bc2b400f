"""Best-fit packing of documents into training sequences, planned from a length histogram.

Pieces of equal length are interchangeable, so best-fit-decreasing needs only their counts. The plan maps
rank ranges within each length to sequence slots; its size is bounded by a function of the capacity alone.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text_batches import (
    to_binary_array,
    to_list_array,
    map_text_batches,
    lengths_to_offsets,
    concat_ranges,
    to_struct_array,
)
from tillroll.llm.tokenizing import END_ID, ID_TYPE, Encoder, encoder_factory
from tillroll.operators.ordering import with_ordinal
from tillroll.session import materialize

DEFAULT_SEQUENCE_LENGTH = 4096

_PIECES_TYPE = (
    "array<struct<piece: int, start: bigint, length: bigint, tokens: binary>>"
)


class SlotRange(NamedTuple):
    """An assignment of consecutively ranked, equal-length pieces to consecutive sequences.

    Each sequence receives ``per_sequence`` pieces, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    first_sequence: int
    n_sequences: int
    per_sequence: int
    first_offset: int


def tokenize_and_split(
    docs: DataFrame,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    tokenizer_file: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the result only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the document), ``length`` and
    ``tokens`` (ids as little-endian unsigned 32-bit integers). Null or empty text yields one piece with
    only the end id. Duplicate rows and null ids are processed normally; other columns are ignored.
    """
    make_encoder = encoder_factory(docs.sparkSession, tokenizer_file)
    pieces = map_text_batches(
        lambda: partial(_tokenize_and_split_batch, make_encoder(), capacity, end_id),
        _PIECES_TYPE,
    )
    return docs.select("doc_id", F.inline(pieces))


def pack_pieces(
    pieces: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence, replacing those columns if present.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Every row, including duplicates,
    gets its own slot. Pieces of equal length are assigned in ``doc_id``, ``piece`` order.
    """
    pieces = materialize(
        pieces.drop("sequence_id", "offset").select(F.struct("*").alias("row"))
    )
    length = F.col("row.length")
    valid_length = F.when(length.between(1, capacity), length)
    histogram = dict(pieces.groupBy(valid_length.alias("length")).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    ranked = with_ordinal(pieces, [length, "row.doc_id", "row.piece"])
    slot = F.col("ordinal") - F.col("n_shorter") - F.col("first_rank")
    join_condition = (
        (length == F.col("length"))
        & (slot >= 0)
        & (slot < F.col("n_sequences") * F.col("per_sequence"))
    )
    return ranked.join(
        F.broadcast(_build_packing_plan_df(pieces, histogram, capacity)), join_condition
    ).select(
        "row.*",
        (
            F.col("first_sequence")
            + F.call_function("div", slot, F.col("per_sequence"))
        ).alias("sequence_id"),
        (F.col("first_offset") + slot % F.col("per_sequence") * length).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``tokens``, plus ``doc_ids`` and ``offsets`` for attention masking."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "tokens")))
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    tokens = F.aggregate(
        "parts.tokens", F.lit(b""), lambda acc, part: F.concat(acc, part)
    )
    boundaries = F.col("parts.doc_id").alias("doc_ids"), F.col("parts.offset").alias(
        "offsets"
    )
    return sequences.select("sequence_id", tokens.alias("tokens"), *boundaries)


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> Iterator[SlotRange]:
    """Yield a best-fit-decreasing packing plan for a histogram of piece lengths.

    Consecutive sequences with equal free space are tracked as runs. Each length adds at most two runs, and
    filling a run at least halves its free space, so the plan has at most about
    ``2 * capacity * log2(capacity)`` entries regardless of the number of pieces.
    """
    runs = [(capacity, 0, sum(histogram.values()))]
    for length, n_pieces in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < n_pieces:
            free_space, first_sequence, n_open = runs.pop(bisect_left(runs, (length,)))
            per_sequence = min(free_space // length, n_pieces - rank)
            n_filled = min(n_open, (n_pieces - rank) // per_sequence)
            yield SlotRange(
                length,
                rank,
                first_sequence,
                n_filled,
                per_sequence,
                capacity - free_space,
            )
            rank += n_filled * per_sequence
            insort(runs, (free_space - per_sequence * length, first_sequence, n_filled))
            if n_filled < n_open:
                insort(runs, (free_space, first_sequence + n_filled, n_open - n_filled))


def _build_packing_plan_df(
    pieces: DataFrame, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Build the packing plan DataFrame, including ``n_shorter``, the count of shorter pieces.

    Subtracting ``n_shorter`` from a piece's ordinal gives its rank among pieces of the same length.
    """
    lengths = sorted(histogram)
    n_shorter = dict(
        zip(
            lengths,
            lengths_to_offsets([histogram[length] for length in lengths]).tolist(),
        )
    )
    rows = [
        {**slots._asdict(), "n_shorter": n_shorter[slots.length]}
        for slots in plan_best_fit(histogram, capacity)
    ]
    schema = pa.schema({name: pa.int64() for name in (*SlotRange._fields, "n_shorter")})
    return pieces.sparkSession.createDataFrame(pa.Table.from_pylist(rows, schema))


def _tokenize_and_split_batch(
    encoder: Encoder, capacity: int, end_id: int, texts: pa.Array
) -> pa.Array:
    ids, offsets = encoder.encode(texts).ended_with(end_id)
    n_pieces = -(-np.diff(offsets) // capacity)
    piece_indices = concat_ranges(0, n_pieces)
    boundaries = np.append(
        np.repeat(offsets[:-1], n_pieces) + piece_indices * capacity, len(ids)
    )
    tokens = to_binary_array(ids, boundaries * ID_TYPE.itemsize).cast(pa.binary())
    pieces = to_struct_array(
        piece=piece_indices.astype(np.int32),
        start=piece_indices * capacity,
        length=np.diff(boundaries),
        tokens=tokens,
    )
    return to_list_array(pieces, lengths_to_offsets(n_pieces))
