"""Helpers for running NumPy code over a text column in batches of a few megabytes."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2 * 1024 * 1024


def clean_text(text: Column | str = "text") -> Column:
    """Normalize text for all operators: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_text_batches(
    make_batch_fn: Callable[[], Callable[..., pa.Array]],
    result_type: str,
    *extra_cols: Column | str,
    text: str = "text"
) -> Column:
    """Apply a batch function, which returns one value per row, to slices of ``text`` and ``extra_cols``.

    ``make_batch_fn`` creates the function once per non-empty task, so it can load a model or set up a cache.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = None
        for batch in batches:
            batch_fn = batch_fn or make_batch_fn()
            columns = batch.flatten()
            for row_slice in iter_text_slices(columns[0]):
                yield batch_fn(*(column[row_slice] for column in columns))

    return F.arrow_udf(process_batches, result_type)(
        F.struct(clean_text(text).alias("text"), *extra_cols)
    )


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_bytes`` of text; a longer text gets its own slice.

    Releases unused Arrow memory after the last slice, as a reused worker would otherwise hold it indefinitely.
    """
    offsets = _get_value_offsets(texts).astype(np.int64)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop
    pa.default_memory_pool().release_unused()


def concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets followed by the total length."""
    offsets = _get_value_offsets(texts).astype(np.int64)
    data = texts.buffers()[2]
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def to_binary_array(
    data: bytes | np.ndarray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build a zero-copy binary array by splitting ``data`` at the given byte offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at the given offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def _get_value_offsets(texts: pa.Array) -> np.ndarray:
    if not len(texts):
        return np.zeros(1, np.int64)
    dtype = (
        np.int64 if texts.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    return np.frombuffer(texts.buffers()[1], dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ]
