"""Word tokenisation and shingle hashing for batches of texts."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from tillroll.llm.text_batches import (
    to_binary_array,
    concat_text_bytes,
    lengths_to_offsets,
    concat_ranges,
)

# Byte translation tables that lowercase A-Z and map delimiters to a space: whitespace in the first,
# all non-alphanumeric ASCII in the second. Non-ASCII characters are never treated as delimiters.
SPLIT_AT_SPACE = bytes(32 if 9 <= byte <= 13 else byte for byte in range(256)).lower()
SPLIT_AT_SYMBOLS = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """A flat array of the words in a batch of texts; text ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

    values: pa.LargeBinaryArray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation: bytes) -> "Words":
        """Tokenise texts using the ``SPLIT_AT_SPACE`` or ``SPLIT_AT_SYMBOLS`` translation table."""
        data, text_offsets = concat_text_bytes(texts)
        text_bytes = np.frombuffer(data.translate(translation), np.uint8)
        in_word = text_bytes != 32
        continues_word = np.zeros(len(text_bytes) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:])
        return cls(
            to_binary_array(text_bytes[in_word], lengths_to_offsets(ends - starts + 1)),
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        encoded = self.values.dictionary_encode()
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
        )
        return vocab_hashes[encoded.indices.to_numpy()]

    def shingles(
        self, width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of all ``width``-word shingles in text order, and the per-text offsets.

        Texts with fewer than ``width`` words produce no shingles. With ``keep_short``, they instead produce
        a single shingle of all their words, provided they have at least one.
        """
        rolling_hashes = self.hashes.copy()
        for step in range(1, width):
            short_text_starts = self.offsets[:-1][
                (0 < self.counts) & (self.counts <= step)
            ]
            short_text_hashes = rolling_hashes[short_text_starts]
            rolling_hashes *= _ODD_MULTIPLIER
            rolling_hashes ^= rolling_hashes >> np.uint64(32)
            rolling_hashes[:-step] += self.hashes[step:]
            rolling_hashes[short_text_starts] = short_text_hashes
        n_shingles = np.maximum(
            self.counts - width + 1, np.minimum(self.counts, int(keep_short))
        )
        return rolling_hashes[
            concat_ranges(self.offsets[:-1], n_shingles)
        ], lengths_to_offsets(n_shingles)
