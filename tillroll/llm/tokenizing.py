"""Exact tokenization with the tokenizers library, cached so each worker encodes a distinct segment only once.

No pre-token spans a visible character and the whitespace after it, or a letter and the punctuation
after it. Splitting a text at those boundaries therefore produces the same ids as encoding it whole.
"""

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from tillroll.llm.text_batches import (
    to_binary_array,
    to_list_array,
    concat_text_bytes,
    lengths_to_offsets,
)

DEFAULT_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
ID_TYPE = np.dtype("<u4")

MAX_CACHE_BYTES = 16 * 1024 * 1024
_WORDS_PER_SENTENCE = 64
_TEXTS_PER_CALL = 16

# Unicode normalization never combines two of these letters.
_LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b'.,;:!?")*#$%&'))
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_WIDE_SPACES = filter(str.isspace, map(chr, range(128, 0x3001)))
_WIDE_SPACE_ENDS = [
    int.from_bytes(space.encode()[-2:], "big") for space in _WIDE_SPACES
]

_PROBE = "It's 10.5%,  isn't it?\n\n\tDéjà vu (again)...\u00a0\n Ende.\n"


class EncodedBatch(NamedTuple):
    """The concatenated token ids of a batch of texts, with segment and text offsets."""

    ids: np.ndarray
    segment_bytes: np.ndarray
    segment_ids: np.ndarray
    text_segments: np.ndarray

    @property
    def text_ids(self) -> np.ndarray:
        """The start offset of each text in ``ids``, followed by the total length."""
        return self.segment_ids[self.text_segments]

    def ended_with(self, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids with ``end_id`` appended to each text, and the updated text offsets."""
        offsets = self.text_ids
        return np.insert(self.ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, using a bounded cache."""

    def __init__(self, definition: str):
        # Spark already runs one task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self._words = _WordEncoder.of(self.tokenizer)
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Encode a batch of texts."""
        data, text_offsets = concat_text_bytes(texts)
        boundaries = _segment_offsets(np.frombuffer(data, np.uint8), text_offsets)
        segments = to_binary_array(data, boundaries).dictionary_encode()
        ids, id_byte_offsets = concat_text_bytes(
            self._ids_of(segments.dictionary.cast(pa.large_string())).take(
                segments.indices
            )
        )
        return EncodedBatch(
            np.frombuffer(ids, ID_TYPE),
            boundaries,
            id_byte_offsets // ID_TYPE.itemsize,
            boundaries.searchsorted(text_offsets),
        )

    def _ids_of(self, segments: pa.Array) -> pa.Array:
        if self._known.nbytes + self._known_ids.nbytes > MAX_CACHE_BYTES:
            # Evict the newer half of the cache: the segments seen first tend to be the most frequent.
            half = len(self._known) // 2
            self._known, self._known_ids = self._known[:half], self._known_ids[:half]
        keys = (
            self._words.simplified(segments) if self._words else segments
        ).dictionary_encode()
        key_indices = pc.index_in(self._known, keys.dictionary)
        cache_indices = np.full(len(keys.dictionary), -1)
        cache_indices[key_indices.drop_null().to_numpy()] = np.flatnonzero(
            key_indices.is_valid()
        )

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses], missing_keys = len(self._known) + np.arange(
            len(misses)
        ), keys.dictionary.take(misses)
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_each(missing_keys)]
        )
        self._known = pa.concat_arrays([self._known, missing_keys])
        return self._known_ids.take(cache_indices[keys.indices.to_numpy()])

    def _encode_each(self, segments: pa.Array) -> pa.Array:
        is_word = (
            self._words.can_encode(segments)
            if self._words
            else np.zeros(len(segments), bool)
        )
        ids = list(
            _encode_with_tokenizer(
                self.tokenizer, segments.filter(~is_word).to_pylist()
            )
        )
        encoded = [
            _ids_to_binary(
                np.fromiter(chain.from_iterable(ids), ID_TYPE),
                lengths_to_offsets(list(map(len, ids))),
            )
        ]
        if is_word.any():
            encoded.append(self._words.encode(segments.filter(is_word)))
        return pa.concat_arrays(encoded).take(
            np.where(is_word, len(ids) + is_word.cumsum(), (~is_word).cumsum()) - 1
        )


@dataclass(frozen=True)
class _WordEncoder:
    """Fast path for plain words, for tokenizers that use an end-of-word suffix instead of whitespace.

    Passing words directly to the model takes a quarter of the time. ``spelling`` maps each letter to its
    normalized, pre-tokenized form.
    """

    model: Tokenizer
    spelling: dict[str, str]
    ends_word: np.ndarray

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> "_WordEncoder | None":
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        has_added_words = any(
            token.content.isalpha()
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        if has_added_words or not (
            suffix and tokenizer.normalizer and tokenizer.pre_tokenizer
        ):
            return None

        def pre_tokenize(text: str) -> list[str]:
            normalized = tokenizer.normalizer.normalize_str(text)
            return [
                piece
                for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            ]

        char_map = {
            letter: pieces[0]
            for letter in _LATIN_LETTERS
            if len(pieces := pre_tokenize(letter)) == 1
        }
        if pre_tokenize(" \t\n\v\f\r" + "".join(char_map)) != [
            "".join(char_map.values())
        ]:
            return None
        model = Tokenizer(tokenizer.model)
        model.pre_tokenizer = WhitespaceSplit()
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        return cls(
            model,
            char_map,
            np.array([(token or "").endswith(suffix) for token in tokens]),
        )

    def simplified(self, segments: pa.Array) -> pa.Array:
        """Normalize segments to improve the cache hit rate without changing their token ids."""
        trimmed = pc.ascii_ltrim_whitespace(segments)
        ignores_case = self.spelling["A"] == self.spelling["a"]
        return (
            pc.if_else(pc.utf8_is_alpha(trimmed), pc.ascii_lower(trimmed), trimmed)
            if ignores_case
            else trimmed
        )

    def can_encode(self, segments: pa.Array) -> np.ndarray:
        return pc.match_substring_regex(
            segments, f"^[{''.join(self.spelling)}]+$"
        ).to_numpy(False)

    def encode(self, words: pa.Array) -> pa.Array:
        sentence_offsets = np.append(
            np.arange(0, len(words), _WORDS_PER_SENTENCE), len(words)
        )
        translation_table = [
            self.spelling.get(chr(code), " ")
            for code in range(ord(max(self.spelling)) + 1)
        ]
        sentences = pc.binary_join(
            to_list_array(words.cast(pa.string()), sentence_offsets), " "
        ).to_pylist()
        normalized = [sentence.translate(translation_table) for sentence in sentences]
        ids = np.fromiter(
            chain.from_iterable(_encode_with_tokenizer(self.model, normalized)), ID_TYPE
        )
        return _ids_to_binary(
            ids, np.append(0, np.flatnonzero(self.ends_word[ids]) + 1)
        )


def read_tokenizer(tokenizer_file: str | None = None) -> str:
    """The definition in a tokenizer file, by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.

    Refuses a tokenizer that is seen to merge across the places where texts are cut.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    definition = path.read_text("utf-8")
    encoder = Encoder(definition)
    if [encoder.encode(pa.array([_PROBE])).ids.tolist()] != list(
        _encode_with_tokenizer(encoder.tokenizer, [_PROBE])
    ):
        raise ValueError(
            f"the pre-tokens of {path.name} do not end at white space and punctuation"
        )
    return definition


def encoder_factory(
    spark: SparkSession, tokenizer_file: str | None = None
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer definition and return a function that tasks call to get their :class:`Encoder`.

    A Python worker reuses its copy of a broadcast across tasks, so the encoder and its cache are reused too.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": read_tokenizer(tokenizer_file)}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder


def _encode_with_tokenizer(
    tokenizer: Tokenizer, texts: list[str]
) -> Iterator[list[int]]:
    for start in range(0, len(texts), _TEXTS_PER_CALL):
        for encoding in tokenizer.encode_batch_fast(
            texts[start : start + _TEXTS_PER_CALL], add_special_tokens=False
        ):
            yield encoding.ids


def _ids_to_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return to_binary_array(ids, offsets * ID_TYPE.itemsize)


def _segment_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    candidates = np.flatnonzero(data[1:] < ord("A")) + 1
    current_bytes = data[candidates]
    previous_bytes = data[candidates - 1]
    after_wide_space = np.isin(
        data[candidates - 2].astype(np.int32) * 256 + previous_bytes, _WIDE_SPACE_ENDS
    )
    is_whitespace_start = (
        _IS_SPACE[current_bytes] & ~_IS_SPACE[previous_bytes] & ~after_wide_space
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = is_whitespace_start | (
        _IS_PUNCTUATION[current_bytes] & _IS_LETTER[previous_bytes]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
