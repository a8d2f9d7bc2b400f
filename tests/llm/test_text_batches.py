"""Tests for the batched text helpers against per-text reference implementations."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from tests.comparing import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    plain_words,
    generate_text,
    tokenizer_path,
)
from tillroll.llm import tokenizing
from tillroll.llm.text_batches import map_text_batches, iter_text_slices
from tillroll.llm.words import SPLIT_AT_SPACE, SPLIT_AT_SYMBOLS, Words

FRAGMENTS = [
    *"aB7 .,'\n\t\v!é木\xa0\u2003\x85\x1c\u0301",
    "'s",
    "the",
    "  ",
    "<|endoftext|>",
]
BATCHES = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
    | st.text(max_size=12),
    max_size=6,
)


@given(BATCHES)
def test_words_do_not_cross_text_boundaries(texts):
    batch = pa.array(["skipped", *texts])[1:]
    splitters = {SPLIT_AT_SPACE: lambda text: text.encode().lower().split()}
    splitters[SPLIT_AT_SYMBOLS] = lambda text: [
        word.encode() for word in plain_words(text)
    ]
    for translation, split_fn in splitters.items():
        words = Words.of(batch, translation)
        actual = [
            words.values[start:stop].to_pylist()
            for start, stop in zip(words.offsets, words.offsets[1:])
        ]
        assert actual == list(map(split_fn, texts))


@given(BATCHES, st.integers(1, 5))
def test_shingle_hashes_match_iff_words_match(texts, width):
    hashes, _ = Words.of(pa.array(texts, pa.string()), SPLIT_AT_SYMBOLS).shingles(
        width, keep_short=True
    )
    word_lists = filter(None, map(plain_words, texts))
    shingles = [
        tuple(words[start : start + width])
        for words in word_lists
        for start in range(max(len(words) - width + 1, 1))
    ]
    assert (
        len(set(zip(shingles, hashes, strict=True)))
        == len(set(shingles))
        == len(set(hashes))
    )


def test_slices_are_bounded_without_splitting_texts():
    texts = pa.array(["aa", "", "bbb", "c" * 9, "d"])
    assert [
        texts[row_slice].to_pylist() for row_slice in iter_text_slices(texts, 5)
    ] == [["aa", "", "bbb"], ["c" * 9], ["d"]]


def test_invalid_utf8_is_replaced(spark):
    invalid_df = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    assert collect_rows(
        invalid_df.select(map_text_batches(lambda: lambda texts: texts, "string"))
    ) == [("a\ufffdb",)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_segmented_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_CACHE_BYTES", 20_000)
    encoder = tokenizing.Encoder(tokenizing.read_tokenizer(tokenizer_path(name)))

    def assert_matches_reference(texts):
        encoded = encoder.encode(pa.array(texts, pa.string()))
        actual = [
            encoded.ids[start:stop].tolist()
            for start, stop in zip(encoded.text_ids, encoded.text_ids[1:])
        ]
        assert actual == [reference_token_ids(text, name) for text in texts]

    assert_matches_reference([*EDGE_CASE_TEXTS[1:], generate_text(0, 2000)])
    settings(max_examples=500, deadline=None)(
        given(BATCHES)(assert_matches_reference)
    )()


def test_rejects_tokenizer_whose_tokens_span_whitespace(tmp_path):
    Tokenizer(models.WordLevel({"?": 0}, "?")).save(str(tmp_path / "whole.json"))
    with pytest.raises(ValueError, match="do not end at white space"):
        tokenizing.read_tokenizer(str(tmp_path / "whole.json"))
