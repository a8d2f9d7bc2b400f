"""Tests for incremental segment-tree token counts against full re-tokenization of the edited text."""

import random

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    edge_case_rows,
    reference_token_ids,
    generate_text,
    tokenizer_path,
)
from tests.made_up import create_df
from tillroll.llm.token_counts import (
    EDITS_TYPE,
    LEAF_BYTES,
    apply_edits,
    with_count_trees,
)

EDITED_TEXT_SCHEMA = f"text string, edits {EDITS_TYPE}"
REPLACEMENTS = [
    "",
    "",
    " ",
    "\n\n",
    "x",
    ".",
    "'s",
    "\u0301",
    "木",
    "\xa0",
    "<|endoftext|>",
    generate_text("inserted", 200),
]


def random_edits(rng: random.Random, text: str) -> list[tuple]:
    """Generate random non-overlapping edits, biased towards word boundaries."""
    boundaries = [
        i + offset for i, char in enumerate(text) if char in " ." for offset in (0, 1)
    ]
    positions = sorted(
        rng.choices(
            [0, len(text), *boundaries, *range(0, len(text), 7)],
            k=2 * rng.choice([0, 1, 3, 30]),
        )
    )
    ends = [
        rng.choice([start, min(start + 1, end), end])
        for start, end in zip(positions[::2], positions[1::2])
    ]
    return [
        (start, end, rng.choice(REPLACEMENTS))
        for start, end in zip(positions[::2], ends)
    ]


def test_edge_case_token_counts_match_reference(spark):
    counts_df = with_count_trees(
        documents(spark, edge_case_rows(), "n_tokens", "count_tree", "edits")
    )
    assert_same_rows(
        counts_df.select("doc_id", "n_tokens"),
        [(doc_id, len(reference_token_ids(text))) for doc_id, text in edge_case_rows()],
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_stay_exact_across_successive_edits(spark, name):
    rng = random.Random(name)
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        generate_text(seed, rng.randrange(400)) for seed in range(150)
    ]
    counts_df = with_count_trees(
        documents(spark, list(enumerate(texts))), tokenizer_path(name)
    )
    for _ in range(4):
        edits = [random_edits(rng, text) for text in texts]
        edits_df = create_df(
            spark, list(enumerate(edits)), f"doc_id bigint, edits {EDITS_TYPE}"
        )
        edited_table = (
            apply_edits(
                counts_df.join(edits_df, "doc_id"), "edits", tokenizer_path(name)
            )
            .drop("edits")
            .toArrow()
        )
        for row in edited_table.to_pylist():
            doc_id = row["doc_id"]
            char_counts = row["count_tree"]["chars"]
            for start, end, replacement in reversed(edits[doc_id]):
                texts[doc_id] = (
                    texts[doc_id][:start] + replacement + texts[doc_id][end:]
                )
            assert (row["text"], row["n_tokens"]) == (
                texts[doc_id],
                len(reference_token_ids(texts[doc_id], name)),
            )
            assert (
                char_counts[1]
                == sum(char_counts[len(char_counts) // 2 :])
                == len(texts[doc_id])
            )
        counts_df = spark.createDataFrame(edited_table)


def test_small_edit_retokenizes_only_nearby_text(spark):
    docs = create_df(
        spark,
        [(generate_text("long", 30_000), [(100_000, 100_004, "new words")])],
        EDITED_TEXT_SCHEMA,
    )
    ((text, n_tokens, n_recounted),) = collect_rows(
        apply_edits(with_count_trees(docs))["text", "n_tokens", "n_recounted"]
    )
    assert n_tokens == len(reference_token_ids(text))
    assert 0 < n_recounted < 3 * LEAF_BYTES


def test_handles_null_out_of_range_and_overlapping_edits(spark):
    cases = [
        (None, None, ""),
        (None, [(5, 9, "new")], "new"),
        ("one two", [None, (None, 3, "lost")], "one two"),
        ("one two", [(4, 99, None), (-2, None, "> ")], "> one "),
        ("one two", [(2, 6, "B"), (0, 4, "A")], "ABo"),
        ("one two", [(3, 3, "1"), (3, 0, "2")], "one12 two"),
        ("one two", [(0, 7, "")], ""),
    ]
    edited_df = apply_edits(
        with_count_trees(
            create_df(spark, [case[:2] for case in cases], EDITED_TEXT_SCHEMA)
        )
    )
    assert collect_rows(edited_df.select("text", "n_tokens")) == [
        (text, len(reference_token_ids(text))) for *_, text in cases
    ]


def test_apply_edits_handles_empty_corpus(spark):
    assert (
        collect_rows(apply_edits(with_count_trees(documents(spark, [])), F.lit(None)))
        == []
    )
