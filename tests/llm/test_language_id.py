"""Test cross-parsing against a naive substring search and check accuracy on held-out data."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.made_up import create_df
from tillroll.llm import queries
from tillroll.llm.language_id import (
    LANE_BYTES,
    LanguageModel,
    compile_automaton,
    count_phrases,
    fit_language_model,
    filter_by_language,
    with_language,
)

LABELLED_DOCS_SCHEMA = "doc_id bigint, text string, lang string"
OTHER_SYLLABLES = "zü pft ök nng ejy wo"


def reference_phrase_count(text: bytes, reference: bytes) -> int:
    n_phrases = 0
    for chunk in (
        text[start : start + LANE_BYTES] for start in range(0, len(text), LANE_BYTES)
    ):
        while chunk:
            match_length = max(
                size for size in range(len(chunk) + 1) if chunk[:size] in reference
            )
            chunk, n_phrases = chunk[max(match_length, 1) :], n_phrases + 1
    return n_phrases


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [(n, generate_text(n + 50, 200), "ka") for n in range(30)]
    rows += [(n, generate_text(n, 200, OTHER_SYLLABLES), "zu") for n in range(30, 33)]
    rows += [rows[0], (40, "kalo", "tiny"), (41, None, "void"), (42, "123", "void")]
    rows += [(43, "abc", None), (None, "abc", "x")]
    return fit_language_model(
        with_conflicting_columns(
            create_df(spark, rows, LABELLED_DOCS_SCHEMA), "label", "excerpt"
        )
    )


@settings(deadline=None)
@given(
    st.text("abc", min_size=1, max_size=60),
    st.lists(st.text("abcd", max_size=40), max_size=4),
    st.integers(1, 9),
)
def test_automaton_finds_longest_matches(reference, texts, n_repeats):
    reference, texts = reference.encode(), [text.encode() * n_repeats for text in texts]
    counts = count_phrases(texts, [compile_automaton(reference)])
    assert counts.ravel().tolist() == [
        reference_phrase_count(text, reference) for text in texts
    ]


def test_held_out_accuracy(spark, larger_dir):
    languages = dict(read_table_rows(larger_dir, "documents", "doc_id", "lang"))
    predictions = collect_rows(queries.language_predictions(spark, larger_dir))
    assert len(predictions) == len(languages) and all(
        0 <= score <= 1 for *_, score, _ in predictions
    )
    assert (
        np.mean(
            [
                languages[doc_id] == lang_pred
                for doc_id, held_out, lang_pred, *_ in predictions
                if held_out
            ]
        )
        > 0.98
    )


def test_predictions_ignore_held_out_labels_and_row_order(spark, sample_dir, tmp_path):
    baseline = queries.language_predictions(spark, sample_dir)
    docs = queries.read_corpus_table(spark, sample_dir, "documents").join(
        baseline.select("doc_id", "held_out"), "doc_id"
    )
    relabelled = docs.withColumn(
        "lang", F.when(F.col("held_out"), "leak").otherwise(F.col("lang"))
    )
    relabelled.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(queries.language_predictions(spark, str(tmp_path)), baseline)


def test_edge_case_rows(spark, model):
    assert sorted(model.references) == ["ka", "tiny", "zu"]
    predictions = collect_rows(
        with_language(documents(spark, edge_case_rows(), "lang_pred", "score"), model)
    )
    assert len(predictions) == len(edge_case_rows())
    for _, text, language, score, _ in predictions:
        if not any(map(str.isalpha, text or "")):
            assert (language, score) == ("und", 0)
        elif len(text.split()) > 8:
            assert language == "ka" and score > 0.99
        else:
            assert language in model.references and 0 <= score <= 1


def test_filter_scores_full_text_and_rejects_unknown_scripts(spark, model):
    rows = [
        (1, generate_text(1, 300) + generate_text(2, 900, OTHER_SYLLABLES)),
        (2, generate_text(3, 20)),
    ]
    rows += [(3, "木の盆" * 50), (4, "12"), (5, None)]
    assert_same_rows(filter_by_language(documents(spark, rows), model), rows[:2])
    assert_same_rows(
        filter_by_language(documents(spark, rows), model, ["zu"]), rows[:1]
    )


def test_breaks_ties_alphabetically(spark):
    predictions = with_language(
        documents(spark, [(1, "same")]), LanguageModel({"b": b"same", "a": b"same"})
    )
    assert collect_rows(predictions) == [(1, "same", "a", 0.5, 4.0)]


def test_empty_tables_and_model_size_limits(spark, model, monkeypatch):
    assert collect_rows(with_language(documents(spark, []), model)) == []
    empty_model = fit_language_model(create_df(spark, [], LABELLED_DOCS_SCHEMA))
    assert collect_rows(
        with_language(documents(spark, [(1, "words")]), empty_model)
    ) == [(1, "words", "und", 0.0, 0.0)]
    with pytest.raises(ValueError, match="more than 1 different"):
        fit_language_model(
            create_df(spark, [(1, "a", "x"), (2, "b", "y")], LABELLED_DOCS_SCHEMA),
            max_languages=1,
        )
    monkeypatch.setattr("tillroll.llm.language_id.MAX_AUTOMATA_BYTES", 1000)
    with pytest.raises(ValueError, match="too large to broadcast"):
        with_language(documents(spark, []), model)
