"""Tests for the compression-based quality classifier on held-out labels and edge cases."""

import numpy as np
import pytest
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
from tillroll.llm.quality import fit_quality_model, filter_by_quality, with_quality
from tillroll.llm.samples import sample_by_label

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_spam(seed: int, n_words: int) -> str:
    """Generate deliberately corrupted synthetic text."""
    return generate_text(seed, n_words).upper().replace(" ", " $$$ ")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 150) if n % 4 else generate_spam(n, 150))
        for n in range(200, 280)
    ] + [(1, None), (2, "a"), (3, "b")]
    labels = [(n, int(n % 4 > 0)) for n in range(200, 280)] + [
        (1, 1),
        (2, None),
        (3, 7),
        (None, 0),
        (999, 0),
    ]
    return fit_quality_model(
        documents(spark, rows, "label"),
        with_conflicting_columns(create_df(spark, labels, LABELS_SCHEMA), "text"),
    )


def test_held_out_scores_are_accurate_and_calibrated(spark, larger_dir):
    labels = dict(read_table_rows(larger_dir, "labels", "doc_id", "quality"))
    scored_rows = collect_rows(queries.quality_scores(spark, larger_dir))
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for *_, score, predicted in scored_rows
    )
    held_out_pairs = [
        (labels[doc_id], score)
        for doc_id, held_out, score, _ in scored_rows
        if held_out and doc_id in labels
    ]
    y_true, scores = np.transpose(held_out_pairs)
    assert (
        np.mean(scores[y_true == 1] >= 0.5) > 0.97
        and np.mean(scores[y_true == 0] < 0.5) > 0.8
    )
    assert abs(scores.mean() - y_true.mean()) < 0.04


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    docs, labels = (
        queries.read_corpus_table(spark, sample_dir, name)
        for name in ("documents", "labels")
    )
    flipped = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, 1 - F.col("quality")
    ).otherwise(F.col("quality"))
    labels.withColumn("quality", flipped).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs.drop("lang", "source").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(
        queries.quality_scores(spark, str(tmp_path)),
        queries.quality_scores(spark, sample_dir),
    )


def test_scoring_handles_edge_case_rows(spark, model):
    scored_rows = collect_rows(
        with_quality(documents(spark, edge_case_rows(), "score", "predicted"), model)
    )
    assert len(scored_rows) == len(edge_case_rows()) and all(
        0 <= score <= 1 for _, _, score, _ in scored_rows
    )
    assert [score for _, text, score, _ in scored_rows if not text] == pytest.approx(
        [62 / 83] * 2
    )
    assert collect_rows(with_quality(documents(spark, []), model)) == []


def test_quality_filter_scores_entire_text(spark, model):
    rows = [
        (1, generate_text(1, 5000)),
        (2, generate_spam(2, 50) + generate_text(2, 2000)),
    ]
    rows += [
        (3, generate_text(3, 200) + generate_spam(3, 2000)),
        (4, generate_spam(4, 40)),
    ]
    assert_same_rows(filter_by_quality(documents(spark, rows), model), rows[:2])


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 1), (2, 0)], 0.5)]
)
def test_uninformative_labels_yield_base_rate(spark, labels, score):
    docs = documents(spark, [(1, "same"), (2, "same")])
    scored = with_quality(
        docs, fit_quality_model(docs, create_df(spark, labels, LABELS_SCHEMA))
    )
    assert_same_rows(scored.select("score", "predicted"), [(score, 1)] * 2)


def test_sample_by_label_caps_sample_size_but_counts_all_rows(spark):
    text = F.concat(F.lit("...."), F.format_string("%04d", "id"), F.lit("...."))
    labelled = (
        spark.range(5000)
        .select("id", text, F.col("id") > 1)
        .toDF("doc_id", "text", "label")
    )
    samples = sample_by_label(labelled, per_label=20, excerpt_chars=4, max_labels=2)
    assert (samples[True].n_rows, len(samples[True].excerpts)) == (4998, 20)
    assert (samples[False].n_rows, sorted(samples[False].excerpts)) == (
        2,
        ["0000", "0001"],
    )
