"""Tests for the corpus pipeline, using the sample tables with injected synthetic documents."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.comparing import collect_rows
from tests.llm.corpora import edge_case_rows, read_table_rows, with_conflicting_columns
from tests.made_up import create_df
from tillroll.llm.queries import read_corpus_table


def test_each_stage_drops_its_injected_documents_and_keeps_clean_ones(
    spark, larger_dir, tmp_path
):
    texts = dict(read_table_rows(larger_dir, "documents", "doc_id", "text"))
    high_quality_ids = {
        doc_id
        for doc_id, quality in read_table_rows(
            larger_dir, "labels", "doc_id", "quality"
        )
        if quality
    }
    words = texts[
        min(doc_id for doc_id in high_quality_ids if len(texts[doc_id]) > 3000)
    ].split()
    (benchmark_text,), *_ = read_table_rows(larger_dir, "benchmark", "text")
    injected_by_stage = {
        "language_id": {
            10**6: None,
            10**6 + 1: "0123 4567 " * 30,
            10**6 + 2: "木の盆" * 90,
        },
        "quality": {10**6 + 3: "!! ".join(words).upper()},
        "near_duplicates": {
            10**6 + 4: " ".join(words),
            10**6 + 5: " ".join(words[:100] + words[103:]),
        },
        "decontamination": {
            10**6 + 6: " ".join([*words[::-2], benchmark_text, *words[::3]])
        },
        "packing": {},
    }
    docs = read_corpus_table(spark, larger_dir, "documents")
    injected_rows = [
        {"doc_id": doc_id, "text": text}
        for cases in injected_by_stage.values()
        for doc_id, text in cases.items()
    ]
    docs, columns = (
        docs.union(create_df(spark, injected_rows, docs.schema)),
        docs.columns,
    )

    remaining_injected_ids = {row["doc_id"] for row in injected_rows}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, larger_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        output_ids = {doc_id for (doc_id,) in collect_rows(docs.select("doc_id"))}
        remaining_injected_ids -= set(injected_by_stage[name])
        assert output_ids - set(texts) == remaining_injected_ids, name
        assert len(high_quality_ids & output_ids) > (
            0.98 if name in ("language_id", "quality") else 0.8
        ) * len(high_quality_ids)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_filters_preserve_or_drop_edge_case_rows(spark, sample_dir, name, stage):
    schema = read_corpus_table(spark, sample_dir, "documents").schema
    docs = create_df(
        spark,
        [{"doc_id": doc_id, "text": text} for doc_id, text in edge_case_rows()],
        schema,
    )
    docs = with_conflicting_columns(
        docs, "score", "lang_pred", "label", "digest", "row", "component_id", "n_hit"
    )
    filtered = stage(spark, docs, sample_dir).toArrow()
    assert filtered.column_names == docs.columns
    assert Counter(collect_rows(filtered)) <= Counter(collect_rows(docs))
    assert sum(not text for text in filtered["text"].to_pylist()) == (
        0 if name == "language_id" else 2
    )


def test_pipeline_handles_empty_corpus(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_corpus_table(spark, sample_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert packed.count() == 0
