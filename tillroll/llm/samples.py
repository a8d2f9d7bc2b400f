"""Bounded, stratified samples of labelled text for training the classifiers."""

from collections.abc import Hashable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text_batches import clean_text


class LabelSample(NamedTuple):
    """A label's total row count and its distinct sampled excerpts, in a deterministic pseudorandom order."""

    n_rows: int
    excerpts: list[str]


def sample_by_label(
    docs: DataFrame, per_label: int, excerpt_chars: int, max_labels: int
) -> dict[Hashable, LabelSample]:
    """Sample up to ``per_label`` documents per ``label``, taking the middle ``excerpt_chars`` characters of each.

    Ids are hashed into ``per_label`` buckets and the lowest hash in each is selected. The sample is therefore
    independent of partitioning, a skewed label is reduced before any shuffle, and the scan keeps only the
    sampled texts. Rows with a null ``label`` or ``doc_id`` are ignored. Raises ``ValueError`` if there are
    more than ``max_labels`` labels.
    """
    docs = docs.dropna(subset=["doc_id", "label"])
    id_hash = F.xxhash64("doc_id")
    buckets = docs.groupBy("label", F.pmod(id_hash, F.lit(per_label)))
    sampled_ids = buckets.agg(
        F.min_by("doc_id", id_hash).alias("doc_id"), F.count("*").alias("n_rows")
    )
    labels = sorted(
        sampled_ids.groupBy("label")
        .agg(F.sum("n_rows"), F.collect_list("doc_id"))
        .take(max_labels + 1)
    )
    if len(labels) > max_labels:
        raise ValueError(f"found more than {max_labels} different labels")

    samples = {label: LabelSample(n_rows, []) for label, n_rows, _ in labels}
    if samples:
        sampled_docs = docs.filter(
            f"doc_id IN ({', '.join(f'{doc_id:d}' for *_, ids in labels for doc_id in ids)})"
        )
        offset = F.greatest(
            (F.length(clean_text()) - excerpt_chars) / 2, F.lit(0)
        ).cast("int")
        excerpt = F.min(F.substring(clean_text(), offset + 1, excerpt_chars)).alias(
            "excerpt"
        )
        excerpts = (
            sampled_docs.groupBy("label", "doc_id")
            .agg(excerpt)
            .select(F.xxhash64("excerpt"), "excerpt", "label")
        )
        for _, text, label in sorted(
            set(excerpts.filter(F.col("excerpt") != "").collect())
        ):
            samples[label].excerpts.append(text)
    return samples
