"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the directory of input tables.
Both classifiers are trained on the labelled documents in that directory, so the models do not depend on
which rows earlier stages removed.

The four filters read only ``doc_id`` and ``text``. Retained rows pass through unchanged, regardless of the names
or contents of other columns, and empty input yields empty output. Rows are not dropped for having a null ``doc_id``.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.jaccard_join import drop_near_duplicates
from tillroll.llm.language_id import fit_language_model, filter_by_language
from tillroll.llm.quality import fit_quality_model, filter_by_quality
from tillroll.llm.queries import build_packing_manifest, read_corpus_table
from tillroll.session import new_work_folder


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents identified as one of the labelled languages.

    Texts with no letters, including null and empty texts, are dropped. Duplicate rows are all kept or all dropped.
    """
    return filter_by_language(
        docs, fit_language_model(read_corpus_table(spark, sf_dir, "documents"))
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose predicted probability of being good quality is at least 0.5.

    Null and empty texts are kept if most training labels are good. Duplicate rows are all kept or all dropped.
    """
    labelled_docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return filter_by_quality(docs, fit_quality_model(labelled_docs, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group (Jaccard similarity of at least 0.8 on five-word shingles).

    The lowest id is kept, with nulls ordered last. Texts with no words are all kept; duplicate rows are kept once.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full.

    Null and empty texts are kept. Duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence of at most 4,096 tokens.

    A null or empty text yields only the EOS token. Duplicate rows are packed separately, and other columns are dropped.
    """
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", identify_language),
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to the shared directory and reading it back."""
    work_dir = new_work_folder(spark, "corpus-pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
