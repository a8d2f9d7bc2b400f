"""Word frequencies in product descriptions, updated incrementally from the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.words import merge_word_variants, token_counts
from tillroll.schemas import BIGINT, DATE, TEXT, schema_of
from tillroll.sources.batches import BatchTable, TotalsTable
from tillroll.sources.results import ResultStore
from tillroll.streaming.job import StreamJob


class WordFrequencies(StreamJob):
    """Count words in the feed's product descriptions, deduplicating redelivered rows.

    Duplicates share the same first-arrival time, so each batch scans only its own arrival-day partitions.
    Running counts are stored per raw token. Case and plural variants are merged again after each batch,
    so a plural is merged with its singular even if the singular arrives later.
    """

    WORDS = "word_frequencies"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        dedup_schema = schema_of(arrival_day=DATE, row_id=BIGINT)
        self.rows = BatchTable(
            spark, f"{self.folder}/rows", dedup_schema, "arrival_day", ["row_id"]
        )
        self.tokens = TotalsTable(
            spark, f"{self.folder}/tokens", schema_of(token=TEXT), schema_of(n=BIGINT)
        )
        self.words = ResultStore(spark, self.folder)

    def read(self) -> DataFrame:
        return self.words.read(self.WORDS)

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        distinct_rows = batch_df.select(
            F.col("arrived_at").cast(DATE).alias("arrival_day"), "row_id", "description"
        ).distinct()
        new_rows = self.rows.append_unseen(batch_id, distinct_rows, ["row_id"])
        self.tokens.add(batch_id, token_counts(new_rows, "description", repeats=True))
        self.words.write(self.WORDS, merge_word_variants(self.tokens.read()))
