"""Incrementally update the clean table from the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.analyses.cleaning import (
    DEFAULT_RULES,
    LINE_KEY,
    CleaningRules,
    clean_transactions,
    filter_unreadable_lines,
)
from tillroll.operators.joins import fits_broadcast, join_on, semi_join_stored
from tillroll.operators.rows import dedupe_keep_first
from tillroll.schemas import (
    CLEAN_LINES,
    DATE,
    FEED_LINES,
    TEXT,
    TIMESTAMP_NTZ,
    schema_of,
)
from tillroll.session import materialize, run_concurrently
from tillroll.sources.batches import BatchTable
from tillroll.streaming.job import BatchOrderError, StreamJob

HISTORY_BATCH = -1

STORED_LINES_SCHEMA = schema_of(CLEAN_LINES, arrived_at=TIMESTAMP_NTZ, invoice_day=DATE)


class CleanLines(StreamJob):
    """Cleans each batch, deduplicates it against the stored table and appends the new lines.

    The first occurrence of a line is kept however late a duplicate arrives, and late data is never dropped.
    A batch reads only the partitions for its own invoice days. A batch that duplicates a stored feed line with a
    lower ``row_id`` is rejected before any lines are appended; use :class:`CorrectedLines` for out-of-order feeds.
    Subclasses update derived tables from the lines that each batch adds.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: CleaningRules = DEFAULT_RULES
    ):
        super().__init__(spark, folder)
        self.rules = rules
        self.lines = BatchTable(
            spark, f"{self.folder}/lines", STORED_LINES_SCHEMA, "invoice_day", LINE_KEY
        )
        self.unreadable = BatchTable(
            spark, f"{self.folder}/quarantine/unreadable_dates", FEED_LINES
        )

    def load_history(self, raw_df: DataFrame) -> None:
        """Bootstrap the table with historical lines, which are treated as earlier than all feed rows."""
        self.apply(
            raw_df.withColumn("arrived_at", F.lit(None).cast(TIMESTAMP_NTZ)),
            HISTORY_BATCH,
        )

    def read(self) -> DataFrame:
        return self.lines_with_origin().drop("origin")

    def lines_with_origin(self) -> DataFrame:
        """Return the stored lines with an ``origin`` of ``history`` or ``feed``."""
        origin = F.when(F.col("batch") == HISTORY_BATCH, "history").otherwise("feed")
        return self._current(self.lines.read()).select(
            origin.alias("origin"), *CLEAN_LINES.names
        )

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        write_fn = self._load if self.lines.finished.latest() is None else self._merge
        run_concurrently(
            self.spark,
            lambda: write_fn(
                clean_transactions(
                    batch_df, self.rules, carry=["arrived_at"], by_day=True
                ),
                batch_id,
            ),
            lambda: self.unreadable.append(
                batch_id, filter_unreadable_lines(batch_df).distinct()
            ),
        )

    def _load(self, clean_df: DataFrame, batch_id: int) -> None:
        """Write the first batch (often a full history) directly and read it back, as there is nothing to merge with."""
        self.lines.append(batch_id, clean_df, laid_out=True)
        self._on_new_lines(
            self.lines.read().drop("batch"), self.lines.read(partitions=[]), batch_id
        )

    def _merge(self, clean_df: DataFrame, batch_id: int) -> None:
        """Merge a batch into the table, preserving its partitioning if the matching stored rows can be broadcast."""
        incoming = materialize(clean_df)
        stored = self.lines.read_near(incoming, batch_id)

        matches = self._current(semi_join_stored(stored, incoming, LINE_KEY))
        matches = materialize(
            matches.select(*LINE_KEY, F.struct("batch", "row_id").alias("rival"))
        )
        if can_broadcast := fits_broadcast(matches):
            joined = join_on(incoming, F.broadcast(matches), LINE_KEY, "left")
        else:
            joined = materialize(
                join_on(incoming, matches.hint("merge"), LINE_KEY, "left")
            )
        precedes_stored = (F.col("rival.batch") != HISTORY_BATCH) & (
            F.col("row_id") < F.col("rival.row_id")
        )
        self._on_earlier_copies(joined.filter(precedes_stored), batch_id)

        new_lines = joined.filter(F.isnull("rival") | precedes_stored).drop("rival")
        run_concurrently(
            self.spark,
            lambda: self.lines.append(batch_id, new_lines, laid_out=can_broadcast),
            lambda: self._on_new_lines(new_lines, stored, batch_id),
        )

    def _current(self, stored: DataFrame) -> DataFrame:
        """Return the stored lines that have not been superseded."""
        return stored

    def _on_earlier_copies(self, duplicates: DataFrame, batch_id: int) -> None:
        """Handle incoming duplicates with a lower ``row_id`` than the stored line."""
        if row_ids := duplicates.select("row_id", "rival.row_id").first():
            raise BatchOrderError(
                f"batch {batch_id} is out of order: its row {row_ids[0]} should have won over the stored row {row_ids[1]}"
            )

    def _on_new_lines(
        self, new_lines: DataFrame, stored: DataFrame, batch_id: int
    ) -> None:
        """Update derived tables, given previously ``stored`` lines for the same days. Replays pass the same input."""


class CorrectedLines(CleanLines):
    """Maintains the clean table for out-of-order feeds: a duplicate with a lower ``row_id`` supersedes the stored line.

    Superseded lines remain in the files and are filtered out on read. ``changes`` holds each batch's change log.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: CleaningRules = DEFAULT_RULES
    ):
        super().__init__(spark, folder, rules)
        self.changes = BatchTable(
            spark, f"{self.folder}/changes", schema_of(CLEAN_LINES, change=TEXT)
        )

    def change_log(self) -> DataFrame:
        """Return one row per ``added`` or ``removed`` line, with the batch ID as ``delivery``."""
        delivery = F.col("batch").cast("int").alias("delivery")
        return self.changes.read().select(
            delivery, "change", "row_id", "customer_id", "invoice_ts", "total"
        )

    def _current(self, stored: DataFrame) -> DataFrame:
        return dedupe_keep_first(stored, LINE_KEY)

    def _on_earlier_copies(self, duplicates: DataFrame, batch_id: int) -> None:
        """Allow earlier duplicates: they are appended like new lines and supersede the stored ones on read."""

    def _on_new_lines(
        self, new_lines: DataFrame, stored: DataFrame, batch_id: int
    ) -> None:
        changes = {
            "added": new_lines,
            "removed": self._current(semi_join_stored(stored, new_lines, LINE_KEY)),
        }
        added, removed = (
            df.select(*CLEAN_LINES.names, F.lit(name).alias("change"))
            for name, df in changes.items()
        )
        self.changes.append(batch_id, added.union(removed))
