"""Aggregates updated incrementally from the lines that each batch appends to the clean table.

All measures are additive, so each batch adds its partial sums to the affected keys. Distinct counts are
made additive by counting each (key, invoice number) pair only in the batch where it first appears.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.analyses.cleaning import DEFAULT_RULES, CleaningRules, filter_sales_lines
from tillroll.analyses.invoices import CALENDAR_LABELS, INVOICE_KEY
from tillroll.analyses.trading_days import with_day_index, with_invoice_day
from tillroll.analyses.trends import linear_model_report
from tillroll.functions.amounts import mean_amount
from tillroll.functions.dates import DAYPART_HOURS, daypart_start
from tillroll.operators.joins import anti_join_stored
from tillroll.operators.rows import drop_missing
from tillroll.schemas import (
    AMOUNT_SUM,
    BIGINT,
    CLEAN_LINES,
    DATE,
    INT,
    TEXT,
    TIMESTAMP_NTZ,
    schema_of,
)
from tillroll.session import materialize, run_concurrently
from tillroll.sources.batches import BatchTable, TotalsTable
from tillroll.sources.results import ResultStore
from tillroll.streaming.lines import HISTORY_BATCH, STORED_LINES_SCHEMA, CleanLines

# A line is late if it arrives more than this after the end of its six-hour window.
ALLOWED_LATENESS = timedelta(hours=24)

DAY_SCHEMA = schema_of(invoice_day=DATE)

# Number of hash partitions for the customer tables. The layout of existing tables depends on this value.
CUSTOMER_BUCKETS = 64


class DailyRevenue(CleanLines):
    """Sales line count, revenue and distinct invoices per invoice date, including late-arriving lines."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: CleaningRules = DEFAULT_RULES
    ):
        super().__init__(spark, folder, rules)
        measures = schema_of(n_lines=BIGINT, revenue=AMOUNT_SUM, n_invoices=BIGINT)
        self.days = TotalsTable(spark, f"{self.folder}/days", DAY_SCHEMA, measures)

    def read(self) -> DataFrame:
        return self.days.read()

    def _on_new_lines(
        self, lines: DataFrame, existing_lines: DataFrame, batch_id: int
    ) -> None:
        sales = with_invoice_day(filter_sales_lines(lines))
        amounts = sales.select(
            "invoice_day", F.lit(1).alias("n_lines"), F.col("total").alias("revenue")
        )
        invoice_keys = materialize(
            drop_missing(sales, ["invoice_no"])
            .select("invoice_day", "invoice_no")
            .distinct()
        )
        new_invoices = anti_join_stored(
            invoice_keys, filter_sales_lines(existing_lines), invoice_keys.columns
        ).withColumn("n_invoices", F.lit(1))
        self.days.add(
            batch_id, amounts.unionByName(new_invoices, allowMissingColumns=True)
        )


class CustomerFeatures(CleanLines):
    """Per-customer features, with a ``status`` of ``unchanged``, ``updated`` or ``inserted`` by the feed."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: CleaningRules = DEFAULT_RULES
    ):
        super().__init__(spark, folder, rules)
        keys = schema_of(bucket=INT, customer_id=BIGINT)
        measures = schema_of(
            n_lines=BIGINT,
            n_feed_lines=BIGINT,
            total_spend=AMOUNT_SUM,
            n_invoices=BIGINT,
        )
        invoice_schema = schema_of(keys, invoice_no=TEXT)
        self.invoices = BatchTable(
            spark,
            f"{self.folder}/customer_invoices",
            invoice_schema,
            "bucket",
            invoice_schema.names[1:],
        )
        self.customers = TotalsTable(
            spark, f"{self.folder}/customers", keys, measures, "bucket"
        )

    def read(self) -> DataFrame:
        n_lines = F.col("n_lines")
        n_feed_lines = F.col("n_feed_lines")
        status = (
            F.when(n_feed_lines == 0, "unchanged")
            .when(n_feed_lines == n_lines, "inserted")
            .otherwise("updated")
        )
        mean_line = mean_amount(F.col("total_spend"), n_lines)
        return self.customers.read().select(
            "customer_id",
            "n_lines",
            "total_spend",
            mean_line.alias("mean_line"),
            "n_invoices",
            status.alias("status"),
        )

    def _on_new_lines(
        self, lines: DataFrame, existing_lines: DataFrame, batch_id: int
    ) -> None:
        # Pre-aggregate by customer and invoice to scan the lines once; neither table needs a finer grain.
        by_invoice = filter_sales_lines(lines).groupBy("customer_id", "invoice_no")
        invoice_totals = materialize(
            by_invoice.agg(
                F.count("*").alias("n_lines"), F.sum("total").alias("total_spend")
            )
        )
        sales = invoice_totals.withColumn(
            "bucket", F.pmod(F.hash("customer_id"), F.lit(CUSTOMER_BUCKETS))
        )
        amounts = sales.withColumn(
            "n_feed_lines", F.col("n_lines") * int(batch_id != HISTORY_BATCH)
        )
        invoice_keys = (
            drop_missing(sales, ["invoice_no"])
            .select(self.invoices.schema.names)
            .distinct()
        )
        new_invoices = self.invoices.append_unseen(
            batch_id, invoice_keys, invoice_keys.columns
        ).withColumn("n_invoices", F.lit(1))
        self.customers.add(
            batch_id, amounts.unionByName(new_invoices, allowMissingColumns=True)
        )


class InvoiceTotals(CleanLines):
    """Net invoice totals. Totals are never finalized: a line updates its invoice however late it arrives."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: CleaningRules = DEFAULT_RULES
    ):
        super().__init__(spark, folder, rules)
        keys = schema_of(
            DAY_SCHEMA,
            StructType(
                [CLEAN_LINES[name] for name in (*INVOICE_KEY, *CALENDAR_LABELS)]
            ),
        )
        measures = schema_of(n_lines=BIGINT, total=AMOUNT_SUM)
        self.invoices = TotalsTable(
            spark, f"{self.folder}/invoices", keys, measures, "invoice_day"
        )

    def read(self) -> DataFrame:
        return self.invoices.read().drop("invoice_day")

    def _on_new_lines(
        self, lines: DataFrame, existing_lines: DataFrame, batch_id: int
    ) -> None:
        self.invoices.add(
            batch_id, drop_missing(lines, INVOICE_KEY).withColumn("n_lines", F.lit(1))
        )


class DaypartSales(CleanLines):
    """Sales and returns per country and six-hour window. Late lines are counted separately and stored in ``late_lines``.

    Lateness is based on each line's arrival time rather than a watermark, so it does not depend on
    micro-batch boundaries.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: CleaningRules = DEFAULT_RULES
    ):
        super().__init__(spark, folder, rules)
        keys = schema_of(window_start=TIMESTAMP_NTZ, country=TEXT, time_of_day=TEXT)
        measures = schema_of(
            n_lines=BIGINT, revenue=AMOUNT_SUM, returned=AMOUNT_SUM, n_late=BIGINT
        )
        self.windows = TotalsTable(spark, f"{self.folder}/windows", keys, measures)
        self.late_lines = BatchTable(
            spark, f"{self.folder}/late_lines", STORED_LINES_SCHEMA
        )

    def read(self) -> DataFrame:
        return self.windows.read()

    def _on_new_lines(
        self, lines: DataFrame, existing_lines: DataFrame, batch_id: int
    ) -> None:
        valid_lines = drop_missing(lines, ["invoice_ts", "country", "total"])
        window_start = daypart_start(F.col("invoice_ts"))
        total = F.col("total")
        deadline = window_start + F.lit(
            timedelta(hours=DAYPART_HOURS) + ALLOWED_LATENESS
        )
        is_late = F.col("arrived_at").isNotNull() & (F.col("arrived_at") > deadline)
        increments = valid_lines.withColumns(
            {
                "window_start": window_start,
                "n_lines": (~is_late).cast("int"),
                "revenue": F.when(~is_late & (total >= 0), total),
                "returned": F.when(~is_late & (total < 0), total),
                "n_late": is_late.cast("int"),
            }
        )
        run_concurrently(
            self.spark,
            lambda: self.windows.add(batch_id, increments),
            lambda: self.late_lines.append(batch_id, valid_lines.filter(is_late)),
        )


class RevenueTrend(CleanLines):
    """The revenue trend, refitted after every batch from the stored daily series rather than from lines."""

    MODEL = "linear_model_report"

    def __init__(
        self, spark: SparkSession, folder: str, rules: CleaningRules = DEFAULT_RULES
    ):
        super().__init__(spark, folder, rules)
        self.days = TotalsTable(
            spark, f"{self.folder}/days", DAY_SCHEMA, schema_of(revenue=AMOUNT_SUM)
        )
        self.models = ResultStore(spark, self.folder)

    def read(self) -> DataFrame:
        return self.models.read(self.MODEL)

    def _on_new_lines(
        self, lines: DataFrame, existing_lines: DataFrame, batch_id: int
    ) -> None:
        self.days.add(
            batch_id,
            with_invoice_day(filter_sales_lines(lines)).withColumnRenamed(
                "total", "revenue"
            ),
        )
        self.models.write(
            self.MODEL, linear_model_report(with_day_index(self.days.read()))
        )
