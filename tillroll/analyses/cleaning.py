"""Clean raw invoice lines and audit the rows that cleaning drops.

The rules apply in this order: drop unparseable dates, drop lines without a customer, deduplicate keeping the
first occurrence, drop non-product codes. A first occurrence with a null customer therefore never takes
precedence over a later duplicate that has one.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.amounts import line_total, sum_amounts
from tillroll.functions.dates import (
    calendar_parts,
    date_status,
    is_unreadable,
    parse_timestamp,
    special_period,
    time_of_day,
)
from tillroll.operators.intervals import with_period_labels
from tillroll.operators.joins import lookup_join
from tillroll.operators.rows import (
    dedupe_keep_first,
    drop_missing,
    exclude_values,
    replace_values,
    add_missing_labels,
)
from tillroll.operators.spreading import Spread
from tillroll.rules import (
    COUNTRY_ALIASES,
    NO_PERIOD,
    NON_PRODUCT_CODES,
    SALE_CALENDAR,
    SalePeriod,
)
from tillroll.schemas import CLEAN_LINES, RAW_LINES, require_columns
from tillroll.session import built_once, materialize

# Deduplication key: lines that match on these columns are duplicates, regardless of price and customer.
LINE_KEY = ("invoice_no", "stock_code", "quantity", "invoice_ts")

# The subset of LINE_KEY shared by all lines of an invoice.
_INVOICE_PARTITION_KEY = ("invoice_no", "invoice_ts")

CLEANING_INPUT_COLUMNS = tuple(
    name for name in RAW_LINES.names if name != "description"
)
OUTCOMES = ("unreadable_date", "no_customer", "duplicate", "excluded_code", "kept")


@dataclass(frozen=True)
class CleaningRules:
    """Shop-specific cleaning configuration."""

    country_aliases: Mapping[str, str] = field(default_factory=COUNTRY_ALIASES.copy)
    excluded_codes: Collection[str] = NON_PRODUCT_CODES
    calendar: Sequence[SalePeriod] = SALE_CALENDAR


DEFAULT_RULES = CleaningRules()


def parse_invoice_dates(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``invoice_ts``, its calendar parts and a parse ``status``. With ``strict``, fail on an unparseable date."""
    date_str = F.col("invoice_date")
    timestamp = F.col("invoice_ts")
    parsed = raw.withColumn("invoice_ts", parse_timestamp(date_str, strict=strict))
    return parsed.withColumns(
        {"status": date_status(date_str, timestamp), **calendar_parts(timestamp)}
    )


def enrich_lines(
    lines: DataFrame, calendar: Sequence[SalePeriod] = SALE_CALENDAR
) -> DataFrame:
    """Add the amount, time of day, calendar parts and sale period to lines with an ``invoice_ts``."""
    return lines.withColumns(_enrichment_columns(tuple(calendar)))


def clean_transactions(
    raw: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    carry: Sequence[str] = (),
    order: Sequence[str] = ("row_id",),
    by_day: bool = False,
    by_invoice: bool = False,
) -> DataFrame:
    """Return the 14-column clean table, followed by the raw columns named in ``carry``. Uses one shuffle.

    Deduplication keeps the first line by ``order``. ``by_day`` adds ``invoice_day`` and reuses the shuffle to partition
    for writing: each partition holds few days, sorted by day and key. Otherwise, ``by_invoice`` partitions for
    analysis: an invoice's lines are contiguous, so later per-invoice sums benefit from map-side aggregation.
    """
    require_columns(raw, [*CLEANING_INPUT_COLUMNS, *carry], "the raw line table")

    def filter_candidates(df: DataFrame) -> DataFrame:
        return exclude_values(
            drop_missing(_with_invoice_timestamp(df), ["customer_id"]),
            "stock_code",
            rules.excluded_codes,
        )

    # Predicate pushdown would move a date filter to the scan and parse every date twice. Instead, unparseable
    # dates sort last and are dropped after deduplication, which gives the same result. Deriving the timestamp
    # from that flag also stops later timestamp filters from being pushed below the shuffle.
    is_readable = ~F.col("unreadable")
    dedupe_order = ["unreadable", *order]
    if by_day:
        lines = _dedupe_lines_by_day(raw, filter_candidates, dedupe_order).filter(
            is_readable
        )
    else:
        deduped = (_dedupe_lines_by_invoice if by_invoice else _dedupe_lines)(
            raw, filter_candidates, dedupe_order
        ).filter(is_readable)
        lines = deduped.withColumn(
            "invoice_ts", F.when(is_readable, F.col("invoice_ts"))
        )
    normalised = replace_values(lines, "country", rules.country_aliases)
    day_columns = [F.col("_day").alias("invoice_day")] if by_day else []
    return enrich_lines(normalised, rules.calendar).select(
        *CLEAN_LINES.names, *carry, *day_columns
    )


def clean_with_rule_tables(
    raw: DataFrame,
    aliases: DataFrame,
    excluded_codes: DataFrame,
    periods: DataFrame,
    calendar_name: str,
) -> DataFrame:
    """Run :func:`clean_transactions` with rules from lookup tables, which may be of any size.

    ``aliases`` maps ``raw_name`` to ``country``, ``excluded_codes`` lists ``stock_code`` values, and the
    rows of ``periods`` for ``calendar_name`` are the sale calendar.
    """
    codes = excluded_codes.select("stock_code").dropna().distinct()
    alias_lookup = (
        drop_missing(aliases, ["raw_name"])
        .groupBy("raw_name")
        .agg(F.min("country"))
        .toDF("country", "alias")
    )
    calendar = periods.filter(F.col("calendar_name") == calendar_name)

    lines = clean_transactions(
        raw, CleaningRules(country_aliases={}, excluded_codes=(), calendar=())
    )
    product_lines = lookup_join(lines, codes, ["stock_code"], "left_anti")
    aliased = lookup_join(product_lines, alias_lookup, ["country"], "left")
    labelled = with_period_labels(aliased, "invoice_ts", calendar, "labels")
    replacements = {
        "country": F.coalesce("alias", "country"),
        "special_period": F.coalesce(
            F.try_element_at("labels", F.lit(calendar_name)), F.lit(NO_PERIOD)
        ),
    }
    return labelled.withColumns(replacements).select(CLEAN_LINES.names)


def filter_unreadable_lines(raw: DataFrame) -> DataFrame:
    """Return the raw lines to quarantine because their date cannot be parsed."""
    return _with_invoice_timestamp(raw).filter("unreadable").select(raw.columns)


def filter_sales_lines(clean: DataFrame) -> DataFrame:
    """Keep lines with a non-negative total; zero-value lines count as sales."""
    return clean.filter(F.col("total") >= 0)


def filter_return_lines(clean: DataFrame) -> DataFrame:
    """Keep lines with a negative total, regardless of the invoice number format."""
    return clean.filter(F.col("total") < 0)


def cleaning_audit(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Aggregate ``n_lines`` and ``amount`` per ``outcome``: the first rule that drops a line, or ``kept``.

    Duplicates are aggregated rather than numbered in a window, so a hot key cannot cause skew. The first
    occurrence of a key is kept or excluded, and all the rest count as duplicates.
    """
    early_drop_reason = F.when(F.col("unreadable"), "unreadable_date").when(
        F.col("customer_id").isNull(), "no_customer"
    )
    lines = enrich_lines(_with_invoice_timestamp(raw)).withColumn(
        "early", early_drop_reason
    )
    masked_key = [
        F.when(F.col("early").isNull(), F.col(name)).alias(name) for name in LINE_KEY
    ]
    key_totals = lines.groupBy("early", *masked_key).agg(
        F.count("*").alias("n_lines"),
        sum_amounts("total").alias("amount"),
        F.coalesce(F.min_by("total", "row_id"), F.lit(0)).alias("first_amount"),
    )
    first_outcome = F.when(
        F.col("stock_code").isin(list(rules.excluded_codes)), "excluded_code"
    ).otherwise("kept")
    outcome_totals = key_totals.groupBy("early", first_outcome.alias("fate")).agg(
        F.count("*").alias("n_first"),
        sum_amounts("first_amount").alias("first_amount"),
        (F.sum("n_lines") - F.count("*")).alias("n_later"),
        (sum_amounts("amount") - sum_amounts("first_amount")).alias("later_amount"),
    )
    first_columns = (F.coalesce("early", "fate"), "n_first", "first_amount")
    duplicate_columns = (
        F.coalesce("early", F.lit("duplicate")),
        "n_later",
        "later_amount",
    )
    outcomes = outcome_totals.select(
        F.stack(F.lit(2), *first_columns, *duplicate_columns).alias(
            "outcome", "n_lines", "amount"
        )
    )
    return (
        add_missing_labels(outcomes, "outcome", OUTCOMES, zeros=["n_lines"])
        .groupBy("outcome")
        .agg(F.sum("n_lines").alias("n_lines"), sum_amounts("amount").alias("amount"))
    )


def duplicate_lines(raw: DataFrame) -> DataFrame:
    """Return each dropped duplicate with its ``kept_row_id`` and flags for price and customer mismatches.

    Duplicates are co-located in partitions of bounded size. Rows with a hot key, too many for one task, skip
    that shuffle: the kept row is found by aggregation and joined back.
    """
    columns = ["row_id", "unit_price", "customer_id"]
    is_readable = ~F.col("unreadable")

    def filter_candidates(df: DataFrame) -> DataFrame:
        return drop_missing(_with_invoice_timestamp(df), ["customer_id"]).select(
            *LINE_KEY, *columns, "unreadable"
        )

    lines = filter_candidates(raw)
    partitioner = Spread.estimate(raw, filter_candidates, LINE_KEY)
    non_hot_lines = lines.filter(~partitioner.is_hot) if partitioner.hot_keys else lines
    key_window = Window.partitionBy(F.xxhash64(*LINE_KEY), *LINE_KEY, "_task")
    running_window = key_window.orderBy(
        "unreadable", F.asc_nulls_last("row_id")
    ).rowsBetween(Window.unboundedPreceding, 0)
    matched = partitioner.deal(non_hot_lines).withColumns(
        {f"kept_{name}": F.first(name).over(running_window) for name in columns}
    )
    if partitioner.hot_keys:
        hot_lines = materialize(lines.filter(partitioner.is_hot & is_readable))
        first_rows = hot_lines.groupBy(*LINE_KEY).agg(
            *(F.min_by(name, "row_id").alias(f"kept_{name}") for name in columns)
        )
        matched = matched.drop("_task").unionByName(
            lookup_join(hot_lines, first_rows, LINE_KEY)
        )
    return matched.filter(
        is_readable & (F.col("row_id") != F.col("kept_row_id"))
    ).select(
        "row_id",
        "kept_row_id",
        (~F.equal_null("unit_price", "kept_unit_price")).alias("price_differs"),
        (~F.equal_null("customer_id", "kept_customer_id")).alias("customer_differs"),
    )


def _dedupe_lines(
    raw: DataFrame, candidates: Callable[[DataFrame], DataFrame], order: Sequence[str]
) -> DataFrame:
    return dedupe_keep_first(candidates(raw), LINE_KEY, order)


def _dedupe_lines_by_invoice(
    raw: DataFrame, candidates: Callable[[DataFrame], DataFrame], order: Sequence[str]
) -> DataFrame:
    """Deduplicate into partitions of whole invoices from few days, unless an invoice is too large for one task."""
    partitioner = Spread.estimate(
        raw, lambda df: _with_day(candidates(df)), _INVOICE_PARTITION_KEY, "_day"
    )
    if partitioner.hot_keys:
        return _dedupe_lines(raw, candidates, order)

    # A composite hash sorts by invoice, then by line, and resolves nearly all comparisons without reading the keys.
    sort_key = F.shiftleft(F.xxhash64(*_INVOICE_PARTITION_KEY), 24).bitwiseOR(
        F.shiftrightunsigned(F.xxhash64(*LINE_KEY), 40)
    )
    lines = partitioner.deal(_with_day(candidates(raw))).withColumn("_place", sort_key)
    return dedupe_keep_first(
        lines, ["_place", *LINE_KEY, "_task"], order, sort_by_keys=True
    )


def _dedupe_lines_by_day(
    raw: DataFrame, candidates: Callable[[DataFrame], DataFrame], order: Sequence[str]
) -> DataFrame:
    """Deduplicate while partitioning by ``_day``, which duplicates share. With hot keys, also deduplicate up front."""
    lines = _with_day(candidates(raw))
    partitioner = Spread.estimate(
        raw, lambda df: _with_day(candidates(df)), LINE_KEY, "_day"
    )
    if partitioner.hot_keys:
        lines = dedupe_keep_first(lines, LINE_KEY, order)
    return dedupe_keep_first(
        partitioner.deal(lines), ["_day", *LINE_KEY, "_task"], order, sort_by_keys=True
    )


def _with_day(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_day", F.col("invoice_ts").cast("date"))


def _with_invoice_timestamp(raw: DataFrame) -> DataFrame:
    timestamp, unreadable = _date_columns()
    return raw.withColumn("invoice_ts", timestamp).withColumn("unreadable", unreadable)


@built_once
def _date_columns() -> tuple[Column, Column]:
    date_str = F.col("invoice_date")
    return parse_timestamp(date_str), is_unreadable(date_str, F.col("invoice_ts"))


@built_once
def _enrichment_columns(calendar: tuple[SalePeriod, ...]) -> dict[str, Column]:
    timestamp = F.col("invoice_ts")
    return {
        "total": line_total(F.col("unit_price"), F.col("quantity")),
        "time_of_day": time_of_day(timestamp),
        "special_period": special_period(timestamp, calendar),
        **calendar_parts(timestamp),
    }
