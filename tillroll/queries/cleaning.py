"""Queries that parse, enrich, clean and audit the raw invoice lines."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.analyses import cleaning
from tillroll.operators.splits import chronological_split
from tillroll.plans.ingest import store_clean_table
from tillroll.queries import inputs
from tillroll.sources.tables import read_table

CLEAN_COLUMNS_SQL = """
    row_id, invoice_no, stock_code, quantity, invoice_ts, unit_price, customer_id,
    CASE country WHEN 'EIRE' THEN 'Ireland' ELSE country END AS country,
    total, time_of_day, weekday, month_name, year, special_period
"""

NON_PRODUCTS_SQL = (
    "'POST', 'DOT', 'M', 'D', 'C2', 'BANK CHARGES', 'CRUK', 'PADS', 'ADJUST', 'TEST'"
)


def line_outcomes_sql(
    source: str = "invoice_lines",
    order: str = "row_id",
    excluded: str = NON_PRODUCTS_SQL,
) -> str:
    """Build SQL that adds the derived columns and the cleaning ``outcome`` to every row of ``source``."""
    return rf"""
    WITH dated AS (
        SELECT *, trim(invoice_date, ' ') AS written,
            CASE WHEN regexp_matches(written, '^0000|/0000 ') THEN NULL
                WHEN regexp_full_match(written, '\d\d?/\d\d?/(\d\d)?\d\d \d\d?:\d\d')
                    THEN try_strptime(regexp_replace(written, '/(\d\d) ', '/20\1 '), '%m/%d/%Y %H:%M')
                WHEN regexp_full_match(written, '\d\d\d\d-\d\d-\d\d[ T]\d\d:\d\d:\d\d')
                    THEN try_strptime(replace(written, 'T', ' '), '%Y-%m-%d %H:%M:%S')
            END AS invoice_ts
        FROM {source}
    ), enriched AS (
        SELECT *,
            CASE WHEN invoice_ts IS NOT NULL THEN 'ok' WHEN written <> '' THEN 'unreadable' ELSE 'missing'
            END AS status,
            try_cast(quantity::DECIMAL(19, 0) * unit_price::DECIMAL(19, 3) AS DECIMAL(18, 3)) AS total,
            coalesce(['EarlyMorn', 'Morning', 'Afternoon', 'Evening'][hour(invoice_ts) // 6 + 1], 'Unknown')
                AS time_of_day,
            dayname(invoice_ts) AS weekday, monthname(invoice_ts) AS month_name, year(invoice_ts)::INT AS year,
            CASE WHEN invoice_ts >= '2011-01-12' AND invoice_ts < '2011-02-08' THEN 'Invierno'
                WHEN invoice_ts >= '2011-06-30' AND invoice_ts < '2011-08-08' THEN 'Verano'
                WHEN invoice_ts >= '2011-11-23' AND invoice_ts < '2011-11-27' THEN 'CyberWeekend'
                WHEN invoice_ts = '2011-11-28' THEN 'CyberMonday'
                ELSE 'NoSpecial'
            END AS special_period,
            CASE WHEN status = 'unreadable' THEN 'unreadable_date' WHEN customer_id IS NULL THEN 'no_customer'
            END AS flaw
        FROM dated
    )
    SELECT *, first_value(row_id) OVER copies AS kept_row_id,
        CASE WHEN flaw IS NOT NULL THEN flaw
            WHEN row_number() OVER copies > 1 THEN 'duplicate'
            WHEN stock_code IN ({excluded}) THEN 'excluded_code'
            ELSE 'kept'
        END AS outcome
    FROM enriched
    WINDOW copies AS (PARTITION BY flaw, invoice_no, stock_code, quantity, invoice_ts ORDER BY {order})
    """


def parse_invoice_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's date into a timezone-naive timestamp with calendar fields and a parse status."""
    dates = cleaning.parse_invoice_dates(
        inputs.read_raw_lines(spark, data_dir, "row_id", "invoice_date")
    )
    date_columns = [
        "invoice_day",
        "year",
        "month_number",
        "day_of_month",
        "weekday",
        "month_name",
    ]
    return dates.select("row_id", "status", "invoice_ts", *date_columns)


PARSE_INVOICE_DATES_SQL = f"""
SELECT row_id, status, invoice_ts, invoice_ts::DATE AS invoice_day, year, month(invoice_ts)::INT AS month_number,
    day(invoice_ts)::INT AS day_of_month, weekday, month_name
FROM ({line_outcomes_sql()})
"""


def enrich_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each raw line's amount, time of day, calendar labels and sale period without dropping rows."""
    lines = cleaning.enrich_lines(
        cleaning.parse_invoice_dates(inputs.read_raw_lines(spark, data_dir))
    )
    label_columns = ["time_of_day", "weekday", "month_name", "year", "special_period"]
    return lines.select("row_id", "invoice_ts", "total", *label_columns)


ENRICH_LINES_SQL = f"""
SELECT row_id, invoice_ts, total, time_of_day, weekday, month_name, year, special_period
FROM ({line_outcomes_sql()})
"""


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean and quarantine tables and return the stored clean table used by the analyses."""
    return store_clean_table(
        inputs.read_raw_lines(spark, data_dir), inputs.new_store(spark)
    )


CLEAN_TRANSACTIONS_SQL = (
    f"SELECT {CLEAN_COLUMNS_SQL} FROM ({line_outcomes_sql()}) WHERE outcome = 'kept'"
)
SALES_LINES_SQL = f"{CLEAN_TRANSACTIONS_SQL} AND total >= 0"


def clean_with_rule_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the lines with user-defined country aliases, excluded codes and campaign calendar."""
    rules = [
        read_table(spark, data_dir, name)
        for name in ("country_aliases", "excluded_codes", "promo_periods")
    ]
    return cleaning.clean_with_rule_tables(
        inputs.read_raw_lines(spark, data_dir), *rules, calendar_name="campaigns"
    )


CLEAN_WITH_RULE_TABLES_SQL = f"""
SELECT row_id, invoice_no, stock_code, quantity, invoice_ts, unit_price, customer_id,
    coalesce((SELECT a.country FROM country_aliases a WHERE raw_name = lines.country), country) AS country,
    total, time_of_day, weekday, month_name, year,
    coalesce((
        SELECT arg_min(period_name, period_id) FROM promo_periods
        WHERE calendar_name = 'campaigns'
            AND invoice_ts >= coalesce(starts_at, '-infinity') AND invoice_ts < coalesce(ends_at, 'infinity')
    ), 'NoSpecial') AS special_period
FROM ({line_outcomes_sql(excluded="SELECT stock_code FROM excluded_codes")}) lines
WHERE outcome = 'kept'
"""


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the line count and amount removed by each cleaning rule, and the totals retained."""
    return cleaning.cleaning_audit(inputs.read_raw_lines(spark, data_dir))


CLEANING_AUDIT_SQL = f"""
SELECT outcome, count(row_id) AS n_lines, coalesce(sum(total), 0) AS amount
FROM unnest(['unreadable_date', 'no_customer', 'duplicate', 'excluded_code', 'kept']) outcomes(outcome)
LEFT JOIN ({line_outcomes_sql()}) USING (outcome)
GROUP BY outcome
"""


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dropped duplicates with the retained row's ID and flags for price or customer mismatches."""
    return cleaning.duplicate_lines(inputs.read_raw_lines(spark, data_dir))


DUPLICATE_LINES_SQL = f"""
SELECT later.row_id, kept_row_id, later.unit_price IS DISTINCT FROM kept.unit_price AS price_differs,
    later.customer_id IS DISTINCT FROM kept.customer_id AS customer_differs
FROM ({line_outcomes_sql()}) later JOIN invoice_lines kept ON kept.row_id = kept_row_id
WHERE outcome = 'duplicate'
"""


def lines_in_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the clean lines chronologically and mark the latest 20% as the holdout set."""
    return chronological_split(
        inputs.clean(spark, data_dir).select("row_id", "invoice_ts"),
        "invoice_ts",
        ["row_id"],
    )


LINES_IN_TIME_ORDER_SQL = f"""
SELECT row_id, invoice_ts, row_number() OVER (ORDER BY invoice_ts NULLS LAST, row_id) - 1 AS ordinal,
    CASE WHEN invoice_ts IS NULL THEN NULL WHEN ordinal < 4 * count(invoice_ts) OVER () // 5 THEN 'train'
        ELSE 'test' END AS split
FROM ({CLEAN_TRANSACTIONS_SQL})
"""
