"""Schema definitions for the tables that the jobs read and write."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()

# Monetary amounts are decimals because they are used as grouping and ranking keys: with floating-point
# sums, ties would depend on how the rows are partitioned.
PRICE = DecimalType(12, 3)
AMOUNT = DecimalType(18, 3)
AMOUNT_SUM = DecimalType(38, 3)


def schema_of(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the given nullable columns."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


LINE_FIELDS = schema_of(
    invoice_no=TEXT,
    stock_code=TEXT,
    description=TEXT,
    quantity=BIGINT,
    invoice_date=TEXT,
    unit_price=PRICE,
    customer_id=BIGINT,
    country=TEXT,
)
RAW_LINES = schema_of(schema_of(row_id=BIGINT), LINE_FIELDS)
FEED_LINES = schema_of(schema_of(row_id=BIGINT, arrived_at=TIMESTAMP_NTZ), LINE_FIELDS)
CLEAN_LINES = schema_of(
    row_id=BIGINT,
    invoice_no=TEXT,
    stock_code=TEXT,
    quantity=BIGINT,
    invoice_ts=TIMESTAMP_NTZ,
    unit_price=PRICE,
    customer_id=BIGINT,
    country=TEXT,
    total=AMOUNT,
    time_of_day=TEXT,
    weekday=TEXT,
    month_name=TEXT,
    year=INT,
    special_period=TEXT,
)

INPUT_TABLES = {
    "invoice_lines": RAW_LINES,
    "invoice_feed": FEED_LINES,
    "export_files": schema_of(file_id=BIGINT, file_name=TEXT, csv_bytes=BinaryType()),
    "promo_periods": schema_of(
        period_id=BIGINT,
        calendar_name=TEXT,
        period_name=TEXT,
        starts_at=TIMESTAMP_NTZ,
        ends_at=TIMESTAMP_NTZ,
    ),
    "country_aliases": schema_of(raw_name=TEXT, country=TEXT),
    "excluded_codes": schema_of(stock_code=TEXT),
    "documents": schema_of(lang=TEXT, text=TEXT),
    "embeddings": schema_of(
        vec_id=BIGINT, embedding=ArrayType(DoubleType()), label=INT
    ),
}


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str = "the table"
) -> None:
    """Fail fast if required columns are missing, listing all of them before any Spark job runs."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks the required column(s) {', '.join(missing)}; it has {', '.join(df.columns)}"
        )


def conform_to_schema(
    df: DataFrame, schema: StructType, table_name: str = "the table"
) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to their declared types."""
    require_columns(df, schema.names, table_name)
    return df.select(*(F.col(field.name).cast(field.dataType) for field in schema))
