"""Read and write the clean table as UTF-8 CSV, for tools that cannot read Parquet. Round trips are lossless."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import CLEAN_LINES, conform_to_schema
from tillroll.sources.folders import Folder

# Spark's defaults would trim whitespace, escape quotes with a backslash, drop a NUL before a quote and truncate
# fractional seconds.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def write_clean_csv(clean_df: DataFrame, path: str) -> str:
    """Write the 14 clean columns as a folder of part files, replacing existing output, and return ``path``."""
    writer = conform_to_schema(clean_df, CLEAN_LINES, "the clean table").write.options(
        **CSV_OPTIONS
    )
    Folder(clean_df.sparkSession, path).replace(writer.csv)
    return path


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a clean CSV folder with its declared schema, failing on a mismatched header or malformed record."""
    # Nulls are written as empty fields and empty strings as "". Spark reads both as null unless nullValue
    # is a sentinel that never occurs in the data.
    reader = spark.read.schema(CLEAN_LINES).options(
        **CSV_OPTIONS, nullValue=uuid.uuid4().hex
    )
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")
