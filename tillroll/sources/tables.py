"""Read the Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.schemas import INPUT_TABLES, conform_to_schema


def read_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema, optionally selecting only ``columns``.

    Raises ``MissingColumnsError`` if a required column is missing.
    """
    table_schema = INPUT_TABLES[name]
    read_schema = (
        StructType([table_schema[column] for column in columns])
        if columns
        else table_schema
    )
    return conform_to_schema(
        spark.read.parquet(f"{data_dir}/{name}.parquet"), read_schema, name
    )
