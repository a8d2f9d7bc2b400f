"""Read a folder of CSV exports that vary in column order, quoting and data quality.

Files are read as text lines, so large files are split across tasks. Headers are read from the start of
each file and joined to its lines, and columns are then resolved by name.

A file whose name is a number, or starts with a number and ``_``, uses that number as its ``file_id``.
Files are ordered by ``file_id``; those without one sort last, by name.
"""

import codecs
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.csv_fields import parse_exact_number, field_value, split_fields
from tillroll.operators.joins import fits_broadcast, lookup_join
from tillroll.operators.ordering import with_running_totals
from tillroll.schemas import LINE_FIELDS, TEXT
from tillroll.session import built_once, materialize
from tillroll.sources.listing import list_files, with_first_line

ENCODING = "ISO-8859-1"

# Export header names, in the order of the columns they map to.
HEADER_NAMES = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
)
EXPORT_SCHEMA = dict(zip(HEADER_NAMES, LINE_FIELDS, strict=True))

# Split on line feeds only; by default the text source also splits on a lone carriage return.
TEXT_OPTIONS = {"lineSep": "\n"}

_POSITION_COLUMNS = ("split_start", "serial")


@dataclass(frozen=True)
class ValidatedExports:
    """Validation results for a set of export files.

    ``files`` holds each file's rejection reason in ``refusal``. ``lines`` holds each parsed, non-empty line with
    its rejection ``reason``. Both reasons are null for valid input. A header line always fails validation, as its
    quantity is not numeric, so it is never mistaken for a record. Lines of a file split are contiguous and ordered.
    """

    files: DataFrame
    lines: DataFrame

    def transactions(self) -> DataFrame:
        """Return valid records with a consecutive ``row_id``, ordered by file and then by position in the file."""
        return self._numbered("row_id", by=[]).select(
            "row_id", "file_id", *LINE_FIELDS.names
        )

    def records_by_file(self) -> DataFrame:
        """Return valid records with a consecutive ``record_no`` starting at 0 in each file."""
        numbered = self._numbered("record_no", by=["file_name"])
        return numbered.select("file_name", "file_id", "record_no", *LINE_FIELDS.names)

    def refused_files(self) -> DataFrame:
        """Return the rejected files with their rejection ``reason``."""
        return get_rejected_files(self.files)

    def rejected_records(self) -> DataFrame:
        """Return the raw text and rejection ``reason`` of each rejected record."""
        rejected = materialize(
            self.lines.filter(F.col("reason").isNotNull()).hint("rebalance")
        )
        return _drop_header_lines(rejected).select(
            "file_name", "file_id", "line", "reason"
        )

    def _numbered(self, output_col: str, by: Sequence[str]) -> DataFrame:
        """Number valid records within each file split, offset by the record count of the preceding splits."""
        valid_df = self.lines.filter(F.col("reason").isNull()).withColumn(
            "serial", F.monotonically_increasing_id()
        )
        keys = ["file_name", "split_start"]
        splits = valid_df.groupBy(
            F.isnull("file_id").alias("has_no_id"), "file_id", *keys
        )
        counts = splits.agg(F.count("*").alias("n"), F.min("serial").alias("first"))
        offsets = with_running_totals(
            counts,
            ["split_start"] if by else ["has_no_id", "file_id", *keys],
            ["n"],
            by,
        )
        shifts = offsets.select(
            *keys, (F.col("n_before") - F.col("first")).alias("shift")
        )
        return lookup_join(valid_df, shifts, keys).withColumn(
            output_col, F.col("serial") + F.col("shift")
        )


def read_exports(
    spark: SparkSession, folder: str, encoding: str = ENCODING
) -> ValidatedExports:
    """Read and validate every file in ``folder`` against the declared export schema."""
    text_df = with_file_metadata(spark.read.options(**TEXT_OPTIONS).text(folder))
    return validate_exports(
        text_df, read_headers(list_files(spark, folder), folder, encoding), encoding
    )


def read_transactions_csv(
    spark: SparkSession, folder: str, encoding: str = ENCODING
) -> DataFrame:
    """Read raw invoice lines from an export folder or a single file, without reporting rejected input."""
    return read_exports(spark, folder, encoding).transactions()


def read_csv_columns(
    spark: SparkSession, folder: str, columns: Sequence[str], encoding: str = ENCODING
) -> tuple[DataFrame, DataFrame]:
    """Read only ``columns``, as strings, from every file whose header contains each of them exactly once.

    Other fields are not validated, missing trailing fields become null, and records with malformed
    quoting are skipped. Returns the records and a report of the rejected files.
    """
    lines = _decode_lines(
        with_file_metadata(spark.read.options(**TEXT_OPTIONS).text(folder)), encoding
    )
    files = materialize(
        parse_header(read_headers(list_files(spark, folder), folder, encoding), columns)
    )
    values = {
        f"value_{index}": _get_field_value(index) for index in range(len(columns))
    }
    parsed = (
        _join_headers(lines, files.filter(F.col("refusal").isNull()))
        .withColumn("fields", split_fields(F.col("line")))
        .withColumns({"intact": F.col("fields").isNotNull(), **values})
        .select("file_name", *_POSITION_COLUMNS, "is_header", "intact", *values)
    )
    records = (
        _drop_header_lines(materialize(parsed))
        .filter("intact")
        .select(*values)
        .toDF(*columns)
    )
    return records, get_rejected_files(files)


def with_file_metadata(df: DataFrame) -> DataFrame:
    """Add each line's file name and split offset to a batch or streaming text source."""
    if df.columns != ["value"]:
        raise ValueError(
            "exports are told apart by name, so they must lie in one folder without subfolders"
        )
    encoded = F.col("_metadata.file_name")
    name = F.when(
        encoded.contains("%"),
        F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B"))),
    ).otherwise(encoded)
    return df.select(
        "value",
        name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
    )


def read_headers(files: DataFrame, folder: str, encoding: str = ENCODING) -> DataFrame:
    """Return the ``file_id`` and ``header`` (first non-empty line, if any) for each ``file_name`` in ``folder``."""
    # The text source strips a UTF-8 byte order mark (BOM). For other encodings, keep it in the header
    # so that the file is rejected instead of decoded incorrectly.
    first_line = F.col("first_line")
    bom = codecs.BOM_UTF8
    has_bom = F.substring(first_line, 1, len(bom)) == bom
    without_bom = F.when(has_bom, F.substr(first_line, F.lit(len(bom) + 1))).otherwise(
        first_line
    )
    header = without_bom if codecs.lookup(encoding).name == "utf-8" else first_line
    return with_first_line(files, folder).select(
        "file_name",
        F.regexp_extract("file_name", r"\A(-?\d+)(?:[._]|\z)", 1)
        .try_cast("bigint")
        .alias("file_id"),
        F.decode(without_bom, encoding).alias("first_line"),
        F.decode(header, encoding).alias("header"),
    )


def validate_exports(
    text_df: DataFrame, headers: DataFrame, encoding: str = ENCODING
) -> ValidatedExports:
    """Validate whole files, given unshuffled :func:`with_file_metadata` rows and :func:`read_headers` output."""
    lines = _decode_lines(text_df, encoding)
    files = materialize(parse_header(headers))
    validated = validate_records(_join_headers(lines, files))
    rejected_text = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
    columns = [
        "file_name",
        "file_id",
        *_POSITION_COLUMNS,
        "is_header",
        *LINE_FIELDS.names,
        "reason",
        rejected_text,
    ]
    return ValidatedExports(files, materialize(validated.select(*columns)))


def parse_header(files: DataFrame, columns: Sequence[str] = HEADER_NAMES) -> DataFrame:
    """Parse each ``header`` into ``n_fields``, the ``positions`` of ``columns`` and a ``refusal`` reason if invalid."""
    actual = F.col("_names")
    required = F.lit(list(columns))
    invalid = F.filter(
        required,
        lambda name: F.size(actual) - F.size(F.array_remove(actual, name)) != 1,
    )
    rejection_reason = (
        F.when(F.col("header").isNull(), "empty file")
        .when(actual.isNull(), "broken quoting in the header")
        .when(
            F.size(invalid) > 0,
            F.concat(
                F.lit("header must have exactly one "), F.array_join(invalid, ", ")
            ),
        )
    )
    header_metadata = {
        "n_fields": F.size(actual),
        "positions": F.transform(
            required, lambda name: (F.array_position(actual, name) - 1).cast("int")
        ),
        "refusal": rejection_reason,
    }
    header_names = F.transform(split_fields(F.col("header")), field_value)
    return (
        files.withColumn("_names", header_names)
        .withColumns(header_metadata)
        .drop("_names")
    )


def validate_records(lines: DataFrame) -> DataFrame:
    """Add typed columns and a rejection ``reason`` to lines already joined to their parsed header."""
    validated = reduce(DataFrame.withColumns, _build_validation_steps(), lines)
    return validated.select(*lines.columns, *LINE_FIELDS.names, "reason")


def get_rejected_files(files: DataFrame) -> DataFrame:
    """Return the name, ID and rejection ``reason`` of each rejected file."""
    rejected = files.filter(F.col("refusal").isNotNull())
    return rejected.select("file_name", "file_id", F.col("refusal").alias("reason"))


def without_carriage_return(line: Column) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


@built_once
def _build_validation_steps() -> list[dict[str, Column]]:
    """Build the ``withColumns`` steps that parse and validate a line. Each step depends on the previous one."""
    raw_values = {
        f"_{field.name}": _get_field_value(index)
        for index, field in enumerate(EXPORT_SCHEMA.values())
    }
    typed_values = {
        field.name: F.col(f"_{field.name}") for field in EXPORT_SCHEMA.values()
    }
    reason = (
        F.when(F.col("refusal").isNotNull(), "refused file")
        .when(F.col("fields").isNull(), "broken quoting")
        .when(F.size("fields") != F.col("n_fields"), "wrong number of fields")
    )
    for header_name, field in EXPORT_SCHEMA.items():
        if field.dataType != TEXT:
            raw_value = typed_values[field.name]
            typed_values[field.name] = parse_exact_number(raw_value, field.dataType)
            reason = reason.when(
                raw_value.isNotNull() & F.col(field.name).isNull(),
                f"invalid {header_name}",
            )
    return [
        {"fields": split_fields(F.col("line"))},
        raw_values,
        typed_values,
        {"reason": reason},
    ]


def _get_field_value(index: int) -> Column:
    return field_value(F.get("fields", F.get("positions", index)))


def _decode_lines(text_df: DataFrame, encoding: str) -> DataFrame:
    decoded = text_df.withColumns(
        {
            "line": F.decode(F.col("value").cast("binary"), encoding),
            "serial": F.monotonically_increasing_id(),
        }
    )
    return decoded.withColumn("line", without_carriage_return(F.col("line")))


def _join_headers(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Join non-empty lines to their headers, keeping each split contiguous and ordered even without a broadcast."""
    non_empty = lines.filter(F.col("line") != "").select(
        "file_name", *_POSITION_COLUMNS, "line"
    )
    files = files.drop("header")
    if fits_broadcast(files):
        joined = non_empty.join(F.broadcast(files), "file_name")
    else:
        keys = ["file_name", "split_start"]
        headers = (
            non_empty.select(keys).distinct().join(files.hint("merge"), "file_name")
        )
        joined = (
            non_empty.repartition(*keys)
            .join(headers.hint("merge"), keys)
            .sortWithinPartitions(*keys, "serial")
        )
    return joined.withColumn("is_header", F.col("line").eqNullSafe(F.col("first_line")))


def _drop_header_lines(lines: DataFrame) -> DataFrame:
    """Drop the first line of each file. Only lines identical to their file's header are shuffled."""
    matches = lines.filter("is_header")
    headers = matches.groupBy("file_name").agg(
        F.min(F.struct(*_POSITION_COLUMNS)).alias("first")
    )
    duplicates = matches.join(
        headers.select("file_name", "first.*"),
        ["file_name", *_POSITION_COLUMNS],
        "left_anti",
    )
    return lines.filter(~F.col("is_header")).unionByName(duplicates)
