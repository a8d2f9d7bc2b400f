"""Strict parsing of CSV fields.

Spark's CSV source maps columns by position across all files in a folder, tolerates malformed quoting and rounds
excess decimal places. None of that is acceptable for exports, so their lines are parsed with column expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

# Strings that represent a missing value in the sales exports.
NULL_MARKERS = ("", "NA", "N/A", "NULL", "NaN")

# Matches one field: quoted with inner quotes doubled, or unquoted up to the next comma. Only a leading quote
# starts a quoted field; any other, such as the inch mark in 7" TRAY, is a literal character.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'

# A number without spaces, separators or an exponent.
PLAIN_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)\z"


def split_fields(line: Column) -> Column:
    """Split a line into an array of fields, preserving quotes. Return null if the quoting is malformed."""
    is_well_formed = line.rlike(rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z")
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(is_well_formed, fields)


def field_value(field: Column) -> Column:
    """Return the unquoted field value, or null for a quoted or unquoted null marker."""
    is_null_marker = field.isin(
        *NULL_MARKERS, *(f'"{marker}"' for marker in NULL_MARKERS)
    )
    return (
        F.when(is_null_marker, None)
        .when(field.startswith('"'), unquote_field(field))
        .otherwise(field)
    )


def unquote_field(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape doubled quotes."""
    return F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )


def parse_exact_number(text: Column, data_type: DataType) -> Column:
    """Parse a plain decimal string, returning null unless the integer or decimal type can represent it exactly."""
    scale = data_type.scale if isinstance(data_type, DecimalType) else 0
    exceeds_scale = text.rlike(rf"\.\d{{{scale}}}0*+[1-9]")
    valid_text = F.when(text.rlike(PLAIN_DECIMAL_PATTERN) & ~exceeds_scale, text)
    return valid_text.try_cast(DecimalType(38, scale)).try_cast(data_type)
