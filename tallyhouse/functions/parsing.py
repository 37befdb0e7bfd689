"""Strict parsing of values, CSV lines and JSON documents.

Spark's built-in parsers are permissive: they repair stray quotes, trim numbers, complete partial dates
and partially parse truncated documents. Ingestion must detect such malformed input instead.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    TimestampNTZType,
)

# One RFC 4180 field. Possessive quantifiers keep matching linear and avoid stack overflows.
CSV_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'

# Accepted value formats in landing files, by data type.
VALUE_PATTERNS = {
    LongType(): r"-?[0-9]+",
    IntegerType(): r"-?[0-9]+",
    DoubleType(): r"-?[0-9]+(\.[0-9]+)?",
    TimestampNTZType(): r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}

# Exports may also contain fractional seconds and exponents, as written by Spark, but no time zones.
EXPORT_PATTERNS = {
    DoubleType(): r"[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?",
    TimestampNTZType(): r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?",
}

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}


def named(name: str) -> Column:
    """Reference a column by its exact name, quoted because file headers may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def checked_cast(name: str, data_type: DataType) -> Column:
    """Cast a column, failing the job on invalid values regardless of ANSI mode.

    Casting via string makes 2.7 an error for an integer column, where a direct cast would truncate it to 2.
    Timestamps must be complete and have no time zone, and numbers must be finite.
    """
    text = F.col(name).cast("string")
    error_message = F.concat(
        F.lit(f"{name} is not a valid {data_type.simpleString()}: "), text
    )
    value = parse_value(text, data_type, EXPORT_PATTERNS)
    return F.coalesce(value, F.when(text.isNotNull(), F.raise_error(error_message)))


def split_csv_line(line: Column, num_fields: int) -> Column:
    """Split a CSV line, preserving quotes. Return null unless it has exactly ``num_fields`` valid fields."""
    well_formed = line.rlike(
        rf"\A(?:{CSV_FIELD})(?:,(?:{CSV_FIELD})){{{num_fields - 1}}}\z"
    )
    return F.when(
        well_formed,
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({CSV_FIELD}),")),
    )


def unquote_csv_field(field: Column) -> Column:
    """Unquote and unescape a valid CSV field, returning null if it is empty."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(F.when(field.startswith('"'), unquoted).otherwise(field), F.lit(""))


def parse_value(
    text: Column, data_type: DataType, patterns: Mapping[DataType, str] = VALUE_PATTERNS
) -> Column:
    """Parse a string as ``data_type``. Return null if it is malformed, out of range or an invalid timestamp."""
    value = text.try_cast(data_type)
    if data_type in patterns:
        value = F.when(text.rlike(rf"\A{patterns[data_type]}\z"), value)
    return (
        F.when(F.abs(value) < float("inf"), value)
        if data_type == DoubleType()
        else value
    )


def parse_json_envelope(body: Column, schema: str) -> Column:
    """Parse a JSON string into a struct of ``document``, ``complete`` and ``rejected``.

    A sentinel field is appended, which the parser reaches only if the input is not truncated. Trailing
    content is also detected, since only a single value is valid both inside an array and as a field value.
    ``rejected`` is the corrupt record column and holds the input on any parse error.
    """
    is_single_value = F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]"))) == 2
    wrapped = F.when(
        is_single_value,
        F.concat(F.lit('{"document":'), body, F.lit(',"complete":true}')),
    )
    return F.from_json(
        wrapped,
        f"document struct<{schema}>, complete boolean, rejected string",
        STRICT_JSON_OPTIONS,
    )


def is_json_object(envelope: Column) -> Column:
    """Check whether a ``parse_json_envelope`` result holds one complete, valid JSON object.

    A field type mismatch also marks a record as corrupt even though the JSON is valid, so the
    few rejected records are reparsed without a schema.
    """
    is_valid = (
        envelope["rejected"].isNull()
        | F.try_parse_json(envelope["rejected"]).isNotNull()
    )
    return envelope["document"].isNotNull() & envelope["complete"] & is_valid


def split_lines(text: Column) -> Column:
    """Split text on LF, CRLF or CR. A trailing line terminator does not add an empty line."""
    lines = F.split(text, r"\r\n|\r|\n")
    has_trailing_empty = (text == "") | text.endswith("\n") | text.endswith("\r")
    return F.when(has_trailing_empty, F.slice(lines, 1, F.size(lines) - 1)).otherwise(
        lines
    )
