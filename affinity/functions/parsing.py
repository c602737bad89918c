"""Strict parsing of number and timestamp strings. Parsers return null for malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats. Anchored with ``\z`` because ``$`` would allow a trailing newline.
DECIMAL_PATTERN = r"\A-?[0-9]+([.][0-9]+)?\z"
INTEGER_PATTERN = r"\A-?[0-9]+\z"
DIGITS_PATTERN = r"\A[0-9]+\z"
DATE_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def decimal_value(text: Column) -> Column:
    """Parse a plain decimal number as a double, allowing leading and trailing spaces."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double") + 0.0)


def int_value(text: Column) -> Column:
    """Parse a signed 32-bit integer, rejecting surrounding whitespace."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def id_value(text: Column) -> Column:
    """Parse a digits-only string (no sign or whitespace) as a signed 32-bit integer."""
    return F.when(text.rlike(DIGITS_PATTERN), text.try_cast("int"))


def is_date_time(text: Column) -> Column:
    """Check for a valid ``yyyy-MM-dd HH:mm:ss`` timestamp, regardless of the session time zone."""
    return (
        text.rlike(DATE_TIME_PATTERN)
        & F.substring(text, 1, 10).try_cast("date").isNotNull()
    )


def field(line: Column, index: int, separator: str = ",") -> Column:
    """Extract the field at zero-based ``index`` from a delimited line; quoting is not supported."""
    if index == 0:
        return F.substring_index(line, separator, 1)
    return F.get(F.split(line, separator, index + 2), index)


def join_fields(*fields: Column, null_as: str = "null") -> Column:
    """Concatenate the fields with commas, without quoting."""
    return F.concat_ws(
        ",", *(F.coalesce(f.cast("string"), F.lit(null_as)) for f in fields)
    )


def single_line(text: Column) -> Column:
    """Replace each carriage return and line feed with a space."""
    return F.regexp_replace(text, r"[\r\n]", " ")
