"""Row parsing and validation, splitting the input into valid and rejected rows."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.functions.binding import once


class ValidationResult(NamedTuple):
    """Typed valid rows, and rejected rows in their original form with a ``reason``.

    Every input row appears in exactly one of the two.
    """

    valid: DataFrame
    rejected: DataFrame


def parse_and_validate(
    rows: DataFrame, get_error: Callable[[Column], Column], **typed_columns: Column
) -> ValidationResult:
    """Parse ``typed_columns`` into a struct and reject rows where ``get_error`` on it is non-null."""
    parsed = F.struct(*(value.alias(name) for name, value in typed_columns.items()))
    validated = rows.withColumn("parsed", once(parsed)).withColumn(
        "reason", get_error(F.col("parsed"))
    )
    return ValidationResult(
        valid=validated.filter(F.col("reason").isNull()).select("parsed.*"),
        rejected=validated.filter(F.col("reason").isNotNull()).drop("parsed"),
    )


def validate_condition(
    rows: DataFrame, condition: Column, reason: str
) -> ValidationResult:
    """Reject the rows for which the condition is false or null."""
    rejected = rows.filter(~F.coalesce(condition, F.lit(False)))
    return ValidationResult(
        rows.filter(condition), rejected.withColumn("reason", F.lit(reason))
    )
