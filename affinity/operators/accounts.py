"""Parse, encode and decode records for the ``account`` key-value store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.functions.parsing import INTEGER_PATTERN, join_fields, field, int_value
from affinity.operators import cells
from affinity.operators.checked import ValidationResult, parse_and_validate

STORE = "account"
PROFILE_CELLS = {"account_name": "cf:name", "age": "cf:age"}
ORIGIN_CELLS = {"customer_id": "info:customer_id", "create_id": "info:create_id"}


def decode(account_cells: DataFrame) -> DataFrame:
    """Decode cells into one typed row per account. Non-integer ages become null."""
    return cells.to_records(account_cells, **PROFILE_CELLS, **ORIGIN_CELLS).select(
        "row_key",
        "account_name",
        int_value(F.col("age")).alias("age"),
        join_fields(F.col("customer_id"), F.col("create_id")).alias("customer_pair"),
        "n_cells",
    )


def parse_lines(lines: DataFrame) -> ValidationResult:
    """Parse and validate numbered ``id,name,age`` lines; id and age must be integers."""

    def get_validation_error(account: Column) -> Column:
        return (
            F.when(account.age.isNull(), "fewer than three fields")
            .when(~account.row_key.rlike(INTEGER_PATTERN), "id is not a whole number")
            .when(~account.age.rlike(INTEGER_PATTERN), "age is not a whole number")
        )

    key, name, age = (field(F.col("line"), position) for position in range(3))
    return parse_and_validate(
        lines,
        get_validation_error,
        line_no=F.col("line_no"),
        row_key=key,
        account_name=name,
        age=age,
    )


def to_puts(parsed: DataFrame, timestamp_ms: int) -> DataFrame:
    """Build puts for name and age. For duplicate ids, the last line takes precedence."""
    writes = parsed.withColumnRenamed("line_no", "write_no")
    return cells.as_puts(writes, STORE, timestamp_ms, **PROFILE_CELLS)
