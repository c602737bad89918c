"""Helpers for comparing results and building small input tables."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import redirect_stdout, suppress
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from affinity.runtime import arrow_schema
from affinity.sources.inputs import SCHEMAS


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def write_input(
    data_dir: str | Path,
    name: str,
    rows: Iterable[Sequence | Mapping],
    file: str | None = None,
) -> None:
    """Write an input table to Parquet from positional or named rows; omitted columns are null."""
    schema = arrow_schema(SCHEMAS[name])
    data = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(data, schema), Path(data_dir) / f"{file or name}.parquet"
    )


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic order that tolerates floating-point noise."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    float_mask = [pa.types.is_floating(field.type) for field in table.schema]

    def sort_key(row: tuple) -> list:
        cells = sorted(zip(float_mask, range(len(row)), row))
        return [
            (val is None, round(val or 0, 7) if is_float else val)
            for is_float, _, val in cells
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names and rows, ignoring row order, with a float tolerance of 1e-9."""
    assert actual.schema.names == expected.schema.names
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert all(map(_same_value, row, expected_row)), f"{row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that ``df`` matches the DuckDB result of ``sql`` over the tables in ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        assert_same_rows(df, connection.sql(sql).to_arrow_table())


def fetch_sql_rows(data_dir: str | Path, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB over the tables in ``data_dir`` and return all rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def get_shuffle_file_sizes(spark: SparkSession) -> dict[Path, int]:
    """Return the size in bytes of each shuffle file on disk for a local Spark session."""
    sizes = {}
    for local_dir in (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    ):
        for path in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
    return sizes


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by a local session, including cleaned-up shuffles."""
    source = spark._jsc.sc().env().metricsSystem().getSourcesByName("executor").head()
    return source.metricRegistry().counter("shuffleBytesWritten").getCount()


def parametrize_with_sql(queries: Mapping[Callable, str]):
    """Parametrize a test with each ``query`` and its reference ``sql``."""
    names = [query.__name__ for query in queries]
    return pytest.mark.parametrize(("query", "sql"), list(queries.items()), ids=names)


def _same_value(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
