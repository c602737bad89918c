"""Wide-column key-value stores, derived from a write log of puts and row deletes."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.runtime import materialize

PUT, DELETE = "put", "delete"
ROW_KEY_COLUMNS = ["store_name", "row_key"]
CELL_KEY_COLUMNS = [*ROW_KEY_COLUMNS, "col_family", "qualifier"]
WRITE_COLUMNS = ["write_no", *CELL_KEY_COLUMNS, "cell_ms", "kind", "cell_value"]


def get_latest_writes(writes: DataFrame) -> DataFrame:
    """Compact a write log to the latest put per cell and the latest delete per row."""
    put_columns = {
        name: F.when(_is_put(), F.col(name)) for name in ("col_family", "qualifier")
    }
    valid_writes = writes.filter(_is_put() | _is_tombstone()).withColumns(put_columns)
    return _get_latest_versions(valid_writes, [*CELL_KEY_COLUMNS, "kind"]).select(
        *WRITE_COLUMNS
    )


def get_current_cells(writes: DataFrame, store: str | None = None) -> DataFrame:
    """Return the latest version of each live cell, optionally filtered to one store.

    A tombstone masks the row's puts up to and including its own ``cell_ms``. Versions are
    aggregated before the shuffle, so rows with many versions do not cause skew.
    """
    if store is not None:
        writes = writes.filter(F.col("store_name") == store)
    puts = _get_latest_versions(writes.filter(_is_put()), CELL_KEY_COLUMNS)
    deletes = (
        writes.filter(_is_tombstone())
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(F.max("cell_ms").alias("deleted_ms"))
    )
    is_visible = F.col("deleted_ms").isNull() | (F.col("cell_ms") > F.col("deleted_ms"))
    return (
        puts.join(deletes, ROW_KEY_COLUMNS, "left")
        .filter(is_visible)
        .select(*CELL_KEY_COLUMNS, "cell_ms", "cell_value")
    )


def get_rows(
    writes: DataFrame, keys_by_store: Mapping[str, Iterable[str | int]]
) -> DataFrame:
    """Return the current cells for the given row keys per store, casting integer keys to strings."""
    predicate = F.lit(False)
    for store, row_keys in keys_by_store.items():
        matches_key = F.col("row_key").isin([str(key) for key in row_keys])
        predicate |= (F.col("store_name") == store) & matches_key
    return get_current_cells(writes.filter(predicate))


def scan_range(writes: DataFrame, store: str, start: str, stop: str) -> DataFrame:
    """Return the current cells with ``start <= row_key < stop``, comparing keys bytewise."""
    in_range = (F.col("row_key") >= start) & (F.col("row_key") < stop)
    return get_current_cells(writes.filter(in_range), store)


def to_records(cells: DataFrame, **columns: str) -> DataFrame:
    """Pivot to one row per ``row_key`` with ``n_cells`` and the named ``family:qualifier`` values."""
    value_columns = []
    for name, column_spec in columns.items():
        family, qualifier = column_spec.split(":", 1)
        matches_column = (F.col("col_family") == family) & (
            F.col("qualifier") == qualifier
        )
        value_columns.append(
            F.max(F.when(matches_column, F.col("cell_value"))).alias(name)
        )
    return cells.groupBy("row_key").agg(*value_columns, F.count("*").alias("n_cells"))


def as_puts(records: DataFrame, store: str, cell_ms: int, **columns: str) -> DataFrame:
    """Unpivot the named columns into puts to their ``family:qualifier``.

    ``records`` must have ``row_key`` and ``write_no``.
    """
    cells = []
    for name, column_spec in columns.items():
        family, qualifier = column_spec.split(":", 1)
        cells.append(
            F.struct(
                F.lit(family).alias("col_family"),
                F.lit(qualifier).alias("qualifier"),
                F.col(name).cast("string").alias("cell_value"),
            )
        )
    puts = records.select("write_no", "row_key", F.inline(F.array(*cells)))
    return _to_write_records(puts, store, cell_ms, PUT)


def to_deletes(row_keys: DataFrame, store: str, cell_ms: int) -> DataFrame:
    """Build tombstones that mask all puts to each ``row_key`` up to and including ``cell_ms``."""
    null_columns = {
        name: F.lit(None).cast("string")
        for name in ("col_family", "qualifier", "cell_value")
    }
    deletes = row_keys.withColumns(
        {**null_columns, "write_no": F.lit(0).cast("bigint")}
    )
    return _to_write_records(deletes, store, cell_ms, DELETE)


def diff_cells(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two snapshots, returning ``old_value``, ``new_value`` and ``outcome`` per cell."""
    old = before.select(
        *CELL_KEY_COLUMNS,
        F.col("cell_value").alias("old_value"),
        F.lit(True).alias("was")
    )
    new = after.select(
        *CELL_KEY_COLUMNS,
        F.col("cell_value").alias("new_value"),
        F.lit(True).alias("stays")
    )
    outcome = (
        F.when(F.col("was").isNull(), "inserted")
        .when(F.col("stays").isNull(), "deleted")
        .when(F.col("old_value").eqNullSafe(F.col("new_value")), "unchanged")
        .otherwise("updated")
    )
    joined = old.join(new, CELL_KEY_COLUMNS, "full")
    return joined.select(
        *CELL_KEY_COLUMNS, "old_value", "new_value", outcome.alias("outcome")
    )


def summarize_stores(writes: DataFrame) -> DataFrame:
    """Count live rows, live cells, fully deleted rows and distinct writes per store."""
    latest_writes = materialize(
        get_latest_writes(writes.withColumn("cell_value", F.lit("")))
    )
    live_cells = get_current_cells(latest_writes).select(
        *ROW_KEY_COLUMNS, F.lit(1).alias("cells")
    )
    tombstones = latest_writes.filter(_is_tombstone()).select(
        *ROW_KEY_COLUMNS, F.lit(0).alias("cells")
    )
    cells_per_row = (
        live_cells.unionByName(tombstones)
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(F.sum("cells").alias("cells"))
    )
    store_counts = cells_per_row.groupBy("store_name").agg(
        F.count_if(F.col("cells") > 0).alias("n_rows"),
        F.sum("cells").alias("n_cells"),
        F.count_if(F.col("cells") == 0).alias("n_deleted_rows"),
    )
    write_counts = writes.groupBy("store_name").agg(
        F.count_distinct("write_no").alias("n_writes")
    )
    summary = write_counts.join(store_counts, "store_name", "left").fillna(0)
    return summary.select(*store_counts.columns, "n_writes")


def summarize_families(cells: DataFrame) -> DataFrame:
    """Return row, qualifier and cell counts and the latest timestamp per store and column family."""
    return cells.groupBy("store_name", "col_family").agg(
        F.count_distinct("row_key").alias("n_rows"),
        F.count_distinct("qualifier").alias("n_qualifiers"),
        F.count("*").alias("n_cells"),
        F.max("cell_ms").alias("latest_ms"),
    )


def _is_put() -> Column:
    has_column_key = F.col("col_family").isNotNull() & F.col("qualifier").isNotNull()
    return (F.col("kind") == PUT) & has_column_key


def _is_tombstone() -> Column:
    return F.col("kind") == DELETE


def _get_latest_versions(writes: DataFrame, keys: list[str]) -> DataFrame:
    latest_version = F.max(F.struct("cell_ms", "write_no", "cell_value")).alias(
        "newest"
    )
    # This is a sort-based aggregation, which is fastest with the highest-cardinality key first.
    grouped = writes.groupBy(*sorted(keys, key=lambda name: name != "row_key"))
    return grouped.agg(latest_version).select(*keys, "newest.*")


def _to_write_records(df: DataFrame, store: str, cell_ms: int, kind: str) -> DataFrame:
    metadata_columns = {
        "store_name": F.lit(store),
        "cell_ms": F.lit(cell_ms).cast("bigint"),
    }
    return df.withColumns({**metadata_columns, "kind": F.lit(kind)}).select(
        *WRITE_COLUMNS
    )
