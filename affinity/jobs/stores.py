"""Jobs that load, update, scan and rebuild the keyed wide-column stores."""

import logging
import time
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.operators import accounts, cells
from affinity.runtime import (
    run_concurrently,
    materialize_counting,
    create_small_dataframe,
)
from affinity.sources.keyed import CellTable
from affinity.sources.tables import CatalogTable
from affinity.sources.text_files import TextFiles
from affinity.workspace import Workspace

log = logging.getLogger(__name__)

STORES = ("movies", "user_movies", "account")


def get_cell_table(workspace: Workspace) -> CellTable:
    """Return the workspace's persistent cell table, which backs all stores."""
    return CellTable(workspace.spark, workspace.path("keyed", "cells"))


def apply_log(workspace: Workspace, store: str | None = None) -> CellTable:
    """Apply the ``keyed_cells`` write log to one store, or to all stores by default."""
    table = get_cell_table(workspace)
    writes_df = workspace.read("keyed_cells")
    table.apply(writes_df.filter(F.col("store_name") == store) if store else writes_df)
    return table


def merge_batch(workspace: Workspace, writes_df: DataFrame) -> DataFrame:
    """Merge puts and deletes into the cell table and return a per-cell diff."""
    table = get_cell_table(workspace)
    before_df = table.read()
    table.apply(writes_df)
    return cells.diff_cells(before_df, table.read())


def delete_rows(workspace: Workspace, store: str, keys_df: DataFrame) -> DataFrame:
    """Delete the rows listed in column ``row_key`` from a store and return its remaining cells."""
    table = get_cell_table(workspace)
    table.apply(cells.to_deletes(keys_df, store, _next_version_ms(table, store)))
    return table.read(store).drop("store_name")


def put_cell(
    workspace: Workspace, store: str, row_key: str, column: str, value: str
) -> None:
    """Write a new version of a single cell; ``column`` is ``family:qualifier``."""
    table = get_cell_table(workspace)
    schema = "write_no bigint, row_key string, value string"
    record_df = create_small_dataframe(workspace.spark, [(0, row_key, value)], schema)
    table.apply(
        cells.as_puts(record_df, store, _next_version_ms(table, store), value=column)
    )


def get_row(workspace: Workspace, store: str, row_key: str) -> DataFrame:
    """Return the current cells for a single row key."""
    return cells.get_rows(get_cell_table(workspace).writes(), {store: [row_key]})


def scan_rows(workspace: Workspace, store: str, start: str, stop: str) -> DataFrame:
    """Return the current cells for row keys from ``start`` (inclusive) to ``stop`` (exclusive)."""
    return cells.scan_range(get_cell_table(workspace).writes(), store, start, stop)


def delete_listed_rows(workspace: Workspace, store: str, files: TextFiles) -> DataFrame:
    """Delete the rows listed in a text file, one key per line, and return the remaining cells."""
    return delete_rows(workspace, store, files.lines().toDF("row_key"))


def scan_accounts(workspace: Workspace) -> DataFrame:
    """Decode and count the stored accounts, creating an empty cell table if none exists."""
    table = get_cell_table(workspace)
    table.create()
    accounts_df, n_accounts = materialize_counting(
        accounts.decode(table.read(accounts.STORE))
    )
    return accounts_df.drop("n_cells").withColumn(
        "n_accounts", F.lit(n_accounts).cast("bigint")
    )


def load_accounts(workspace: Workspace, files: TextFiles) -> DataFrame:
    """Upsert ``id,name,age`` lines into the account store, preserving its other cells and rows.

    Returns all accounts after the upsert, with ``loaded`` flagging those written by this load.
    """
    table = get_cell_table(workspace)
    table.create()
    parsed = accounts.parse_lines(files.numbered_lines())
    puts_df = accounts.to_puts(parsed.valid, _next_version_ms(table, accounts.STORE))
    run_concurrently(
        workspace.spark,
        partial(workspace.quarantine, "account_lines", parsed.rejected),
        partial(table.apply, puts_df),
    )
    loaded_keys_df = parsed.valid.select(
        "row_key", F.lit(True).alias("loaded")
    ).distinct()
    accounts_df = accounts.decode(table.read(accounts.STORE)).drop("customer_pair")
    return accounts_df.join(loaded_keys_df, "row_key", "left").fillna({"loaded": False})


def rebuild_tables(workspace: Workspace, stores: Sequence[str] = STORES) -> DataFrame:
    """Recreate each store's ``store_<name>`` catalog table from the write log.

    Returns a summary of the tables' column families.
    """
    writes_df = workspace.read("keyed_cells")
    database = workspace.database or workspace.spark.catalog.currentDatabase()

    def rebuild_table(store: str) -> DataFrame:
        table = CatalogTable(workspace.spark, f"{database}.store_{store}")
        cells_df = cells.get_current_cells(writes_df, store)
        log.info("table %s exists: %s", table.name, table.exists())
        table.drop()
        table.create(cells_df.schema)
        table.append(cells_df)
        return table.read()

    store_dfs = run_concurrently(
        workspace.spark, *(partial(rebuild_table, store) for store in stores)
    )
    return cells.summarize_families(reduce(DataFrame.unionByName, store_dfs))


def _next_version_ms(table: CellTable, store: str) -> int:
    """Return the later of the current time and the store's latest write time plus 1 ms."""
    writes_df = table.writes().filter(F.col("store_name") == store)
    latest_ms = writes_df.agg(F.max("cell_ms")).collect()[0][0] or 0
    return max(time.time_ns() // 1_000_000, latest_ms + 1)
