"""Queries over the keyed wide-column stores, whose write log is the table ``keyed_cells``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.jobs import stores
from affinity.operators import accounts, cells
from affinity.sources.inputs import read_input
from affinity.streaming import feeds, upkeep
from affinity.workspace import Workspace

REQUESTED_ROW_KEYS = {"user_movies": ["guest"], "account": [1, 2, 4, 7]}
SCAN_RANGE = ("user_movies", "2", "5")
# 1 June 2024 in epoch milliseconds.
BATCH_START_MS = 1_717_200_000_000
ADULT_AGE = 18


def cells_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each cell across all stores."""
    return cells.get_current_cells(_read_write_log(spark, data_dir))


def cells_get_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the current cells of the requested rows by string or integer row key."""
    return cells.get_rows(_read_write_log(spark, data_dir), REQUESTED_ROW_KEYS)


def cells_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current cells in a row key range."""
    return cells.scan_range(_read_write_log(spark, data_dir), *SCAN_RANGE)


def cells_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live rows, live cells, deleted rows and writes per store."""
    return cells.summarize_stores(_read_write_log(spark, data_dir))


def cells_batch_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge writes since ``BATCH_START_MS`` into the prior snapshot and report the changes."""
    workspace = Workspace.fresh(spark, data_dir)
    writes_df = _read_write_log(spark, data_dir)
    in_batch = F.col("cell_ms") >= BATCH_START_MS
    stores.get_cell_table(workspace).apply(writes_df.filter(~in_batch))
    return stores.merge_batch(workspace, writes_df.filter(in_batch))


def cells_delete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the accounts of minors and return the remaining account cells."""
    workspace = Workspace.fresh(spark, data_dir)
    accounts_df = accounts.decode(stores.apply_log(workspace).read(accounts.STORE))
    minor_keys_df = accounts_df.filter(F.col("age") < ADULT_AGE).select("row_key")
    return stores.delete_rows(workspace, accounts.STORE, minor_keys_df)


def cells_apply_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full write log as a stream and return the table's current cells."""
    workspace = Workspace.fresh(spark, data_dir)
    feeds.replay(workspace, "keyed_cells", upkeep.apply_writes)
    return stores.get_cell_table(workspace).read()


def keyed_table_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild one catalog table per store and return a summary of the stores."""
    return stores.rebuild_tables(
        Workspace.fresh_catalog(spark, data_dir, "keyed_cells")
    )


def account_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored accounts as typed rows, with the total account count."""
    workspace = Workspace.fresh(spark, data_dir)
    stores.apply_log(workspace, accounts.STORE)
    return stores.scan_accounts(workspace)


def _read_write_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "keyed_cells")
