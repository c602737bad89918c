"""Merge-on-read keyed tables that support upserts and deletes without a rewrite per batch.

Each batch is appended and merged with earlier batches at read time, so write cost scales with batch
size rather than table size. Batches are periodically compacted into one.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.operators import cells
from affinity.runtime import Limit
from affinity.sources.inputs import SCHEMAS
from affinity.sources.tables import FolderTable

BATCHES_BEFORE_COMPACTION = Limit("keyed.batchesBeforeFolding", 16)

Aggregate = Callable[[str], Column]


class KeyedTable:
    """A table with one row per key and last-write-wins semantics."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self._table = FolderTable(spark, path, schema)
        self._keys = list(keys)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        df = self._table.read()
        if len(self._table.versions.current()) <= 1:
            return df
        values = F.struct(*(name for name in df.columns if name not in self._keys))
        # Batch directories are numbered, so the maximum file path belongs to the latest batch.
        latest = F.max_by(values, "_metadata.file_path").alias("latest")
        return df.groupBy(*self._keys).agg(latest).select(*self._keys, "latest.*")

    def upsert(self, df: DataFrame) -> None:
        """Idempotently insert or replace rows by key, leaving other rows unchanged.

        The table is created if it does not exist.
        """
        self._table.append(df)
        if needs_compaction(self._table):
            self._table.overwrite(self.read())


class AggregateTable:
    """A table with one row per key, aggregating all rows added for that key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        aggregates: Mapping[str, Aggregate],
    ):
        self._table = FolderTable(spark, path, schema)
        self._combine = aggregates

    def read(self) -> DataFrame:
        """Return the aggregated values for each key."""
        return self._totals(self._table.read())

    def add(self, df: DataFrame, batch_id: str) -> None:
        """Merge ``df`` into the per-key aggregates. Retrying the latest batch is idempotent."""
        # Compact only on a new batch ID, which confirms the previous batch will not be retried.
        if needs_compaction(self._table) and not self._table.versions.has_part(
            batch_id
        ):
            self._table.overwrite(self.read())
        self._table.append(self._totals(df), batch_id)

    def _totals(self, df: DataFrame) -> DataFrame:
        keys = [name for name in df.columns if name not in self._combine]
        agg_exprs = (
            aggregate(name).alias(name) for name, aggregate in self._combine.items()
        )
        return df.groupBy(*keys).agg(*agg_exprs)


class CellTable:
    """Wide-column stores, persisted as the writes that can still affect a cell's value.

    Deletes are retained as tombstones to mask late-arriving puts with older timestamps.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = FolderTable(spark, path, SCHEMAS["keyed_cells"])

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self._table.create()

    def writes(self) -> DataFrame:
        """Return a snapshot of the stored puts and deletes, unaffected by later writes."""
        return self._table.read()

    def read(self, store: str | None = None) -> DataFrame:
        """Return the current cells of ``store``, or of all stores if None."""
        return cells.get_current_cells(self.writes(), store)

    def apply(self, writes_df: DataFrame) -> None:
        """Merge puts and deletes into the table. The operation is atomic and idempotent."""
        self._table.append(cells.get_latest_writes(writes_df))
        if needs_compaction(self._table):
            self._table.overwrite(cells.get_latest_writes(self.writes()))


def needs_compaction(table: FolderTable) -> bool:
    """Return whether the number of batches merged on read exceeds the compaction threshold."""
    return len(table.versions.current()) > BATCHES_BEFORE_COMPACTION.of(table.spark)
