"""Streaming jobs that incrementally update keyed tables. Late data is never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from affinity.functions.parsing import is_date_time
from affinity.jobs import buses, stores
from affinity.operators import positions, ratings
from affinity.sources.keyed import KeyedTable, AggregateTable
from affinity.streaming.feeds import start, start_append_stream, starting_with
from affinity.workspace import Workspace

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply_writes(workspace: Workspace, writes: DataFrame) -> StreamingQuery:
    """Apply incoming puts and deletes to the keyed table. Writes may arrive out of order."""
    table = stores.get_cell_table(workspace)
    return start(workspace, "cells", writes, lambda batch_df, _: table.apply(batch_df))


def rating_totals_table(workspace: Workspace) -> KeyedTable:
    """Return the table holding the rating count and mean rating per movie."""
    schema = "movie_id int, n_ratings bigint, n_unscored bigint, mean_rating double"
    path = workspace.path("keyed", "rating_totals")
    return KeyedTable(workspace.spark, path, schema, ["movie_id"])


def total_ratings(workspace: Workspace, raw: DataFrame) -> list[StreamingQuery]:
    """Upsert aggregates for movies with new ratings, and quarantine invalid ratings."""
    table = rating_totals_table(workspace)
    totals_df = ratings.aggregate_movie_ratings(raw)
    rejected_df = ratings.validate(raw).rejected
    return [
        start(
            workspace,
            "rating_totals",
            totals_df,
            lambda batch_df, _: table.upsert(batch_df),
            "update",
        ),
        start_append_stream(
            workspace,
            "rating_totals_quarantine",
            rejected_df,
            lambda batch_df: batch_df,
        ),
    ]


def site_hours_table(workspace: Workspace) -> AggregateTable:
    """Return the table holding the position report count and latest timestamp per stop and hour."""
    schema = "site_no bigint, report_hour string, n_points bigint, last_createat string"
    aggregations = {"n_points": F.sum, "last_createat": F.max}
    return AggregateTable(
        workspace.spark, workspace.path("keyed", "site_hours"), schema, aggregations
    )


def count_site_hours(workspace: Workspace, reports: DataFrame) -> StreamingQuery:
    """Upsert hourly counts per nearest stop, deduplicating reports however late they arrive.

    Deduplication has no watermark and retains a digest of every report, so state is stored on
    executor disks in RocksDB, backed by the query checkpoint and partitioned by digest.
    """
    valid_df = positions.remove_outliers(reports).filter(
        is_date_time(F.col("createat"))
    )
    digest = F.unhex(F.sha2(F.to_json(F.struct("*")), 256)).alias("digest")
    # Adding 0.0 normalizes negative zero so that equal coordinates hash identically.
    normalized_df = valid_df.withColumns(
        {axis: F.col(axis) + 0.0 for axis in ("lat", "lon")}
    )
    deduplicated_df = normalized_df.select(
        digest, "createat", "lat", "lon"
    ).dropDuplicates(["digest"])
    table = site_hours_table(workspace)
    site_finder = buses.load_site_finder(workspace)

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = site_finder.label(batch_df).select(
            "site_no",
            F.substring("createat", 1, 13).alias("report_hour"),
            F.lit(1).alias("n_points"),
            F.col("createat").alias("last_createat"),
        )
        table.add(counts_df, str(batch_id))

    with starting_with(workspace.spark, _ROCKSDB_STATE_STORE_CONF):
        return start(
            workspace, "site_hours", deduplicated_df.drop("digest"), upsert_counts
        )
