"""Helpers for reading Parquet file streams and running streaming queries."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from affinity.runtime import count_input_splits, parallelism
from affinity.sources.inputs import SCHEMAS
from affinity.sources.keyed import needs_compaction
from affinity.sources.tables import FolderTable
from affinity.workspace import Workspace

# Processing-time trigger interval, e.g. "1 minute". If unset, queries process available data and stop.
TRIGGER_SETTING = "spark.affinity.stream.interval"

StreamingQueries = StreamingQuery | list[StreamingQuery]


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the input table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def start(
    workspace: Workspace,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume the streaming query ``name``, checkpointing under the base directory.

    An incomplete micro-batch is replayed on restart, so ``process_batch`` must be idempotent.
    """
    interval = workspace.spark.conf.get(TRIGGER_SETTING, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", workspace.path("streams", name))
        .trigger(**trigger)
        .start()
    )


def start_append_stream(
    workspace: Workspace,
    role: str,
    stream_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    """Append each transformed micro-batch to a table exactly once, tagged with ``batch_no``."""
    table = workspace.table(role)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Compact only on a new batch ID, which guarantees the previous batch will not be replayed.
        should_compact = isinstance(table, FolderTable) and needs_compaction(table)
        if should_compact and not table.versions.has_part(f"batch_no-{batch_id}"):
            table.fold()
        output_df = transform(batch_df).withColumn("batch_no", F.lit(str(batch_id)))
        table.load_slice(output_df, "batch_no", str(batch_id))

    return start(workspace, role, stream_df, append_batch)


def await_termination(started_queries: StreamingQueries) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = queries = (
        started_queries if isinstance(started_queries, list) else [started_queries]
    )
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


@contextmanager
def starting_with(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings while starting a streaming query.

    A query copies the session config at startup, so the overrides are only needed until then.
    """
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def replay(
    workspace: Workspace,
    table_name: str,
    start_stream: Callable[[Workspace, DataFrame], StreamingQueries],
    n_batches: int = 3,
) -> None:
    """Replay a stored input table as a stream of micro-batches and wait for completion."""
    spark = workspace.spark
    input_df = workspace.read(table_name)
    staging_dir = workspace.path("feeds", table_name)
    n_files = max(1, count_input_splits(input_df))
    input_df.repartition(n_batches * n_files).write.parquet(staging_dir)
    # State cannot be repartitioned after startup, so derive the partition count from the input size.
    n_partitions = str(max(n_files, parallelism(spark)))
    with starting_with(
        spark, {"spark.sql.shuffle.partitions": n_partitions, TRIGGER_SETTING: ""}
    ):
        queries = start_stream(
            workspace,
            read_file_stream(spark, staging_dir, table_name, files_per_batch=n_files),
        )
    await_termination(queries)
