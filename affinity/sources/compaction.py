"""Small-file compaction for partitioned Parquet output."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.operators.joins import compute_salt
from affinity.runtime import (
    Limit,
    collect_if_within_limit,
    get_checkpoint_dir,
    create_small_dataframe,
)
from affinity.sources.folders import generate_run_id, get_size_bytes

TARGET_FILE_BYTES = Limit("compaction.fileBytes", 256_000_000)
MAX_PARTITIONS = 1_000_000

_SAMPLE_ROWS = 200_000


def write_compacted(
    df: DataFrame, partition_by: str, output_dir: str, input_bytes: int
) -> int:
    """Write ``df`` to a new directory in files near the target size, and return the row count.

    Each partition's file count scales with its size, with one write task per file.
    ``input_bytes`` is the total size of the source files.
    """
    spark = df.sparkSession
    row_counts = collect_if_within_limit(
        df.groupBy(partition_by).count(), MAX_PARTITIONS
    )
    if row_counts is None:
        raise ValueError(f"{partition_by} has too many values to partition a folder by")
    row_counts = dict(row_counts)
    n_rows = sum(row_counts.values())
    target_bytes = TARGET_FILE_BYTES.of(spark)
    row_bytes = (
        _estimate_row_bytes(df, partition_by, n_rows)
        if input_bytes > target_bytes
        else 0
    )
    n_files = [
        max(1, math.ceil(count * row_bytes / target_bytes))
        for count in row_counts.values()
    ]

    schema = (
        f"{partition_by} {dict(df.dtypes)[partition_by]}, n_files int, first_file int"
    )
    layout_df = create_small_dataframe(
        spark, zip(row_counts, n_files, accumulate(n_files, initial=0)), schema
    )
    assigned_df = df.join(F.broadcast(layout_df), partition_by)
    assigned_df = assigned_df.withColumn(
        "file", F.col("first_file") + compute_salt(df, F.col("n_files"))
    )
    repartitioned_df = assigned_df.repartitionById(max(sum(n_files), 1), "file").select(
        *df.columns
    )
    repartitioned_df.write.partitionBy(partition_by).parquet(output_dir)
    return n_rows


def _estimate_row_bytes(df: DataFrame, partition_by: str, n_rows: int) -> float:
    """Estimate bytes per row by writing a sample, as small files predict compacted size poorly."""
    spark = df.sparkSession
    sample_dir = f"{get_checkpoint_dir(spark)}/affinity/{generate_run_id()}"
    sample_df = df.sample(min(1.0, _SAMPLE_ROWS / max(n_rows, 1)), seed=0).repartition(
        1
    )
    sample_df.sortWithinPartitions(partition_by).drop(partition_by).write.parquet(
        sample_dir
    )
    return get_size_bytes(spark, sample_dir) / max(
        spark.read.parquet(sample_dir).count(), 1
    )
