"""Ranking and row indexing without sorting a whole table or a skewed group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affinity.functions.numbers import double_array, integer_array
from affinity.runtime import materialize

# monotonically_increasing_id stores the row index within a partition in this many low bits.
_ROW_INDEX_BITS = 33


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows per group, with a 1-based rank in ``rank_col``.

    Spark also applies the limit before the shuffle, so a task sends at most ``k`` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= k)


def row_index_in_partition() -> Column:
    """Return the 0-based row index within a partition. Materialize the rows before relying on it."""
    return F.monotonically_increasing_id().bitwiseAND((1 << _ROW_INDEX_BITS) - 1)


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add a global 0-based row index in the given sort order.

    Rows are range-partitioned and sorted, and only the partition sizes are collected. The sorted
    rows are materialized first so that indexes stay stable after executor loss. Ties are broken by
    input partition id, which prevents duplicate sort keys from skewing a single partition.
    """
    position_columns = {
        "_range": F.spark_partition_id(),
        index_col: row_index_in_partition(),
    }
    sorted_df = materialize(
        df.orderBy(*order_by, F.spark_partition_id()).withColumns(position_columns)
    )
    partition_sizes = dict(sorted_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    global_index = F.get(integer_array(offsets), F.col("_range")) + F.col(index_col)
    return sorted_df.withColumn(index_col, global_index).drop("_range")


def compute_quantile_boundaries(
    df: DataFrame, columns: Sequence[str], n_buckets: int
) -> list[Column]:
    """Return a boundary array per column, defining about ``n_buckets`` equal-frequency buckets."""
    probabilities = double_array(i / n_buckets for i in range(1, n_buckets + 1))
    quantiles = (
        F.percentile_approx(name, probabilities, 20 * n_buckets) for name in columns
    )
    return [
        double_array(sorted(set(boundaries or [])))
        for boundaries in df.agg(*quantiles).collect()[0]
    ]


def bucket_index(value: Column, boundaries: Column) -> Column:
    """Return the number of boundaries strictly less than ``value``."""
    return F.size(F.filter(boundaries, lambda boundary: boundary < value))
