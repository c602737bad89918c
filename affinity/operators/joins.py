"""Joining a large table to a lookup table whose size is not known in advance."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from affinity.runtime import Limit, materialize, materialize_with_metrics, parallelism

BROADCAST_BYTES = Limit("join.broadcastBytes", 64 << 20)
ROWS_PER_SALT = Limit("join.rowsPerSalt", 5_000_000)

_TASK_ID_RANGE = 1 << 30
_HASH_TABLE_BYTES_PER_TASK = 64 << 20


class LookupTable:
    """A table with few rows per join key, materialized and sized once for reuse across joins.

    If it is small it is broadcast, and the other side is not shuffled. Otherwise it uses a shuffle
    join in which the other side's hot keys are salted.
    """

    def __init__(self, table: DataFrame, *keys: str, n_bytes: int | None = None):
        """Pass ``n_bytes`` for an already materialized table to skip materializing and sizing it."""
        if n_bytes is None:
            table, (n_bytes,) = materialize_with_metrics(
                table, n_bytes=estimate_total_bytes(table)
            )
        self.table, self.n_bytes = table, n_bytes
        self.keys = list(keys)
        self.fits_broadcast = n_bytes <= BROADCAST_BYTES.of(table.sparkSession)

    def attach(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup table; ``how`` is inner, left, left_semi or left_anti."""
        if self.fits_broadcast:
            return df.join(F.broadcast(self.table), self.keys, how)
        return salted_join(df, self.table, self.keys, how)

    def attach_to_wide(self, df: DataFrame) -> DataFrame:
        """Inner join a ``df`` whose consecutive rows repeat large values, such as a join's output.

        A shuffle hash join avoids sorting the rows, so they never spill. Using as few partitions
        as can hold the lookup table keeps runs of repeated values long for shuffle compression.
        """
        return salted_join(df, self.table, self.keys, "inner", self._n_holders())

    def attach_to_exploded(self, df: DataFrame, array_key: str) -> DataFrame:
        """Explode the ``array_key`` column of ``df`` and left join to the lookup table.

        Rows are shuffled before the explode by the other join keys, which must not be skewed.
        """
        other_keys = [name for name in self.keys if name != array_key]
        n_partitions = self._n_holders()
        # Keys of different types can compare equal but hash differently.
        if (
            self.fits_broadcast
            or df.select(other_keys).dtypes != self.table.select(other_keys).dtypes
        ):
            return self.attach(df.withColumn(array_key, F.explode(array_key)), "left")
        left, right = (
            _repartition_by_keys(side, other_keys, n_partitions)
            for side in (df, self.table)
        )
        left = left.withColumn(array_key, F.explode(array_key))
        return left.join(
            right.hint("shuffle_hash"), [*self.keys, "_task"], "left"
        ).drop("_task")

    def _n_holders(self) -> int:
        min_partitions = math.ceil(self.n_bytes / _HASH_TABLE_BYTES_PER_TASK)
        return max(parallelism(self.table.sparkSession), min_partitions)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    n_partitions: int | None = None,
) -> DataFrame:
    """Shuffle join ``df`` to ``table``, salting each hot key in proportion to its row count.

    With ``n_partitions``, use a shuffle hash join of that width with ``table`` as the build side.
    """
    keys = list(keys)
    required_salts = F.ceil(F.count("*") / ROWS_PER_SALT.of(df.sparkSession)).cast(
        "int"
    )
    # Each hot key fills at least one task, so there are fewer hot keys than join tasks.
    hot_keys = (
        df.groupBy(*keys)
        .agg(required_salts.alias("_salts"))
        .filter(F.col("_salts") > 1)
    )
    hot_keys = F.broadcast(materialize(hot_keys))
    n_salts = F.coalesce("_salts", F.lit(1))
    # Rows with a null join key never match, so they can go to any partition.
    has_null_key = F.greatest(F.lit(False), *(F.col(key).isNull() for key in keys))
    row_salt = compute_salt(df, F.when(has_null_key, _TASK_ID_RANGE).otherwise(n_salts))
    left = df.join(hot_keys, keys, "left").withColumn("_salt", row_salt)
    right = table.join(hot_keys, keys, "left")
    right = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    left, right, salted_keys = (
        left.drop("_salts"),
        right.drop("_salts"),
        [*keys, "_salt"],
    )
    # Keys of different types can compare equal but hash differently.
    if n_partitions is None or left.select(keys).dtypes != right.select(keys).dtypes:
        return left.join(right, salted_keys, how).drop("_salt")
    left, right = (
        _repartition_by_keys(side, salted_keys, n_partitions) for side in (left, right)
    )
    return left.join(right.hint("shuffle_hash"), [*salted_keys, "_task"], how).drop(
        "_salt", "_task"
    )


def _repartition_by_keys(
    df: DataFrame, keys: Sequence[str], n_partitions: int
) -> DataFrame:
    partition_id = F.pmod(F.xxhash64(*keys), n_partitions).cast("int")
    return df.withColumn("_task", partition_id).repartitionById(n_partitions, "_task")


def compute_salt(df: DataFrame, n_salts: Column) -> Column:
    """Return a salt in ``[0, n_salts)`` for each row, deterministic across task retries.

    The hash includes the input partition id so that large numbers of duplicate rows are spread too.
    """
    atomic_columns = [f.name for f in df.schema if isinstance(f.dataType, AtomicType)]
    return F.pmod(F.xxhash64(F.spark_partition_id(), *atomic_columns), n_salts).cast(
        "int"
    )


def estimate_total_bytes(table: DataFrame, condition: Column | None = None) -> Column:
    """Return an aggregate estimating the in-memory size of all rows, or those meeting ``condition``."""
    n_bytes = sum(
        _estimate_value_bytes(F.col(f.name), f.dataType) for f in table.schema
    )
    return F.sum(n_bytes if condition is None else F.when(condition, n_bytes))


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return F.coalesce(F.octet_length(value), F.lit(0)) + 16
    if isinstance(data_type, StructType):
        return (
            sum(_estimate_value_bytes(value[f.name], f.dataType) for f in data_type)
            + 16
        )
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return F.coalesce(F.array_size(value), F.lit(0)) * 8 + 24
    if isinstance(data_type, ArrayType):
        element_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
        return F.coalesce(element_bytes, F.lit(0)) + 24
    return F.lit(8)
