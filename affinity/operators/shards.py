"""Co-partitioning of query rows with the candidate shards they are compared against.

A *shard* is a partition of the candidates small enough for one task. A *probe* is a subject (query
row) routed to one shard. The search operators choose which probes to send; this module runs them.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from itertools import accumulate, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.functions.numbers import grade, integer_array
from affinity.operators.ranking import top_k_per_group
from affinity.runtime import Limit, arrow_schema, parallelism, create_small_dataframe

ROWS_PER_SHARD = Limit("search.rowsPerShard", 200_000)
PROBES_PER_TASK = Limit("search.probesPerTask", 100_000)
MAX_RESULTS_PER_BATCH = Limit("search.resultsAtOnce", 100_000)

# Growth factor for the maximum number of shards probed per subject in each search round.
WAVE_GROWTH = 8
# Below this many probes, replicating and reindexing a shard costs more than it saves.
_MIN_WORK_PER_TASK = 16

Kernel = Callable[[pa.Table, Any], pa.Table]


def scan_shards(
    probes: DataFrame,
    shards: DataFrame,
    kernel: Kernel,
    schema: str,
    load: Mapping[int, int] | None = None,
    k: int = 1,
    prepare: Callable[[Iterator[pa.RecordBatch]], Any] | None = None,
    worth_a_copy: int = 0,
) -> DataFrame:
    """Call ``kernel(probes, shard)`` for each shard that has probes.

    Both DataFrames need a zero-based ``shard`` column, and probes also need an ``id``. ``load`` is
    the probe count per shard, computed if omitted. To handle skew, hot shards are replicated across
    as many tasks as their probes need. Each task keeps its shard in memory and streams probes
    through the kernel in batches, sized inversely to ``k``, the number of output rows per probe.
    The kernel receives the shard as an Arrow table, or the result of calling ``prepare`` on it once
    per task. ``worth_a_copy`` is the minimum probe count that justifies another replica, unless
    cores would otherwise be idle.
    """
    spark = probes.sparkSession
    if load is None:
        load = dict(probes.groupBy("shard").count().collect())
    total_probes = sum(load.values())
    if total_probes == 0:
        return create_small_dataframe(spark, [], schema)
    probes_per_core = max(
        _MIN_WORK_PER_TASK, math.ceil(total_probes / parallelism(spark))
    )
    probes_per_task = min(probes_per_core, max(PROBES_PER_TASK.of(spark), worth_a_copy))
    load_ratios = (
        load.get(shard, 0) / probes_per_task for shard in range(max(load) + 1)
    )
    tasks_per_shard = [max(1, round(ratio)) if ratio else 0 for ratio in load_ratios]

    n_tasks = F.get(integer_array(tasks_per_shard), F.col("shard"))
    first_task = F.get(
        integer_array(accumulate(tasks_per_shard, initial=0)), F.col("shard")
    )
    probes = probes.withColumn("task", first_task + F.pmod(F.xxhash64("id"), n_tasks))
    replica_tasks = F.explode(F.sequence(first_task, first_task + n_tasks - 1))
    shards = shards.filter(n_tasks > 0).withColumn("task", replica_tasks)

    def pack_as_struct(df: DataFrame, name: str) -> DataFrame:
        fields = F.struct(*df.drop("shard", "task").columns)
        return df.select(F.col("task").cast("int").alias("task"), fields.alias(name))

    union_df = pack_as_struct(shards, "member").unionByName(
        pack_as_struct(probes, "probe"), allowMissingColumns=True
    )
    union_df = union_df.repartitionById(
        sum(tasks_per_shard), "task"
    ).sortWithinPartitions(F.isnull("member"))
    batch_size = math.ceil(MAX_RESULTS_PER_BATCH.of(spark) / max(k, 1))
    output_cols = arrow_schema(schema).names

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for row_type, group in groupby(_unpack_batches(batches), key=itemgetter(0)):
            group_batches = map(itemgetter(1), group)
            if row_type == "member":
                shard = (prepare or pa.Table.from_batches)(group_batches)
            elif shard is not None:
                for probe_batch in _rebatch(group_batches, batch_size):
                    yield from kernel(probe_batch, shard).select(
                        output_cols
                    ).to_batches()

    return union_df.mapInArrow(scan_partition, schema)


def _unpack_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield ``(row_type, unpacked_batch)`` pairs. Member rows must precede probe rows."""
    for batch in batches:
        n_members = batch["probe"].null_count
        for row_type, rows in (
            ("member", batch[:n_members]),
            ("probe", batch[n_members:]),
        ):
            if len(rows):
                yield row_type, pa.RecordBatch.from_struct_array(rows[row_type])


def _rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of at most ``size`` rows."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= size:
            table = pa.Table.from_batches(buffer)
            yield table[:size]
            buffer = table[size:].to_batches()
    if sum(map(len, buffer)):
        yield pa.Table.from_batches(buffer)


def pair_schema(subjects: DataFrame, candidates: DataFrame) -> str:
    """Return the DDL schema for the two id columns of a search result."""
    subject_type, candidate_type = (
        dict(df.dtypes)["id"] for df in (subjects, candidates)
    )
    return f"subject_id {subject_type}, candidate_id {candidate_type}"


def ranked_schema(subjects: DataFrame, candidates: DataFrame) -> str:
    """Return the DDL schema for ranked search results."""
    return f"{pair_schema(subjects, candidates)}, score double, rank int"


def merge_top_k(results: DataFrame, k: int, decimals: int) -> DataFrame:
    """Merge per-shard results into the top ``k`` pairs for each subject."""
    sort_cols = [grade(F.col("score"), decimals).desc(), "candidate_id"]
    return top_k_per_group(results.drop("rank"), ["subject_id"], sort_cols, k, "rank")


def get_top_k_thresholds(
    results: DataFrame, k: int, decimals: int, slack: int = 0
) -> DataFrame:
    """Return the threshold a new candidate must beat for each subject ``id`` with ``k`` pairs.

    The quantized score ``floor`` and tie-breaker ``last_id`` come from the pair ranked ``k - slack``.
    """
    if slack:
        results = results.join(
            results.filter(F.col("rank") == k), "subject_id", "left_semi"
        )
    return results.filter(F.col("rank") == k - slack).select(
        F.col("subject_id").alias("id"),
        grade(F.col("score"), decimals).alias("floor"),
        F.col("candidate_id").alias("last_id"),
    )
