"""Cluster runtime utilities: shared storage, checkpointing, parallelism and tuning settings."""

import gc
import pickle
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Limit:
    """A size threshold that a session can override with ``spark.affinity.<name>``.

    Limits control task sizing and the choice of execution strategy; they never drop rows.
    """

    name: str
    default: int

    @property
    def key(self) -> str:
        return f"spark.affinity.{self.name}"

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


class CountedFrame(NamedTuple):
    """A materialized DataFrame and its row count."""

    rows: DataFrame
    n_rows: int


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="affinity-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def get_mounted_checkpoint_dir(spark: SparkSession) -> Path | None:
    """Return the session's checkpoint directory as a local path, or None for non-file URIs."""
    get_checkpoint_dir(spark)
    scheme, _, path = spark.sparkContext.getCheckpointDir().partition(":")
    return Path(path) if scheme == "file" else None


@contextmanager
def scratch_folder(parent: Path, prefix: str) -> Iterator[Path]:
    """Create a temporary directory under ``parent`` and remove it on exit."""
    temp_dir = parent / f"{prefix}-{uuid.uuid4().hex}"
    temp_dir.mkdir(parents=True)
    try:
        yield temp_dir
    finally:
        shutil.rmtree(temp_dir, ignore_errors=True)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Row]:
    """Checkpoint ``rows`` and compute numeric aggregates in the same pass (0 for empty input)."""
    observation_name = uuid.uuid4().hex
    observed_df = rows.observe(observation_name, *aggregates.values())
    checkpointed_df = materialize(observed_df)
    # An Observation would wait for an event that a busy cluster may drop, and would leave the
    # session unserializable for MLlib models. The completed query exposes the same metrics.
    observed_metrics = (
        observed_df._jdf.queryExecution().observedMetrics().get(observation_name)
    )
    if observed_metrics.isDefined():
        values = map(observed_metrics.get().get, range(len(aggregates)))
    else:
        values = checkpointed_df.agg(*aggregates.values()).first()
    return checkpointed_df, Row(
        **{name: value or 0 for name, value in zip(aggregates, values)}
    )


def materialize_counting(rows: DataFrame) -> CountedFrame:
    """Checkpoint ``rows`` and return the result with its row count."""
    checkpointed_df, (n_rows,) = materialize_with_metrics(rows, n_rows=F.count("*"))
    return CountedFrame(checkpointed_df, n_rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across training iterations, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def release_unused(spark: SparkSession) -> None:
    """Trigger GC so Spark can free shuffle files and cached blocks of unreferenced DataFrames.

    Spark cleans these up only after driver garbage collection, which rarely runs on an idle driver.
    """
    gc.collect()
    spark._jvm.System.gc()


def parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def count_input_splits(df: DataFrame) -> int:
    """Return the number of input partitions in a scan."""
    return df.rdd.getNumPartitions()


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan evenly across cores before expensive per-row work.

    A small scan may have even fewer Parquet row groups than splits. Large scans are unchanged.
    """
    n_cores = parallelism(df.sparkSession)
    return df.repartition(n_cores) if count_input_splits(df) <= 2 * n_cores else df


def collect_if_within_limit(rows: DataFrame, limit: int) -> list[Row] | None:
    """Collect all rows, or return None if over ``limit``. Fetches at most ``limit + 1`` rows."""
    collected_rows = rows.limit(limit + 1).collect()
    return collected_rows if len(collected_rows) <= limit else None


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string (``name type, ...``) to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as model centroids or a report."""
    pa_schema = arrow_schema(schema)
    records = [dict(zip(pa_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa_schema))


def broadcast_value(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a value of bounded size, using cloudpickle to include its class definitions."""
    payload = cloudpickle.dumps(value)

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (payload,)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int = 4
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
