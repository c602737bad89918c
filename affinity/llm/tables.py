"""Readers for the corpus tables in a data directory, and fold assignment for holdout splits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.runtime import parallelism
from affinity.sources.folders import get_size_bytes
from affinity.sources.inputs import input_path

_SMALL_BYTES_PER_CORE = 16 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, inferring its schema from the files."""
    return spark.read.parquet(input_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning a small table with few files to use all cores."""
    docs = read_table(spark, data_dir, "documents")
    n_cores = parallelism(spark)
    if len(docs.inputFiles()) >= n_cores:
        return docs
    n_bytes = get_size_bytes(spark, input_path(data_dir, "documents"))
    return (
        docs.repartition(n_cores) if n_bytes < n_cores * _SMALL_BYTES_PER_CORE else docs
    )


def is_in_fold(fold: int, of: int) -> Column:
    """Check if the CRC-32 of the ``doc_id`` string modulo ``of`` is ``fold``; false for null ids."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % of).eqNullSafe(fold)
