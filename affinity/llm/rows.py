"""Shared helpers for the corpus operators: row keys and batched Python UDFs over full texts."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.kernels.arrays import chunk_by_cost
from affinity.runtime import arrow_schema


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key() -> Column:
    """Return a non-null join key that distinguishes documents even when their ids collide."""
    return F.struct("doc_id", F.xxhash64("text").alias("digest"))


def keyed(docs: DataFrame, key: Column) -> DataFrame:
    """Select ``key`` and nest the input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(key.alias("key"), F.struct("*").alias("row"))


def iter_text_batches(texts: pa.Array, batch_bytes: int) -> Iterator[list[bytes]]:
    """Yield full texts in order, in batches exceeding ``batch_bytes`` by at most the last text."""
    for indices in chunk_by_cost(
        np.asarray(pc.binary_length(texts), np.int64) + 1, batch_bytes
    ):
        yield texts.slice(indices[0], len(indices)).to_pylist()


def map_texts(
    batch_fn: Callable[[list[bytes]], Sequence],
    text: Column,
    result_type: str,
    batch_bytes: int = 1 << 20,
) -> Column:
    """Apply ``batch_fn`` to small batches of UTF-8 texts, producing one value per text."""
    arrow_type = arrow_schema(f"value {result_type}").field(0).type

    @F.arrow_udf(result_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        batches = iter_text_batches(texts, batch_bytes)
        results = [pa.array(batch_fn(batch), arrow_type) for batch in batches]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return apply_in_batches(text.cast("binary"))
