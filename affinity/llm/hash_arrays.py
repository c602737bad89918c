"""Sums keyed by 64-bit hash, aggregated in Spark and stored as sorted, memory-mapped arrays.

The hash space is split into equal shards. Each task pre-aggregates its batch, so even the hottest
key shuffles only one entry per batch and the shards stay roughly balanced.
"""

import glob
import os
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.kernels.arrays import search_sorted, find_run_starts
from affinity.sources.folders import qualify_path

BLOCK_SCHEMA = "shard long, n_keys long, packed binary"
DECIMALS = 6

# The OS limits each process to a few tens of thousands of memory mappings.
_MAP_BATCH_SIZE = 8192
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Shard(NamedTuple):
    """Sorted keys with dictionary codes into ``sums``, which has few distinct rows."""

    keys: np.ndarray
    codes: np.ndarray
    sums: np.ndarray


@dataclass
class HashArrays:
    """A table of ``width`` sums per key, stored as one Arrow file per shard under ``folder``.

    Workers memory-map the files directly if the folder is on a mounted file system. Otherwise,
    Spark first copies them to each executor's local disk.
    """

    folder: str
    n_shards: int
    width: int
    _mapped: dict[int, Shard] = field(default_factory=dict, init=False, repr=False)

    def __reduce__(self):
        return type(self), (self.folder, self.n_shards, self.width)

    @classmethod
    def at(
        cls, spark: SparkSession, folder: str, n_shards: int, width: int
    ) -> "HashArrays":
        """Create an unwritten table. The folder's basename must be unique across tables."""
        return cls(qualify_path(spark, folder), n_shards, width)

    def blocks(self, keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        """Sum a batch of value rows by key and pack them into per-shard ``BLOCK_SCHEMA`` rows."""
        keys, inverse = _approx_unique(keys)
        sums = _sum_by_index(values, inverse)
        rows = [
            {
                "shard": shard_id,
                "n_keys": len(keys[span]),
                "packed": _pack(keys[span], sums[span]),
            }
            for shard_id, span in self._by_shard(keys)
        ]
        return pa.RecordBatch.from_pylist(rows)

    def write(self, blocks: DataFrame) -> None:
        """Aggregate all blocks, round the sums to ``DECIMALS`` places and write the shards."""
        spark = blocks.sparkSession
        shards = blocks.repartition(self.n_shards, "shard").groupBy("shard")
        files = shards.applyInArrow(
            lambda group: self._merge(group), "shard long, content binary"
        )
        # The text format writes the bytes unchanged and goes through Spark's commit protocol.
        files = files.withColumn("content", F.col("content").cast("string"))
        with _eager_shuffle_cleanup(spark):
            files.write.partitionBy("shard").text(self.folder, compression="none")
        if not self._is_mounted:
            spark.sparkContext.addFile(self.folder, recursive=True)

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Return the sums for each key, or zeros if missing. Shards are probed in key order."""
        query_keys, inverse = _approx_unique(keys)
        result = np.zeros((len(query_keys), self.width))
        for shard_id, span in self._by_shard(query_keys):
            shard = self.shard(shard_id)
            found, positions = search_sorted(shard.keys, query_keys[span])
            result[span][found] = shard.sums.take(shard.codes[positions], axis=0)
        return result.take(inverse, axis=0)

    def shard(self, shard_id: int) -> Shard:
        """Return a shard's arrays, memory-mapped on first access instead of loaded in full."""
        if shard_id not in self._mapped:
            if len(self._mapped) >= _MAP_BATCH_SIZE:
                self._mapped.popitem()
            self._mapped[shard_id] = self._map(shard_id)
        return self._mapped[shard_id]

    @property
    def _is_mounted(self) -> bool:
        return urlparse(self.folder).scheme == "file"

    def _by_shard(self, sorted_keys: np.ndarray) -> Iterator[tuple[int, slice]]:
        shard_ids = ((sorted_keys >> 32) * self.n_shards) >> 32
        starts = find_run_starts(shard_ids).tolist()
        for start, stop in zip(starts, [*starts[1:], len(sorted_keys)]):
            yield int(shard_ids[start]), slice(start, stop)

    def _merge(self, blocks: pa.Table) -> pa.Table:
        stops = np.cumsum(blocks["n_keys"]).tolist()
        keys = np.empty(stops[-1], np.uint64)
        sums = np.empty((stops[-1], self.width))
        for start, stop, packed in zip([0, *stops], stops, blocks["packed"]):
            keys[start:stop], sums[start:stop] = _unpack(
                packed.as_py(), stop - start, self.width
            )
        keys, inverse = np.unique(keys, return_inverse=True)
        sums = _sum_by_index(sums, inverse)
        content = _serialize_shard(keys, sums.round(DECIMALS, out=sums))
        return pa.table(
            {"shard": blocks["shard"][:1], "content": pa.array([content], pa.binary())}
        )

    def _map(self, shard_id: int) -> Shard:
        if self._is_mounted:
            root = self.folder.removeprefix("file:")
        else:
            root = SparkFiles.get(os.path.basename(self.folder))
        if not os.path.isdir(root):
            raise FileNotFoundError(f"{self.folder} is not shared with this executor")
        paths = glob.glob(f"{glob.escape(root)}/shard={shard_id}/part-*")
        if not paths:
            return Shard(
                np.empty(0, np.uint64), np.empty(0, np.uint8), np.empty((0, self.width))
            )
        with pa.memory_map(paths[0]) as file:
            keys, encoded = pa.ipc.open_stream(file.read_buffer()).read_next_batch()
        sums = np.ndarray(
            (len(encoded.dictionary), self.width),
            buffer=encoded.dictionary.buffers()[1],
        )
        return Shard(keys.to_numpy(), encoded.indices.to_numpy(), sums)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Remove shuffle files as soon as a write finishes, without waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def _approx_unique(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return deduplicated keys, sorted by their high bits, and the inverse indices.

    Replacing each key's low bits with its index allows a plain sort, which is much faster than an
    argsort. In rare cases, duplicates may remain.
    """
    index_bits = len(keys).bit_length()
    order = np.sort(
        keys >> index_bits << index_bits | np.arange(len(keys), dtype=np.uint64)
    )
    order = (order & np.uint64((1 << index_bits) - 1)).view(np.int64)
    sorted_keys = keys[order]
    inverse = np.empty_like(order)
    is_run_start = np.append(True, sorted_keys[1:] != sorted_keys[:-1])[: len(keys)]
    inverse[order] = np.cumsum(is_run_start) - 1
    return sorted_keys[is_run_start], inverse


def _sum_by_index(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return np.column_stack([np.bincount(indices, column) for column in values.T])


def _pack(keys: np.ndarray, sums: np.ndarray) -> bytes:
    """Compress a block, delta-encoding and byte-shuffling the sorted keys to group zero bytes."""
    deltas = np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8)
    return pa.compress(deltas.T.tobytes() + sums.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, n_keys: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    content = np.frombuffer(
        pa.decompress(packed, 8 * n_keys * (1 + width), "zstd"), np.uint8
    )
    deltas = content[: 8 * n_keys].reshape(8, -1).T.copy().view(np.uint64)
    return np.cumsum(deltas), content[8 * n_keys :].view(np.float64).reshape(-1, width)


def _serialize_shard(keys: np.ndarray, sums: np.ndarray) -> bytes:
    rows = pa.Array.from_buffers(
        pa.binary(sums[0].nbytes), len(sums), [None, pa.py_buffer(sums)]
    )
    encoded = rows.dictionary_encode()
    codes = encoded.indices.to_numpy().astype(
        np.min_scalar_type(len(encoded.dictionary))
    )
    encoded = pa.DictionaryArray.from_arrays(codes, encoded.dictionary)
    batch = pa.record_batch([keys, encoded], ["key", "sums"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write(batch)
    return sink.getvalue().to_pybytes()
