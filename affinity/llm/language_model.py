"""An interpolated, modified Kneser-Ney n-gram model (Chen and Goodman, 1998), for perplexity.

Training runs one Spark pass per order, highest first, and writes unpruned counts to sorted hash
arrays. Lower orders use continuation counts, the number of *distinct* higher-order n-grams. Each of
the ``c`` occurrences of a higher-order n-gram contributes ``1 / c``, so these are plain sums too.
Only hashes are shuffled, and a frequent word's successors are never collected in a single task.

Text is split on ASCII whitespace, A to Z are lowercased, and an end-of-text token is appended.
N-grams are identified by a 64-bit hash.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.kernels.arrays import expand_ranges
from affinity.llm.hash_arrays import BLOCK_SCHEMA, DECIMALS, HashArrays
from affinity.llm.parameters import load_parameters, save_parameters
from affinity.llm.rows import map_texts, iter_text_batches, text_or_empty
from affinity.runtime import Limit, parallelism, get_checkpoint_dir
from affinity.sources.folders import generate_run_id

TEXT_BYTES_PER_SHARD = Limit("lm.textBytesPerShard", 12 << 20)

_BATCH_BYTES = 4 << 20
# Hashes of the start and end tokens; the values are arbitrary.
_START = np.uint64(0x243F6A8885A308D3)
_END = np.uint64(0x13198A2E03707344)
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)
_SCORES_TYPE = (
    "struct<n_tokens: long, n_known: long, unigram_score: double, score: double>"
)

# Column indices of the per-n-gram sums: raw count, Kneser-Ney count and, as a context, the total
# count and total discount of its successors. The highest order only needs the raw count.
_SEEN, _COUNT, _TOTAL, _RESERVED = range(4)


class NgramOrder(NamedTuple):
    """The n-gram table for one order, with the discounts for counts of 0, 1, 2 and 3+."""

    table: HashArrays
    discounts: np.ndarray

    def counts(self, sums: np.ndarray) -> np.ndarray:
        return sums[:, min(_COUNT, self.table.width - 1)]

    def discount(self, counts: np.ndarray) -> np.ndarray:
        return self.discounts[np.minimum(counts, 3).round().astype(np.intp)]


class NgramStats(NamedTuple):
    """Total raw count, total Kneser-Ney count and counts of counts for one order."""

    n_seen: float = 0
    total: float = 0
    once: float = 0
    twice: float = 0
    thrice: float = 0
    four_times: float = 0
    more_often: float = 0

    @property
    def by_discount(self) -> np.ndarray:
        """The number of n-grams in each discount bucket, aligned with ``discounts``."""
        return np.array(
            [0, self.once, self.twice, self.thrice + self.four_times + self.more_often]
        )

    def discounts(self) -> np.ndarray:
        """Estimate the discounts, using defaults where sparse data gives no valid estimate."""
        count_freqs = (self.once, self.twice, self.thrice, self.four_times)
        discounts = [0.0, *_DEFAULT_DISCOUNTS]
        if all(count_freqs):
            scale = self.once / (self.once + 2 * self.twice)
            for count in (1, 2, 3):
                estimate = (
                    count
                    - (count + 1) * scale * count_freqs[count] / count_freqs[count - 1]
                )
                if round(estimate, DECIMALS) > 0:
                    discounts[count] = round(estimate, DECIMALS)
        return np.array(discounts)


class Tokens(NamedTuple):
    """A batch of texts as a flat array of token hashes, each text left-padded with start tokens.

    ``places`` holds the positions of the non-padding tokens, and ``owners`` their text indices.
    """

    hashes: np.ndarray
    places: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], order: int) -> "Tokens":
        word_hashes, n_words = _hash_words(texts)
        text_indices = np.repeat(np.arange(len(texts)), n_words + 1)
        positions = np.arange(len(text_indices)) + (text_indices + 1) * (order - 1)
        hashes = np.full(positions[-1] + 1, _START)
        hashes[positions] = np.insert(word_hashes, np.cumsum(n_words), _END)
        return cls(hashes, positions, text_indices)

    def grams(self, length: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each position."""
        keys = self.hashes
        for _ in range(length - 1):
            keys = _mix64(np.roll(keys, 1)) + self.hashes
        return keys


@dataclass(frozen=True)
class LanguageModel:
    """A trained n-gram model: ``orders`` from unigrams up, and unigram statistics in ``words``."""

    orders: tuple[NgramOrder, ...]
    words: NgramStats

    @classmethod
    def train(
        cls, docs: DataFrame, order: int = 3, folder: str | None = None
    ) -> "LanguageModel":
        """Train on the full ``text`` of every row and save the model to ``folder``.

        Defaults to a new folder under the checkpoint directory. Null text is treated as empty and
        contributes only an end token. Duplicate rows are each counted.
        """
        if order < 1:
            raise ValueError("the order must be at least 1")
        spark = docs.sparkSession
        texts = docs.select(text_or_empty().cast("binary").alias("text"))
        n_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
        n_shards = max(
            parallelism(spark), math.ceil(n_bytes / TEXT_BYTES_PER_SHARD.of(spark))
        )
        run_id = generate_run_id()
        folder = (
            folder or f"{get_checkpoint_dir(spark)}/affinity/language_models/{run_id}"
        )
        higher_order, metadata = None, []
        for length in range(order, 0, -1):
            name = f"{run_id}_{length}grams"
            width = 4 if higher_order else 1
            table = HashArrays.at(spark, f"{folder}/{name}", n_shards, width)
            table.write(_count(texts, table, order, length, higher_order))
            stats = _compute_ngram_stats(spark, table)
            higher_order = NgramOrder(table, stats.discounts())
            metadata.insert(
                0, {"name": name, "shape": (n_shards, width), "census": stats}
            )
        save_parameters(spark, f"{folder}/summary", orders=metadata)
        return cls.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load a trained model from ``folder``, reading only its summary metadata."""
        metadata = load_parameters(spark, f"{folder}/summary")["orders"]
        stats = [NgramStats(*entry["census"]) for entry in metadata]
        tables = (
            HashArrays.at(spark, f"{folder}/{e['name']}", *e["shape"]) for e in metadata
        )
        return cls(
            tuple(map(NgramOrder, tables, map(NgramStats.discounts, stats))), stats[0]
        )

    @property
    def n_tokens(self) -> int:
        """The number of training tokens."""
        return round(self.words.n_seen)

    @property
    def vocabulary_size(self) -> int:
        """The number of distinct training tokens, excluding the single out-of-vocabulary token."""
        return round(self.words.by_discount.sum())

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` (log10 probability) and ``perplexity`` for each full text.

        ``n_known`` is how many of the ``n_tokens`` are in the vocabulary, and ``unigram_score`` is
        a unigram baseline with add-one-half smoothing. Null or blank text is scored as a single end
        token. Null ids and duplicate rows are scored normally, and other columns are ignored. A
        model trained on no rows has only the out-of-vocabulary token, so every text scores 0.
        """
        scores = map_texts(
            self._score_texts, text_or_empty(), _SCORES_TYPE, _BATCH_BYTES
        )
        scored = docs.select("doc_id", scores.alias("scores")).select(
            "doc_id", "scores.*"
        )
        return scored.withColumn(
            "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
        )

    def _score_texts(self, texts: list[bytes]) -> list[tuple]:
        tokens = Tokens.of(texts, len(self.orders))
        n_outcomes = self.vocabulary_size + 1
        probs = np.full(len(tokens.places), 1 / n_outcomes)
        total = self.words.total
        backoff_mass = self.words.by_discount @ self.orders[0].discounts
        for length, order in enumerate(self.orders, 1):
            sums = order.table.lookup(tokens.grams(length))
            counts = order.counts(sums)[tokens.places]
            numerator = counts - order.discount(counts) + backoff_mass * probs
            # For an unseen context, back off to the lower-order probability.
            np.divide(numerator, total, out=probs, where=total > 0)
            if length == 1:
                unigram_counts = sums[tokens.places, _SEEN]
            if length < len(self.orders):
                total, backoff_mass = (
                    sums[tokens.places - 1, k] for k in (_TOTAL, _RESERVED)
                )
        unigram_probs = (unigram_counts + 0.5) / (self.n_tokens + 0.5 * n_outcomes)
        per_text = (
            np.bincount(tokens.owners),
            np.bincount(tokens.owners[unigram_counts > 0], minlength=len(texts)),
            np.bincount(tokens.owners, np.log10(unigram_probs)),
            np.bincount(tokens.owners, np.log10(probs)),
        )
        return list(zip(*(column.tolist() for column in per_text)))


def _hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash, summed over its 8-byte chunks, and each text's word count."""
    joined = b" ".join([*texts, b" " * 8]).lower()
    codes = np.frombuffer(joined, np.uint8)
    in_word = (codes != ord(" ")) & ((codes < ord("\t")) | (codes > ord("\r")))
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    word_idx, chunk_idx = expand_ranges(np.zeros_like(starts), (ends - starts + 7) >> 3)
    offsets = starts[word_idx] + 8 * chunk_idx
    bytes_left = (ends[word_idx] - offsets).view(np.uint64)
    chunks = np.ndarray(len(joined) - 7, "<u8", joined, strides=1)[offsets]
    chunks <<= 64 - 8 * np.minimum(bytes_left, 8)
    hashes = np.add.reduceat(
        _mix64(chunks ^ _mix64(bytes_left)), np.flatnonzero(chunk_idx == 0)
    )
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0)


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to ``values`` in place."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(factor)
    values ^= values >> 31
    return values


def _count(
    texts: DataFrame,
    table: HashArrays,
    order: int,
    length: int,
    higher_order: NgramOrder | None,
) -> DataFrame:
    """Compute partial sums for n-grams of the given length, as blocks of ``table``."""

    def compute_partial_sums(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        keys = tokens.grams(length)
        positions = tokens.places
        if higher_order is None:
            return keys[positions], np.ones((len(positions), 1))
        higher_sums = higher_order.table.lookup(tokens.grams(length + 1)[positions])
        counts = higher_order.counts(higher_sums)
        raw_counts = higher_sums[:, _SEEN]
        sums = np.zeros((4, len(keys)))
        sums[_SEEN, positions] = 1
        sums[_COUNT, positions] = 1 / raw_counts
        sums[_TOTAL, positions - 1] = counts / raw_counts
        sums[_RESERVED, positions - 1] = higher_order.discount(counts) / raw_counts
        is_nonzero = sums[_SEEN] + sums[_TOTAL] > 0
        return keys[is_nonzero], sums.compress(is_nonzero, axis=1).T

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_batch in iter_text_batches(batch["text"], _BATCH_BYTES):
                yield table.blocks(*compute_partial_sums(Tokens.of(text_batch, order)))

    return texts.mapInArrow(count_partition, BLOCK_SCHEMA)


def _compute_ngram_stats(spark: SparkSession, table: HashArrays) -> NgramStats:
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in map(table.shard, batch["id"].to_pylist()):
                n_keys = np.bincount(shard.codes, minlength=len(shard.sums))
                counts = shard.sums[:, min(_COUNT, table.width - 1)]
                count_freqs = np.bincount(
                    np.minimum(counts, 5).round().astype(np.intp), n_keys, 6
                )
                stats = (
                    n_keys @ shard.sums[:, _SEEN],
                    n_keys @ counts,
                    *count_freqs[1:],
                )
                yield pa.record_batch(
                    [[float(stat)] for stat in stats], list(NgramStats._fields)
                )

    schema = ", ".join(f"{name} double" for name in NgramStats._fields)
    return NgramStats(
        *spark.range(table.n_shards)
        .mapInArrow(summarize, schema)
        .groupBy()
        .sum()
        .first()
    )
