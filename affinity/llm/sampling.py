"""Size-limited sampling of labelled texts for classifier training."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.functions.numbers import integer_array
from affinity.runtime import materialize


@dataclass(frozen=True)
class SampleLimits:
    """Per-class limits on the data collected to the driver, regardless of corpus size."""

    texts_per_class: int = 3000
    bytes_per_class: int = 4 << 20


class Sample(NamedTuple):
    """Full UTF-8 texts and their boolean labels, true for label 1."""

    texts: list[bytes]
    labels: np.ndarray

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.labels.sum() < len(self.labels)

    @property
    def prior(self) -> float:
        """The fraction of texts with label 1, or 0 for an empty sample."""
        return float(self.labels.mean()) if self.texts else 0.0


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, text: Column, limits: SampleLimits
) -> Sample:
    """Sample distinct texts deterministically by hash, given ``doc_id`` and ``label`` pairs.

    Null ids and labels other than 0 and 1 are dropped, and an id with both labels counts as 1.
    Texts are never truncated; any that exceed the remaining byte budget are skipped.
    """

    def limit_per_class(df: DataFrame, sort_key: Column) -> DataFrame:
        classes = (df.filter(F.col("label") == label) for label in (0, 1))
        negatives, positives = (
            c.orderBy(sort_key).limit(limits.texts_per_class) for c in classes
        )
        return negatives.unionByName(positives)

    valid_labels = labels.select("doc_id", F.col("label").try_cast("int")).filter(
        "label IN (0, 1)"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    valid_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = F.broadcast(
        materialize(limit_per_class(valid_labels, F.xxhash64("doc_id")))
    )
    texts = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    texts = texts.select("label", text.cast("binary").alias("text")).distinct()
    texts = materialize(texts.withColumn("lot", F.xxhash64("text", "label")))

    sizes = limit_per_class(
        texts.select("lot", "label", F.length("text")), F.col("lot")
    )
    remaining_bytes = [limits.bytes_per_class] * 2
    selected_hashes = []
    for row_hash, label, n_bytes in sorted(sizes.collect()):
        if n_bytes <= remaining_bytes[label]:
            remaining_bytes[label] -= n_bytes
            selected_hashes.append(row_hash)
    rows = texts.filter(
        F.array_contains(integer_array(selected_hashes), F.col("lot"))
    ).collect()
    rows.sort(key=lambda row: row.lot)
    return Sample(
        [bytes(row.text) for row in rows], np.array([row.label for row in rows], bool)
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
