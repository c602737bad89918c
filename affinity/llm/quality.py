"""Text quality classification with a small byte-level convolutional network in numpy.

Each text is split into overlapping chunks that cover all of it. Learned filters are convolved with
each chunk's byte embeddings and max-pooled. A hidden layer encodes the chunk from the pooled
activations, and the mean and maximum of the encodings over all chunks yield one probability.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession

from affinity.kernels.arrays import iter_chunks, expand_ranges
from affinity.llm.parameters import load_parameters, save_parameters
from affinity.llm.rows import map_texts, text_or_empty
from affinity.llm.sampling import Sample, SampleLimits, sample_labelled_texts, sigmoid

CHUNK_BYTES = 192
OVERLAP_BYTES = 16
FILTER_BYTES = 8

_PADDING = 256
_EMBEDDING, _FILTERS, _HIDDEN = 8, 32, 16
_TEXTS_PER_CLASS_AND_STEP = 12
_CHUNK_BATCH_SIZE = 16


class Chunks(NamedTuple):
    """One row of byte ``symbols`` per chunk; a text spans ``counts`` rows from row ``firsts``."""

    symbols: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> "Chunks":
        """Split texts into chunks, right-aligning the last; pad only texts shorter than a chunk."""
        lengths = np.array([len(text) for text in texts])
        stride = CHUNK_BYTES - OVERLAP_BYTES
        last_start = np.maximum(lengths - CHUNK_BYTES, 0)
        counts = 1 + -(-last_start // stride)
        text_idx, chunk_idx = expand_ranges(np.zeros_like(counts), counts)
        starts = np.minimum(chunk_idx * stride, last_start[text_idx])
        buffer = np.frombuffer(b"".join(texts) + bytes(CHUNK_BYTES), np.uint8)
        offsets = (np.cumsum(lengths) - lengths)[text_idx] + starts
        symbols = sliding_window_view(buffer, CHUNK_BYTES)[offsets].astype(np.int16)
        symbols[np.arange(CHUNK_BYTES) >= lengths[text_idx, None]] = _PADDING
        return cls(symbols, np.cumsum(counts) - counts, counts)


class ForwardCache(NamedTuple):
    """Intermediate results of the forward pass that the backward pass needs."""

    peak_places: np.ndarray
    peaks: np.ndarray
    described: np.ndarray
    summary: np.ndarray
    logits: np.ndarray


class QualityModel(NamedTuple):
    """The network's weights."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        limits: SampleLimits = SampleLimits(),
        n_steps: int = 600,
    ) -> "QualityModel":
        """Train on labelled texts sampled within ``limits``; ``label`` 1 means high quality.

        With one class only, every text gets that class; without labels, every text scores 0.5.
        """
        return cls.fit(
            sample_labelled_texts(docs, labels, text_or_empty(), limits), n_steps
        )

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "QualityModel":
        """Return a randomly initialized model that scores every text 0.5."""
        fan_in = FILTER_BYTES * _EMBEDDING
        weights = (
            rng.normal(size=(_PADDING + 1, _EMBEDDING)),
            rng.normal(size=(_FILTERS, fan_in)) / np.sqrt(fan_in),
            np.zeros(_FILTERS),
            rng.normal(size=(_FILTERS, _HIDDEN)) / np.sqrt(_FILTERS),
            np.zeros(_HIDDEN),
            np.zeros(2 * _HIDDEN),
            np.zeros(1),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    @classmethod
    def fit(cls, sample: Sample, n_steps: int, lr: float = 0.01) -> "QualityModel":
        """Minimize the cross-entropy with Adam on class-balanced mini-batches."""
        rng = np.random.default_rng(0)
        model = cls.untrained(rng)
        if not sample.has_both_classes:
            model.output_bias[0] = 40 * (2 * sample.prior - 1) if sample.texts else 0
            return model
        classes = [np.flatnonzero(sample.labels == label) for label in (False, True)]
        exp_avgs, exp_avg_sqs = (
            [np.zeros_like(weights) for weights in model] for _ in range(2)
        )
        for step in range(1, n_steps + 1):
            batch_idx = np.concatenate(
                [rng.choice(c, _TEXTS_PER_CLASS_AND_STEP) for c in classes]
            )
            batch = Chunks.of([sample.texts[i] for i in batch_idx])
            if step == 1:
                # Pooled activations are all large and positive; centre them to avoid dead ReLUs.
                model.filter_bias[:] = -model.forward(batch).peaks.mean(axis=0)
            step_size = (
                lr
                * (1 - (step - 1) / n_steps)
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            grads = model.gradients(batch, sample.labels[batch_idx])
            for weights, grad, exp_avg, exp_avg_sq in zip(
                model, grads, exp_avgs, exp_avg_sqs
            ):
                exp_avg += 0.1 * (grad - exp_avg)
                exp_avg_sq += 0.01 * (grad * grad - exp_avg_sq)
                weights -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
        return model

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        save_parameters(spark, path, **self._asdict())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a saved model from a directory."""
        params = load_parameters(spark, path)
        return cls(
            **{name: np.array(weights, np.float32) for name, weights in params.items()}
        )

    def probability(self, text: Column) -> Column:
        """Return the probability that a text is high quality, computed from all of its bytes."""
        return map_texts(self.probabilities, text, "double")

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        return sigmoid(self.forward(Chunks.of(texts)).logits)

    def forward(self, batch: Chunks) -> ForwardCache:
        conv_outputs = map(
            self._convolve, iter_chunks(batch.symbols, _CHUNK_BATCH_SIZE)
        )
        argmax, pooled = map(np.concatenate, zip(*conv_outputs))
        pooled = pooled.astype(np.float64) + self.filter_bias
        encoded = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        mean = np.add.reduceat(encoded, batch.firsts) / batch.counts[:, None]
        features = np.hstack([mean, np.maximum.reduceat(encoded, batch.firsts)])
        return ForwardCache(
            argmax, pooled, encoded, features, features @ self.output + self.output_bias
        )

    def gradients(self, batch: Chunks, labels: np.ndarray) -> "QualityModel":
        """Compute the mean cross-entropy gradients. Only the max-pooled windows contribute."""
        cache = self.forward(batch)
        grad_logits = (sigmoid(cache.logits) - labels) / len(labels)
        text_idx = np.repeat(np.arange(len(labels)), batch.counts)
        is_max = cache.described == cache.summary[text_idx, _HIDDEN:]
        share = is_max / np.add.reduceat(is_max, batch.firsts)[text_idx]
        coefs = (
            self.output[:_HIDDEN] / batch.counts[text_idx, None]
            + self.output[_HIDDEN:] * share
        )
        grad_hidden = grad_logits[text_idx, None] * coefs * (cache.described > 0)
        grad_pooled = grad_hidden @ self.hidden.T

        all_windows = sliding_window_view(batch.symbols, FILTER_BYTES, axis=1)
        windows = all_windows[np.arange(len(text_idx))[:, None], cache.peak_places]
        # Accumulate per (filter, window offset, byte) to derive the embedding and filter gradients.
        taps = np.arange(_FILTERS * FILTER_BYTES).reshape(_FILTERS, FILTER_BYTES)
        bins = taps * len(self.embedding) + windows
        n_symbols = len(self.embedding)
        grad_taps = np.bincount(
            bins.ravel(), grad_pooled.repeat(FILTER_BYTES), taps.size * n_symbols
        )
        grad_taps = grad_taps.reshape(taps.size, n_symbols)
        return type(self)(
            grad_taps.T @ self.filters.reshape(taps.size, _EMBEDDING),
            (grad_taps @ self.embedding).reshape(self.filters.shape),
            grad_pooled.sum(axis=0),
            cache.peaks.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            cache.summary.T @ grad_logits,
            grad_logits.sum(keepdims=True),
        )

    def _convolve(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and value of the maximum activation for each chunk and filter."""
        embedded = self.embedding.T.take(symbols, axis=1)
        windows = sliding_window_view(embedded, FILTER_BYTES, axis=2).transpose(
            1, 3, 0, 2
        )
        # One small matrix multiplication per chunk keeps BLAS single-threaded.
        activations = self.filters @ windows.reshape(
            len(symbols), self.filters.shape[1], -1
        )
        argmax = activations.argmax(axis=2, keepdims=True)
        return argmax[..., 0], np.take_along_axis(activations, argmax, axis=2)[..., 0]


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability its full text is high quality.

    A null or empty text is one chunk of padding. Null ids and duplicate rows are scored like any
    other row, other columns are ignored, and an empty input gives an empty result.
    """
    return docs.select("doc_id", model.probability(text_or_empty()).alias("score"))
