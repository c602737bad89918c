"""Toxicity classification using a sentence-level SVM with a subsequence string kernel.

The kernel of two sentences is the sum of the subsequence kernel over their word pairs, so an
obfuscated insult still matches its usual spelling. The Nystroem approximation (Williams and Seeger,
2001) makes the SVM linear: a sentence's margin is a sum of word scores, and each distinct word is
compared only with the landmarks.

Training texts may be single sentences or whole documents. Every sentence in a clean text is
labelled clean. In a toxic text, the sentences with the most discriminative words are labelled
toxic, and refitting refines those labels. A text's probability comes from its two highest margins.
"""

from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.kernels.arrays import (
    chunk_by_cost,
    iter_chunks,
    distinct,
    expand_ranges,
    list_parent_indices,
    positions_in_runs,
    find_run_starts,
)
from affinity.llm.parameters import load_parameters, save_parameters
from affinity.llm.rows import map_texts, text_or_empty
from affinity.llm.sampling import Sample, SampleLimits, sample_labelled_texts, sigmoid
from affinity.llm.string_kernel import SubsequenceKernel
from affinity.runtime import release_unused

_WORDS_PER_SENTENCE = 12
_CUES_PER_TEXT = 3
_STEM_LETTERS = 5
# A high-confidence cue is at least this many times more frequent in toxic texts than in clean ones.
_CONFIDENT_ODDS = 5
_REFITS = 3
_CLEAN_SENTENCES_PER_REFIT = 3000
_WORD_CACHE_SIZE = 600_000
_BYTES_AT_ONCE, _TEXTS_AT_ONCE = 1 << 18, 128
# Fixed SVM intercept: a sentence with no similarity to any landmark is classified as clean.
_BLANK_MARGIN = -1.0
# Margins are clipped here, since higher values add no information.
_CONFIDENT_MARGIN = 2.0
# Matches a symbol, or the space between two single letters.
_LETTER_SEPARATOR_PATTERN = r"[^a-z](?:(?<=(?<!\S)\S )(?=\S(?!\S))|(?<![\s\p{L}\p{N}]))"


def normalize_sentences(text: Column) -> Column:
    """Lowercase text, put one sentence per line, and collapse "i.d.i.o.t" or "i d i o t"."""
    lines = F.regexp_replace(F.lower(F.make_valid_utf8(text)), r"[.!?]\s", "\n")
    normalized = F.replace(lines, F.lit("\N{NO-BREAK SPACE}"), F.lit(" "))
    return F.regexp_replace(normalized, _LETTER_SEPARATOR_PATTERN, "")


class Sentences(NamedTuple):
    """Dictionary-encoded sentences, stored as a flat array of ``codes`` indexing into ``words``.

    ``starts`` and ``texts`` hold each sentence's offset and source text index. Long sentences are
    split, and words are deduplicated within each sentence.
    """

    words: list[str]
    codes: np.ndarray
    starts: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> "Sentences":
        """Tokenize and encode texts preprocessed by ``normalize_sentences``."""
        lines = pc.split_pattern(pa.array(texts, pa.large_string()), "\n")
        tokens = pc.ascii_split_whitespace(lines.flatten())
        is_word = pc.not_equal(tokens.flatten(), "")
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        line_ids = list_parent_indices(tokens)[np.asarray(is_word)]
        is_start = positions_in_runs(line_ids) % _WORDS_PER_SENTENCE == 0
        entries = distinct(np.cumsum(is_start) << 32 | np.asarray(encoded.indices))
        codes = entries.astype(np.int32)
        text_ids = list_parent_indices(lines)[line_ids[is_start]]
        return cls(
            encoded.dictionary.to_pylist(),
            codes,
            find_run_starts(entries >> 32),
            text_ids,
        )

    @classmethod
    def of_many(cls, texts: list[bytes]) -> "Sentences":
        """Run ``of`` in batches, since tokenizing uses many times the input size in memory."""
        vocabulary, parts, n_codes = {}, [], 0
        for rows in chunk_by_cost(
            np.array([len(text) + 1 for text in texts]), _BYTES_AT_ONCE
        ):
            batch = cls.of(texts[rows[0] : rows[-1] + 1])
            global_codes = np.array(
                [vocabulary.setdefault(word, len(vocabulary)) for word in batch.words],
                int,
            )
            sentence_ids = np.repeat(np.arange(len(batch.starts)), batch.lengths)
            codes = np.sort(sentence_ids << 32 | global_codes[batch.codes]).astype(
                np.int32
            )
            parts.append((codes, batch.starts + n_codes, batch.texts + rows[0]))
            n_codes += len(codes)
        return (
            cls(list(vocabulary), *map(np.concatenate, zip(*parts)))
            if parts
            else cls.of(texts)
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.starts, append=len(self.codes))

    def first_uses(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct word codes and the sentence where each first occurs."""
        lengths, parts = self.lengths, []
        boundaries = find_run_starts(self.texts // _TEXTS_AT_ONCE)[1:]
        for batch in np.split(np.arange(len(lengths), dtype=np.int32), boundaries):
            parent_indices, positions = expand_ranges(
                self.starts[batch], lengths[batch]
            )
            codes = self.codes[positions]
            sentence_ids = batch[parent_indices]
            _, first_indices = np.unique(
                self.texts[sentence_ids] * len(self.words) + codes, return_index=True
            )
            parts.append((codes[first_indices], sentence_ids[first_indices]))
        return tuple(map(np.concatenate, zip(*parts)))

    def originals(self, n_texts: int) -> np.ndarray:
        """Return a mask of texts that consist mostly of sentences not seen in an earlier text."""
        word_hashes = np.random.default_rng(0).integers(1 << 58, size=len(self.words))
        signatures = np.add.reduceat(word_hashes[self.codes], self.starts)
        _, first_indices, inverse = np.unique(
            signatures, return_index=True, return_inverse=True
        )
        is_original = self.texts[first_indices][inverse] == self.texts
        return (
            np.bincount(
                self.texts, np.where(is_original, 1, -1) * self.lengths, n_texts
            )
            > 0
        )

    def margins(self, word_scores: np.ndarray) -> np.ndarray:
        """Compute each sentence's margin from scores aligned with ``words``."""
        return np.add.reduceat(word_scores[self.codes], self.starts) + _BLANK_MARGIN

    def worst(self, margins: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and zero-based ranks of each text's top ``k`` sentences by margin."""
        order = np.lexsort((-margins, self.texts))
        ranks = positions_in_runs(self.texts)
        return order[ranks < k], ranks[ranks < k]

    def evidence(self, margins: np.ndarray, n_texts: int) -> np.ndarray:
        """Build calibration features per text: an intercept and its top two margins, clipped."""
        features = np.full((n_texts, 3), _BLANK_MARGIN)
        features[:, 0] = 1
        top_sentences, ranks = self.worst(margins, 2)
        features[self.texts[top_sentences], 1 + ranks] = margins[top_sentences].clip(
            _BLANK_MARGIN, _CONFIDENT_MARGIN
        )
        return features


@dataclass(frozen=True)
class ToxicityModel:
    """A kernel SVM with one weight per landmark and logistic ``calibration`` of the top margins."""

    kernel: SubsequenceKernel
    weights: np.ndarray
    calibration: np.ndarray
    _known: dict[str, float] = field(default_factory=dict, init=False, repr=False)

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        limits: SampleLimits = SampleLimits(),
        n_landmarks: int = 512,
    ) -> "ToxicityModel":
        """Train on a sample, capped by ``limits``, of texts that have a ``label`` (1 for toxic).

        With only one class, the model always predicts it; with no labels, it always predicts clean.
        """
        sample = sample_labelled_texts(
            docs, labels, normalize_sentences(text_or_empty()), limits
        )
        release_unused(docs.sparkSession)
        return cls.fit(sample, n_landmarks)

    @classmethod
    def fit(cls, sample: Sample, n_landmarks: int) -> "ToxicityModel":
        """Fit the model to texts preprocessed by ``normalize_sentences``."""
        sentences = Sentences.of_many(sample.texts)
        in_toxic_text = sample.labels[sentences.texts]
        if in_toxic_text.all() or not in_toxic_text.any():
            constant_calibration = np.array(
                [40.0 if sample.prior > 0.5 else -40.0, 0, 0]
            )
            return cls(SubsequenceKernel(["-"]), np.zeros(1), constant_calibration)

        cues, is_confident, cue_sentences = _find_cue_words(sentences, sample.labels)
        kernel = SubsequenceKernel(_select_landmarks(sentences, cues, n_landmarks))
        nystroem = kernel.nystroem_map()
        # Hold out every third clean text so that calibration includes margins on unseen data.
        is_holdout = np.cumsum(~sample.labels)[sentences.texts] % 3 == 0
        rng = np.random.default_rng(0)
        clean_sentences = np.flatnonzero(~in_toxic_text & ~is_holdout)
        misspellings = Sentences.of(
            _generate_misspellings(sentences.words, cues[is_confident], rng)
        )
        augmented_features = _features(
            misspellings, np.arange(len(misspellings.starts)), kernel, nystroem
        )
        positives = cue_sentences
        negatives = rng.permutation(clean_sentences)[:_CLEAN_SENTENCES_PER_REFIT]
        for _ in range(_REFITS):
            train_indices = np.concatenate([negatives, positives])
            features = np.vstack(
                [
                    _features(sentences, train_indices, kernel, nystroem),
                    augmented_features,
                ]
            )
            targets = np.where(np.arange(len(features)) < len(negatives), -1, 1)
            weights = nystroem @ _fit_svm(features, targets)
            del features
            margins = sentences.margins(_score_words(kernel, weights, sentences.words))
            hard_negatives = clean_sentences[
                np.argsort(-margins[clean_sentences])[:_CLEAN_SENTENCES_PER_REFIT]
            ]
            negatives = np.union1d(negatives, hard_negatives)
            top_sentences = sentences.worst(margins, 1)[0]
            positives = np.union1d(
                top_sentences[in_toxic_text[top_sentences]],
                cue_sentences[margins[cue_sentences] > 0],
            )
        calibration_features = sentences.evidence(margins, len(sample.texts))
        return cls(kernel, weights, _fit_logistic(calibration_features, sample.labels))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder."""
        kernel_params = (
            self.kernel.landmarks,
            self.kernel.decay,
            self.kernel.max_gaps,
            self.kernel.degree,
        )
        save_parameters(
            spark,
            folder,
            kernel=kernel_params,
            weights=self.weights,
            calibration=self.calibration,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ToxicityModel":
        """Load a saved model from a folder."""
        params = load_parameters(spark, folder)
        kernel = SubsequenceKernel(*params["kernel"])
        return cls(kernel, np.array(params["weights"]), np.array(params["calibration"]))

    def probability(self, text: Column) -> Column:
        """Return the probability that a text is toxic, after scoring all its sentences."""
        return map_texts(self.probabilities, normalize_sentences(text), "double")

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return toxicity probabilities for texts preprocessed by ``normalize_sentences``."""
        sentences = Sentences.of(texts)
        score_cache = self._known
        if len(score_cache) > _WORD_CACHE_SIZE:
            score_cache.clear()
        uncached = [word for word in sentences.words if word not in score_cache]
        score_cache.update(
            zip(uncached, _score_words(self.kernel, self.weights, uncached).tolist())
        )
        margins = sentences.margins(
            np.fromiter(map(score_cache.get, sentences.words), float)
        )
        return sigmoid(sentences.evidence(margins, len(texts)) @ self.calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the document's toxicity probability, for every row.

    Null or blank text is scored like a text of clean sentences. Null ids and duplicate rows are
    scored normally, other columns are ignored, and empty input returns an empty result.
    """
    return docs.select("doc_id", model.probability(text_or_empty()).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose toxicity score is below ``threshold``, preserving all columns."""
    return docs.filter(model.probability(text_or_empty()) < threshold)


def _find_cue_words(
    sentences: Sentences, is_toxic: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each toxic text's most discriminative words, a confidence mask and their sentences."""
    n_words = len(sentences.words)
    codes, sentence_ids = sentences.first_uses()
    in_toxic_text = is_toxic[sentences.texts[sentence_ids]]
    # Exclude near duplicates, which would make every rare word in a toxic text look like an insult.
    is_original = sentences.originals(len(is_toxic))[sentences.texts[sentence_ids]]
    toxic_counts, clean_counts = (
        np.bincount(codes, mask & is_original, n_words)
        for mask in (in_toxic_text, ~in_toxic_text)
    )
    clean_counts = clean_counts * is_toxic.sum() / (~is_toxic).sum()
    # Pool counts by stem so that rare variants of an insult can still score highly.
    stems = np.unique(
        [word[:_STEM_LETTERS] for word in sentences.words], return_inverse=True
    )[1]
    stem_odds = np.bincount(stems, toxic_counts) / (
        np.bincount(stems, clean_counts) + 2
    )
    word_odds = np.maximum(toxic_counts / (clean_counts + 1), stem_odds[stems])
    codes, sentence_ids = codes[in_toxic_text], sentence_ids[in_toxic_text]
    text_ids = sentences.texts[sentence_ids]
    order = np.lexsort((-word_odds[codes], text_ids))
    ranks = positions_in_runs(text_ids)
    is_confident = word_odds[codes] >= _CONFIDENT_ODDS
    selected = order[(ranks == 0) | (ranks < _CUES_PER_TEXT) & is_confident[order]]
    return codes[selected], is_confident[selected], distinct(sentence_ids[selected])


def _generate_misspellings(
    words: list[str], cues: np.ndarray, rng: np.random.Generator
) -> list[bytes]:
    """Augment the toxic examples by doubling or inserting one letter in each cue word."""
    misspellings = set()
    for word in (words[code] for code in cues):
        position = rng.integers(len(word))
        letter = rng.choice([word[position], chr(ord("a") + rng.integers(26))])
        misspellings.add(f"{word[:position]}{letter}{word[position:]}".encode())
    return sorted(misspellings)


def _select_landmarks(
    sentences: Sentences, cues: np.ndarray, n_landmarks: int
) -> list[str]:
    """Select the most frequent cue words and the common words most easily confused with them."""
    unique_cues, counts = np.unique(cues, return_counts=True)
    top_cues = unique_cues[
        np.argsort(-counts, kind="stable")[: max(1, n_landmarks // 2)]
    ]
    kernel = SubsequenceKernel([sentences.words[code] for code in top_cues])
    max_similarity = np.concatenate(
        [batch.max(axis=1) for batch in kernel.similarities(sentences.words)]
    )
    priority = max_similarity * np.log1p(np.bincount(sentences.codes))
    priority[top_cues] = np.inf
    return [
        sentences.words[code]
        for code in np.argsort(-priority, kind="stable")[:n_landmarks]
    ]


def _score_words(
    kernel: SubsequenceKernel, weights: np.ndarray, words: list[str]
) -> np.ndarray:
    return np.concatenate(
        [[], *(np.vecdot(batch, weights) for batch in kernel.similarities(words))]
    )


def _features(
    sentences: Sentences,
    sentence_ids: np.ndarray,
    kernel: SubsequenceKernel,
    nystroem: np.ndarray,
) -> np.ndarray:
    """Compute Nystroem features for the sentences in ``sentence_ids``."""
    features = np.empty((len(sentence_ids), nystroem.shape[1]), np.float32)
    lengths = sentences.lengths
    for rows in iter_chunks(np.arange(len(sentence_ids)), 256):
        parent_indices, positions = expand_ranges(
            sentences.starts[sentence_ids[rows]], lengths[sentence_ids[rows]]
        )
        codes, inverse = np.unique(sentences.codes[positions], return_inverse=True)
        bag_of_words = np.zeros((len(rows), len(codes)), np.float32)
        bag_of_words[parent_indices, inverse] = 1
        similarities = np.vstack(
            list(kernel.similarities([sentences.words[code] for code in codes]))
        )
        features[rows] = bag_of_words @ similarities @ nystroem.astype(np.float32)
    return features


def _fit_svm(
    features: np.ndarray, targets: np.ndarray, l2_penalty: float = 0.3
) -> np.ndarray:
    """Minimize the squared hinge loss by Newton's method until the support set converges."""
    is_support = np.ones(len(targets), bool)
    ridge = l2_penalty * np.eye(features.shape[1])
    for _ in range(50):
        support_vectors = features[is_support]
        rhs = np.float32(targets[is_support] - _BLANK_MARGIN) @ support_vectors
        weights = np.linalg.solve(support_vectors.T @ support_vectors + ridge, rhs)
        del support_vectors
        margins = features @ weights.astype(np.float32) + _BLANK_MARGIN
        was_support = is_support
        is_support = targets * margins < 1
        if np.array_equal(was_support, is_support):
            break
    return weights


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 1.0
) -> np.ndarray:
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (predicted - labels) + l2_penalty * weights
        hessian = (features.T * predicted * (1 - predicted)) @ features
        weights -= np.linalg.solve(
            hessian + l2_penalty * np.eye(len(weights)), gradient
        )
    return weights
