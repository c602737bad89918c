"""PII detection and redaction with a semi-Markov conditional random field.

Candidates are token spans of bounded length anywhere in the text. Each is scored as a whole on its
shape, check digits and context, and dynamic programming selects boundaries and PII kinds jointly.
Matches of the strict regex patterns are always included.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import accumulate, batched

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.llm import pii_patterns as patterns
from affinity.llm.parameters import load_parameters, save_parameters
from affinity.llm.pii_features import (
    CONTEXT_WIDTH,
    TOKEN_PATTERN,
    CandidatePrefilter,
    candidates,
    features,
    extract_context,
)
from affinity.llm.pii_patterns import PII_KINDS, Span
from affinity.llm.pii_surrogates import generate_surrogate_sentences
from affinity.llm.rows import map_texts, text_or_empty
from affinity.llm.semi_markov import Example, Segment, SemiMarkovCRF

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
_TEXT_BATCH_SIZE = 256

ScoredCandidate = tuple[int, int, np.ndarray]
"""A candidate's start and end offsets in code points, and its score for each PII kind."""


@dataclass(frozen=True)
class Tagger:
    """Sequence tagger that detects the ``PII_KINDS`` in text."""

    model: SemiMarkovCRF
    _sieve: CandidatePrefilter = field(init=False, repr=False, compare=False)

    def __post_init__(self):
        object.__setattr__(self, "_sieve", CandidatePrefilter(self.model))

    @classmethod
    def train(
        cls, annotated_texts: Iterable[tuple[str, list[Span]]] | None = None
    ) -> "Tagger":
        """Train on texts with ground-truth spans, using synthetic sentences by default."""
        if annotated_texts is None:
            annotated_texts = generate_surrogate_sentences(3000)
        examples = (
            _build_example(text, spans)
            for text, spans in annotated_texts
            if text.strip()
        )
        return cls(SemiMarkovCRF.fit(examples, len(PII_KINDS)))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the tagger to a new folder. Its features contain fragments of the training texts."""
        save_parameters(spark, folder, **vars(self.model))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Tagger":
        """Load a saved tagger from a folder."""
        params = load_parameters(spark, folder)
        weights = np.array(params["weights"])
        transitions = np.array(params["transitions"])
        return cls(
            SemiMarkovCRF(
                params["features"], weights.reshape(-1, len(PII_KINDS)), transitions
            )
        )

    def tag(self, texts: Iterable[str]) -> Iterator[list[Span]]:
        """Yield the spans predicted by the model alone for each text."""

        @lru_cache(1 << 16)
        def score_candidate(
            context: tuple[str, str, str], n_tokens: int
        ) -> np.ndarray | None:
            scores = self.model.score(features(*context))
            return scores if self._sieve.can_win(scores, n_tokens) else None

        for batch in batched(texts, _TEXT_BATCH_SIZE):
            # Separate texts by CONTEXT_WIDTH spaces so that context cannot leak between them.
            joined_text = (" " * CONTEXT_WIDTH).join(batch)
            candidates_by_text = [[] for _ in batch]
            offsets = list(
                accumulate((len(text) + CONTEXT_WIDTH for text in batch), initial=0)
            )
            for start, end, n_tokens in self._sieve.hopeful(joined_text):
                text_idx = bisect_right(offsets, start) - 1
                scores = score_candidate(
                    extract_context(joined_text, start, end), n_tokens
                )
                if scores is not None and end < offsets[text_idx + 1]:
                    candidates_by_text[text_idx].append(
                        (start - offsets[text_idx], end - offsets[text_idx], scores)
                    )
            for text, scored_candidates in zip(batch, candidates_by_text):
                groups = _group_candidates(text, scored_candidates)
                yield [span for group in groups for span in self._decode(text, group)]

    def find(self, texts: list[str]) -> Iterator[tuple[list[Span], list[Span]]]:
        """For each text, yield the pattern spans, and those plus any model spans they don't cover."""
        for text, model_spans in zip(texts, self.tag(texts)):
            pattern_spans = patterns.pattern_spans(text)
            is_covered = np.zeros(len(text), bool)
            for span in pattern_spans:
                is_covered[span.start : span.end] = True
            extra_spans = [
                span
                for span in model_spans
                if not is_covered[span.start : span.end].all()
            ]
            yield pattern_spans, patterns.sort_spans(pattern_spans + extra_spans)

    def _decode(self, text: str, group: list[ScoredCandidate]) -> Iterator[Span]:
        stop = max(end for _, end, _ in group)
        # Include the next token: it is labelled OUTSIDE, and the transition to it affects the score.
        if next_token := TOKEN_PATTERN.search(text, stop):
            stop = next_token.end()
        tokens = [
            token.span() for token in TOKEN_PATTERN.finditer(text, group[0][0], stop)
        ]
        index_by_start = {start: idx for idx, (start, _) in enumerate(tokens)}
        candidates_by_end = {end: ([], []) for _, end in tokens}
        for start, end, scores in reversed(group):
            candidates_by_end[end][0].append(index_by_start[start])
            candidates_by_end[end][1].append(scores)
        steps = (
            (starts, np.reshape(score_rows, (-1, len(PII_KINDS))))
            for starts, score_rows in candidates_by_end.values()
        )
        for entity in self.model.decode(steps, len(tokens)):
            yield Span(
                PII_KINDS[entity.label - 1],
                tokens[entity.start][0],
                tokens[entity.end - 1][1],
            )


def detect_pii(docs_df: DataFrame, tagger: Tagger) -> DataFrame:
    """Scan each row's full text and return ``doc_id``, ``pattern_spans`` and all ``spans``.

    A span has a ``kind`` and code point offsets ``start`` and ``end`` (exclusive). Null or empty
    text has no spans. Null ids and duplicate rows are processed normally, other columns are
    ignored, and an empty input returns an empty result.
    """
    result_type = f"struct<pattern_spans: {_SPANS_TYPE}, spans: {_SPANS_TYPE}>"
    detections = map_texts(
        lambda texts: list(tagger.find(_decode_texts(texts))),
        text_or_empty(),
        result_type,
    )
    return docs_df.select("doc_id", detections.alias("found")).select(
        "doc_id", "found.*"
    )


def redact(docs_df: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans share one placeholder. Null text stays null, and other columns are unchanged.
    """

    def redact_batch(encoded_texts: list[bytes]) -> list[str | None]:
        texts = _decode_texts(encoded_texts)
        spans_by_text = (spans for _, spans in tagger.find(texts))
        return [
            _mask_spans(text, spans) if spans else None
            for text, spans in zip(texts, spans_by_text)
        ]

    redacted_text = map_texts(redact_batch, text_or_empty(), "string")
    return docs_df.withColumn("text", F.coalesce(redacted_text, "text"))


def _decode_texts(texts: list[bytes]) -> list[str]:
    return [text.decode(errors="replace") for text in texts]


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _build_example(text: str, spans: list[Span]) -> Example:
    tokens = [token.span() for token in TOKEN_PATTERN.finditer(text)]
    index_by_start = {start: idx for idx, (start, _) in enumerate(tokens)}
    index_by_end = {end: idx for idx, (_, end) in enumerate(tokens, 1)}
    entities = [
        Segment(
            index_by_start[span.start],
            index_by_end[span.end],
            PII_KINDS.index(span.kind) + 1,
        )
        for span in spans
        if span.start in index_by_start and span.end in index_by_end
    ]
    steps = candidates(text, tokens)
    return Example(
        [
            [(first_idx, features(*context)) for first_idx, context in step]
            for step in steps
        ],
        entities,
    )


def _group_candidates(
    text: str, scored_candidates: list[ScoredCandidate]
) -> Iterator[list[ScoredCandidate]]:
    """Split candidates into independently decodable groups at tokens that no candidate covers."""
    group, group_end = [], 0
    for start, end, scores in scored_candidates:
        if group and TOKEN_PATTERN.search(text, group_end, start):
            yield group
            group = []
        group.append((start, end, scores))
        group_end = max(group_end, end)
    if group:
        yield group
