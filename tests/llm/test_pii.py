"""Test PII detection and redaction. All names, numbers and keys are synthetic."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from affinity.llm import pii, pii_features, queries
from affinity.llm.pii_patterns import PII_KINDS, pattern_spans
from affinity.llm.pii_surrogates import generate_surrogate_sentences
from affinity.llm.semi_markov import Segment, SemiMarkovCRF
from tests.llm.support import (
    assert_one_row_per_input,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import fetch_sql_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a@.-+ (_\né😀0",
    "1.",
    "255.",
    "256.",
    "0007.",
    "4111",
    "1111",
    "+44 ",
    "b@c.d",
    "Ab Cd",
]
EDGE_CASE_TEXTS = st.lists(
    st.sampled_from([*TEXT_FRAGMENTS, "4111111111111111"]), max_size=30
).map("".join)


def find_reference_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        luhn_sum = sum(
            sum(divmod(d * (1 + n % 2), 10)) for n, d in enumerate(reversed(digits))
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    matches = (
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def find_spans_exhaustively(model: SemiMarkovCRF, text: str) -> list[tuple]:
    tokens = [token.span() for token in pii_features.TOKEN_PATTERN.finditer(text)]
    steps = []
    for step in pii_features.candidates(text, tokens):
        scores = [
            model.score(pii_features.features(*feature_args))
            for _, feature_args in step
        ]
        steps.append(
            ([start for start, _ in step], np.reshape(scores, (-1, len(PII_KINDS))))
        )
    segments = model.decode(steps, len(tokens))
    return [
        (PII_KINDS[label - 1], tokens[start][0], tokens[end - 1][1])
        for start, end, label in segments
    ]


@pytest.fixture(scope="module")
def tagger():
    return pii.Tagger.train()


@settings(max_examples=500, deadline=None)
@given(EDGE_CASE_TEXTS)
def test_pattern_spans_match_reference_and_are_preserved_by_tagger(tagger, text):
    ((regex_spans, spans),) = tagger.find([text])
    assert pattern_spans(text) == regex_spans == find_reference_spans(text) and {
        *regex_spans
    } <= {*spans}
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


def test_pii_report_matches_reference_and_adds_model_spans(spark, small_dir):
    texts = dict(fetch_sql_rows(small_dir, "SELECT doc_id, text FROM documents"))
    rows = queries.pii_report(spark, small_dir).collect()
    n_docs_with_extra_spans = 0
    assert len(rows) == len(texts)
    for row in rows:
        spans = find_reference_spans(texts[row.doc_id])
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        ]
        assert row.spans == serialised_spans or re.search(
            "[0-9]|AKIA", texts[row.doc_id]
        )
        n_docs_with_extra_spans += row.spans != serialised_spans
    assert n_docs_with_extra_spans > 0


def test_crf_decoding_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    model = SemiMarkovCRF({}, np.zeros((0, 2)), rng.normal(size=(3, 3)))
    starts_by_step = [list(range(max(end - 3, 0), end)) for end in range(1, 7)]
    steps = [(starts, rng.normal(size=(len(starts), 2))) for starts in starts_by_step]
    scores = {
        Segment(start, end, kind + 1): row[kind]
        for end, step in enumerate(steps, 1)
        for start, row in zip(*step)
        for kind in (0, 1)
    }

    def enumerate_paths(position: int, prev_label: int):
        if position == len(steps):
            yield 0.0, []
        for segment in [*scores, Segment(position, position + 1, 0)]:
            if segment.start == position < len(steps):
                step_score = (
                    scores.get(segment, 0)
                    + model.transitions[prev_label, segment.label]
                )
                for total, rest in enumerate_paths(segment.end, segment.label):
                    yield step_score + total, (
                        [segment, *rest] if segment.label else rest
                    )

    all_paths = list(enumerate_paths(0, 0))
    assert model.decode(steps, len(steps)) == max(all_paths)[1]
    weights = np.exp([total for total, _ in all_paths])
    segment_weights = [
        weights[[segment in path for _, path in all_paths]].sum() for segment in scores
    ]
    assert model.marginals(steps)[0].ravel() == pytest.approx(
        segment_weights / weights.sum()
    )


def test_held_out_accuracy(tagger):
    texts, gold_spans = zip(*generate_surrogate_sentences(600, seed=1))
    pairs = [
        ({*gold}, {*predicted})
        for gold, predicted in zip(gold_spans, tagger.tag(texts))
    ]
    assert sum(len(gold ^ predicted) for gold, predicted in pairs) <= 0.04 * sum(
        map(len, gold_spans)
    )


@pytest.mark.parametrize(
    "before, value, kind",
    [
        ("my name is ", "John O'Brien", "name"),
        ("my name is ", "John O’Brien", "name"),
        ("we met ", "Anna Šimić", "name"),
        ("", "Anna Šimić", "name"),
        ("", "JOHN SMITH", "name"),
        ("we met ", "JOHN SMITH", "name"),
        ("we met ", "Maria\nOkon", "name"),
        # Fake API keys for this test.
        ("use ", "ASIAQWERTYUIOPASDFGH", "secret"),
        ("use ", "sk-qWeRtyUIopAsdfGHjkLzxcVb", "secret"),
        ("use ", "ghp_qWeRtyUIopAsdfGHjkLzxcVbnMqwErtYuiOp", "secret"),
    ],
)
def test_detects_names_and_secrets_at_any_position(tagger, before, value, kind):
    for spans in tagger.tag([f"{before}{value}", f"{before}{value} for now"]):
        assert spans == [(kind, len(before), len(before) + len(value))]


@pytest.mark.parametrize("noise", [0, 1])
def test_tagging_matches_exhaustive_decoding(tagger, monkeypatch, noise):
    monkeypatch.setattr(pii_features, "_BLOCK", 500)
    rng, model = np.random.default_rng(0), tagger.model
    perturbed_params = (
        a + rng.normal(0, noise, a.shape) for a in (model.weights, model.transitions)
    )
    model = SemiMarkovCRF(model.features, *perturbed_params)
    fragments = [
        *TEXT_FRAGMENTS,
        *"İΣ²’中:\t",
        "John ",
        "my name is ",
        "sk-",
        "password=",
    ]
    texts = [text for text, _ in generate_surrogate_sentences(100, seed=2)]
    texts += ["".join(rng.choice(fragments, 20)) for _ in range(100)] + [
        "",
        " ",
        generate_text(200, 1),
    ]
    assert list(pii.Tagger(model).tag(texts)) == [
        find_spans_exhaustively(model, text) for text in texts
    ]


def test_redaction(spark, tagger):
    cases = {
        "Ask Maria Okon at 42 Maple Street or 415-555-0199.": "Ask [NAME] at [ADDRESS] or [PHONE].",
        "😀 a.b@example.org, 192.0.2.7": "😀 [EMAIL], [IP]",
        "+1 (415) 555-0142 4111111111111111": "[PHONE] [CARD]",
        "Dr. Ebo Tarn, born on 1984-03-12": "Dr. [NAME], born on [BIRTH_DATE]",
        "set password=9e5d262097869d7f87 now": "set password=[SECRET] now",
        f"{generate_text(50_000, 1)} x@example.com": f"{generate_text(50_000, 1)} [EMAIL]",
    }
    clean_texts = [
        "The Apache License, Version 2.0.",
        "In 1999 the Town Council paid $12.50.",
        "",
        None,
    ]
    rows = sorted(
        pii.redact(documents(spark, [*cases, *clean_texts]), tagger).collect()
    )
    assert [row.text for row in rows] == [*cases.values(), *clean_texts]


@pytest.mark.parametrize("piece", ["7", "a@", "1.", "Ab ", "+1 "])
def test_detection_terminates_on_long_repetitive_input(tagger, piece):
    assert len(list(tagger.find([piece * 10_000]))) == 1


def test_handles_edge_case_rows_and_empty_table(spark, tagger):
    docs = make_edge_case_documents(spark)
    rows = pii.detect_pii(docs, tagger).collect()
    assert_one_row_per_input(rows)
    assert all(row.spans == row.pattern_spans == [] for row in rows)
    assert pii.redact(docs, tagger).collect() == docs.collect()
    assert pii.detect_pii(documents(spark, []), tagger).count() == 0
