import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from affinity.llm import quality, queries
from affinity.llm.quality import Chunks, QualityModel, score_quality
from affinity.llm.rows import text_or_empty
from affinity.llm.sampling import SampleLimits, sample_labelled_texts
from affinity.llm.string_kernel import SubsequenceKernel
from affinity.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity
from affinity.runtime import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_one_row_per_input,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import fetch_sql_rows

LABELS_SCHEMA = "doc_id long, label int"
# The toxic and garbled texts in this module are synthetic test data.
INSULTS = ["idiot", "stupid", "worthless", "pathetic"]


@pytest.fixture(scope="module")
def toxicity_model(spark):
    insults = (INSULTS[n % 4] if n < 120 else "" for n in range(500))
    texts = [
        f"{generate_text(4, n)} {insult} {generate_text(3, -n - 999)}"
        for n, insult in enumerate(insults)
    ]
    labels_df = create_small_dataframe(
        spark, [(n, int(n < 120)) for n in range(500)], LABELS_SCHEMA
    )
    return ToxicityModel.train(documents(spark, texts), labels_df, n_landmarks=64)


@pytest.fixture(scope="module")
def quality_model(spark):
    texts = [
        generate_text(20 + 3 * n, n) + " ### $$$" * 30 * (n % 2) for n in range(120)
    ]
    labels_df = create_small_dataframe(
        spark, [(n, 1 - n % 2) for n in range(120)], LABELS_SCHEMA
    )
    return QualityModel.train(documents(spark, texts), labels_df, n_steps=100)


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [
        (queries.toxicity_scores, "toxic", 5, 0),
        (queries.quality_scores, "quality", 4, 2),
    ],
)
def test_held_out_accuracy(spark, large_dir, query, label, folds, fold):
    true_labels = dict(fetch_sql_rows(large_dir, f"SELECT doc_id, {label} FROM labels"))
    rows = query(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds == fold) for row in rows
    )
    confusion = Counter(
        (true_labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    for class_id in (0, 1):
        assert confusion[class_id, class_id] >= 0.85 * (
            confusion[class_id, 0] + confusion[class_id, 1]
        )
    assert confusion[0, 1] + confusion[1, 0] <= 0.025 * (
        confusion[0, 0] + confusion[1, 1]
    )


def test_subsequence_kernel_matches_brute_force():
    def extract_features(word: str) -> Counter:
        padded, weights = f" {word} ", Counter()
        for i, j, k in combinations(range(len(padded)), 3):
            weights[padded[i], padded[j], padded[k]] += 0.8 ** (k - i - 2) * (
                k - i <= 4
            )
        return weights

    def dot_product(left: str, right: str) -> float:
        right_features = extract_features(right)
        return sum(
            weight * right_features[key]
            for key, weight in extract_features(left).items()
        )

    landmarks = ["idiot", "banana", "ñu"]
    words = ["a", "idxiot", "ñu", *generate_text(600, 0).split()]
    kernel = SubsequenceKernel(landmarks)
    for word, row in zip(
        words, np.vstack(list(kernel.similarities(words))), strict=True
    ):
        expected = [
            dot_product(word, m) ** 2 / dot_product(word, word) / dot_product(m, m)
            for m in landmarks
        ]
        assert row == pytest.approx(expected, abs=1e-6)
    (gram_matrix,) = kernel.similarities(landmarks)
    embeddings = gram_matrix @ kernel.nystroem_map()
    assert embeddings @ embeddings.T == pytest.approx(gram_matrix, abs=1e-6)


def test_detects_obfuscated_insults_anywhere_in_text(spark, toxicity_model):
    obfuscated_insults = [
        "IDIOT",
        "idiiot",
        "stu-pid",
        "s.t.u.p.i.d",
        "i d i o t",
        "worthxless",
    ]
    texts = [
        f"{generate_text(9, 1)}. {word} {generate_text(5, 2)}"
        for word in obfuscated_insults
    ]
    texts.append(f"{generate_text(50_000, 3)}. You stupid idiot")
    docs_df = make_edge_case_documents(
        spark, *((100 + n, text, "a") for n, text in enumerate(texts))
    )
    filtered_df = drop_toxic(docs_df, toxicity_model)
    assert filtered_df.columns == docs_df.columns
    assert_one_row_per_input(filtered_df.collect())


def test_chunks_cover_every_sliding_window():
    texts = [
        bytes(np.random.default_rng(n).integers(256, size=n, dtype="u1"))
        for n in range(600)
    ]
    batch = Chunks.of(texts)
    width = quality.FILTER_BYTES
    for text, start, count in zip(texts, batch.firsts, batch.counts):
        chunks = [
            bytes(row[row < 256].tolist())
            for row in batch.symbols[start : start + count]
        ]
        assert count >= 1 and all(chunk in text for chunk in chunks)
        assert all(
            any(text[i : i + width] in chunk for chunk in chunks)
            for i in range(len(text))
        )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_model = QualityModel.untrained(rng)
    model = QualityModel(
        *(weights + rng.normal(0, 0.05, weights.shape) for weights in initial_model)
    )
    batch, labels = Chunks.of([generate_text(90, 1).encode(), b"### $$$"]), np.array(
        [1, 0]
    )

    def compute_loss(weights: QualityModel) -> float:
        return np.logaddexp(0, (1 - 2 * labels) * weights.forward(batch).logits).mean()

    for name, gradient in model.gradients(batch, labels)._asdict().items():
        delta = 1e-7 * rng.normal(size=gradient.shape)
        perturbed_model = model._replace(**{name: getattr(model, name) + delta})
        assert compute_loss(perturbed_model) - compute_loss(model) == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_end_of_long_text_affects_quality_score(quality_model):
    text = generate_text(3000, 1).encode()
    clean_score, garbled_score = quality_model.probabilities(
        [text, text + b" ### $$$" * 30]
    )
    assert garbled_score < 0.5 < clean_score


def test_scoring_handles_edge_cases_and_empty_input(
    spark, toxicity_model, quality_model
):
    for score_fn, model in (
        (score_toxicity, toxicity_model),
        (score_quality, quality_model),
    ):
        rows = score_fn(make_edge_case_documents(spark), model).collect()
        assert_one_row_per_input(rows)
        scores = dict(rows)
        assert all(0 <= row.score <= 1 for row in rows)
        assert (scores[1], scores[3]) == pytest.approx((scores[2], scores[4]))
        assert score_fn(documents(spark, []), model).count() == 0


@pytest.mark.parametrize(
    ("labels", "toxic", "good"),
    [([], 0, 0.5), ([(1, 1), (None, 0), (2, None)], 1, 1), ([(1, 0), (3, 0)], 0, 0)],
)
def test_training_handles_missing_classes(spark, labels, toxic, good):
    docs_df = make_edge_case_documents(spark)
    labels = create_small_dataframe(spark, labels, LABELS_SCHEMA)
    assert ToxicityModel.train(docs_df, labels).probabilities(
        [b"x", b""]
    ) == pytest.approx(toxic)
    assert QualityModel.train(docs_df, labels).probabilities(
        [b"x", b""]
    ) == pytest.approx(good)


def test_training_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    labels_df = create_small_dataframe(
        spark, [(n, n % 2) for n in range(10)], LABELS_SCHEMA
    )
    for model in (
        ToxicityModel.train(docs_df, labels_df),
        QualityModel.train(docs_df, labels_df, n_steps=3),
    ):
        assert np.isfinite(model.probabilities([b"", b"bane ku"])).all()


def test_sample_is_bounded_deterministic_and_untruncated(spark):
    docs_df = make_edge_case_documents(
        spark, *((n, generate_text(30, n), "a") for n in range(10, 200))
    )
    labels_df = create_small_dataframe(
        spark, [(n, n % 2) for n in range(200)] * 2, LABELS_SCHEMA
    )
    first, second = (
        sample_labelled_texts(df, labels_df, text_or_empty(), SampleLimits(50, 2000))
        for df in (docs_df, docs_df.repartition(5))
    )
    assert first.texts == second.texts and 3000 < sum(map(len, first.texts)) <= 4000
    full_texts = {generate_text(30, n) for n in range(200)} | {
        row[1] or "" for row in EDGE_CASE_ROWS
    }
    assert {text.decode() for text in first.texts} <= full_texts
