"""Test that model training has low memory overhead relative to the training data."""

import tracemalloc
from collections.abc import Callable

import numpy as np

from affinity.llm import toxicity
from affinity.llm.sampling import Sample
from affinity.llm.semi_markov import Example, Segment, SemiMarkovCRF
from affinity.llm.toxicity import Sentences, ToxicityModel


def measure_peak_memory(action: Callable[[], object]) -> int:
    tracemalloc.start()
    try:
        action()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def make_labelled_sample(n_texts: int) -> Sample:
    # The vocabulary and the insult are synthetic.
    rng = np.random.default_rng(0)
    is_toxic = np.arange(n_texts) % 2 == 0
    vocabulary = np.array(
        ["".join(word) for word in rng.choice(list("abcdefghijkl"), (500, 5))]
    )
    texts = (
        "\n".join(map(" ".join, rng.choice(vocabulary, (20, 10)))) for _ in is_toxic
    )
    suffixes = np.where(is_toxic, "\nyou zorp", "")
    return Sample(
        [(text + suffix).encode() for text, suffix in zip(texts, suffixes)], is_toxic
    )


def test_crf_fit_uses_under_one_byte_per_candidate_feature_pair():
    candidates = [
        [(start, [f"{start}-{end}-{n}" for n in range(8)]) for start in range(end)]
        for end in range(1, 16)
    ]
    examples = [Example(candidates, [Segment(2, 4, 1)])] * 100
    peak_bytes = measure_peak_memory(
        lambda: SemiMarkovCRF.fit(examples, n_kinds=2, n_epochs=1)
    )
    assert peak_bytes < len(examples) * 120 * (120 * 8) / 2


def test_toxicity_fit_peak_memory_is_under_six_times_input_size():
    sample = make_labelled_sample(3000)
    assert measure_peak_memory(lambda: ToxicityModel.fit(sample, 32)) < 6 * sum(
        map(len, sample.texts)
    )


def test_batched_sentence_splitting_matches_unbatched(monkeypatch):
    monkeypatch.setattr(toxicity, "_BYTES_AT_ONCE", 2000)
    for texts in ([], [b""], [b" " * 5000, *make_labelled_sample(20).texts, b""]):
        for batched, unbatched in zip(
            Sentences.of_many(texts), Sentences.of(texts), strict=True
        ):
            assert list(batched) == list(unbatched)
