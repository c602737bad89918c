"""Test that models produce identical results after a save/load round trip."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from affinity.llm import neighbours
from affinity.llm.neighbours import ForestIndex, SearchLimits
from affinity.llm.pii import Tagger
from affinity.llm.pii_surrogates import generate_surrogate_sentences
from affinity.llm.quality import QualityModel
from affinity.llm.sampling import Sample
from affinity.llm.toxicity import ToxicityModel
from affinity.runtime import create_small_dataframe
from tests.llm.support import generate_text

# Synthetic sample in which every second text ends with an insult.
SAMPLE = Sample(
    [(generate_text(8, n) + " idiot" * (n % 2)).encode() for n in range(80)],
    np.arange(80) % 2 == 1,
)


@pytest.mark.parametrize("kind", [ToxicityModel, QualityModel])
def test_classifier_round_trip(spark, tmp_path, kind):
    model = kind.fit(SAMPLE, 16)
    model_dir = str(tmp_path / "model")
    model.save(spark, model_dir)
    scores = kind.load(spark, model_dir).probabilities(SAMPLE.texts)
    assert (
        np.array_equal(scores, model.probabilities(SAMPLE.texts)) and np.ptp(scores) > 0
    )
    with pytest.raises(AnalysisException, match="already exists"):
        model.save(spark, model_dir)


def test_tagger_round_trip(spark, tmp_path):
    tagger = Tagger.train(generate_surrogate_sentences(200))
    model_dir = str(tmp_path / "tagger")
    tagger.save(spark, model_dir)
    texts = [text for text, _ in generate_surrogate_sentences(50, seed=1)]
    spans = list(Tagger.load(spark, model_dir).tag(texts))
    assert spans == list(tagger.tag(texts)) and any(spans)


@pytest.mark.parametrize("n_vectors", [20, 150])
def test_single_and_multi_cell_index_round_trip(spark, tmp_path, configure, n_vectors):
    configure(neighbours.VALUES_PER_SHARD, 200)
    rows = enumerate(np.random.default_rng(0).normal(size=(n_vectors, 4)).tolist())
    vectors = create_small_dataframe(
        spark, rows, "vec_id long, embedding array<double>"
    )
    index = ForestIndex.build(vectors, n_trees=2, leaf_size=8)
    index_dir = str(tmp_path / "index")
    index.save(spark, index_dir)
    before, after = (
        sorted(forest_index.search(vectors, 3, SearchLimits(0.1, 0.1)).collect())
        for forest_index in (index, ForestIndex.load(spark, index_dir))
    )
    assert before == after and len(after) == 3 * n_vectors
