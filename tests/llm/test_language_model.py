import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from affinity.llm import language_model, queries
from affinity.llm.hash_arrays import HashArrays
from affinity.llm.language_model import LanguageModel, Tokens
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_one_row_per_input,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import fetch_sql_rows

START, END = 0, 1


def tokenize(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), END]


class ReferenceKneserNeyModel:
    """Dictionary-based reference n-gram model with modified Kneser-Ney smoothing."""

    def __init__(self, texts: list, order: int):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.levels = []
        for _ in range(order):
            count_of_counts, discounts = Counter(counts.values()), [0, 0.5, 1, 1.5]
            for n in (1, 2, 3) if all(count_of_counts[n] for n in (1, 2, 3, 4)) else ():
                scale = count_of_counts[1] / (
                    count_of_counts[1] + 2 * count_of_counts[2]
                )
                estimate = (
                    n - (n + 1) * scale * count_of_counts[n + 1] / count_of_counts[n]
                )
                discounts[n] = estimate if estimate > 0 else discounts[n]
            totals, backoff_mass = Counter(), Counter()
            for ngram, count in counts.items():
                totals[ngram[:-1]] += count
                backoff_mass[ngram[:-1]] += discounts[min(count, 3)]
            self.levels.insert(0, (counts, discounts, totals, backoff_mass))
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text: str | None):
        padded = [START] * (self.order - 1) + tokenize(text)
        return zip(*(padded[n:] for n in range(self.order)))

    def probability(self, ngram: tuple) -> float:
        result = 1 / (len(self.levels[0][0]) + 1)
        for length, (counts, discounts, totals, backoff_mass) in enumerate(
            self.levels, 1
        ):
            count = counts[ngram[-length:]]
            context = ngram[-length:-1]
            if totals[context]:
                discounted_count = count - discounts[min(count, 3)]
                result = (discounted_count + backoff_mass[context] * result) / totals[
                    context
                ]
        return result

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


@given(st.lists(st.text("aaAb\0é \t\r\x1c\xa0", max_size=40), min_size=1, max_size=9))
def test_token_hashes_match_only_for_equal_tokens(texts):
    texts += ["a" * 8, "a" * 16, "a" * 8 + "b" * 8, "b" * 8 + "a" * 8, "\0", "\0\0"]
    tokens = Tokens.of([text.encode() for text in texts], order=3)
    text_indices, expected_tokens = zip(
        *((n, token) for n, text in enumerate(texts) for token in tokenize(text))
    )
    hashes = tokens.hashes[tokens.places].tolist()
    assert tuple(tokens.owners) == text_indices
    assert (
        len({*zip(expected_tokens, hashes)})
        == len({*expected_tokens})
        == len({*hashes})
    )


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceKneserNeyModel([generate_text(300, seed) for seed in range(20)], 3)
    vocabulary = [word for (word,) in model.levels[0][0]] + [b"unknown"]
    for context in [
        (START, START),
        (b"ba", b"ne"),
        (b"unknown", b"ku"),
        (b"ba", b"unknown"),
    ]:
        assert sum(
            model.probability((*context, word)) for word in vocabulary
        ) == pytest.approx(1)


def test_document_scores_match_reference_model(spark, tiny_dir, configure):
    configure(language_model.TEXT_BYTES_PER_SHARD, 50_000)
    texts = dict(fetch_sql_rows(tiny_dir, "SELECT doc_id, text FROM documents"))
    train_texts = {
        doc_id: text
        for doc_id, text in texts.items()
        if zlib.crc32(b"%d" % doc_id) % 5 != 1
    }
    model = ReferenceKneserNeyModel(train_texts.values(), 3)
    train_counts = Counter(
        token for text in train_texts.values() for token in tokenize(text)
    )
    rows = queries.perplexities(spark, tiny_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        counts = np.array(
            [train_counts[token] for token in tokenize(texts[row.doc_id])]
        )
        expected = (
            row.doc_id not in train_texts,
            len(counts),
            (counts > 0).sum(),
            train_counts.total(),
        )
        assert row[1:5] == expected
        unigram_probs = (counts + 0.5) / (
            train_counts.total() + 0.5 * (len(train_counts) + 1)
        )
        assert row.base_score == pytest.approx(np.log10(unigram_probs).sum(), rel=1e-12)
        assert row.score == pytest.approx(model.score(texts[row.doc_id]), rel=1e-4)


@pytest.mark.parametrize("order", [1, 4])
def test_reloaded_model_handles_edge_case_rows_and_token_skew(spark, tmp_path, order):
    skewed_row = (30, "the " * 100_000, "a")
    LanguageModel.train(
        make_edge_case_documents(spark, skewed_row), order, f"{tmp_path}/my model"
    )
    model = LanguageModel.load(spark, f"{tmp_path}/my model")
    reference_model = ReferenceKneserNeyModel(
        [row[1] for row in [*EDGE_CASE_ROWS, skewed_row]], order
    )
    rows = model.score(make_edge_case_documents(spark)).collect()
    assert_one_row_per_input(rows)
    expected = sorted(reference_model.score(row[1]) for row in EDGE_CASE_ROWS)
    assert sorted(row.score for row in rows) == pytest.approx(expected, rel=1e-4)


def test_handles_empty_table(spark):
    model = LanguageModel.train(documents(spark, []))
    assert model.score(documents(spark, ["a b"])).collect() == [
        (0, 3, 0, 0.0, 0.0, 1.0)
    ]
    assert model.score(documents(spark, [])).count() == 0


def test_hash_arrays_work_on_filesystem_accessible_only_via_spark(spark, tmp_path):
    mount_key = "fs.viewfs.mounttable.models.link./shared"
    spark.sparkContext._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    table = HashArrays.at(
        spark, "viewfs://models/shared/remote_sums", n_shards=4, width=1
    )
    keys = np.array([5, 2**63, 5], np.uint64)
    table.write(spark.createDataFrame(pa.table(table.blocks(keys, np.ones((3, 1))))))

    def look_up_sums(batches):
        yield pa.record_batch(
            {"sum": table.lookup(np.array([5, 2**62, 2**63], np.uint64))[:, 0]}
        )

    sums = (
        spark.range(1, numPartitions=1).mapInArrow(look_up_sums, "sum double").collect()
    )
    assert sums == [(2,), (0,), (1,)]
