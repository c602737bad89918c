"""Tests for article feature extraction and classification."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from affinity.functions.text import NUM_HASH_BUCKETS, tokens
from affinity.jobs import articles as jobs
from affinity.operators import bayes, joins
from affinity.operators.labelled import parse_labelled_articles
from affinity.plans import articles, articles_sql
from affinity.plans.common_sql import parse_decimal_sql
from tests.support import (
    parametrize_with_sql,
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    fetch_sql_rows,
    write_input,
)


class CollisionFree:
    """Reference implementation of the hashed Naive Bayes classifier without hash collisions."""

    def __init__(self, data_dir: str, holdout_ids: frozenset[str] = frozenset()):
        labels = dict(
            fetch_sql_rows(
                data_dir, f"SELECT id, {parse_decimal_sql('type_code')} FROM articles"
            )
        )
        self.counts = {id_: {} for id_ in labels}
        for id_, term, tf, *_ in fetch_sql_rows(data_dir, articles_sql.TERM_WEIGHTS):
            self.counts[id_][term] = tf
        train_ids = [
            id_ for id_ in labels.keys() - holdout_ids if labels[id_] is not None
        ]
        self.sizes = Counter(labels[id_] for id_ in train_ids)
        self.df = Counter(term for id_ in train_ids for term in self.counts[id_])
        self.weights = {label: Counter() for label in sorted(self.sizes)}
        for id_ in train_ids:
            self.weights[labels[id_]].update(self.features(id_))
        self.totals = {
            label: weights.total() for label, weights in self.weights.items()
        }

    def features(self, id_: str) -> dict[str, float]:
        n = self.sizes.total()
        return {
            t: tf * math.log((n + 1) / (self.df[t] + 1))
            for t, tf in self.counts[id_].items()
        }

    def log_prior(self, label: float) -> float:
        return math.log(
            (self.sizes[label] + 1) / (self.sizes.total() + len(self.sizes))
        )

    def predict(self, id_: str) -> float:
        features = self.features(id_)

        def log_score(label: float) -> float:
            weights = self.weights[label]
            divisor = self.totals[label] + NUM_HASH_BUCKETS
            log_probs = (
                x * math.log((weights[t] + 1) / divisor) for t, x in features.items()
            )
            return self.log_prior(label) + sum(log_probs)

        return max(self.weights, key=log_score)

    def agreement(self, rows: list[tuple]) -> float:
        return np.mean([self.predict(id_) == label for id_, _, label in rows])


@parametrize_with_sql(
    {
        articles.article_tfidf: articles_sql.TERM_WEIGHTS,
        articles.article_bayes_term_model: articles_sql.TERM_MODEL,
        articles.article_bayes_term_predict: articles_sql.TERM_PREDICTIONS,
        articles.article_bayes_reweighted_predict: articles_sql.REWEIGHTED_PREDICTIONS,
        articles.article_bayes_confusion: articles_sql.HOLDOUT_CONFUSION,
    }
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


def test_predictions_match_when_vocabulary_exceeds_broadcast_threshold(
    spark, odd_dir, configure
):
    configure(joins.BROADCAST_BYTES, 0)
    configure(joins.ROWS_PER_SALT, 20)
    predictions_df = articles.article_bayes_term_predict(spark, odd_dir)
    assert_matches_sql(predictions_df, odd_dir, articles_sql.TERM_PREDICTIONS)


def test_empty_training_set_yields_no_predictions(spark, tmp_path):
    # The only labelled article has an id that hashes into the holdout set.
    write_input(
        tmp_path, "articles", [("1", "7", "some words"), ("2", None, "more words")]
    )
    assert articles.article_bayes_confusion(spark, str(tmp_path)).isEmpty()


def test_scores_match_spark_ml_naive_bayes(workspace):
    train_df = parse_labelled_articles(workspace.read("articles")).valid
    train_df = train_df.withColumn("label", F.abs("label") * 2)
    stages = [
        CountVectorizer(inputCol="tokens", outputCol="tf"),
        IDF(inputCol="tf", outputCol="features"),
        NaiveBayes(smoothing=0.5),
    ]
    tokenized_df = train_df.withColumn("tokens", tokens(F.col("content")))
    expected_df = Pipeline(stages=stages).fit(tokenized_df).transform(tokenized_df)
    max_score = F.array_max(vector_to_array(F.col("rawPrediction"))).alias("log_score")
    actual_df = bayes.fit(train_df, "content", smoothing=0.5).predict(
        train_df, "content", "id"
    )
    assert_same_rows(actual_df.drop("predicted"), expected_df.select("id", max_score))


def test_feature_hashing_preserves_token_counts_with_few_collisions(spark, data_dir):
    exact = fetch_sql_rows(data_dir, articles_sql.TERM_WEIGHTS)
    hashed = collect_sorted_rows(articles.article_hashed_features(spark, data_dir))
    ((n_docs,),) = fetch_sql_rows(data_dir, "SELECT count(*) FROM articles")
    lengths = [
        Counter(row[0] for row in rows for _ in range(row[2]))
        for rows in (exact, hashed)
    ]
    docs_per_bucket = Counter(bucket for _, bucket, *_ in hashed)
    assert lengths[0] == lengths[1] and 0.99 * len(exact) <= len(hashed) <= len(exact)
    for _, bucket, tf, doc_freq, tfidf in hashed:
        assert 0 <= bucket < NUM_HASH_BUCKETS and doc_freq == docs_per_bucket[bucket]
        assert math.isclose(tfidf, tf * math.log((n_docs + 1) / (doc_freq + 1)))


def test_splits_match_train_fractions_in_every_class(spark, large_dir):
    fractions = (
        F.avg((F.col(f"subset_{pct}") == "train").cast("int")) for pct in (70, 60)
    )
    by_class = articles.article_split(spark, large_dir).rollup("type_code")
    for _, n, *actual in by_class.agg(F.count("*"), *fractions).collect():
        assert actual == pytest.approx([0.7, 0.6], abs=2.5 / math.sqrt(n))


def test_saved_model_contains_class_priors_and_weights(spark, small_dir):
    model = CollisionFree(small_dir)
    class_stats = articles.article_bayes_train_job(spark, small_dir).collect()
    assert {row.label: row.n_articles for row in class_stats} == model.sizes
    for row in class_stats:
        assert row.log_prior == pytest.approx(model.log_prior(row.label))
        assert row.weight_sum == pytest.approx(model.totals[row.label], rel=0.03)


@pytest.mark.parametrize(
    "query", [articles.article_bayes_score_job, articles.article_classify_stream]
)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_hashed_predictions_agree_with_collision_free_model(
    spark, request, folder, query
):
    folder = request.getfixturevalue(folder)
    model = CollisionFree(folder)
    rows = collect_sorted_rows(query(spark, folder))
    assert [row[0] for row in rows] == sorted(model.counts)
    assert model.agreement(rows) >= 0.95


def test_holdout_articles_are_excluded_from_training(spark, small_dir):
    rows = collect_sorted_rows(articles.article_bayes_holdout_job(spark, small_dir))
    model = CollisionFree(small_dir, frozenset(row[0] for row in rows))
    n = model.sizes.total() + len(rows)
    assert len(rows) == pytest.approx(0.4 * n, abs=2.5 * math.sqrt(n))
    assert model.agreement(rows) >= 0.95


def test_scoring_requires_saved_model_and_is_idempotent(workspace):
    with pytest.raises(FileNotFoundError):
        jobs.score(workspace)
    jobs.train(workspace)
    assert collect_sorted_rows(jobs.score(workspace)) == collect_sorted_rows(
        jobs.score(workspace)
    )
    assert (
        jobs.score(workspace, reweight=True).count()
        == workspace.read("articles").count()
    )
    quarantined_df = (
        workspace.read("articles_quarantine").select("type_code").distinct()
    )
    assert collect_sorted_rows(quarantined_df) == [("",), ("other",), (None,)]


def test_multiclass_svm_beats_majority_class_baseline(spark, small_dir):
    rows = articles.article_svm_multiclass(spark, small_dir).collect()
    baseline_error = 1 - max(Counter(row.label for row in rows).values()) / len(rows)
    for subset in ("train", "test"):
        subset_rows = [row for row in rows if row.subset == subset]
        (error,) = {row.subset_error for row in subset_rows}
        assert error == pytest.approx(
            np.mean([r.label != r.predicted_label for r in subset_rows])
        )
        assert error < 0.75 * baseline_error


def test_holdout_job_is_idempotent(workspace):
    first, second = (collect_sorted_rows(jobs.holdout(workspace)) for _ in range(2))
    assert first and first == second
