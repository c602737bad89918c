"""Queries for article feature extraction, train/test splitting and classification."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.functions.splits import DEFAULT_SEED, TEST, TRAIN, md5_split, random_split
from affinity.functions.text import NUM_HASH_BUCKETS, extract_terms, tokens
from affinity.jobs import articles
from affinity.operators import bayes, labelled, linear
from affinity.operators.tfidf import compute_tfidf
from affinity.runtime import materialize, repartition_small_scan
from affinity.sources.inputs import read_input
from affinity.streaming import feeds, scoring
from affinity.workspace import Workspace


def article_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign articles to 70/30 and 60/40 train/test splits, deterministic for a given seed."""
    return read_input(spark, data_dir, "articles").select(
        "id",
        "type_code",
        random_split(F.col("id"), 0.7, seed).alias("subset_70"),
        random_split(F.col("id"), 0.6, seed).alias("subset_60"),
    )


def article_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each term in each article."""
    return compute_tfidf(
        _read_articles(spark, data_dir), tokens(F.col("content")), "id"
    )


def article_hashed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sparse TF-IDF vectors over 500,000 hash buckets, one row per vector entry."""
    weights = compute_tfidf(
        _read_articles(spark, data_dir),
        extract_terms(F.col("content"), NUM_HASH_BUCKETS),
        "id",
    )
    return weights.withColumnsRenamed({"term": "slot", "tfidf": "feature"})


def article_bayes_term_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit naive Bayes on unhashed terms and return the class priors and term likelihoods."""
    return bayes.fit(_read_labelled_articles(spark, data_dir), "content").term_table()


def article_bayes_term_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each article's class and score using naive Bayes on unhashed terms."""
    model = bayes.fit(_read_labelled_articles(spark, data_dir), "content")
    predictions = model.predict(
        _read_articles(spark, data_dir), "content", "id", "type_code"
    )
    return predictions.withColumnRenamed("predicted", "predicted_label")


def article_bayes_reweighted_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each article's class with IDF recomputed on the scoring dataset."""
    articles_df = _read_articles(spark, data_dir)
    model = bayes.fit(_read_labelled_articles(spark, data_dir), "content").reweighted(
        articles_df, "content"
    )
    predictions = model.predict(articles_df, "content", "id", "type_code")
    return predictions.withColumnRenamed("predicted", "predicted_label")


def article_bayes_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of the unhashed naive Bayes model on a 40% holdout set."""
    split_df = _train_test_split(spark, data_dir)
    model = bayes.fit(split_df.filter(F.col("subset") == TRAIN), "content")
    predictions = model.predict(
        split_df.filter(F.col("subset") == TEST), "content", "id", "label"
    )
    column_renames = {"predicted": "predicted_label", "count": "n_articles"}
    return labelled.compute_confusion_matrix(predictions).withColumnsRenamed(
        column_renames
    )


def article_svm_multiclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify labelled articles with one-vs-rest linear models and add train/test error rates."""
    split_df = _train_test_split(spark, data_dir)
    model = linear.fit(split_df.filter(F.col("subset") == TRAIN), "content")
    predictions = model.predict(split_df, "content").select(
        "id", "label", "subset", "predicted"
    )
    evaluated_df = labelled.with_subset_error(materialize(predictions))
    return evaluated_df.withColumnRenamed("predicted", "predicted_label")


def article_bayes_train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the hashed naive Bayes model, and return its class table."""
    classes = articles.load_model(
        _prepare_trained_workspace(spark, data_dir)
    ).class_table()
    return classes.withColumnRenamed("n_documents", "n_articles")


def article_bayes_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify all articles with the saved model and return the result table."""
    return articles.score(_prepare_trained_workspace(spark, data_dir))


def article_bayes_holdout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 60% of the labelled articles, classify the rest and return the result table."""
    return articles.holdout(Workspace.fresh_catalog(spark, data_dir, "articles"))


def article_classify_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all articles as a stream and return the saved model's predictions."""
    workspace = _prepare_trained_workspace(spark, data_dir)
    feeds.replay(workspace, "articles", scoring.classify_articles)
    return workspace.read(scoring.ARTICLE_TABLE).drop("batch_no")


def _read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_input(spark, data_dir, "articles"))


def _read_labelled_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled.parse_labelled_articles(_read_articles(spark, data_dir)).valid


def _train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_labelled_articles(spark, data_dir).withColumn(
        "subset", md5_split(F.col("id"), 0.6)
    )


def _prepare_trained_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    workspace = Workspace.fresh_catalog(spark, data_dir, "articles")
    articles.train(workspace)
    return workspace
