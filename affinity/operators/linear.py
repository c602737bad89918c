"""Binary and multiclass linear support vector classifiers on hashed TF-IDF features."""

import math
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC, LinearSVCModel
from pyspark.ml.feature import IDF, CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.functions.text import NUM_HASH_BUCKETS, extract_terms
from affinity.operators.labelled import collect_class_counts
from affinity.runtime import cached, run_concurrently, materialize_with_metrics

# The solver makes many short passes, so scheduling overhead would dominate with smaller tasks.
_TOKENS_PER_TASK = 250_000
_MAX_CONCURRENT_FITS = 8


@dataclass(frozen=True)
class LinearClassifier:
    """One-vs-rest linear SVM. The binary case uses one model, with the greater label as positive.

    If the training data has fewer than two classes or no tokens, it always predicts the majority
    class, ``commonest``.
    """

    labels: list
    label_type: str
    commonest: float
    slots: int
    weighting: PipelineModel | None = None
    separators: tuple[LinearSVCModel, ...] = ()

    def predict(self, documents: DataFrame, text_col: str) -> DataFrame:
        """Add the ``predicted`` label and the ``margin`` of the model that determined it."""
        if not self.separators:
            majority_label = F.lit(self.commonest).cast(self.label_type)
            margin = F.when(majority_label > 0, 1.0).otherwise(-1.0)
            return documents.withColumns(
                {"margin": margin, "predicted": majority_label}
            )
        hashed = documents.withColumn(
            "slots", _hashed_term_strings(text_col, self.slots)
        )
        scored = self.weighting.transform(hashed)
        for model in self.separators:
            scored = model.transform(scored)
        margins = [
            vector_to_array(F.col(m.getRawPredictionCol()))[1] for m in self.separators
        ]
        scored = scored.select(*documents.columns, F.array(*margins).alias("margins"))
        margin = F.array_max("margins")
        if len(self.labels) == 2:
            class_idx = (margin > 0).cast("int")
        else:
            class_idx = F.array_position("margins", margin).cast("int") - 1
        predicted = F.get(F.lit(self.labels), class_idx).alias("predicted")
        return scored.select(*documents.columns, margin.alias("margin"), predicted)


def fit(
    documents: DataFrame,
    text_col: str,
    n_buckets: int = NUM_HASH_BUCKETS,
    iterations: int = 20,
    reg_param: float = 0.1,
) -> LinearClassifier:
    """Train a classifier by minimizing the hinge loss on documents with a numeric ``label``.

    Hash buckets seen in training are reindexed consecutively, which shrinks the solver's vectors
    to the vocabulary size. Unseen buckets would get a weight of 0 anyway.
    """
    spark = documents.sparkSession
    hashed, (n_tokens,) = materialize_with_metrics(
        documents.select(
            "label", _hashed_term_strings(text_col, n_buckets).alias("slots")
        ),
        n_tokens=F.sum(F.size("slots")),
    )
    class_counts = collect_class_counts(hashed.groupBy("label").count())
    labels = list(class_counts)
    majority_label = max(class_counts, key=class_counts.get, default=0)
    baseline = LinearClassifier(
        labels, dict(hashed.dtypes)["label"], majority_label, n_buckets
    )
    if len(labels) < 2 or n_tokens == 0:
        return baseline

    vectorizer = CountVectorizer(inputCol="slots", outputCol="tf", vocabSize=n_buckets)
    tfidf_model = Pipeline(
        stages=[vectorizer, IDF(inputCol="tf", outputCol="features")]
    ).fit(hashed)
    features = tfidf_model.transform(hashed).select("label", "features")

    def fit_one_vs_rest(train_df: DataFrame, class_idx: int) -> LinearSVCModel:
        estimator = LinearSVC(
            maxIter=iterations,
            regParam=reg_param,
            standardization=False,
            rawPredictionCol=f"raw_{class_idx}",
            predictionCol="",
        )
        binary_label = (F.col("label") == labels[class_idx]).cast("double")
        return estimator.fit(train_df.withColumn("label", binary_label))

    class_indices = [1] if len(labels) == 2 else range(len(labels))
    with cached(features.coalesce(math.ceil(n_tokens / _TOKENS_PER_TASK))) as train_df:
        fit_jobs = (
            partial(fit_one_vs_rest, train_df, class_idx) for class_idx in class_indices
        )
        models = run_concurrently(spark, *fit_jobs, at_once=_MAX_CONCURRENT_FITS)
    return replace(baseline, weighting=tfidf_model, separators=tuple(models))


def _hashed_term_strings(text_col: str, n_buckets: int) -> Column:
    return extract_terms(F.col(text_col), n_buckets).cast("array<string>")
