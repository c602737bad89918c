"""Multinomial naive Bayes on TF-IDF weights, using exact terms or feature hashing.

Training is a single aggregation and the model is a table with one row per observed term, so
neither needs a vocabulary-sized vector.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.functions.numbers import double_array, grade
from affinity.functions.text import (
    count_terms,
    inverse_document_frequency,
    extract_terms,
)
from affinity.operators.joins import LookupTable
from affinity.operators.labelled import collect_class_counts
from affinity.operators.tfidf import compute_document_frequencies
from affinity.runtime import (
    run_concurrently,
    materialize,
    materialize_with_metrics,
    create_small_dataframe,
)

# Scores equal to this many decimal places are tied; ties go to the smallest label.
_TIE_DECIMALS = 6
_CLASS_SCHEMA = "label double, n_documents bigint, log_prior double, weight_sum double"
_HEADER_SCHEMA = (
    f"classes array<struct<{_CLASS_SCHEMA}>>, "
    "slots int, n_features bigint, smoothing double, n_weighted bigint"
)


class ClassStats(NamedTuple):
    label: float
    n_documents: int
    log_prior: float
    weight_sum: float


@dataclass(frozen=True)
class BayesModel:
    """A fitted classifier together with the term weighting it was trained with.

    ``terms`` has columns ``term``, ``idf`` and ``weights`` (total TF-IDF per entry in ``classes``,
    null where the term is absent). ``slots`` is the number of hash buckets, or None for exact terms.
    ``n_weighted`` is the number of documents used to compute ``idf``.
    """

    terms: DataFrame
    classes: list[ClassStats]
    slots: int | None
    n_features: int
    smoothing: float
    n_weighted: int

    def predict(self, documents: DataFrame, text: str, *key_cols: str) -> DataFrame:
        """Return ``key_cols``, ``predicted`` and ``log_score``. Keys must be unique per document."""
        if not self.classes:
            null_value = F.lit(None).cast("double")
            return documents.select(
                *key_cols, null_value.alias("predicted"), null_value.alias("log_score")
            )
        term_counts = F.inline_outer(
            count_terms(extract_terms(F.col(text), self.slots))
        )
        term_rows = self._gains.attach(documents.select(*key_cols, term_counts), "left")
        tfidf = F.col("tf") * F.coalesce("idf", F.lit(self._idf_of_unseen))
        gains = F.array(
            *(F.sum(tfidf * F.col("gains")[i]) for i in range(len(self.classes)))
        )
        totals = term_rows.groupBy(*key_cols).agg(
            F.sum(tfidf).alias("mass"), gains.alias("gains")
        )
        best = F.array_min(F.array(*map(self._outcome, range(len(self.classes)))))
        return totals.withColumn("best", best).select(
            *key_cols, "best.predicted", "best.log_score"
        )

    def reweighted(self, documents: DataFrame, text: str) -> "BayesModel":
        """Return a copy with IDF recomputed from ``documents`` and the likelihoods unchanged."""
        doc_freqs, n_documents = compute_document_frequencies(
            documents, extract_terms(F.col(text), self.slots)
        )
        idf = inverse_document_frequency(F.coalesce("df", F.lit(0)), n_documents).alias(
            "idf"
        )
        terms = self.terms.join(
            doc_freqs.table, "term", "full" if self.slots else "left"
        )
        return replace(
            self, terms=terms.select("term", idf, "weights"), n_weighted=n_documents
        )

    def class_table(self) -> DataFrame:
        """Return ``label``, ``n_documents``, ``log_prior`` and ``weight_sum`` for each class."""
        return create_small_dataframe(
            self.terms.sparkSession, self.classes, _CLASS_SCHEMA
        )

    def term_table(self) -> DataFrame:
        """Return ``weight``, ``log_likelihood`` and the class ``log_prior`` per label and term."""
        term_rows = self.terms.select(
            "term", F.posexplode("weights").alias("place", "weight")
        ).dropna()

        def get_class_value(values: Iterable[float]) -> Column:
            return F.get(double_array(values), F.col("place"))

        absent_log_likelihood = get_class_value(
            map(self._log_likelihood_of_absent, self.classes)
        )
        return term_rows.select(
            get_class_value(stats.label for stats in self.classes).alias("label"),
            "term",
            "weight",
            (absent_log_likelihood + self._gain(F.col("weight"))).alias(
                "log_likelihood"
            ),
            get_class_value(stats.log_prior for stats in self.classes).alias(
                "log_prior"
            ),
        )

    def save(self, folder: str) -> None:
        """Write the model to a new folder."""
        spark = self.terms.sparkSession
        classes = [stats._asdict() for stats in self.classes]
        header = (classes, self.slots, self.n_features, self.smoothing, self.n_weighted)
        run_concurrently(
            spark,
            partial(self.terms.write.parquet, f"{folder}/terms"),
            partial(
                create_small_dataframe(spark, [header], _HEADER_SCHEMA).write.parquet,
                f"{folder}/header",
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "BayesModel":
        (header,) = (
            spark.read.schema(_HEADER_SCHEMA).parquet(f"{folder}/header").collect()
        )
        schema = f"term {'int' if header.slots else 'string'}, idf double, weights array<double>"
        terms = spark.read.schema(schema).parquet(f"{folder}/terms")
        return cls(terms, [ClassStats(*row) for row in header.classes], *header[1:])

    def _outcome(self, class_index: int) -> Column:
        """Return a document's score for one class as a struct that sorts the best class first."""
        stats = self.classes[class_index]
        total_tfidf = F.coalesce("mass", F.lit(0.0))
        gain = F.coalesce(F.col("gains")[class_index], F.lit(0.0))
        score = (
            stats.log_prior + total_tfidf * self._log_likelihood_of_absent(stats) + gain
        )
        return F.struct(
            (-grade(score, _TIE_DECIMALS)).alias("loss"),
            F.lit(stats.label).alias("predicted"),
            score.alias("log_score"),
        )

    @cached_property
    def _gains(self) -> LookupTable:
        gains = F.transform("weights", lambda weight: self._gain(weight)).alias("gains")
        return LookupTable(self.terms.select("term", "idf", gains), "term")

    @property
    def _idf_of_unseen(self) -> float:
        """IDF for unseen terms. Empty hash buckets are still features; unknown exact terms get 0."""
        return math.log(self.n_weighted + 1) if self.slots else 0.0

    def _log_likelihood_of_absent(self, stats: ClassStats) -> float:
        return -math.log(stats.weight_sum / self.smoothing + max(self.n_features, 1))

    def _gain(self, weight: Column) -> Column:
        """Return the log-likelihood ratio of a term relative to one absent from the class."""
        return F.log1p(weight / self.smoothing)


def fit(
    documents: DataFrame, text: str, slots: int | None = None, smoothing: float = 1.0
) -> BayesModel:
    """Train in a single pass over documents with a numeric ``label``."""
    # Append a null sentinel term to every document, so its counts give the class sizes.
    term_counts = F.array_append(count_terms(extract_terms(F.col(text), slots)), None)
    term_rows = documents.select(F.col("label").cast("double"), F.inline(term_counts))
    totals = materialize(
        term_rows.groupBy("term", "label").agg(
            F.sum("tf").alias("tf"), F.count("*").alias("df")
        )
    )
    class_counts = collect_class_counts(
        totals.filter(F.col("term").isNull()).select("label", "df")
    )
    n_documents = sum(class_counts.values())

    idf = inverse_document_frequency(F.sum("df"), n_documents)
    weights = [
        idf * F.sum(F.when(F.col("label") == label, F.col("tf")))
        for label in class_counts
    ]
    terms = totals.dropna(subset="term").groupBy("term")
    terms, (n_terms, *weight_sums) = materialize_with_metrics(
        terms.agg(
            idf.alias("idf"), F.array(*weights).cast("array<double>").alias("weights")
        ),
        n_terms=F.count("*"),
        **{f"sum_{i}": F.sum(F.col("weights")[i]) for i in range(len(class_counts))},
    )
    smoothed_total = n_documents + smoothing * len(class_counts)
    classes = [
        ClassStats(
            label,
            count,
            math.log((count + smoothing) / smoothed_total),
            float(weight_sum),
        )
        for (label, count), weight_sum in zip(class_counts.items(), weight_sums)
    ]
    return BayesModel(terms, classes, slots, slots or n_terms, smoothing, n_documents)
