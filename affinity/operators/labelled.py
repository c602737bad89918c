"""Label parsing and error metrics for text classification."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affinity.functions.parsing import decimal_value, field
from affinity.functions.splits import TEST, TRAIN
from affinity.operators.checked import (
    ValidationResult,
    parse_and_validate,
    validate_condition,
)
from affinity.runtime import collect_if_within_limit, materialize

MAX_CLASSES = 10_000


def parse_labelled_articles(articles: DataFrame) -> ValidationResult:
    """Parse ``type_code`` into ``label``, rejecting articles where it is not numeric."""
    label = decimal_value(F.col("type_code"))
    valid, rejected = validate_condition(
        articles, label.isNotNull(), "type code is not a number"
    )
    return ValidationResult(valid.withColumn("label", label), rejected)


def parse_lines(lines: DataFrame) -> ValidationResult:
    """Read numbered ``category,text`` lines as ``label`` 0 or 1 and ``body``, the second field."""

    def rejection_reason(record: Column) -> Column:
        return (
            F.when(record.body.isNull(), "no comma")
            .when(record.label.isNull(), "category is not 0 or 1")
            .when(record.body == "", "text is empty")
        )

    line = F.col("line")
    return parse_and_validate(
        lines,
        rejection_reason,
        line_no=F.col("line_no"),
        label=parse_label(line),
        body=field(line, 1),
    )


def parse_label(line: Column) -> Column:
    """Return the line's category if it is 0 or 1, otherwise null."""
    category = decimal_value(field(line, 0))
    return F.when(category == 0, 0).when(category == 1, 1)


def collect_class_counts(counts: DataFrame) -> dict:
    """Collect per-label counts into a dict sorted by label."""
    rows = collect_if_within_limit(counts, MAX_CLASSES)
    if rows is None:
        raise ValueError(
            f"more than {MAX_CLASSES} distinct labels; is the label column an id?"
        )
    return dict(sorted(rows))


def error_rate(predictions: DataFrame, subset: str) -> Column:
    """Return the misclassification rate of ``subset`` as a scalar subquery."""
    misclassified = (F.col("predicted") != F.col("label")).cast("int")
    return (
        predictions.filter(F.col("subset") == subset).agg(F.avg(misclassified)).scalar()
    )


def with_subset_error(predictions: DataFrame) -> DataFrame:
    """Add ``subset_error``, the error rate of the row's subset (train or test)."""
    training_error, test_error = (
        error_rate(predictions, subset) for subset in (TRAIN, TEST)
    )
    subset_error = F.when(F.col("subset") == TRAIN, training_error).otherwise(
        test_error
    )
    return predictions.withColumn("subset_error", subset_error)


def compute_confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count rows per ``label`` and ``predicted``, adding the class share and overall error rate."""
    non_null_predictions = predictions.dropna(subset="predicted")
    counts = materialize(non_null_predictions.groupBy("label", "predicted").count())
    n = F.col("count")
    misclassified = F.col("label") != F.col("predicted")
    overall_error = counts.agg(
        F.sum(F.when(misclassified, n).otherwise(0)) / F.sum(n)
    ).scalar()
    class_share = n / F.sum(n).over(Window.partitionBy("label"))
    return counts.withColumn("class_share", class_share).withColumn(
        "error_rate", overall_error
    )


def compute_binary_errors(predictions: DataFrame, *keys: str) -> DataFrame:
    """Count rows, positives, false positives and false negatives per group, with the error rate."""
    label = F.col("label")
    predicted = F.col("predicted")
    return predictions.groupBy(*keys).agg(
        F.count("*").alias("n_lines"),
        F.count_if(label == 1).alias("n_positive"),
        F.count_if(predicted > label).alias("false_positives"),
        F.count_if(predicted < label).alias("false_negatives"),
        (F.count_if(predicted != label) / F.count("*")).alias("error_rate"),
    )
