"""Queries that train and compare binary classifiers on the labelled text file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.functions.splits import TRAIN
from affinity.jobs import texts
from affinity.operators import labelled, tree
from affinity.runtime import repartition_small_scan
from affinity.sources.inputs import read_input
from affinity.workspace import Workspace


def labelled_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid lines into label and text, and quarantine the rest with a reason."""
    workspace = Workspace.fresh(spark, data_dir)
    return texts.parse(workspace, workspace.read("labelled_lines"))


def text_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a decision tree and return per-line predictions and the error on the 30% test set."""
    workspace = Workspace.fresh(spark, data_dir)
    return texts.train_tree(workspace, workspace.as_text_files("labelled_lines"))


def text_tree_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every line that has text, labelled or not, with a saved and reloaded tree."""
    workspace = Workspace.fresh(spark, data_dir)
    files = workspace.as_text_files("labelled_lines")
    subset = texts.split_by_line_number()
    valid_df = labelled.parse_lines(files.numbered_lines()).valid
    texts.publish_tree(
        workspace, repartition_small_scan(valid_df.filter(subset == TRAIN))
    )
    subset = F.when(F.col("label").isNull(), "new").otherwise(subset).alias("subset")
    predictions_df = texts.score_tree(workspace, files)
    return predictions_df.select(
        "line_no", "label", subset, "leaf_no", "positive_share", "predicted"
    )


def text_svm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a linear SVM and return per-line margins and predictions, with train and test error."""
    workspace = Workspace.fresh(spark, data_dir)
    return texts.train_svm(workspace, workspace.as_text_files("labelled_lines"))


def text_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an interpretable term-based tree on all lines; return node splits and class counts."""
    return tree.fit(_read_labelled_texts(spark, data_dir), "body").node_table(spark)


def text_classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the errors of three classifiers on the same 70/30 train/test split."""
    subset = texts.split_by_line_number()
    return texts.compare_classifiers(
        _read_labelled_texts(spark, data_dir).withColumn("subset", subset)
    )


def _read_labelled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        labelled.parse_lines(read_input(spark, data_dir, "labelled_lines")).valid
    )
