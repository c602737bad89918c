"""Jobs that train two-class models on a text file of ``category,text`` lines."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.functions.parsing import field
from affinity.functions.splits import DEFAULT_SEED, TEST, TRAIN, random_split
from affinity.functions.text import NUM_HASH_BUCKETS
from affinity.operators import bayes, labelled, linear, tree
from affinity.operators.checked import validate_condition
from affinity.runtime import run_concurrently, materialize, repartition_small_scan
from affinity.sources.text_files import TextFiles
from affinity.workspace import Workspace

TREE_MODEL = "text_tree"
TRAIN_SHARE = 0.7


def parse(workspace: Workspace, lines_df: DataFrame) -> DataFrame:
    """Parse lines into ``line_no``, ``label`` and ``body``, quarantining invalid ones."""
    result = labelled.parse_lines(lines_df)
    workspace.quarantine("labelled_lines", result.rejected)
    return result.valid


def train_tree(
    workspace: Workspace, files: TextFiles, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit and publish a decision tree, and return its predictions and test error."""
    texts_df = _split_texts(workspace, files, seed)
    model = publish_tree(workspace, texts_df.filter(F.col("subset") == TRAIN))
    predictions_df = materialize(model.predict(texts_df, "body").drop("body"))
    return predictions_df.withColumn(
        "test_error", labelled.error_rate(predictions_df, TEST)
    )


def publish_tree(workspace: Workspace, train_df: DataFrame) -> tree.Tree:
    """Fit a decision tree on labelled texts and save it as the latest model version."""
    model = tree.fit(train_df, "body", NUM_HASH_BUCKETS)
    with workspace.model(TREE_MODEL).publish() as model_dir:
        model.save(workspace.spark, model_dir)
    return model


def score_tree(workspace: Workspace, files: TextFiles) -> DataFrame:
    """Classify a file's lines with the saved tree, quarantining those without a text field.

    Lines without a valid category are still scored, with a null ``label``. The result is empty
    if the tree was trained on an empty dataset.
    """
    model = tree.Tree.load(workspace.spark, workspace.model(TREE_MODEL).latest())
    line = F.col("line")
    valid_df, rejected_df = validate_condition(
        files.numbered_lines(), field(line, 1) != "", "no text field"
    )
    workspace.quarantine("scored_lines", rejected_df)
    label = labelled.parse_label(line).alias("label")
    body = field(line, 1).alias("body")
    predictions_df = model.explain(
        repartition_small_scan(valid_df.select("line_no", label, body)), "body"
    ).drop("body")
    return predictions_df if model.nodes[tree.ROOT].n_rows else predictions_df.limit(0)


def split_by_line_number() -> Column:
    """Return a deterministic 70/30 train/test split based on the line number."""
    return F.when(F.pmod("line_no", F.lit(10)) < 7, TRAIN).otherwise(TEST)


def train_svm(
    workspace: Workspace, files: TextFiles, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit a linear SVM and return its margins, predictions, and training and test errors."""
    texts_df = _split_texts(workspace, files, seed)
    model = linear.fit(texts_df.filter(F.col("subset") == TRAIN), "body")
    return labelled.with_subset_error(
        materialize(model.predict(texts_df, "body").drop("body"))
    )


def compare_classifiers(texts_df: DataFrame) -> DataFrame:
    """Return the errors of naive Bayes, a decision tree and a linear SVM per ``subset``."""
    texts_df = materialize(texts_df)
    train_df = texts_df.filter(F.col("subset") == TRAIN)
    keep_cols = ["line_no", "label", "subset"]
    predictors = {
        "bayes": lambda: bayes.fit(train_df, "body", NUM_HASH_BUCKETS).predict(
            texts_df, "body", *keep_cols
        ),
        "tree": lambda: tree.fit(train_df, "body", NUM_HASH_BUCKETS).predict(
            texts_df, "body"
        ),
        "svm": lambda: linear.fit(train_df, "body", NUM_HASH_BUCKETS).predict(
            texts_df, "body"
        ),
    }

    def fit_predict(name: str) -> DataFrame:
        return predictors[name]().select(
            F.lit(name).alias("model"), *keep_cols, "predicted"
        )

    results = run_concurrently(
        texts_df.sparkSession, *(partial(fit_predict, name) for name in predictors)
    )
    return labelled.compute_binary_errors(
        reduce(DataFrame.unionByName, results), "model", "subset"
    )


def _split_texts(workspace: Workspace, files: TextFiles, seed: int) -> DataFrame:
    texts_df = repartition_small_scan(parse(workspace, files.numbered_lines()))
    return texts_df.withColumn(
        "subset", random_split(F.col("line_no"), TRAIN_SHARE, seed)
    )
