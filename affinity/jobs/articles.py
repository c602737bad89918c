"""Jobs that train, apply and evaluate a naive Bayes classifier on the ``articles`` table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.functions.splits import DEFAULT_SEED, TRAIN, random_split
from affinity.functions.text import NUM_HASH_BUCKETS
from affinity.operators import bayes
from affinity.operators.bayes import BayesModel
from affinity.operators.labelled import parse_labelled_articles
from affinity.runtime import run_concurrently, repartition_small_scan
from affinity.workspace import Workspace

MODEL = "article_bayes"
RESULT_TABLE = "article_classes"
HOLDOUT_TABLE = "article_holdout_classes"


def train(workspace: Workspace) -> None:
    """Train on all labelled articles and publish the model with its term weights."""
    model = _fit(workspace, _read_labelled_articles(workspace))
    with workspace.model(MODEL).publish() as folder:
        model.save(folder)


def load_model(workspace: Workspace) -> BayesModel:
    """Load the latest published classifier."""
    return BayesModel.load(workspace.spark, workspace.model(MODEL).latest())


def classify(model: BayesModel, articles_df: DataFrame) -> DataFrame:
    """Return ``article_id``, ``type_code`` and ``predicted_label`` for each article."""
    predictions_df = model.predict(articles_df, "content", "id", "type_code").drop(
        "log_score"
    )
    return predictions_df.toDF("article_id", "type_code", "predicted_label")


def score(workspace: Workspace, reweight: bool = False) -> DataFrame:
    """Classify all articles with the saved model, then overwrite and return the result table.

    With ``reweight``, IDF weights are computed from these articles instead of the training set.
    """
    articles_df = repartition_small_scan(workspace.read("articles"))
    model = load_model(workspace)
    if reweight:
        model = model.reweighted(articles_df, "content")
    return workspace.store(RESULT_TABLE, classify(model, articles_df))


def holdout(
    workspace: Workspace, train_share: float = 0.6, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Train on a fraction of the labelled articles and append holdout predictions to a table."""
    labelled_df = _read_labelled_articles(workspace)
    is_train = random_split(F.col("id"), train_share, seed) == TRAIN
    table = workspace.table(HOLDOUT_TABLE)
    predictions_df = classify(
        _fit(workspace, labelled_df.filter(is_train)), labelled_df.filter(~is_train)
    )
    table.append_missing(predictions_df, ["article_id"])
    return table.read()


def _read_labelled_articles(workspace: Workspace) -> DataFrame:
    return parse_labelled_articles(
        repartition_small_scan(workspace.read("articles"))
    ).valid


def _fit(workspace: Workspace, train_df: DataFrame) -> BayesModel:
    unlabelled_df = parse_labelled_articles(workspace.read("articles")).rejected
    model, _ = run_concurrently(
        workspace.spark,
        partial(bayes.fit, train_df, "content", NUM_HASH_BUCKETS),
        partial(workspace.quarantine, "articles", unlabelled_df),
    )
    return model
