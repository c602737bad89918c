"""Jobs for the corpus operators: train a model once, then apply it to any number of tables.

Inputs are Parquet paths, and ``output`` is a Parquet directory that must not already exist. Models
are versioned in the workspace, and jobs load the latest version.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.llm import (
    chat,
    decontamination,
    licenses,
    mixing,
    pii,
    quality,
    simhash,
    toxicity,
)
from affinity.llm.language_model import LanguageModel
from affinity.llm.neighbours import ForestIndex
from affinity.llm.quality import QualityModel
from affinity.llm.toxicity import ToxicityModel
from affinity.workspace import Workspace

_MODEL_NAMES = {
    ToxicityModel: "toxicity",
    QualityModel: "quality",
    LanguageModel: "language_model",
    ForestIndex: "vector_index",
}


def train_toxicity(workspace: Workspace, documents: str, labels: str) -> str:
    """Train the toxicity classifier on the ``toxic`` label column and save it."""
    docs = _read_parquet(workspace, documents)
    labels_df = _read_labels(workspace, labels, "toxic")
    return _publish(workspace, ToxicityModel.train(docs, labels_df))


def train_quality(
    workspace: Workspace, documents: str, labels: str, steps: int = 600
) -> str:
    """Train the quality classifier on the ``quality`` label column and save it."""
    docs = _read_parquet(workspace, documents)
    labels_df = _read_labels(workspace, labels, "quality")
    return _publish(workspace, QualityModel.train(docs, labels_df, n_steps=steps))


def train_language_model(workspace: Workspace, documents: str, order: int = 3) -> str:
    """Train an n-gram language model on the documents and save it."""
    with workspace.model(_MODEL_NAMES[LanguageModel]).publish() as model_dir:
        LanguageModel.train(_read_parquet(workspace, documents), order, model_dir)
    return model_dir


def index_vectors(workspace: Workspace, embeddings: str) -> str:
    """Build a nearest-neighbour index over the embeddings and save it."""
    return _publish(workspace, ForestIndex.build(_read_parquet(workspace, embeddings)))


def drop_toxic(
    workspace: Workspace, documents: str, output: str, threshold: float = 0.5
) -> DataFrame:
    """Keep the documents that the saved toxicity classifier scores below the threshold."""
    docs = _read_parquet(workspace, documents)
    model = _load_latest_model(workspace, ToxicityModel)
    return _write(toxicity.drop_toxic(docs, model, threshold), output)


def score_quality(workspace: Workspace, documents: str, output: str) -> DataFrame:
    """Score every document with the saved quality classifier."""
    docs = _read_parquet(workspace, documents)
    model = _load_latest_model(workspace, QualityModel)
    return _write(quality.score_quality(docs, model), output)


def score_perplexity(workspace: Workspace, documents: str, output: str) -> DataFrame:
    """Score every document with the saved language model."""
    return _write(
        _load_latest_model(workspace, LanguageModel).score(
            _read_parquet(workspace, documents)
        ),
        output,
    )


def search_vectors(
    workspace: Workspace, queries: str, output: str, k: int = 20, recall: float = 0.98
) -> DataFrame:
    """Find each query vector's nearest neighbours in the saved index."""
    queries_df = _read_parquet(workspace, queries)
    index = _load_latest_model(workspace, ForestIndex)
    return _write(
        index.search(queries_df, k, index.calibrate(queries_df, k, recall)), output
    )


def deduplicate(
    workspace: Workspace,
    documents: str,
    output: str,
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    docs = _read_parquet(workspace, documents)
    return _write(
        simhash.drop_near_duplicates(docs, shingle_words, max_distance), output
    )


def decontaminate(
    workspace: Workspace, documents: str, benchmark: str, output: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    docs = _read_parquet(workspace, documents)
    benchmark_df = _read_parquet(workspace, benchmark)
    return _write(decontamination.drop_contaminated(docs, benchmark_df), output)


def redact(workspace: Workspace, documents: str, output: str) -> DataFrame:
    """Replace PII in every document with placeholders."""
    return _write(
        pii.redact(_read_parquet(workspace, documents), pii.Tagger.train()), output
    )


def mix(
    workspace: Workspace, documents: str, weights: str, output: str, share: float = 1.0
) -> DataFrame:
    """Mix sources by weight, e.g. ``books=5,web=2``. Unlisted sources are excluded."""
    entries = (entry.rsplit("=", 1) for entry in weights.split(","))
    docs = _read_parquet(workspace, documents)
    source_weights = {name: float(value) for name, value in entries}
    plan = mixing.plan_mix(docs, mixing.weights_by_name(source_weights), share)
    return _write(mixing.apply_mix(docs, plan), output)


def scan_licenses(workspace: Workspace, documents: str, output: str) -> DataFrame:
    """List the licenses referenced in each document."""
    return _write(licenses.scan_licenses(_read_parquet(workspace, documents)), output)


def format_chats(
    workspace: Workspace, turns: str, output: str, speaker: str = "role"
) -> DataFrame:
    """Render every conversation as training text, once for each participant."""
    return _write(
        chat.render_perspectives(_read_parquet(workspace, turns), speaker), output
    )


JOBS: dict[str, Callable] = {
    "train-toxicity": train_toxicity,
    "train-quality": train_quality,
    "train-language-model": train_language_model,
    "index-vectors": index_vectors,
    "drop-toxic": drop_toxic,
    "score-quality": score_quality,
    "score-perplexity": score_perplexity,
    "search-vectors": search_vectors,
    "deduplicate": deduplicate,
    "decontaminate": decontaminate,
    "redact": redact,
    "mix": mix,
    "scan-licenses": scan_licenses,
    "format-chats": format_chats,
}


def _read_parquet(workspace: Workspace, path: str) -> DataFrame:
    return workspace.spark.read.parquet(path)


def _read_labels(workspace: Workspace, path: str, label_col: str) -> DataFrame:
    return _read_parquet(workspace, path).select(
        "doc_id", F.col(label_col).alias("label")
    )


def _write(df: DataFrame, output: str) -> DataFrame:
    df.write.parquet(output)
    return df.sparkSession.read.parquet(output)


def _publish(
    workspace: Workspace, model: ToxicityModel | QualityModel | ForestIndex
) -> str:
    with workspace.model(_MODEL_NAMES[type(model)]).publish() as model_dir:
        model.save(workspace.spark, model_dir)
    return model_dir


def _load_latest_model[Model](workspace: Workspace, model_cls: type[Model]) -> Model:
    return model_cls.load(
        workspace.spark, workspace.model(_MODEL_NAMES[model_cls]).latest()
    )
