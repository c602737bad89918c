"""Queries that run each corpus operator with production settings on a data directory's tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.llm import chat, decontamination, licenses, mixing, pii, simhash
from affinity.llm.language_model import LanguageModel
from affinity.llm.neighbours import ForestIndex
from affinity.llm.quality import QualityModel, score_quality
from affinity.llm.tables import is_in_fold, read_documents, read_table
from affinity.llm.toxicity import ToxicityModel, score_toxicity

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.7


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding itself."""
    vectors = read_table(spark, sf_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % 20 == 0)
    index = ForestIndex.build(vectors)
    return index.search(queries, k=20, reach=index.calibrate(queries, k=20))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    docs = read_documents(spark, sf_dir)
    groups = simhash.near_duplicate_groups(docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words sampled per document in a corpus-sized mix with at most three copies each."""
    plan = mixing.plan_mix(
        read_documents(spark, sf_dir), mixing.round_robin_weights(*SOURCE_WEIGHTS)
    )
    return mixing.count_sampled_words(plan)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different values."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontamination.flag_contaminated(read_documents(spark, sf_dir), benchmark)


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's licenses and the count and positions of its base phrase matches."""
    base_labels = F.sort_array(F.array_distinct("base_places.label"))
    return licenses.scan_licenses(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        F.size("base_places").cast("long").alias("n_base"),
        F.array_min("base_places.first").alias("first_word"),
        F.array_max("base_places.first").alias("last_word"),
        F.array_join(base_labels, ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train the toxicity classifier, holding out one fifth of the documents."""
    labels = _read_training_labels(spark, sf_dir, "toxic", is_in_fold(0, of=5))
    return ToxicityModel.train(read_table(spark, sf_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being toxic."""
    scores = score_toxicity(
        read_documents(spark, sf_dir), toxicity_model(spark, sf_dir)
    )
    return _with_prediction(scores, is_in_fold(0, of=5), TOXICITY_THRESHOLD)


def chat_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render each conversation as training text with a loss mask, once per participant."""
    return chat.render_perspectives(read_table(spark, sf_dir, "conversations"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being high quality; training holds out a quarter."""
    held_out = is_in_fold(2, of=4)
    labels = _read_training_labels(spark, sf_dir, "quality", held_out)
    model = QualityModel.train(read_table(spark, sf_dir, "documents"), labels)
    scores = score_quality(read_documents(spark, sf_dir), model)
    return _with_prediction(scores, held_out, QUALITY_THRESHOLD)


def pii_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of the pattern-matched spans."""

    def format_spans(col_name: str) -> Column:
        fields = F.transform(
            col_name, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(fields, ",")

    def count_spans(kind: str) -> Column:
        spans = F.filter("pattern_spans", lambda span: span["kind"] == kind)
        return F.size(spans).cast("long").alias(f"n_{kind}")

    return pii.detect_pii(read_documents(spark, sf_dir), pii.Tagger.train()).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans("pattern_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def perplexities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on four fifths of the corpus."""
    docs = read_documents(spark, sf_dir)
    held_out = is_in_fold(1, of=5)
    model = LanguageModel.train(docs.filter(~held_out), order=3)
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def _read_training_labels(
    spark: SparkSession, sf_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    labels = read_table(spark, sf_dir, "labels").filter(~held_out)
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _with_prediction(
    scores: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)
