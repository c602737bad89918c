"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes a session, the previous stage's output and the data directory. All but the last
preserve the input columns, regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.llm import decontamination, mixing, pii, queries, simhash, toxicity
from affinity.llm.tables import read_documents, read_table
from affinity.runtime import get_checkpoint_dir
from affinity.sources.folders import generate_run_id


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``.

    Null and empty texts are retained, as are duplicates of non-toxic rows.
    """
    return toxicity.drop_toxic(
        docs, queries.toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group.

    Null and empty texts are treated as duplicates of each other.
    """
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing a benchmark item from ``sf_dir``. Null and empty texts are retained."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders in every row and recompute ``n_chars``.

    A null text stays null and keeps its original ``n_chars``.
    """
    redacted_df = pii.redact(docs, pii.Tagger.train())
    return redacted_df.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights, with up to three copies per row, numbered by ``copy_no``.

    A null source is treated as its own source. Null and blank texts are excluded.
    """
    plan = mixing.plan_mix(docs, mixing.round_robin_weights(*queries.SOURCE_WEIGHTS))
    return mixing.apply_mix(docs, plan)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written under the checkpoint directory.
    """
    output_dir = f"{get_checkpoint_dir(spark)}/affinity/corpus/{generate_run_id()}"
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
