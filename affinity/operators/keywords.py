"""The keywords of demand and supply records, declared or extracted from their text.

Records are identified by ``side`` and ``id``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.functions.keywords import (
    declared_keywords,
    split_entries,
    get_entry_error,
    deduplicate_keywords,
    empty_keywords,
)
from affinity.functions.numbers import grade
from affinity.functions.text import tokens
from affinity.operators.checked import ValidationResult
from affinity.operators.joins import LookupTable
from affinity.operators.ranking import top_k_per_group
from affinity.operators.tfidf import compute_tfidf

DEMAND, SUPPLY = "demand", "supply"
RECORD_KEYS = ["side", "id"]
# Sorting is fastest with the highest-cardinality key first.
RECORD_GROUP_KEYS = ["id", "side"]
KEYWORDS_PER_TEXT = 10

_DECIMALS = 9


def parse_declared_keywords(records: DataFrame) -> ValidationResult:
    """Return a row per record and declared ``keyword`` with its ``weight``; reject invalid entries."""
    words = F.col("words")
    entries = records.select(
        *RECORD_KEYS, F.explode(split_entries(words)).alias("entry")
    )
    valid = records.select(*RECORD_KEYS, F.inline(declared_keywords(words)))
    validated = entries.withColumn("reason", get_entry_error(F.col("entry")))
    return ValidationResult(valid, validated.dropna(subset="reason"))


def extract_keywords(
    records: DataFrame, text: Column, k: int = KEYWORDS_PER_TEXT
) -> DataFrame:
    """Return each record's top ``k`` terms by ``tfidf``, with term frequency as the ``weight``."""
    terms = compute_tfidf(records, tokens(text), *RECORD_KEYS)
    sort_keys = [grade(F.col("tfidf"), _DECIMALS).desc(), "term"]
    top_terms = top_k_per_group(
        terms, RECORD_GROUP_KEYS, sort_keys, k, "keyword_rank"
    ).drop("df")
    return top_terms.withColumnsRenamed({"term": "keyword", "tf": "weight"})


def with_extracted_keywords(records: DataFrame, text: Column) -> DataFrame:
    """Add a ``keywords`` array extracted from ``text``; it is empty if the text has no tokens."""
    entry = F.struct("keyword", F.col("weight").cast("double").alias("weight"))
    by_record = extract_keywords(records, text).groupBy(*RECORD_GROUP_KEYS)
    profiles = by_record.agg(F.collect_list(entry).alias("keywords"))
    profile = F.coalesce(F.sort_array("keywords"), empty_keywords())
    return records.join(profiles, RECORD_GROUP_KEYS, "left").withColumn(
        "keywords", profile
    )


def build_json_profiles(records: DataFrame) -> DataFrame:
    """Build a JSON keyword profile for each record.

    Keywords extracted from title and content are merged with declared ones, which take precedence.
    """
    extracted = with_extracted_keywords(records, F.concat_ws(" ", "title", "content"))
    merged = deduplicate_keywords(
        F.concat("keywords", declared_keywords(F.col("words")))
    )
    return extracted.select(*RECORD_KEYS, merged.alias("merged")).select(
        *RECORD_KEYS,
        F.size("merged").alias("n_keywords"),
        F.array_max("merged.weight").alias("max_weight"),
        F.to_json(F.map_from_entries("merged")).alias("profile_json"),
    )


def compute_supply_gap(records: DataFrame, provinces: DataFrame) -> DataFrame:
    """Return demand and supply counts and their difference per province and declared keyword."""
    with_province = (
        LookupTable(provinces, "province_code")
        .attach(records, "left")
        .fillna("", "province_name")
    )
    record_keywords = with_province.select(
        "side", "province_name", F.inline(declared_keywords(F.col("words")))
    )
    counts = record_keywords.groupBy("province_name", "keyword").agg(
        F.count_if(F.col("side") == DEMAND).alias("n_demands"),
        F.count_if(F.col("side") == SUPPLY).alias("n_supplies"),
    )
    return counts.withColumn("gap", F.col("n_demands") - F.col("n_supplies"))
