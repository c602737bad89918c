"""Queries that prepare demand and supply locations and keywords for matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.jobs import content, talent
from affinity.operators import keywords, segmentation
from affinity.runtime import repartition_small_scan
from affinity.sources.inputs import read_input
from affinity.workspace import Workspace


def talent_geo_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each record's location names and coordinates, and return the stored table."""
    return content.store_located(Workspace.fresh(spark, data_dir))


def talent_keywords_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse declared keywords into weighted rows, quarantining invalid entries."""
    return talent.parse_keywords(Workspace.fresh(spark, data_dir))


def talent_keywords_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top ten keywords by TF-IDF from each record's content."""
    return keywords.extract_keywords(_read_records(spark, data_dir), F.col("content"))


def talent_keywords_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each record's extracted and declared keywords as one JSON object."""
    return keywords.build_json_profiles(_read_records(spark, data_dir))


def unspaced_text_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ten keywords per record, weighted by part of speech and occurrence in the title.

    Word segmentation handles text without spaces.
    """
    word_list = read_input(spark, data_dir, "word_list")
    return segmentation.extract_weighted_keywords(
        _read_records(spark, data_dir), word_list
    )


def keyword_supply_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand count minus supply count per province and declared keyword."""
    return keywords.compute_supply_gap(
        _read_records(spark, data_dir), read_input(spark, data_dir, "provinces")
    )


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(talent.read_records(Workspace.fresh(spark, data_dir)))
