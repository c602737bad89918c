"""Queries that match demands and supplies by keyword similarity, time overlap and proximity."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.functions.keywords import declared_keywords, empty_keywords
from affinity.jobs import content, talent
from affinity.operators import match_reports, matching, profiles
from affinity.operators.keyword_matching import keyword_matches
from affinity.operators.keywords import DEMAND, SUPPLY
from affinity.operators.overlap import summarize_overlaps
from affinity.runtime import create_small_dataframe
from affinity.sources.inputs import read_input
from affinity.streaming import feeds, scoring
from affinity.workspace import Workspace

NEW_SINCE = datetime(2024, 6, 1)
# Coordinates (lat, lng) used for the single-demand query.
QUERY_POSITION = (156.12334, 112.3345)

_MATCH_COLUMN_RENAMES = {
    "subject_id": "demand_id",
    "candidate_id": "supply_id",
    "rank": "match_rank",
}


def match_demand_to_supply_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten supplies per demand and return the result table."""
    return talent.run_mode(
        _create_catalog_workspace(spark, data_dir, DEMAND, SUPPLY), "1"
    )


def match_demand_to_demand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most similar demands per demand and return the result table."""
    return talent.run_mode(_create_catalog_workspace(spark, data_dir, DEMAND), "2")


def match_supply_to_demand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten demands per supply and return the result table."""
    return talent.run_mode(
        _create_catalog_workspace(spark, data_dir, DEMAND, SUPPLY), "3"
    )


def match_supply_to_supply_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most similar supplies per supply and return the result table."""
    return talent.run_mode(_create_catalog_workspace(spark, data_dir, SUPPLY), "4")


def match_all_modes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four modes and return the result table, repeating mode 3 to simulate a restart."""
    workspace = _create_catalog_workspace(spark, data_dir, DEMAND, SUPPLY)
    for mode in ("1", "2", "3", "3"):
        talent.run_mode(workspace, mode)
    return talent.run_mode(workspace, "4")


def match_one_record_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each mode's first record, repeat the first request and return the result table."""
    workspace = _create_catalog_workspace(spark, data_dir, DEMAND, SUPPLY)
    records_with_end_time = talent.read_records(workspace).filter(
        F.col("end_time").isNotNull()
    )
    min_id_by_side = dict(
        records_with_end_time.groupBy("side").agg(F.min("id")).collect()
    )
    result_df = create_small_dataframe(spark, [], talent.RESULT_SCHEMA)
    for mode in (*talent.MODES, talent.FIRST_MODE):
        if (side := talent.MODES[mode][0]) in min_id_by_side:
            result_df = talent.match_record(workspace, min_id_by_side[side], mode)
    return result_df


def match_new_demands_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all demands as a stream and return the interim recommendations."""
    workspace = Workspace.fresh(spark, data_dir)
    feeds.replay(workspace, "talent_demand", scoring.match_demands)
    return workspace.read(talent.INTERIM_TABLE).drop("batch_no")


def match_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store baseline matches for records created before ``NEW_SINCE``, then merge in newer ones."""
    workspace = Workspace.fresh(spark, data_dir)
    talent.store_baseline(workspace, NEW_SINCE)
    return talent.refresh(workspace, NEW_SINCE)


def mutual_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand-supply pairs that rank in each other's top ten."""
    return talent.find_mutual_matches(Workspace.fresh(spark, data_dir))


def match_other_demands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar demands per demand, excluding self-matches."""
    return talent.match(Workspace.fresh(spark, data_dir), "2", include_self=False)


def match_score_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten supplies per demand with keyword, time and location score components."""
    profile_dfs = _read_profiles_with_end_time(spark, data_dir)
    breakdown_df = match_reports.breakdown(
        matching.top_matches(*profile_dfs), *profile_dfs
    )
    return breakdown_df.withColumnsRenamed(talent.RESULT_COLUMN_MAPPING)


def match_approx_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the top ten supplies per demand, stopping early once the top nine are exact."""
    profile_dfs = _read_profiles_with_end_time(spark, data_dir)
    matches = matching.top_matches(*profile_dfs, slack=1)
    return matches.withColumnsRenamed(talent.RESULT_COLUMN_MAPPING)


def match_legacy_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each demand's highest and nine lowest scores for comparison with legacy results."""
    matches = match_reports.legacy_cut(*_read_profiles_with_end_time(spark, data_dir))
    return matches.withColumnsRenamed(talent.RESULT_COLUMN_MAPPING)


def keyword_match_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten supplies per demand by declared keywords, with both similarity metrics."""
    demands, supplies = _read_all_profiles(
        spark, data_dir, declared_keywords(F.col("words"))
    )
    return keyword_matches(demands, supplies).withColumnsRenamed(_MATCH_COLUMN_RENAMES)


def time_overlap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contained and overlapping supply intervals per demand and sum their time scores."""
    demands, supplies = _read_all_profiles(spark, data_dir, empty_keywords())
    return summarize_overlaps(demands, supplies).withColumnRenamed("id", "demand_id")


def nearest_supplies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest supplies per demand."""
    matches = matching.nearest(*_read_all_profiles(spark, data_dir, empty_keywords()))
    return matches.withColumnsRenamed({**_MATCH_COLUMN_RENAMES, "score": "proximity"})


def content_match_all_demands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten supplies per demand using extracted keywords and geocoded locations."""
    return content.match_all(Workspace.fresh(spark, data_dir))


def content_match_one_demand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten supplies for the demand with the smallest id, at ``QUERY_POSITION``."""
    workspace = Workspace.fresh(spark, data_dir)
    demand_id = workspace.read("talent_demand").agg(F.min("id")).collect()[0][0]
    return content.match_one(workspace, demand_id, *QUERY_POSITION)


def located_match_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten supplies per demand, with the locations of both.

    Matching reads only the stored geocoded records.
    """
    workspace = Workspace.fresh_catalog(spark, data_dir)
    content.store_located(replace(workspace, data_dir=data_dir))
    return content.match_located(workspace)


def demand_top_score_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ALS latent factors on each demand's top fifty matches instead of all pairs."""
    return content.factorize_best_scores(Workspace.fresh(spark, data_dir))


def demand_score_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all positive scores to files and summarize the exported rows per demand."""
    scores = content.read_scores(_prepare_scored_workspace(spark, data_dir))
    return scores.groupBy(F.col("subject_id").alias("demand_id")).agg(
        F.count("*").alias("n_pairs"),
        F.sum("score").alias("score_sum"),
        F.max("score").alias("best_score"),
    )


def demand_score_als_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ALS on the exported scores and return each demand's subject and candidate factors."""
    return content.factorize_scores(_prepare_scored_workspace(spark, data_dir))


def _create_catalog_workspace(
    spark: SparkSession, data_dir: str, *sides: str
) -> Workspace:
    return Workspace.fresh_catalog(
        spark, data_dir, *(talent.INPUT_TABLES[side] for side in sides)
    )


def _read_profiles_with_end_time(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        talent.subjects(read_input(spark, data_dir, "talent_demand")),
        talent.candidates(read_input(spark, data_dir, "talent_supply")),
    )


def _read_all_profiles(
    spark: SparkSession, data_dir: str, keywords: Column
) -> tuple[DataFrame, DataFrame]:
    return (
        profiles.build_subject_profiles(
            read_input(spark, data_dir, "talent_demand"), keywords
        ),
        profiles.build_candidate_profiles(
            read_input(spark, data_dir, "talent_supply"), keywords
        ),
    )


def _prepare_scored_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    workspace = Workspace.fresh(spark, data_dir)
    content.export_scores(workspace)
    return workspace
