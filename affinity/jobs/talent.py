"""Jobs that match demand and supply records by their declared keywords and locations."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from affinity.functions.keywords import declared_keywords
from affinity.functions.scoring import ScoringConfig
from affinity.operators import keywords, matching, profiles, shards
from affinity.operators.keywords import DEMAND, SUPPLY
from affinity.runtime import run_concurrently, materialize
from affinity.sources.tables import FolderTable
from affinity.workspace import Workspace

MATCH_TABLE = "talent_matches"
INTERIM_TABLE = "talent_matches_interim"
INPUT_TABLES = {DEMAND: "talent_demand", SUPPLY: "talent_supply"}
RESULT_SCHEMA = "source_id string, recommend_id string, match_type string, score double, match_rank int"
RESULT_COLUMN_MAPPING = {
    "subject_id": "source_id",
    "candidate_id": "recommend_id",
    "rank": "match_rank",
}

# Maps each match type to its (subject side, candidate side).
MODES = {
    "1": (DEMAND, SUPPLY),
    "2": (DEMAND, DEMAND),
    "3": (SUPPLY, DEMAND),
    "4": (SUPPLY, SUPPLY),
}
FIRST_MODE, LAST_MODE = "1", "4"


def read_records(workspace: Workspace, *sides: str) -> DataFrame:
    """Union the input tables for the given sides (both by default), adding a ``side`` column."""
    side_dfs = (
        workspace.read(INPUT_TABLES[side]).withColumn("side", F.lit(side))
        for side in sides or INPUT_TABLES
    )
    return reduce(DataFrame.unionByName, side_dfs)


def subjects(records_df: DataFrame) -> DataFrame:
    """Build subject profiles from declared keywords for records with a non-null end time."""
    eligible_df = records_df.filter(F.col("end_time").isNotNull())
    return profiles.build_subject_profiles(
        eligible_df, declared_keywords(F.col("words"))
    )


def candidates(records_df: DataFrame) -> DataFrame:
    """Build candidate profiles from declared keywords for records with a non-null end time."""
    eligible_df = records_df.filter(F.col("end_time").isNotNull())
    return profiles.build_candidate_profiles(
        eligible_df, declared_keywords(F.col("words"))
    )


def format_matches(matches_df: DataFrame, mode: str) -> DataFrame:
    """Convert matches to the result table schema."""
    match_type = F.lit(mode).alias("match_type")
    result_df = matches_df.select(
        "subject_id", "candidate_id", match_type, "score", "rank"
    )
    return result_df.withColumnsRenamed(RESULT_COLUMN_MAPPING)


def parse_keywords(workspace: Workspace) -> DataFrame:
    """Quarantine the invalid keyword entries and return the declared keywords as rows."""
    parsed = keywords.parse_declared_keywords(read_records(workspace))
    workspace.quarantine("talent_keywords", parsed.rejected)
    return parsed.valid


def match(workspace: Workspace, mode: str, include_self: bool = True) -> DataFrame:
    """Return the top ten matches per subject for one of the four ``MODES``.

    In same-side modes a record can match itself, unless ``include_self`` is false.
    """
    subject_side, candidate_side = MODES[mode]
    side_dfs = read_records(workspace, subject_side), read_records(
        workspace, candidate_side
    )
    return format_matches(
        _find_top_matches(*side_dfs, include_self or subject_side != candidate_side),
        mode,
    )


def run_mode(
    workspace: Workspace, mode: str = FIRST_MODE, include_self: bool = True
) -> DataFrame:
    """Load one mode's matches into the result table and return the full table.

    Mode 1 truncates the table first. Other modes overwrite only their own rows, so an
    interrupted run can be retried. Unknown modes fall back to the last mode (supply to supply),
    which also truncates the interim recommendations because they are no longer needed.
    """
    mode = mode if mode in MODES else LAST_MODE
    table = workspace.table(MATCH_TABLE)
    matches_df = match(workspace, mode, include_self)
    if mode == FIRST_MODE and table.exists():
        # Materialize before truncating so existing rows stay readable while matching runs.
        matches_df = materialize(matches_df)
        table.truncate()
    table.load_slice(matches_df, "match_type", mode)
    if mode == LAST_MODE:
        workspace.table(INTERIM_TABLE).truncate()
    return table.read().select(*matches_df.columns)


def match_record(
    workspace: Workspace, record_id: str, mode: str = FIRST_MODE
) -> DataFrame:
    """Append a record's top ten matches for a mode to the result table and return the full table.

    Unknown modes fall back to supply to supply. Repeated requests are idempotent.
    """
    mode = mode if mode in MODES else LAST_MODE
    subject_side, candidate_side = MODES[mode]
    subject_df = subjects(
        read_records(workspace, subject_side).filter(F.col("id") == record_id)
    )
    if subject_df.isEmpty():
        raise LookupError(
            f"there is no {subject_side} with the id {record_id!r} and an end time"
        )
    matches_df = format_matches(
        matching.match_one(
            subject_df, candidates(read_records(workspace, candidate_side))
        ),
        mode,
    )
    table = workspace.table(MATCH_TABLE)
    request_filter = (F.col("match_type") == mode) & (F.col("source_id") == record_id)
    if table.exists():
        matches_df = materialize(
            matches_df.join(
                table.read().filter(request_filter), "recommend_id", "left_anti"
            )
        )
    columns = StructType.fromDDL(RESULT_SCHEMA).names
    table.add_to_slice(matches_df.select(*columns), "match_type", mode)
    return table.read().select(*columns)


def find_mutual_matches(workspace: Workspace) -> DataFrame:
    """Return demand-supply pairs that are in each other's top ten, with both scores and ranks."""

    def find_directional_matches(subject_side: str, candidate_side: str) -> DataFrame:
        matches_df = _find_top_matches(
            read_records(workspace, subject_side),
            read_records(workspace, candidate_side),
        )
        return matches_df.toDF(
            f"{subject_side}_id",
            f"{candidate_side}_id",
            f"{subject_side}_score",
            f"{subject_side}_rank",
        )

    demand_matches_df, supply_matches_df = run_concurrently(
        workspace.spark,
        partial(find_directional_matches, DEMAND, SUPPLY),
        partial(find_directional_matches, SUPPLY, DEMAND),
    )
    return demand_matches_df.join(supply_matches_df, ["demand_id", "supply_id"])


def store_baseline(workspace: Workspace, before: datetime) -> None:
    """Store baseline demand-to-supply matches for records created earlier than ``before``."""
    baseline_dfs = (
        read_records(workspace, side).filter(~_is_new(before))
        for side in MODES[FIRST_MODE]
    )
    matches_df = _find_top_matches(*baseline_dfs).withColumn("old_rank", F.col("rank"))
    _refreshed_table(workspace).overwrite(
        matches_df.withColumnsRenamed(RESULT_COLUMN_MAPPING)
    )


def refresh(workspace: Workspace, since: datetime) -> DataFrame:
    """Merge matches for records created ``since`` the baseline and return the updated table.

    Existing demands are matched only against new supplies. ``old_rank`` is a pair's rank in the
    baseline. The update is atomic and idempotent.
    """
    table = _refreshed_table(workspace)
    is_new = _is_new(since)
    demand_df = read_records(workspace, DEMAND)
    supply_df = read_records(workspace, SUPPLY)
    old_demand_matches_df, new_demand_matches_df = run_concurrently(
        workspace.spark,
        partial(_find_top_matches, demand_df.filter(~is_new), supply_df.filter(is_new)),
        partial(_find_top_matches, demand_df.filter(is_new), supply_df),
    )
    stored_df = table.read().toDF(*old_demand_matches_df.columns, "old_rank")
    pairs_df = (
        stored_df.unionByName(
            old_demand_matches_df.unionByName(new_demand_matches_df),
            allowMissingColumns=True,
        )
        .repartition("subject_id")
        .groupBy("subject_id", "candidate_id")
        .agg(F.max("score").alias("score"), F.max("old_rank").alias("old_rank"))
    )
    top_matches_df = shards.merge_top_k(
        pairs_df, matching.TOP_K, ScoringConfig().decimals
    )
    table.overwrite(top_matches_df.withColumnsRenamed(RESULT_COLUMN_MAPPING))
    return table.read()


def _find_top_matches(
    seeking: DataFrame, offered: DataFrame, include_self: bool = True
) -> DataFrame:
    return matching.top_matches(
        subjects(seeking), candidates(offered), include_self=include_self
    )


def _is_new(since: datetime) -> Column:
    created_at = F.col("created_at").cast("timestamp_ntz")
    return created_at.isNotNull() & (
        created_at >= F.lit(since.isoformat()).cast("timestamp_ntz")
    )


def _refreshed_table(workspace: Workspace) -> FolderTable:
    schema = "source_id string, recommend_id string, score double, match_rank int, old_rank int"
    path = workspace.path("tables", "talent_matches_refreshed")
    return FolderTable(workspace.spark, path, schema)
