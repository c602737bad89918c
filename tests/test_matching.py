"""Test demand and supply matching against reference SQL that scores every pair."""

import numpy as np
import pytest

from affinity.jobs import talent
from affinity.operators import directory, joins, shards
from affinity.operators.matching import top_matches
from affinity.plans import matching, matching_sql
from affinity.workspace import Workspace
from tests.support import (
    parametrize_with_sql,
    assert_matches_sql,
    collect_sorted_rows,
    fetch_sql_rows,
    write_input,
)

SEARCHES = {
    matching.match_demand_to_supply_job: matching_sql.DEMAND_TO_SUPPLY,
    matching.match_legacy_cut: matching_sql.HIGHEST_AND_NINE_LOWEST,
    matching.keyword_match_top10: matching_sql.KEYWORD_MATCHES,
    matching.time_overlap_summary: matching_sql.TIME_OVERLAPS,
    matching.nearest_supplies: matching_sql.NEAREST_SUPPLIES,
    matching.demand_score_export_job: matching_sql.DEMAND_SCORE_TOTALS,
}


@parametrize_with_sql(
    SEARCHES
    | {
        matching.match_demand_to_demand_job: matching_sql.DEMAND_TO_DEMAND,
        matching.match_supply_to_demand_job: matching_sql.SUPPLY_TO_DEMAND,
        matching.match_supply_to_supply_job: matching_sql.SUPPLY_TO_SUPPLY,
        matching.match_all_modes_job: matching_sql.ALL_MODES,
        matching.match_one_record_job: matching_sql.MATCHES_OF_FIRST_RECORDS,
        matching.located_match_job: matching_sql.CONTENT_MATCHES_WITH_LOCATIONS,
        matching.match_new_demands_stream: matching_sql.DEMAND_TO_SUPPLY,
        matching.match_incremental_refresh: matching_sql.REFRESHED_MATCHES,
        matching.match_other_demands: matching_sql.OTHER_DEMANDS,
        matching.match_score_breakdown: matching_sql.SCORE_TERMS,
        matching.mutual_matches: matching_sql.MUTUAL_MATCHES,
        matching.content_match_all_demands_job: matching_sql.CONTENT_MATCHES,
        matching.content_match_one_demand_job: matching_sql.CONTENT_MATCHES_OF_FIRST_DEMAND,
    }
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


def test_deep_shard_directory_without_broadcast_matches_reference_sql(
    spark, small_dir, configure
):
    configure(shards.ROWS_PER_SHARD, 20)
    configure(directory.FAN_OUT, 3)
    configure(joins.BROADCAST_BYTES, 0)
    configure(joins.ROWS_PER_SALT, 50)
    matches_df = matching.match_demand_to_supply_job(spark, small_dir)
    assert_matches_sql(matches_df, small_dir, matching_sql.DEMAND_TO_SUPPLY)


@pytest.mark.parametrize(("search", "kinds"), [(top_matches, 1)])
def test_search_prunes_most_shards(spark, configure, monkeypatch, search, kinds):
    profiles_df = spark.range(16_000).selectExpr(
        "id",
        f"array(named_struct('keyword', string(id % {kinds}), 'weight', 1D)) AS keywords",
        f"id % {kinds} AS starts",
        f"id % {kinds} AS ends",
        "1 + pmod(hash(id, 1), 1000) / 50 AS lat",
        "1 + pmod(hash(id, 2), 1000) / 50 AS lng",
    )
    probe_counts = []
    original_scan = shards.scan_shards

    def spy_scan_shards(probes_df, *args):
        probe_counts.append(probes_df.count())
        return original_scan(probes_df, *args)

    monkeypatch.setattr(shards, "scan_shards", spy_scan_shards)
    configure(shards.ROWS_PER_SHARD, 250)
    assert search(profiles_df.filter("id < 500"), profiles_df).count() == 5_000
    assert sum(probe_counts) < 500 * 64 / 8


def test_time_overlap_is_unaffected_by_daylight_saving(spark, odd_dir, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    summary_df = matching.time_overlap_summary(spark, odd_dir)
    assert_matches_sql(summary_df, odd_dir, matching_sql.TIME_OVERLAPS)


def test_first_mode_resets_matches_and_last_mode_clears_interim_table(spark, tiny_dir):
    workspace = Workspace.fresh_catalog(
        spark, tiny_dir, "talent_demand", "talent_supply"
    )
    talent.run_mode(workspace, "2")
    workspace.table(talent.INTERIM_TABLE).append(spark.range(3))
    talent.run_mode(workspace)
    assert workspace.read(talent.INTERIM_TABLE).count() == 3
    matches_df = talent.run_mode(workspace, "anything else")
    assert collect_sorted_rows(matches_df.select("match_type").distinct()) == [
        ("1",),
        ("4",),
    ]
    assert workspace.read(talent.INTERIM_TABLE).isEmpty()


def test_refresh_is_idempotent(workspace):
    talent.store_baseline(workspace, matching.NEW_SINCE)
    first, second = (
        collect_sorted_rows(talent.refresh(workspace, matching.NEW_SINCE))
        for _ in range(2)
    )
    assert first == second


def test_approximate_search_has_high_recall_and_exact_scores(spark, large_dir):
    exact = {
        row[:2]: row[3]
        for row in fetch_sql_rows(large_dir, matching_sql.DEMAND_TO_SUPPLY)
    }
    approximate = {
        row[:2]: row[2]
        for row in collect_sorted_rows(matching.match_approx_top10(spark, large_dir))
    }
    common_pairs = approximate.keys() & exact.keys()
    assert len(approximate) == len(exact) and len(common_pairs) >= 0.9 * len(exact)
    assert sum(approximate.values()) >= 0.97 * sum(exact.values())
    assert max(abs(approximate[pair] - exact[pair]) for pair in common_pairs) < 1e-12


def test_approximate_matches_are_independent_of_task_size(spark, large_dir, configure):
    profile_dfs = matching._read_profiles_with_end_time(spark, large_dir)
    results = []
    for probes_per_task in (100_000, 150):
        configure(shards.PROBES_PER_TASK, probes_per_task)
        results.append(collect_sorted_rows(top_matches(*profile_dfs, slack=5)))
    assert results[0] == results[1] != collect_sorted_rows(top_matches(*profile_dfs))


def test_top_k_minus_slack_ranks_are_exact_across_shards(spark, odd_dir, configure):
    profile_dfs = matching._read_profiles_with_end_time(spark, odd_dir)
    exact = collect_sorted_rows(top_matches(*profile_dfs))
    configure(shards.ROWS_PER_SHARD, 25)
    approximate = collect_sorted_rows(top_matches(*profile_dfs, slack=4))
    assert len(approximate) == len(exact)
    assert [row for row in approximate if row[3] <= 6] == [
        row for row in exact if row[3] <= 6
    ]


def test_score_export_preserves_ids_with_special_characters(spark, tmp_path):
    ids = ["a\nb", "c\r", "%0A", "\N{ZERO WIDTH NO-BREAK SPACE}d", 'e,"']
    write_input(tmp_path, "talent_demand", [{"id": id_} for id_ in ids])
    for name in ("provinces", "cities", "city_locations"):
        write_input(tmp_path, name, [])
    totals_df = matching.demand_score_export_job(spark, str(tmp_path))
    assert collect_sorted_rows(totals_df.select("demand_id", "n_pairs")) == sorted(
        (id_, 5) for id_ in ids
    )


def test_match_record_upserts_and_run_mode_overwrites_its_match_type(
    workspace, odd_dir
):
    max_id_sql = "SELECT max(id) FROM talent_supply WHERE id SIMILAR TO 's[0-9]+' AND end_time IS {}"
    (supply_id,), (open_ended_id,) = (
        fetch_sql_rows(odd_dir, max_id_sql.format(x))[0] for x in ("NOT NULL", "NULL")
    )
    for record_id, mode in ((supply_id, "1"), (open_ended_id, "3")):
        with pytest.raises(LookupError, match=record_id):
            talent.match_record(workspace, record_id, mode)
    for mode in ("3", "anything else", "3"):
        matches_df = talent.match_record(workspace, supply_id, mode)
    assert collect_sorted_rows(matches_df.groupBy("match_type").count()) == [
        ("3", 10),
        ("4", 10),
    ]
    matches_df = talent.run_mode(workspace, "3")
    assert matches_df.filter("match_type = 4").count() == 10
    assert_matches_sql(
        matches_df.filter("match_type = 3"), odd_dir, matching_sql.SUPPLY_TO_DEMAND
    )
