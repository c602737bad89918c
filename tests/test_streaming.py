"""Tests that each streaming job's output matches a full batch run after crash recovery."""

from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from affinity.cli import STREAMING_JOBS
from affinity.jobs import articles, baskets, stores, talent
from affinity.plans import baskets_sql, buses_sql, matching_sql, ratings_sql, stores_sql
from affinity.sources import keyed
from affinity.sources.tables import FolderTable
from affinity.streaming import feeds, scoring, upkeep
from tests.support import assert_matches_sql, assert_same_rows, write_input


@pytest.fixture
def run_with_a_crash(spark, workspace, tmp_path, configure, monkeypatch):
    """Stream a job's reversed input as four files, crashing and restarting after a batch write."""
    configure(keyed.BATCHES_BEFORE_COMPACTION, 1)
    configure("spark.sql.shuffle.partitions", 2)
    write_counter = count(1)
    original_append = FolderTable.append

    def append_then_crash(table, *args, **kwargs):
        original_append(table, *args, **kwargs)
        if next(write_counter) == 2:
            raise InterruptedError("stopped before the batch was recorded as done")

    def run(job_name: str) -> None:
        table_name, start_stream = STREAMING_JOBS[job_name]
        rows = pq.read_table(f"{workspace.data_dir}/{table_name}.parquet").to_pylist()[
            ::-1
        ]

        def write_and_process_parts(*parts: int) -> None:
            for part in parts:
                write_input(
                    tmp_path / "feed", table_name, rows[part::4], file=f"part{part}"
                )
            feeds.await_termination(
                start_stream(
                    workspace,
                    feeds.read_file_stream(spark, f"{tmp_path}/feed", table_name, 1),
                )
            )

        monkeypatch.setattr(FolderTable, "append", append_then_crash)
        with pytest.raises(StreamingQueryException, match="stopped before"):
            write_and_process_parts(0, 1, 2)
        write_and_process_parts(3)

    return run


def test_demands_stream_recovers_from_crash(workspace, run_with_a_crash):
    run_with_a_crash("demands")
    result_df = workspace.read(talent.INTERIM_TABLE).drop("batch_no")
    assert_matches_sql(result_df, workspace.data_dir, matching_sql.DEMAND_TO_SUPPLY)


def test_articles_stream_recovers_from_crash(workspace, run_with_a_crash):
    articles.train(workspace)
    run_with_a_crash("articles")
    result_df = workspace.read(scoring.ARTICLE_TABLE).drop("batch_no")
    assert_same_rows(result_df, articles.score(workspace))


def test_baskets_stream_recovers_from_crash(workspace, run_with_a_crash):
    baskets.mine_rules(
        workspace, workspace.as_text_files("basket_lines"), 0.01, 0.5, partitions=2
    )
    run_with_a_crash("baskets")
    result_df = workspace.read(scoring.SUGGESTION_TABLE).drop("batch_no")
    assert_matches_sql(result_df, workspace.data_dir, baskets_sql.BEST_SUGGESTION)


def test_cells_stream_recovers_from_crash(workspace, run_with_a_crash):
    run_with_a_crash("cells")
    result_df = stores.get_cell_table(workspace).read()
    assert_matches_sql(result_df, workspace.data_dir, stores_sql.CURRENT_CELLS)


def test_ratings_stream_recovers_from_crash(workspace, run_with_a_crash):
    run_with_a_crash("ratings")
    result_df = upkeep.rating_totals_table(workspace).read()
    assert_matches_sql(result_df, workspace.data_dir, ratings_sql.MOVIE_RATING_STATS)
    n_valid = result_df.groupBy().sum("n_ratings").first()[0]
    n_rejected = workspace.read("rating_totals_quarantine").count()
    assert n_valid + n_rejected == workspace.read("movie_ratings").count()


def test_positions_stream_recovers_from_crash(workspace, run_with_a_crash):
    run_with_a_crash("positions")
    result_df = upkeep.site_hours_table(workspace).read()
    assert_matches_sql(result_df, workspace.data_dir, buses_sql.HOURLY_SITE_COUNTS)
