"""Tests for the keyed wide-column stores."""

from pyspark.sql import functions as F

from affinity.jobs import stores as jobs
from affinity.operators import cells
from affinity.plans import stores, stores_sql
from affinity.runtime import create_small_dataframe
from affinity.sources.inputs import SCHEMAS
from affinity.sources.text_files import TextFiles
from affinity.workspace import Workspace
from tests.support import (
    parametrize_with_sql,
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
)


@parametrize_with_sql(
    {
        stores.cells_current: stores_sql.CURRENT_CELLS,
        stores.cells_get_rows: stores_sql.REQUESTED_ROWS,
        stores.cells_range_scan: stores_sql.KEY_RANGE,
        stores.cells_row_counts: stores_sql.STORE_COUNTS,
        stores.cells_batch_merge: stores_sql.MERGE_OUTCOMES,
        stores.cells_delete_rows: stores_sql.ACCOUNT_CELLS_WITHOUT_MINORS,
        stores.cells_apply_stream: stores_sql.CURRENT_CELLS,
        stores.keyed_table_rebuild: stores_sql.FAMILY_SUMMARY,
        stores.account_scan_job: stores_sql.ACCOUNTS,
    }
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


def test_delete_masks_puts_by_timestamp_not_arrival_order(spark):
    mutations = [
        (1, "s", "r", None, None, 10, "delete", None),
        (2, "s", "r", "f", "same time", 10, "put", "hidden"),
        (0, "s", "r", "f", "later", 11, "put", "older write"),
        (3, "s", "r", "f", "later", 11, "put", None),
    ]
    current_df = cells.get_current_cells(
        create_small_dataframe(spark, mutations, SCHEMAS["keyed_cells"])
    )
    assert collect_sorted_rows(current_df) == [("s", "r", "f", "later", 11, None)]


def test_key_range_filter_is_pushed_down(spark, tiny_dir, configure):
    configure("spark.sql.maxMetadataStringLength", 2000)
    plan = get_physical_plan(stores.cells_range_scan(spark, tiny_dir))
    assert (
        "GreaterThanOrEqual(row_key,2)" in plan
        and "EqualTo(store_name,user_movies)" in plan
    )


def test_merge_batch_is_idempotent(workspace):
    jobs.apply_log(workspace)
    outcomes_df = jobs.merge_batch(
        workspace, workspace.read("keyed_cells").filter("write_no < 250")
    )
    assert collect_sorted_rows(outcomes_df.select("outcome").distinct()) == [
        ("unchanged",)
    ]


def test_delete_rows_is_idempotent_and_scoped_to_store_and_keys(spark, workspace):
    before_df = jobs.apply_log(workspace).read()
    keys_df = create_small_dataframe(
        spark, [["7"], ["7"], ["2"], ["absent"]], "row_key string"
    )
    for _ in range(2):
        jobs.delete_rows(workspace, "account", keys_df)
    is_deleted = (F.col("store_name") == "account") & F.col("row_key").isin("7", "2")
    assert not before_df.filter(is_deleted).isEmpty()
    assert_same_rows(
        jobs.get_cell_table(workspace).read(), before_df.filter(~is_deleted)
    )


def test_scan_creates_missing_table(workspace):
    assert jobs.scan_accounts(workspace).isEmpty()


def test_load_accounts_upserts_and_quarantines(spark, workspace, tmp_path):
    far_future_ms = 2**50
    initial_mutations = [
        (1, "account", "1", "info", "create_id", 5, "put", "kept"),
        (2, "account", "2", None, None, far_future_ms, "delete", None),
        (3, "account", "9", "cf", "name", 5, "put", "untouched"),
    ]
    jobs.get_cell_table(workspace).apply(
        create_small_dataframe(spark, initial_mutations, SCHEMAS["keyed_cells"])
    )
    (tmp_path / "accounts.txt").write_text(
        "1,zed,14\n2,,16,extra\n3,bad, 7\nshort\n1,ann,15\n"
    )
    files = TextFiles(spark, f"{tmp_path}/accounts.txt")
    for _ in range(2):
        assert collect_sorted_rows(jobs.load_accounts(workspace, files)) == [
            ("1", "ann", 15, 3, True),
            ("2", "", 16, 2, True),
            ("9", "untouched", None, 1, False),
        ]
    assert collect_sorted_rows(workspace.read("account_lines_quarantine")) == [
        (3, "3,bad, 7", "age is not a whole number"),
        (4, "short", "fewer than three fields"),
    ]


def test_rebuild_overwrites_tables_from_previous_run(spark, odd_dir):
    workspace = Workspace.fresh_catalog(spark, odd_dir, "keyed_cells")
    first_run_rows = collect_sorted_rows(
        jobs.rebuild_tables(workspace, ["movies", "unused"])
    )
    assert (
        collect_sorted_rows(jobs.rebuild_tables(workspace, ["movies", "unused"]))
        == first_run_rows
    )
    assert workspace.read("store_unused").isEmpty()
