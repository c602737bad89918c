"""Round-trip tests for tables and files, including failed and repeated writes."""

import uuid
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from affinity.runtime import create_small_dataframe
from affinity.sources import compaction, keyed
from affinity.sources.folders import VersionedFolder
from affinity.sources.tables import CatalogTable, FolderTable, JdbcTable
from affinity.sources.text_files import TextFiles, export_lines
from tests.support import collect_sorted_rows

SCHEMA = "id int, kind string"


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_dataframe(spark, values, SCHEMA)


@pytest.fixture
def in_process_database(configure):
    """Point the 'result' table at an embedded Derby database, which opens no port."""
    # Dummy credentials for the test.
    configure(
        "spark.affinity.jdbc.url", f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    )
    configure("spark.affinity.jdbc.user", "app")
    configure("spark.affinity.jdbc.password", "made-up")
    configure("spark.affinity.table.result", "jdbc:result")
    configure("spark.affinity.table.result.createTableColumnTypes", "kind VARCHAR(20)")


@pytest.fixture(params=[FolderTable, CatalogTable, JdbcTable])
def table(request, workspace, configure):
    if request.param is CatalogTable:
        configure("spark.affinity.table.result", f"default.result_{uuid.uuid4().hex}")
    elif request.param is JdbcTable:
        request.getfixturevalue("in_process_database")
    assert isinstance(workspace.table("result"), request.param)
    return workspace.table("result")


def test_append_overwrite_and_truncate(table, rows):
    table.truncate()
    assert not table.exists()
    table.append(rows((1, "a")))
    table.append(rows((1, "a"), (2, "é")))
    assert collect_sorted_rows(table.read()) == [(1, "a"), (1, "a"), (2, "é")]
    table.overwrite(rows((3, "c")))
    table.append_missing(rows((3, "other"), (4, "d")), ["id"])
    assert collect_sorted_rows(table.read()) == [(3, "c"), (4, "d")]
    table.truncate()
    assert table.exists() and table.read().isEmpty()


def test_load_slice_overwrites_only_matching_rows(table, rows):
    table.load_slice(rows((1, "a")), "kind", "a")
    table.load_slice(rows((2, "b")), "kind", "b")
    table.load_slice(rows((3, "a")), "kind", "a")
    assert collect_sorted_rows(table.read()) == [(2, "b"), (3, "a")]
    table.load_slice(rows(), "kind", "b")
    assert collect_sorted_rows(table.read()) == [(3, "a")]


def test_jdbc_read_is_partitioned(workspace, configure, in_process_database, rows):
    workspace.table("result").append(rows(*((row_id, "a") for row_id in range(40))))
    partition_options = {
        "partitionColumn": "id",
        "lowerBound": 0,
        "upperBound": 40,
        "numPartitions": 4,
    }
    for option, value in partition_options.items():
        configure(f"spark.affinity.table.result.{option}", value)
    assert workspace.read("result").rdd.getNumPartitions() == 4
    assert workspace.read("result").count() == 40


def test_reads_input_from_csv(workspace, configure, tmp_path):
    (tmp_path / "ratings.txt").write_text('ann,7,-1\n"bo, 8 ,null\nshort\n')
    configure("spark.affinity.table.movie_ratings", f"csv:{tmp_path}/ratings.txt")
    expected = [('"bo', " 8 ", None), ("ann", "7", "-1"), ("short", None, None)]
    assert collect_sorted_rows(workspace.read("movie_ratings")) == expected


def test_create_and_drop_are_idempotent(spark, rows, caplog):
    table = CatalogTable(spark, f"t_{uuid.uuid4().hex}")
    table.append(rows((1, "a")))
    table.create(rows().schema)
    assert table.read().count() == 1
    table.drop()
    with caplog.at_level("INFO"):
        table.drop()
    assert "does not exist" in caplog.text


def test_failed_write_leaves_folder_table_unchanged(spark, tmp_path, rows):
    table = FolderTable(spark, str(tmp_path))
    table.overwrite(rows((1, "a")))
    with pytest.raises(PySparkException):
        table.overwrite(
            table.read().selectExpr("id", "string(raise_error('stop')) AS kind")
        )
    table.append(rows((2, "b")))
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b")]


def test_latest_ignores_uncommitted_versions(spark, tmp_path):
    versions = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        versions.latest()
    with versions.publish() as committed_path:
        Path(committed_path).mkdir()
    with pytest.raises(InterruptedError), versions.publish() as uncommitted_path:
        Path(uncommitted_path).mkdir()
        raise InterruptedError
    assert versions.latest() == committed_path


def test_upsert_preserves_other_keys_across_compaction(
    spark, tmp_path, configure, rows
):
    configure(keyed.BATCHES_BEFORE_COMPACTION, 2)
    table = keyed.KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.upsert(rows((1, "z"), (2, "z")))
    for value in ("y", None, "x"):
        table.upsert(rows((2, value)))
        assert collect_sorted_rows(table.read()) == [(1, "z"), (2, value)]


def test_replayed_batch_is_added_once_across_compaction(
    spark, tmp_path, configure, rows
):
    configure(keyed.BATCHES_BEFORE_COMPACTION, 1)
    table = keyed.AggregateTable(spark, str(tmp_path), SCHEMA, {"id": F.sum})
    for batch_id in "001122":
        table.add(rows((1, "a"), (2, "a")), batch_id)
    assert collect_sorted_rows(table.read()) == [("a", 9)]


def test_numbered_lines_round_trip_special_characters(spark, tmp_path):
    lines = [(-3, ""), (2, "a\tb"), (5, "50%0A\r\n%"), (9, "\ufeff🌾 ")]
    lines_df = create_small_dataframe(spark, lines, "line_no bigint, line string")
    files = TextFiles.write_numbered(lines_df, str(tmp_path / "text"))
    assert collect_sorted_rows(files.numbered_lines()) == lines


def test_plain_text_lines_are_numbered_across_files_and_splits(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 500)
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 601)]
    (tmp_path / "a.txt").write_text("\n".join(lines[:100]) + "\n")
    (tmp_path / "b.txt").write_text("\r\n".join(lines[100:]))
    assert collect_sorted_rows(
        TextFiles(spark, str(tmp_path)).numbered_lines()
    ) == list(enumerate(lines, 1))


def test_export_preserves_previous_exports(spark, tmp_path, rows):
    folders = [
        export_lines(rows((1, line)).select("kind"), str(tmp_path)) for line in "ab"
    ]
    assert [
        collect_sorted_rows(TextFiles(spark, folder).lines()) for folder in folders
    ] == [[("a",)], [("b",)]]


def test_compaction_scales_file_count_with_partition_size(spark, tmp_path, configure):
    target_bytes = 100_000
    configure(compaction.TARGET_FILE_BYTES, target_bytes)
    day = F.when(F.col("id") < 100, "quiet").otherwise("busy").alias("day")
    reports_df = spark.range(15_000).select(
        "id", F.md5(F.col("id").cast("string")).alias("text"), day
    )
    assert (
        compaction.write_compacted(
            reports_df, "day", str(tmp_path / "out"), 10 * target_bytes
        )
        == 15_000
    )
    quiet_files, busy_files = (
        list(tmp_path.glob(f"out/day={name}/*.parquet")) for name in ("quiet", "busy")
    )
    assert len(quiet_files) == 1 and len(busy_files) > 3
    assert all(
        0.7 * target_bytes < file.stat().st_size < 1.2 * target_bytes
        for file in busy_files
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out"))
    ) == collect_sorted_rows(reports_df)


def test_export_preserves_leading_byte_order_mark(spark, tmp_path):
    lines = [
        ("\N{ZERO WIDTH NO-BREAK SPACE}" * (1 + n % 2) + str(n),) for n in range(9)
    ]
    folder = export_lines(
        create_small_dataframe(spark, lines, "line string"), str(tmp_path)
    )
    assert collect_sorted_rows(TextFiles(spark, folder).lines()) == sorted(lines)


def test_compaction_preserves_rows_and_skips_large_versions(spark, rows, tmp_path):
    table = FolderTable(spark, str(tmp_path))
    base_versions = set()
    table.overwrite(rows((0, "a")))
    for row_id in range(1, 14):
        table.append(rows((row_id, "a")))
        if len(table.versions.current()) > 3:
            table.fold()
        base_versions.add(table.versions.current()[0])
    assert collect_sorted_rows(table.read()) == [(row_id, "a") for row_id in range(14)]
    assert len(table.versions.current()) <= 3 and len(base_versions) <= 3
