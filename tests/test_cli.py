"""Tests for the command-line interface."""

import pytest

from affinity import cli
from affinity.workspace import Workspace


@pytest.fixture
def run(spark, tmp_path, odd_dir, capsys):
    def invoke_cli(*args: str) -> str:
        cli.main(["--base", str(tmp_path / "base"), "--data-dir", odd_dir, *args])
        return capsys.readouterr().out

    return invoke_cli


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["--base", "unused", job, "--help"])
    assert exc_info.value.code == 0 and f"affinity {job}" in capsys.readouterr().out


def test_rules_command_requires_all_four_arguments(run, tmp_path, capsys):
    (tmp_path / "baskets.txt").write_text("a b\na b\na c\n")
    with pytest.raises(SystemExit):
        run("rules", f"{tmp_path}/baskets.txt", "0.5", "0.9")
    assert "path min_support min_confidence partitions" in capsys.readouterr().err
    output = run("rules", f"{tmp_path}/baskets.txt", "0.5", "0.9", "2")
    assert "|b|a|2|1.0|1.0|1|" in output.replace(" ", "")


def test_jobs_share_saved_models_through_base_directory(run, tmp_path):
    (tmp_path / "stops.txt").write_text("Market,151.1,34.2\n")
    run("train-buses", "--k", "3")
    assert "Market" in run("label-sites", f"{tmp_path}/stops.txt")


def test_put_get_and_delete_cells(run, tmp_path):
    for row_key, value in (("1", "old"), ("1", "new"), ("2", "other")):
        run("put-cell", "account", row_key, "cf:name", value)
    output = run("get-row", "account", "1")
    assert "new" in output and "old" not in output and "other" not in output
    (tmp_path / "keys.txt").write_text("1\n")
    run("delete-rows", "account", f"{tmp_path}/keys.txt")
    output = run("scan-rows", "account", "0", "9")
    assert "other" in output and "new" not in output


def test_query_result_is_saved_under_query_name(run, workspace):
    run("query", "buses.bus_outlier_report")
    assert workspace.read("bus_outlier_report").count() == 3


def test_query_drops_only_its_own_database(spark, run, workspace, odd_dir):
    existing_workspace = Workspace.fresh_catalog(spark, odd_dir, "movie_ratings")
    databases = spark.catalog.listDatabases()
    n_ratings = workspace.read("movie_ratings").count()
    run("query", "ratings.ratings_preview")
    assert spark.catalog.listDatabases() == databases
    assert workspace.read("ratings_preview").count() == 10
    assert existing_workspace.read("movie_ratings").count() == n_ratings


def test_cli_options_set_model_hyperparameters(spark, run, tmp_path):
    run("train-recommender", "--rank", "2", "--iterations", "1")
    user_factors_df = spark.read.parquet(
        f"{tmp_path}/base/models/movie_factors/*/users"
    )
    assert len(user_factors_df.first().factors) == 2
