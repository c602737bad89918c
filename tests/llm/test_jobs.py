import pytest

from affinity.cli import main
from affinity.llm.jobs import JOBS
from affinity.llm.tables import read_table


@pytest.fixture
def run(spark, tmp_path, tiny_dir):
    """Return a CLI runner that resolves .parquet arguments in the command against tiny_dir."""

    def run_command(command: str, *extra_args: str) -> None:
        args = (
            f"{tiny_dir}/{arg}" if arg.endswith(".parquet") else arg
            for arg in command.split()
        )
        main(
            ["--base", str(tmp_path / "base"), "--show", "0", *args, *extra_args], JOBS
        )

    return run_command


@pytest.fixture
def output_of(spark, tmp_path, run):
    def run_and_read_output(command: str):
        output_dir = str(tmp_path / command.split()[0])
        run(command, output_dir)
        return spark.read.parquet(output_dir)

    return run_and_read_output


@pytest.fixture
def n_docs(spark, tiny_dir) -> int:
    return read_table(spark, tiny_dir, "documents").count()


def test_trained_models_are_reused_across_runs(run, output_of, n_docs):
    with pytest.raises(FileNotFoundError, match="nothing has been published"):
        output_of("drop-toxic documents.parquet")
    run("train-toxicity documents.parquet labels.parquet")
    assert n_docs / 2 < output_of("drop-toxic documents.parquet").count() < n_docs
    run("train-quality documents.parquet labels.parquet --steps 5")
    assert (
        output_of("score-quality documents.parquet").filter("score > 0").count()
        == n_docs
    )
    run("train-language-model documents.parquet --order 2")
    assert (
        output_of("score-perplexity documents.parquet").filter("score < 0").count()
        == n_docs
    )
    run("index-vectors embeddings.parquet")
    neighbour_counts = (
        output_of("search-vectors embeddings.parquet --k 2").groupBy("query_id").count()
    )
    assert {row["count"] for row in neighbour_counts.collect()} == {2}


def test_jobs_that_need_no_saved_model(output_of, n_docs):
    assert 0 < output_of("deduplicate documents.parquet").count() < n_docs
    assert (
        0
        < output_of("decontaminate documents.parquet benchmark.parquet").count()
        < n_docs
    )
    assert (
        output_of("redact documents.parquet")
        .filter("contains(text, '[EMAIL]')")
        .count()
        > 0
    )
    license_scan = output_of("scan-licenses documents.parquet")
    assert 0 < license_scan.filter("score > 0").count() < license_scan.count() == n_docs
    assert (
        output_of("format-chats conversations.parquet")
        .filter("trained_chars > 0")
        .count()
        > 0
    )


def test_mix_contains_only_requested_sources(spark, tiny_dir, output_of):
    source = read_table(spark, tiny_dir, "documents").first().source
    mixed_docs = output_of(f"mix documents.parquet {source}=1 --share 0.1")
    assert mixed_docs.select("source").distinct().collect() == [(source,)]
