"""Command-line interface: ``python -m affinity [workspace options] JOB [job arguments]``.

Each job's arguments and help text come from its function's signature and docstring. Parameters
without a default become positional arguments, and the rest become options.
"""

import argparse
import dataclasses
import importlib
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from affinity.jobs import (
    articles,
    baskets,
    buses,
    content,
    ratings,
    recommender,
    stores,
    talent,
    texts,
)
from affinity.operators.factorization import Settings
from affinity.session import get_spark
from affinity.sources.text_files import TextFiles
from affinity.streaming import feeds, scoring, upkeep
from affinity.workspace import Workspace, dropping_fresh_catalogs

# Maps each stream name to its input table and the function that starts it.
STREAMING_JOBS = {
    "demands": ("talent_demand", scoring.match_demands),
    "articles": ("articles", scoring.classify_articles),
    "baskets": ("basket_lines", scoring.suggest_goods),
    "cells": ("keyed_cells", upkeep.apply_writes),
    "ratings": ("movie_ratings", upkeep.total_ratings),
    "positions": ("bus_positions", upkeep.count_site_hours),
}


def stream(
    workspace: Workspace, name: str, folder: str, files_per_batch: int = 0
) -> None:
    """Run a file-source streaming job (demands, articles, baskets, cells, ratings, positions)."""
    if name not in STREAMING_JOBS:
        raise ValueError(
            f"unknown stream {name!r}; choose from {', '.join(STREAMING_JOBS)}"
        )
    table, start_stream = STREAMING_JOBS[name]
    stream_df = feeds.read_file_stream(workspace.spark, folder, table, files_per_batch)
    feeds.await_termination(start_stream(workspace, stream_df))


def query(workspace: Workspace, name: str) -> DataFrame:
    """Run a predefined query (e.g. matching.nearest_supplies) and save its result as a table."""
    if not workspace.data_dir:
        raise ValueError("ready-made queries read their tables from --data-dir")
    module_name, _, query_name = name.partition(".")
    query_fn = getattr(
        importlib.import_module(f"affinity.plans.{module_name}"), query_name
    )
    with dropping_fresh_catalogs(workspace.spark):
        return workspace.store(
            query_name, query_fn(workspace.spark, workspace.data_dir)
        )


JOBS: dict[str, Callable] = {
    "match": talent.run_mode,
    "match-record": talent.match_record,
    "match-baseline": talent.store_baseline,
    "match-refresh": talent.refresh,
    "match-content": content.match_all,
    "match-one": content.match_one,
    "locate-talent": content.store_located,
    "match-located": content.match_located,
    "export-scores": content.export_scores,
    "factorize-scores": content.factorize_scores,
    "factorize-best-scores": content.factorize_best_scores,
    "clean-ratings": ratings.clean_ratings,
    "preview-ratings": ratings.preview,
    "profile-ratings": ratings.profile_ids,
    "export-ratings": ratings.export_as_text,
    "train-recommender": recommender.train_and_save,
    "check-recommender": recommender.check_model,
    "sweep-recommender": recommender.sweep,
    "evaluate-rankings": recommender.evaluate_rankings,
    "serve-movies": recommender.serve,
    "add-users": recommender.add_users,
    "similar-movies": recommender.store_similar_movies,
    "recommend-movies": recommender.recommend_movies,
    "recommend-popular": recommender.recommend_popular,
    "apply-log": stores.apply_log,
    "put-cell": stores.put_cell,
    "get-row": stores.get_row,
    "scan-rows": stores.scan_rows,
    "delete-rows": stores.delete_listed_rows,
    "rebuild-stores": stores.rebuild_tables,
    "load-accounts": stores.load_accounts,
    "scan-accounts": stores.scan_accounts,
    "itemsets": baskets.frequent_sets,
    "rules": baskets.mine_rules,
    "validate-rules": baskets.validate_rules,
    "train-articles": articles.train,
    "score-articles": articles.score,
    "holdout-articles": articles.holdout,
    "text-tree": texts.train_tree,
    "score-text": texts.score_tree,
    "text-svm": texts.train_svm,
    "cluster-buses": buses.cluster,
    "train-buses": buses.train,
    "label-buses": buses.label_positions,
    "label-sites": buses.label_sites,
    "area-flows": buses.area_flows,
    "load-day": buses.load_day,
    "compact-buses": buses.compact,
    "stream": stream,
    "query": query,
}

_ARGUMENT_CONVERTERS = {
    str: str,
    str | None: str,
    int: int,
    float: float,
    datetime: datetime.fromisoformat,
}


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    prog: str = "affinity",
) -> None:
    """Run the selected job and show the first rows of its result."""
    args = _build_parser(jobs, prog).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("affinity").setLevel(logging.INFO)
    spark_conf = dict(setting.split("=", 1) for setting in args.conf)
    spark = get_spark(f"affinity {args.job}", args.master, spark_conf)
    workspace = Workspace(spark, args.base, args.database, args.data_dir)

    job = jobs[args.job]
    parameters = inspect.signature(job).parameters.values()
    result = job(
        *(_resolve_argument(parameter, args, workspace) for parameter in parameters)
    )
    if isinstance(result, DataFrame):
        result.show(args.show, truncate=False)
    elif isinstance(result, str):
        print(result)


def _build_parser(jobs: Mapping[str, Callable], prog: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=prog, description="Run a batch job or a stream."
    )
    parser.add_argument(
        "--base", required=True, help="folder for models, files and checkpoints"
    )
    parser.add_argument(
        "--database", help="catalog database of the tables; default: under --base"
    )
    parser.add_argument("--data-dir", help="folder of input tables as NAME.parquet")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    parser.add_argument("--show", type=int, default=20, help="result rows to print")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_argument(
                subparser, parameter.name, parameter.annotation, parameter.default
            )
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, name: str, arg_type: type, default: object
) -> None:
    option = "--" + name.replace("_", "-")
    if arg_type is TextFiles:
        parser.add_argument(
            name, metavar="path", help="a text file or a folder of them"
        )
    elif arg_type is Settings:
        for field in dataclasses.fields(Settings):
            _add_argument(parser, field.name, field.type, field.default)
    elif arg_type is bool:
        parser.add_argument(
            option, action=argparse.BooleanOptionalAction, default=default
        )
    elif arg_type in _ARGUMENT_CONVERTERS and default is inspect.Parameter.empty:
        parser.add_argument(name, type=_ARGUMENT_CONVERTERS[arg_type])
    elif arg_type in _ARGUMENT_CONVERTERS:
        parser.add_argument(
            option,
            type=_ARGUMENT_CONVERTERS[arg_type],
            default=default,
            help=f"[{default}]",
        )


def _resolve_argument(
    parameter: inspect.Parameter, args: argparse.Namespace, workspace: Workspace
):
    if parameter.annotation is Workspace:
        return workspace
    if parameter.annotation is TextFiles:
        return TextFiles(workspace.spark, getattr(args, parameter.name))
    if parameter.annotation is Settings:
        return Settings(
            *(getattr(args, field.name) for field in dataclasses.fields(Settings))
        )
    return getattr(args, parameter.name, parameter.default)
