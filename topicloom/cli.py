"""Command-line interface. Each query and job is a subcommand whose options come from its function signature."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields
from datetime import date
from pathlib import PurePath

from pyspark.sql import DataFrame, SparkSession

from topicloom.jobs import clustering, corpus, ingest, labeling, serving
from topicloom.operators.training import Schedule
from topicloom.plans import (
    classifier,
    clusters,
    discovery,
    labels,
    landing,
    live,
    posts,
    topics,
    vocabulary,
)
from topicloom.plans import corpus as corpus_queries
from topicloom.session import build_session
from topicloom.sources.files import write_json_lines, write_json_records, write_table
from topicloom.sources.tables import SCHEMAS, Tables
from topicloom.streaming.runner import Pace

_QUERY_MODULES = (
    topics,
    posts,
    corpus_queries,
    landing,
    vocabulary,
    labels,
    classifier,
    discovery,
    clusters,
    live,
)

# Single-stage jobs, which take all their input and output paths as arguments.
_JOBS = (
    corpus.combine_sources,
    corpus.combine_deliveries,
    corpus.combine_files,
    corpus.number_articles,
    corpus.lemmatize,
    corpus.embed,
    clustering.learn_words,
    clustering.vectorize,
    clustering.fit_clusters,
    clustering.cluster_snapshot,
    labeling.label_folder,
    labeling.update_label_store,
    ingest.archive_deliveries,
    ingest.merge_posts,
    ingest.merge_accounts,
    serving.follow_post_store,
)

# These parameters define the user's query, so the CLI requires them even though they have defaults.
_REQUIRED_OPTIONS = {
    topics.trending_topics: "n",
    topics.posts_about_topic: "topic",
    live.stream_posts_about_topic: "topic",
}

_PARSERS = {int: int, float: float, date: date.fromisoformat}
_WRITERS = {".jsonl": write_json_lines, ".json": write_json_records}


def get_commands() -> dict[str, Callable]:
    """Return a mapping of command names to functions."""
    queries = [
        function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    ]
    return {
        _to_kebab_case(function.__name__): function for function in (*queries, *_JOBS)
    }


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def _add_table_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group(
        "input tables", "Parquet, a store, JSON lines (.jsonl) or a JSON array (.json)"
    )
    group.add_argument(
        "--data",
        metavar="FOLDER",
        help="holds each table not named below, under its name",
    )
    for table in SCHEMAS:
        group.add_argument(f"--{_to_kebab_case(table)}", metavar="PATH")


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for name, parameter in inspect.signature(
        function, eval_str=True
    ).parameters.items():
        if name == "data":
            _add_table_options(parser)
        elif name == "pace":
            parser.add_argument(
                "--every",
                metavar="INTERVAL",
                help="keep running, with a batch every '1 minute', say",
            )
            parser.add_argument("--files-per-batch", type=int, metavar="N")
        elif name == "schedule":
            for key, value in asdict(parameter.default).items():
                parser.add_argument(
                    f"--{_to_kebab_case(key)}",
                    type=type(value),
                    default=value,
                    help="default: %(default)s",
                )
        elif name != "spark":
            param_type, *_ = typing.get_args(parameter.annotation) or [
                parameter.annotation
            ]
            if (
                parameter.default is parameter.empty
                or _REQUIRED_OPTIONS.get(function) == name
            ):
                kwargs = {"required": True}
            else:
                kwargs = {"default": parameter.default, "help": "default: %(default)s"}
            if typing.get_origin(parameter.annotation) is Sequence:
                kwargs["nargs"] = "+"
            parser.add_argument(
                f"--{_to_kebab_case(name)}",
                type=_PARSERS.get(param_type, str),
                **kwargs,
            )
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the rows to this .jsonl, .json or Parquet folder",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="rows to print (default: %(default)s)",
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per query and job."""
    parser = argparse.ArgumentParser(
        "topicloom", description="Topic analytics for news articles and short posts."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, function in get_commands().items():
        description = inspect.getdoc(function).replace("``", "'")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=description, allow_abbrev=False
        )
        subparser.set_defaults(function=function)
        _add_options(subparser, function)
    return parser


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the selected command, then save or print the result if it is a DataFrame."""
    arg_values = vars(options) | {"spark": spark}
    parameters = inspect.signature(options.function).parameters
    if "data" in parameters:
        arg_values["data"] = Tables(
            spark,
            options.data,
            {table: arg_values[table] for table in SCHEMAS if arg_values[table]},
        )
    if "pace" in parameters:
        arg_values["pace"] = Pace(options.every, options.files_per_batch)
    if "schedule" in parameters:
        arg_values["schedule"] = Schedule(
            **{field.name: arg_values[field.name] for field in fields(Schedule)}
        )

    result = options.function(**{name: arg_values[name] for name in parameters})
    if not isinstance(result, DataFrame):
        return
    if options.save:
        _WRITERS.get(PurePath(options.save).suffix, write_table)(result, options.save)
    else:
        result.show(options.show, truncate=100)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, then start Spark and run the command."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("topicloom").setLevel(logging.INFO)
    run(build_session(options.local), options)
