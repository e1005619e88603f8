"""Command-line interface. Exits with status 3 when data validation fails, so that a scheduler knows not to retry."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from viewmill.catalog import jobs
from viewmill.errors import DataValidationError
from viewmill.plans.governance.training_data import validate_promotion, write_manifest
from viewmill.plans.ingest.daily_load import load_event_files
from viewmill.plans.ingest.orders import load_order_export
from viewmill.plans.ingest.watch_events import load_incremental
from viewmill.plans.models.churn import score_users, train_churn_model
from viewmill.plans.retrieval.keyword_search import (
    INDEX_SPECS,
    search_titles,
    load_keyword_index,
)
from viewmill.session import build_session, create_small_df
from viewmill.sources.raw import load, run_sql
from viewmill.sources.warehouse import Warehouse
from viewmill.streaming.runner import Pacing

EXIT_CHECK_FAILED = 3

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | str]


def _build_job_kwargs(options: argparse.Namespace) -> dict[str, Any]:
    """Build the job's keyword arguments. Raises `ValueError` for an unsupported setting."""
    parameters = inspect.signature(jobs()[options.job]).parameters
    defaults = {
        name: parameter.default
        for name, parameter in parameters.items()
        if parameter.kind is parameter.KEYWORD_ONLY
    }
    if "pacing" in parameters:
        defaults |= dict.fromkeys(Pacing.__annotations__)
    kwargs = {"warehouse": options.warehouse} if "warehouse" in parameters else {}
    for name, value in options.set:
        if name not in defaults:
            raise ValueError(
                f"{options.job} has no setting {name}; it takes: {', '.join(defaults) or 'none'}"
            )
        wrap_in_list = isinstance(defaults[name], tuple) and not isinstance(value, list)
        kwargs[name] = [value] if wrap_in_list else value
    return kwargs


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one job over a directory of raw tables."""
    return jobs()[options.job](spark, options.data, **options.job_arguments)


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run Spark SQL over the raw tables, referenced by placeholders such as {users}."""
    return run_sql(spark, options.data, options.statement, **dict(options.set))


def _load_events(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load one day or a date range from a CSV extract of watch events."""
    settings = {
        name: getattr(options, name) for name in ("day", "until", "quoted_line_breaks")
    }
    return load_event_files(
        spark, options.csv, options.warehouse, strict=True, **settings
    )


def _load_orders(spark: SparkSession, options: argparse.Namespace) -> str:
    """Split a CSV order export into clean and rejected rows."""
    result = load_order_export(spark, options.csv, options.clean, options.rejected)
    return f"{result.clean_rows} clean and {result.rejected_rows} rejected orders"


def _copy_new_events(spark: SparkSession, options: argparse.Namespace) -> str:
    """Append the watch events that arrived since the last run."""
    result = load_incremental(
        load(spark, options.data, "watch_events"),
        Warehouse(spark, options.warehouse).table("watch_events"),
    )
    return f"{result.loaded_rows} new rows up to {result.high_water_mark}; the table holds {result.target_rows}"


def _search(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run search queries against the stored keyword index."""
    index = load_keyword_index(Warehouse(spark, options.warehouse), options.index)
    queries_df = create_small_df(spark, zip(options.questions), "query_text string")
    return search_titles(index, queries_df, options.top).orderBy("query_text", "rank")


def _compact_table(spark: SparkSession, options: argparse.Namespace) -> str:
    """Compact a table fragmented by many small loads. Its writer must be stopped during compaction."""
    table = Warehouse(spark, options.warehouse).table(options.table)
    table.compact(*options.keys)
    return f"{len(table.superseded_folders())} folders of {options.table} are no longer in use"


def _train_churn(spark: SparkSession, options: argparse.Namespace) -> str:
    """Train and save the churn model, and write its training data manifest."""
    samples_df = load(spark, options.data, "churn_samples")
    store = Warehouse(spark, options.warehouse)
    train_churn_model(samples_df, store)
    report = store.latest_report("churn_training")
    write_manifest(samples_df, store, report["auc"])
    return json.dumps(report, indent=2)


def _approve_churn(spark: SparkSession, options: argparse.Namespace) -> str:
    """Check that the saved churn model meets the quality threshold and that its training data is unchanged."""
    validate_promotion(
        load(spark, options.data, "churn_samples"), Warehouse(spark, options.warehouse)
    )
    return "The model may be promoted"


def _score_churn(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Score all users with the saved churn model."""
    return score_users(
        load(spark, options.data, "churn_samples"), Warehouse(spark, options.warehouse)
    )


def _parse_setting(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="viewmill",
        description="Spark jobs for a video-subscription service's data.",
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit gives"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the jobs.")

    def add_command(
        name: str, action: Command, *required_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action, output=None)
        for argument in required_args:
            subparser.add_argument(
                argument, **({"required": True} if argument.startswith("--") else {})
            )
        return subparser

    run_parser = add_command("run", _run, "--data")
    run_parser.add_argument("job", choices=sorted(jobs()), metavar="job")
    run_parser.add_argument(
        "--warehouse",
        help="where the job keeps its tables and reports; by default a new working folder",
    )
    for query_parser in (
        run_parser,
        add_command("sql", _run_sql, "statement", "--data"),
    ):
        query_parser.add_argument(
            "--set",
            type=_parse_setting,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="an argument, as JSON or text",
        )
        query_parser.add_argument(
            "--output",
            help="a new folder for the result as Parquet; by default its first rows are shown",
        )
    events_parser = add_command("load-events", _load_events, "csv", "--warehouse")
    events_parser.add_argument(
        "--day", help="the day to load; by default all days in the extract"
    )
    events_parser.add_argument(
        "--until", help="the last day of a backfill that starts at --day"
    )
    events_parser.add_argument(
        "--quoted-line-breaks",
        action="store_true",
        help="allow them, at one task per file",
    )
    add_command("load-orders", _load_orders, "csv", "clean", "rejected")
    add_command("copy-new-events", _copy_new_events, "--data", "--warehouse")
    search_parser = add_command("search", _search, "--warehouse")
    search_parser.add_argument("questions", nargs="+", metavar="question")
    search_parser.add_argument("--index", choices=INDEX_SPECS, default="bm25")
    search_parser.add_argument(
        "--top", type=int, default=5, help="how many titles to show for each question"
    )
    compact_parser = add_command("compact", _compact_table, "table", "--warehouse")
    compact_parser.add_argument(
        "--keys",
        nargs="+",
        default=[],
        help="the columns by which loads merge into the table",
    )
    add_command("train-churn", _train_churn, "--data", "--warehouse")
    add_command("approve-churn", _approve_churn, "--data", "--warehouse")
    add_command("score-churn", _score_churn, "--data", "--warehouse")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "run":
        try:
            options.job_arguments = _build_job_kwargs(options)
        except ValueError as exc:
            parser.error(str(exc))
    if options.command == "list":
        for name, job in sorted(jobs().items()):
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("viewmill").setLevel(logging.INFO)
    try:
        result = options.action(spark or build_session(options.master), options)
    except DataValidationError as exc:
        print(f"Refused: {exc}", file=sys.stderr)
        return EXIT_CHECK_FAILED
    if isinstance(result, str):
        print(result)
    elif options.output:
        result.write.parquet(options.output)
    else:
        result.show(50, truncate=60)
    return 0
