"""The command line: list the jobs, run one, or follow an inbox with a stream."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tiffin.jobs.catalog import JOBS
from tiffin.model import Changes
from tiffin.session import build_session
from tiffin.sources.releases import Publisher
from tiffin.streaming import intake, monitors
from tiffin.streaming.runner import read_inbox

# Stream name -> (streaming job, source table read from its inbox).
STREAMS = {
    "orders": (intake.take_orders, "requests"),
    "confirmations": (intake.take_confirmations, "requests"),
    "orders_and_confirmations": (intake.take_orders_and_confirmations, "requests"),
    "targets": (intake.take_targets, "requests"),
    "user_updates": (intake.take_user_updates, "edits"),
    "calorie_budgets": (intake.track_calorie_budgets, "requests"),
    "stock_levels": (monitors.track_stock_levels, "meal_orders"),
    "order_demand": (monitors.track_order_demand, "requests"),
    "conversions": (monitors.track_conversions, "requests"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tiffin", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe every job")

    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument(
        "--input",
        required=True,
        help="a folder of tables, or the output of another job",
    )
    run_parser.add_argument(
        "--output",
        help="where to publish the changed tables, or the report as a table of the job's name",
    )
    run_parser.add_argument(
        "--as-of",
        type=dt.date.fromisoformat,
        help="the report date or cut-off, for jobs that have one",
    )
    run_parser.add_argument(
        "--show", type=int, default=20, help="how many result rows to print"
    )

    follow_parser = subparsers.add_parser(
        "follow", help="run a stream over the Parquet files that arrive in a folder"
    )
    follow_parser.add_argument("stream", choices=STREAMS)
    follow_parser.add_argument(
        "--input",
        required=True,
        help="the tables as they stood when the stream first started",
    )
    follow_parser.add_argument("--inbox", required=True)
    follow_parser.add_argument(
        "--output",
        required=True,
        help="a folder for this stream alone; it resumes from there",
    )
    follow_parser.add_argument(
        "--every",
        help="a batch interval such as '30 seconds'; without one, catch up and stop",
    )
    follow_parser.add_argument(
        "--max-files", type=int, help="the most files to take in one batch"
    )
    return parser


def _run_batch_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    options = {"as_of": arguments.as_of} if arguments.as_of else {}
    if "output_dir" in inspect.signature(job).parameters:
        result_df = job(spark, arguments.input, arguments.output, **options)
    else:
        result_df = job(spark, arguments.input, **options)
        if arguments.output:
            publisher = Publisher(spark, arguments.input, arguments.output)
            result_df = publisher.commit(
                arguments.job, Changes(replace={arguments.job: result_df})
            )[arguments.job]
    if arguments.show:
        result_df.show(arguments.show)


def _run_streaming_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job, table = STREAMS[arguments.stream]
    stream_df = read_inbox(spark, table, arguments.inbox, arguments.max_files)
    trigger = (
        {"processingTime": arguments.every}
        if arguments.every
        else {"availableNow": True}
    )
    job(stream_df, Publisher(spark, arguments.input, arguments.output)).trigger(
        **trigger
    ).start().awaitTermination()


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        for name, job in JOBS.items():
            print(f"{name:34} {inspect.getdoc(job).splitlines()[0]}")
        return
    if (
        getattr(arguments, "as_of", None)
        and "as_of" not in inspect.signature(JOBS[arguments.job]).parameters
    ):
        parser.error(f"{arguments.job} takes no --as-of date")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tiffin").setLevel(logging.INFO)
    handler = _run_batch_job if arguments.command == "run" else _run_streaming_job
    handler(build_session(), arguments)
