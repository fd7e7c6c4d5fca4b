"""Command-line interface: ``python -m feedsift <job> ...``. Each job's arguments are derived from its signature."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Mapping, Sequence
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from feedsift.errors import FeedsiftError
from feedsift.jobs import (
    articles,
    maintenance,
    readers,
    reports,
    requests,
    searches,
    serving,
)
from feedsift.operators.listings import MAX_LIMIT
from feedsift.streaming import changes as change_streams
from feedsift.streaming import requests as request_streams
from feedsift.streaming.intake import Arrivals

Job = Callable[..., DataFrame]

# Streaming jobs may run for weeks, so have Spark clean up checkpoints that are no longer referenced.
SETTINGS = {
    "spark.ui.enabled": False,
    "spark.cleaner.referenceTracking.cleanCheckpoints": True,
}

JOBS: tuple[Job, ...] = (
    searches.ask,
    searches.search,
    searches.recently_read,
    searches.top_feeds,
    searches.corpus_stats,
    articles.fetch_article,
    articles.fetch_many,
    articles.load_articles,
    articles.apply_article_changes,
    articles.extract_text,
    articles.export_documents,
    articles.train_star_model,
    articles.score_articles,
    requests.search_many,
    requests.search_digests,
    requests.export_results,
    requests.answer_typed_searches,
    requests.route_request_lines,
    serving.store_corpus,
    serving.refresh_corpus,
    serving.serve_daily,
    maintenance.build_index,
    maintenance.update_index,
    maintenance.bucket_corpus,
    maintenance.index_missing_articles,
    maintenance.compact,
    readers.import_database,
    readers.gather_databases,
    readers.ingest_reader_dbs,
    readers.ingest_databases,
    readers.merge_reader_snapshots,
    readers.diff_reader_snapshots,
    request_streams.stream_searches,
    request_streams.stream_fetches,
    request_streams.stream_request_lines,
    request_streams.stream_traffic,
    change_streams.stream_feed_counts,
    change_streams.stream_index,
    change_streams.stream_watched_searches,
    reports.run_query,
)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="feedsift",
        description=f"Run a job and print up to {MAX_LIMIT} rows of its result as JSON lines. "
        "A job whose result can be longer also writes all of it to its output folder.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        summary = inspect.getdoc(job).splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    option = f"--{parameter.name.replace('_', '-')}"
    if arg_type is Arrivals:
        parser.add_argument(
            parameter.name, help="the folder or glob in which Parquet files arrive"
        )
        parser.add_argument("--files-per-batch", type=int)
        parser.add_argument(
            "--poll-seconds",
            type=float,
            help="keep running and look for new files this often",
        )
    elif get_origin(parameter.annotation) is Sequence:
        parser.add_argument(parameter.name, type=arg_type, nargs="+")
    elif get_origin(arg_type) is Mapping:
        parser.add_argument(option, type=json.loads, help="a JSON object")
    elif arg_type is bool:
        parser.add_argument(option, action="store_true")
    elif parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=arg_type)
    else:
        parser.add_argument(option, type=arg_type, default=parameter.default)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified in ``argv`` and return the exit code."""
    job_args = vars(build_parser().parse_args(argv))
    job = job_args.pop("job")
    if "arrivals" in job_args:
        trigger_options = job_args.pop("files_per_batch"), job_args.pop("poll_seconds")
        job_args["arrivals"] = Arrivals(job_args["arrivals"], *trigger_options)

    spark = (
        SparkSession.builder.appName(f"feedsift {job.__name__}")
        .config(map=SETTINGS)
        .getOrCreate()
    )
    try:
        result_df = job(spark, **job_args)
    except FeedsiftError as error:
        print(f"feedsift: {error}", file=sys.stderr)
        return 1
    for (line,) in result_df.select(
        to_json(struct("*"), {"ignoreNullFields": "false"})
    ).take(MAX_LIMIT):
        print(line)
    return 0
