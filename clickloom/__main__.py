"""Command-line interface. See `python -m clickloom --help` for usage."""

import argparse
import importlib
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions.labels import DEFAULT_THRESHOLD
from clickloom.models.topics import TopicSettings
from clickloom.models.trees import TreeSettings
from clickloom.operators.logs import union_logs
from clickloom.plans.daily_cycle import DailyCycle
from clickloom.plans.features import FeatureSettings
from clickloom.plans.scoring_run import RunSettings, run_from_csv
from clickloom.session import build_session
from clickloom.sources.storage import write_table
from clickloom.sources.tables import load_logs, load_table
from clickloom.streaming.attribution import AttributionJoin, ChannelConversion
from clickloom.streaming.base import read_table_stream
from clickloom.streaming.counts import AppCounts, BurstAlerts, HourlyCounts
from clickloom.streaming.history import ClickHistory
from clickloom.streaming.landing import FeedLanding, FileStaging
from clickloom.streaming.scoring import ClickScoring, LiveScorer
from clickloom.streaming.topics import TopicUpdates

# Maps each streaming job name to its class and the kinds of input directories it requires.
_STREAM_JOBS = {
    "stage-files": (FileStaging, ["files"]),
    "land-feed": (FeedLanding, ["feed"]),
    "hourly-counts": (HourlyCounts, ["feed"]),
    "app-counts": (AppCounts, ["feed", "tables"]),
    "burst-alerts": (BurstAlerts, ["feed"]),
    "click-history": (ClickHistory, ["feed"]),
    "attribution": (AttributionJoin, ["feed", "reports"]),
    "channel-conversion": (ChannelConversion, ["feed", "reports"]),
    "score": (ClickScoring, ["feed", "scorer"]),
    "topics": (TopicUpdates, ["feed"]),
}


def _build_run_settings(options: argparse.Namespace) -> RunSettings:
    return RunSettings(
        features=FeatureSettings(
            tokens=options.tokens, lda=TopicSettings(options.topics)
        ),
        trees=TreeSettings(max_rounds=options.max_rounds),
        threshold=options.threshold,
    )


def _run_batch_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return run_from_csv(
        spark,
        options.input,
        options.output,
        _build_run_settings(options),
        options.head_rows,
    )


def _run_daily_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    history_df = union_logs(*load_logs(spark, options.tables))
    live_dfs = [
        load_table(spark, options.tables, name)
        for name in ("click_feed", "install_reports")
    ]
    cycle = DailyCycle(history_df, options.state, _build_run_settings(options))
    cycle.run_day(options.day, *live_dfs)
    return cycle.decisions().orderBy("run_date", ascending=False)


def _run_query_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    module_name, _, function_name = options.name.rpartition(".")
    query = getattr(
        importlib.import_module(f"clickloom.queries.{module_name}"), function_name
    )
    result_df = query(spark, options.tables)
    return (
        write_table(result_df, f"{options.output}/{function_name}")
        if options.output
        else result_df
    )


def _run_stream_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job_class, input_kinds = _STREAM_JOBS[options.job]
    if len(options.inputs) != len(input_kinds):
        raise SystemExit(f"{options.job} needs these folders: {', '.join(input_kinds)}")
    loaders = {
        "files": str,
        "feed": lambda path: read_table_stream(spark, path, "click_feed"),
        "reports": lambda path: read_table_stream(spark, path, "install_reports"),
        "tables": lambda path: union_logs(*load_logs(spark, path)),
        "scorer": lambda path: LiveScorer(spark, path),
    }
    job = job_class(spark, options.state, options.interval)
    job_inputs = [
        loaders[kind](path) for kind, path in zip(input_kinds, options.inputs)
    ]
    job.start(*job_inputs).awaitTermination()
    return job.read()


def _build_parser() -> argparse.ArgumentParser:
    model_parser = argparse.ArgumentParser(add_help=False)
    model_parser.add_argument(
        "--tokens", choices=("values", "sequence"), default=FeatureSettings.tokens
    )
    model_parser.add_argument("--topics", type=int, default=TopicSettings.topics)
    model_parser.add_argument("--max-rounds", type=int, default=TreeSettings.max_rounds)
    model_parser.add_argument("--threshold", type=float, default=DEFAULT_THRESHOLD)

    parser = argparse.ArgumentParser(
        prog="clickloom", description="Spark jobs for ad-click logs."
    )
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", parents=[model_parser], help="from CSV files to a submission"
    )
    run_parser.add_argument("input", help="folder with the train and test CSV files")
    run_parser.add_argument(
        "output", help="folder for all results; name it again to resume"
    )
    run_parser.add_argument(
        "--head-rows", type=int, help="use only the first rows of each split"
    )
    run_parser.set_defaults(command=_run_batch_command)

    daily_parser = subparsers.add_parser(
        "daily", parents=[model_parser], help="retrain, and promote if better"
    )
    daily_parser.add_argument("tables", help="folder with the click tables")
    daily_parser.add_argument("state", help="folder that the job keeps from day to day")
    daily_parser.add_argument(
        "day", type=date.fromisoformat, help="the day to process, as YYYY-MM-DD"
    )
    daily_parser.set_defaults(command=_run_daily_command)

    stream_parser = subparsers.add_parser("stream", help="a job over arriving files")
    stream_parser.add_argument("job", choices=_STREAM_JOBS)
    stream_parser.add_argument("state", help="folder for the job's progress and tables")
    stream_parser.add_argument(
        "inputs", nargs="+", help="the folders that the job reads"
    )
    stream_parser.add_argument(
        "--interval", help="keep running, with a batch every '1 minute', say"
    )
    stream_parser.set_defaults(command=_run_stream_command)

    query_parser = subparsers.add_parser(
        "query", help="one of the jobs in clickloom.queries"
    )
    query_parser.add_argument(
        "name", help="module and function, such as history.click_bursts"
    )
    query_parser.add_argument("tables", help="folder with the click tables")
    query_parser.add_argument(
        "--output", help="folder below which the result is saved as Parquet"
    )
    query_parser.set_defaults(command=_run_query_command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    options = _build_parser().parse_args(argv)
    options.command(build_session(), options).show(truncate=40)


if __name__ == "__main__":
    main()
