"""Command-line interface: run a batch job, start a stream, or inspect an output."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from fleetgauge import plans, streaming
from fleetgauge.operators.lateness import Patience
from fleetgauge.operators.tiers import TOPICS
from fleetgauge.session import build_session
from fleetgauge.sources import kafka
from fleetgauge.sources.files import Files
from fleetgauge.sources.logs import read_log_stream
from fleetgauge.sources.merged import Table
from fleetgauge.sources.outputs import Outputs, read_table
from fleetgauge.sources.tables import (
    API_REQUESTS,
    BLOCKLIST_CHANGES,
    CHECKPOINT_REPORTS,
    MEASUREMENTS,
    TENANTS,
    TIER_CATALOG,
    TIER_CHANGES,
    TOPIC_RECORDS,
    InputTable,
    Lookup,
)
from fleetgauge.streaming import (
    cleaning,
    detection,
    gateway,
    progress,
    summaries,
    topics,
)
from fleetgauge.streaming.activity import activity_jobs
from fleetgauge.streaming.governed import governed_jobs
from fleetgauge.streaming.outlets import build_kafka_sink_job, build_console_job
from fleetgauge.streaming.paging import paging_jobs
from fleetgauge.streaming.runner import (
    run_available_now,
    limit_batch_duration,
    run_live,
)
from fleetgauge.streaming.silence import silence_jobs
from fleetgauge.streaming.state import State
from fleetgauge.streaming.watermarked import watermarked_jobs

# Streaming applications: name -> (input table, query builder).
STREAMS = {
    "intake": (API_REQUESTS, gateway.intake_jobs),
    "alerting": (API_REQUESTS, gateway.alerting_jobs),
    "error-rates": (API_REQUESTS, gateway.error_rate_jobs),
    "tiered": (API_REQUESTS, gateway.tiered_jobs),
    "governed": (API_REQUESTS, governed_jobs),
    "paging": (MEASUREMENTS, paging_jobs),
    "detection": (MEASUREMENTS, detection.detection_jobs),
    "monitored-detection": (MEASUREMENTS, progress.monitored_detection_jobs),
    "firings": (MEASUREMENTS, detection.firing_jobs),
    "idle-closing": (MEASUREMENTS, detection.idle_closing_jobs),
    "watermarked": (MEASUREMENTS, watermarked_jobs),
    "dedup": (MEASUREMENTS, cleaning.dedup_jobs),
    "stuck-alerts": (MEASUREMENTS, cleaning.stuck_alert_jobs),
    "shedding": (MEASUREMENTS, cleaning.shedding_jobs),
    "window-stats": (MEASUREMENTS, summaries.window_stats_jobs),
    "activity": (MEASUREMENTS, activity_jobs),
    "silence": (MEASUREMENTS, silence_jobs),
    "heavy-senders": (MEASUREMENTS, summaries.heavy_sender_jobs),
    "dead-letters": (TOPIC_RECORDS, topics.dead_letter_jobs),
    "tier-topics": (TOPIC_RECORDS, topics.tier_topic_jobs),
    "publishing": (TOPIC_RECORDS, topics.publishing_jobs),
}

_ROW_FORMATS = ("parquet", "json")
_PROGRESS_LOG_DIR = "query_progress"
_SPOOLED_LOG = "requests"


def discover_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return public functions whose first parameters are `spark` and `data_dir`, keyed by name."""
    modules = (
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and _get_parameter_names(function)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    jobs = discover_batch_jobs()
    args = _build_parser(sorted(jobs)).parse_args(argv)
    if args.command == "list":
        _print_job_summaries("run", jobs)
        _print_job_summaries(
            "stream", {name: builder for name, (_, builder) in STREAMS.items()}
        )
        return
    spark = SparkSession.getActiveSession() or build_session(args.master)
    if args.command == "run":
        _run(spark, jobs[args.job], args)
    elif args.command == "stream":
        _run_stream(spark, args)
    elif args.command == "show":
        read_table(spark, args.location).show(args.rows, truncate=False)
    elif args.command == "progress":
        progress_df = progress.read_progress(
            spark, f"{args.location}/{_PROGRESS_LOG_DIR}"
        )
        progress_df.orderBy("started_at", ascending=False).show(
            args.rows, truncate=False
        )
    else:
        for stale_dir in _find_stale_dirs(spark, args.location.rstrip("/")):
            print(stale_dir)


def _build_parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fleetgauge", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs and streams")

    run = commands.add_parser("run", help="run a job over stored tables")
    run.add_argument("job", choices=job_names, metavar="JOB")
    run.add_argument(
        "--input", required=True, help="the folder that holds the input tables"
    )
    run.add_argument("--output", required=True, help="the folder for the job's tables")

    stream = commands.add_parser("stream", help="start a live stream, or resume it")
    stream.add_argument("stream", choices=STREAMS, metavar="STREAM")
    stream.add_argument(
        "--source", required=True, help="a folder of files, or Kafka servers"
    )
    stream.add_argument(
        "--sink", required=True, help="the folder for the stream's outputs"
    )
    stream.add_argument(
        "--checkpoint", required=True, help="the folder for progress and state"
    )
    stream.add_argument(
        "--format", choices=[*_ROW_FORMATS, "bodies", "kafka"], default="parquet"
    )
    stream.add_argument(
        "--topic", action="append", help="a topic to consume; default: all"
    )
    stream.add_argument(
        "--lookups", help="the data folder with tenants, tiers and block list"
    )
    stream.add_argument(
        "--records", help="for paging: the folder where topic records land"
    )
    stream.add_argument(
        "--reports", help="for paging: the folder where checkpoint reports land"
    )
    stream.add_argument(
        "--batch-minutes",
        type=int,
        default=10,
        help="the most minutes of arrivals in one batch",
    )
    stream.add_argument(
        "--once", action="store_true", help="stop after the input that is there"
    )
    stream.add_argument(
        "--finish", action="store_true", help="like --once, and close all windows"
    )
    stream.add_argument(
        "--print", metavar="LOG", help="print the alerts of this log in the sink"
    )
    stream.add_argument(
        "--forward",
        nargs=2,
        metavar=("LOG", "SERVERS"),
        help="send a log's messages to Kafka",
    )

    for command in (run, stream):
        command.add_argument(
            "--set",
            action="append",
            default=[],
            type=_option,
            metavar="NAME=VALUE",
            help="a keyword argument of the job, such as sigma_limit=4",
        )

    show = commands.add_parser("show", help="print some rows of an output table or log")
    show_progress = commands.add_parser(
        "progress", help="print the latest batches of a live sink"
    )
    for command in (show, show_progress):
        command.add_argument("location")
        command.add_argument("--rows", type=int, default=20)
    unused = commands.add_parser(
        "unused", help="list what an output or checkpoint no longer needs"
    )
    unused.add_argument("location")
    return parser


def _option(text: str) -> tuple[str, object]:
    """Parse NAME=VALUE, trying JSON, then an ISO timestamp, then falling back to a string."""
    name, value = text.split("=", 1)
    if name == "patience":
        return name, Patience(*json.loads(value))
    with suppress(ValueError):
        return name, json.loads(value)
    with suppress(ValueError):
        timestamp = datetime.fromisoformat(value)
        return name, timestamp.replace(tzinfo=timestamp.tzinfo or UTC)
    return name, value


def _print_job_summaries(command: str, functions: dict[str, Callable]) -> None:
    for name, function in sorted(functions.items()):
        print(f"{command} {name}\n    {inspect.getdoc(function).splitlines()[0]}")


def _run(
    spark: SparkSession, job: Callable[..., DataFrame], args: argparse.Namespace
) -> None:
    """Run a batch job. Reports write no tables themselves and are saved under the job name."""
    if "output_dir" in _get_parameter_names(job):
        job(spark, args.input, args.output, **dict(args.set))
    else:
        Outputs(spark, args.output).store(
            args.job, job(spark, args.input, **dict(args.set))
        )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    table, builder = STREAMS[args.stream]
    is_live = not (args.once or args.finish)

    def get_dir(option: str, input_table: InputTable) -> str:
        if not getattr(args, option):
            raise SystemExit(
                f"{args.stream} reads {input_table.name}: name its folder with --{option}"
            )
        return getattr(args, option)

    def get_lookup(input_table: InputTable) -> Lookup:
        return input_table.lookup(spark, get_dir("lookups", input_table))

    providers = {
        "tenants": lambda: get_lookup(TENANTS),
        "catalog": lambda: get_lookup(TIER_CATALOG),
        "blocklist_changes": lambda: get_lookup(BLOCKLIST_CHANGES),
        "tier_changes": lambda: get_lookup(TIER_CHANGES),
        "records": lambda: TOPIC_RECORDS.stream(
            spark, get_dir("records", TOPIC_RECORDS)
        ),
        "reports": lambda: CHECKPOINT_REPORTS.stream(
            spark, get_dir("reports", CHECKPOINT_REPORTS)
        ),
        "topics": lambda: args.topic or topics.ALL_TOPICS,
        "ticks": lambda: detection.clock_ticks(spark) if is_live else None,
    }
    options = {
        name: providers[name]()
        for name in _get_parameter_names(builder)[1:]
        if name in providers
    }
    options.update(args.set)
    jobs = builder(
        _read_source(spark, table, args), args.sink, args.checkpoint, **options
    )
    if args.format == "bodies":
        log = f"{args.sink}/{_SPOOLED_LOG}"
        jobs.append(gateway.spooling_job(spark, args.source, log, args.checkpoint))
    if args.print:
        jobs.append(
            build_console_job(spark, f"{args.sink}/{args.print}", args.checkpoint)
        )
    if args.forward:
        log, servers = args.forward
        jobs.append(
            build_kafka_sink_job(spark, f"{args.sink}/{log}", args.checkpoint, servers)
        )
    jobs = limit_batch_duration(jobs, args.batch_minutes)
    if is_live:
        spark.streams.addListener(
            progress.ProgressLog(spark, f"{args.sink}/{_PROGRESS_LOG_DIR}")
        )
        run_live(jobs)
    else:
        run_available_now(jobs, finish=args.finish)


def _read_source(
    spark: SparkSession, table: InputTable, args: argparse.Namespace
) -> DataFrame:
    if args.format in _ROW_FORMATS:
        return table.stream(spark, args.source, args.format)
    if args.format == "bodies" and table is API_REQUESTS:
        return read_log_stream(spark, f"{args.sink}/{_SPOOLED_LOG}", table.schema)
    if args.format == "kafka" and table is TOPIC_RECORDS:
        return kafka.read_topic_stream(spark, args.source, args.topic or TOPICS)
    raise SystemExit(
        f"{args.stream} reads {table.name}, which cannot come as {args.format}"
    )


def _find_stale_dirs(spark: SparkSession, location: str) -> list[str]:
    """List stale directories from earlier runs under an output or checkpoint path.

    Jobs do not delete these themselves.
    """
    fs = Files(spark, location)
    stale_dirs = Outputs(spark, location).unused_folders()
    for path in (location, *(f"{location}/{name}" for name in fs.names(location))):
        if fs.exists(f"{path}/versions"):
            stale_dirs += Table(spark, path).unused_folders()
        if fs.exists(f"{path}/state"):
            stale_dirs += State(spark, path, fs).unused_folders()
    return stale_dirs


def _get_parameter_names(function: Callable) -> list[str]:
    return list(inspect.signature(function).parameters)
