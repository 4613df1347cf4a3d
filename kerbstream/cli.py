"""Command-line interface: one subcommand per job, with the job's keyword arguments as options."""

import argparse
import inspect
import logging
import pkgutil
import signal
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import fields
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import SparkSession

from kerbstream.catalog import discover_jobs, is_stream_job
from kerbstream.session import build_session
from kerbstream.sources.feeds import TOPIC_RECORDS, Source
from kerbstream.sources.topics import subscribe_to_kafka
from kerbstream.streaming.job import Run, Until


def main(argv: Sequence[str] | None = None) -> None:
    jobs = discover_jobs()
    args = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.job)

    job = jobs[args.job]
    source = _source(spark, args)
    options = {
        option.name: getattr(args, option.name)
        for option in _options(job)
        if option.name in args
    }
    if is_stream_job(job):
        run = Run(**{field.name: getattr(args, field.name) for field in fields(Run)})
        with _stop_on_signals(spark):
            result = job(spark, source, run, **options)
    elif "destination" in inspect.signature(job).parameters:
        result = job(spark, source, args.destination, **options)
    else:
        job(spark, source, **options).write.parquet(args.destination)
        result = spark.read.parquet(args.destination)
    if args.show and result is not None:
        result.show(args.show, truncate=False)


@contextmanager
def _stop_on_signals(spark: SparkSession) -> Iterator[None]:
    """Stop the running streaming query, or the one about to start, on Ctrl-C or SIGTERM."""
    is_done = threading.Event()

    def stop_queries() -> None:
        while not is_done.wait(0.2):
            for query in spark.streams.active:
                query.stop()

    def on_signal(signum, frame) -> None:
        # Use a separate thread: the main thread is blocked in a JVM call and can't make another.
        threading.Thread(target=stop_queries, daemon=True).start()

    previous_handlers = {
        signum: signal.signal(signum, on_signal)
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield
    finally:
        is_done.set()
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kerbstream", description="Run one of the event analytics jobs."
    )
    commands = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job).replace("``", "")
        command = commands.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        inputs = command.add_mutually_exclusive_group(required=True)
        inputs.add_argument(
            "--source",
            help="folder that holds <feed>.parquet for each feed, or the job's own input",
        )
        inputs.add_argument(
            "--feeds",
            action=_KeyValueAction,
            nargs="+",
            metavar="NAME=PATH",
            help="where each feed is; topic_records may be kafka://<servers>/<topic>",
        )
        command.add_argument(
            "--destination", required=True, help="folder for the output"
        )
        command.add_argument(
            "--show",
            type=int,
            metavar="ROWS",
            help="print the first rows of the result",
        )
        if is_stream_job(job):
            _add_run_options(command)
        for option in _options(job):
            flag = "--" + option.name.replace("_", "-")
            command.add_argument(
                flag, default=argparse.SUPPRESS, **_get_argument_settings(option)
            )
    return parser


def _add_run_options(command: argparse.ArgumentParser) -> None:
    group = command.add_argument_group("stream options")
    group.add_argument(
        "--checkpoint",
        help="folder for the read position and state (default: in the destination)",
    )
    group.add_argument(
        "--until",
        type=Until,
        choices=list(Until),
        default=Until.STOPPED,
        help="run until interrupted (default), until caught up, or to the end of the input, closing all windows",
    )
    group.add_argument(
        "--interval",
        default=Run.interval,
        help="time between batches (default: %(default)s)",
    )
    group.add_argument(
        "--files-per-batch", type=int, help="most files of a feed in one batch"
    )
    group.add_argument(
        "--arrival-slack",
        default=Run.arrival_slack,
        help="how long windows stay open past their end",
    )
    group.add_argument(
        "--set-late-aside",
        action="store_true",
        help="write late rows to 'late' instead of failing",
    )
    group.add_argument(
        "--close-idle-after",
        help="on a silent feed, close windows this long after the wall clock",
    )
    group.add_argument(
        "--echo-rows",
        type=int,
        default=0,
        help="print so many rows of each output as batches come",
    )


def _options(job: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _get_argument_settings(option: inspect.Parameter) -> dict:
    """Derive ``add_argument`` settings from an option's type annotation. Rules are specified by import path."""
    option_type = option.annotation
    if get_origin(option_type) is UnionType:
        option_type = next(
            member for member in get_args(option_type) if member is not NoneType
        )
    help_kwargs = (
        {} if option.default is None else {"help": f"default: {option.default}"}
    )
    if option_type is bool:
        return {"action": argparse.BooleanOptionalAction, **help_kwargs}
    if option_type in (str, int, float):
        return {"type": option_type, **help_kwargs}
    if get_origin(option_type) in (Sequence, tuple) and get_args(option_type)[0] in (
        str,
        int,
    ):
        return {"type": get_args(option_type)[0], "nargs": "+", **help_kwargs}
    if get_origin(option_type) is Mapping:
        return {"action": _KeyValueAction, "nargs": "+", "metavar": "KEY=VALUE"}
    return {"type": pkgutil.resolve_name, "metavar": "MODULE:NAME"}


def _source(spark: SparkSession, args: argparse.Namespace) -> Source:
    if args.source is not None:
        return args.source
    source = dict(args.feeds)
    if source.get(TOPIC_RECORDS.name, "").startswith("kafka://"):
        start = getattr(args, "start", "earliest")
        source[TOPIC_RECORDS.name] = subscribe_to_kafka(
            spark, source[TOPIC_RECORDS.name], start
        )
    return source


class _KeyValueAction(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None) -> None:
        if not all("=" in pair for pair in values):
            parser.error(f"{option_string} takes pairs of the form {self.metavar}")
        setattr(namespace, self.dest, dict(pair.split("=", 1) for pair in values))
