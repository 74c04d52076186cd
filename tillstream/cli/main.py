"""CLI entry point: parse arguments and run a job until it terminates or receives a stop signal."""

import argparse
import inspect
import logging
import signal
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, try_validate_utf8
from pyspark.sql.streaming import StreamingQuery

import tillstream
from tillstream.cli.commands import COMMANDS, Command
from tillstream.cli.options import RECORDS, Context
from tillstream.plans import catalogue
from tillstream.storage.files import SharedPath
from tillstream.storage.tables import read_output
from tillstream.streaming.progress import ProgressLogger
from tillstream.streaming.runner import Run, Trigger, await_any_termination, running

logger = logging.getLogger(__name__)

# DataFrame debugging captures the Python call site of every column expression. Each capture costs
# several JVM calls, which adds up in jobs that build a plan per micro-batch.
_SESSION_DEFAULTS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
_NAMED_TRIGGERS = {"once": Trigger.available_now(), "continuous": Trigger.continuous()}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if a streaming query fails."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, plan in catalogue().items():
            print(f"{name}\n    " + inspect.getdoc(plan).replace("\n", "\n    ") + "\n")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(tillstream.__name__).setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"tillstream {args.command}")
    spark = builder.config(map=_SESSION_DEFAULTS | dict(args.conf)).getOrCreate()
    if args.command == "replay":
        _output_results(catalogue()[args.name](spark, args.data), args)
    elif args.command == "show":
        _output_results(read_output(SharedPath(spark, args.path)), args)
    elif (command := COMMANDS[args.command]).is_streaming:
        return _run_streaming_job(spark, command, args)
    else:
        result = command(Context(spark, None, {}), vars(args))
        if command.returns_rows:
            _output_results(result, args)
    return 0


def _run_streaming_job(
    spark: SparkSession, command: Command, args: argparse.Namespace
) -> int:
    run_config = Run(
        SharedPath(spark, args.checkpoint), args.trigger, args.parallelism, args.prefix
    )
    context = Context(
        spark, run_config, dict(args.read_option), vars(args).get("start") or "earliest"
    )
    listener, queries = ProgressLogger(), []
    spark.streams.addListener(listener)
    try:
        with running(
            command(context, vars(args))
        ) as queries, _stop_on_signal() as stop_event:
            return _await_termination(
                queries,
                stop_event,
                until_all_end=run_config.trigger == Trigger.available_now(),
            )
    finally:
        listener.flush(queries)
        spark.streams.removeListener(listener)


def _await_termination(
    queries: Sequence[StreamingQuery], stop_event: threading.Event, until_all_end: bool
) -> int:
    """Wait until one query terminates (all, if ``until_all_end``) or ``stop_event`` is set."""
    pending = list(queries)
    logger.info("running %s", ", ".join(query.name for query in pending))
    try:
        while pending and (terminated := await_any_termination(pending, stop_event)):
            logger.info("%s has ended", terminated.name)
            pending = (
                [query for query in pending if query is not terminated]
                if until_all_end
                else []
            )
    except StreamingQueryException as error:
        failed_names = ", ".join(query.name for query in queries if query.exception())
        logger.error("%s has failed: %s", failed_names, error)
        return 1
    return 0


@contextmanager
def _stop_on_signal() -> Iterator[threading.Event]:
    """Yield an event that is set on SIGINT or SIGTERM. Only the main thread can handle signals."""
    stop_event = threading.Event()
    is_main_thread = threading.current_thread() is threading.main_thread()
    signums = (signal.SIGINT, signal.SIGTERM) if is_main_thread else ()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set()) for signum in signums
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _output_results(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.save(args.output, args.format)
        return
    printable_columns = {
        name: coalesce(try_validate_utf8(df[name].cast("string")), F.hex(name))
        for name, dtype in df.dtypes
        if dtype == "binary"
    }
    df.withColumns(printable_columns).show(args.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tillstream", description=tillstream.__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    session_parser = _build_session_parser()
    result_parser = _build_result_parser()
    streaming_parser = _build_streaming_parser()

    subparsers.add_parser(
        "list", help="Describe the ready-made runs that 'replay' can do."
    )
    replay_parser = subparsers.add_parser(
        "replay",
        parents=[result_parser, session_parser],
        help="Do a ready-made run over stored feeds.",
    )
    replay_parser.add_argument(
        "name", choices=catalogue(), metavar="NAME", help="see 'tillstream list'"
    )
    replay_parser.add_argument(
        "--data", required=True, metavar="PATH", help="folder of stored feeds"
    )
    show_parser = subparsers.add_parser(
        "show",
        parents=[result_parser, session_parser],
        help="Print or export what a job has written.",
    )
    show_parser.add_argument("path", help="a table, topic folder or folder of files")

    for name, command in COMMANDS.items():
        parents = (
            [streaming_parser]
            if command.is_streaming
            else [result_parser] if command.returns_rows else []
        )
        description = inspect.getdoc(command.job).replace("``", "")
        job_parser = subparsers.add_parser(
            name,
            parents=[*parents, session_parser],
            help=description.partition("\n")[0],
            description=description,
        )
        for option_name, option in command.options.items():
            job_parser.add_argument(
                f"--{option_name.replace('_', '-')}",
                metavar=option.metavar,
                help=option.help,
                required=option.required,
                default=option.default,
            )
        if RECORDS in command.options.values():
            job_parser.add_argument(
                "--start",
                choices=["earliest", "latest"],
                help="where in a topic to begin at the first start (default: earliest)",
            )
    return parser


def _build_session_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    _add_key_value_argument(
        parser.add_argument_group("session"), "--conf", "a Spark setting"
    )
    return parser


def _build_result_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    group = parser.add_argument_group("result")
    group.add_argument(
        "--output", metavar="PATH", help="new folder for all rows (default: print)"
    )
    group.add_argument("--format", default="parquet", help="format of that folder")
    group.add_argument(
        "--rows", type=int, default=20, metavar="N", help="rows to print"
    )
    return parser


def _build_streaming_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    group = parser.add_argument_group("streaming")
    group.add_argument(
        "--checkpoint",
        required=True,
        metavar="PATH",
        help="folder from which the job resumes",
    )
    group.add_argument(
        "--trigger",
        type=lambda text: _NAMED_TRIGGERS.get(text, Trigger.every(text)),
        metavar="INTERVAL",
        help="time between batches, such as '30 seconds'; 'once' to take what is there and stop; "
        "or 'continuous' for a job without state between Kafka topics",
    )
    group.add_argument(
        "--parallelism", type=int, metavar="N", help="number of state partitions"
    )
    group.add_argument(
        "--prefix", default="", help="text to put before the query names"
    )
    _add_key_value_argument(
        group,
        "--read-option",
        "an option for the sources, such as maxOffsetsPerTrigger",
    )
    return parser


def _add_key_value_argument(group, flag: str, help: str) -> None:
    def pair(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    group.add_argument(
        flag, action="append", type=pair, default=[], metavar="KEY=VALUE", help=help
    )
