"""Command-line interface: `python -m tickloom <command> --help`."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import FIVE_MINUTES, TICK_TIME_FORMAT, get_bar_time_format
from tickloom.jobs.convert import convert_tick_files
from tickloom.jobs.rebucket import rebucket_bar_files
from tickloom.operators.resample import present_bars
from tickloom.queries.catalog import all_queries
from tickloom.session import build_session
from tickloom.sinks.bar_files import ENCODINGS, publish_bars
from tickloom.sinks.publish import publish_table
from tickloom.sources.lines import COMPRESSIONS, watch_files
from tickloom.sources.parsing import FILE_TYPES
from tickloom.streaming.bars import LiveBarsJob


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        sys.stdout.write(
            "".join(
                f"{name}: {query.__doc__}\n" for name, query in all_queries().items()
            )
        )
        return
    try:
        options.run(SparkSession.getActiveSession() or build_session(), options)
    except (AnalysisException, OSError, SparkRuntimeException, ValueError) as error:
        sys.exit(f"tickloom: {error}")


def _bars(spark: SparkSession, options: argparse.Namespace) -> None:
    convert_tick_files(
        spark,
        options.input,
        options.output,
        options.file_type,
        options.compression,
        options.instrument_column,
        options.window_seconds,
        source_zone=options.source_zone,
        time_pattern=options.time_pattern,
        price=F.expr(options.price),
        encoding=options.encoding or "json",
        quarantine=options.quarantine,
    )


def _run_rebucket(spark: SparkSession, options: argparse.Namespace) -> None:
    rebucket_bar_files(
        spark,
        options.input,
        options.output,
        options.file_type,
        options.from_seconds,
        options.to_seconds,
        compression=options.compression,
        instrument_column=options.instrument_column,
        encoding=options.encoding,
        quarantine=options.quarantine,
    )


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    job = LiveBarsJob(
        spark,
        options.output,
        options.file_type,
        options.instrument_column,
        options.window_seconds,
    )
    job.start(watch_files(spark, options.input), options.every).awaitTermination()
    if options.export:
        bars = present_bars(job.read(), get_bar_time_format(options.window_seconds))
        publish_bars(bars, options.export)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    result = all_queries()[options.name](spark, options.tables)
    if options.output:
        publish_table(result, options.output)
    else:
        result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    file_args = argparse.ArgumentParser(add_help=False)
    file_args.add_argument(
        "-i", "--input", required=True, help="file, folder or glob pattern to read"
    )
    file_args.add_argument(
        "-o", "--output", required=True, help="folder for the result"
    )
    file_args.add_argument("-ft", "--file-type", choices=FILE_TYPES, default="json")
    file_args.add_argument(
        "-ic", "--instrument-column", help="field that tells instruments apart"
    )

    batch_args = argparse.ArgumentParser(add_help=False, parents=[file_args])
    batch_args.add_argument("-c", "--compression", choices=COMPRESSIONS, default="auto")
    batch_args.add_argument(
        "--encoding", choices=ENCODINGS, help="format of the bar files"
    )
    batch_args.add_argument(
        "--quarantine", help="folder for bad lines; without it they fail the run"
    )

    window_args = argparse.ArgumentParser(add_help=False)
    window_args.add_argument("-w", "--window-seconds", type=float, default=FIVE_MINUTES)

    parser = argparse.ArgumentParser(prog="tickloom")
    commands = parser.add_subparsers(dest="command", required=True)

    bars = commands.add_parser(
        "bars", parents=[batch_args, window_args], help="turn tick files into bars"
    )
    bars.add_argument(
        "--source-zone", default="UTC", help="IANA zone of the tick times"
    )
    bars.add_argument(
        "--time-pattern", default=TICK_TIME_FORMAT, help="Spark datetime pattern"
    )
    bars.add_argument(
        "--price", default="ask", help="SQL expression, e.g. '(ask + bid) / 2'"
    )
    bars.set_defaults(run=_bars)

    rebucket = commands.add_parser(
        "rebucket", parents=[batch_args], help="make bar files coarser"
    )
    rebucket.add_argument("--from-seconds", type=float, required=True)
    rebucket.add_argument("--to-seconds", type=float, required=True)
    rebucket.set_defaults(run=_run_rebucket)

    watch = commands.add_parser(
        "watch", parents=[file_args, window_args], help="keep a bar table current"
    )
    mode = watch.add_mutually_exclusive_group()
    mode.add_argument(
        "--every", help="interval such as '1 minute'; without it, catch up and stop"
    )
    mode.add_argument(
        "--export", help="folder for the bars as JSON lines, once caught up"
    )
    watch.set_defaults(run=_watch)

    query = commands.add_parser(
        "query", help="run a ready-made query on a folder of tables"
    )
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("-t", "--tables", required=True, help="folder of Parquet tables")
    query.add_argument(
        "-o", "--output", help="folder for the result; without it, show some rows"
    )
    query.set_defaults(run=_run_query)

    commands.add_parser("list", help="list the ready-made queries")
    return parser
