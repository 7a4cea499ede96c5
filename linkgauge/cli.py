"""Command-line interface for scheduled and interactive use."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from linkgauge.jobs.checks import ChecksFailedError
from linkgauge.jobs.daily import STAGES, DailyRun, Settings, read_options
from linkgauge.marts import MART_DIR_CONF, RUN_NAME_CONF
from linkgauge.plans import catalog
from linkgauge.session import build_session
from linkgauge.sources.csv_files import csv_writer
from linkgauge.sources.tables import Tables
from linkgauge.streaming.counters import CongestionAlerts, LiveIntervals
from linkgauge.streaming.ingest import LiveBronze
from linkgauge.streaming.live import DeviceHealth, LatestReadings, LiveSilver
from linkgauge.streaming.runner import read_poll_stream

logger = logging.getLogger(__name__)

LIVE_TABLES = {
    "bronze": LiveBronze,
    "silver": LiveSilver,
    "intervals": LiveIntervals,
    "alerts": CongestionAlerts,
    "health": DeviceHealth,
    "latest": LatestReadings,
}


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output is None:
        result.show(args.show, truncate=False)
    elif args.format == "csv":
        csv_writer(result).save(args.output)
    else:
        result.write.parquet(args.output)


def _open_marts(spark: SparkSession, args: argparse.Namespace) -> Tables:
    return Tables.open(spark, args.marts, args.run_name)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.marts:
        spark.conf.set(MART_DIR_CONF, args.marts)
    if args.run_name:
        spark.conf.set(RUN_NAME_CONF, args.run_name)
    options = {"work_dir": args.work_dir} if args.work_dir else {}
    _output_result(catalog()[args.name](spark, args.data_dir, **options), args)


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    _open_marts(spark, args).create_views()
    _output_result(spark.sql(args.statement), args)


def _run_daily(spark: SparkSession, args: argparse.Namespace) -> None:
    options = read_options(args.settings) if args.settings else {}
    if args.strict:
        options["strict"] = True
    if args.run_name:
        options["run_name"] = args.run_name
    run_id = args.run_id or uuid.uuid4().hex
    logger.info("run id: %s", run_id)
    job = DailyRun(
        spark, Settings.under(args.work_dir, **options), run_id, args.data_dir
    )
    job.run(args.through)
    job.checks().orderBy("ok", "check_name").show(
        len(job.settings.expectations), truncate=False
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    table_cls = LIVE_TABLES[args.table]
    table_kwargs = {}
    if args.marts and issubclass(table_cls, LiveIntervals):
        marts = _open_marts(spark, args)
        table_kwargs = {"modulus": marts.modulus, "interval_s": marts.interval_s}
        if table_cls is CongestionAlerts:
            table_kwargs["dimension"] = marts.read("dim_interface")
    table = table_cls(spark, args.work_dir, **table_kwargs)
    progress = table.run(
        read_poll_stream(spark, args.inbox, args.files_per_batch), args.every
    )
    logger.info("caught up after %d batches", progress.batches)
    if args.compact:
        table.compact()


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    marts_help = "the table folder of a daily run"
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument("--output", help="a new folder for the whole result")
    output_parser.add_argument(
        "--format", choices=("parquet", "csv"), default="parquet"
    )
    output_parser.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )

    parser = argparse.ArgumentParser(prog="linkgauge")
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        metavar="KEY=VALUE",
        help="a session setting",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the queries")

    query = commands.add_parser(
        "query", parents=[output_parser], help="run a query by name"
    )
    query.set_defaults(action=_run_query)
    query.add_argument("name", choices=sorted(catalog()), metavar="name")
    query.add_argument("data_dir", help="the folder of input tables")
    query.add_argument(
        "--marts", help=f"{marts_help}, to read instead of deriving the marts"
    )
    query.add_argument(
        "--work-dir", help="where a job keeps its tables, and resumes from"
    )

    sql = commands.add_parser(
        "sql", parents=[output_parser], help="run Spark SQL on the stored marts"
    )
    sql.set_defaults(action=_run_sql)
    sql.add_argument("marts", help=marts_help)
    sql.add_argument("statement")

    daily = commands.add_parser(
        "daily", help="run the chain from raw files to the export"
    )
    daily.set_defaults(action=_run_daily)
    daily.add_argument("work_dir", help="holds raw, tables, export and runs")
    daily.add_argument(
        "--data-dir", help="input tables to publish as the raw folders first"
    )
    daily.add_argument(
        "--settings", help="a TOML file of folders, names and expectations"
    )
    daily.add_argument("--run-id", help="repeat an id to resume that run")
    daily.add_argument(
        "--through", choices=STAGES, default=STAGES[-1], help="the last stage"
    )
    daily.add_argument("--strict", action="store_true", help="stop at a failed check")

    stream = commands.add_parser(
        "stream", help="keep a table up to date from arriving files"
    )
    stream.set_defaults(action=_run_stream)
    stream.add_argument("table", choices=LIVE_TABLES)
    stream.add_argument(
        "inbox", help="the folder in which Parquet files of polls appear"
    )
    stream.add_argument("work_dir", help="holds the table and its checkpoint")
    stream.add_argument(
        "--every", help="keep running, with a trigger such as '1 minute'"
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument("--marts", help=f"{marts_help}, for its ratings and settings")
    stream.add_argument(
        "--compact", action="store_true", help="gather small files once caught up"
    )

    for command in (query, sql, daily, stream):
        command.add_argument(
            "--run-name", help="one of the runs that share a table folder"
        )
    return parser


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "stream" and args.table == "alerts" and not args.marts:
        parser.error("alerts need --marts")
    if args.command == "stream" and args.table == "bronze" and args.compact:
        parser.error("bronze keeps the files as they landed, so it takes no --compact")
    if args.command == "query" and args.work_dir:
        if "work_dir" not in inspect.signature(catalog()[args.name]).parameters:
            parser.error(f"{args.name} stores nothing, so it takes no --work-dir")
    return args


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 1 if failed data quality checks aborted it."""
    args = _parse_args(argv)
    if args.command == "list":
        summaries = {
            name: inspect.getdoc(query).split("\n")[0]
            for name, query in catalog().items()
        }
        sys.stdout.write(
            "".join(f"{name:28}{summaries[name]}\n" for name in sorted(summaries))
        )
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("linkgauge").setLevel(logging.INFO)
    try:
        args.action(spark or build_session(settings=dict(args.conf or ())), args)
    except ChecksFailedError as error:
        print(f"stopped by failed checks: {error}", file=sys.stderr)
        return 1
    return 0
