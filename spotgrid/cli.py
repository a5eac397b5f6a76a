"""Run the jobs and queries from the command line."""

import argparse
import importlib
import inspect
import logging
import os
import pkgutil
from collections.abc import Callable
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from spotgrid import queries, schemas
from spotgrid.delivery_window import BACKFILL_DAYS, DAILY_LOOKBACK_DAYS
from spotgrid.jobs.analysis import analyse
from spotgrid.jobs.catch_up import catch_up
from spotgrid.jobs.folder_load import load_xml_folder
from spotgrid.jobs.ingest import backfill, daily_ingest
from spotgrid.session import create_local_session
from spotgrid.sinks.history import History, ParquetHistory, SequencedHistory
from spotgrid.sinks.jdbc import CONNECTIONS, JdbcHistory
from spotgrid.sinks.reports import write_table
from spotgrid.sources.service import REPLAY_TOKEN, HttpTransport, ReplayTransport
from spotgrid.sources.tables import read_parquet, stream_parquet
from spotgrid.streaming.documents import ingest_documents

# Read secrets from environment variables because command-line arguments are visible to other users.
TOKEN_ENV_VAR = "SPOTGRID_TOKEN"
DATABASE_ENV_VARS = {"user": "SPOTGRID_DB_USER", "password": "SPOTGRID_DB_PASSWORD"}

# Default bidding zones to ingest and compare, mapped to their EIC area codes.
IBERIAN_ZONES = {"PT": "10YPT-REN------W", "ES": "10YES-REE------0"}


def main(argv: list[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spotgrid").setLevel(logging.INFO)
    spark = (
        create_local_session(args.local)
        if args.local
        else SparkSession.builder.getOrCreate()
    )
    return args.run(spark, args) or 0


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public ``spotgrid.queries`` functions that take a session and ``data_dir``, keyed by name."""
    modules = [
        importlib.import_module(module.name)
        for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def _load(spark: SparkSession, args: argparse.Namespace) -> int:
    if args.zones:
        zones = read_parquet(spark, args.zones, schemas.ZONES_SCHEMA)
    else:
        zones = spark.createDataFrame(
            list(IBERIAN_ZONES.items()), "bidding_zone STRING, eic_code STRING"
        )
    if args.replay:
        transport = ReplayTransport(
            read_parquet(spark, args.replay, schemas.XML_DOCS_SCHEMA)
        )
        token = REPLAY_TOKEN
    else:
        transport = HttpTransport()
        token = os.environ.get(TOKEN_ENV_VAR, "")
    report = args.job(
        zones, transport, token, _open_history(spark, args), args.run_day, args.days
    )
    return 1 if report.rejected_runs else 0


def _catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    documents = read_parquet(spark, args.documents, schemas.XML_DOCS_SCHEMA)
    catch_up(
        documents, SequencedHistory(spark, args.history), args.ledger, args.through_run
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    ingest_documents(
        stream_parquet(spark, args.documents, schemas.XML_DOCS_SCHEMA), args.folder
    )


def _load_folder(spark: SparkSession, args: argparse.Namespace) -> None:
    load_xml_folder(spark, args.folder, args.output)


def _analyse(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.pairs:
        zone_pairs = read_parquet(spark, args.pairs, schemas.ZONE_PAIRS_SCHEMA)
    else:
        zone_pairs = spark.createDataFrame(
            [tuple(IBERIAN_ZONES)], schemas.ZONE_PAIRS_SCHEMA
        )
    prices = _open_history(spark, args).read()
    if prices.isEmpty():
        raise SystemExit("The history is empty or does not exist.")
    analyse(prices, zone_pairs, args.output).orderBy(schemas.ZONE).show()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    result = available_queries()[args.name](spark, args.data_dir)
    (write_table(result, args.output) if args.output else result).show()


def _open_history(spark: SparkSession, args: argparse.Namespace) -> History:
    if not args.history.startswith("jdbc:"):
        return ParquetHistory(spark, args.history)
    credentials = {
        name: os.environ[env_var]
        for name, env_var in DATABASE_ENV_VARS.items()
        if env_var in os.environ
    }
    return JdbcHistory(
        spark,
        args.history,
        args.table,
        credentials,
        readers=args.connections,
        writers=args.connections,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spotgrid", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine with that many cores",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        return subparser

    def add_history_arguments(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument("history", help="folder or JDBC URL of the history")
        subparser.add_argument(
            "--table", default="price_history", help="table name, for a JDBC URL"
        )
        subparser.add_argument(
            "--connections",
            type=int,
            default=CONNECTIONS,
            help="parallel tasks, for a JDBC URL",
        )

    for name, job, days, summary in (
        (
            "ingest",
            daily_ingest,
            DAILY_LOOKBACK_DAYS,
            "load the last days; exits with 1 if a run is rejected",
        ),
        ("backfill", backfill, BACKFILL_DAYS, "load a longer window in the same way"),
    ):
        subparser = add_command(name, _load, summary)
        subparser.set_defaults(job=job)
        add_history_arguments(subparser)
        subparser.add_argument(
            "--zones", help="Parquet table of zones (default: PT and ES)"
        )
        subparser.add_argument(
            "--run-day", type=date.fromisoformat, default=datetime.now(UTC).date()
        )
        subparser.add_argument(
            "--days",
            type=int,
            default=days,
            help=f"days before the run day (default: {days})",
        )
        subparser.add_argument(
            "--replay",
            help="Parquet table of recorded responses, to use instead of the service",
        )

    subparser = add_command(
        "catch-up", _catch_up, "apply recorded runs that the ledger does not list yet"
    )
    for name in ("documents", "history", "ledger"):
        subparser.add_argument(name)
    subparser.add_argument("--through-run", type=int, help="stop after this run")

    subparser = add_command(
        "stream", _stream, "upsert newly landed documents into FOLDER/history"
    )
    for name in ("documents", "folder"):
        subparser.add_argument(name)

    subparser = add_command(
        "load-folder",
        _load_folder,
        "turn a folder of XML files into a table of intervals",
    )
    for name in ("folder", "output"):
        subparser.add_argument(name)

    subparser = add_command(
        "analyse", _analyse, "write all tables of findings into a new folder"
    )
    add_history_arguments(subparser)
    subparser.add_argument("output")
    subparser.add_argument(
        "--pairs", help="Parquet table of zone pairs (default: PT and ES)"
    )

    subparser = add_command(
        "query", _query, "run a ready-made query over a folder of the standard tables"
    )
    subparser.add_argument(
        "name",
        choices=sorted(available_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    subparser.add_argument("data_dir")
    subparser.add_argument(
        "--output", help="also write the result as a new Parquet table"
    )
    return parser
