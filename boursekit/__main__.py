"""Command-line interface. See `python -m boursekit --help`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from boursekit.catalog import QUERIES
from boursekit.marts.refresh import MARTS, refresh_marts
from boursekit.plans.build import Build
from boursekit.plans.publish import export_from_database
from boursekit.plans.runs import run_folder_ingest
from boursekit.session import build_session
from boursekit.sources.compaction import MAX_ROWS_PER_FILE, compact_files
from boursekit.sources.database import Database
from boursekit.sources.sql_access import create_views
from boursekit.sources.warehouse import LAYER_BY_TABLE, Warehouse
from boursekit.streaming.jobs import StreamingJobRunner

STREAMS = [
    "quote_files",
    "quote_responses",
    "latest_quotes",
    "market_summary",
    "intraday_bars",
    "price_alerts",
    "broker_pressure",
]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        prog="boursekit", description="A stock-exchange data warehouse on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master URL; by default that of spark-submit, or local"
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="list the queries and jobs").set_defaults(
        command=_list_queries
    )

    run = subparsers.add_parser(
        "run", help="run a query or job on a folder of raw feeds"
    )
    run.add_argument("name", choices=QUERIES, metavar="NAME")
    run.add_argument(
        "--data", required=True, help="folder with one Parquet table per feed"
    )
    run.add_argument(
        "--root", help="warehouse to store tables in; by default a new one"
    )
    run.add_argument("--strict", action="store_true", help="stop on a failed check")
    run.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    run.set_defaults(command=_run_query)

    follow = subparsers.add_parser(
        "follow", help="keep a table current from a landing folder"
    )
    follow.add_argument("name", choices=STREAMS)
    follow.add_argument(
        "--landing", required=True, help="folder in which the files arrive"
    )
    follow.add_argument("--root", required=True, help="warehouse to keep the table in")
    follow.add_argument(
        "--interval",
        help='such as "30 seconds"; without it the job ends when it has caught up',
    )
    follow.set_defaults(command=_run_stream)

    load = subparsers.add_parser(
        "load-files",
        help="load a folder of broker CSV files and publish the dates they touch",
    )
    load.add_argument("folder")
    load.add_argument("--root", required=True, help="warehouse to load into")
    load.set_defaults(command=_load_files)

    refresh = subparsers.add_parser(
        "refresh", help="refresh marts from the stored tables, in the order given"
    )
    refresh.add_argument("names", nargs="+", choices=MARTS, metavar="MART")
    refresh.add_argument(
        "--root", required=True, help="warehouse that holds the tables"
    )
    refresh.set_defaults(command=_refresh)

    compact = subparsers.add_parser(
        "compact", help="merge the small files of a stored table"
    )
    compact.add_argument("name", choices=LAYER_BY_TABLE, metavar="TABLE")
    compact.add_argument("--root", required=True, help="warehouse that holds the table")
    compact.add_argument(
        "--most-rows", type=int, default=MAX_ROWS_PER_FILE, help="rows to a file"
    )
    compact.set_defaults(command=_compact)

    export = subparsers.add_parser(
        "export",
        help="publish the live quotes and broker summary that a database holds",
    )
    export.add_argument("--url", required=True, help="JDBC URL of the database")
    export.add_argument(
        "--options",
        type=Path,
        help="JSON file of connector options, such as user and password",
    )
    export.add_argument("--quote-table", default="live_quotes")
    export.add_argument("--summary-table", default="broker_weekly_summary")
    export.add_argument(
        "--root", required=True, help="warehouse whose lake to publish to"
    )
    export.set_defaults(command=_export)

    sql = subparsers.add_parser("sql", help="run Spark SQL on the stored tables")
    sql.add_argument("statement")
    sql.add_argument("--root", required=True, help="warehouse that holds the tables")
    sql.set_defaults(command=_sql)

    arguments = parser.parse_args(argv)
    arguments.command(arguments)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name:<27}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(arguments: argparse.Namespace) -> None:
    query = QUERIES[arguments.name]
    options = {
        name: value
        for name in ("root", "strict")
        if (value := getattr(arguments, name))
    }
    if unsupported := options.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{arguments.name} does not take --{min(unsupported)}")
    result = query(build_session(arguments.master), arguments.data, **options)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=False)


def _run_stream(arguments: argparse.Namespace) -> None:
    warehouse = Warehouse.open(build_session(arguments.master), arguments.root)
    runner = StreamingJobRunner(
        warehouse, arguments.landing, interval=arguments.interval
    )
    getattr(runner, arguments.name)().awaitTermination()


def _load_files(arguments: argparse.Namespace) -> None:
    warehouse = Warehouse.open(build_session(arguments.master), arguments.root)
    run_folder_ingest(Build(warehouse), arguments.folder)


def _refresh(arguments: argparse.Namespace) -> None:
    warehouse = Warehouse.open(build_session(arguments.master), arguments.root)
    for name in arguments.names:
        refresh_marts(warehouse, name)


def _compact(arguments: argparse.Namespace) -> None:
    table = Warehouse.open(build_session(arguments.master), arguments.root).table(
        arguments.name
    )
    print(f"partitions rewritten: {len(compact_files(table, arguments.most_rows))}")


def _export(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    database = Database(
        spark,
        arguments.url,
        json.loads(arguments.options.read_text()) if arguments.options else {},
    )
    warehouse = Warehouse.open(spark, arguments.root)
    export_from_database(
        warehouse, database, arguments.quote_table, arguments.summary_table
    ).show(truncate=False)


def _sql(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    create_views(Warehouse.open(spark, arguments.root))
    spark.sql(arguments.statement).show(truncate=False)


if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("boursekit").setLevel(logging.INFO)
    main()
