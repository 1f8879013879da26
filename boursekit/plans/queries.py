"""Job entry points that run against a directory of raw feeds.

`root` is the warehouse path. If omitted, a new warehouse is created in the session's
shared directory. Required tables that are missing are first populated from the feeds.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from boursekit.brokers.queries import broker_weekly_summary
from boursekit.companies.queries import company_history_backfill
from boursekit.marts.refresh import refresh_dashboard
from boursekit.plans import ingest
from boursekit.plans.build import Build, count_table_rows
from boursekit.plans.runs import (
    replay_nightly_runs,
    run_nightly,
    run_weekly,
    bootstrap_broker_history,
)
from boursekit.quotes.cleaning import convert_numbers
from boursekit.quotes.history import build_history_from_raw
from boursekit.quotes.queries import live_quotes, quote_history_backfill
from boursekit.schemas import BROKER_HOLDINGS, RAW_COMPANIES, RAW_QUOTES
from boursekit.session import materialize, run_concurrently, new_checkpoint_path
from boursekit.sources.csv_handover import land_files
from boursekit.sources.feeds import read_feed, read_feed_as_stored, read_raw_or_feed
from boursekit.sources.warehouse import LAYERS, Warehouse, read_or_derive


def company_list_ingest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Overwrite the raw company table with the latest valid landed list and return the table."""
    warehouse = _prepare_raw_tables(spark, data_dir, root, "raw_companies")
    ingest.load_company_responses(
        warehouse, read_feed(spark, data_dir, "company_payloads")
    )
    return ingest.read_raw(warehouse, "raw_companies").select(RAW_COMPANIES.names)


def quote_feed_ingest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append landed quote responses to the raw table and return the new rows with numeric columns parsed."""
    warehouse = _prepare_raw_tables(spark, data_dir, root, "raw_quotes")
    appended = ingest.load_quote_responses(
        warehouse, read_feed(spark, data_dir, "quote_payloads")
    )
    return convert_numbers(appended.select(RAW_QUOTES.names))


def broker_page_ingest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append holdings from the stored pages to the raw table via CSV files and return the new rows."""
    warehouse = _prepare_raw_tables(spark, data_dir, root, "broker_holdings")
    appended = ingest.load_broker_pages(
        warehouse, read_feed(spark, data_dir, "broker_pages")
    )
    return appended.select(BROKER_HOLDINGS.names)


def broker_csv_ingest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Land the delivered CSV files, append their rows to the raw table and return the new rows."""
    landing_dir = new_checkpoint_path(spark, "broker-files")
    warehouse, _ = run_concurrently(
        spark,
        lambda: _prepare_raw_tables(spark, data_dir, root, "broker_holdings"),
        lambda: land_files(read_feed(spark, data_dir, "broker_csv_files"), landing_dir),
    )
    return ingest.load_broker_files(warehouse, landing_dir).select(
        BROKER_HOLDINGS.names
    )


def warehouse_build(
    spark: SparkSession, data_dir: str, root: str | None = None, strict: bool = False
) -> DataFrame:
    """Build and validate all warehouse tables, including history tables, and return their row counts.

    Existing raw tables take precedence over their source feeds.
    """
    warehouse = Warehouse.open(spark, root)
    raw_tables = {
        name: read_or_derive(
            spark, root, name, partial(read_feed_as_stored, spark, data_dir, name)
        )
        for name in LAYERS["raw"]
    }
    Build(warehouse, strict=strict).from_scratch(
        raw_tables, read_feed(spark, data_dir, "company_lists")
    )
    return count_table_rows(warehouse)


def daily_market_run(
    spark: SparkSession, data_dir: str, root: str | None = None, strict: bool = False
) -> DataFrame:
    """Run the nightly job (load responses, refresh the warehouse, publish) and return the published quotes."""
    warehouse = _prepare_history_tables(spark, data_dir, root, *LAYERS["raw"])
    companies, quotes = (
        read_feed(spark, data_dir, name)
        for name in ("company_payloads", "quote_payloads")
    )
    return run_nightly(Build(warehouse, strict=strict), companies, quotes)


def nightly_catch_up(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Replay each missed night's trading session and company changes in order and return one row per night."""
    warehouse = _prepare_history_tables(
        spark, data_dir, root, "raw_companies", "raw_quotes"
    )
    companies, quotes = (
        read_feed(spark, data_dir, name)
        for name in ("company_payloads", "quote_payloads")
    )
    return replay_nightly_runs(Build(warehouse), companies, quotes)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Refresh bars and indicators using only stored tables and return one overview row per stock.

    Fails if an input table is missing. If `root` is omitted, the nightly job populates a new warehouse first.
    """
    warehouse = Warehouse.open(spark, root)
    if not root:
        daily_market_run(spark, data_dir, warehouse.root)
    refresh_dashboard(warehouse)
    return warehouse.read("stock_overview")


def weekly_broker_run(
    spark: SparkSession, data_dir: str, root: str | None = None, strict: bool = False
) -> DataFrame:
    """Run the weekly job (load pages, summarise, append to history, publish) and return the published table."""
    build = Build(
        _prepare_raw_tables(spark, data_dir, root, "broker_holdings"), strict=strict
    )
    bootstrap_broker_history(build)
    return run_weekly(build, read_feed(spark, data_dir, "broker_pages"))


def _prepare_raw_tables(
    spark: SparkSession, data_dir: str, root: str | None, *names: str
) -> Warehouse:
    warehouse = Warehouse.open(spark, root)
    missing = {
        name: read_feed(spark, data_dir, name)
        for name in names
        if not warehouse.table(name).exists()
    }
    run_concurrently(
        spark,
        *[
            partial(ingest.import_feed, warehouse, name, df)
            for name, df in missing.items()
        ],
    )
    return warehouse


def _prepare_history_tables(
    spark: SparkSession, data_dir: str, root: str | None, *raw_tables: str
) -> Warehouse:
    warehouse = Warehouse.open(spark, root)
    backfills = {
        "quote_history_backfill": quote_history_backfill,
        "company_snapshot_merge": company_history_backfill,
    }
    run_concurrently(
        spark,
        partial(_prepare_raw_tables, spark, data_dir, warehouse.root, *raw_tables),
        *[
            partial(backfill, spark, data_dir, warehouse.root)
            for name, backfill in backfills.items()
            if not warehouse.table(name).exists()
        ],
    )
    return warehouse
