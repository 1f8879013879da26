"""Data quality queries over a directory of raw feeds.

When a warehouse `root` is given, queries read their inputs from it and write their output tables to it.
Only tables missing from the warehouse are derived from the feeds.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from boursekit.brokers.pages import parse_pages
from boursekit.brokers.queries import read_latest_positions
from boursekit.companies.queries import read_companies
from boursekit.quality import feed_reports
from boursekit.quality.assertions import (
    check_tables,
    select_violation_identifiers,
    find_missing_file_columns,
    find_missing_table_columns,
    reconcile_latest_counts,
    find_violations,
)
from boursekit.quality.audit import build_audit_row, get_last_finished_runs
from boursekit.quotes.cleaning import malformed_quotes, get_latest_snapshot
from boursekit.quotes.queries import (
    daily_bars,
    read_history,
    read_live,
    read_staged,
    read_typed,
)
from boursekit.session import materialize, run_concurrently
from boursekit.sources.feeds import read_feed, read_feed_as_stored, read_raw_or_feed
from boursekit.sources.json_responses import (
    parse_company_responses,
    parse_quote_responses,
)
from boursekit.sources.warehouse import LAYERS, Warehouse, read_or_derive


def warehouse_checks(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the failure count for each of the warehouse's not-null and uniqueness assertions."""
    return check_tables(_read_tables_to_check(spark, data_dir, root))


def check_violations(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Overwrite the violations table with all rows that fail an assertion and return their identifiers."""
    violations = find_violations(_read_tables_to_check(spark, data_dir, root))
    return select_violation_identifiers(
        Warehouse.open(spark, root).replace("check_violations", violations)
    )


def history_count_check(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return one row if the live and history tables have different row counts on their latest trade dates."""
    return reconcile_latest_counts(
        read_live(spark, data_dir, root), read_history(spark, data_dir, root)
    )


def source_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected columns missing from raw tables or delivered CSV files."""
    columns_by_table = {
        name: read_feed_as_stored(spark, data_dir, name).columns
        for name in LAYERS["raw"]
    }
    missing_file_columns = find_missing_file_columns(
        read_feed(spark, data_dir, "broker_csv_files")
    )
    return find_missing_table_columns(spark, columns_by_table).unionByName(
        missing_file_columns
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fields dropped, renamed or added in the quote feed, by day."""
    return feed_reports.detect_schema_drift(
        parse_quote_responses(read_feed(spark, data_dir, "quote_payloads"))
    )


def quote_rejects(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine malformed raw quotes and report the invalid values per column."""
    rejected = malformed_quotes(read_raw_or_feed(spark, data_dir, root, "raw_quotes"))
    return feed_reports.summarize_malformed_values(
        Warehouse.open(spark, root).replace("malformed_quotes", rejected)
    )


def load_freshness(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compare each day's loads with the last business day to find stale feeds and late rows."""
    return feed_reports.report_freshness(read_typed(spark, data_dir, root))


def quote_continuity_check(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Find sessions missing from a stock's history and previous closes that don't match the prior bar."""
    return feed_reports.find_continuity_breaks(daily_bars(spark, data_dir, root))


def quote_consistency_check(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count snapshots with inconsistent prices, changes or volumes per trade date."""
    return feed_reports.count_inconsistent_snapshots(
        read_history(spark, data_dir, root)
    )


def unlisted_symbols(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return quoted symbols missing from the company list, with their likely listed spelling."""
    companies = read_raw_or_feed(spark, data_dir, root, "raw_companies")
    return feed_reports.find_unlisted_symbols(
        daily_bars(spark, data_dir, root), companies
    )


def landing_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed responses and pages by outcome: accepted, or the rejection reason."""
    parsers = {
        "company_payloads": parse_company_responses,
        "quote_payloads": parse_quote_responses,
        "broker_pages": parse_pages,
    }
    return feed_reports.count_landing_outcomes(
        {
            name: parser(read_feed(spark, data_dir, name))
            for name, parser in parsers.items()
        }
    )


def latest_completed_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workflow's most recent finished run from the scheduler log."""
    return get_last_finished_runs(read_feed(spark, data_dir, "workflow_runs"))


def load_audit(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append an audit row for the last daily run and the quote layers, and return the audit table."""
    staged = read_staged(spark, data_dir, root)
    live = read_or_derive(
        spark, root, "live_quotes", lambda: get_latest_snapshot(staged)
    )
    row = materialize(
        build_audit_row(read_feed(spark, data_dir, "workflow_runs"), staged, live),
        "audit",
    )
    table = Warehouse.open(spark, root).table("load_audit")
    table.append(row)
    return table.read(row.schema)


def _read_tables_to_check(
    spark: SparkSession, data_dir: str, root: str | None
) -> dict[str, DataFrame]:
    readers = {
        "companies_clean": read_companies,
        "live_quotes": read_live,
        "quote_history_backfill": read_history,
        "broker_net_positions": read_latest_positions,
    }
    return dict(
        zip(
            readers,
            run_concurrently(
                spark,
                *[partial(read, spark, data_dir, root) for read in readers.values()],
            ),
        )
    )
