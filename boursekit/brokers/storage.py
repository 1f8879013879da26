"""Incremental loads for the stored broker tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from boursekit.brokers.positions import compute_net_positions
from boursekit.brokers.summary import summarize_positions
from boursekit.functions.dates import timestamp_literal
from boursekit.sources.incremental import append_latest_slice, append_newer
from boursekit.sources.warehouse import Warehouse


def append_staged_holdings(warehouse: Warehouse, staged: DataFrame) -> None:
    """Load the broker staging table: all dates on the first run, then only the latest date in `staged`.

    A rerun appends that date again. Positions are unaffected because scrapes are deduplicated downstream.
    """
    append_latest_slice(warehouse.table("broker_staged"), staged, "scraped_date")


def backfill_broker_history(
    warehouse: Warehouse, staged: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Overwrite the summary history with the summaries for all scrape dates and return it."""
    summaries = summarize_positions(compute_net_positions(staged))
    return warehouse.replace(
        "broker_summary_backfill",
        summaries.withColumn("loaded_at", timestamp_literal(run_time)),
    )


def append_broker_history(
    warehouse: Warehouse, summary: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Append the `summary` rows newer than the latest stored date and return the full history."""
    with_loaded_at = summary.withColumn("loaded_at", timestamp_literal(run_time))
    return append_newer(
        warehouse.table("broker_summary_backfill"), with_loaded_at, "scraped_date"
    )
