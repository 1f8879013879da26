"""Scheduled jobs. They are scheduler-agnostic and safe to rerun after an interruption."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boursekit.brokers.positions import compute_net_positions, stage_holdings
from boursekit.brokers.storage import append_broker_history, backfill_broker_history
from boursekit.brokers.summary import SUMMARY_KEY, summarize_positions
from boursekit.companies.storage import merge_company_history
from boursekit.functions.dates import timestamp_literal, utc_date
from boursekit.marts.refresh import refresh_marts
from boursekit.operators.rows import join_null_safe
from boursekit.plans.build import Build
from boursekit.plans.ingest import (
    create_raw_layer,
    load_broker_files,
    load_broker_pages,
    load_company_responses,
    load_quote_responses,
)
from boursekit.plans.publish import publish_live, publish_summary
from boursekit.quality.audit import NIGHTLY_AUDIT_SCHEMA, night_row
from boursekit.quotes.storage import advance_staged_quotes, append_quote_history
from boursekit.session import run_concurrently
from boursekit.sources.incremental import collect_distinct_dates

log = logging.getLogger(__name__)


def run_nightly(
    build: Build, company_responses: DataFrame, quote_responses: DataFrame
) -> DataFrame:
    """Load the landed responses, refresh and validate the warehouse, and publish both lake tables.

    Each stage runs only after the previous one succeeds. Returns the published quote table.
    """
    warehouse = build.warehouse
    log.info("loading landed responses into %s", warehouse.root)
    create_raw_layer(warehouse)
    run_concurrently(
        warehouse.spark,
        lambda: load_company_responses(warehouse, company_responses),
        lambda: load_quote_responses(warehouse, quote_responses),
    )

    log.info("refreshing the warehouse")
    build.incrementally()

    log.info("publishing")
    quotes, _ = run_concurrently(
        warehouse.spark,
        lambda: publish_live(warehouse, warehouse.read("live_quotes")),
        lambda: publish_summary(warehouse, warehouse.read("broker_weekly_summary")),
    )
    return quotes


def replay_nightly_runs(
    build: Build, company_responses: DataFrame, quote_responses: DataFrame
) -> DataFrame:
    """Replay each night that has responses but no audit row, oldest first, and return the audit table.

    A single nightly run after an outage would keep only the latest trading session and company list.
    Each night is a UTC date of `fetched_at` and runs as of the following midnight. Its audit row is written last.
    Each run reads only the responses fetched since the previous replayed night. These span few files,
    so they are repartitioned to parallelise parsing across all cores.
    """
    audit = build.warehouse.table("night_audit")
    fetched_at = F.col("fetched_at")
    create_raw_layer(build.warehouse)
    fetch_dates = collect_distinct_dates(
        company_responses.select(fetched_at).union(quote_responses.select(fetched_at)),
        utc_date(fetched_at),
    )
    is_pending = F.lit(True)
    num_partitions = build.warehouse.spark.sparkContext.defaultParallelism
    for run_date in map(
        date.fromisoformat,
        sorted(
            {*fetch_dates}
            - {*collect_distinct_dates(audit.read(NIGHTLY_AUDIT_SCHEMA), "night")}
        ),
    ):
        log.info("replaying the night of %s", run_date)
        cutoff = datetime.combine(run_date + timedelta(days=1), time())
        in_batch = is_pending & (fetched_at < timestamp_literal(cutoff))
        batches = [
            feed.filter(in_batch).repartition(num_partitions, "payload_id")
            for feed in (company_responses, quote_responses)
        ]
        _replay_night(replace(build, run_time=cutoff), *batches)
        audit.append(night_row(build.warehouse, run_date))
        is_pending = fetched_at >= timestamp_literal(cutoff)
    return audit.read(NIGHTLY_AUDIT_SCHEMA)


def bootstrap_broker_history(build: Build) -> None:
    """Backfill and publish summaries for all scrape dates in the raw table, once per warehouse."""
    warehouse = build.warehouse
    if not warehouse.note("broker_backfill"):
        build.extend("broker_staged")
        publish_summary(
            warehouse,
            backfill_broker_history(
                warehouse, warehouse.read("broker_staged"), build.run_time
            ),
        )
        warehouse.keep_note("broker_backfill", build.run_time.isoformat())


def run_weekly(build: Build, pages: DataFrame) -> DataFrame:
    """Load scraped broker pages, summarise the latest scrape date, append to the history and publish.

    Only the latest scrape date is published. Returns the full published broker table.
    """
    warehouse = build.warehouse
    log.info("loading scraped pages into %s", warehouse.root)
    load_broker_pages(warehouse, pages)

    log.info("summarising the latest scrape")
    summary = _summarize_latest_scrape(build)
    append_broker_history(warehouse, summary, build.run_time)

    log.info("publishing")
    return publish_summary(warehouse, summary)


def run_folder_ingest(build: Build, folder: str) -> DataFrame:
    """Load new and modified CSV files from `folder` and republish every date with new rows, regardless of age.

    Writes nothing if there is no new data. Returns the published broker table with each row's
    source row count in `raw_rows`.
    """
    warehouse = build.warehouse
    raw_table = build.warehouse.table("broker_holdings")
    load_broker_files(warehouse, folder)
    create_raw_layer(warehouse, "broker_holdings")

    # Track the last published raw table version so a rerun recovers from a failure between load and publish.
    published_version = int(warehouse.note("published_files") or 0)
    latest_version = raw_table.state().last
    if published_version != latest_version:
        new_rows = raw_table.read_since(published_version)
        file_rows = (raw_table.read() if new_rows is None else new_rows).dropna(
            subset="file_id"
        )
        _summarize_latest_scrape(build)
        _republish_dates(
            build, collect_distinct_dates(stage_holdings(file_rows), "scraped_date")
        )
        warehouse.keep_note("published_files", str(latest_version))

    published = publish_summary(
        warehouse, warehouse.read("broker_weekly_summary").limit(0)
    )
    counts = (
        warehouse.read("broker_staged")
        .groupBy(*SUMMARY_KEY)
        .agg(F.count("*").alias("raw_rows"))
    )
    return join_null_safe(published, counts, SUMMARY_KEY, "left")


def _replay_night(
    build: Build, company_responses: DataFrame, quote_responses: DataFrame
) -> None:
    warehouse = build.warehouse

    def process_companies() -> None:
        load_company_responses(warehouse, company_responses)
        # Skip a list version that was already merged, since merging it again is a no-op.
        if (
            version := str(warehouse.table("raw_companies").state().last)
        ) != warehouse.note("merged_company_list"):
            merge_company_history(
                warehouse,
                build.refresh_companies(warehouse.read("raw_companies")),
                build.run_time,
            )
            refresh_marts(warehouse, "dim_company")
            warehouse.keep_note("merged_company_list", version)

    def process_quotes() -> None:
        load_quote_responses(warehouse, quote_responses)
        live = build.refresh_live(advance_staged_quotes(warehouse))
        run_concurrently(
            warehouse.spark,
            lambda: append_quote_history(warehouse, live),
            lambda: publish_live(warehouse, live),
        )

    run_concurrently(warehouse.spark, process_companies, process_quotes)


def _summarize_latest_scrape(build: Build) -> DataFrame:
    spark = build.warehouse.spark
    run_concurrently(
        spark,
        lambda: build.extend("broker_staged"),
        lambda: build.extend("malformed_holdings"),
    )
    build.check({"broker_net_positions": build.derive_positions()})
    return build.summarize_brokers()


def _republish_dates(build: Build, dates: list[str]) -> None:
    warehouse = build.warehouse
    summaries = summarize_positions(
        compute_net_positions(warehouse.table("broker_staged").read_partitions(dates))
    )
    timestamped = summaries.withColumn("loaded_at", timestamp_literal(build.run_time))
    publish_summary(
        warehouse,
        warehouse.table("broker_summary_backfill").replace_partitions(timestamped),
    )
