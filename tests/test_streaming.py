"""Test that streaming jobs match batch results regardless of arrival order, batching and restarts."""

from __future__ import annotations

import json
import os
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from boursekit.brokers.positions import compute_net_positions, stage_holdings
from boursekit.brokers.summary import compute_market_pressure
from boursekit.companies.cleaning import clean_companies
from boursekit.marts.latest import market_summary
from boursekit.quotes.bars import build_interval_bars, extract_price_ticks
from boursekit.quotes.history import most_recent_quotes
from boursekit.sources.tables import AtomicTable
from boursekit.streaming.jobs import StreamingJobRunner
from tests.comparison import rows_of
from tests.samples import (
    make_edge_case_feeds,
    make_bars,
    make_company,
    feed,
    make_feed_table,
    quote,
    make_quote_response,
    response,
    make_typed_quotes,
    utc,
)

FEEDS = make_edge_case_feeds(seed=3)


@pytest.fixture
def follower(warehouse, tmp_path):
    (tmp_path / "landing").mkdir()
    return StreamingJobRunner(warehouse, str(tmp_path / "landing"), files_per_batch=1)


@pytest.fixture
def deliver(follower, monkeypatch):
    """Land one file per batch and run the job on it. Fail the last run after its first write, then restart it."""

    def write_then_fail(*args, original_write=AtomicTable._write):
        original_write(*args)
        raise RuntimeError("stopped")

    def run_batches(start_query, feed_name, *batches):
        for batch_number, rows in enumerate(batches, 1):
            pq.write_table(
                make_feed_table(feed_name, rows),
                Path(follower.landing, f"{batch_number}.parquet"),
            )
            if batch_number == len(batches):
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="stopped"
                ):
                    patch.setattr(AtomicTable, "_write", write_then_fail)
                    start_query().awaitTermination()
            start_query().awaitTermination()

    return run_batches


def split_into_overlapping_batches(feed_name):
    return FEEDS[feed_name][:800], FEEDS[feed_name][700:]


def test_responses_load_exactly_once(follower, deliver, warehouse):
    # The truncated response body is synthetic test data.
    second_batch = [
        make_quote_response(2, quote("A"), quote("B")),
        response(3, '{"result":'),
    ]
    deliver(
        follower.quote_responses,
        "quote_payloads",
        [make_quote_response(1, quote("A"))],
        second_batch,
    )
    follower.quote_responses().awaitTermination()
    assert rows_of(
        warehouse.read("raw_quotes"), "payload_id", "position", "stock_symbol"
    ) == [
        (1, 1, "A"),
        (2, 1, "A"),
        (2, 2, "B"),
    ]
    assert rows_of(warehouse.read("broken_quote_responses"), "payload_id") == [(3,)]


def test_running_job_ingests_json_files_regardless_of_age(follower, warehouse):
    query = replace(follower, interval="100 milliseconds").quote_files()
    for symbol, fetched_at in [("A", utc("2024-01-05")), ("B", utc("2001-01-01"))]:
        temp_file = Path(follower.landing, "_draft")
        temp_file.write_text(
            json.dumps({"result": {"stocks": [{"stockSymbol": symbol}]}}, indent=1)
        )
        os.utime(temp_file, (0, fetched_at.timestamp()))
        temp_file.rename(temp_file.with_name(f"{symbol}.json"))
        query.processAllAvailable()
    query.stop()
    loaded = rows_of(warehouse.read("raw_quotes"), "stock_symbol", "loaded_at")
    assert loaded == [("A", utc("2024-01-05")), ("B", utc("2001-01-01"))]


def test_latest_quotes_match_batch_result(spark, follower, deliver, warehouse):
    deliver(
        follower.latest_quotes,
        "raw_quotes",
        *split_into_overlapping_batches("raw_quotes"),
    )
    assert rows_of(warehouse.read("latest_quotes")) == rows_of(
        most_recent_quotes(make_typed_quotes(spark, *FEEDS["raw_quotes"]))
    )


def test_market_summary_matches_batch_result(spark, follower, deliver, warehouse):
    deliver(
        follower.market_summary,
        "raw_quotes",
        *split_into_overlapping_batches("raw_quotes"),
    )
    assert rows_of(warehouse.read("market_summary")) == rows_of(
        market_summary(make_bars(spark, *FEEDS["raw_quotes"]))
    )


def test_trade_date_is_removed_when_correction_moves_its_only_snapshot(
    follower, deliver, warehouse
):
    first_batch = [quote("A", trade_date="2024-01-09"), quote("B", "2024-01-04")]
    deliver(
        follower.market_summary,
        "raw_quotes",
        first_batch,
        [quote("A", trade_date="2024-01-04", loaded="2024-01-08")],
    )
    summary = rows_of(warehouse.read("market_summary"), "trade_date", "total_stocks")
    assert [(trade_date.day, total_stocks) for trade_date, total_stocks in summary] == [
        (4, 2)
    ]


def test_intraday_bars_match_batch_result(spark, follower, deliver, warehouse):
    deliver(
        follower.intraday_bars,
        "raw_quotes",
        *split_into_overlapping_batches("raw_quotes"),
    )
    expected = build_interval_bars(
        extract_price_ticks(make_typed_quotes(spark, *FEEDS["raw_quotes"])).distinct()
    )
    assert rows_of(warehouse.read("intraday_bars"), *expected.columns) == rows_of(
        expected
    )


def test_broker_pressure_matches_batch_result(spark, follower, deliver, warehouse):
    deliver(
        follower.broker_pressure,
        "broker_holdings",
        *split_into_overlapping_batches("broker_holdings"),
    )
    expected = compute_market_pressure(
        compute_net_positions(
            stage_holdings(feed(spark, "broker_holdings", FEEDS["broker_holdings"]))
        )
    )
    assert rows_of(warehouse.read("broker_pressure")) == rows_of(expected)


def test_alert_is_raised_once_and_never_retracted(spark, follower, deliver, warehouse):
    companies = [
        make_company(2, "A", sector="Power"),
        make_company(1, "A"),
        make_company(3, "F", sector="Mutual Fund"),
    ]
    warehouse.replace(
        "companies_clean", clean_companies(feed(spark, "raw_companies", companies))
    )
    first_batch = [
        quote("A", at="13:00:00", percent_change=7),
        quote("F", percent_change=9),
        quote("A", percent_change=-4.9999),
    ]
    late_batch = [
        quote("A", at=f"{hour}:00:00", percent_change=change)
        for hour, change in [(13, 0), (12, 5), (11, -5), (14, -6)]
    ]
    deliver(follower.price_alerts, "raw_quotes", first_batch, late_batch)
    alerts = rows_of(
        warehouse.read("price_alerts"),
        "direction",
        "first_as_of",
        "peak_change",
        "sector_name",
    )
    assert [
        (direction, first_as_of.hour, *rest) for direction, first_as_of, *rest in alerts
    ] == [
        ("down", 11, -6, "Banks"),
        ("up", 12, 7, "Banks"),
    ]
