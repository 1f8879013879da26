"""Check that a large date partition is written by multiple tasks, even when a single task reads the input."""

from __future__ import annotations

import pytest

from boursekit.brokers.positions import stage_holdings
from boursekit.catalog import QUERIES
from tests import samples
from tests.comparison import rows_of

SYMBOLS = sorted(f"S{number}" for number in range(400))


@pytest.fixture
def small_tasks(configure):
    for setting in (
        "advisoryPartitionSizeInBytes",
        "coalescePartitions.minPartitionSize",
    ):
        configure(f"spark.sql.adaptive.{setting}", "100b")


def test_large_date_partition_is_staged_by_multiple_tasks(
    spark, warehouse, small_tasks
):
    holdings_df = samples.feed(
        spark,
        "broker_holdings",
        [samples.make_holding(symbol=symbol) for symbol in SYMBOLS],
    )
    staged_df = warehouse.replace(
        "broker_staged", stage_holdings(holdings_df.coalesce(1))
    )
    assert len(staged_df.inputFiles()) >= 4
    assert rows_of(staged_df) == rows_of(stage_holdings(holdings_df))


def test_small_date_partition_is_written_as_single_file(spark, warehouse):
    holdings_df = samples.feed(
        spark,
        "broker_holdings",
        [samples.make_holding(symbol=symbol) for symbol in (None, *SYMBOLS)],
    )
    staged_df = warehouse.replace("broker_staged", stage_holdings(holdings_df))
    assert len(staged_df.inputFiles()) == 1 and staged_df.count() == len(SYMBOLS) + 1


def test_large_date_partition_is_exported_to_csv_by_multiple_tasks(
    spark, warehouse, tmp_path, small_tasks
):
    pages = [
        samples.make_page(page_id, symbol=symbol)
        for page_id, symbol in enumerate(SYMBOLS)
    ]
    data_dir = samples.write_feeds(tmp_path / "feeds", broker_pages=pages)
    ingested_df = QUERIES["broker_page_ingest"](spark, data_dir, warehouse.root)
    assert len(list(tmp_path.rglob("date=2024-01-05/*.csv"))) >= 4
    assert rows_of(ingested_df, "symbol", "broker") == [
        (symbol, broker) for symbol in SYMBOLS for broker in ("58", "7")
    ]
