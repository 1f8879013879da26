"""Test daily bars that are repartitioned by row count before sorting."""

from __future__ import annotations

import re

import pytest

from boursekit.catalog import QUERIES
from boursekit.operators import rows
from boursekit.quotes.queries import (
    daily_bars,
    quote_history_backfill,
    read_repartitioned_bars,
)
from tests.comparison import rows_of
from tests.samples import make_holding, quote, write_feeds


@pytest.mark.parametrize("is_stored", [False, True])
def test_repartitioned_bars_match_daily_bars(
    spark, warehouse, awkward_dir, empty_dir, is_stored
):
    if is_stored:
        quote_history_backfill(spark, awkward_dir, warehouse.root)
    bars = read_repartitioned_bars(
        spark, empty_dir if is_stored else awkward_dir, warehouse.root
    )
    expected = daily_bars(spark, awkward_dir)
    assert bars.dtypes == expected.dtypes and rows_of(bars) == rows_of(expected) != []


def test_unusual_trading_sort_tasks_scale_with_row_count(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(rows, "MOST_TASK_ROWS", 2)
    data_dir = write_feeds(
        tmp_path,
        raw_quotes=[quote(f"S{i}") for i in range(34)],
        broker_holdings=[make_holding()],
    )
    QUERIES["unusual_trading"](spark, data_dir).explain()
    assert re.search(
        r"hashpartitioning\(stock_date_key#\d+, 17\)", capsys.readouterr().out
    )
