"""Test that the row count per task in broker jobs stays bounded as the input grows."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from boursekit.brokers.positions import compute_net_positions
from boursekit.catalog import QUERIES
from boursekit.operators.rows import spread
from boursekit.session import materialize
from tests.comparison import rows_of
from tests.task_sizes import (
    NUM_TASKS,
    assert_readers_use_bypass_shuffle,
    assert_tasks_scale_with_rows,
    write_large_feeds,
)


def purchases(spark, num_rows, symbol_expr):
    """Create staged buy holdings, materialized so the optimizer cannot constant-fold columns out of the keys."""
    df = spark.range(0, num_rows, numPartitions=4).selectExpr(
        f"string({symbol_expr}) AS symbol",
        "'1' AS broker_id",
        "'Buy' AS transaction_type",
        "id AS quantity",
        "timestampadd(SECOND, id % 3, TIMESTAMP_NTZ '2024-01-05 18:00:00') AS scraped_at",
        "DATE '2024-01-05' AS scraped_date",
        "string(NULL) AS period_range",
    )
    return materialize(df, "purchases")


def test_position_partition_sizes_are_bounded_regardless_of_aqe_coalescing(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    positions = compute_net_positions(purchases(spark, 700_000, "id"))
    row_counts = [
        count for _, count in rows_of(positions.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(row_counts) == 700_000 and max(row_counts) <= 300_000


def test_scrapes_are_deduplicated_across_input_partitions(spark):
    assert rows_of(
        compute_net_positions(purchases(spark, 60_000, "'AAA'")), "symbol", "buy_qty"
    ) == [("AAA", 2)]


def test_summary_backfill_tasks_scale_with_row_count(spark, tmp_path, monkeypatch):
    assert_tasks_scale_with_rows(
        QUERIES["broker_summary_backfill"], spark, tmp_path, monkeypatch
    )


def test_warehouse_build_tasks_scale_with_row_count(spark, tmp_path, monkeypatch):
    assert_tasks_scale_with_rows(
        QUERIES["warehouse_build"], spark, tmp_path, monkeypatch
    )


def test_weekly_run_tasks_scale_with_row_count(spark, tmp_path, monkeypatch):
    assert_tasks_scale_with_rows(
        QUERIES["weekly_broker_run"], spark, tmp_path, monkeypatch
    )


def test_concentration_tasks_scale_with_row_count(spark, tmp_path, monkeypatch):
    assert_tasks_scale_with_rows(
        QUERIES["broker_concentration"], spark, tmp_path, monkeypatch
    )


def test_unusual_trading_tasks_scale_with_row_count(spark, tmp_path, monkeypatch):
    assert_tasks_scale_with_rows(
        QUERIES["unusual_trading"], spark, tmp_path, monkeypatch
    )


def test_league_table_price_join_tasks_scale_with_row_count(
    spark, tmp_path, monkeypatch, capsys
):
    QUERIES["broker_league_table"](
        spark, write_large_feeds(tmp_path, monkeypatch)
    ).explain()
    assert re.search(
        rf"hashpartitioning\(symbol#\d+, week_start#\d+, {NUM_TASKS}\)",
        capsys.readouterr().out,
    )


def test_running_holdings_tasks_scale_with_row_count(spark, tmp_path, monkeypatch):
    assert_tasks_scale_with_rows(
        QUERIES["broker_running_holdings"], spark, tmp_path, monkeypatch
    )


def test_trade_matching_tasks_scale_with_row_count(
    spark, tmp_path, monkeypatch, capsys
):
    QUERIES["broker_trading_profit"](
        spark, write_large_feeds(tmp_path, monkeypatch)
    ).explain()
    assert re.search(
        rf"hashpartitioning\(symbol#\d+, broker_id#\d+, {NUM_TASKS}\)",
        capsys.readouterr().out,
    )


def test_positions_backfill_tasks_scale_with_row_count(spark, tmp_path, monkeypatch):
    assert_tasks_scale_with_rows(
        QUERIES["broker_positions_backfill"], spark, tmp_path, monkeypatch
    )


@pytest.mark.parametrize(
    ("tasks", "partitions"), [(1, 1), (200, 200), (201, 200), (1600, 200), (8000, 1000)]
)
def test_spread_caps_partitions_at_bypass_threshold_while_tasks_stay_small(
    spark, tasks, partitions
):
    assert (
        spread(spark.range(0, 10, numPartitions=1), tasks, "id").rdd.getNumPartitions()
        == partitions
    )


def test_positions_are_unchanged_when_first_shuffle_has_fewer_partitions(
    spark, monkeypatch
):
    staged = purchases(spark, 210, "id % 7")
    expected = rows_of(compute_net_positions(staged))
    monkeypatch.setattr("boursekit.operators.rows.MOST_TASK_ROWS", 1)
    assert len(expected) == 7 and rows_of(compute_net_positions(staged)) == expected


def test_summary_backfill_input_uses_bypass_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    assert_readers_use_bypass_shuffle(
        QUERIES["broker_summary_backfill"], spark, tmp_path, monkeypatch, capsys
    )


def test_concentration_input_uses_bypass_shuffle(spark, tmp_path, monkeypatch, capsys):
    assert_readers_use_bypass_shuffle(
        QUERIES["broker_concentration"], spark, tmp_path, monkeypatch, capsys
    )


def test_running_holdings_input_uses_bypass_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    assert_readers_use_bypass_shuffle(
        QUERIES["broker_running_holdings"], spark, tmp_path, monkeypatch, capsys
    )


def test_positions_backfill_input_uses_bypass_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    assert_readers_use_bypass_shuffle(
        QUERIES["broker_positions_backfill"], spark, tmp_path, monkeypatch, capsys
    )
