"""Quote queries over a directory of raw feeds.

When a warehouse `root` is given, queries reuse its tables and write their own tables to it.
Only missing tables are derived from the feeds. Without a root, a new warehouse is created in the
session's shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boursekit.operators.rows import spread, estimate_num_partitions
from boursekit.quotes.bars import (
    adjust_for_actions,
    adjust_for_splits,
    build_daily_bars,
    build_weekly_bars,
)
from boursekit.quotes.cleaning import (
    malformed_quotes,
    get_latest_snapshot,
    stage_quotes,
    type_quotes,
)
from boursekit.quotes.history import (
    build_history,
    find_revisions,
    build_history_from_raw,
)
from boursekit.quotes.storage import store_staged_quotes
from boursekit.quotes.time_travel import build_bar_versions
from boursekit.sources.feeds import read_feed, read_raw_or_feed
from boursekit.sources.warehouse import Warehouse, read_or_derive


def read_typed(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Read the typed quotes for downstream queries."""
    return type_quotes(read_raw_or_feed(spark, data_dir, root, "raw_quotes"))


def read_staged(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Read the staged quotes for downstream queries."""
    if root and (table := Warehouse.open(spark, root).table("quotes_staged")).exists():
        return table.read_latest().drop("session_date")
    return stage_quotes(read_raw_or_feed(spark, data_dir, root, "raw_quotes"))


def read_live(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Read the live quotes for downstream queries."""
    return read_or_derive(
        spark,
        root,
        "live_quotes",
        lambda: get_latest_snapshot(read_staged(spark, data_dir, root)),
    )


def read_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Read the quote history for downstream queries."""
    return read_or_derive(
        spark,
        root,
        "quote_history_backfill",
        lambda: build_history(read_typed(spark, data_dir, root)),
    )


def read_repartitioned_bars(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build `daily_bars`, repartitioning first so sort tasks are sized by row count rather than input split.

    Each use of the result reparses the quotes, so this suits queries that use the bars once.
    """
    if (
        root
        and (
            table := Warehouse.open(spark, root).table("quote_history_backfill")
        ).exists()
    ):
        quotes = history = table.read()
    else:
        quotes = read_raw_or_feed(spark, data_dir, root, "raw_quotes")
        history = build_history_from_raw(quotes)
    # The key is unique in the history, which avoids skew even if one symbol and date has many snapshots.
    return build_daily_bars(
        spread(history, estimate_num_partitions(quotes), "stock_date_key")
    )


def quotes_typed(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return all valid quotes with typed columns and a surrogate key, and quarantine malformed rows."""
    raw = read_raw_or_feed(spark, data_dir, root, "raw_quotes")
    Warehouse.open(spark, root).replace("malformed_quotes", malformed_quotes(raw))
    return type_quotes(raw)


def quotes_staged(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stage each symbol's latest load for the latest trade date, preserving earlier date partitions."""
    return store_staged_quotes(
        Warehouse.open(spark, root),
        read_raw_or_feed(spark, data_dir, root, "raw_quotes"),
    )


def live_quotes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Overwrite the live table with the latest market snapshot."""
    return Warehouse.open(spark, root).replace(
        "live_quotes", get_latest_snapshot(read_staged(spark, data_dir, root))
    )


def quote_history_backfill(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill the full quote history with the most recently loaded version of each snapshot."""
    history = build_history_from_raw(
        read_raw_or_feed(spark, data_dir, root, "raw_quotes")
    )
    return Warehouse.open(spark, root).replace("quote_history_backfill", history)


def daily_bars(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the latest snapshot per symbol and trade date."""
    return build_daily_bars(read_history(spark, data_dir, root))


def weekly_bars(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the open, high, low, close, volume and turnover per symbol and week."""
    return build_weekly_bars(daily_bars(spark, data_dir, root))


def split_adjusted_bars(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Adjust daily closes and volumes for splits and bonus issues inferred from restated prior closes."""
    return adjust_for_splits(daily_bars(spark, data_dir, root))


def action_adjusted_bars(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Adjust daily closes and volumes for splits, bonus issues and consolidations announced by the exchange."""
    return adjust_for_actions(
        daily_bars(spark, data_dir, root),
        read_feed(spark, data_dir, "corporate_actions"),
    )


def point_in_time_bars(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return every version of each daily bar, with its validity interval in load time."""
    return build_bar_versions(read_typed(spark, data_dir, root))


def quote_revisions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return every revision that a later load made to a snapshot's close, volume or turnover."""
    return find_revisions(read_typed(spark, data_dir, root))
