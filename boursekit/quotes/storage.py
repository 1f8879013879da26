"""Incremental updates to the warehouse's quote tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boursekit.functions.parsing import matches_dates, date_prefix, parse
from boursekit.operators.rows import conform_to_schema
from boursekit.quotes.bars import build_daily_bars
from boursekit.quotes.cleaning import stage_quotes, type_quotes
from boursekit.quotes.history import add_calendar_labels, build_history, merge_loads
from boursekit.schemas import DATE, RAW_QUOTES
from boursekit.session import materialize
from boursekit.sources.incremental import (
    append_newer,
    collect_distinct_dates,
    upsert_by_key,
)
from boursekit.sources.warehouse import Warehouse


def store_staged_quotes(
    warehouse: Warehouse, raw: DataFrame, mark: int = 0
) -> DataFrame:
    """Overwrite the staging partition for the latest trading session and return its stored rows."""
    staged = stage_quotes(raw).withColumn("session_date", parse("trade_date", DATE))
    return (
        warehouse.table("quotes_staged")
        .for_one_partition()
        .replace_partitions(staged, mark)
        .drop("session_date")
    )


def advance_staged_quotes(warehouse: Warehouse) -> DataFrame:
    """Stage the warehouse's raw quotes incrementally, reading only rows added since the watermark.

    A raw row superseded by a later date or a newer load can never be selected again, so the
    staged session can substitute for all previously processed rows.
    """
    raw = warehouse.table("raw_quotes")
    staging = warehouse.table("quotes_staged")
    watermark = staging.state().mark
    new_watermark = raw.state().last
    if (new_rows := raw.read_since(watermark)) is None:
        return store_staged_quotes(
            warehouse, conform_to_schema(raw.read(), RAW_QUOTES), new_watermark
        )
    staged = staging.read_latest().drop("session_date")
    if watermark == new_watermark:
        return staged
    return store_staged_quotes(
        warehouse,
        conform_to_schema(staged, RAW_QUOTES).union(
            conform_to_schema(new_rows, RAW_QUOTES)
        ),
        new_watermark,
    )


def append_quote_history(warehouse: Warehouse, live: DataFrame) -> DataFrame:
    """Append `live` if it is newer than every stored snapshot, and return the full history.

    Corrections and late-arriving snapshots are ignored; use `upsert_quote_history` to keep them.
    """
    return append_newer(
        warehouse.table("quote_history_backfill"),
        add_calendar_labels(live),
        "as_of_date",
    )


def upsert_quote_history(warehouse: Warehouse, typed: DataFrame) -> DataFrame:
    """Upsert a batch of typed quotes into the merged history and return the rows for its keys.

    A key's snapshot day never changes, so only the partitions present in the batch are read.
    The latest load takes precedence regardless of batch order. Rows are merged and written in the same tasks.
    """
    snapshot_day = F.col("as_of_date").cast(DATE)
    loads = add_calendar_labels(typed.filter(F.col("as_of_date").isNotNull()))
    return upsert_by_key(
        warehouse.table("merged_quote_history").ungathered(),
        loads.withColumns(
            {"first_loaded_at": F.col("loaded_at"), "snapshot_day": snapshot_day}
        ),
        lambda df: merge_loads(df).withColumn("snapshot_day", snapshot_day),
    )


def publish_daily_bars(
    warehouse: Warehouse, bars: DataFrame, publication: int
) -> DataFrame:
    """Tag `bars` with the `publication` number, overwrite their date partitions and return the lake table."""
    columns = [
        "stock_symbol",
        "trade_date",
        "as_of_date",
        "closing_price",
        "percent_change",
        "volume",
        "amount",
    ]
    table = warehouse.table("daily_bars")
    table.replace_partitions(
        bars.select(*columns, F.lit(publication).alias("publication"))
    )
    return table.read()


def refresh_daily_bars(
    warehouse: Warehouse, raw: DataFrame, recent: DataFrame, publication: int
) -> DataFrame:
    """Rebuild the trade dates present in `recent` from all of `raw`, publish them and return the lake table."""
    affected_dates = collect_distinct_dates(type_quotes(recent), "trade_date")
    bars = materialize(_build_bars_for_dates(raw, affected_dates), "refreshed-bars")
    warehouse.table("daily_bars").empty_partitions(
        set(affected_dates).difference(collect_distinct_dates(bars, "trade_date"))
    )
    return publish_daily_bars(warehouse, bars, publication)


def _build_bars_for_dates(raw: DataFrame, trade_dates: list[str]) -> DataFrame:
    """Build the daily bars for the given trade dates.

    A later load can move a snapshot to another trade date, so filtering `raw` by trade date
    could select a superseded row. Instead, filter to all snapshot days ever associated with
    those dates, which keeps every load of their keys and avoids reading the rest.
    """
    snapshot_days = collect_distinct_dates(
        raw.filter(matches_dates("trade_date", trade_dates)),
        date_prefix("as_of_date").try_cast(DATE),
    )
    history = build_history(
        type_quotes(raw.filter(matches_dates("as_of_date", snapshot_days)))
    )
    return build_daily_bars(
        history.filter(F.col("trade_date").cast("string").isin(trade_dates))
    )
