from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from boursekit.quotes.bars import (
    adjust_for_splits,
    build_interval_bars,
    build_weekly_bars,
    extract_price_ticks,
)
from boursekit.quotes.cleaning import (
    malformed_quotes,
    get_latest_snapshot,
    stage_quotes,
    type_quotes,
)
from boursekit.quotes.history import build_history
from boursekit.quotes.storage import (
    append_quote_history,
    publish_daily_bars,
    refresh_daily_bars,
    store_staged_quotes,
    upsert_quote_history,
)
from tests.comparison import rows_of
from tests.samples import make_bars, feed, quote, make_typed_quotes, utc


def create_raw_quotes(spark, *quotes):
    return feed(spark, "raw_quotes", quotes)


def create_latest_snapshot(spark, *quotes):
    return get_latest_snapshot(stage_quotes(create_raw_quotes(spark, *quotes)))


def test_rows_are_either_typed_or_quarantined_unchanged(spark):
    raw_df = create_raw_quotes(
        spark,
        quote("A", volume=""),
        quote("B", volume=" 12 "),
        quote("C", volume="12.0", amount="1,200"),
    )
    assert rows_of(type_quotes(raw_df), "stock_symbol", "volume") == [
        ("A", None),
        ("B", 12),
    ]
    assert rows_of(malformed_quotes(raw_df), "volume", "bad_columns") == [
        ("12.0", ["amount", "volume"])
    ]


def test_staging_keeps_latest_load_even_if_snapshot_is_older(spark):
    late_quote = quote(
        at="12:00:00", loaded="2024-01-06T01:00:00", closing_price=" 101"
    )
    raw_df = create_raw_quotes(
        spark,
        quote(),
        late_quote,
        late_quote,
        quote("B", day="2024-01-04"),
        quote("C", trade_date=""),
    )
    assert (
        rows_of(stage_quotes(raw_df), "stock_symbol", "closing_price")
        == [("AAA", " 101")] * 2
    )


def test_staging_ignores_malformed_rows_when_selecting_latest_date(spark):
    raw_df = create_raw_quotes(
        spark, quote("A"), quote("B", day="2030-01-01", volume="n/a")
    )
    assert rows_of(stage_quotes(raw_df), "stock_symbol") == [("A",)]


def test_staging_overwrites_incoming_date_and_preserves_earlier_dates(spark, warehouse):
    for day, close in [("2024-01-04", 1), ("2024-01-05", 2), ("2024-01-05", 3)]:
        store_staged_quotes(
            warehouse, create_raw_quotes(spark, quote(day=day, closing_price=close))
        )
    assert rows_of(warehouse.read("quotes_staged"), "closing_price") == [("1",), ("3",)]


def test_latest_snapshot_includes_equivalent_timestamp_formats(spark):
    quotes = [quote(closing_price=price) for price in (None, 10, 9)]
    quotes += [quote(as_of_date="2024-01-05 15:00:00"), quote("BBB", at="14:59:59")]
    assert rows_of(
        create_latest_snapshot(spark, *quotes), "stock_symbol", "closing_price"
    ) == [("AAA", 9), ("AAA", 100)]


def test_history_labels_sunday_as_a_trading_day(spark):
    history_df = build_history(
        make_typed_quotes(
            spark,
            quote(day="2021-01-02"),
            quote(day="2021-01-03"),
            quote(day="2021-01-04"),
        )
    )
    assert rows_of(history_df, "no_of_weeks", "no_of_days") == [
        (1, "Monday"),
        (53, "Sunday"),
        (53, "Weekend/Holiday"),
    ]


def test_history_append_ignores_corrections(spark, warehouse):
    for quote_time, close in [
        ("12:00:00", 1),
        ("15:00:00", 2),
        ("15:00:00", 3),
        ("13:00:00", 4),
    ]:
        history_df = append_quote_history(
            warehouse,
            make_typed_quotes(spark, quote(at=quote_time, closing_price=close)),
        )
    assert rows_of(history_df, "closing_price") == [(1,), (2,)]


def test_history_upsert_keeps_latest_load_when_loads_arrive_out_of_order(
    spark, warehouse
):
    for loaded_at, close in [
        ("2024-01-07", 7),
        ("2024-01-09", 9),
        ("2024-01-06", 6),
        ("2024-01-07", 7),
    ]:
        upsert_quote_history(
            warehouse,
            make_typed_quotes(spark, quote(loaded=loaded_at, closing_price=close)),
        )
    merged_rows = rows_of(
        warehouse.read("merged_quote_history"),
        "closing_price",
        "loaded_at",
        "first_loaded_at",
    )
    assert merged_rows == [(9, utc("2024-01-09"), utc("2024-01-06"))]


def test_refresh_overwrites_affected_dates_even_if_snapshots_change_trade_date(
    spark, warehouse
):
    initial_quotes = [
        quote("A", day) for day in ("2024-01-03", "2024-01-04", "2024-01-05")
    ]
    publish_daily_bars(warehouse, make_bars(spark, *initial_quotes), 1)
    new_quotes = [
        quote("A", day, loaded="2024-02-01", trade_date="")
        for day in ("2024-01-04", "2024-01-05")
    ]
    new_quotes += [quote("B", "2024-01-04"), quote(None, "2024-01-05")]
    refreshed_df = refresh_daily_bars(
        warehouse,
        create_raw_quotes(spark, *initial_quotes, *new_quotes),
        create_raw_quotes(spark, *new_quotes),
        2,
    )
    assert rows_of(refreshed_df, "trade_date", "stock_symbol", "publication") == [
        (date(2024, 1, 3), "A", 1),
        (date(2024, 1, 4), "B", 2),
    ]


def test_weekly_bars_skip_null_prices_and_end_on_sunday(spark):
    prices = {"2024-01-01": None, "2024-01-02": 2, "2024-01-03": 3, "2024-01-07": None}
    bars_df = make_bars(
        spark,
        *[
            quote(day=day, opening_price=price, closing_price=price)
            for day, price in prices.items()
        ],
    )
    assert rows_of(build_weekly_bars(bars_df)) == [
        ("AAA", date(2024, 1, 1), 4, 2, None, None, 3, 0, Decimal(0))
    ]


def test_split_adjustments_compound_backwards_and_ignore_trading_gaps(spark):
    prices = {1: (0, 100), 2: (50, 60), 3: (59, 60), 4: (15, 16), 6: (8, 9)}
    quotes = [
        quote(
            day=f"2024-01-0{day}",
            previous_closing=previous_close,
            closing_price=close,
            volume=10,
        )
        for day, (previous_close, close) in prices.items()
    ]
    adjusted_df = adjust_for_splits(
        make_bars(spark, *quotes, quote("OTHER", "2024-01-05"))
    ).filter("stock_symbol = 'AAA'")
    assert [row[-2:] for row in rows_of(adjusted_df)] == [
        (12.5, 80),
        (15, 40),
        (15, 40),
        (16, 10),
        (9, 10),
    ]


def test_interval_bar_end_is_exclusive(spark):
    ticks = [
        ("11:00:00", 5),
        ("11:00:00", 4),
        ("11:14:59.999999", 2),
        ("11:14:59.999999", 3),
        ("11:15:00", 9),
    ]
    bars_df = build_interval_bars(
        extract_price_ticks(
            make_typed_quotes(
                spark,
                *[
                    quote(at=quote_time, closing_price=price)
                    for quote_time, price in ticks
                ],
            )
        )
    )
    assert rows_of(bars_df) == [
        ("AAA", datetime(2024, 1, 5, 11, 0), 4, 4, 5, 2, 3),
        ("AAA", datetime(2024, 1, 5, 11, 15), 1, 9, 9, 9, 9),
    ]
