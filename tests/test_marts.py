from __future__ import annotations

from datetime import date
from decimal import Decimal

from boursekit.companies.versions import backfill_versions
from boursekit.marts import all_time, breakdowns, dimensions, indicators, latest
from tests.comparison import rows_of
from tests.samples import (
    make_bars,
    make_company,
    make_date_range,
    feed,
    quote,
    make_typed_quotes,
    utc,
)


def test_ranking_breaks_ties_by_ascending_symbol(spark):
    live_df = make_typed_quotes(
        spark,
        *[quote(symbol, amount=5) for symbol in ("BBB", None, "AAA")],
        quote("CCC"),
    )
    assert rows_of(latest.most_traded(live_df, "amount"), "rank", "stock_symbol") == [
        (1, "AAA"),
        (2, "BBB"),
        (3, None),
    ]


def test_widest_ranges_ranks_before_rounding_and_keeps_nulls(spark):
    previous_closes = {"A": "100.0001", "B": 100, "C": 0}
    live_df = make_typed_quotes(
        spark,
        *[
            quote(s, max_price=110, min_price=98, previous_closing=close)
            for s, close in previous_closes.items()
        ],
    )
    ranked_rows = rows_of(
        latest.widest_ranges(live_df), "rank", "stock_symbol", "volatility_pct"
    )
    assert ranked_rows == [(1, "B", 12), (2, "A", 12), (3, "C", None)]


def test_gainers_include_negative_changes_when_market_declines(spark):
    movers_df = latest.movers(
        make_typed_quotes(
            spark,
            quote("A", percent_change=-1),
            quote("B", percent_change=-2),
            quote("C"),
        )
    )
    assert rows_of(movers_df, "side", "rank", "stock_symbol") == [
        ("gainer", 1, "A"),
        ("gainer", 2, "B"),
        ("loser", 1, "B"),
        ("loser", 2, "A"),
    ]


def test_null_volume_counts_as_zero_in_most_traded_but_not_best_and_worst(spark):
    totals_df = all_time.company_totals(
        make_typed_quotes(spark, quote(volume=100), quote(day="2024-01-06"))
    )
    assert rows_of(all_time.most_traded(totals_df, "volume"), "avg_volume") == [(50,)]
    assert rows_of(all_time.best_and_worst(totals_df), "avg_volume") == [(100,), (100,)]


def test_volatility_requires_two_distinct_dates(spark):
    quotes = [
        quote("A", percent_change=1),
        quote("A", day="2024-01-06", percent_change=3),
    ]
    quotes += [
        quote("B", percent_change=1),
        quote("B", at="12:00:00", percent_change=9),
    ]
    ranked_df = all_time.highest_volatility(
        all_time.company_totals(make_typed_quotes(spark, *quotes))
    )
    assert rows_of(ranked_df) == [("A", "A Ltd", 2, 1.414214, 22.449944, 2, 3, 1)]


def test_calendar_dimension_range_and_attributes(spark):
    calendar_rows = rows_of(dimensions.build_calendar(spark))
    assert len(calendar_rows) == 4018
    assert (
        20210103,
        date(2021, 1, 3),
        2021,
        1,
        1,
        "January  ",
        7,
        "Sunday   ",
        True,
    ) in calendar_rows
    assert calendar_rows[-1] == (
        20301231,
        date(2030, 12, 31),
        2030,
        4,
        12,
        "December ",
        2,
        "Tuesday  ",
        False,
    )


def test_closing_price_between_bands_gets_null_band(spark):
    bars_df = make_bars(
        spark,
        *[quote(close, closing_price=close) for close in ("10", "10.005", "10.01")],
        quote(day="2031-01-01"),
    )
    bands_df = dimensions.build_price_bands(spark)
    result_df = breakdowns.aggregate_by_month_and_band(
        bars_df, dimensions.build_calendar(spark), bands_df
    )
    assert rows_of(result_df, "price_band_key", "band_name", "stocks") == [
        (1, "Penny Stock", 1),
        (2, "Low Tier", 1),
        (None, None, 1),
    ]
    assert rows_of(bands_df)[-1] == (
        5,
        "Ultra High Tier",
        Decimal("1000.01"),
        Decimal("9999999.99"),
    )


def test_sector_aggregation_uses_point_in_time_sector(spark):
    listings = [
        ("02", "AAA", " Banks"),
        ("03", "AAA", "Power"),
        ("04", "OTHER", "Power"),
    ]
    company_snapshots = [
        make_company(1, symbol, sector=sector, loaded_at=utc(f"2024-01-{day}T15:00:00"))
        for day, symbol, sector in listings
    ]
    bars_df = make_bars(
        spark, *[quote(day=day) for day in make_date_range("2024-01-01", 4)]
    )
    result_df = breakdowns.aggregate_by_sector(
        bars_df, backfill_versions(feed(spark, "company_lists", company_snapshots))
    )
    assert [sector for _, sector in rows_of(result_df, "trade_date", "sector")] == [
        None,
        "banks",
        "power",
        None,
    ]


def test_momentum_lags_by_bars_not_calendar_days(spark):
    closes = zip(make_date_range("2024-01-01", 4, step=10), [50, None, 0, 75])
    result_df = indicators.momentum(
        make_bars(
            spark, *[quote(day=day, closing_price=close) for day, close in closes]
        ),
        spans=(1, 3),
    )
    assert rows_of(result_df, "trade_date", "pct_change_1d", "pct_change_3d")[-1][
        1:
    ] == (None, 50.0)


def test_offsetting_returns_average_to_exactly_zero(spark):
    changes = zip(make_date_range("2024-01-01", 31), [99, *["0.1", "0.2", "-0.3"] * 10])
    result_df = indicators.rolling_volatility(
        make_bars(spark, *[quote(day=day, percent_change=c) for day, c in changes])
    )
    assert rows_of(result_df, "trade_date", "observations", "avg_return_30d")[-1][
        1:
    ] == (30, 0.0)
