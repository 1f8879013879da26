"""Check queries against hand-calculated results for window boundaries, ties and nulls."""

from __future__ import annotations

import hashlib
from datetime import date

import pytest

from boursekit.catalog import QUERIES
from boursekit.quotes.time_travel import get_bars_as_of
from tests.comparison import assert_same_rows, rows_of
from tests.samples import (
    make_company,
    make_date_range,
    make_holding,
    quote,
    utc,
    write_feeds,
)

DAYS = make_date_range("2024-01-01", 32)
FRIDAYS = make_date_range("2024-01-05", 6, step=7)


def day(index):
    return date.fromisoformat(DAYS[index])


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, quotes=(), **feeds):
        return QUERIES[name](
            spark, write_feeds(tmp_path / name, raw_quotes=quotes, **feeds)
        )

    return run_query


def test_market_kpis_count_bars_and_skip_nulls(run):
    quotes = [
        quote("A", DAYS[0], "12:00:00", volume=99),
        quote("A", DAYS[0], closing_price=10, volume=4),
    ]
    quotes += [
        quote("B", DAYS[0], closing_price=15),
        quote("C", DAYS[0], closing_price=None),
    ]
    quotes += [quote("A", DAYS[1], closing_price=None)]
    assert rows_of(run("kpi_market_daily", quotes)) == [
        (day(0), 3, 4, 12.5),
        (day(1), 1, 0, None),
    ]


def test_liquidity_windows_span_7_and_30_bars(run):
    rows = rows_of(
        run("kpi_liquidity", [quote(day=d, volume=210 * (d == DAYS[0])) for d in DAYS])
    )
    assert [rows[i][3:] for i in (6, 7, 29, 30)] == [
        (30, 30, -100),
        (0, 26.25, -100),
        (0, 7, -100),
        (0, 0, None),
    ]


def test_period_movers_look_back_7_and_30_bars(run):
    closes = {1: 200, 24: 80}
    quotes = [
        quote("A", d, closing_price=closes.get(i, 100)) for i, d in enumerate(DAYS)
    ]
    quotes += [quote("B", d) for d in DAYS[-8:]] + [quote("GONE", DAYS[30])]
    assert rows_of(run("kpi_period_movers", quotes)) == [
        ("A", day(31), 100, 25, "Gain", -50, "Loss"),
        ("B", day(31), 100, 0, "Flat", None, None),
    ]


def test_range_volatility_breaks_ties_by_symbol_and_ranks_nulls_last(run):
    ranges = [
        ("B", 0, 12, 100),
        ("B", 1, 16, 100),
        ("A", 0, 12, 50),
        ("0", 0, 99, 0),
        ("X", 0, None, 1),
    ]
    quotes = [
        quote(s, DAYS[i], max_price=high, min_price=10, previous_closing=p)
        for s, i, high, p in ranges
    ]
    assert [
        (row[0], *row[2:]) for row in rows_of(run("kpi_range_volatility", quotes))
    ] == [
        ("0", 1, 89, None, None, 3),
        ("A", 1, 2, 4, 4, 1),
        ("B", 2, 4, 4, 6, 2),
    ]


def test_latest_board_market_dimension_and_history_fact_select_expected_snapshots(run):
    quotes = [
        quote(
            "A",
            difference_rs=-2,
            percent_change=3,
            amount=4,
            volume=5,
            as_of_date_string="Close",
        ),
        quote("B"),
    ]
    quotes += [
        quote("EARLY", at="14:59:59", as_of_date_string="Early"),
        quote("UNTIMED", as_of_date=None),
    ]
    assert [
        row[1:]
        for row in rows_of(run("kpi_latest_board", quotes).filter("turnover > 0"))
    ] == [("A", day(4), 100, -2, 3, 4)]
    expected_sessions = [
        (hashlib.md5(b"Close").hexdigest(), "Close"),
        (hashlib.md5(b"UNKNOWN").hexdigest(), None),
    ]
    assert rows_of(run("dim_market", quotes)) == sorted(expected_sessions)
    facts = rows_of(
        run("stock_history_fact", quotes * 2),
        "stock_symbol",
        "percent_change",
        "volume",
        "amount",
    )
    assert facts == [
        ("A", 3, 5, 4),
        ("B", None, None, None),
        ("EARLY", None, None, None),
    ]


def test_daily_leaders_keep_top_ten_and_break_ties_by_symbol(run):
    quotes = [quote(symbol, percent_change=1) for symbol in "KJIHGFEDCBA"] + [
        quote("Z", percent_change=-1, volume=0)
    ]
    boards = {}
    for board, _, symbol in rows_of(
        run("daily_leaders_backfill", quotes), "board", "rank", "stock_symbol"
    ):
        boards[board] = boards.get(board, "") + symbol
    assert boards == {"gainer": "ABCDEFGHIJ", "loser": "ZABCDEFGHI", "volume": "Z"}


def test_trading_calendar_spans_first_to_last_session_across_years(run):
    calendar_df = run(
        "trading_calendar", [quote(day="2019-12-30"), quote(day="2031-01-05")]
    )
    days = rows_of(calendar_df, "trade_date", "stocks_traded", "day_type")
    assert len(days) == 2 + 4018 + 5
    assert days[:2] == [
        (date(2019, 12, 30), 1, "session"),
        (date(2019, 12, 31), 0, "holiday"),
    ]
    assert days[-2:] == [
        (date(2031, 1, 4), 0, "weekend"),
        (date(2031, 1, 5), 1, "weekend session"),
    ]


def test_risk_profile_uses_mean_market_return_as_benchmark(run):
    bars = [(2, 100), (-2, 0), (6, 75)]
    quotes = [
        quote("A", d, percent_change=change, closing_price=close)
        for d, (change, close) in zip(DAYS, bars)
    ]
    quotes += [quote("FLAT", d, percent_change=0) for d in DAYS[:3]]
    profiles = rows_of(run("stock_risk_profile", quotes))
    assert_same_rows(profiles, [("A", 3, 2.0, 1.0, 25.0), ("FLAT", 3, 0.0, None, 0.0)])


def test_emas_are_seeded_with_first_close_and_skip_zero_prices(run):
    trends_df = run(
        "price_trend_averages",
        [quote(day=d, closing_price=c) for d, c in zip(DAYS, [100, 0, 110, 110])],
    )
    assert_same_rows(
        rows_of(trends_df, "trade_date", "ema_12", "ema_26", "ewma_volatility_pct"),
        [
            (day(0), 100.0, 100.0, None),
            (day(2), 110 - 10 * 11 / 13, 110 - 10 * 25 / 27, 10.0),
            (day(3), 110 - 10 * (11 / 13) ** 2, 110 - 10 * (25 / 27) ** 2, 94**0.5),
        ],
    )


def test_league_table_values_trades_at_latest_close_as_of_sunday(run):
    quotes = [
        quote(day="2024-01-07", closing_price=2),
        quote(day="2024-01-08", closing_price=99),
    ]
    holdings = [
        make_holding("2", "Buy", 30),
        make_holding("10", "Buy", 10),
        make_holding("10", "Sell", 20),
        make_holding("2", symbol="X"),
    ]
    assert rows_of(run("broker_league_table", quotes, broker_holdings=holdings)) == [
        (day(0), "10", 1, 0, 60, -20, 50, 1),
        (day(0), "2", 2, 1, 60, 60, 50, 2),
    ]
    assert rows_of(run("broker_concentration", broker_holdings=holdings)) == [
        ("AAA", day(0), 2, 1, 0.625, 1),
        ("X", day(0), 1, 0, 1, None),
    ]


def test_brokers_are_grouped_by_shared_symbols(run):
    broker_symbols = {"1": "AB", "2": "ABC", "3": "ABD", "4": "Z"}
    holdings = [
        make_holding(broker, symbol=symbol)
        for broker, symbols in broker_symbols.items()
        for symbol in symbols
    ]
    assert_same_rows(
        rows_of(run("broker_groups", broker_holdings=holdings)),
        [
            ("1", 2, "2", 2 / 3, "1", 3),
            ("2", 3, "1", 2 / 3, "1", 3),
            ("3", 3, "1", 2 / 3, "1", 3),
        ]
        + [("4", 1, None, None, "4", 1)],
    )


def test_profit_uses_fifo_matching_and_allows_short_positions(run):
    trades = [(99, None), (10, 5), (10, 7), (-15, 10), (-20, 8), (4, 6)]
    quotes = [
        quote(day=friday, closing_price=price)
        for friday, (_, price) in zip(FRIDAYS, trades)
    ]
    quotes += [
        quote(day="2024-03-01", closing_price=3),
        quote(day="2024-03-04", closing_price=0),
    ]
    holdings = [
        make_holding(
            "1", "Buy" if quantity > 0 else "Sell", quantity, at=f"{friday}T18:00:00"
        )
        for friday, (quantity, _) in zip(FRIDAYS, trades)
    ]
    realised_profit = 10 * (10 - 5) + 5 * (10 - 7) + 5 * (8 - 7) + 4 * (8 - 6)
    profit = rows_of(run("broker_trading_profit", quotes, broker_holdings=holdings))
    assert profit == [("1", "AAA", 5, 24, realised_profit, -11, -88, 11 * (8 - 3))]


def test_revisions_compare_consecutive_loads(run):
    quotes = [
        quote(loaded=loaded, closing_price=close)
        for loaded, close in zip(DAYS[5:], [1, "1.0", None, 1])
    ]
    assert rows_of(
        run("quote_revisions", quotes),
        "prior_loaded_at",
        "old_closing_price",
        "new_closing_price",
    ) == [
        (utc(DAYS[6]), 1, None),
        (utc(DAYS[7]), None, 1),
    ]


def test_bar_falls_back_to_earlier_snapshot_when_trade_date_is_revised(run):
    quotes = [
        quote(at="12:00:00", loaded=DAYS[5], closing_price=1),
        quote(loaded=DAYS[6], closing_price=2),
        quote(loaded=DAYS[7], closing_price=2, company_name="Renamed"),
        quote(at="13:00:00", loaded=DAYS[8], closing_price=3),
        quote(loaded=DAYS[9], closing_price=2, trade_date=DAYS[3]),
        quote(loaded=DAYS[10], closing_price=2, trade_date=None),
        quote(loaded=DAYS[11], closing_price=2),
    ]
    versions_df = run("point_in_time_bars", quotes)
    assert rows_of(
        versions_df, "trade_date", "known_from", "known_to", "closing_price"
    ) == [
        (day(3), utc(DAYS[9]), utc(DAYS[10]), 2),
        (day(4), utc(DAYS[5]), utc(DAYS[6]), 1),
        (day(4), utc(DAYS[6]), utc(DAYS[9]), 2),
        (day(4), utc(DAYS[9]), utc(DAYS[11]), 3),
        (day(4), utc(DAYS[11]), None, 2),
    ]
    assert rows_of(get_bars_as_of(versions_df, utc(DAYS[10])), "closing_price") == [
        (3,)
    ]


def test_latest_corporate_action_notice_adjusts_bars_before_ex_date(run):
    actions = [(1, 1, 5), (1, 1, 2), (2, 4, 1), (3, 1, 9), (3, 0, 9), (9, 1, 7)]
    notices = [
        {
            "notice_id": notice_id,
            "stock_symbol": "AAA",
            "ex_date": day(i),
            "old_shares": old,
            "new_shares": new,
        }
        for notice_id, (i, old, new) in enumerate(actions)
    ]
    quotes = [quote(day=DAYS[i], volume=8) for i in (0, 1, 3)]
    adjusted_df = run("action_adjusted_bars", quotes, corporate_actions=notices)
    assert [row[4:] for row in rows_of(adjusted_df)] == [
        (2, 200, 4),
        (4, 400, 2),
        (1, 100, 8),
    ]


def test_weekend_load_with_friday_session_is_not_stale(run):
    quotes = [
        quote(loaded="2024-01-07T23:59:59"),
        quote(day=DAYS[3], loaded="2024-01-07"),
        quote(loaded="2024-01-08"),
    ]
    assert rows_of(
        run("load_freshness", [*quotes, quote(loaded="2024-01-09", trade_date=None)])
    ) == [
        (day(6), day(4), 2, day(4), 1, False),
        (day(7), day(7), 1, day(4), 1, True),
        (day(8), day(8), 1, None, 0, True),
    ]


def test_continuity_check_counts_trading_sessions_not_calendar_days(run):
    quotes = [
        quote("A", DAYS[i], previous_closing=prev_close)
        for i, prev_close in [(0, 5), (3, 100), (9, 97)]
    ]
    quotes += [quote("B", DAYS[0]), quote("B", DAYS[9])]
    discontinuities = rows_of(run("quote_continuity_check", quotes))
    assert discontinuities == [
        ("A", day(9), day(3), 0, -3),
        ("B", day(9), day(0), 1, None),
    ]


def test_consistency_check_tolerates_rounding_and_skips_nulls(run):
    valid = quote(
        "A",
        min_price=100,
        max_price=100,
        previous_closing=99,
        difference_rs=1.01,
        percent_change=1,
    )
    invalid = quote(
        "B",
        min_price=90,
        max_price=99,
        previous_closing=99,
        difference_rs=1.02,
        percent_change=-1,
    )
    assert {
        row[1]: row[2:]
        for row in rows_of(run("quote_consistency_check", [valid, invalid]))
    } == {
        "open within range": (0, 0),
        "close within range": (2, 1),
        "close is positive": (2, 0),
        "change matches closes": (2, 1),
        "percent has the sign of the change": (2, 1),
        "volume covers the trades": (0, 0),
    }


def test_unlisted_symbols_report_normalized_match(run):
    quotes = [quote("AAA"), quote(" aaa"), quote("NEW"), quote("NEW", DAYS[0])]
    assert rows_of(
        run(
            "unlisted_symbols",
            quotes,
            raw_companies=[make_company(1, "AAA"), make_company(2, None)],
        )
    ) == [
        (" aaa", 1, day(4), day(4), "AAA"),
        ("NEW", 2, day(0), day(4), None),
    ]
