from __future__ import annotations

from collections import defaultdict, deque
from decimal import Decimal

import numpy as np
import pytest

from boursekit.brokers.flows import (
    compute_forward_returns,
    add_cumulative_holdings,
    compute_volume_coverage,
    build_weekly_positions,
)
from boursekit.brokers.positions import (
    malformed_holdings,
    compute_net_positions,
    stage_holdings,
)
from boursekit.brokers.queries import broker_influence, broker_trading_profit
from boursekit.brokers.storage import append_broker_history, append_staged_holdings
from boursekit.brokers.summary import compute_market_pressure, summarize_positions
from boursekit.definitions import statement
from tests.comparison import rows_of, run_sql
from tests.samples import make_bars, make_date_range, feed, make_holding, quote


def make_staged_holdings(spark, *holdings):
    return stage_holdings(feed(spark, "broker_holdings", holdings))


def make_positions(spark, *holdings):
    return compute_net_positions(make_staged_holdings(spark, *holdings))


def test_staging_rounds_quantities_and_rejects_malformed_timestamps(spark):
    raw_df = feed(
        spark,
        "broker_holdings",
        [
            make_holding(quantity=-12.5, at=" "),
            make_holding(quantity=None, at=None),
            make_holding(at="nan"),
        ],
    )
    assert rows_of(stage_holdings(raw_df), "quantity", "scraped_date") == [
        (13, None),
        (None, None),
    ]
    assert rows_of(malformed_holdings(raw_df), "scraped_at") == [("nan",)]


def test_deduplication_keeps_latest_scrape_per_raw_type_value(spark):
    rows = [
        make_holding(),
        make_holding(quantity=20, at="2024-01-05T19:00:00"),
        make_holding(side="buy", quantity=5),
    ]
    rows += [make_holding(side=" Sell ", quantity=-8), make_holding("2", "Hold")]
    assert rows_of(
        make_positions(spark, *rows), "broker_id", "buy_qty", "sell_qty", "net_qty"
    ) == [
        ("1", 25, 8, 17),
        ("2", 0, 0, 0),
    ]


def test_sentiment_is_classified_before_rounding(spark):
    quantities = {"A": (60, 40), "B": (59_999, 40_001), "C": (0, 0), "D": (1, 31)}
    rows = [
        make_holding("1", side, qty, s)
        for s, pair in quantities.items()
        for side, qty in zip(("Buy", "Sell"), pair)
    ]
    pressure_df = compute_market_pressure(make_positions(spark, *rows))
    assert rows_of(
        pressure_df, "symbol", "weekly_buy_pressure_pct", "sentiment_status"
    ) == [
        ("A", 60, "BULLISH"),
        ("B", 60, "NEUTRAL"),
        ("C", None, "NEUTRAL"),
        ("D", Decimal("3.13"), "BEARISH"),
    ]


def test_top_brokers_are_ranked_across_periods_regardless_of_sign(spark):
    summary_df = summarize_positions(
        make_positions(
            spark,
            make_holding("1", "Buy", 30, period="p"),
            make_holding("2", "Sell", -10, period="q"),
        )
    )
    rank_columns = [name for name in summary_df.columns if name.startswith("rank_")]
    assert rows_of(summary_df, "period_range", *rank_columns) == [
        ("p", "1 (30)", None, None, None, "1 (30)", None),
        ("q", None, "2 (-10)", None, "2 (10)", None, None),
    ]


def test_duplicates_in_staging_do_not_change_positions(spark, warehouse):
    staged_df = make_staged_holdings(
        spark,
        make_holding(),
        make_holding(at="2024-01-12T18:00:00"),
        make_holding(at=None),
    )
    for _ in range(2):
        append_staged_holdings(warehouse, staged_df)
    assert warehouse.read("broker_staged").count() == 4
    assert rows_of(compute_net_positions(warehouse.read("broker_staged"))) == rows_of(
        compute_net_positions(staged_df)
    )


def test_late_arriving_week_is_not_appended_to_history(spark, warehouse):
    for day in ("05", "19", "12", "19"):
        history_df = append_broker_history(
            warehouse,
            compute_market_pressure(
                make_positions(spark, make_holding(at=f"2024-01-{day}T18:00:00"))
            ),
        )
    assert [day.day for (day,) in rows_of(history_df, "scraped_date")] == [5, 19]


def test_buying_streak_resets_on_sale_or_missing_week(spark):
    weeks = zip(
        make_date_range("2024-01-05", 7, step=7),
        ["Buy", "Buy", "Sell", "Buy", None, "Buy", "Buy"],
    )
    rows = [
        make_holding(side=side, at=f"{day}T18:00:00") for day, side in weeks if side
    ]
    cumulative_holdings = rows_of(
        add_cumulative_holdings(build_weekly_positions(make_positions(spark, *rows))),
        "week_start",
        "running_net_qty",
        "buying_streak",
    )
    assert [row[1:] for row in cumulative_holdings] == [
        (10, 1),
        (20, 2),
        (10, 0),
        (20, 1),
        (30, 1),
        (40, 2),
    ]


def test_forward_return_uses_close_within_one_week(spark):
    closes = {"2023-06-01": 50, "2024-01-05": 0, "2024-01-12": 55, "2024-01-13": 99}
    bars_df = make_bars(
        spark, *[quote(day=day, closing_price=close) for day, close in closes.items()]
    )
    returns_df = compute_forward_returns(
        compute_market_pressure(make_positions(spark, make_holding())), bars_df
    )
    assert rows_of(returns_df, "base_close", "later_close", "forward_return_pct") == [
        (50, 55, 10.0)
    ]


def test_volume_coverage_requires_two_valid_period_dates(spark):
    expected = {
        "2024-01-02 to 2024-01-03": 40,
        "2024-01-03 to 2024-01-01": 0,
        "2024-01-01 to 2024-02-30": None,
        "Jan": None,
    }
    pressure_df = compute_market_pressure(
        make_positions(spark, *[make_holding(period=period) for period in expected])
    )
    bars_df = make_bars(
        spark, *[quote(day=day, volume=20) for day in make_date_range("2024-01-01", 4)]
    )
    assert (
        dict(
            rows_of(
                compute_volume_coverage(pressure_df, bars_df),
                "period_range",
                "market_volume",
            )
        )
        == expected
    )


@pytest.mark.parametrize("data", ["market_dir", "awkward_dir"])
def test_influence_is_within_one_percent_of_exact_pagerank(spark, request, data):
    data_dir = request.getfixturevalue(data)
    edges = rows_of(
        run_sql(statement("broker_positions_backfill"), data_dir),
        "broker_id",
        "symbol",
        "buy_qty",
        "sell_qty",
    )
    edges = [
        (("broker", b), ("symbol", s), buy_qty, sell_qty)
        for b, s, buy_qty, sell_qty in edges
        if None not in (b, s)
    ]
    node_index = {
        node: i
        for i, node in enumerate(sorted({node for edge in edges for node in edge[:2]}))
    }
    weights = np.zeros((len(node_index), len(node_index)))
    for broker, symbol, buy_qty, sell_qty in edges:
        weights[node_index[broker], node_index[symbol]] += sell_qty
        weights[node_index[symbol], node_index[broker]] += buy_qty
    weights[weights.sum(1) == 0] = 1
    transitions = weights / weights.sum(1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(len(node_index)) - 0.85 * transitions.T,
        np.full(len(node_index), 0.15 / len(node_index)),
    )

    scores = rows_of(broker_influence(spark, data_dir))
    assert [row[:2] for row in scores] == list(node_index)
    assert [row[2] for row in scores] == pytest.approx(expected, rel=0.01)
    assert sum(row[2] for row in scores) == pytest.approx(1)


def test_profit_matches_fifo_reference_implementation(spark, market_dir):
    closes = defaultdict(list)
    ledgers = defaultdict(lambda: ([0, 0, 0], deque()))
    all_bars = rows_of(
        run_sql(statement("daily_bars"), market_dir),
        "stock_symbol",
        "trade_date",
        "closing_price",
    )
    for symbol, day, close in all_bars:
        if close and close > 0:
            closes[symbol].append((day, close))
    weekly_holdings = run_sql(statement("broker_running_holdings"), market_dir)
    for week, broker, symbol, remaining_qty in rows_of(
        weekly_holdings, "week_start", "broker_id", "symbol", "net_qty"
    ):
        if remaining_qty and (
            closes_to_date := [
                close for day, close in closes[symbol] if (day - week).days <= 6
            ]
        ):
            (totals, lots), price = ledgers[broker, symbol], closes_to_date[-1]
            totals[0] += 1
            while lots and lots[0][0] * remaining_qty < 0:
                closed_qty = min(lots[0][0], -remaining_qty, key=abs)
                totals[1:] = totals[1] + abs(closed_qty), totals[2] + closed_qty * (
                    price - lots[0][1]
                )
                lots[0][0], remaining_qty = (
                    lots[0][0] - closed_qty,
                    remaining_qty + closed_qty,
                )
                if not lots[0][0]:
                    lots.popleft()
            lots.extend([[remaining_qty, price]] if remaining_qty else [])
    expected = []
    for (broker, symbol), (totals, lots) in ledgers.items():
        shares = sum(qty for qty, _ in lots)
        cost = sum(qty * price for qty, price in lots)
        expected.append(
            (
                broker,
                symbol,
                *totals,
                shares,
                cost,
                shares * closes[symbol][-1][1] - cost,
            )
        )
    assert rows_of(broker_trading_profit(spark, market_dir)) == sorted(expected)
