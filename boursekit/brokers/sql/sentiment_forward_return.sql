-- uses: broker_summary_backfill, daily_bars
SELECT scraped_date, symbol, period_range, sentiment_status, weekly_buy_pressure_pct,
       arg_max(closing_price, trade_date) FILTER (trade_date <= scraped_date) AS base_close,
       arg_max(closing_price, trade_date) FILTER (trade_date - scraped_date BETWEEN 1 AND 7) AS later_close,
       100 * (later_close - base_close) / base_close AS forward_return_pct
FROM broker_summary_backfill LEFT JOIN daily_bars ON stock_symbol = symbol AND closing_price > 0
WHERE symbol IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
