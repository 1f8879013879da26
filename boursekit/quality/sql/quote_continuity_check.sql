-- uses: daily_bars
WITH numbered AS (SELECT *, dense_rank() OVER (ORDER BY trade_date) AS session_number FROM daily_bars)
SELECT stock_symbol, trade_date, lag(trade_date) OVER w AS prior_date,
       session_number - lag(session_number) OVER w - 1 AS missed_sessions,
       previous_closing - lag(closing_price) OVER w AS price_gap
FROM numbered
WINDOW w AS (PARTITION BY stock_symbol ORDER BY trade_date)
QUALIFY missed_sessions > 0 OR price_gap <> 0
