-- uses: daily_bars
SELECT stock_symbol, trade_date, md5(stock_symbol) AS company_key, closing_price,
       100 * (closing_price - lag(closing_price, 1) OVER w)
           / nullif(lag(closing_price, 1) OVER w, 0) AS pct_change_1d,
       100 * (closing_price - lag(closing_price, 7) OVER w)
           / nullif(lag(closing_price, 7) OVER w, 0) AS pct_change_7d,
       100 * (closing_price - lag(closing_price, 30) OVER w)
           / nullif(lag(closing_price, 30) OVER w, 0) AS pct_change_30d
FROM daily_bars
WINDOW w AS (PARTITION BY stock_symbol ORDER BY trade_date)
