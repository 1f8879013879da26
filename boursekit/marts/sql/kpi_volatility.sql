-- uses: daily_bars
SELECT stock_symbol, trade_date, count(percent_change) OVER w AS observations,
       avg(percent_change) OVER w AS avg_return_30d, stddev_samp(percent_change) OVER w AS stddev_pct_change_30d
FROM daily_bars
WINDOW w AS (PARTITION BY stock_symbol ORDER BY trade_date ROWS 29 PRECEDING)
