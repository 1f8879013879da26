-- uses: daily_bars
SELECT stock_symbol, trade_date, volume,
       avg(volume) OVER (w ROWS 6 PRECEDING) AS avg_volume_7d, avg(volume) OVER (w ROWS 29 PRECEDING) AS avg_volume_30d,
       100 * (volume - avg_volume_30d) / nullif(avg_volume_30d, 0) AS volume_vs_30d_pct
FROM daily_bars
WINDOW w AS (PARTITION BY stock_symbol ORDER BY trade_date)
