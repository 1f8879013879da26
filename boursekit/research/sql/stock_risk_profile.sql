-- uses: daily_bars
WITH days AS (
    SELECT stock_symbol, CAST(percent_change AS DOUBLE) AS own,
           CASE WHEN own IS NOT NULL THEN avg(percent_change) OVER (PARTITION BY trade_date) END AS market,
           CASE WHEN closing_price > 0 THEN closing_price END AS price,
           max(price) OVER (PARTITION BY stock_symbol ORDER BY trade_date) AS peak
    FROM daily_bars
)
SELECT stock_symbol, count(own) AS return_days,
       CASE WHEN count(DISTINCT market) > 1 THEN regr_slope(own, market) END AS beta,
       CASE WHEN count(DISTINCT market) > 1 AND count(DISTINCT own) > 1
            THEN corr(own, market) END AS market_correlation,
       max(100 * (peak - price) / peak) AS max_drawdown_pct
FROM days
GROUP BY 1
