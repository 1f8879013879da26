-- uses: broker_summary_backfill, daily_bars
WITH periods AS (
    SELECT *, TRY_CAST(period_range[1:10] AS DATE) AS first_day, TRY_CAST(period_range[15:24] AS DATE) AS last_day
    FROM broker_summary_backfill
    WHERE symbol IS NOT NULL
),
volumes AS (
    SELECT scraped_date, symbol, period_range, total_buy_qty, total_sell_qty,
           CASE WHEN regexp_full_match(period_range, '\d{4}-\d\d-\d\d to \d{4}-\d\d-\d\d')
                     AND first_day IS NOT NULL AND last_day IS NOT NULL
                THEN CAST(coalesce(sum(volume), 0) AS BIGINT) END AS market_volume
    FROM periods LEFT JOIN daily_bars ON stock_symbol = symbol AND trade_date BETWEEN first_day AND last_day
    GROUP BY 1, 2, 3, 4, 5, first_day, last_day
)
SELECT *, 100 * (total_buy_qty / nullif(market_volume, 0)) AS buy_coverage_pct,
       100 * (total_sell_qty / nullif(market_volume, 0)) AS sell_coverage_pct
FROM volumes
