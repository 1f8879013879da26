-- uses: daily_bars
SELECT
    stock_symbol,
    CAST(date_trunc('week', trade_date) AS DATE) AS week_start,
    count(*) AS trading_days,
    first(opening_price ORDER BY trade_date) FILTER (opening_price IS NOT NULL) AS opening_price,
    max(max_price) AS max_price,
    min(min_price) AS min_price,
    last(closing_price ORDER BY trade_date) FILTER (closing_price IS NOT NULL) AS closing_price,
    CAST(coalesce(sum(volume), 0) AS BIGINT) AS total_volume,
    coalesce(sum(amount), 0) AS total_amount
FROM daily_bars
GROUP BY 1, 2
