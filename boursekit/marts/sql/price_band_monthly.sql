-- uses: daily_bars
WITH bands (price_band_key, band_name, lowest, highest) AS (
    VALUES (1, 'Penny Stock', 0, 10), (2, 'Low Tier', 10.01, 50), (3, 'Mid Tier', 50.01, 200),
           (4, 'High Tier', 200.01, 1000), (5, 'Ultra High Tier', 1000.01, 9999999.99)
)
SELECT CAST(year(trade_date) AS INTEGER) AS year, CAST(month(trade_date) AS INTEGER) AS month,
       price_band_key, band_name, count(*) AS bar_count, count(DISTINCT stock_symbol) AS stocks,
       CAST(coalesce(sum(volume), 0) AS BIGINT) AS total_volume, coalesce(sum(amount), 0) AS total_amount
FROM daily_bars LEFT JOIN bands ON closing_price BETWEEN lowest AND highest
WHERE closing_price IS NOT NULL AND year(trade_date) BETWEEN 2020 AND 2030
GROUP BY 1, 2, 3, 4
