-- uses: daily_bars, company_history_backfill
SELECT trade_date, lower(trim(sector_name, ' ')) AS sector, count(*) AS stocks,
       coalesce(sum(amount), 0) AS total_amount,
       CAST((sum(percent_change) * 10000000)::HUGEINT // nullif(count(percent_change), 0) * 0.0000001
            AS DECIMAL(24, 6)) AS avg_return,
       count(*) FILTER (percent_change > 0) AS gainers, count(*) FILTER (percent_change < 0) AS losers
FROM daily_bars b
LEFT JOIN company_history_backfill v
    ON v.stock_symbol = b.stock_symbol AND epoch_us(valid_from) <= epoch_us(as_of_date)
   AND (valid_to IS NULL OR epoch_us(valid_to) > epoch_us(as_of_date))
GROUP BY 1, 2
