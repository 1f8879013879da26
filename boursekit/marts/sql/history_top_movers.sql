-- uses: quote_history_backfill
WITH means AS (
    SELECT stock_symbol, company_name, count(DISTINCT trade_date) AS no_of_day,
           CAST((sum(percent_change) * 10000000)::HUGEINT // nullif(count(percent_change), 0) * 0.0000001
                AS DECIMAL(24, 6)) AS avg_percent_change,
           count(*) FILTER (percent_change > 0) AS gain_days, count(*) FILTER (percent_change < 0) AS loss_days,
           CAST((sum(difference_rs) * 10000000)::HUGEINT // nullif(count(difference_rs), 0) * 0.0000001
                AS DECIMAL(24, 6)) AS change_rs,
           CAST(sum(volume) * 10000000 // nullif(count(volume), 0) * 0.0000001 AS DECIMAL(24, 2)) AS avg_volume,
           unnest(['gainer', 'loser']) AS side
    FROM quote_history_backfill
    GROUP BY 1, 2
)
SELECT * EXCLUDE (side),
       row_number() OVER (
           PARTITION BY side
           ORDER BY if(side = 'gainer', -avg_percent_change, avg_percent_change), stock_symbol, company_name
       ) AS rank,
       side
FROM means
QUALIFY rank <= 100
