-- uses: quote_history_backfill
SELECT stock_symbol, company_name, count(DISTINCT trade_date) AS no_of_day,
       CAST(sum(ifnull(volume, 0)) AS BIGINT) AS total_volume,
       CAST(total_volume::HUGEINT * 10000000 // count(*) * 0.0000001 AS DECIMAL(24, 2)) AS avg_volume,
       max(ifnull(volume, 0)) AS max_volume,
       row_number() OVER (ORDER BY total_volume DESC, stock_symbol, company_name) AS rank
FROM quote_history_backfill
GROUP BY 1, 2
QUALIFY rank <= 10
