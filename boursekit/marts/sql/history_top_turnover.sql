-- uses: quote_history_backfill
SELECT stock_symbol, company_name, count(DISTINCT trade_date) AS no_of_day, sum(ifnull(amount, 0)) AS total_amount,
       CAST((total_amount * 10000000)::HUGEINT // count(*) * 0.0000001 AS DECIMAL(24, 2)) AS avg_amount,
       max(ifnull(amount, 0)) AS max_amount,
       row_number() OVER (ORDER BY total_amount DESC, stock_symbol, company_name) AS rank
FROM quote_history_backfill
GROUP BY 1, 2
QUALIFY rank <= 10
