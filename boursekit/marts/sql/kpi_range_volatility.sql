-- uses: daily_bars
SELECT stock_symbol, company_name, count(*) AS no_of_day, avg(max_price - min_price) AS avg_true_range,
       avg(100 * (max_price - min_price) / nullif(previous_closing, 0)) AS avg_volatility_pct,
       max(100 * (max_price - min_price) / nullif(previous_closing, 0)) AS max_volatility_pct,
       row_number() OVER (ORDER BY round(avg_volatility_pct, 6) DESC NULLS LAST, stock_symbol, company_name) AS rank
FROM daily_bars
WHERE max_price IS NOT NULL AND min_price IS NOT NULL
GROUP BY 1, 2
QUALIFY rank <= 10
