-- uses: live_quotes
SELECT stock_symbol, company_name, trade_date, max_price, min_price, max_price - min_price AS true_range,
       CAST((true_range * 100000000000)::HUGEINT // nullif(previous_closing * 10000, 0)::HUGEINT * 0.00001
            AS DECIMAL(30, 4)) AS volatility_pct,
       percent_change, volume,
       row_number() OVER (
           ORDER BY (true_range * 10000)::HUGEINT / nullif(previous_closing * 10000, 0)::HUGEINT DESC NULLS LAST,
                    stock_symbol, company_name, stock_date_key
       ) AS rank
FROM live_quotes
WHERE max_price IS NOT NULL AND min_price IS NOT NULL
QUALIFY rank <= 10
