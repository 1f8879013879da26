-- uses: daily_bars
SELECT stock_symbol, count(*) AS bar_count, min(trade_date) AS first_date, max(trade_date) AS last_date,
       (SELECT min(c.stock_symbol) FROM raw_companies c
        WHERE lower(trim(c.stock_symbol, ' ')) = lower(trim(b.stock_symbol, ' '))) AS listed_as
FROM daily_bars b ANTI JOIN raw_companies USING (stock_symbol)
GROUP BY 1
