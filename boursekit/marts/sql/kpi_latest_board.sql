-- uses: live_quotes
SELECT stock_date_key, stock_symbol, trade_date, closing_price AS ltp, difference_rs AS point_change,
       percent_change AS pct_change, amount AS turnover
FROM live_quotes
