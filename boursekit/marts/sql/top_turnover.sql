-- uses: live_quotes
SELECT stock_symbol, company_name, trade_date, amount, closing_price, percent_change, difference_rs AS change_rs,
       row_number() OVER (ORDER BY amount DESC, stock_symbol, company_name, stock_date_key) AS rank
FROM live_quotes
WHERE amount IS NOT NULL
QUALIFY rank <= 10
