-- uses: quote_history_backfill
SELECT stock_date_key, stock_symbol, company_name, trade_date, percent_change, volume, amount
FROM quote_history_backfill
