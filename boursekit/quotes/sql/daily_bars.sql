-- uses: quote_history_backfill
SELECT stock_symbol, trade_date, stock_date_key, company_name, as_of_date, opening_price, max_price, min_price,
       closing_price, previous_closing, percent_change, volume, amount
FROM quote_history_backfill
WHERE stock_symbol IS NOT NULL AND trade_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY stock_symbol, trade_date ORDER BY as_of_date DESC, loaded_at DESC, stock_date_key
) = 1
