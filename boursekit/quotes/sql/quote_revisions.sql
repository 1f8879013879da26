-- uses: quotes_typed
WITH loads AS (
    SELECT * FROM quotes_typed q WHERE as_of_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stock_date_key, loaded_at ORDER BY q) = 1
)
SELECT
    stock_date_key, stock_symbol, as_of_date, loaded_at, lag(loaded_at) OVER w AS prior_loaded_at,
    lag(closing_price) OVER w AS old_closing_price, closing_price AS new_closing_price,
    lag(volume) OVER w AS old_volume, volume AS new_volume,
    lag(amount) OVER w AS old_amount, amount AS new_amount
FROM loads
WINDOW w AS (PARTITION BY stock_date_key ORDER BY loaded_at)
QUALIFY prior_loaded_at IS NOT NULL AND (
    old_closing_price IS DISTINCT FROM new_closing_price
    OR old_volume IS DISTINCT FROM new_volume
    OR old_amount IS DISTINCT FROM new_amount
)
