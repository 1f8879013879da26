-- uses: quotes_typed
WITH loads AS (
    SELECT * FROM quotes_typed q WHERE as_of_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stock_date_key, loaded_at ORDER BY q) = 1
),
versions AS (
    SELECT *, lead(loaded_at) OVER (PARTITION BY stock_date_key ORDER BY loaded_at) AS reloaded_at FROM loads
    QUALIFY stock_symbol IS NOT NULL AND trade_date IS NOT NULL
),
moments AS (SELECT DISTINCT stock_symbol, trade_date, unnest([loaded_at, reloaded_at]) AS moment FROM versions),
states AS (
    SELECT m.*, as_of_date, closing_price, percent_change, volume, amount
    FROM moments m
    LEFT JOIN versions v ON v.stock_symbol = m.stock_symbol AND v.trade_date = m.trade_date
        AND loaded_at <= moment AND coalesce(reloaded_at, 'infinity') > moment
    WHERE moment IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY m.stock_symbol, m.trade_date, moment ORDER BY as_of_date DESC, loaded_at DESC, stock_date_key
    ) = 1
),
changes AS (
    SELECT *, (as_of_date, closing_price, percent_change, volume, amount) AS state FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY stock_symbol, trade_date ORDER BY moment)
)
SELECT stock_symbol, trade_date, moment AS known_from,
       lead(moment) OVER (PARTITION BY stock_symbol, trade_date ORDER BY moment) AS known_to,
       as_of_date, closing_price, percent_change, volume, amount
FROM changes
QUALIFY as_of_date IS NOT NULL
