-- uses: quotes_typed
-- Without loaded_at, which is the time of the run.
WITH latest_day AS (SELECT * FROM quotes_typed QUALIFY trade_date = max(trade_date) OVER ()),
newest_loads AS (SELECT * FROM latest_day QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY stock_symbol)),
newest AS (SELECT * EXCLUDE (loaded_at) FROM newest_loads QUALIFY as_of_date = max(as_of_date) OVER ())
SELECT * FROM newest q QUALIFY row_number() OVER (PARTITION BY stock_date_key ORDER BY q) = 1
