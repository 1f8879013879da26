-- uses: examined_quotes
WITH latest_day AS (
    SELECT * EXCLUDE (data_type, faults) FROM examined_quotes
    WHERE len(faults) = 0
    QUALIFY TRY_CAST(trade_date AS DATE) = max(TRY_CAST(trade_date AS DATE)) OVER ()
)
SELECT * FROM latest_day QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY stock_symbol)
