-- uses: quotes_typed
WITH loads AS (
    SELECT trade_date, CAST(make_timestamp(epoch_us(loaded_at)) AS DATE) AS load_date,
           load_date - CAST(greatest(isodow(load_date) - 5, 0) AS INTEGER) AS business_day
    FROM quotes_typed
)
SELECT load_date, business_day, count(*) AS row_count, max(trade_date) AS latest_trade_date,
       count(*) FILTER (trade_date < business_day) AS late_rows,
       (latest_trade_date >= business_day) IS NOT TRUE AS is_stale
FROM loads
GROUP BY 1, 2
