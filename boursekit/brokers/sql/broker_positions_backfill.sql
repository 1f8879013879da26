-- uses: broker_staged
WITH scrapes AS (
    SELECT scraped_date, symbol, broker_id, period_range, lower(trim(transaction_type, ' ')) AS side,
           first(quantity ORDER BY scraped_at DESC, quantity) AS quantity
    FROM broker_staged
    WHERE scraped_date IS NOT NULL
    GROUP BY scraped_date, symbol, broker_id, period_range, transaction_type
)
SELECT scraped_date, symbol, broker_id, period_range,
       CAST(coalesce(sum(quantity) FILTER (side = 'buy'), 0) AS BIGINT) AS buy_qty,
       CAST(coalesce(sum(quantity) FILTER (side = 'sell'), 0) AS BIGINT) AS sell_qty,
       buy_qty - sell_qty AS net_qty
FROM scrapes
GROUP BY 1, 2, 3, 4
