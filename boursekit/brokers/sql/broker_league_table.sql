-- uses: broker_running_holdings, daily_bars
WITH priced AS (
    SELECT h.*, b.closing_price AS price
    FROM broker_running_holdings h
    ASOF LEFT JOIN (SELECT * FROM daily_bars WHERE closing_price > 0) b
        ON b.stock_symbol = h.symbol AND h.week_start + 6 >= b.trade_date
),
totals AS (
    SELECT week_start, broker_id, count(*) AS symbols, count(*) - count(price) AS unpriced,
           coalesce(sum(price * (buy_qty + sell_qty)), 0) AS gross_value, coalesce(sum(price * net_qty), 0) AS net_value
    FROM priced
    GROUP BY 1, 2
)
SELECT *, 100 * (gross_value / nullif(sum(gross_value) OVER (PARTITION BY week_start), 0)) AS market_share_pct,
       row_number() OVER (PARTITION BY week_start ORDER BY gross_value DESC, broker_id) AS rank
FROM totals
