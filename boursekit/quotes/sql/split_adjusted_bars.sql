-- uses: daily_bars
WITH numbered AS (SELECT *, dense_rank() OVER (ORDER BY trade_date) AS session_number FROM daily_bars),
events AS (
    SELECT b.stock_symbol, b.trade_date, b.closing_price, b.volume, b.previous_closing / p.closing_price AS event_ratio
    FROM numbered b
    LEFT JOIN numbered p
        ON p.stock_symbol = b.stock_symbol AND p.session_number = b.session_number - 1
       AND p.closing_price > 0 AND b.previous_closing > 0
       AND 20 * abs(b.previous_closing - p.closing_price) >= p.closing_price
)
SELECT *, closing_price * coalesce(product(event_ratio) OVER later, 1) AS adjusted_close,
       volume / coalesce(product(event_ratio) OVER later, 1) AS adjusted_volume
FROM events
WINDOW later AS (PARTITION BY stock_symbol ORDER BY trade_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
