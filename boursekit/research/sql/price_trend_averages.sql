-- uses: daily_bars
WITH returns AS (
    SELECT stock_symbol, trade_date, closing_price,
           100 * (closing_price - lag(closing_price) OVER w) / lag(closing_price) OVER w AS r
    FROM daily_bars
    WHERE closing_price > 0
    WINDOW w AS (PARTITION BY stock_symbol ORDER BY trade_date)
),
pasts AS (
    SELECT *, list(CAST(closing_price AS DOUBLE)) OVER w AS closes, list(r * r) FILTER (r IS NOT NULL) OVER w AS squares
    FROM returns
    WINDOW w AS (PARTITION BY stock_symbol ORDER BY trade_date)
)
SELECT stock_symbol, trade_date, closing_price,
       list_reduce(closes, lambda mean, x: mean + (x - mean) * 2 / 13) AS ema_12,
       list_reduce(closes, lambda mean, x: mean + (x - mean) * 2 / 27) AS ema_26,
       sqrt(list_reduce(squares, lambda mean, x: 0.94 * mean + 0.06 * x)) AS ewma_volatility_pct
FROM pasts
