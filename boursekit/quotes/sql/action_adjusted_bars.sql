-- uses: daily_bars
WITH actions AS (
    SELECT * FROM corporate_actions
    WHERE ex_date <= (SELECT max(trade_date) FROM daily_bars)
    QUALIFY row_number() OVER (PARTITION BY stock_symbol, ex_date ORDER BY announced_at DESC, notice_id DESC) = 1
        AND old_shares > 0 AND new_shares > 0
)
SELECT b.stock_symbol, trade_date, closing_price, volume,
       coalesce(product(old_shares / new_shares), 1) AS price_factor,
       closing_price * price_factor AS adjusted_close, volume / price_factor AS adjusted_volume
FROM daily_bars b LEFT JOIN actions a ON a.stock_symbol = b.stock_symbol AND ex_date > trade_date
GROUP BY 1, 2, 3, 4
