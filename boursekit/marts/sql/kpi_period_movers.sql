-- uses: kpi_momentum
SELECT stock_symbol, trade_date, closing_price AS ltp,
       pct_change_7d, ['Loss', 'Flat', 'Gain'][sign(pct_change_7d) + 2] AS weekly_direction,
       pct_change_30d, ['Loss', 'Flat', 'Gain'][sign(pct_change_30d) + 2] AS monthly_direction
FROM kpi_momentum
QUALIFY trade_date = max(trade_date) OVER ()
