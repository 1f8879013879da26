-- uses: daily_bars
WITH entries AS (
    SELECT *, unnest(['turnover', 'volume', 'gainer', 'loser']) AS board,
           unnest(CAST([amount, volume, percent_change, percent_change] AS DECIMAL(24, 4)[])) AS measure
    FROM daily_bars
)
SELECT trade_date, board,
       row_number() OVER (
           PARTITION BY trade_date, board ORDER BY if(board = 'loser', measure, -measure), stock_symbol
       ) AS rank,
       stock_symbol, company_name, measure, closing_price
FROM entries
WHERE measure IS NOT NULL
QUALIFY rank <= 10
